"""Price levels that compare like with like: over months and between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearshift.operators.describe import price_counts
from gearshift.operators.ingest import attach_region


def price_mix_index(series: DataFrame) -> DataFrame:
    """Monthly indices of price and of mix over the age-by-mileage cells, 100 at the usual level.

    ``series`` is the monthly series per cell.  A cell's base is the median of its monthly
    medians.  The price index compares what the month's motorcycles cost with
    their cells' bases; the mix index compares the month's average base with that
    of all months; the level index is their product.  Cells without listings in
    a month don't count there.
    """
    base = F.percentile("median_price", 0.5).over(Window.partitionBy("cluster_id"))
    months = series.withColumn("base", base).groupBy("period").agg(
        F.sum("listings_count").alias("n"), F.sum(F.col("listings_count") * F.col("median_price")).alias("paid"),
        F.sum(F.col("listings_count") * F.col("base")).alias("usual"))
    # One row per month, so a window over all of them is small.
    every = Window.partitionBy(F.lit(0))
    usual_level = F.sum("usual").over(every) / F.sum("n").over(every)
    return months.withColumn("usual_level", usual_level).select(
        "period", F.col("n").alias("listings_count"), (100 * F.col("paid") / F.col("usual")).alias("price_index"),
        (100 * F.col("usual") / F.col("n") / F.col("usual_level")).alias("mix_index"),
        (100 * F.col("paid") / F.col("n") / F.col("usual_level")).alias("level_index"))


def region_price_levels(clustered: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per region, the median price and the median of prices relative to the median of their cell.

    The region follows from the province alone; listings of unknown provinces
    count in their cell's median only.  The listings are scanned once and
    reduced to counts per region, cell and distinct price, from which both exact
    medians are taken.
    """
    placed = attach_region(clustered.select("cluster_id", "province", "price", F.lit(None).cast("string").alias("region")), provinces)
    counts = price_counts(placed, "region", "cluster_id")
    cell_median = F.percentile("price", 0.5, F.col("n")).over(Window.partitionBy("cluster_id"))
    levels = counts.withColumn("relative_price", F.col("price") / cell_median).where("region is not null").groupBy("region").agg(
        F.sum("n").alias("listings_count"), F.percentile("price", 0.5, F.col("n")).alias("median_price"),
        F.percentile("relative_price", 0.5, F.col("n")).alias("median_relative_price"))
    return levels.withColumn("discount_pct", 100 * (1 - F.col("median_relative_price")))
