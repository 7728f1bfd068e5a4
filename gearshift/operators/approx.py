"""Approximate aggregates for very large inputs, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_cell_quantiles(clustered: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of price per cell.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    memory per group is bounded by ``accuracy`` rather than by the number of
    distinct prices; each returned quartile is a price of the cell whose rank
    is within ``listings_count / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        clustered.groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("listings_count"), q.alias("_q"))
        .select("cluster_id", "listings_count", F.col("_q")[0].alias("q25_price"),
                F.col("_q")[1].alias("median_price"), F.col("_q")[2].alias("q75_price"))
    )


def approx_monthly_adverts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sightings (exact) and distinct adverts (HyperLogLog++ estimate with
    relative standard deviation ``rsd``) per month of snapshot date."""
    return (
        clean.filter(F.col("snapshot_date").isNotNull())
        .groupBy(F.last_day("snapshot_date").alias("period"))
        .agg(F.count(F.lit(1)).alias("sightings"),
             F.approx_count_distinct("url", rsd).cast("double").alias("distinct_adverts"))
    )
