"""Price cuts of adverts while sightings stream in, in any order.

A sighting is an advert (``url``) on a snapshot date, priced at the lowest price
of its rows.  The table of sightings grows by what each micro-batch changes: a
new or cheaper sighting, and the one after it, whose predecessor it is now.  Every
row carries the sighting's price and predecessor as of its batch; the row of the
latest batch counts.  So a late sighting adds, changes or removes cuts by a few new
rows, and nothing stored is rewritten.  A replayed batch looks at the batches
before it only and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearshift.operators.clean import clean_listings

SIGHTINGS = ("url string, snapshot_date date, price double, previous_snapshot_date date, previous_price double, "
             "batch_id long")


def _sightings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SIGHTINGS).parquet(path)


def read_price_cuts(spark: SparkSession, path: str) -> DataFrame:
    """The cuts known so far: one row per sighting that is cheaper than the same advert's sighting before it."""
    state = F.struct("price", "previous_snapshot_date", "previous_price")
    latest = _sightings(spark, path).groupBy("url", "snapshot_date").agg(F.max_by(state, "batch_id").alias("now"))
    return latest.select("url", "snapshot_date", "now.*").where("price < previous_price").withColumn(
        "cut_pct", 100 * (F.col("previous_price") - F.col("price")) / F.col("previous_price"))


def merge_sightings(spark: SparkSession, path: str, clean: DataFrame, batch_id: int) -> None:
    """Add what the clean listings of one batch change in the table of sightings."""
    arrived = clean.where("url is not null and snapshot_date is not null").groupBy("url", "snapshot_date").agg(
        F.min("price").alias("arrived_price"))
    earlier = _sightings(spark, path).where(F.col("batch_id") < batch_id).join(
        arrived.select("url").distinct(), "url", "left_semi")
    known = earlier.groupBy("url", "snapshot_date").agg(F.min("price").alias("known_price"))
    # An advert has one row per day at most, so its history fits in one task.
    history = Window.partitionBy("url").orderBy("snapshot_date")
    changed = F.col("arrived_price").isNotNull() & (F.col("known_price").isNull() | (F.col("arrived_price") < F.col("known_price")))
    told = known.join(arrived, ["url", "snapshot_date"], "full").select(
        "url", "snapshot_date", F.least("known_price", "arrived_price").alias("price"), changed.alias("changed")).select(
        "*", F.lag("snapshot_date").over(history).alias("previous_snapshot_date"),
        F.lag("price").over(history).alias("previous_price"), F.lag("changed", 1, False).over(history).alias("follows_change"))
    told.where("changed or follows_change").drop("changed", "follows_change").write.mode("overwrite").parquet(
        f"{path}/batch_id={batch_id}")


def stream_price_cuts(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Bring the table of sightings at ``path`` up to date with all that has arrived; returns the current cuts."""
    spark = stream.sparkSession
    none_yet = spark.createDataFrame([], SIGHTINGS).drop("batch_id")
    none_yet.write.mode("ignore").parquet(f"{path}/batch_id=-1")
    query = (clean_listings(stream).writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: merge_sightings(batch.sparkSession, path, batch, batch_id)).start())
    query.awaitTermination()
    return read_price_cuts(spark, path)
