"""Listings arriving as a stream of Parquet files.

Three incremental jobs, each restartable from its checkpoint:

* ``stream_clean_listings``: stateless cleaning into a Parquet file sink,
  exactly once through the sink's commit log.
* ``stream_merge_listings``: each micro-batch is merged into the listing
  store (only unseen ``(snapshot_date, url)`` keys) as a batch of its own.  It
  is compared with earlier batches only, in the months that it touches, so
  replaying it after a failure rewrites the same rows.
* ``stream_cell_month_counts``: running counts and price sums per cell and
  month.  There is no watermark, so rows count however late they arrive;
  the state is one row per cell and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearshift.operators import clean as C
from gearshift.operators import segments as S
from gearshift.operators.store import merge_batch, read_store, small_reads
from gearshift.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA

ARRIVAL = ["_file", "_row"]


def read_listing_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw listings as a stream of the Parquet files landing in the folder ``path``; one file is read as it is.

    The path is given as a pattern, because Spark takes a plain one as the
    root of partition folders, which a single file can't be.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def stream_clean_listings(stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Clean each arriving row on its own and append it to ``out_path``."""
    writer = (C.clean_listings(stream).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    _run(writer)
    return stream.sparkSession.read.parquet(out_path)


def stream_merge_listings(stream: DataFrame, store_path: str, checkpoint: str, on_batch=None) -> DataFrame:
    """Merge every micro-batch of ``stream`` into the listing store at ``store_path``; returns the store.

    The store holds what was there before as batch 0; micro-batch ``b`` becomes batch
    ``b + 1``.  ``on_batch(batch_id)`` is called after a batch is written (a hook
    for progress reporting).
    """
    arriving = stream.select("*", F.col("_metadata.file_name").alias("_file"),
                             F.col("_metadata.row_index").alias("_row"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, store_path, batch, ARRIVAL, batch_id + 1)
        if on_batch is not None:
            on_batch(batch_id)

    with small_reads(stream.sparkSession):  # the files are read under the settings of the stream's session
        _run(arriving.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return read_store(stream.sparkSession, store_path).select(*LISTING_COLUMNS)


def cell_month_stream(stream: DataFrame) -> DataFrame:
    """Running count and price sum per cell and month (no watermark: late rows count)."""
    cells = S.assign_clusters(S.core_market(C.clean_listings(stream)))
    return cells.groupBy("cluster_id", F.last_day("observation_date").alias("period")).agg(
        F.count(F.lit(1)).alias("listings_count"), F.sum("price").alias("price_sum"))


def stream_cell_month_counts(stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Keep the result table of counts and mean prices up to date per batch.

    The aggregate runs in complete mode: its state holds one row per cell and
    month, and each batch rewrites the (small) result table.
    """
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("avg_price", F.col("price_sum") / F.col("listings_count")) \
            .select("cluster_id", "period", "listings_count", "avg_price") \
            .write.mode("overwrite").parquet(out_path)

    _run(cell_month_stream(stream).writeStream.outputMode("complete").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint))
    return spark.read.parquet(out_path)
