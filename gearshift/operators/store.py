"""The listing store on shared storage: collected listings by batch and snapshot month.

A batch adds the listings whose ``(snapshot_date, url)`` no earlier batch holds.
It compares its rows only with the snapshot months that it touches, and writes
only its new rows, to a folder of its own.  Running a batch again compares it
with the same earlier batches and replaces its folder, so a run that broke off is
simply repeated.

A correction is the one batch that changes stored listings.  It writes a new store
and leaves the old one as it was.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearshift.operators.components import written
from gearshift.operators.ingest import KEY, append_new_listings, first_per_key
from gearshift.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA

STORE_SCHEMA = T.StructType([*LISTING_SCHEMA.fields, T.StructField("batch", T.LongType()),
                             T.StructField("snapshot_month", T.StringType())])

# Listings that one task sorts when a batch is merged: about 130 MB in memory.
TASK_ROWS = 200_000
# Bytes of files that one task reads to deal listings to other tasks: mostly below 300 MB in memory.
READ_BYTES = 32 << 20


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Inside, tasks read at most ``READ_BYTES`` of files.

    Dealing rows to more than 200 tasks sorts them in memory first.  Listings take many
    times more room there than in Parquet files, so that tasks of Spark's usual 128 MB
    would write them all to disk once more.  A larger row group is still read by one task.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(READ_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def month_text(day: Column) -> Column:
    """``yyyy-MM`` of a date written ``yyyy-MM-dd``; ``none`` for null and any other text."""
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.substring(day, 1, 7)).otherwise("none")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored listings with their ``batch`` and ``snapshot_month``; filters on these skip whole folders."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def _write(listings: DataFrame, path: str, batch: int, evenly: bool) -> None:
    rows = listings.select(*LISTING_COLUMNS, month_text(F.col("snapshot_date")).alias("snapshot_month"))
    rows = rows.hint("rebalance", "snapshot_month") if evenly else rows
    with small_reads(listings.sparkSession):
        rows.write.mode("overwrite").partitionBy("snapshot_month").parquet(f"{path}/batch={batch}")


def write_batch(listings: DataFrame, path: str, batch: int) -> None:
    """Store ``listings`` as they are as batch ``batch``, in files of even size."""
    _write(listings, path, batch, evenly=True)


def _month_rows(table: DataFrame, month: Column) -> Counter[str]:
    """Rows of each snapshot month, a few hundred numbers."""
    return Counter({r[0]: r[1] for r in table.groupBy(month).count().collect()})


def _places(month_rows: Counter[str]) -> tuple[int, Column]:
    """How many tasks merge these rows, and which one takes a key.

    The months lie one after another on a line that is cut every ``TASK_ROWS`` rows.
    The hash of a key gives its position within its month.  So tasks stay small however
    large the tables are, a month with very many rows is spread over several tasks, and
    each task writes to few month folders.
    """
    start, spans = 0, []
    for month, n in sorted((month_rows + Counter(none=1)).items()):  # never empty
        spans += [F.lit(month), F.struct(F.lit(start).cast("long").alias("start"), F.lit(n).cast("long").alias("n"))]
        start += n
    span = F.create_map(*spans)[month_text(F.col("snapshot_date"))]
    position = span["start"] + F.pmod(F.xxhash64(*KEY), span["n"])
    return -(-start // TASK_ROWS), F.floor(position / TASK_ROWS).cast("int")


def merge_batch(spark: SparkSession, path: str, listings: DataFrame, order: list[str], batch: int) -> DataFrame:
    """Add the listings with unseen keys, the first by ``order`` of each, as ``batch``; returns the added rows."""
    arriving = _month_rows(listings, month_text(F.col("snapshot_date")))
    earlier = read_store(spark, path).where((F.col("batch") < batch) & F.col("snapshot_month").isin(list(arriving)))
    places = _places(arriving + _month_rows(earlier, F.col("snapshot_month")))
    # The rows come dealt by month already, so they are written without another shuffle.
    _write(append_new_listings(earlier, listings, order, places=places), path, batch, evenly=False)
    return read_store(spark, path).where(F.col("batch") == batch)


def correct_store(spark: SparkSession, path: str, listings: DataFrame, order: list[str], batch: int,
                  new_path: str, log_path: str) -> DataFrame:
    """Write the store at ``path`` anew with ``listings`` in place of the stored rows of the same keys.

    Of several listings with one key the first by ``order`` counts.  The new store
    holds them as ``batch`` and all other rows under the batch that they came with;
    months that ``listings`` doesn't touch are copied without a shuffle.  ``batch`` is a
    number that the store doesn't hold yet.  Returns the
    change log, also written to ``log_path``: one row per stored listing and column
    whose text changed.  Putting its ``stored_value`` back undoes the correction.
    """
    arriving, stored = _month_rows(listings, month_text(F.col("snapshot_date"))), read_store(spark, path)
    months = list(arriving)
    touched = stored.where(F.col("snapshot_month").isin(months)).alias("stored")
    places = _places(arriving + _month_rows(touched, F.col("snapshot_month")))
    with small_reads(spark):
        first = written(first_per_key(touched, listings, order, places=places))
    write_batch(first, new_path, batch)
    # Only listings that replace a stored one are compared with the store.
    new = first.where("is_stored").alias("new")
    same_key = [F.col(f"stored.{k}").eqNullSafe(F.col(f"new.{k}")) for k in KEY]

    pairs = touched.join(new, same_key)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"stored.{c}").alias("stored_value"),
                                F.col(f"new.{c}").alias("new_value")) for c in LISTING_COLUMNS if c not in KEY])
    changed = F.filter(values, lambda v: ~v["stored_value"].eqNullSafe(v["new_value"]))
    pairs.select(*[F.col(f"stored.{k}") for k in KEY], F.inline(changed)).write.mode("overwrite").parquet(log_path)

    kept = touched.join(new, same_key, "left_anti").unionByName(stored.where(~F.col("snapshot_month").isin(months)))
    # Only the folders written here are replaced, so a run that broke off can be repeated.
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "snapshot_month").parquet(new_path)
    return spark.read.parquet(log_path)
