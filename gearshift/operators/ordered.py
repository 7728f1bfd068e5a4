"""Row order inside key groups without putting a whole group in one task.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task, so one key holding a third of the rows makes one task do a third of
the work.  ``sequence_within`` gives the same answers (0-based position,
group size, previous row's values) from pieces of bounded size:

1. The rows are range-partitioned on ``(keys, order)``.  The bounds come
   from a sample, so a hot key's rows are cut into several consecutive
   partitions; a piece is one key's rows inside one partition.
2. Inside each piece an ordinary window numbers the rows and looks one row
   back.  The result is checkpointed, because a sample taken again could
   cut the pieces differently and every later step must see the same ones.
3. A small table with one row per piece (row count and last values, made by
   a map-side-combined aggregation) gets, by a window over the pieces of each
   key, the number of rows before the piece and the previous piece's last
   values.  It has at most ``partitions + keys`` rows.
4. Joining it back fixes the first row of every piece.

Rows equal in ``(keys, order)`` always share a partition, so callers should
make that combination unique first (the capture jobs group exact repeats
away before ordering).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearshift.session import checkpoint_base


def sequence_within(df: DataFrame, keys: list[str], order: list[str], previous: tuple[str, ...] = (),
                    keep: Callable[[], Column] | None = None, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position`` (0-based, in ``order`` within ``keys``),
    ``group_rows`` (rows of the key) and ``prev_<c>`` for each column ``c``
    in ``previous`` (null on a key's first row).

    With ``keep`` (a function returning a boolean column, which may use the
    ``prev_<c>`` columns), only the rows where it holds are returned, and
    ``position`` and ``group_rows`` count those rows only: the same pieces
    are numbered a second time, without a second range partitioning.

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, *order).withColumn("_piece", F.spark_partition_id())
    piece_keys = ["_piece", *keys]

    in_piece = Window.partitionBy(*piece_keys).orderBy(*order)
    local = F.row_number().over(in_piece) - 1
    numbered = ranged.withColumn("_local", local)
    for c in previous:
        numbered = numbered.withColumn(f"_lag_{c}", F.lag(c).over(in_piece))
    checkpoint_base(spark)
    numbered = numbered.checkpoint()

    last = F.struct(*[F.col(c).alias(c) for c in previous]) if previous else F.lit(None)
    order_struct = F.struct(*[F.col(c) for c in order])
    pieces = numbered.groupBy(*piece_keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(last, order_struct).alias("_last"),
    )
    along = Window.partitionBy(*keys).orderBy("_piece")
    pieces = pieces.select(
        *piece_keys,
        F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
        F.lag("_last").over(along).alias("_prev_last"),
    )

    out = numbered.join(pieces, piece_keys)
    prev = {f"prev_{c}": F.when(F.col("_local") == 0, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}"))
            for c in previous}
    if keep is None:
        position = (F.col("_offset") + F.col("_local")).cast("long")
        return out.select(*df.columns, position.alias("position"), *[v.alias(k) for k, v in prev.items()],
                          "group_rows")

    kept = out.select(*df.columns, "_piece", *[v.alias(k) for k, v in prev.items()]).filter(keep())
    kept_pieces = kept.groupBy(*piece_keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *piece_keys,
        F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
    )
    renumbered = kept.withColumn("_local", F.row_number().over(in_piece) - 1).join(kept_pieces, piece_keys)
    position = (F.col("_offset") + F.col("_local")).cast("long")
    return renumbered.select(*df.columns, position.alias("position"), *prev.keys(), "group_rows")
