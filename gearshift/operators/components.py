"""Connected components of a link table, by repeated contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gearshift.session import work_dir


def written(table: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read again.

    Unlike a checkpoint this also forgets the planner's size estimate, which
    multiplies with every join and outgrows memory after some passes of a loop.
    """
    path = f"{work_dir(table.sparkSession, 'pass')}/table"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``id`` and ``component`` (smallest reachable id) of every linked id, of any type that orders.

    Each pass replaces every id by the one with the smallest hash among itself
    and its neighbours and keeps the links that still join different ids.
    Linked ids stay linked under that replacement, so the passes end with one
    id per component.  Hashes make the order random, so that long chains of
    ascending ids shrink by a constant factor in every pass too.  Neighbours
    are combined before the shuffle, so an id with very many links is no hot
    spot.  Null ids and self links are ignored; an empty table gives an empty
    result.  Every pass is written to the shared folder.
    """
    edges = written(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = edges.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64("b"), "b")
        near = both.groupBy(F.col("a").alias("id")).agg(F.min(order).alias("near"))
        here = F.struct(F.xxhash64("id"), "id")
        chosen = written(near.select("id", F.when(F.col("near") < here, F.col("near.b")).otherwise(F.col("id"))
                                     .alias("to")))
        if first:
            labels, first = chosen.select("id", F.col("to").alias("component")), False
        else:
            step = chosen.select(F.col("id").alias("component"), "to")
            labels = written(labels.join(step, "component", "left")
                             .select("id", F.coalesce("to", "component").alias("component")))
        to_a = chosen.select(F.col("id").alias("a"), F.col("to").alias("ta"))
        to_b = chosen.select(F.col("id").alias("b"), F.col("to").alias("tb"))
        edges = written(edges.join(to_a, "a").join(to_b, "b").where("ta <> tb")
                        .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
    smallest = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return labels.join(smallest, "component").select("id", F.col("smallest").alias("component"))
