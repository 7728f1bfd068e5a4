"""Merkle manifest of a dataset: a proof for every row that ties it to one root digest.

The rows of a group are the leaves of a tree in which every ``fanout``
neighbours are hashed into their parent; the group's roots are hashed into one
root in the same way.  Whoever holds that root can check any single row.

Leaves are numbered within their group and cut into aligned parts of
``PART`` leaves at most, each hashed up to its own root in one step.  The upper
levels come from a butterfly exchange: in every round each part takes the
roots of its sibling subtrees from the parts at its own place there and
hashes the common ancestor itself.  All parts below an ancestor compute it
again, but after the last round each part holds its own upper proof, and nothing has
to be handed down the tree.  A group of any size therefore spreads over many
tasks, and each round moves one small row per part and sibling.

A digest is SHA-256 in lower-case hexadecimal; digests are hashed as that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.components import written
from gearshift.operators.ordered import sequence_within

#: Most leaves that one part holds.
PART = 4096
STEP = "struct<before: string, after: string>"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text), F.lit(":"), text))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _levels(leaves: Column, whole: Column, fanout: int, height: int) -> Column:
    """Nodes of every level from the leaves up: to a single node if the part is the ``whole`` tree, else ``height`` levels."""
    def upward(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        parents = F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(fanout)),
                              lambda first: F.sha2(_joined(F.slice(nodes, first, fanout)), 256))
        return F.when(whole & (F.size(nodes) == 1), levels).otherwise(F.concat(levels, F.array(parents)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(height)), F.array(leaves), upward)


def _siblings(nodes: Column, place: Column, fanout: int) -> Column:
    """Digests before and after the node at ``place`` (from 0) in its run of ``fanout``."""
    inside = place % fanout
    return F.struct(_joined(F.slice(nodes, place - inside + 1, inside)).alias("before"),
                    _joined(F.slice(nodes, place + 2, fanout - 1 - inside)).alias("after"))


def _exchange(parts: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: subtrees of ``span`` parts become subtrees of ``fanout`` times as many.

    Where a sibling subtree at the end of a tree has fewer parts, places beyond
    its end ask its parts in turn.
    """
    slots = parts.where(F.col("parts") > span).select(
        "tree", "part", "parts", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot"))
    first = (F.floor(F.col("part") / (span * fanout)) * fanout + F.col("slot")) * span
    asked = slots.withColumn("first", first).where("first < parts").select(
        "tree", "part", "slot", (F.col("first") + F.col("part") % span % F.least(F.lit(span), F.col("parts") - F.col("first")))
        .alias("partner"))
    sent = parts.select("tree", F.col("part").alias("partner"), "node")
    got = asked.join(sent, ["tree", "partner"]).groupBy("tree", "part").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "node"))), lambda s: s["node"]).alias("nodes"))
    own = F.floor(F.col("part") / span) % fanout
    return parts.join(got, ["tree", "part"], "left").select(
        "tree", "part", "parts", F.when(F.col("nodes").isNull(), F.col("node")).otherwise(F.sha2(_joined(F.col("nodes")), 256))
        .alias("node"), F.when(F.col("nodes").isNull(), F.col("proof")).otherwise(
            F.concat("proof", F.array(_siblings(F.col("nodes"), own.cast("int"), fanout)))).alias("proof"))


def _trees(leaves: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``row``, ``root`` and ``proof`` of leaves given as tree (not null), place, leaf and row."""
    height, size = 1, fanout
    while size * fanout <= PART:
        height, size = height + 1, size * fanout
    placed = sequence_within(leaves, ["tree"], ["place", "leaf"])
    member = F.struct((F.col("position") % size).cast("int").alias("at"), "leaf", "row")
    parts = written(placed.groupBy(
        "tree", F.floor(F.col("position") / size).alias("part"), F.ceil(F.col("group_rows") / size).alias("parts"))
        .agg(F.array_sort(F.collect_list(member), lambda a, b: a["at"] - b["at"]).alias("members")))
    levels = _levels(F.transform("members", lambda m: m["leaf"]), F.col("parts") == 1, fanout, height)
    upper = written(parts.select("tree", "part", "parts", F.element_at(levels, -1)[0].alias("node"),
                                 F.array().cast(f"array<{STEP}>").alias("proof")))
    most, span = upper.agg(F.max("parts")).first()[0] or 0, 1
    while span < most:
        upper, span = written(_exchange(upper, span, fanout)), span * fanout

    def lower(at: Column) -> Column:
        below = F.slice("levels", 1, F.size("levels") - 1)
        return F.transform(below, lambda nodes, k: _siblings(nodes, F.floor(at / F.pow(F.lit(fanout), k)).cast("int"), fanout))

    whole = parts.withColumn("levels", levels).join(upper.drop("parts"), ["tree", "part"])
    proven = F.transform("members", lambda m: F.struct(m["row"].alias("row"), F.concat(lower(m["at"]), "proof").alias("proof")))
    return whole.select("tree", F.col("node").alias("root"), F.explode(proven).alias("m")).select(
        "tree", "m.row", "root", "m.proof")


def manifest(rows: DataFrame, leaf: Column, group: Column, order: Column, fanout: int = 2) -> DataFrame:
    """The columns of ``rows``, each row's ``subroot``, ``root`` and ``proof``.

    Rows of a ``group`` ascend by ``order``, nulls first, then by leaf; groups ascend by their text in
    UTF-8, null first.  ``proof`` lists, from the leaf up to the root, the
    digests before and after the node in its run; both are empty where a node is
    alone.  Equal rows are leaves of their own.  Without rows the result is empty.
    """
    name = group.cast("string")
    # Null sorts before every name, the empty one included.
    tree = F.when(name.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), name))
    leaves = rows.select(F.struct("*").alias("row"), tree.alias("tree"), order.alias("place"), leaf.alias("leaf"))
    trees = written(_trees(leaves, fanout))
    subroots = trees.groupBy(F.col("tree").alias("place")).agg(F.min("root").alias("leaf"))
    top = _trees(subroots.select(F.lit("").alias("tree"), "place", "leaf", F.col("place").alias("row")), fanout).select(
        F.col("row").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above"))
    return trees.join(top, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the manifest's if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests from the leaf up, left to right."""
    return F.sha2(_joined(F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)
