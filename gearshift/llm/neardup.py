"""Near-duplicate texts by a chosen-path similarity join over word shingles.

Two texts are linked if their sets of distinct ``SHINGLE``-word runs overlap
by at least ``PERCENT`` percent of the union (Jaccard similarity).

* Texts with equal sets are merged first, so exact copies cost one row.
* Every set is reduced to ``TREES * DEPTH`` minwise tokens.  Two sets agree on
  a token with a probability equal to their similarity.
* Each of ``TREES`` independent trees branches the sets by one token per
  level.  A node of at most ``LEAF`` sets is compared exhaustively, a larger
  one branches on.  A node still too large at the last level is a crowd: its
  sets agree on all its tokens.  They are compared with the node's pivot,
  another one in each tree, which joins most groups of near copies.
* Where that leaves a crowd with several groups, all its sets of different
  groups are compared, in blocks that return only a forest of true links.
* A pair of similarity 0.8 meets in one tree with probability 0.41 or more,
  in 16 trees with probability above 0.999, however large its nodes are.
* Outside crowds, only pairs whose tokens make the threshold plausible are
  confirmed, and only while they would still join two groups.  Every link is
  confirmed on the full sets.

Null texts and texts without words have an empty set and are linked with
nothing.  Repeated ids are treated as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.components import connected_components
from gearshift.llm.text import NOT_SPACE, bounded_slices, find_words, hash_shingles, hash_words, mix, text_bytes
from gearshift.session import checkpoint_base, ship_package

PERCENT = 80
TREES, DEPTH = 16, 4
TOKENS = TREES * DEPTH
LEAF = 16
#: Sets and shingles in one block of a crowd, about; a task compares two blocks.
BLOCK_SETS, BLOCK_ITEMS = 512, 1 << 20
#: Smallest share of equal tokens that a pair needs to be confirmed: five standard deviations below the threshold.
PLAUSIBLE = 0.55
SKETCH = "struct<size: bigint, low: bigint, high: bigint, tokens: array<int>>"


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text's begin."""
    data, offsets = text_bytes(column)
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    runs, begin = hash_shingles(hash_words(data, starts, ends), first, size)
    for a, b in zip(begin[:-1], begin[1:]):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[begin[:-1][begin[:-1] < len(runs)]] = True
    return runs[new], np.append(0, np.cumsum(new))[begin]


def _minwise(items: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One token per bin of the hash range: the smallest hash that falls into it.

    A bin without any borrows from another one, chosen by a fixed sequence for
    each bin, which keeps the chance of agreement equal to the similarity.
    """
    rows = len(begin) - 1
    bins = (items >> np.uint64(64 - TOKENS.bit_length() + 1)).astype(np.int64)
    owner = np.repeat(np.arange(rows), np.diff(begin))
    slot = owner * TOKENS + bins
    lead = np.ones(len(items), bool)
    lead[1:] = slot[1:] != slot[:-1]
    tokens, filled = np.zeros(rows * TOKENS, np.int32), np.zeros(rows * TOKENS, bool)
    tokens[slot[lead]] = items[lead].astype(np.uint32).view(np.int32)
    filled[slot[lead]] = True
    tokens, filled = tokens.reshape(rows, TOKENS), filled.reshape(rows, TOKENS)
    raw, have = tokens.copy(), filled.copy()
    some = filled.any(axis=1)
    row, col = np.nonzero(~filled & some[:, None])
    attempt = 1
    while len(row):
        source = (mix((col * 1_000 + attempt).astype(np.uint64)) % np.uint64(TOKENS)).astype(np.int64)
        found = have[row, source]
        tokens[row[found], col[found]] = raw[row[found], source[found]]
        row, col, attempt = row[~found], col[~found], attempt + 1
    return tokens


def sketch(text: Column, size: int) -> Column:
    """Set size, a 128-bit digest of the set, and its minwise tokens."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for part in bounded_slices(column, 1 << 20):
                items, begin = shingle_sets(part, size)
                sums = np.zeros((3, len(items) + 1), np.uint64)
                np.cumsum(mix(items), out=sums[0, 1:])
                np.cumsum(mix(items ^ np.uint64(0x5DEECE66D)), out=sums[1, 1:])
                low, high = (s[begin[1:]] - s[begin[:-1]] for s in sums[:2])
                flat = pa.array(_minwise(items, begin).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * TOKENS), flat)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(begin)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), lists],
                    ["size", "low", "high", "tokens"]))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(run, SKETCH).asNondeterministic()(text)


def full_set(text: Column, size: int) -> Column:
    """The whole shingle set as sorted 64-bit hashes in one binary value."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for part in bounded_slices(column, 1 << 20):
                items, begin = shingle_sets(part, size)
                out += [items[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
            yield pa.array(out, pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def _similar(left: Column, right: Column, percent: int) -> Column:
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(run, "boolean")(left, right)


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of links that join the same rows as a symmetric link matrix does, at most one per row."""
    left, right, seen = [], [], np.zeros(len(linked), bool)
    for root in range(len(linked)):
        reached = [] if seen[root] else [root]
        seen[root] = True
        while reached:
            row = reached.pop()
            new = np.flatnonzero(linked[row] & ~seen)
            seen[new] = True
            left += [row] * len(new)
            right += new.tolist()
            reached += new.tolist()
    return np.array(left, int), np.array(right, int)


def shared_items(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many items each of the sets ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has[left] @ has[right].T
    return shared


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["items"]]
        size = np.array([len(x) for x in sets])
        left, right = (np.flatnonzero(block == table[c][0].as_py()) for c in ("low", "high"))
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(left) and len(right):
            shared = shared_items(sets, left, right).astype(np.int64)
            linked[np.ix_(left, right)] = 100 * shared >= percent * (size[left][:, None] + size[right] - shared)
        a, b = _forest(linked | linked.T)
        return pa.table({"a": ids[a], "b": ids[b]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def crowd_blocks(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets of crowds that hold several groups, once for each pair of blocks (node, low, high) to compare.

    ``crowds`` has node, id and size, ``groups`` id and component of linked
    sets.  A group that fills blocks of its own isn't compared with itself.
    """
    member = crowds.join(groups, "id", "left").select("node", "id", "size", F.coalesce("component", "id").alias("own"))
    part = member.groupBy("node", "own").agg(F.count("*").alias("n"), F.sum("size").alias("items"))

    def pieces(n: str, items: str) -> Column:
        return F.greatest(F.ceil(F.col(n) / BLOCK_SETS), F.ceil(F.col(items) / BLOCK_ITEMS))

    part = part.withColumn("alone", pieces("n", "items") > 1)
    rest = F.when(~F.col("alone"), F.col("n")), F.when(~F.col("alone"), F.col("items"))
    node = (part.groupBy("node").agg(F.count("*").alias("groups"), F.sum(rest[0]).alias("n"), F.sum(rest[1]).alias("items"))
            .where("groups > 1").select("node", pieces("n", "items").alias("mixed")))
    plan = part.join(node, "node").select(
        "node", "own", F.when(F.col("alone"), F.col("own")).alias("only"),
        F.when(F.col("alone"), pieces("n", "items")).otherwise(F.col("mixed")).alias("pieces"))
    piece = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")
    label = F.xxhash64("only", "piece")
    blocks = (plan.select("node", "only", "pieces").distinct().select("node", "only", piece)
              .groupBy("node").agg(F.collect_list(F.struct("only", label.alias("block"))).alias("blocks")))
    placed = (member.join(plan, ["node", "own"]).withColumn("piece", F.pmod(F.xxhash64("id"), "pieces"))
              .select("node", "id", "only", label.alias("block")).join(blocks, "node"))
    others = F.filter("blocks", lambda other: F.coalesce(other["only"] != F.col("only"), F.lit(True)))
    return (placed.select("node", "id", "block", F.explode(F.transform(others, lambda other: other["block"])).alias("other"))
            .select("node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "block"))


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b), a < b, that meet in a leaf or with a pivot, and the node and id of all sets in crowds.

    ``sets`` has id and tokens.
    """
    tree = F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("tokens", t * DEPTH + 1, DEPTH))).alias("tree", "own")
    level = sets.select("id", tree).select("id", "own", F.xxhash64("tree", F.col("own")[0]).alias("node"))
    pairs = None
    for depth in range(1, DEPTH + 1):
        nodes = (level.groupBy("node").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", "node")).alias("pivot"))
                 .where("n > 1"))
        level = level.join(nodes, "node").checkpoint()
        small = level.where(F.col("n") <= LEAF).select("node", "id")
        met = (small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), "node")
               .where("a < b").select("a", "b"))
        if depth == DEPTH:
            rest = level.where((F.col("n") > LEAF) & (F.col("id") != F.col("pivot")))
            met = met.unionByName(rest.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")))
            crowds = level.where(F.col("n") > LEAF).select("node", "id")
        else:
            level = level.where(F.col("n") > LEAF).select(
                "id", "own", F.xxhash64("node", F.col("own")[depth]).alias("node"))
        pairs = met if pairs is None else pairs.unionByName(met)
    return pairs.distinct(), crowds


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = PERCENT) -> DataFrame:
    """Per doc_id: n_shingles, component_id (smallest linked doc_id) and kept (it is that document).

    ``docs`` has doc_id and text; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_base(spark)
    docs = docs.select("doc_id", "text")
    sketched = docs.select("doc_id", sketch(F.col("text"), shingle).alias("s")).select("doc_id", "s.*").checkpoint()
    filled = sketched.where("size > 0")
    sets = (filled.groupBy("size", "low", "high").agg(F.min_by(F.struct("doc_id", "tokens"), "doc_id").alias("m"))
            .select("size", "low", "high", F.col("m.doc_id").alias("id"), "m.tokens").checkpoint())

    tokens_a = sets.select(F.col("id").alias("a"), F.col("size").alias("sa"), F.col("tokens").alias("ta"))
    tokens_b = sets.select(F.col("id").alias("b"), F.col("size").alias("sb"), F.col("tokens").alias("tb"))
    equal = F.aggregate(F.zip_with("ta", "tb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs, crowds = candidate_pairs(sets.select("id", "tokens"))
    likely = (pairs.join(tokens_a, "a").join(tokens_b, "b")
              .where(F.least("sa", "sb") * 100 >= F.greatest("sa", "sb") * percent)
              .select("a", "b", equal.alias("equal")).where(F.col("equal") >= PLAUSIBLE * TOKENS).checkpoint())

    def full_sets(ids: DataFrame) -> DataFrame:
        return (docs.join(ids.distinct(), "doc_id").dropDuplicates(["doc_id"])
                .select("doc_id", full_set(F.col("text"), shingle).alias("items")).checkpoint())

    full = full_sets(likely.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = full.select(F.col("doc_id").alias("a"), F.col("items").alias("ia"))
        b = full.select(F.col("doc_id").alias("b"), F.col("items").alias("ib"))
        return (pairs.select("a", "b").join(a, "a").join(b, "b")
                .where(_similar(F.col("ia"), F.col("ib"), percent)).select("a", "b").checkpoint())

    # One link per document joins most groups; the other pairs matter only between groups.
    good = likely.where(F.col("equal") * 100 >= percent * TOKENS)
    first = confirmed(good.groupBy("b").agg(F.min("a").alias("a")))
    groups = connected_components(first)
    group_a = groups.select(F.col("id").alias("a"), F.col("component").alias("ga"))
    group_b = groups.select(F.col("id").alias("b"), F.col("component").alias("gb"))
    open_pairs = (likely.join(group_a, "a", "left").join(group_b, "b", "left")
                  .where("coalesce(ga, a) <> coalesce(gb, b)"))
    groups = connected_components(first.unionByName(confirmed(open_pairs)))

    compared = crowd_blocks(crowds.join(sets.select("id", "size"), "id"), groups).checkpoint()
    if not compared.isEmpty():
        items = full_sets(compared.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
        links = (compared.join(items, "id").groupBy("node", "low", "high")
                 .applyInArrow(_block_links(percent), "a long, b long").checkpoint())
        known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.unionByName(links))

    classes = (sets.join(groups, "id", "left")
               .select("size", "low", "high", F.coalesce("component", "id").alias("component_id")))
    found = sketched.join(classes, ["size", "low", "high"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))
