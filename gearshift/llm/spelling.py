"""Spelling variants: words that differ by one inserted, deleted or replaced character.

All words form a trie, and all reversed words another.  Every node of both has a
number, so that a pair of numbers, one for the characters before a position
and one for those after it, stands for a word with a gap.  Two words that share
the pair around a skipped character differ by that replacement; a word whose
pair around an empty gap is the pair around another's skipped character lacks
just that character.  Joining equal pairs finds every such neighbour and no other.

Where a character repeats, deleting any of its run gives the same word; only
the last one counts then, so no neighbour is counted twice.  A pair is shared by at
most one word for each character of the alphabet, and these words are never
paired up one by one: each takes the count and the best of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.components import written
from gearshift.session import ship_package

RUN = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What a word puts into a pair: nothing, a skipped character, or the last skipped character of its run.
WHOLE, SKIPPED, LAST = 0, 1, 2


def text_words(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``word`` of every run of letters in the whole texts, A-Z taken as a-z; null and empty texts have none."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(RUN), F.lit(0))
    return docs.select(key, F.explode(runs).alias("word"))


def frequent_words(words: DataFrame, length: int = 5, times: int = 3) -> DataFrame:
    """``word`` and its count ``n``, for words of at least ``length`` characters that occur ``times`` times or more."""
    return (words.where(F.char_length("word") >= length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= times))


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    short = min(len(a), len(b))
    if a[:short] == b[:short]:
        return short
    return next(k for k in range(short) if a[k] != b[k])


def _border_nodes(ends: list[tuple[str, str]]) -> list[tuple[str, list[int]]]:
    """For each piece of the sorted words, given by its first and last word, the path into it from the piece before.

    That path has nodes on both sides of the border; they get negative numbers,
    the same ones at every border that a node spans.
    """
    borders, count = [("", [])], 0
    for (_, before), (first, _) in zip(ends, ends[1:]):
        depth = _shared(before, first)
        path, nodes = borders[-1]
        known = min(_shared(path, first[:depth]), len(nodes))
        fresh = [-(count + k + 1) for k in range(depth - known)]
        count += len(fresh)
        borders.append((first[:depth], nodes[:known] + fresh))
    return borders


def trie_nodes(words: DataFrame, path: Column, name: str) -> DataFrame:
    """``id`` of every word and ``name``, the numbers of the trie nodes on its path: the root, 0, then one per character.

    ``path`` is the word or its reverse.  The sorted words are cut into even
    pieces, so that a beginning which most words share spreads over many tasks;
    each task numbers the nodes of its piece while it holds one path.  The
    first and last words of the pieces, two a partition, pass through the driver.
    """
    ship_package(words.sparkSession)
    pieces = written(words.select("id", path.alias("path")).repartitionByRange("path")
                     .withColumn("piece", F.spark_partition_id()))
    ends = pieces.groupBy("piece").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("piece").collect()
    borders = _border_nodes([(r["first"], r["last"]) for r in ends]) + [("", [])]
    into = {r["piece"]: (borders[k], borders[k + 1]) for k, r in enumerate(ends)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, count, before, nodes = None, 0, "", []
        for batch in batches:
            out = []
            for piece, word in zip(batch["piece"].to_pylist(), batch["path"].to_pylist()):
                if piece != now:
                    now, count, (before, nodes) = piece, piece << 40, into[piece][0]
                depth = _shared(before, word)
                nodes = nodes[:depth]
                onward, onward_nodes = into[piece][1]
                nodes += onward_nodes[depth:_shared(onward, word)]
                fresh = len(word) - len(nodes)
                nodes += range(count + 1, count + fresh + 1)
                count, before = count + fresh, word
                out.append([0, *nodes])
            yield pa.record_batch({"id": batch["id"], name: pa.array(out, pa.list_(pa.int64()))})

    return (pieces.repartition("piece").sortWithinPartitions("piece", "path")
            .mapInArrow(run, f"id long, {name} array<long>"))


def _pairs(words: DataFrame) -> DataFrame:
    """Node pairs around every gap of every word: before, after, id and kind."""
    both = trie_nodes(words, F.col("word"), "forward").join(
        trie_nodes(words, F.reverse("word"), "backward"), "id").join(words.select("id", "word"), "id")
    size = F.size("forward") - 1
    letters = F.split("word", "")

    def around(k: Column, skip: int, kind: Column) -> Column:
        return F.struct(F.get("forward", k).alias("before"), F.get("backward", size - k - skip).alias("after"), kind.alias("kind"))

    whole = F.transform(F.sequence(F.lit(0), size), lambda k: around(k, 0, F.lit(WHOLE)))
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda k: around(k, 1, F.when(
        F.get("letters", k).eqNullSafe(F.get("letters", k + 1)), SKIPPED).otherwise(LAST)))
    return both.withColumn("letters", letters).select("id", F.inline(F.concat(whole, skipped)))


def _near(words: DataFrame) -> DataFrame:
    """``id``, number of near words and smallest id among them, for words that have any."""
    groups = _pairs(words).groupBy("before", "after").agg(F.collect_list(F.struct("id", "kind")).alias("members")).where(
        F.size("members") > 1)

    def others(m: Column) -> Column:
        return F.filter("members", lambda o: (o["id"] != m["id"]) & F.when(m["kind"] == WHOLE, o["kind"] == LAST).when(
            o["kind"] == WHOLE, m["kind"] == LAST).otherwise(True))

    found = groups.select(F.explode(F.transform("members", lambda m: F.struct(
        m["id"].alias("id"), F.transform(others(m), lambda o: o["id"]).alias("near")))).alias("m"))
    return found.select("m.id", F.size("m.near").alias("n_near"), F.array_min("m.near").alias("best")).where(
        "n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word, given with its count ``n``.

    The form of a word is its near word of largest count, ties going to the
    first in code-point order, if that count is at least ``ratio`` times its own;
    else it is null.  The root is where forms lead in the end.  Words that
    repeat, and those without a count, are left out; without words the result is empty.
    """
    # Ids ascend from the most frequent word, so the smallest id among near words is the best form.
    ranked = written(words.where("word <> '' and n is not null").dropDuplicates(["word"]).orderBy(F.desc("n"), "word")
                     .select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    forms = ranked.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    known = written(ranked.join(_near(ranked), "id", "left").join(forms, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("best", "form", "form_n")]))
    # Counts grow from form to form, so each pass doubles how far the links reach until all end at a root.
    links = known.where("best is not null").select("id", F.col("best").alias("root"))
    while True:
        further = links.join(links.select(F.col("id").alias("root"), F.col("root").alias("beyond")), "root", "left")
        links = written(further.select("id", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            break
    roots = links.select("id", "root").join(ranked.select(F.col("id").alias("root"), F.col("word").alias("last")), "root")
    return known.join(roots.select("id", "last"), "id", "left").select(
        "word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
