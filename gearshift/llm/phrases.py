"""Benchmark passages in training text, found through a positional inverted index.

A word is a run of ASCII letters and digits and of non-ASCII characters, A-Z
taken as a-z.  A window is ``WINDOW`` consecutive words of a benchmark item; a
shorter item is one window.

1. Words are counted over all documents, and every window names its two
   rarest words: its search terms.
2. The index stores a posting for each occurrence of a search term: document,
   position, and the words next to it.
3. Each posting is moved back by the term's offset in the item, so that the
   occurrences which belong to one passage agree on where the item would
   begin.  The lists of both terms are intersected on that place.
4. The stored neighbours confirm the other words of the window.  Alignments
   that hold both rare terms but no whole window are proximity matches.

Everything runs as DataFrame operations.  Null and empty texts have no words
and match nothing; an item without words is never found.  Rows that repeat a
doc_id are reported with their matches taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gearshift.session import work_dir

WINDOW = 10
#: Search terms are sent to every task up to this number; more of them are joined by a shuffle.
BROADCAST_TERMS = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_count(text: Column) -> Column:
    """Number of words of a text, without changing its case."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.size(F.array_remove(parts, "")).cast("long")


def _equal_run(left: Column, right: Column) -> Column:
    """How many leading words two lists have in common."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def _before(tokens: Column, at: Column, reach: int) -> Column:
    """Up to ``reach`` words before position ``at`` (from 0), nearest first."""
    return F.reverse(F.slice(tokens, F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach))))


def search_terms(counts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The two rarest words of every window of ``items`` (item_id, text), with their surroundings.

    ``counts`` has word and n.
    """
    listed = (items.select("item_id", words(F.col("text")).alias("tokens")).where("size(tokens) > 0").distinct()
              .withColumn("item", F.xxhash64("item_id", "tokens"))
              .withColumn("need", F.least(F.size("tokens"), F.lit(window))))
    placed = listed.select("item", F.posexplode("tokens").alias("offset", "word")).join(counts, "word", "left")
    ranked = placed.select("item", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset").alias("rank"))
    by_item = ranked.groupBy("item").agg(F.array_sort(F.collect_list(
        F.struct(F.col("rank.offset").alias("offset"), F.col("rank.n").alias("n")))).alias("ranks"))
    windows = listed.join(by_item, "item").select(
        "item", "item_id", "tokens", "need", "ranks", F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("need")))
        .alias("start"))
    rarest = F.slice(F.array_sort(F.transform(
        F.slice("ranks", F.col("start") + 1, F.col("need")), lambda r: F.struct(r["n"], r["offset"]))), 1, 2)
    chosen = windows.select("item", "item_id", "tokens", "need", F.explode(rarest).alias("r")).select(
        "item", "item_id", "tokens", "need", F.col("r.offset").alias("offset")).distinct()
    return chosen.select(
        "item", "item_id", "need", "offset", F.col("tokens")[F.col("offset")].alias("word"),
        _before(F.col("tokens"), F.col("offset"), window - 1).alias("item_before"),
        F.slice("tokens", F.col("offset") + 2, window - 1).alias("item_after"))


def build_index(docs: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Postings (word, doc_id, position, before, after) of the words in ``terms`` over all of ``docs``.

    Few terms go to every task.  More of them meet the documents' words in a
    shuffle that carries numbers only; texts are then cut at the places found.
    """
    wanted = terms.select("word").distinct()
    texts = docs.select("doc_id", words(F.col("text")).alias("tokens"), F.xxhash64("doc_id", "text").alias("row"))
    if wanted.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS:
        placed = texts.select("doc_id", "tokens", F.posexplode("tokens").alias("position", "word")).join(F.broadcast(wanted), "word")
    else:
        found = (texts.select("row", F.posexplode("tokens").alias("position", "word")).join(wanted, "word", "left_semi")
                 .groupBy("row").agg(F.collect_set("position").alias("places")))
        placed = texts.join(found, "row").select("doc_id", "tokens", F.explode("places").alias("position")).withColumn(
            "word", F.get("tokens", "position"))
    return placed.select(
        "word", "doc_id", "position", _before(F.col("tokens"), F.col("position"), window - 1).alias("before"),
        F.slice("tokens", F.col("position") + 2, window - 1).alias("after"))


def find_passages(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Alignments (doc_id, item_id, spans) of both rare terms; ``spans`` are the word ranges of whole windows."""
    left, right = _equal_run(F.col("before"), F.col("item_before")), _equal_run(F.col("after"), F.col("item_after"))
    aligned = index.join(terms, "word").select(
        "doc_id", "item", "item_id", "need", "offset", "position", (F.col("position") - F.col("offset")).alias("begin"),
        left.alias("left"), right.alias("right"))
    span = F.when(F.col("left") + F.col("right") + 1 >= F.col("need"), F.struct(
        (F.col("position") - F.col("left")).alias("start"), (F.col("position") + F.col("right") + 1).alias("end")))
    return (aligned.groupBy("doc_id", "item", "item_id", "begin", "need")
            .agg(F.count_distinct("offset").alias("terms"), F.collect_set(span).alias("spans"))
            .where("terms >= least(need, 2)").select("doc_id", "item_id", "spans"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside found windows), n_items, items_sha256, contaminated, n_near.

    ``docs`` has doc_id and text, ``items`` item_id and text.  ``n_near``
    counts items of which only the two rare terms of a window stand at their
    distance.  The index is written to the session's checkpoint folder.
    """
    spark = docs.sparkSession
    counts = (docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n")))
    folder = work_dir(spark, "phrase-index")
    search_terms(counts, items, window).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    build_index(docs, terms, window).write.parquet(f"{folder}/postings")
    found = find_passages(spark.read.parquet(f"{folder}/postings"), terms)

    whole = F.size("spans") > 0
    per_doc = found.groupBy("doc_id").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(whole, F.col("item_id").cast("string")))).alias("items"),
        F.collect_set(F.when(~whole, F.col("item_id").cast("string"))).alias("near"))
    # Spans in order of their start: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                              (s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["start"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    hits = per_doc.select("doc_id", covered.alias("hit"), "items",
                          F.size(F.array_except("near", "items")).cast("long").alias("near"))
    none = F.lit(0).cast("long")
    names = F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>")))
    return (docs.select("doc_id", word_count(F.col("text")).alias("n_words")).join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("hit", none).alias("n_hit"),
                    F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(names, 256).alias("items_sha256"),
                    (F.coalesce("hit", none) > 0).alias("contaminated"), F.coalesce("near", none).alias("n_near")))
