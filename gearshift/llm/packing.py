"""Training batches with little padding, from optimal length buckets.

A dynamic program over the global histogram of lengths chooses at most
``buckets`` upper bounds so that padding every document to its bucket's bound
wastes the fewest tokens.  Inside a bucket, batches take as many documents as
fit the token budget at that bound.

The histogram has one row per exact length up to 256 and 128 per doubling
above, so it stays below 4,000 rows for any input; each row's bound is the
longest length that occurs in it.  Batches are numbered in
pieces of about ``PIECE`` documents, so no task orders a whole bucket; each
piece may end with one part-filled batch.  A document longer than the budget
is a batch of its own.  Null and empty texts hold only the end token.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

PIECE = 50_000


def byte_tokens(text: Column) -> Column:
    """Length under a byte-level vocabulary: one token per UTF-8 byte and an end token."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def rounded(length: Column) -> Column:
    """A length rounded up to eight significant bits."""
    step = F.greatest(F.pow(F.lit(2.0), F.floor(F.log2(length.cast("double"))) - 7), F.lit(1.0)).cast("long")
    return F.when(length < 256, length).otherwise((F.floor((length + step - 1) / step) * step).cast("long"))


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds that minimise padding.

    ``lengths`` ascend; ``counts`` and ``totals`` are the documents and true
    tokens at each.
    """
    n = len(lengths)
    if n == 0:
        return []
    many, tokens = np.append(0, np.cumsum(counts, dtype=float)), np.append(0, np.cumsum(totals, dtype=float))
    waste, back = np.append(0, np.full(n, np.inf)), []
    for _ in range(min(buckets, n)):
        following, source = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for end in range(1, n + 1):
            cost = waste[:end] + lengths[end - 1] * (many[end] - many[:end]) - (tokens[end] - tokens[:end])
            source[end] = int(np.argmin(cost))
            following[end] = cost[source[end]]
        back.append(source)
        waste = following
    bounds, end = [], n
    for source in reversed(back):
        bounds.append(int(lengths[end - 1]))
        end = source[end]
    return bounds[::-1]


def pack(docs: DataFrame, length: Column, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """Per document: doc_id, n_tokens, bucket, padded_length, batch and place in the batch.

    ``length`` is the token count as an expression over ``docs``, at least 1.
    """
    sized = docs.select("doc_id", length.cast("long").alias("n_tokens"))
    histogram = (sized.groupBy(rounded(F.col("n_tokens")).alias("length"))
                 .agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"), F.max("n_tokens").alias("longest"))
                 .orderBy("length").toPandas())
    bounds = bucket_bounds(*(histogram[c].to_numpy() for c in ("longest", "n", "tokens")), buckets)
    edges = np.searchsorted(bounds, histogram["longest"]) if bounds else np.zeros(0, int)
    sizes = np.bincount(edges, weights=histogram["n"], minlength=len(bounds)) if bounds else []
    bucket, padded, room, pieces = F.lit(0), F.lit(1), F.lit(1), F.lit(1)
    for k in reversed(range(len(bounds))):
        inside = F.col("n_tokens") <= bounds[k]
        bucket = F.when(inside, k).otherwise(bucket)
        padded = F.when(inside, bounds[k]).otherwise(padded)
        room = F.when(inside, max(1, budget // bounds[k])).otherwise(room)
        pieces = F.when(inside, int(sizes[k]) // PIECE + 1).otherwise(pieces)
    placed = sized.select("doc_id", "n_tokens", bucket.alias("bucket"), padded.cast("long").alias("padded_length"),
                          room.alias("room"), F.pmod(F.xxhash64("doc_id"), pieces).alias("piece"))
    rank = F.expr("row_number() over (partition by bucket, piece order by doc_id, n_tokens)") - 1
    return placed.withColumn("rank", rank).select(
        "doc_id", "n_tokens", "bucket", "padded_length",
        F.format_string("%02d-%06d-%06d", "bucket", "piece", F.floor(F.col("rank") / F.col("room"))).alias("batch"),
        F.pmod("rank", "room").cast("int").alias("place"))
