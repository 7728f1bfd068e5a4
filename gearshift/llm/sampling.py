"""Bounded samples of rows for fitting models on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def hashed_rows(table: DataFrame, key: str, size: int) -> DataFrame:
    """One row for each of up to ``size`` values of ``key``, chosen by a hash; rows without a key are left out.

    The keys are chosen alone, so that no partition sends whole rows which the sample doesn't need.
    """
    chosen = table.select(key).where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(size).distinct()
    return table.join(F.broadcast(chosen), key).dropDuplicates([key])


def labelled_texts(docs: DataFrame, labels: DataFrame, values: list, sample: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and labels of up to ``sample`` documents for each of ``values``, chosen by a hash of doc_id.

    ``labels`` has doc_id and label.  Only the chosen ids go to the executors
    and only their texts come back, one per id and label; null texts are left out.
    """
    chosen = None
    for value in values:
        part = labels.where(F.col("label") == F.lit(value)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return pa.array([], pa.string()), np.zeros(0, object)
    return _texts_of(docs, chosen)


def texts_of_every_label(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[pa.Array, np.ndarray]:
    """The same for every label that occurs, however many there are."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    return _texts_of(docs, labels.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample))


def _texts_of(docs: DataFrame, chosen: DataFrame) -> tuple[pa.Array, np.ndarray]:
    table = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
             .where("text is not null").dropDuplicates(["doc_id", "label"]).toArrow()
             .sort_by([("doc_id", "ascending"), ("label", "ascending")]))
    texts = table["text"].combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return texts, table["label"].to_numpy()
