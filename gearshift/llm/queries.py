"""Named corpus queries: each reads the tables of a folder and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gearshift.llm import language, secrets, toxicity as tox
from gearshift.llm.covertree import near_vectors
from gearshift.llm.neardup import near_duplicates
from gearshift.llm.packing import byte_tokens, pack
from gearshift.llm.phrases import contamination
from gearshift.llm.pieces import round_trip
from gearshift.llm.sampling import hashed_rows
from gearshift.llm.urls import shown_labels, url_verdicts
from gearshift.llm.warc import read_archives, write_archives
from gearshift.session import checkpoint_base, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """One document in five, by a hash of its id, is kept out of every fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, decision and toxic spans of every document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = tox.train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         tox.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten-word passages of benchmark items."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, access keys, long hexadecimal strings and private keys in every document."""
    found = secrets.secrets_with_ledger(_table(spark, folder, "documents"), f"{work_dir(spark, 'secrets')}/ledger")
    kinds = F.transform("findings", lambda f: f["kind"])
    count = [(F.size("findings") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
             for kind in ("assign", "access", "hex")]
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *count, F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("findings")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket and training batch of every document, in byte-level tokens."""
    return pack(_table(spark, folder, "documents"), byte_tokens(F.col("text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, folder, "documents")
    net = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.language(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def page_verdicts(spark: SparkSession, folder: str, sample: int = 100_000) -> DataFrame:
    """Whether to allow or block every page by its URL.

    Rules are mined from up to ``sample`` pages, chosen by a hash and labelled by what they show.
    """
    checkpoint_base(spark)
    pages = _table(spark, folder, "pages")
    return url_verdicts(pages, shown_labels(hashed_rows(pages, "page_id", sample)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    archives = f"{work_dir(spark, 'archives')}/warc"
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark.read.format("binaryFile").load(archives), with_payload=False).drop("url", "payload")


def tokenized_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from these.

    ``model_path`` names a SentencePiece model that the driver can read; by default it is the merge-type one of
    the folder in TOKENIZER_DIR.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = _table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("found.ids", " "), 256).alias("ids_sha256"),
                        F.sha2("found.text", 256).alias("decoded_sha256"))
