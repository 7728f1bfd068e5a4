"""From raw documents to training batches, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a lost executor costs at
most one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gearshift.llm.components import written
from gearshift.llm.neardup import near_duplicates
from gearshift.llm.packing import byte_tokens, pack
from gearshift.llm.phrases import contamination
from gearshift.llm.queries import held_out
from gearshift.llm.secrets import blob_id, masked, secrets_by_document
from gearshift.llm.toxicity import toxicity, train
from gearshift.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), model)["score"].alias("score"))
    return scored.where("score < 0.5").select("row.*")


def by_row(docs: DataFrame, distinct: bool = False) -> DataFrame:
    """Rows as ``row``, with their text and a ``doc_id`` of their own: the given ids, or numbers where these repeat or are missing.

    With ``distinct``, one row of each id and text stays.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows
    if distinct:
        rows = rows.dropDuplicates(["doc_id", "text"])
    return written(rows.orderBy(F.asc_nulls_last("doc_id"), "text").withColumn("doc_id", F.monotonically_increasing_id()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs.

    Where ids repeat or are missing, rows are numbered in the order of their
    ids and judged by that number; of rows with the same id and text one stays.
    """
    rows = by_row(docs, distinct=True)
    copies = near_duplicates(rows, shingle=5).where("not kept").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word passage of any benchmark item, judged row by row."""
    items, rows = spark.read.parquet(f"{folder}/benchmark.parquet"), by_row(docs)
    leaks = contamination(rows, items).where("contaminated").select("doc_id")
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked and n_chars counted anew."""
    _, ledger = secrets_by_document(docs)
    hits = ledger.where(F.size("findings") > 0).select("blob", "findings")
    found = docs.select(F.struct("*").alias("row"), blob_id(F.col("text")).alias("blob")).join(hits, "blob", "left")
    text, hit = F.col("row.text"), F.col("findings").isNotNull()
    clean = found.select("row", F.when(hit, masked(text, F.col("findings"))).otherwise(text).alias("clean"), hit.alias("hit"))
    changed = {"text": F.col("clean"), "n_chars": F.when(
        F.col("hit"), F.char_length("clean").cast("long")).otherwise(F.col("row.n_chars"))}
    return clean.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Length bucket and training batch of every remaining document."""
    return pack(docs, byte_tokens(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; results go below the checkpoint folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
