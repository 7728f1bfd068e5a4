"""Scans and sinks: raw listings as text, stored stages, and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns every raw listing table must carry (snapshot_date is optional).
REQUIRED_COLUMNS = (
    "listing_date", "source", "brand", "model", "year", "km", "engine_cc", "price",
    "region", "province", "seller_type", "is_2stroke", "condition_score", "has_documents",
)

# The collected listing record, in stored column order.
LISTING_COLUMNS = (
    "listing_date", "snapshot_date", "source", "brand", "model", "year", "km", "engine_cc",
    "price", "region", "province", "seller_type", "is_2stroke", "condition_score",
    "has_documents", "url", "archive_url", "source_page",
)

PROVENANCE_COLUMNS = ("url", "archive_url", "source_page")

LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def read_table(spark: SparkSession, path: str, fmt: str | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored stage as Parquet (default) or headed CSV.

    CSV is read as text unless a schema is given; Parquet keeps its own types.
    """
    fmt = _format_of(path, fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return reader.format(fmt).load(path)


def check_required(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail with one error naming every missing required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError("missing required listing columns: " + ", ".join(missing))
    return df


def read_listings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw collected listings with every column as text.

    Checks that the required columns exist (extra columns pass through) and
    leaves values and repeats untouched.
    """
    df = read_table(spark, path, fmt)
    check_required(df)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def empty_listings(spark: SparkSession) -> DataFrame:
    """An empty collection, for a store that does not exist yet."""
    return spark.createDataFrame([], LISTING_SCHEMA)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a stage; CSV gets a header and empty fields for missing values."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("escape", "\"").option("emptyValue", "").csv(path)
    else:
        writer.format(fmt).save(path)
    return path
