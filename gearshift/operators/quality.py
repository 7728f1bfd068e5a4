"""Audit of collected listings: what cleaning drops and why, repeats and missing fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearshift.config import CleaningRules
from gearshift.operators.clean import coerce_listings
from gearshift.operators.ingest import bounded_broadcast
from gearshift.sources.tables import LISTING_COLUMNS

REASONS = ("no_date", "bad_year", "bad_price")


def drop_reason(rules: CleaningRules = CleaningRules()) -> Column:
    """The first rule that a typed listing fails, or null if it is kept."""
    year, price = F.col("year"), F.col("price")
    return (F.when(F.col("listing_date").isNull(), REASONS[0])
            .when(year.isNull() | ~year.between(rules.min_year, rules.current_year), REASONS[1])
            .when(price.isNull() | (price <= 0), REASONS[2]))


def _row_key() -> Column:
    """A 128-bit digest of the 18 raw values; null differs from every text."""
    return F.md5(F.concat(*[F.when(F.col(c).isNull(), F.lit("-")).otherwise(
        F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c))) for c in LISTING_COLUMNS]))


def dropped_listings(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Raw listings that cleaning drops, unchanged, with their ``drop_reason``."""
    kept_text = F.struct(*[F.col(c) for c in LISTING_COLUMNS]).alias("raw_listing")
    typed = coerce_listings(raw.select(*LISTING_COLUMNS, kept_text))
    return typed.withColumn("drop_reason", drop_reason(rules)).where("drop_reason is not null").select("raw_listing.*", "drop_reason")


def listing_quality_report(raw: DataFrame, provinces: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Per source and snapshot month: rows, repeats, rows kept and dropped by reason, and missing fields.

    ``raw`` holds the 18 text columns.  Rows without a snapshot date form a month of
    their own, null.  Equal rows agree in every count, so they are first brought
    together by a digest, combined before the shuffle, and counted once with
    their number.
    """
    typed = coerce_listings(raw.select(*LISTING_COLUMNS, _row_key().alias("row_key")))
    known = bounded_broadcast(provinces.select(F.col("province").alias("known_province")).distinct())
    faults = {
        **{f"{reason}_count": F.col("reason") == reason for reason in REASONS},
        "missing_km_count": F.col("km").isNull(),
        "missing_engine_count": F.col("engine_cc").isNull() | (F.col("engine_cc") == 0),
        "unknown_province_count": F.col("known_province").isNull(),
    }
    judged = typed.withColumn("reason", drop_reason(rules)).join(known, F.col("province") == F.col("known_province"), "left")
    rows = judged.select("source", F.last_day("snapshot_date").alias("snapshot_month"), "row_key",
                         F.col("reason").isNull().alias("kept_count"), *[fault.alias(name) for name, fault in faults.items()])
    names = ["kept_count", *faults]
    alike = rows.groupBy("source", "snapshot_month", "row_key", *names).agg(F.count(F.lit(1)).alias("n"))
    return alike.groupBy("source", "snapshot_month").agg(
        F.sum("n").alias("listings_count"), F.sum(F.col("n") - 1).alias("repeated_count"),
        *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in names])
