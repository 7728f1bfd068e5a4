"""From raw collected text to the clean listing fact table.

``clean_listings`` = ``coerce_listings`` -> ``valid_listings`` ->
``listing_features`` -> ``seasonal_features``.  All four are narrow
projections and filters: no shuffle, one whole-stage-codegen span, and the
scan reads only the listing columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearshift.config import CleaningRules
from gearshift.functions.parse import iso_date, norm_text, to_number, yes_flag
from gearshift.sources.tables import LISTING_COLUMNS

NUMBER_COLUMNS = ("year", "km", "engine_cc", "price", "condition_score")
DATE_COLUMNS = ("listing_date", "snapshot_date")
TEXT_COLUMNS = ("source", "brand", "model", "region", "province", "seller_type")
FLAG_COLUMNS = ("is_2stroke", "has_documents")

SEASON_ORDER = ("winter", "spring", "summer", "autumn")


def coerce_listings(raw: DataFrame) -> DataFrame:
    """Type every listing column; bad dates and numbers become null.

    A missing ``snapshot_date`` column is added as null.  Columns other than
    the 18 listing columns pass through unchanged after them.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    if "snapshot_date" not in types:
        raw = raw.withColumn("snapshot_date", F.lit(None).cast("string"))
        types["snapshot_date"] = raw.schema["snapshot_date"].dataType
    out = []
    for c in LISTING_COLUMNS:
        if c not in types:
            out.append(F.lit(None).cast("string").alias(c))
        elif c in NUMBER_COLUMNS:
            out.append(to_number(c, types[c]).alias(c))
        elif c in DATE_COLUMNS:
            out.append(iso_date(c, types[c]).alias(c))
        elif c in TEXT_COLUMNS:
            out.append(norm_text(c).alias(c))
        elif c in FLAG_COLUMNS:
            out.append(yes_flag(c, types[c]).alias(c))
        else:
            out.append(F.col(c))
    extra = [F.col(c) for c in raw.columns if c not in LISTING_COLUMNS]
    return raw.select(*out, *extra)


def valid_listings(typed: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Keep rows with a date, a plausible model year and a positive price.

    Null km, engine size or snapshot date are kept; nothing is deduplicated.
    """
    # Comparisons are false on null, so they also drop missing years and prices.
    # Catalyst doesn't push a filter below a projection with a non-deterministic
    # column; without one it would copy the parsers into the filter and parse
    # every value twice or more.
    return typed.withColumn("_parsed", F.spark_partition_id()).filter(
        (F.col("_parsed") >= 0)
        & F.col("listing_date").isNotNull()
        & (F.col("price") > 0)
        & F.col("year").between(rules.min_year, rules.current_year)
    ).drop("_parsed")


def listing_features(valid: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add age (from the current year, not the advert date), mileage per year,
    price per cc, era flags, the market segment and the observation date."""
    age = F.greatest(F.lit(float(rules.current_year)) - F.col("year"), F.lit(0.0))
    return (
        valid
        .withColumn("age", age)
        .withColumns({
            "km_per_year": F.col("km") / F.greatest(F.col("age"), F.lit(1.0)),
            "price_per_cc": F.when(F.col("engine_cc") != 0, F.col("price") / F.col("engine_cc")),
            "is_vintage": F.col("year") < rules.vintage_before,
            "is_youngtimer": (F.col("year") >= rules.vintage_before) & (F.col("year") < rules.youngtimer_before),
        })
        .withColumn(
            "market_segment",
            F.when(F.col("is_vintage"), "vintage").when(F.col("is_youngtimer"), "youngtimer").otherwise("modern"),
        )
        .withColumn("observation_date", F.col("listing_date"))
    )


def season_of(month: F.Column) -> F.Column:
    """Meteorological season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def seasonal_features(df: DataFrame) -> DataFrame:
    """Season of the observation month, and whether it lies in April to October."""
    month = F.month("observation_date")
    return df.withColumns({"season": season_of(month), "riding_season": month.between(4, 10)})


def clean_listings(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The typed, validated, feature-enriched listing fact table (repeats kept)."""
    return (
        raw.transform(coerce_listings)
        .transform(lambda d: valid_listings(d, rules))
        .transform(lambda d: listing_features(d, rules))
        .transform(seasonal_features)
    )
