"""Market selections: core market, age-by-mileage cells, types and segments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearshift.config import CoreMarket, Grid, SEGMENTS

CORE_TYPE = "core modern 250-500"
MAXI_TYPE = "maxi 690/701"
MAXI_CC = (690.0, 701.0)


def is_core(core: CoreMarket = CoreMarket()) -> Column:
    """Modern bikes of ``min_cc..max_cc`` priced ``min_price..max_price``, inclusive."""
    return (
        (F.col("market_segment") == "modern")
        & F.col("engine_cc").between(core.min_cc, core.max_cc)
        & F.col("price").between(core.min_price, core.max_price)
    )


def core_market(clean: DataFrame, core: CoreMarket = CoreMarket()) -> DataFrame:
    """Clean listings in the core market; a null engine size fails the test."""
    return clean.filter(F.coalesce(is_core(core), F.lit(False)))


def _band(value: Column, bands) -> Column:
    """Label of the right-closed band ``(low, high]`` holding ``value``, else null.

    The value is referenced once (counting the edges below it), so the
    expression stays small even when the optimizer inlines a parsed column.
    """
    edges = F.array(*[F.lit(float(b.low)) for b in bands], F.lit(float(bands[-1].high)))
    below = F.size(F.filter(edges, lambda e: e < value))
    labels = F.array(F.lit(None).cast("string"), *[F.lit(b.label) for b in bands], F.lit(None).cast("string"))
    return F.element_at(labels, below + 1)


def band_ordinal(band_col: Column, bands) -> Column:
    """0-based position of a band label in grid order (null for unknown labels)."""
    pos = F.array_position(F.array(*[F.lit(b.label) for b in bands]), band_col)
    return F.when(pos > 0, (pos - 1).cast("int"))


def cluster_id(age_band: Column, km_band: Column) -> Column:
    """Cell name ``<age band>__<km band>``, e.g. ``11-20__0-5k``."""
    return F.concat(age_band, F.lit("__"), km_band)


def assign_clusters(core: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Right-closed age and km bands and the cell id; rows off the grid are dropped."""
    return (
        core.withColumns({"age_band": _band(F.col("age"), grid.age_bands),
                          "km_band": _band(F.col("km"), grid.km_bands)})
        .filter(F.col("age_band").isNotNull() & F.col("km_band").isNotNull())
        .withColumn("cluster_id", cluster_id(F.col("age_band"), F.col("km_band")))
    )


def grid_cells(spark: SparkSession, grid: Grid = Grid()) -> DataFrame:
    """The dense 5 x 4 grid with band ordinals (a fixed 20-row dimension)."""
    rows = [(a.label, k.label, i, j) for i, a in enumerate(grid.age_bands) for j, k in enumerate(grid.km_bands)]
    return spark.createDataFrame(rows, "age_band string, km_band string, age_ord int, km_ord int")


def motorcycle_type(core: CoreMarket = CoreMarket()) -> Column:
    """One type per listing by priority: core, maxi, vintage/youngtimer, other modern."""
    return (
        F.when(F.coalesce(is_core(core), F.lit(False)), CORE_TYPE)
        .when(F.col("engine_cc").isin(*MAXI_CC), MAXI_TYPE)
        .when(F.col("market_segment").isin("vintage", "youngtimer"), F.col("market_segment"))
        .otherwise("other modern")
    )


def classify_listings(clean: DataFrame, core: CoreMarket = CoreMarket()) -> DataFrame:
    """Clean listings with their ``motorcycle_type``."""
    return clean.withColumn("motorcycle_type", motorcycle_type(core))


def segment_conditions(core: CoreMarket = CoreMarket()) -> dict[str, Column]:
    """Membership test of each named segment (segments overlap)."""
    return {
        "full_market": F.lit(True),
        "core_modern_enduro_250_500": F.coalesce(is_core(core), F.lit(False)),
        "maxi_enduro_690_701": F.coalesce(
            F.col("engine_cc").isin(*MAXI_CC) & F.col("price").between(1000, 25000), F.lit(False)),
        "vintage_epoca": F.coalesce(
            F.col("market_segment").isin("vintage", "youngtimer") & F.col("price").between(500, 30000),
            F.lit(False)),
    }


def assign_segments(clean: DataFrame, core: CoreMarket = CoreMarket()) -> DataFrame:
    """One row per listing and segment it belongs to, in a single scan.

    The memberships become an array that is exploded, so the four overlapping
    selections cost one pass instead of four unions.
    """
    conds = segment_conditions(core)
    names = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()]))
    return clean.withColumn("selected_segment", F.explode(names))


def segment_definitions(spark: SparkSession) -> DataFrame:
    """Human-readable definition of each segment (fixed four-row dimension)."""
    return spark.createDataFrame([(s.name, s.definition) for s in SEGMENTS],
                                 "selected_segment string, definition string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
