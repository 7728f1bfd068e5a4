"""Descriptive tables: price statistics per group, period, segment and cell.

Every statistic is an exact aggregate.  Quantiles use ``percentile`` (exact,
linearly interpolated, partially aggregated before the shuffle); means skip
nulls.  Results sort only at output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearshift.config import Grid, Thresholds
from gearshift.functions.stats import exact_median, price_stat_aggs, share, unpack_quartiles
from gearshift.operators.clean import SEASON_ORDER
from gearshift.operators.segments import band_ordinal, grid_cells, is_core, segment_definitions

GROUP_STAT_COLUMNS = ("group_type", "period_label", "listings_count", "median_price", "avg_price",
                      "q25_price", "q75_price", "avg_km", "avg_age")

RIDING_LABELS = ("riding_season_apr_oct", "off_season_nov_mar")


# ---------------------------------------------------------------- groups

def group_summary(clean: DataFrame, group_col: str = "brand", group_type: str | None = None) -> DataFrame:
    """Price statistics per non-null value of ``group_col``, labelled ``group_type``."""
    group_type = group_type or group_col
    return (
        clean.filter(F.col(group_col).isNotNull())
        .groupBy(F.col(group_col).cast("string").alias("period_label"))
        .agg(*price_stat_aggs())
        .withColumns(unpack_quartiles())
        .withColumn("group_type", F.lit(group_type))
        .select(*GROUP_STAT_COLUMNS)
    )


def seasonal_summary(clean: DataFrame) -> DataFrame:
    """Riding versus off season, then the four seasons, stacked.

    Each listing is exploded into its two group labels, so both groupings
    come from one scan and one shuffle.
    """
    riding = F.when(F.col("riding_season"), F.lit(RIDING_LABELS[0])).otherwise(F.lit(RIDING_LABELS[1]))
    season_ord = F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), F.col("season"))
    labels = F.array(
        F.struct(F.lit("riding_period").alias("group_type"), riding.alias("period_label"),
                 F.lit(0).alias("g_ord"), F.when(F.col("riding_season"), 1).otherwise(2).alias("l_ord")),
        F.struct(F.lit("season").alias("group_type"), F.col("season").alias("period_label"),
                 F.lit(1).alias("g_ord"), season_ord.cast("int").alias("l_ord")),
    )
    return (
        clean.select("price", "km", "age", F.explode(labels).alias("g"))
        .groupBy("g.group_type", "g.period_label", "g.g_ord", "g.l_ord")
        .agg(*price_stat_aggs())
        .withColumns(unpack_quartiles())
        .orderBy("g_ord", "l_ord")
        .select(*GROUP_STAT_COLUMNS)
    )


# ---------------------------------------------------------------- periods

def week_end(d: Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week of ``d``."""
    return F.date_add(d, (8 - F.dayofweek(d)) % 7)


def period_of(d: Column, frequency: str = "month") -> Column:
    """Period label: month end, or the Sunday ending the week."""
    if frequency in ("month", "M", "monthly"):
        return F.last_day(d)
    if frequency in ("week", "W", "weekly"):
        return week_end(d)
    raise ValueError(f"unknown frequency {frequency!r}")


def market_series(clean: DataFrame, frequency: str = "month", keys: tuple[str, ...] = ()) -> DataFrame:
    """Price series per observed period (and per key): no gap filling.

    Columns: period, means and exact median of price, count, mean km and age,
    vintage / youngtimer / two-stroke shares, and the ISO week and month of
    the period end.
    """
    keys = list(keys)
    return (
        clean.groupBy(*keys, period_of(F.col("observation_date"), frequency).alias("period"))
        .agg(
            F.avg("price").alias("avg_price"),
            exact_median("price").alias("median_price"),
            F.count(F.lit(1)).alias("listings_count"),
            F.avg("km").alias("avg_km"),
            F.avg("age").alias("avg_age"),
            share("is_vintage").alias("vintage_share"),
            share("is_youngtimer").alias("youngtimer_share"),
            share("is_2stroke").alias("two_stroke_share"),
        )
        .withColumns({"week_number": F.weekofyear("period"), "month": F.month("period")})
    )


def weekly_market_series(clean: DataFrame) -> DataFrame:
    """Whole-market series per week ending Sunday."""
    return market_series(clean, "week")


def monthly_market_series(clean: DataFrame) -> DataFrame:
    """Whole-market series per month, labelled by the month's last day."""
    return market_series(clean, "month")


# ---------------------------------------------------------------- segments

SEGMENT_MONTH_COLUMNS = ("selected_segment", "period", "listings_count", "median_price", "avg_price",
                         "q25_price", "q75_price", "min_price", "max_price", "avg_age", "avg_km",
                         "is_reliable_month", "iqr_price")


def segment_monthly(segmented: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Monthly price statistics per segment with the reliable-month flag."""
    return (
        segmented.groupBy("selected_segment", F.last_day("observation_date").alias("period"))
        .agg(*price_stat_aggs(with_range=True))
        .withColumns(unpack_quartiles())
        .withColumns({
            "is_reliable_month": F.col("listings_count") >= thresholds.reliable_month_min,
            "iqr_price": F.col("q75_price") - F.col("q25_price"),
        })
        .select(*SEGMENT_MONTH_COLUMNS)
    )


def segment_summary(monthly: DataFrame) -> DataFrame:
    """One row per segment over its monthly medians.

    The overall figure is the median of reliable months' medians (of all
    months when none is reliable); the cheapest and dearest reliable months
    break ties by the earliest month.
    """
    rel = F.col("is_reliable_month")
    med = F.col("median_price")
    low = F.min_by(F.struct("period", "median_price"), F.when(rel, F.struct(med, F.unix_date("period"))))
    high = F.min_by(F.struct("period", "median_price"), F.when(rel, F.struct(-med, F.unix_date("period"))))
    summary = (
        monthly.groupBy("selected_segment")
        .agg(
            F.count(F.lit(1)).alias("months_with_data"),
            F.count_if(rel).alias("reliable_months_min10"),
            F.min("period").alias("first_month"),
            F.max("period").alias("last_month"),
            F.sum("listings_count").alias("total_listings"),
            F.coalesce(exact_median(F.when(rel, med)), exact_median(med)).alias("median_of_monthly_medians"),
            low.alias("_low"),
            high.alias("_high"),
        )
    )
    defs = segment_definitions(monthly.sparkSession)
    return (
        summary.join(F.broadcast(defs), "selected_segment", "left")
        .select(
            "selected_segment", "definition", "months_with_data",
            F.col("reliable_months_min10").cast("long").alias("reliable_months_min10"),
            "first_month", "last_month", "total_listings", "median_of_monthly_medians",
            F.col("_low.period").alias("lowest_reliable_month"),
            F.col("_low.median_price").alias("lowest_reliable_median"),
            F.col("_high.period").alias("highest_reliable_month"),
            F.col("_high.median_price").alias("highest_reliable_median"),
        )
    )


CORE_SEGMENT = "core_modern_enduro_250_500"


def core_series(monthly: DataFrame) -> DataFrame:
    """The core segment's monthly statistics with ISO week and month."""
    return (
        monthly.filter(F.col("selected_segment") == CORE_SEGMENT)
        .select("period", "listings_count", "median_price", "avg_price", "q25_price", "q75_price",
                "min_price", "max_price", "avg_age", "avg_km", "is_reliable_month",
                F.weekofyear("period").alias("week_number"), F.month("period").alias("month"))
    )


def recent_reliable_months(monthly: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` latest reliable core months, oldest first."""
    latest = (
        monthly.filter((F.col("selected_segment") == CORE_SEGMENT) & F.col("is_reliable_month"))
        .orderBy(F.col("period").desc()).limit(n)
    )
    return latest.orderBy("period").select("period", "listings_count", "median_price")


# ---------------------------------------------------------------- cells

CELL_COLUMNS = ("age_band", "km_band", "listings_count", "median_price", "avg_price", "q25_price",
                "q75_price", "min_price", "max_price", "avg_age", "avg_km", "iqr_price",
                "coverage_status", "needs_more_observations", "rows_needed_to_min20")


def cluster_summary(clustered: DataFrame, grid: Grid = Grid(), thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Statistics for all 20 grid cells, empty ones included, with coverage.

    The aggregate has at most 20 rows, so the dense grid joins it without a
    shuffle of listings.
    """
    stats = (
        clustered.groupBy("age_band", "km_band")
        .agg(*price_stat_aggs(with_range=True))
        .withColumns(unpack_quartiles())
        .drop("_q")
    )
    n = F.coalesce(F.col("listings_count"), F.lit(0)).cast("long")
    strong = thresholds.strong_cell_min
    return (
        F.broadcast(grid_cells(clustered.sparkSession, grid)).join(stats, ["age_band", "km_band"], "left")
        .withColumn("listings_count", n)
        .withColumns({
            "iqr_price": F.col("q75_price") - F.col("q25_price"),
            "coverage_status": F.when(n >= strong, "strong").when(n >= 1, "weak").otherwise("empty"),
            "needs_more_observations": (n >= 1) & (n < strong),
            "rows_needed_to_min20": F.greatest(F.lit(strong) - n, F.lit(0)).cast("long"),
        })
        .orderBy("age_ord", "km_ord")
        .select(*CELL_COLUMNS)
    )


def _matrix(summary: DataFrame, value: str, grid: Grid) -> DataFrame:
    labels = [k.label for k in grid.km_bands]
    return (
        summary.groupBy("age_band").pivot("km_band", labels).agg(F.first(value))
        .withColumn("_o", band_ordinal(F.col("age_band"), grid.age_bands))
        .orderBy("_o").drop("_o")
    )


def price_matrix(summary: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Median price by age band (rows) and km band (columns); empty cells null."""
    return _matrix(summary, "median_price", grid)


def count_matrix(summary: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Listing counts by age band and km band; empty cells 0."""
    return _matrix(summary, "listings_count", grid)


def coverage_counts(summary: DataFrame) -> DataFrame:
    """Number of strong, weak and empty cells."""
    st = F.col("coverage_status")
    return summary.agg(
        F.count_if(st == "strong").cast("long").alias("strong_cells"),
        F.count_if(st == "weak").cast("long").alias("weak_cells"),
        F.count_if(st == "empty").cast("long").alias("empty_cells"),
    )


def riding_share(period: Column) -> Column:
    """1.0 for periods in April to October, else 0.0."""
    return F.when(F.month(period).between(4, 10), 1.0).otherwise(0.0)


def cluster_series(clustered: DataFrame) -> DataFrame:
    """Monthly series per cell and observed month (no gap filling)."""
    return (
        clustered.groupBy("age_band", "km_band", F.last_day("observation_date").alias("period"))
        .agg(
            exact_median("price").alias("median_price"),
            F.avg("price").alias("avg_price"),
            F.count(F.lit(1)).alias("listings_count"),
            F.avg("km").alias("avg_km"),
            F.avg("age").alias("avg_age"),
        )
        .withColumns({
            "cluster_id": F.concat(F.col("age_band"), F.lit("__"), F.col("km_band")),
            "week_number": F.weekofyear("period"),
            "month": F.month("period"),
            "riding_season_share": riding_share(F.col("period")),
        })
    )


def eligible_series(series: DataFrame, min_months: int = 20, key: str = "cluster_id") -> DataFrame:
    """Series with at least ``min_months`` observed periods, longest first."""
    return (
        series.filter(F.col("listings_count") > 0)
        .groupBy(key)
        .agg(F.count_distinct("period").cast("long").alias("real_months"),
             F.sum("listings_count").cast("long").alias("total_listings"))
        .filter(F.col("real_months") >= min_months)
        .orderBy(F.col("real_months").desc(), F.col("total_listings").desc(), key)
    )


def keep_eligible(series: DataFrame, min_months: int = 20, key: str = "cluster_id") -> DataFrame:
    """Rows of the series that have at least ``min_months`` observed periods.

    Same rule as ``eligible_series`` but as a window over the aggregated
    series, so the listings are not scanned a second time for a semi-join.
    """
    months = F.count_if(F.col("listings_count") > 0).over(Window.partitionBy(key))
    return series.withColumn("_months", months).filter(F.col("_months") >= min_months).drop("_months")


# ---------------------------------------------------------------- distributions

def price_counts(df: DataFrame, *keys) -> DataFrame:
    """Rows per ``keys`` and distinct price (column ``n``).

    One scan, combined map-side; its size is bounded by the number of
    distinct prices per key, not by the number of listings, so every later
    step of a distribution table works on this small table, and the exact
    quantiles come from ``percentile`` with ``n`` as the frequency.
    """
    return df.filter(F.col("price").isNotNull()).groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))


def _with_p99(counts: DataFrame) -> DataFrame:
    """A ``price_counts`` table with its exact 99th price percentile as ``p99`` on every row."""
    # One row: safe to broadcast.
    return counts.crossJoin(F.broadcast(counts.agg(F.percentile("price", 0.99, F.col("n")).alias("p99"))))


def price_profile(clean: DataFrame) -> DataFrame:
    """Overall median, mean, 99th percentile and the count strictly above it,
    all from the table of price counts (one scan of the listings)."""
    return _with_p99(price_counts(clean)).agg(
        F.percentile("price", 0.5, F.col("n")).alias("median_price"),
        (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"),
        F.max("p99").alias("p99_price"),
        F.coalesce(F.sum(F.when(F.col("price") > F.col("p99"), F.col("n"))), F.lit(0)).cast("long")
        .alias("above_p99_count"),
    )


def price_histogram(classified: DataFrame, bins: int = 24) -> DataFrame:
    """Per type, a ``bins``-bin histogram of prices up to the market's p99, over
    the type's own trimmed range; empty bins included.

    The p99, the type bounds and the bin counts all come from price counts per
    type, never from the listings themselves, which are scanned once.
    """
    counts = _with_p99(price_counts(classified, "motorcycle_type"))
    kept = F.col("price") <= F.col("p99")
    of_type = Window.partitionBy("motorcycle_type")
    # Prices above the p99 are left out of the sums, not filtered: a filter would
    # be pushed below the price counts, which could then no longer be shared.
    ranged = counts.select(
        "motorcycle_type", "price", F.when(kept, F.col("n")).alias("n"), F.sum("n").over(of_type).alias("type_count"),
        F.min(F.when(kept, F.col("price"))).over(of_type).alias("lo"),
        F.max(F.when(kept, F.col("price"))).over(of_type).alias("hi"))
    point = F.when(F.col("lo") == F.col("hi"), 0.5).otherwise(0.0)
    bounded = ranged.where("lo is not null").withColumns({"lo": F.col("lo") - point, "hi": F.col("hi") + point})
    width = (F.col("hi") - F.col("lo")) / bins
    place = F.floor((F.col("price") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int")
    binned = bounded.groupBy("motorcycle_type", "type_count", "lo", "hi", F.least(place, F.lit(bins - 1)).alias("bin")).agg(
        F.sum("n").alias("count"))
    filled = binned.groupBy("motorcycle_type", "type_count", "lo", "hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"))
    return (
        filled.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select("motorcycle_type", "bin", (F.col("lo") + F.col("bin") * width).alias("bin_low"),
                (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
                F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0)).cast("long").alias("count"),
                F.col("type_count").cast("long").alias("type_count"))
        .orderBy("motorcycle_type", "bin")
    )


def price_age_trend(clean: DataFrame) -> DataFrame:
    """Least-squares line of price on age for core rows up to the market's p99.

    The p99 and the sums of the fit both come from one table of counts per
    price, age and core flag.  Ages and prices are centred on their means
    before they are multiplied, which keeps the sums exact enough.
    """
    core = F.coalesce(is_core(), F.lit(False)).alias("core")
    counts = _with_p99(price_counts(clean.select("price", "age", core), "core", "age"))
    used = F.col("core") & (F.col("price") <= F.col("p99"))
    weight = F.when(used, F.col("n"))
    means = counts.agg((F.sum(F.col("age") * weight) / F.sum(weight)).alias("mean_age"),
                       (F.sum(F.col("price") * weight) / F.sum(weight)).alias("mean_price"))
    x, y = F.col("age") - F.col("mean_age"), F.col("price") - F.col("mean_price")
    # One row of means: safe to broadcast.
    sums = counts.crossJoin(F.broadcast(means)).agg(
        F.sum(x * x * weight).alias("xx"), F.sum(x * y * weight).alias("xy"), F.sum(weight).alias("n"),
        F.min(F.when(used, F.col("age"))).alias("min_age"), F.max(F.when(used, F.col("age"))).alias("max_age"),
        F.max("mean_age").alias("mean_age"), F.max("mean_price").alias("mean_price"))
    slope = F.when((F.col("n") >= 2) & (F.col("xx") > 0), F.col("xy") / F.col("xx"))
    return sums.select(slope.alias("slope"), (F.col("mean_price") - slope * F.col("mean_age")).alias("intercept"),
                       F.coalesce("n", F.lit(0)).cast("long").alias("n"), "min_age", "max_age")


def band_box_stats(clustered: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Box-plot numbers of price per age band and per km band.

    Each listing is counted under its age band and its km band (one scan,
    exploded), reduced to price counts per band, and the quartiles and
    whiskers are taken from those counts.
    """
    dims = F.array(
        F.struct(F.lit("age").alias("dimension"), F.col("age_band").alias("band"),
                 band_ordinal(F.col("age_band"), grid.age_bands).alias("b_ord")),
        F.struct(F.lit("km").alias("dimension"), F.col("km_band").alias("band"),
                 band_ordinal(F.col("km_band"), grid.km_bands).alias("b_ord")),
    )
    rows = clustered.select("price", F.explode(dims).alias("d")).select("d.*", "price")
    counts = price_counts(rows, "dimension", "band", "b_ord")
    # Windows over the price counts: one row per band and distinct price.
    band = Window.partitionBy("dimension", "band", "b_ord")
    quart = counts.select(
        "*", F.sum("n").over(band).alias("count"),
        F.percentile("price", [0.25, 0.5, 0.75], F.col("n")).over(band).alias("_q")).select(
            "*", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    whiskers = quart.groupBy("dimension", "band", "b_ord", "count", "q1", "median", "q3").agg(
        F.min(F.when(F.col("price") >= F.col("q1") - 1.5 * iqr, F.col("price"))).alias("_lo"),
        F.max(F.when(F.col("price") <= F.col("q3") + 1.5 * iqr, F.col("price"))).alias("_hi"))
    return (
        whiskers.orderBy("dimension", "b_ord")
        .select("dimension", "band", F.col("count").cast("long").alias("count"), "q1", "median", "q3",
                F.least("_lo", "q1").alias("whisker_low"), F.greatest("_hi", "q3").alias("whisker_high"))
    )


# ---------------------------------------------------------------- smoothed series

def rolling_median(df: DataFrame, keys: list[str], value: str = "median_price", rows: int = 3) -> Column:
    """Interpolated median of ``value`` over this and up to ``rows - 1`` earlier rows."""
    w = Window.partitionBy(*keys).orderBy("period").rowsBetween(-(rows - 1), 0)
    return F.percentile(F.col(value), 0.5).over(w)


def smoothed_type_series(classified: DataFrame, frequency: str = "month", min_rows: int = 20) -> DataFrame:
    """Per type with at least ``min_rows`` listings, the periodic median and
    its rolling three-period median.  The window runs over the aggregated
    series, partitioned by type."""
    per_period = (
        classified.groupBy("motorcycle_type", period_of(F.col("observation_date"), frequency).alias("period"))
        .agg(exact_median("price").alias("median_price"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_type_n", F.sum("_n").over(Window.partitionBy("motorcycle_type")))
        .filter(F.col("_type_n") >= min_rows)
    )
    return (
        per_period.withColumn("smoothed_median", rolling_median(per_period, ["motorcycle_type"]))
        .select("motorcycle_type", "period", "median_price", "smoothed_median")
    )


def smoothed_segment_series(monthly: DataFrame) -> DataFrame:
    """Rolling three-month median for the full market (all months) and the
    core segment (reliable months only, filtered first)."""
    kept = monthly.filter(
        (F.col("selected_segment") == "full_market")
        | ((F.col("selected_segment") == CORE_SEGMENT) & F.col("is_reliable_month"))
    )
    return (
        kept.withColumn("smoothed_median", rolling_median(kept, ["selected_segment"]))
        .select("selected_segment", "period", "median_price", "smoothed_median")
    )
