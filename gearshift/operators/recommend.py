"""Buying recommendations: cheap cells, buying periods and buy windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearshift.config import Grid
from gearshift.functions.stats import exact_median
from gearshift.operators.segments import band_ordinal

# Notes attached to each value label; weak cells always get the caution.
ADVICE_NOTES = {
    "weak": "Few listings in this cell: treat its price as a hint, not a signal.",
    "cheap": "Well below the core baseline: the first place to look for a bargain.",
    "fair": "Somewhat below the core baseline: worth a look.",
    "expensive": "Clearly above the core baseline: negotiate hard or look elsewhere.",
    "normal": "In line with the core baseline.",
}


def value_label(pct: Column) -> Column:
    """cheap (>= 20 %), fair (>= 8 %), expensive (<= -15 %), else normal."""
    return (F.when(pct >= 20, "cheap").when(pct >= 8, "fair")
            .when(pct <= -15, "expensive").otherwise("normal"))


def buying_advice(summary: DataFrame) -> DataFrame:
    """Label each non-empty cell against the core baseline price.

    The baseline is the unweighted median of strong cells' medians (of all
    non-empty cells if none is strong), computed as a scalar subquery over
    the 20-row summary.
    """
    filled = summary.filter(F.col("listings_count") > 0)
    strong = F.col("coverage_status") == "strong"
    baseline = filled.agg(
        F.coalesce(exact_median(F.when(strong, F.col("median_price"))), exact_median("median_price"))
    ).scalar()
    discount = baseline - F.col("median_price")
    pct = F.lit(100.0) * F.col("discount_vs_core_baseline") / baseline
    label = F.col("value_label")
    note = F.when(F.col("coverage_status") == "weak", ADVICE_NOTES["weak"])
    for key in ("cheap", "fair", "expensive", "normal"):
        note = note.when(label == key, ADVICE_NOTES[key])
    return (
        filled.withColumn("discount_vs_core_baseline", discount)
        .withColumn("relative_discount_pct", pct)
        .withColumn("value_label", value_label(F.col("relative_discount_pct")))
        .withColumn("buying_note", note)
        .select("age_band", "km_band", "listings_count", "coverage_status", "median_price", "q25_price",
                "q75_price", "discount_vs_core_baseline", "relative_discount_pct", "value_label", "buying_note")
    )


def top_buying_advice(advice: DataFrame, n: int = 8, grid: Grid = Grid()) -> DataFrame:
    """The first ``n`` advice rows: label A-Z, then deepest discount, then grid order."""
    return (
        advice.withColumns({"_a": band_ordinal(F.col("age_band"), grid.age_bands),
                            "_k": band_ordinal(F.col("km_band"), grid.km_bands)})
        .orderBy(F.col("value_label").asc(), F.col("relative_discount_pct").desc(), "_a", "_k")
        .limit(n)
        .select("age_band", "km_band", "listings_count", "coverage_status", "median_price",
                "relative_discount_pct", "value_label", "buying_note")
    )


def buy_score_pct(score: Column, baseline: Column) -> Column:
    """Score as a percentage of the baseline; 0 when the baseline is 0."""
    return F.when(baseline == 0, F.lit(0.0)).otherwise(F.lit(100.0) * score / baseline)


def current_label(pct: Column) -> Column:
    """good_buy_window (>= 10 %), slightly_convenient (>= 3 %), expensive_window (<= -10 %), neutral."""
    return (F.when(pct >= 10, "good_buy_window").when(pct >= 3, "slightly_convenient")
            .when(pct <= -10, "expensive_window").otherwise("neutral"))


def future_label(pct: Column) -> Column:
    """strong_buy (>= 10 %), good_buy (>= 3 %), avoid_expensive (<= -10 %), neutral."""
    return (F.when(pct >= 10, "strong_buy").when(pct >= 3, "good_buy")
            .when(pct <= -10, "avoid_expensive").otherwise("neutral"))


def series_baselines(series: DataFrame, keys=("cluster_id",)) -> DataFrame:
    """Per series: median of all monthly medians, latest period and its median."""
    keys = list(keys)
    return series.groupBy(*keys).agg(
        exact_median("median_price").alias("historical_cluster_median"),
        F.max("period").alias("latest_period"),
        F.max_by("median_price", "period").alias("latest_median_price"),
    )


def current_buy_scores(series: DataFrame, best: DataFrame, keys=("cluster_id",)) -> DataFrame:
    """Score each series' latest month against its own historical median (pass
    only the evaluated series); the best backtested model is attached but does
    not change the score."""
    keys = list(keys)
    base = series_baselines(series, keys)
    score = F.col("historical_cluster_median") - F.col("latest_median_price")
    pct = buy_score_pct(F.col("buy_score"), F.col("historical_cluster_median"))
    return (
        base.join(best.select(*keys, "best_model", F.col("RMSE").alias("best_rmse"),
                              F.col("MAPE").alias("best_mape")), keys, "left")
        .withColumn("buy_score", score)
        .withColumn("buy_score_pct", pct)
        .withColumn("recommendation", current_label(F.col("buy_score_pct")))
        .select(*keys, "latest_period", "latest_median_price", "historical_cluster_median", "buy_score",
                "buy_score_pct", "best_model", "best_rmse", "best_mape", "recommendation")
        .orderBy(F.col("buy_score").desc(), *keys)
    )


def backtest_buy_scores(series: DataFrame, months_ahead: int = 7, keys=("cluster_id",)) -> DataFrame:
    """Score every month of every series with what was known then, and tell what buying saved against waiting.

    The score compares a month's median price with the median of the series up to
    and including that month.  The saving compares it with the median of the
    months seen in the ``months_ahead`` calendar months after it, and is null if
    there are none.  The windows run over monthly rows.
    """
    keys = list(keys)
    so_far = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    month = F.year("period") * 12 + F.month("period")
    ahead = Window.partitionBy(*keys).orderBy(month).rangeBetween(1, months_ahead)
    price, usual, later = F.col("median_price"), F.col("historical_cluster_median"), F.col("later_median_price")
    return (
        series.select(*keys, "period", "median_price", exact_median("median_price").over(so_far).alias("historical_cluster_median"),
                      exact_median("median_price").over(ahead).alias("later_median_price"))
        .withColumn("buy_score", usual - price)
        .withColumn("buy_score_pct", buy_score_pct(F.col("buy_score"), usual))
        .select(*keys, "period", "median_price", "historical_cluster_median", "buy_score", "buy_score_pct",
                current_label(F.col("buy_score_pct")).alias("recommendation"), "later_median_price",
                (100 * (later - price) / price).alias("realised_saving_pct"))
    )


def savings_by_recommendation(scores: DataFrame) -> DataFrame:
    """Mean realised saving of each recommendation, over the months that have later ones to compare with."""
    return scores.groupBy("recommendation").agg(
        F.count("realised_saving_pct").alias("months"), F.avg("realised_saving_pct").alias("mean_realised_saving_pct"))


def future_buy_windows(forecasts: DataFrame, series: DataFrame, keys=("cluster_id",)) -> DataFrame:
    """Score each forecast month against the series' historical median."""
    keys = list(keys)
    base = series.groupBy(*keys).agg(exact_median("median_price").alias("historical_cluster_median"))
    score = F.col("historical_cluster_median") - F.col("predicted_median_price")
    return (
        forecasts.join(base, keys)
        .withColumn("buy_score", score)
        .withColumn("buy_score_pct", buy_score_pct(F.col("buy_score"), F.col("historical_cluster_median")))
        .withColumn("recommendation", future_label(F.col("buy_score_pct")))
        .select(*keys, "period", "predicted_median_price", "historical_cluster_median", "buy_score",
                "buy_score_pct", "recommendation", "model_used")
        .orderBy(F.col("buy_score").desc(), "period", *keys)
    )


def smoothing_future_windows(series: DataFrame, periods: Column, alpha: float = 0.35,
                             keys=("cluster_id",)) -> DataFrame:
    """Future windows from exponential smoothing of each series' whole monthly
    median history (flat over the forecast months); pass the evaluated series."""
    from gearshift.operators.forecast import smoothing_level

    keys = list(keys)
    per = (
        series.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("period", "median_price"))).alias("_h"),
             exact_median("median_price").alias("historical_cluster_median"))
    )
    level = smoothing_level(F.col("_h").getField("median_price"), alpha)
    score = F.col("historical_cluster_median") - F.col("predicted_median_price")
    return (
        per.select(*keys, "historical_cluster_median", level.alias("predicted_median_price"),
                   F.explode(periods).alias("period"))
        .withColumn("buy_score", score)
        .withColumn("buy_score_pct", buy_score_pct(F.col("buy_score"), F.col("historical_cluster_median")))
        .withColumn("recommendation", future_label(F.col("buy_score_pct")))
        .withColumn("model_used", F.lit("exponential_smoothing"))
        .select(*keys, "period", "predicted_median_price", "historical_cluster_median", "buy_score",
                "buy_score_pct", "recommendation", "model_used")
    )


def future_price_ranges(windows: DataFrame, series: DataFrame, periods: Column, alpha: float = 0.35, min_months: int = 12,
                        keys=("cluster_id",)) -> DataFrame:
    """Price range and chance of a price below the usual one for every future window that smoothing predicts.

    Smoothing is applied to every beginning of a series with at least
    ``min_months`` months, and each forecast is compared with the month that it was
    for.  The ratios of price to forecast, taken as many months ahead as the
    window lies, give the 10 % and 90 % ends of its range.  A series is one row per month,
    so its months fit in one array.
    """
    from gearshift.operators.forecast import smoothing_level

    keys = list(keys)
    history = series.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("period", "median_price"))), lambda m: m["median_price"]).alias("seen"))
    known = F.filter(F.sequence(F.lit(min_months), F.greatest(F.size("seen"), F.lit(min_months))), lambda n: n < F.size("seen"))
    levels = F.transform(known, lambda n: F.struct(n.alias("n"), smoothing_level(F.slice("seen", 1, n), alpha).alias("level")))
    forecasts = history.select(*keys, "seen", F.inline(levels))
    missed = forecasts.select(*keys, F.posexplode(F.slice("seen", F.col("n") + 1, F.size(periods))).alias("ahead", "price"), "level")
    ratios = missed.select(*keys, (F.col("ahead") + 1).cast("long").alias("ahead"), (F.col("price") / F.col("level")).alias("ratio"))
    ahead = windows.select(*keys, "period", "predicted_median_price", "historical_cluster_median",
                           F.array_position(periods, F.col("period")).alias("ahead"))
    price = F.col("predicted_median_price") * F.col("ratio")
    cheaper = F.when(price < F.col("historical_cluster_median") - 0.01, 1.0).when(price.isNotNull(), 0.0)
    return ahead.join(ratios, [*keys, "ahead"], "left").groupBy(
        *keys, "period", "predicted_median_price", "historical_cluster_median").agg(
        F.percentile(price, 0.1).alias("low_price"), F.percentile(price, 0.9).alias("high_price"),
        F.avg(cheaper).alias("cheaper_share"), F.count("ratio").alias("past_forecasts"))


def buying_periods(predictions: DataFrame, best: DataFrame) -> DataFrame:
    """Market test months ranked by expected saving: the median of the
    test-period actuals minus the best model's prediction.  (The median is over
    the held-out months, not the whole history.)"""
    chosen = predictions.join(best.select(F.col("best_model").alias("model")), "model", "left_semi")
    median_actual = chosen.agg(exact_median("actual")).scalar()
    return (
        chosen.select("period", "actual", F.col("predicted").alias("predicted_price"), "model")
        .withColumn("expected_saving_vs_median", median_actual - F.col("predicted_price"))
        .withColumn("recommended", F.col("expected_saving_vs_median") > 0)
        .select("period", "actual", "predicted_price", "expected_saving_vs_median", "recommended", "model")
        .orderBy(F.col("expected_saving_vs_median").desc(), "period")
    )


def future_score_matrix(windows: DataFrame, periods: list, keys=("cluster_id",)) -> DataFrame:
    """Buy score by series (rows, best score first) and forecast month ``yyyy-MM`` (columns)."""
    keys = list(keys)
    labels = [p.strftime("%Y-%m") for p in periods]
    return (
        windows.withColumn("_m", F.date_format("period", "yyyy-MM"))
        .groupBy(*keys).pivot("_m", labels).agg(F.first("buy_score"))
        .withColumn("_best", F.greatest(*[F.col(f"`{lab}`") for lab in labels]))
        .orderBy(F.col("_best").desc_nulls_last(), *keys).drop("_best")
    )


def top_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in a fully tie-broken order."""
    return df.orderBy(*order).limit(n)
