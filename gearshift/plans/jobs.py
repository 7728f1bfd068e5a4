"""Multi-output jobs: each step writes its tables and hands on what it wrote.

Every step reads its input from storage and writes its outputs under
``out_dir`` (Parquet), so later steps start from a short lineage and a lost
executor only recomputes from the last written table.  Steps run in order;
an exception stops the chain at the failing step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearshift.config import Thresholds
from gearshift.operators import adverts as AD
from gearshift.operators import clean as C
from gearshift.operators import describe as D
from gearshift.operators import evaluate as E
from gearshift.operators import forecast as FC
from gearshift.operators import ingest as I
from gearshift.operators import quality as QA
from gearshift.operators import recommend as R
from gearshift.operators import segments as S
from gearshift.operators import series as SR
from gearshift.operators import store as ST
from gearshift.sources.tables import LISTING_COLUMNS, read_listings, read_table, write_table

TH = Thresholds()
CELL = ("cluster_id",)


def _save(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = f"{out_dir}/{name}"
    write_table(df, path)
    return read_table(spark, path)


# ------------------------------------------------------------------ descriptive steps

def preprocess_listings(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Read raw listings (failing on missing columns), clean and store them,
    and write the weekly, monthly and seasonal market tables."""
    raw = read_listings(spark, raw_path)
    clean = _save(spark, C.clean_listings(raw), out_dir, "clean_listings")
    _save(spark, D.weekly_market_series(clean), out_dir, "weekly_market_series")
    _save(spark, D.monthly_market_series(clean), out_dir, "monthly_market_series")
    _save(spark, D.seasonal_summary(clean), out_dir, "seasonal_summary")
    return clean.orderBy("observation_date")


def segment_median_analysis(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Segment monthly statistics, per-segment summary, core series and the
    latest reliable core months."""
    monthly = _save(spark, D.segment_monthly(S.assign_segments(clean)), out_dir, "segment_monthly")
    _save(spark, D.core_series(monthly), out_dir, "core_series")
    _save(spark, D.recent_reliable_months(monthly), out_dir, "recent_reliable_months")
    summary = _save(spark, D.segment_summary(monthly), out_dir, "segment_summary")
    return summary.orderBy("selected_segment")


def age_km_market_insights(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Cell summary, price and count matrices, coverage, buying advice, band
    box statistics and monthly cell series, all from the same core rows."""
    clustered = _save(spark, S.assign_clusters(S.core_market(clean)), out_dir, "core_clustered")
    summary = _save(spark, D.cluster_summary(clustered), out_dir, "cluster_summary")
    _save(spark, D.price_matrix(summary), out_dir, "price_matrix")
    _save(spark, D.count_matrix(summary), out_dir, "count_matrix")
    _save(spark, D.coverage_counts(summary), out_dir, "coverage_counts")
    _save(spark, R.buying_advice(summary), out_dir, "buying_advice")
    _save(spark, D.band_box_stats(clustered), out_dir, "band_box_stats")
    _save(spark, D.cluster_series(clustered), out_dir, "cluster_series")
    order = [S.band_ordinal(F.col("age_band"), S.Grid().age_bands), S.band_ordinal(F.col("km_band"), S.Grid().km_bands)]
    return summary.orderBy(*order)


def open_advert_scores(spark: SparkSession, clustered: DataFrame, out_dir: str) -> DataFrame:
    """Score the adverts of the latest snapshot month against their cells.

    The few columns that count are written first: the cell medians, the latest
    month and the adverts themselves then come from that small table.
    """
    seen = clustered.where("snapshot_date is not null").select("url", "snapshot_date", "cluster_id", "price")
    kept = _save(spark, seen, out_dir, "core_sightings")
    summary = _save(spark, D.cluster_summary(clustered), out_dir, "cluster_summary")
    return _save(spark, AD.score_open_adverts(kept, summary), out_dir, "open_advert_scores")


def buy_score_backtest(spark: SparkSession, clustered: DataFrame, out_dir: str) -> DataFrame:
    """Backtest the buying advice on every eligible cell; writes the scores and the mean saving of each recommendation."""
    series = D.keep_eligible(D.cluster_series(clustered), TH.min_months)
    scores = _save(spark, R.backtest_buy_scores(series), out_dir, "buy_score_backtest")
    _save(spark, R.savings_by_recommendation(scores), out_dir, "savings_by_recommendation")
    return scores


def audit_listings(spark: SparkSession, raw: DataFrame, provinces: DataFrame, out_dir: str) -> DataFrame:
    """Quality report per source and month; the listings that cleaning drops are written to ``quarantine`` with the reason."""
    _save(spark, QA.dropped_listings(raw), out_dir, "quarantine")
    return _save(spark, QA.listing_quality_report(raw, provinces), out_dir, "quality_report")


# ------------------------------------------------------------------ market forecasting

def market_forecast_backtest(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Lag and split the monthly market series, backtest every model, and
    write long predictions, error metrics and pairwise sign tests.

    The forest and network predict each test month from its true lags (one
    step ahead); the smoothing models forecast the whole test span blind.
    """
    series = D.monthly_market_series(clean)
    split = _save(spark, SR.chronological_split(SR.lag_features(series, lags=TH.market_lags),
                                                test_size=TH.test_size, min_rows=TH.min_split_rows),
                  out_dir, "market_supervised")
    feats = SR.feature_columns(split.columns, lags=TH.market_lags)
    parts = [
        FC.seasonal_naive_backtest(split, season_length=TH.season_length).withColumn("model", F.lit("seasonal_naive")),
        FC.exponential_smoothing_backtest(split, alpha=TH.alpha).withColumn("model", F.lit("exponential_smoothing")),
        FC.holt_winters_backtest(split, season_length=TH.season_length),
        FC.random_forest_backtest(split, feats),
        FC.mlp_backtest(split, feats),
    ]
    preds = _save(spark, S.union_all([p.select("period", "actual", "predicted", "step", "model") for p in parts]),
                  out_dir, "market_predictions")
    _save(spark, E.compare_models(preds), out_dir, "market_model_comparison")
    return _save(spark, E.forecast_metrics(preds), out_dir, "market_metrics")


def buying_period_recommendation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rank the market's test months by expected saving against the best model."""
    preds = read_table(spark, f"{out_dir}/market_predictions")
    metrics = read_table(spark, f"{out_dir}/market_metrics")
    periods = _save(spark, R.buying_periods(preds, E.best_model(metrics)), out_dir, "buying_periods")
    return periods.orderBy(F.col("expected_saving_vs_median").desc(), "period")


# ------------------------------------------------------------------ cell forecasting

def cell_frame(clustered: DataFrame) -> DataFrame:
    """Evaluated cells' monthly rows with lag features and ``is_supervised``."""
    series = D.keep_eligible(SR.prepare_series(D.cluster_series(clustered)), TH.min_months)
    frame = SR.lag_features(series, lags=TH.cluster_lags, keys=CELL, keep_all=True)
    return SR.supervised_with_min_rows(frame, CELL, TH.min_supervised_rows)


def cluster_forecast_backtest(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Backtest seasonal naive, smoothing, Holt-Winters and forest on every
    eligible cell; write predictions, metrics and current buy scores."""
    clustered = S.assign_clusters(S.core_market(clean))
    frame = _save(spark, cell_frame(clustered), out_dir, "cell_frame")
    sup = frame.filter("is_supervised").drop("is_supervised")
    split = SR.chronological_split(sup, keys=CELL, test_size=TH.test_size, min_rows=TH.min_supervised_rows)
    feats = SR.feature_columns(sup.columns, lags=TH.cluster_lags)
    parts = [
        FC.seasonal_naive_backtest(split, CELL, season_length=TH.season_length)
        .withColumn("model", F.lit("seasonal_naive")),
        FC.exponential_smoothing_backtest(split, CELL, alpha=TH.alpha).withColumn("model", F.lit("exponential_smoothing")),
        FC.holt_winters_backtest(split, CELL, season_length=TH.season_length),
        FC.random_forest_backtest(split, feats, CELL),
    ]
    preds = _save(spark, S.union_all([p.select("cluster_id", "period", "actual", "predicted", "step", "model")
                                      for p in parts]), out_dir, "cell_predictions")
    metrics = _save(spark, E.forecast_metrics(preds, CELL), out_dir, "cell_metrics")
    best = E.best_model(metrics, CELL)
    series = frame.select(*[c for c in frame.columns if c == "cluster_id" or c in
                            ("period", "median_price", "listings_count", "avg_km", "avg_age")])
    _save(spark, R.current_buy_scores(series, best), out_dir, "current_buy_scores")
    return metrics.orderBy("cluster_id", "RMSE")


def future_buy_forecast(spark: SparkSession, out_dir: str, start: dt.date = dt.date(2026, 6, 1),
                        months: int = 7) -> DataFrame:
    """Choose each cell's best model, forecast ``months`` month ends from
    ``start`` with it, and write the scored future buy windows."""
    frame = read_table(spark, f"{out_dir}/cell_frame")
    best = _save(spark, E.best_model(read_table(spark, f"{out_dir}/cell_metrics"), CELL), out_dir, "cell_best_model")
    feats = SR.feature_columns([c for c in frame.columns if c != "is_supervised"], lags=TH.cluster_lags)
    forecasts = _save(spark, FC.forecast_future(frame, best, feats, CELL, start=start, months=months,
                                                lags=TH.cluster_lags), out_dir, "future_forecasts")
    windows = _save(spark, R.future_buy_windows(forecasts, frame.select("cluster_id", "period", "median_price")),
                    out_dir, "future_buy_windows")
    _save(spark, R.future_score_matrix(windows, FC.future_month_ends(start, months)), out_dir, "future_score_matrix")
    return windows.orderBy(F.col("buy_score").desc(), "period", "cluster_id")


def run_all_steps(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Cleaning, market backtest, buying periods, segment analysis, cell
    insights, cell backtest and future windows, in order; the first failing
    step stops the run.  Returns one row per step with its output row count."""
    done = []
    clean = preprocess_listings(spark, raw_path, out_dir)
    done.append(("preprocess_listings", clean.count()))
    done.append(("market_forecast_backtest", market_forecast_backtest(spark, clean, out_dir).count()))
    done.append(("buying_period_recommendation", buying_period_recommendation(spark, out_dir).count()))
    done.append(("segment_median_analysis", segment_median_analysis(spark, clean, out_dir).count()))
    done.append(("age_km_market_insights", age_km_market_insights(spark, clean, out_dir).count()))
    done.append(("cluster_forecast_backtest", cluster_forecast_backtest(spark, clean, out_dir).count()))
    done.append(("future_buy_forecast", future_buy_forecast(spark, out_dir).count()))
    return spark.createDataFrame([(i + 1, n, r) for i, (n, r) in enumerate(done)],
                                 "step int, name string, output_rows long")


# ------------------------------------------------------------------ collection

def collect_archived_listings(spark: SparkSession, start_pages: DataFrame, captures: DataFrame,
                              pages: DataFrame, store: DataFrame, provinces: DataFrame, out_dir: str,
                              max_captures: int = 6) -> DataFrame:
    """Targets from the start pages; the captures to fetch for them (written
    as ``capture_plan``); the stored pages of those targets parsed into
    listings with regions and merged into the store.

    New rows are written to ``out_dir/new_listings``; the merged store is
    returned.  Arrival order (target, capture time, page, card) decides which
    of several rows with one key is kept.
    """
    targets = I.bounded_broadcast(
        I.expand_targets(start_pages).select("target_ordinal", F.col("url").alias("source_page")))
    plan = I.thin_captures(captures, max_captures).join(targets, "source_page")
    _save(spark, plan, out_dir, "capture_plan")
    fetched = pages.join(targets, "source_page")
    cards = I.split_cards(fetched, keep=("timestamp", "archive_page_url", "source_page", "target_ordinal")) \
        .withColumn("_ts", F.col("timestamp"))
    arrival = ["target_ordinal", "_ts", "page_order", "card_pos"]
    listings = I.attach_region(I.extract_listings(cards, carry=tuple(arrival)), provinces)
    new = I.append_new_listings(store, listings, arrival)
    added = _save(spark, new, out_dir, "new_listings")
    return store.select(*LISTING_COLUMNS).unionByName(added)


def collect_live_listings(spark: SparkSession, live_pages: DataFrame, store: DataFrame, provinces: DataFrame,
                          out_dir: str, run_date: str | None = None) -> DataFrame:
    """Live pages parsed into listings stamped with the run date and merged into the store."""
    listings = I.attach_region(I.stamp_live_listings(live_pages, run_date), provinces)
    new = I.append_new_listings(store, listings, ["page_order", "card_pos"])
    added = _save(spark, new, out_dir, "new_listings")
    return store.select(*LISTING_COLUMNS).unionByName(added)


def index_captures(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Captures listed in stored index answers; failed and unreadable answers are written to ``unreadable_responses``."""
    _save(spark, I.unreadable_responses(responses), out_dir, "unreadable_responses")
    return I.parse_index_responses(responses)


SETTLED = ("collected", "no_listings")


def collect_sampled_captures(spark: SparkSession, responses: DataFrame, pages: DataFrame, provinces: DataFrame,
                             store_path: str, out_dir: str, batch: int = 1, max_captures: int = 6,
                             known: DataFrame | None = None) -> DataFrame:
    """Collect the listings of the captures chosen from index answers, and tell what became of each capture.

    A chosen capture is ``collected`` if its page gave listings, ``no_listings`` if
    it gave none, ``failed`` if every fetch of it failed and ``missing`` if it was
    never fetched.  The last two are written to ``open_captures`` for the next
    fetch.  ``known`` takes the outcomes of an earlier run: captures that are
    settled there keep their outcome, and their pages aren't parsed again.

    New listings are added to the store at ``store_path`` as ``batch``; where several have one
    key, the earliest capture's counts.
    """
    capture = ["source_page", "timestamp", "digest"]
    plan = _save(spark, I.thin_captures(index_captures(spark, responses, out_dir), max_captures), out_dir, "capture_plan")
    wanted = plan
    if known is not None:
        settled = known.where(F.col("outcome").isin(*SETTLED)).select(*capture, "outcome", "listings_count")
        wanted = plan.join(settled, capture, "left_anti")
    # Only numbers are compared here; the pages themselves are read once, for the chosen ones.
    fetched = pages.groupBy("source_page", "timestamp").agg(
        F.min(F.when(F.col("html_text").isNotNull(), F.col("page_order"))).alias("page_order"), F.lit(True).alias("tried"))
    found = _save(spark, wanted.join(fetched, ["source_page", "timestamp"], "left"), out_dir, "capture_pages")
    chosen = found.where("page_order is not null").groupBy("page_order").agg(F.min("replay_url").alias("archive_page_url"))
    cards = I.split_cards(pages.join(I.bounded_broadcast(chosen), "page_order"),
                          keep=("timestamp", "archive_page_url", "source_page")).withColumn("captured", F.col("timestamp"))
    arrival = ["captured", "page_order", "card_pos"]
    listings = _save(spark, I.attach_region(I.extract_listings(cards, carry=tuple(arrival)), provinces), out_dir, "listings")
    ST.merge_batch(spark, store_path, listings, arrival, batch)

    counts = listings.groupBy("page_order").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    outcome = (F.when(n > 0, SETTLED[0]).when(F.col("page_order").isNotNull(), SETTLED[1])
               .when(F.col("tried"), "failed").otherwise("missing"))
    told = found.join(counts, "page_order", "left").select(*capture, outcome.alias("outcome"), n.alias("listings_count"))
    if known is not None:
        told = told.unionByName(plan.select(*capture).join(settled, capture))
    outcomes = _save(spark, told, out_dir, "capture_outcomes")
    still_open = outcomes.where(~F.col("outcome").isin(*SETTLED)).select(*capture, "outcome")
    _save(spark, plan.join(still_open, capture).select(*capture, "original", "replay_url", "outcome"), out_dir, "open_captures")
    return outcomes


# ------------------------------------------------------------------ upkeep of the market series

def update_market_series(spark: SparkSession, store_path: str, out_dir: str, batch: int) -> DataFrame:
    """Bring the monthly market series up to date with ``batch`` of the listing store.

    The batch's listings are added to the consolidated table, which lies in one
    folder per month.  Only the months that they touch are computed anew; all
    others are taken over from the series of the batch before.  Every batch
    has its own folders, so it can be run again.
    """
    consolidated, series = f"{out_dir}/consolidated_listings", f"{out_dir}/monthly_market_series"
    added = I.consolidate_listings(ST.read_store(spark, store_path).where(F.col("batch") == batch))
    added.withColumn("month", F.coalesce("snapshot_date", F.lit("none"))).hint("rebalance", "month").write.mode(
        "overwrite").partitionBy("month").parquet(f"{consolidated}/batch={batch}")
    listings = spark.read.schema(f"{', '.join(f'{c} string' for c in added.columns)}, batch long, month string").parquet(consolidated)
    # Distinct months, a few hundred texts.
    touched = [r[0] for r in listings.where(F.col("batch") == batch).select("month").distinct().collect()]
    current = listings.where((F.col("batch") <= batch) & F.col("month").isin(touched)).drop("batch", "month")
    fresh = D.monthly_market_series(C.clean_listings(current))
    if batch > 0:
        before = read_table(spark, f"{series}/batch={batch - 1}")
        fresh = before.where(~F.col("period").cast("string").isin(touched)).unionByName(fresh)
    return _save(spark, fresh, series, f"batch={batch}")


def refresh_market_series(spark: SparkSession, store_path: str, out_dir: str, listings: DataFrame, order: list[str],
                          batch: int = 1) -> DataFrame:
    """Take a batch of listings into the store, update the market series and report which months it revised."""
    ST.merge_batch(spark, store_path, listings, order, batch)
    now = update_market_series(spark, store_path, out_dir, batch)
    before = read_table(spark, f"{out_dir}/monthly_market_series/batch={batch - 1}").select(
        "period", F.col("listings_count").alias("previous_listings_count"), F.col("median_price").alias("previous_median_price"))
    return now.join(before, "period", "left").select(
        "period", "listings_count", "median_price",
        F.coalesce("previous_listings_count", F.lit(0)).alias("previous_listings_count"), "previous_median_price",
        (F.col("listings_count") != F.coalesce("previous_listings_count", F.lit(0))).alias("revised"))
