"""Named queries: each takes a session and the folder holding the tables.

Every query reads the listing tables of ``folder`` (``<name>.parquet``, a file
or a folder of part files) and returns a DataFrame.  Most run nothing until an
action; forecasting queries checkpoint their small series first, and streaming
and multi-output jobs run while the query is built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearshift.config import Thresholds
from gearshift.operators import adverts as AD
from gearshift.operators import approx as AP
from gearshift.operators import clean as C
from gearshift.operators import describe as D
from gearshift.operators import evaluate as E
from gearshift.operators import levels as LV
from gearshift.operators import recommend as R
from gearshift.operators import segments as S
from gearshift.operators import series as SR
from gearshift.operators import store as STORE
from gearshift.plans import jobs as J
from gearshift.session import checkpoint_base, work_dir
from gearshift.sources.tables import LISTING_COLUMNS, read_listings, read_table, table_path
from gearshift.streaming import listings as ST
from gearshift.streaming import price_cuts as PC

def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The collected listing rows as text, required columns checked."""
    return read_listings(spark, table_path(folder, "listing_rows"))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_listings(raw_listings(spark, folder))


def clustered(spark: SparkSession, folder: str) -> DataFrame:
    return S.assign_clusters(S.core_market(clean(spark, folder)))


def segment_months(spark: SparkSession, folder: str) -> DataFrame:
    return D.segment_monthly(S.assign_segments(clean(spark, folder)))


# ---------------------------------------------------------------- cleaning

def read_listings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings as text; fails naming every missing required column."""
    return raw_listings(spark, folder)


def coerce_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing columns (numbers, dates, text, flags)."""
    return C.coerce_listings(raw_listings(spark, folder))


def valid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listings with a date, plausible year and positive price."""
    return C.valid_listings(C.coerce_listings(raw_listings(spark, folder)))


def listing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Valid listings with age, mileage per year, price per cc and era."""
    return C.listing_features(valid_listings(spark, folder))


def seasonal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Listing features plus season and riding-season flag."""
    return C.seasonal_features(listing_features(spark, folder))


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean listing fact table."""
    return clean(spark, folder)


def core_market(spark: SparkSession, folder: str) -> DataFrame:
    """Core-market clean listings."""
    return S.core_market(clean(spark, folder))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Core listings with age band, km band and cell id."""
    return clustered(spark, folder)


def classify_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings with one motorcycle type each."""
    return S.classify_listings(clean(spark, folder))


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean listing and overlapping segment."""
    return S.assign_segments(clean(spark, folder))


# ---------------------------------------------------------------- descriptive

def group_summary(spark: SparkSession, folder: str, group_col: str = "brand") -> DataFrame:
    """Price statistics per brand (or any listing column)."""
    return D.group_summary(clean(spark, folder), group_col)


def seasonal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Riding/off season and four-season price statistics."""
    return D.seasonal_summary(clean(spark, folder))


def weekly_market_series(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-market weekly series."""
    return D.weekly_market_series(clean(spark, folder))


def monthly_market_series(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-market monthly series."""
    return D.monthly_market_series(clean(spark, folder))


def segment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics per segment."""
    return segment_months(spark, folder)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per segment."""
    return D.segment_summary(segment_months(spark, folder))


def core_series(spark: SparkSession, folder: str) -> DataFrame:
    """The core segment's processed monthly series."""
    return D.core_series(segment_months(spark, folder))


def recent_reliable_months(spark: SparkSession, folder: str) -> DataFrame:
    """The eight latest reliable core months."""
    return D.recent_reliable_months(segment_months(spark, folder))


def smoothed_segment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling medians of full-market and reliable core months."""
    return D.smoothed_segment_series(segment_months(spark, folder))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all 20 age-by-mileage cells."""
    return D.cluster_summary(clustered(spark, folder))


def cluster_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series per cell."""
    return D.cluster_series(clustered(spark, folder))


def eligible_series(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with enough observed months to forecast."""
    return D.eligible_series(D.cluster_series(clustered(spark, folder)))


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Strong, weak and empty cell counts."""
    return D.coverage_counts(D.cluster_summary(clustered(spark, folder)))


def price_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Median price matrix, age by km."""
    return D.price_matrix(D.cluster_summary(clustered(spark, folder)))


def count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Listing count matrix, age by km."""
    return D.count_matrix(D.cluster_summary(clustered(spark, folder)))


def buying_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap / fair / normal / expensive label per non-empty cell."""
    return R.buying_advice(D.cluster_summary(clustered(spark, folder)))


def top_buying_advice(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight advice rows in report order."""
    return R.top_buying_advice(buying_advice(spark, folder))


def price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median, mean, p99 and count above p99 of all clean prices."""
    return D.price_profile(clean(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """24-bin price histogram per motorcycle type."""
    return D.price_histogram(S.classify_listings(clean(spark, folder)))


def price_age_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price-on-age line for trimmed core listings."""
    return D.price_age_trend(clean(spark, folder))


def band_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per age band and per km band."""
    return D.band_box_stats(clustered(spark, folder))


def smoothed_type_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly median per type with its rolling three-month median."""
    return D.smoothed_type_series(S.classify_listings(clean(spark, folder)))


# ---------------------------------------------------------------- forecasting

TH = Thresholds()
CELL = ("cluster_id",)
FUTURE_START = _dt.date(2026, 6, 1)
FUTURE_MONTHS = 7

MARKET_LAG_COLUMNS = ("period", "median_price", "avg_price", "median_price_lag_1", "median_price_lag_2",
                      "median_price_lag_3", "median_price_lag_4", "rolling_mean_4", "rolling_std_4",
                      "listings_count", "avg_km", "avg_age", "vintage_share", "youngtimer_share",
                      "two_stroke_share", "month", "week_number")


def market_supervised(spark: SparkSession, folder: str) -> DataFrame:
    return SR.lag_features(D.monthly_market_series(clean(spark, folder)), lags=TH.market_lags)


def market_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split supervised market frame, checkpointed: every model branch
    reads the small frame instead of rescanning the listings."""
    checkpoint_base(spark)
    return SR.chronological_split(market_supervised(spark, folder), test_size=TH.test_size,
                                  min_rows=TH.min_split_rows).checkpoint()


def market_features(df: DataFrame) -> list[str]:
    return SR.feature_columns(df.columns, lags=TH.market_lags)


def cell_series(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready monthly series of every cell."""
    return SR.prepare_series(D.cluster_series(clustered(spark, folder)))


def cell_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Every month of the evaluated cells (eligible, with enough supervised
    rows), with lag features and the ``is_supervised`` mark.  Built with
    windows over the aggregated series only: the listings are scanned once."""
    checkpoint_base(spark)
    # Checkpointed: the series is small and feeds several model branches.
    return J.cell_frame(clustered(spark, folder)).checkpoint()


def cell_supervised(frame: DataFrame) -> DataFrame:
    """Supervised rows of the evaluated cells."""
    return frame.filter("is_supervised").drop("is_supervised")


def evaluated_series(frame: DataFrame) -> DataFrame:
    """The plain monthly series rows of the evaluated cells."""
    return frame.select("age_band", "km_band", "period", "median_price", "avg_price", "listings_count",
                        "avg_km", "avg_age", "cluster_id", "week_number", "month", "riding_season_share")


def cell_split_of(frame: DataFrame) -> DataFrame:
    """Train / test split of every evaluated cell's supervised rows."""
    return SR.chronological_split(cell_supervised(frame), keys=CELL, test_size=TH.test_size,
                                  min_rows=TH.min_supervised_rows)


def cell_features(df: DataFrame) -> list[str]:
    return SR.feature_columns(df.columns, lags=TH.cluster_lags)


def _with_model(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns({"model": F.lit(name), "method": F.lit(name)})


def cell_split(spark: SparkSession, folder: str) -> DataFrame:
    return cell_split_of(cell_frame(spark, folder))


BRAND_REGION = ("brand", "region")


def keyed_market_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price series per brand and region (listings where both are
    known): thousands of short series, the input the keyed forecasting
    operators are built for."""
    c = clean(spark, folder)
    known = (F.col("brand").isNotNull() & (F.col("brand") != "")
             & F.col("region").isNotNull() & (F.col("region") != ""))
    return D.market_series(c.filter(known), "month", keys=BRAND_REGION)


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged, chronologically split brand x region series."""
    frame = SR.lag_features(keyed_market_series(spark, folder), lags=TH.market_lags, keys=BRAND_REGION)
    return SR.chronological_split(frame, keys=BRAND_REGION, test_size=TH.test_size, min_rows=TH.min_split_rows)


def long_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged, chronologically split brand x region series of at least 20 months."""
    months = F.count(F.lit(1)).over(Window.partitionBy(*BRAND_REGION))
    series = keyed_market_series(spark, folder).withColumn("months", months).filter(F.col("months") >= TH.min_months)
    frame = SR.lag_features(series.drop("months"), lags=TH.market_lags, keys=BRAND_REGION)
    return SR.chronological_split(frame, keys=BRAND_REGION, test_size=TH.test_size, min_rows=TH.min_supervised_rows)


def prepare_series(spark: SparkSession, folder: str) -> DataFrame:
    """Cell series ready for modelling."""
    return cell_series(spark, folder)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Supervised market frame with four lags and rolling statistics."""
    return market_supervised(spark, folder).select(*MARKET_LAG_COLUMNS)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / test label of each supervised market month."""
    return market_split(spark, folder).select("period", "split")


# ---------------------------------------------------------------- collection

ARRIVAL = ["_file", "_row"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name))


def _with_arrival(df: DataFrame) -> DataFrame:
    """Stored order of a Parquet table: file name, then row position in the file."""
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def parse_index_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Captures listed in the stored answers of the capture index; unreadable answers are set aside in a table."""
    return J.index_captures(spark, _table(spark, folder, "index_responses"), work_dir(spark, "index-responses"))


def _new_store(spark: SparkSession, folder: str, out: str) -> str:
    """A store of its own for one run, holding the stored listings as batch 0."""
    STORE.write_batch(_table(spark, folder, "stored_listings"), f"{out}/store", 0)
    return f"{out}/store"


def append_new_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the collected batch was written to it: unseen (snapshot_date, url) pairs added."""
    store = _new_store(spark, folder, work_dir(spark, "append"))
    STORE.merge_batch(spark, store, _with_arrival(_table(spark, folder, "listing_rows")), ARRIVAL, 1)
    return STORE.read_store(spark, store).select(*LISTING_COLUMNS)


def correct_stored_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored value that the collected batch corrected; the corrected store is written beside the old one."""
    out = work_dir(spark, "correct")
    return STORE.correct_store(spark, _new_store(spark, folder, out), _with_arrival(_table(spark, folder, "listing_rows")),
                               ARRIVAL, 1, f"{out}/corrected_store", f"{out}/changed_values")


# ---------------------------------------------------------------- approximate and streaming

def approx_cell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per non-empty cell."""
    return AP.approx_cell_quantiles(clustered(spark, folder))


def approx_monthly_adverts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and estimated distinct adverts per snapshot month."""
    return AP.approx_monthly_adverts(clean(spark, folder))


def _listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    return ST.read_listing_stream(spark, table_path(folder, "listing_rows"))


def stream_clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings appended batch by batch from the listing stream."""
    out = work_dir(spark, "stream-clean")
    return ST.stream_clean_listings(_listing_stream(spark, folder), f"{out}/table", f"{out}/checkpoint")


def stream_collect_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listing store after merging the streamed batch."""
    out = work_dir(spark, "stream-collect")
    return ST.stream_merge_listings(_listing_stream(spark, folder), _new_store(spark, folder, out), f"{out}/checkpoint")


def resume_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batch into the store, then restart the same job: the
    restart resumes from the checkpoint and adds nothing."""
    out = work_dir(spark, "resume-collection")
    store = _new_store(spark, folder, out)
    for _ in range(2):
        merged = ST.stream_merge_listings(_listing_stream(spark, folder), store, f"{out}/checkpoint")
    return merged


def stream_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts that were cut in price, kept up to date while sightings stream in."""
    out = work_dir(spark, "stream-cuts")
    return PC.stream_price_cuts(_listing_stream(spark, folder), f"{out}/sightings", f"{out}/checkpoint")


def stream_cell_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts and mean prices per cell and month."""
    out = work_dir(spark, "stream-cells")
    return ST.stream_cell_month_counts(_listing_stream(spark, folder), f"{out}/table", f"{out}/checkpoint")


# ---------------------------------------------------------------- multi-output jobs

def preprocess_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store listings; write weekly, monthly and seasonal tables."""
    return J.preprocess_listings(spark, table_path(folder, "listing_rows"), work_dir(spark, "preprocess"))


def market_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Market backtest of all models; returns the error metrics."""
    return J.market_forecast_backtest(spark, clean(spark, folder), work_dir(spark, "market-backtest"))


def buying_period_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Market backtest, then test months ranked by expected saving."""
    out = work_dir(spark, "buying-periods")
    J.market_forecast_backtest(spark, clean(spark, folder), out)
    return J.buying_period_recommendation(spark, out)


def segment_median_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Segment tables; returns the per-segment summary."""
    return J.segment_median_analysis(spark, clean(spark, folder), work_dir(spark, "segments"))


def age_km_market_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Cell tables; returns the 20-cell summary."""
    return J.age_km_market_insights(spark, clean(spark, folder), work_dir(spark, "cells"))


def cluster_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Cell backtests; returns the per-cell model metrics."""
    return J.cluster_forecast_backtest(spark, clean(spark, folder), work_dir(spark, "cell-backtest"))


def future_buy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Cell backtests, then the scored future windows of each cell's best model."""
    out = work_dir(spark, "future")
    J.cluster_forecast_backtest(spark, clean(spark, folder), out)
    return J.future_buy_forecast(spark, out, FUTURE_START, FUTURE_MONTHS)


def run_all_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis chain, step by step."""
    return J.run_all_steps(spark, table_path(folder, "listing_rows"), work_dir(spark, "all-steps"))


def collect_archived_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Archived pages of sampled captures parsed and merged into the store."""
    return J.collect_archived_listings(
        spark, _table(spark, folder, "start_pages"), _table(spark, folder, "capture_index"),
        _table(spark, folder, "archive_pages"), _table(spark, folder, "stored_listings"),
        _table(spark, folder, "provinces"), work_dir(spark, "collect-archived"))


def collect_live_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Live pages parsed, stamped and merged into the store."""
    return J.collect_live_listings(spark, _table(spark, folder, "live_pages"), _table(spark, folder, "stored_listings"),
                                   _table(spark, folder, "provinces"), work_dir(spark, "collect-live"))


def collect_sampled_captures(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every capture chosen from the index answers; its listings go into the store."""
    out = work_dir(spark, "sampled-captures")
    return J.collect_sampled_captures(
        spark, _table(spark, folder, "index_responses"), _table(spark, folder, "captured_pages"),
        _table(spark, folder, "provinces"), _new_store(spark, folder, out), out)


def refresh_market_series(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly market series after a new batch, and which months the batch revised."""
    out = work_dir(spark, "refresh-series")
    store = _new_store(spark, folder, out)
    J.update_market_series(spark, store, out, 0)
    return J.refresh_market_series(spark, store, out, _with_arrival(_table(spark, folder, "listing_rows")), ARRIVAL)


# ---------------------------------------------------------------- adverts, quality and price levels

def advert_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """How long every advert stayed listed and how its price moved."""
    return AD.advert_lifecycles(clean(spark, folder))


def time_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """How long adverts of each cell stay listed, with open adverts counted for as long as they were watched."""
    return AD.time_on_market(clustered(spark, folder))


def relisted_motorcycles(spark: SparkSession, folder: str) -> DataFrame:
    """Every advert with the motorcycle that it offers, which may have been listed under other URLs."""
    return AD.relisted_motorcycles(clean(spark, folder))


def score_open_adverts(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts of the latest collection month against the median price of their cell."""
    return J.open_advert_scores(spark, clustered(spark, folder), work_dir(spark, "open-adverts"))


def backtest_buy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's buy score with what was known then, and what buying saved against waiting."""
    return J.buy_score_backtest(spark, clustered(spark, folder), work_dir(spark, "buy-scores"))


def listing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped and why, repeats and missing fields per source and snapshot month."""
    return J.audit_listings(spark, raw_listings(spark, folder), _table(spark, folder, "provinces"), work_dir(spark, "audit"))


def price_mix_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price movement split into price and mix."""
    return LV.price_mix_index(D.cluster_series(clustered(spark, folder)))


def region_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """What each region asks for motorcycles of like age and mileage."""
    return LV.region_price_levels(clustered(spark, folder), _table(spark, folder, "provinces"))
