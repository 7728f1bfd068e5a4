"""Time on the market, relisted motorcycles, corrections, price ranges and price cuts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearshift.operators import adverts as AD
from gearshift.operators import clean as C
from gearshift.operators import recommend as R
from gearshift.operators import store as STORE
from gearshift.plans import queries as Q
from gearshift.plans import sql as S
from gearshift.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA
from gearshift.streaming import listings as ST
from gearshift.streaming import price_cuts as PC
from tests.conftest import assert_same_rows, data_dir, rows_of_duck, rows_of_spark

QUERIES = {
    "correct_stored_listings": S.CORRECT_STORED_LISTINGS,
    "time_on_market": S.TIME_ON_MARKET,
    "relisted_motorcycles": S.RELISTED_MOTORCYCLES,
    "stream_price_cuts": S.PRICE_CUTS,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, duck, name):
    df = getattr(Q, name)(spark, data_dir())
    assert df.columns == [d[0] for d in duck.execute(QUERIES[name]).description]
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, QUERIES[name]))


def listings(spark, *rows):
    base = {"listing_date": "2024-01-01", "snapshot_date": "2024-01-10", "source": "s", "brand": "alfa", "model": "m", "year": "2020",
            "km": "4000", "engine_cc": "300", "price": "5000", "province": "mi", "url": "u", "archive_url": "a", "source_page": "p"}
    return spark.createDataFrame([tuple((base | row).get(c) for c in LISTING_COLUMNS) for row in rows], LISTING_SCHEMA)


# ------------------------------------------------------------------ corrections

def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_a_correction_replaces_stored_rows_and_can_be_undone(spark, tmp_path):
    old, new, log = (str(tmp_path / name) for name in ("old", "new", "log"))
    stored = listings(spark, {"url": "a", "price": "6200"}, {"url": "b", "snapshot_date": None, "model": ""},
                      {"url": "c", "snapshot_date": "2021-05-01"}, {"url": "d"})
    STORE.write_batch(stored, old, 0)
    batch = listings(spark, {"url": "a", "price": "6100", "region": "lazio"}, {"url": "a", "price": "6150"},
                     {"url": "b", "snapshot_date": None, "model": None}, {"url": "e"}).withColumn("arrival", F.col("price"))
    changes = STORE.correct_store(spark, old, batch, ["arrival"], 1, new, log)
    assert values(changes) == [("2024-01-10", "a", "price", "6200", "6100"), ("2024-01-10", "a", "region", None, "lazio"),
                               (None, "b", "model", "", None)]
    assert values(STORE.read_store(spark, new), "url", "price", "batch") == [
        ("a", "6100", 1), ("b", "5000", 1), ("c", "5000", 0), ("d", "5000", 0), ("e", "5000", 1)]
    assert STORE.correct_store(spark, new, batch, ["arrival"], 2, f"{new}2", f"{log}2").isEmpty()
    assert values(STORE.read_store(spark, f"{new}2"), *LISTING_COLUMNS) == values(STORE.read_store(spark, new), *LISTING_COLUMNS)
    # The old values, put back, give the stored rows again.
    undo = {(r.url, r.column_name): r.stored_value for r in changes.collect()}
    back = [tuple(undo.get((r.url, c), r[c]) for c in LISTING_COLUMNS)
            for r in STORE.read_store(spark, new).where("url <> 'e'").collect()]
    assert sorted(back, key=str) == values(stored)


def test_a_correction_that_broke_off_can_be_repeated(spark, tmp_path):
    old, new, log = (str(tmp_path / name) for name in ("old", "new", "log"))
    STORE.write_batch(listings(spark, {"url": "a"}, {"url": "b"}, {"url": "c", "snapshot_date": "2021-05-01"}), old, 0)
    batch = listings(spark, {"url": "a", "price": "1"}).withColumn("arrival", F.col("price"))
    for _ in range(2):
        assert STORE.correct_store(spark, old, batch, ["arrival"], 1, new, log).count() == 1
        assert values(STORE.read_store(spark, new), "url", "price") == [("a", "1"), ("b", "5000"), ("c", "5000")]


# ------------------------------------------------------------------ adverts

def test_open_adverts_count_for_as_long_as_they_were_watched(spark):
    rows = [("gone10", "2024-01-01", "2024-01-11", "a"), ("gone30", "2024-01-01", "2024-01-31", "a"),
            ("gone30", "2024-01-05", "2024-01-08", "z"), ("open20", "2024-02-09", "2024-02-29", "a"),
            ("open20", "2024-02-09", "2024-02-29", "b"), ("only", "2024-03-01", "2024-02-02", "c"), ("undated", "2024-01-01", None, "d")]
    table = spark.createDataFrame(
        [(u, dt.date.fromisoformat(listed), seen and dt.date.fromisoformat(seen), c) for u, listed, seen, c in rows * 2],
        "url string, listing_date date, snapshot_date date, cluster_id string")
    got = {r.cluster_id: tuple(r)[1:] for r in AD.time_on_market(table).collect()}
    assert got == {"a": (3, 1, 30, pytest.approx(0), pytest.approx(0)), "c": (1, 1, None, 1.0, 1.0)}
    early = table.where("url <> 'gone30'")
    assert AD.time_on_market(early).where("cluster_id = 'a'").first().listed_after_30_days == pytest.approx(0.5)


def test_a_chain_of_equal_traits_is_one_motorcycle(spark):
    chain = [{"url": f"u{k:02}", "km": str(1000 + k + step), "listing_date": f"2024-02-{28 - k:02}"} for k in range(12) for step in (0, 1)]
    odd = [{"url": "x1", "province": None}, {"url": "x2", "province": None}, {"url": "x3", "km": "0"}, {"url": "x4", "km": "0"},
           {"url": "y1", "brand": " ALFA "}, {"url": "y2"}, {"url": "y2"}]
    got = {r.url: tuple(r)[1:] for r in AD.relisted_motorcycles(C.clean_listings(listings(spark, *chain, *odd))).collect()}
    assert {u: v[0] for u, v in got.items()} == {
        **{f"u{k:02}": "u00" for k in range(12)}, "x1": "x1", "x2": "x2", "x3": "x3", "x4": "x4", "y1": "y1", "y2": "y1"}
    assert got["u00"] == ("u00", 12, dt.date(2024, 2, 28), 12) and got["u11"] == ("u00", 12, dt.date(2024, 2, 17), 1)
    assert got["x1"][1:] == (1, dt.date(2024, 1, 1), 1) and [got["y1"][3], got["y2"][3]] == [1, 2]


# ------------------------------------------------------------------ price ranges

def test_price_ranges_follow_the_misses_of_earlier_forecasts(spark):
    months = [dt.date(2024, 1, 1) + dt.timedelta(days=31 * k) for k in range(14)]
    prices = [1000.0] * 12 + [900.0, 1500.0]
    series = spark.createDataFrame([("c", m, p) for m, p in zip(months, prices)], "cluster_id string, period date, median_price double")
    periods = F.array(*[F.lit(dt.date(2026, m, 30)) for m in (6, 9, 11)])
    windows = spark.createDataFrame([("c", dt.date(2026, m, 30), 5000.0, 5000.0) for m in (6, 9, 11)],
                                    "cluster_id string, period date, predicted_median_price double, historical_cluster_median double")
    one, two, three = R.future_price_ranges(windows, series, periods).orderBy("period").collect()
    # After 12 months the level is 1000; after 13 it is 0.35 * 900 + 0.65 * 1000 = 965.
    low, high = 5000 * 0.9, 5000 * 1500 / 965
    assert (one.low_price, one.high_price) == (pytest.approx(low + 0.1 * (high - low)), pytest.approx(low + 0.9 * (high - low)))
    assert (one.cheaper_share, one.past_forecasts) == (0.5, 2)
    assert (two.low_price, two.high_price, two.cheaper_share, two.past_forecasts) == (7500.0, 7500.0, 0.0, 1)
    assert (three.low_price, three.cheaper_share, three.past_forecasts) == (None, None, 0)


# ------------------------------------------------------------------ price cuts

def cuts(df):
    return sorted((r.url, r.snapshot_date.day, r.price, r.previous_snapshot_date.day, r.previous_price) for r in df.collect())


def test_late_sightings_correct_cuts_and_restarts_add_none(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))

    def arrive(*seen):
        rows = [{"url": url, "snapshot_date": f"2024-01-{day:02}", "price": str(price)} for url, day, price in seen]
        listings(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        return run()

    def run():
        return cuts(PC.stream_price_cuts(ST.read_listing_stream(spark, landing, max_files_per_trigger=1), table, checkpoint))

    assert arrive(("a", 1, 5000), ("a", 9, 4500), ("a", 9, 4700), ("b", 3, 100)) == [("a", 9, 4500.0, 1, 5000.0)]
    assert run() == [("a", 9, 4500.0, 1, 5000.0)]
    # A sighting in between adds a cut and changes the next one's predecessor.
    assert arrive(("a", 5, 4800), ("b", 1, 90)) == [("a", 5, 4800.0, 1, 5000.0), ("a", 9, 4500.0, 5, 4800.0)]
    # A lower price of a known day removes the cut after it.
    assert arrive(("a", 5, 4400), ("a", 1, 5000)) == [("a", 5, 4400.0, 1, 5000.0)]
    rows = PC._sightings(spark, table).count()
    assert arrive(("a", 5, 4400), ("a", 9, 4600)) == [("a", 5, 4400.0, 1, 5000.0)]
    assert PC._sightings(spark, table).count() == rows


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    first, second = (C.clean_listings(listings(spark, *rows)) for rows in (
        [{"price": "5000"}], [{"price": "4000", "snapshot_date": "2024-01-12"}, {"price": "4500", "snapshot_date": "2024-01-11"}]))
    spark.createDataFrame([], PC.SIGHTINGS).drop("batch_id").write.parquet(f"{table}/batch_id=-1")
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        PC.merge_sightings(spark, table, batch, batch_id)
    assert cuts(PC.read_price_cuts(spark, table)) == [("u", 11, 4500.0, 10, 5000.0), ("u", 12, 4000.0, 11, 4500.0)]
