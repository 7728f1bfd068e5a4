"""Store batches, series upkeep, capture outcomes, adverts, audits and price levels.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gearshift.operators import adverts as AD
from gearshift.operators import levels as LV
from gearshift.operators import quality as QA
from gearshift.operators import recommend as R
from gearshift.operators import store as ST
from gearshift.plans import jobs as J
from gearshift.plans import queries as Q
from gearshift.plans import sql as S
from gearshift.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, read_table
from tests.conftest import assert_same_rows, data_dir, rows_of_duck, rows_of_spark

QUERIES = {
    "advert_lifecycles": S.ADVERT_LIFECYCLES,
    "score_open_adverts": S.SCORE_OPEN_ADVERTS,
    "backtest_buy_scores": S.BACKTEST_BUY_SCORES,
    "listing_quality_report": S.LISTING_QUALITY_REPORT,
    "price_mix_index": S.PRICE_MIX_INDEX,
    "region_price_levels": S.REGION_PRICE_LEVELS,
    "refresh_market_series": S.REFRESH_MARKET_SERIES,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, duck, name):
    df = getattr(Q, name)(spark, data_dir())
    assert df.columns == [d[0] for d in duck.execute(QUERIES[name]).description]
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, QUERIES[name]))


def listing(**values):
    base = {"listing_date": "2024-03-05", "snapshot_date": "2024-03-10", "source": "s", "brand": "alfa", "model": "m",
            "year": "2020", "km": "4000", "engine_cc": "300", "price": "5000", "url": "u", "archive_url": "a", "source_page": "p"}
    return tuple((base | values).get(c) for c in LISTING_COLUMNS)


def listings(spark, *rows):
    return spark.createDataFrame([listing(**row) for row in rows], LISTING_SCHEMA)


# ------------------------------------------------------------------ store and series

def test_a_batch_adds_unseen_keys_only_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "store")
    ST.write_batch(listings(spark, {"url": "a"}, {"url": "b", "snapshot_date": None}), path, 0)
    batch = listings(spark, {"url": "a", "price": "1"}, {"url": "b", "snapshot_date": None}, {"url": "b", "snapshot_date": "n.d."},
                     {"url": "c", "price": "2"}, {"url": "c", "price": "1"}).withColumn("arrival", F.col("price"))
    for _ in range(2):
        added = ST.merge_batch(spark, path, batch, ["arrival"], 1)
        assert sorted((r.url, r.snapshot_date, r.price) for r in added.collect()) == [("b", "n.d.", "5000"), ("c", "2024-03-10", "1")]
    assert ST.merge_batch(spark, path, batch, ["arrival"], 2).isEmpty()
    assert ST.read_store(spark, path).count() == 4


def test_series_upkeep_touches_only_the_months_of_the_batch(spark, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    ST.write_batch(listings(spark, {"url": "a"}, {"url": "b", "price": "7000"}, {"url": "c", "listing_date": "2023-01-31"}), store, 0)
    J.update_market_series(spark, store, out, 0)
    batch = listings(spark, {"url": "a", "price": "1"}, {"url": "d", "price": "9000"}, {"url": "e", "listing_date": "2019-05-01"},
                     {"url": "f", "listing_date": "n.d."}).withColumn("arrival", F.col("price"))
    got = J.refresh_market_series(spark, store, out, batch, ["arrival"]).orderBy("period").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2019, 5, 31), 1, 5000.0, 0, None, True), (dt.date(2023, 1, 31), 1, 5000.0, 1, 5000.0, False),
        (dt.date(2024, 3, 31), 3, 7000.0, 2, 6000.0, True)]
    again = J.refresh_market_series(spark, store, out, batch, ["arrival"], batch=2)
    assert again.where("revised").isEmpty() and again.count() == 3
    assert read_table(spark, f"{out}/consolidated_listings").count() == 6


# ------------------------------------------------------------------ capture outcomes

CARD = ('<li class="app-list-item"><a class="app-linked-title" href="/ad-{0}" title="Alfa 300 usata">x</a>'
        '<div class="app-price">{1}</div></li>')


def test_every_chosen_capture_has_an_outcome_and_open_ones_are_handed_on(spark, tmp_path):
    header = ["timestamp", "original", "statuscode", "mimetype", "digest"]
    captures = [[f"2024010{k}000000", f"http://site.example/{k}", "200", "text/html", f"D{k}"] for k in range(1, 6)]
    responses = spark.createDataFrame([(1, "p", json.dumps([header, *captures])), (2, "p", "<html>")],
                                      "response_id long, source_page string, response_text string")
    cards = CARD.format(1, "5.000 €") + CARD.format(1, "5.000 €") + CARD.format(2, "ask")
    rows = [(9, 1, f"<ul>{cards}</ul>"), (3, 1, None), (4, 2, "<ul></ul>"), (5, 3, None), (6, 3, None), (7, 8, f"<ul>{cards}</ul>"),
            (10, 1, "<ul></ul>")]
    pages = spark.createDataFrame([(order, "p", f"2024010{k}000000", "o", html) for order, k, html in rows],
                                  "page_order long, source_page string, timestamp string, original string, html_text string")
    provinces = spark.createDataFrame([("mi", "lombardia")], "province string, region string")
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    ST.write_batch(listings(spark), store, 0)

    def outcomes(table):
        return sorted((r.digest, r.outcome, r.listings_count) for r in table.collect())

    first = J.collect_sampled_captures(spark, responses, pages, provinces, store, out)
    assert outcomes(first) == [("D1", "collected", 2), ("D2", "no_listings", 0), ("D3", "failed", 0), ("D4", "missing", 0),
                               ("D5", "missing", 0)]
    assert [r.response_id for r in read_table(spark, f"{out}/unreadable_responses").collect()] == [2]
    waiting = read_table(spark, f"{out}/open_captures").orderBy("digest").collect()
    assert [(r.digest, r.original) for r in waiting] == [(f"D{k}", f"http://site.example/{k}") for k in (3, 4, 5)]
    assert [(r.snapshot_date, r.price) for r in ST.read_store(spark, store).collect()] == [("2024-01-01", "5000")]

    # The next run has one more page and parses only what was open.
    later = pages.unionByName(spark.createDataFrame([(11, "p", "20240104000000", "o", f"<ul>{cards}</ul>")], pages.schema))
    second = J.collect_sampled_captures(spark, responses, later, provinces, store, f"{out}/2", batch=2, known=first)
    assert outcomes(second) == [("D1", "collected", 2), ("D2", "no_listings", 0), ("D3", "failed", 0), ("D4", "collected", 2),
                                ("D5", "missing", 0)]
    assert {r.page_order for r in read_table(spark, f"{out}/2/listings").collect()} == {11}
    assert sorted(r.snapshot_date for r in ST.read_store(spark, store).collect()) == ["2024-01-01", "2024-01-04"]


def test_collected_captures_of_the_tables_are_consistent(spark):
    got = Q.collect_sampled_captures(spark, data_dir())
    assert got.columns == ["source_page", "timestamp", "digest", "outcome", "listings_count"]
    counts = {r.outcome: (r["count"], r.least, r.most) for r in got.groupBy("outcome").agg(
        {"*": "count", "listings_count": "min"}).toDF("outcome", "a", "b").selectExpr("outcome", "a as count", "b as least", "b as most")
        .collect()}
    assert set(counts) == {"collected", "no_listings", "failed", "missing"}
    assert got.where("(outcome = 'collected') <> (listings_count > 0)").isEmpty()


# ------------------------------------------------------------------ adverts

def test_lifecycles_count_moves_between_sightings(spark):
    days = [dt.date(2024, 1, d) for d in (1, 8, 15, 20)]
    rows = [("a", d, p) for d, p in zip(days, (5000.0, 4800.0, 4900.0, 4500.0))] + [("a", days[1], 6000.0), ("b", days[0], 10.0)]
    rows += [("a", None, 1.0), ("b", days[0], 10.0)]
    clean = spark.createDataFrame(rows[::-1], "url string, snapshot_date date, price double")
    a, b = AD.advert_lifecycles(clean).orderBy("url").collect()
    assert tuple(a) == ("a", days[0], days[3], 4, 19, 5000.0, 4500.0, 2, 1, -10.0)
    assert tuple(b) == ("b", days[0], days[0], 1, 0, 10.0, 10.0, 0, 0, 0.0)


def test_open_adverts_take_the_cheapest_row_of_their_latest_day(spark):
    day = dt.date
    rows = [("a", day(2024, 5, 2), "x__y", 4500.0), ("a", day(2024, 5, 1), "x__y", 1.0), ("a", day(2024, 5, 2), "a__b", 4500.0),
            ("a", day(2024, 5, 2), "x__y", 9000.0), ("old", day(2024, 4, 30), "x__y", 10.0), ("c", day(2024, 5, 31), "x__y", 5800.0)]
    seen = spark.createDataFrame(rows, "url string, snapshot_date date, cluster_id string, price double")
    summary = spark.createDataFrame([("x", "y", 5000.0, "strong"), ("a", "b", 5000.0, "weak"), ("q", "r", None, "empty")],
                                    "age_band string, km_band string, median_price double, coverage_status string")
    got = [tuple(r) for r in AD.score_open_adverts(seen, summary).orderBy("url").collect()]
    assert got == [("a", day(2024, 5, 2), "a__b", 4500.0, 5000.0, "weak", 10.0, "fair"),
                   ("c", day(2024, 5, 31), "x__y", 5800.0, 5000.0, "strong", -16.0, "expensive")]


def test_past_scores_use_past_months_and_savings_later_ones(spark, tmp_path):
    rows = [("c", dt.date(2024, 1, 31), 5000.0), ("c", dt.date(2024, 2, 29), 4000.0), ("c", dt.date(2024, 9, 30), 6000.0)]
    series = spark.createDataFrame(rows, "cluster_id string, period date, median_price double")
    got = R.backtest_buy_scores(series).orderBy("period").collect()
    # September is the seventh month after February, but the eighth after January.
    assert [(r.buy_score, r.later_median_price, r.realised_saving_pct) for r in got] == [
        (0.0, 4000.0, -20.0), (500.0, 6000.0, 50.0), (-1000.0, None, None)]
    assert [r.recommendation for r in got] == ["neutral", "good_buy_window", "expensive_window"]
    savings = {r.recommendation: (r.months, r.mean_realised_saving_pct) for r in R.savings_by_recommendation(
        R.backtest_buy_scores(series)).collect()}
    assert savings == {"neutral": (1, -20.0), "good_buy_window": (1, 50.0), "expensive_window": (0, None)}


# ------------------------------------------------------------------ audit and levels

def test_dropped_rows_count_under_their_first_fault_and_go_to_quarantine(spark, tmp_path):
    raw = listings(spark, {}, {}, {"listing_date": "2023-02-30", "year": None}, {"year": "1955", "price": "0"}, {"price": "n.d."},
                   {"snapshot_date": None, "km": None, "engine_cc": "0", "province": " MI"}, {"province": "zz"})
    provinces = spark.createDataFrame([("mi", "lombardia")], "province string, region string")
    got = {r.snapshot_month: tuple(r)[2:] for r in J.audit_listings(spark, raw, provinces, str(tmp_path)).collect()}
    assert got == {dt.date(2024, 3, 31): (6, 1, 3, 1, 1, 1, 0, 0, 6), None: (1, 0, 1, 0, 0, 0, 1, 1, 0)}
    held = read_table(spark, f"{tmp_path}/quarantine")
    assert held.columns == [*LISTING_COLUMNS, "drop_reason"]
    assert sorted((r.drop_reason, r.price) for r in held.collect()) == [("bad_price", "n.d."), ("bad_year", "0"), ("no_date", "5000")]
    assert QA.listing_quality_report(raw.limit(0), provinces).isEmpty()


def test_price_index_leaves_the_mix_out(spark):
    jan, feb, mar = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    rows = [("a", jan, 1, 4400.0), ("b", jan, 3, 7600.0), ("a", feb, 5, 4000.0), ("a", mar, 1, 3900.0), ("b", feb, 1, 8000.0),
            ("b", mar, 1, 8100.0)]
    series = spark.createDataFrame(rows, "cluster_id string, period date, listings_count long, median_price double")
    got = LV.price_mix_index(series).orderBy("period").collect()
    assert got[0].price_index == pytest.approx(97.142857) and got[1].price_index == pytest.approx(100)
    assert all(r.level_index == pytest.approx(r.price_index * r.mix_index / 100) for r in got)


def test_regions_compare_prices_with_their_cell(spark):
    rows = [("a", " MI", 4500.0), ("a", "mi", 5000.0), ("a", "zz", 5500.0), ("b", "Mi", 6600.0), ("b", None, 5400.0), ("b", "to", 6000.0)]
    clustered = spark.createDataFrame(rows, "cluster_id string, province string, price double")
    provinces = spark.createDataFrame([("mi", "lombardia"), ("to", "piemonte")], "province string, region string")
    got = {r.region: tuple(r)[1:] for r in LV.region_price_levels(clustered, provinces).collect()}
    assert got == {"lombardia": (3, 5000.0, 1.0, 0.0), "piemonte": (1, 6000.0, 1.0, 0.0)}
