"""Hand-made edge cases for cleaning, bands, series, forecasts and labels."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearshift.functions.stats import sign_test_p_value
from gearshift.operators import clean as C
from gearshift.operators import describe as D
from gearshift.operators import evaluate as E
from gearshift.operators import recommend as R
from gearshift.operators import segments as S
from gearshift.operators import series as SR
from gearshift.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA


def listing(**values):
    base = {c: None for c in LISTING_COLUMNS}
    base.update({"listing_date": "2024-03-03", "year": "2020", "price": "5000", "source": "market-archive",
                 "url": "u", "archive_url": "a", "source_page": "p"})
    base.update(values)
    return tuple(base[c] for c in LISTING_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_numbers_follow_italian_text_rules(spark):
    texts = ["€ 6.200", "5.500,50", "2019.0", "12.5", "n.d.", "", None, "  7 300 "]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    from gearshift.functions.parse import italian_number
    got = [r[0] for r in df.select(italian_number(F.col("price"))).collect()]
    assert got == [6200.0, 5500.5, 2019.0, 125.0, None, None, None, 7300.0]


def test_flags_dates_and_text(spark):
    rows = [listing(is_2stroke=f, has_documents=f, listing_date=d, brand=b)
            for f, d, b in [("SÌ", "2023-02-30", "  Acme "), ("Y", "n.d.", "ACME"), ("no", "2024-01-31", None),
                            (None, "2024-1-5", "Acme\t")]]
    out = C.coerce_listings(frame(spark, rows)).select("is_2stroke", "has_documents", "listing_date", "brand").collect()
    assert [r.is_2stroke for r in out] == [True, True, False, False]
    assert [r.listing_date for r in out] == [None, None, dt.date(2024, 1, 31), None]
    assert [r.brand for r in out] == ["acme", "acme", None, "acme"]


def test_validity_and_features(spark):
    rows = [listing(year=y, price=p, engine_cc=cc, km=km) for y, p, cc, km in [
        ("1959", "1000", "250", "1"), ("1960", "1000", "250", "1"), ("2026", "1000", "0", "300"),
        ("2027", "1000", "250", "1"), ("2000", "0", "250", "1"), ("1994", "900", "250", None),
        ("1995", "900", "250", None), ("2009", "900", "250", None), ("2010", "900", "250", None)]]
    out = C.clean_listings(frame(spark, rows)).orderBy("year", "price").collect()
    assert [r.year for r in out] == [1960.0, 1994.0, 1995.0, 2009.0, 2010.0, 2026.0]
    assert [r.market_segment for r in out] == ["vintage", "vintage", "youngtimer", "youngtimer", "modern", "modern"]
    newest = out[-1]
    assert newest.age == 0.0 and newest.km_per_year == 300.0 and newest.price_per_cc is None


def test_missing_required_columns_are_all_named(spark, tmp_path):
    path = str(tmp_path / "raw.csv")
    spark.createDataFrame([("2024-01-01", "x")], "listing_date string, brand string").coalesce(1) \
        .write.option("header", True).csv(path)
    from gearshift.sources.tables import read_listings
    with pytest.raises(ValueError) as err:
        read_listings(spark, path, "csv")
    for name in ("source", "model", "price", "has_documents"):
        assert name in str(err.value)
    assert "snapshot_date" not in str(err.value)


def test_km_bands_are_right_closed(spark):
    rows = [listing(km=str(k), engine_cc="300", price="5000", year="2020") for k in
            (-1, 0, 5000, 5001, 1000000, 1000001)]
    out = S.assign_clusters(S.core_market(C.clean_listings(frame(spark, rows)))).orderBy("km").collect()
    assert [(r.km, r.km_band) for r in out] == [(0.0, "0-5k"), (5000.0, "0-5k"), (5001.0, "5-10k"),
                                                 (1000000.0, "15k+")]
    assert out[0].cluster_id == "6-10__0-5k"


def test_type_and_segments_of_a_maxi_youngtimer(spark):
    row = listing(year="2008", engine_cc="690", price="4000", km="1")
    cl = C.clean_listings(frame(spark, [row]))
    assert S.classify_listings(cl).first().motorcycle_type == "maxi 690/701"
    segs = sorted(r.selected_segment for r in S.assign_segments(cl).collect())
    assert segs == ["full_market", "maxi_enduro_690_701", "vintage_epoca"]


def test_week_ends_on_sunday(spark):
    rows = [listing(listing_date=d) for d in ("2024-01-28", "2024-01-29")]
    out = D.weekly_market_series(C.clean_listings(frame(spark, rows))).orderBy("period").collect()
    assert [(r.period, r.month) for r in out] == [(dt.date(2024, 1, 28), 1), (dt.date(2024, 2, 4), 2)]


def test_one_cell_summary_and_empty_cells(spark):
    rows = [listing(price=str(p), km="100", engine_cc="300", year="2020") for p in (1000, 2000, 4000, 10000)]
    clustered = S.assign_clusters(S.core_market(C.clean_listings(frame(spark, rows))))
    summary = D.cluster_summary(clustered).collect()
    assert len(summary) == 20
    full = [r for r in summary if r.listings_count > 0]
    assert len(full) == 1
    r = full[0]
    assert (r.q25_price, r.median_price, r.q75_price) == (1750.0, 3000.0, 5500.0)
    assert r.coverage_status == "weak" and r.needs_more_observations and r.rows_needed_to_min20 == 16
    assert sum(1 for x in summary if x.coverage_status == "empty") == 19


def _series(spark, values, key=None):
    start = dt.date(2020, 1, 31)
    rows = []
    for i, v in enumerate(values):
        period = (dt.date(start.year + (start.month + i) // 12, (start.month + i) % 12 + 1, 1) - dt.timedelta(days=1))
        rows.append((key, period, float(v), 10, 1000.0, 3.0, 0.0, 0.0, 0.0, 5, period.month))
    return spark.createDataFrame(rows, "cluster_id string, period date, median_price double, listings_count long, "
                                       "avg_km double, avg_age double, vintage_share double, "
                                       "youngtimer_share double, two_stroke_share double, week_number int, month int")


def test_lag_features_drop_the_first_rows(spark):
    out = SR.lag_features(_series(spark, range(1, 7)).drop("cluster_id"), lags=3).orderBy("period").collect()
    assert len(out) == 2
    first = out[0]
    assert (first.median_price_lag_1, first.median_price_lag_2, first.median_price_lag_3) == (4.0, 3.0, 2.0)
    assert first.rolling_mean_4 == 2.5 and math.isclose(first.rolling_std_4, 1.290994, rel_tol=1e-6)


@pytest.mark.parametrize("n,train", [(10, 8), (16, 12), (41, 32), (68, 54), (9, None)])
def test_split_sizes(spark, n, train):
    out = SR.chronological_split(_series(spark, range(n)).drop("cluster_id")).collect()
    if train is None:
        assert out == []
    else:
        assert sum(r.split == "train" for r in out) == train and len(out) == n


def _split_frame(spark, train, test, key="c"):
    rows = [(key, dt.date(2000 + i, 1, 1), float(v), "train", None) for i, v in enumerate(train)]
    rows += [(key, dt.date(2100 + i, 1, 1), float(v), "test", i + 1) for i, v in enumerate(test)]
    return spark.createDataFrame(rows, "cluster_id string, period date, median_price double, split string, step int")


def test_metrics_with_zero_actuals_are_null(spark):
    preds = spark.createDataFrame([("m", 0.0, 1.0), ("m", 0.0, 2.0)], "model string, actual double, predicted double")
    r = E.forecast_metrics(preds).first()
    assert r.MAPE is None and r.R2 is None and r.MAE == 1.5


@pytest.mark.parametrize("a,b,p", [(0, 0, 1.0), (7, 7, 1.0), (0, 5, 0.0625), (3, 11, 0.057373046875)])
def test_sign_test(spark, a, b, p):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(sign_test_p_value(F.col("a"), F.col("b"))).first()[0] == pytest.approx(p, abs=1e-12)


def test_sign_test_large_counts_stay_finite(spark):
    df = spark.createDataFrame([(900, 1300)], "a long, b long")
    p = df.select(sign_test_p_value(F.col("a"), F.col("b"))).first()[0]
    assert 0.0 <= p < 1e-10


def test_rolling_median_of_three(spark):
    rows = [("t", dt.date(2020, m, 1), float(v)) for m, v in zip(range(1, 5), (10, 30, 20, 100))]
    df = spark.createDataFrame(rows, "k string, period date, median_price double")
    got = [r[0] for r in df.select(D.rolling_median(df, ["k"])).collect()]
    assert sorted(got) == [10.0, 20.0, 20.0, 30.0]


def test_labels(spark):
    pcts = spark.createDataFrame([(20.0,), (8.0,), (0.0,), (-15.0,), (10.0,), (3.0,), (-10.0,)], "p double")
    got = [(r[0], r[1]) for r in pcts.select(R.value_label(F.col("p")), R.future_label(F.col("p"))).collect()]
    assert got == [("cheap", "strong_buy"), ("fair", "good_buy"), ("normal", "neutral"),
                   ("expensive", "avoid_expensive"), ("fair", "strong_buy"), ("normal", "good_buy"),
                   ("normal", "avoid_expensive")]


def test_buying_advice_baseline(spark):
    medians = [4100, 4400, 4800, 5900, 6175, 6200, 7200, 8550]
    rows = [(f"a{i}", "k", 25, "strong", float(m), None, None) for i, m in enumerate(medians)]
    rows.append(("w", "k", 3, "weak", 100000.0, None, None))
    summary = spark.createDataFrame(rows, "age_band string, km_band string, listings_count long, coverage_status "
                                          "string, median_price double, q25_price double, q75_price double")
    out = {r.age_band: r for r in R.buying_advice(summary).collect()}
    assert out["a0"].discount_vs_core_baseline == pytest.approx(6037.5 - 4100)
    assert out["a0"].relative_discount_pct == pytest.approx(32.091097, rel=1e-7)
    assert out["a0"].value_label == "cheap"
    assert out["w"].buying_note != out["a0"].buying_note


def test_empty_series_give_empty_results(spark):
    empty = spark.createDataFrame([], T.StructType(_series(spark, [1]).schema.fields))
    assert SR.chronological_split(SR.lag_features(empty, lags=3, keys=("cluster_id",)), keys=("cluster_id",)).count() == 0
