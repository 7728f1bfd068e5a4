"""Model choice, buying scores and capture answers on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from gearshift.operators import describe as D
from gearshift.operators import evaluate as E
from gearshift.operators import recommend as R


def test_buying_periods_compare_the_forecast_with_the_median_month(spark):
    rows = [(dt.date(2025, m, 28), float(a), float(p), m, "m") for m, a, p in ((1, 100, 90), (2, 120, 130), (3, 110, 80))]
    predictions = spark.createDataFrame(rows, "period date, actual double, predicted double, step int, model string")
    best = E.best_model(E.forecast_metrics(predictions))
    out = {r.period.month: r.expected_saving_vs_median for r in R.buying_periods(predictions, best).collect()}
    assert out == {1: 20.0, 2: -20.0, 3: 30.0}


def test_matrices_follow_the_grid(spark):
    rows = [("0-2", "0-5k", 5, 100.0), ("0-2", "15k+", 0, None), ("20+", "0-5k", 2, 50.0)]
    summary = spark.createDataFrame(rows, "age_band string, km_band string, listings_count long, median_price double")
    prices = {r["age_band"]: r for r in D.price_matrix(summary).collect()}
    counts = {r["age_band"]: r for r in D.count_matrix(summary).collect()}
    assert prices["0-2"]["0-5k"] == 100.0 and prices["0-2"]["15k+"] is None and prices["20+"]["0-5k"] == 50.0
    assert counts["0-2"]["0-5k"] == 5 and counts["0-2"]["15k+"] == 0
