"""Buying scores, forecasts of every model, the forecasting jobs' tables, live pages and writing.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from gearshift.operators import models as M
from gearshift.operators import recommend as R
from gearshift.sources.tables import read_table, write_table

JAN, FEB, MAR = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)


def monthly(spark):
    rows = [("a", JAN, 5000.0), ("a", FEB, 6000.0), ("a", MAR, 4000.0), ("b", JAN, 100.0), ("b", FEB, 100.0)]
    return spark.createDataFrame(rows, "cluster_id string, period date, median_price double")


def test_future_months_are_scored_and_laid_out_as_a_matrix(spark):
    june, july = dt.date(2026, 6, 30), dt.date(2026, 7, 31)
    forecasts = spark.createDataFrame(
        [("a", june, 4800.0, "x"), ("a", july, 4400.0, "x"), ("b", june, 111.0, "y"), ("b", july, 97.0, "y"), ("c", june, 1.0, "z")],
        "cluster_id string, period date, predicted_median_price double, model_used string")
    windows = R.future_buy_windows(forecasts, monthly(spark))
    assert [(r.cluster_id, r.period, r.buy_score, r.buy_score_pct, r.recommendation, r.model_used) for r in windows.collect()] == [
        ("a", july, 600.0, 12.0, "strong_buy", "x"), ("a", june, 200.0, 4.0, "good_buy", "x"),
        ("b", july, 3.0, 3.0, "good_buy", "y"), ("b", june, -11.0, -11.0, "avoid_expensive", "y")]
    matrix = R.future_score_matrix(windows.where("not (cluster_id = 'b' and period = '2026-07-31')"), [june, july])
    assert matrix.columns == ["cluster_id", "2026-06", "2026-07"]
    assert [tuple(r) for r in matrix.collect()] == [("a", 200.0, 600.0), ("b", -11.0, None)]


def test_network_learns_a_planted_signal():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 4))
    y = 3 * X[:, 0] - 2 * np.abs(X[:, 1])
    error = np.abs(M.SmallMlp(patience=50).fit(X[:240], y[:240]).predict(X[240:]) - y[240:]).mean()
    assert error < 0.3 * np.abs(y[:240].mean() - y[240:]).mean()


# ------------------------------------------------------------------ tables of the forecasting jobs

def errors(predictions):
    """MAE by model, from long predictions."""
    by_model = {}
    for r in predictions:
        by_model.setdefault(r.model, []).append(abs(r.actual - r.predicted))
    return {model: pytest.approx(sum(e) / len(e)) for model, e in by_model.items()}


# ------------------------------------------------------------------ live pages and writing


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_written_tables_come_back(spark, tmp_path, fmt):
    rows = [("a, \"b\"\nc", "1"), (None, "2"), ("è", None)]
    path = write_table(spark.createDataFrame(rows, "x string, y string"), f"{tmp_path}/table.{fmt}", fmt)
    write_table(spark.createDataFrame(rows[:2], "x string, y string"), path, fmt, mode="append")
    got = sorted((r.x or "", r.y or "") for r in read_table(spark, path, fmt).collect())
    assert got == sorted((x or "", y or "") for x, y in rows + rows[:2])
