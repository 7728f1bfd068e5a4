"""Series preparation: model-ready cell series, lag features and the time split.

These operators run on aggregated series (one row per key and period), so a
window partitioned by the series keys holds at most one row per period.  With
no keys (the whole market) the window has one partition, which is safe only
because the input is already one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearshift.operators.describe import riding_share

COVARIATES = ("listings_count", "avg_km", "avg_age", "vintage_share", "youngtimer_share", "two_stroke_share")
CALENDAR = ("month", "week_number")


def prepare_series(cluster_series: DataFrame) -> DataFrame:
    """Zero the era and two-stroke shares and make sure a riding-season share exists."""
    df = cluster_series
    if "riding_season_share" not in df.columns:
        df = df.withColumn("riding_season_share", riding_share(F.col("period")))
    return df.withColumns({c: F.lit(0.0) for c in ("vintage_share", "youngtimer_share", "two_stroke_share")})


def feature_columns(columns: list[str], target: str = "median_price", lags: int = 4,
                    window: int = 4) -> list[str]:
    """Model features in fixed order: lags, rolling mean and deviation,
    covariates, the riding-season share when present, then month and week."""
    feats = [f"{target}_lag_{k}" for k in range(1, lags + 1)]
    feats += [f"rolling_mean_{window}", f"rolling_std_{window}"]
    feats += list(COVARIATES)
    if "riding_season_share" in columns:
        feats.append("riding_season_share")
    feats += list(CALENDAR)
    return feats


def lag_features(series: DataFrame, target: str = "median_price", lags: int = 4,
                 keys: tuple[str, ...] = (), window: int = 4, keep_all: bool = False) -> DataFrame:
    """Supervised frame: ``lags`` lags of ``target`` and the mean and sample
    deviation of the ``window`` previous rows.  Lags count rows, not months.
    Rows with a null in any column are then dropped, so each series loses at
    least its first ``max(lags, window)`` rows.  With ``keep_all`` every row
    stays and a boolean ``is_supervised`` marks the rows that would be kept,
    so one frame carries both the history and the training rows."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("period")
    prev = w.rowsBetween(-window, -1)
    full = F.count(F.col(target)).over(prev) == window
    lagged = series.withColumns({f"{target}_lag_{k}": F.lag(target, k).over(w) for k in range(1, lags + 1)})
    lagged = lagged.withColumns({
        f"rolling_mean_{window}": F.when(full, F.avg(target).over(prev)),
        f"rolling_std_{window}": F.when(full, F.stddev_samp(target).over(prev)),
    })
    feats = feature_columns(series.columns, target, lags, window)
    front = keys + ["period", target]
    rest = [c for c in series.columns if c not in front and c not in feats]
    ordered = lagged.select(*front, *rest, *feats)
    if keep_all:
        complete = F.lit(True)
        for c in ordered.columns:
            complete = complete & F.col(c).isNotNull()
        return ordered.withColumn("is_supervised", complete)
    return ordered.dropna(how="any")


def chronological_split(frame: DataFrame, keys: tuple[str, ...] = (), test_size: float = 0.2,
                        min_rows: int = 10) -> DataFrame:
    """Label each series' earlier rows ``train`` and later rows ``test``.

    Of ``n`` rows the first ``min(max(floor(n (1 - test_size)), 1), n - 1)``
    train; series with fewer than ``min_rows`` rows are left out.  Adds
    ``split``, the 1-based ``step`` of test rows, and ``n_train``.
    """
    keys = list(keys)
    part = Window.partitionBy(*keys)
    w = part.orderBy("period")
    n = F.count(F.lit(1)).over(part)
    t = F.least(F.greatest(F.floor(F.col("_n") * F.lit(1.0 - test_size)), F.lit(1)), F.col("_n") - 1)
    return (
        frame.withColumns({"_n": n, "_rn": F.row_number().over(w)})
        .filter(F.col("_n") >= min_rows)
        .withColumn("n_train", t.cast("int"))
        .withColumns({
            "split": F.when(F.col("_rn") <= F.col("n_train"), "train").otherwise("test"),
            "step": F.when(F.col("_rn") > F.col("n_train"), (F.col("_rn") - F.col("n_train")).cast("int")),
        })
        .drop("_n", "_rn")
    )


def supervised_with_min_rows(frame: DataFrame, keys: tuple[str, ...], min_rows: int) -> DataFrame:
    """Keep series with at least ``min_rows`` supervised rows (``is_supervised``
    when present, else every row counts)."""
    flag = F.col("is_supervised").cast("int") if "is_supervised" in frame.columns else F.lit(1)
    return frame.withColumn("_k", F.sum(flag).over(Window.partitionBy(*keys))) \
        .filter(F.col("_k") >= min_rows).drop("_k")
