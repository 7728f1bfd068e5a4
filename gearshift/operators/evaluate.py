"""Forecast evaluation: error metrics, pairwise sign tests and model choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearshift.functions.stats import sign_test_p_value
from gearshift.operators.forecast import MODEL_ORDER, model_ordinal


def forecast_metrics(predictions: DataFrame, keys=()) -> DataFrame:
    """MAE, RMSE, MAPE (percent, over non-zero actuals) and R² per key and model.

    R² is ``1 - SSres/SStot``: null when the actuals are constant, and it
    may be negative.
    """
    keys = list(keys)
    e = F.col("actual") - F.col("predicted")
    mean_actual = F.avg("actual").over(Window.partitionBy(*keys, "model"))
    den = F.sum(F.col("_dev") * F.col("_dev"))
    return (
        predictions.withColumn("_dev", F.col("actual") - mean_actual)
        .groupBy(*keys, "model")
        .agg(
            F.avg(F.abs(e)).alias("MAE"),
            F.sqrt(F.avg(e * e)).alias("RMSE"),
            (F.lit(100.0) * F.avg(F.when(F.col("actual") != 0, F.abs(e / F.col("actual"))))).alias("MAPE"),
            F.when(den != 0, F.lit(1.0) - F.sum(e * e) / den).alias("R2"),
        )
        .orderBy(*keys, "RMSE")
    )


def best_model(metrics: DataFrame, keys=()) -> DataFrame:
    """Per key, the model with the lowest RMSE (ties by model order), with its metrics."""
    keys = list(keys)
    order = F.struct(F.coalesce(F.col("RMSE"), F.lit(float("inf"))), model_ordinal(F.col("model")))
    pick = F.min_by(F.struct("model", "MAE", "RMSE", "MAPE", "R2"), order)
    return (
        metrics.groupBy(*keys).agg(pick.alias("_b"))
        .select(*keys, F.col("_b.model").alias("best_model"), "_b.MAE", "_b.RMSE", "_b.MAPE", "_b.R2")
    )


def compare_models(predictions: DataFrame, keys=(), models=MODEL_ORDER) -> DataFrame:
    """Exact sign test for every pair of models present, in model order.

    Predictions are pivoted to one column per model for each key and period,
    then each pair's wins, ties and mean error difference are one aggregate;
    no self-join.  Pooled over all keys.
    """
    keys = list(keys)
    present = [m for m in models]
    wide = (
        predictions.withColumn("_abs", F.abs(F.col("actual") - F.col("predicted")))
        .groupBy(*keys, "period").pivot("model", present).agg(F.first("_abs"))
    )
    pairs = [(a, b) for i, a in enumerate(present) for b in present[i + 1:]]
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                 F.col(f"`{a}`").alias("ea"), F.col(f"`{b}`").alias("eb"))
        for a, b in pairs]))
    stats = (
        wide.select(rows.alias("p")).select("p.*")
        .filter(F.col("ea").isNotNull() & F.col("eb").isNotNull())
        .groupBy("model_a", "model_b")
        .agg(F.count_if(F.col("ea") < F.col("eb")).cast("long").alias("wins_a"),
             F.count_if(F.col("eb") < F.col("ea")).cast("long").alias("wins_b"),
             F.count_if(F.col("ea") == F.col("eb")).cast("long").alias("ties"),
             F.avg(F.col("ea") - F.col("eb")).alias("mean_abs_error_diff_a_minus_b"))
    )
    diff = F.col("mean_abs_error_diff_a_minus_b")
    return stats.select(
        "model_a", "model_b",
        F.when(diff < 0, F.col("model_a")).when(diff > 0, F.col("model_b")).otherwise(F.lit("tie"))
        .alias("better_model_by_mean_abs_error"),
        "mean_abs_error_diff_a_minus_b", "wins_a", "wins_b", "ties",
        sign_test_p_value(F.col("wins_a"), F.col("wins_b")).alias("sign_test_p_value"),
    ).orderBy("sign_test_p_value", "model_a", "model_b")
