"""Aggregate expressions: exact price statistics, shares and the sign test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quartiles(col: str = "price") -> Column:
    """Exact quartiles ``[q25, median, q75]`` with linear interpolation, in one
    aggregate.  Spark keeps one (value, count) map per group and merges the maps
    map-side, so a hot group does not land whole in one task."""
    return F.percentile(F.col(col), [0.25, 0.5, 0.75])


def exact_median(col: str | Column) -> Column:
    """Exact interpolated median (nulls skipped)."""
    return F.percentile(col if isinstance(col, Column) else F.col(col), 0.5)


def price_stat_aggs(with_range: bool = False) -> list[Column]:
    """Count, exact quartiles (as ``_q``), means of price, km and age."""
    aggs = [
        F.count(F.lit(1)).alias("listings_count"),
        quartiles("price").alias("_q"),
        F.avg("price").alias("avg_price"),
        F.avg("km").alias("avg_km"),
        F.avg("age").alias("avg_age"),
    ]
    if with_range:
        aggs += [F.min("price").alias("min_price"), F.max("price").alias("max_price")]
    return aggs


def unpack_quartiles(prefix: str = "") -> dict[str, Column]:
    """Columns ``q25_price``, ``median_price`` and ``q75_price`` from ``_q``."""
    q = F.col("_q")
    return {
        f"{prefix}q25_price": q.getItem(0),
        f"{prefix}median_price": q.getItem(1),
        f"{prefix}q75_price": q.getItem(2),
    }


def share(flag: str) -> Column:
    """Fraction of rows whose boolean flag is true."""
    return F.avg(F.col(flag).cast("double"))


def sign_test_p_value(wins_a: Column, wins_b: Column) -> Column:
    """Two-sided exact sign test: ``min(1, 2 P[Bin(n, 1/2) <= min(wins)])``.

    Binomial coefficients follow the recurrence ``c(i+1) = c(i) (n-i)/(i+1)``,
    all in doubles, in log space once ``n`` is large enough that ``2^n`` would
    overflow.  ``n = 0`` gives 1.
    """
    n = wins_a + wins_b
    k = F.least(wins_a, wins_b)
    small = F.aggregate(
        F.sequence(F.lit(0), k),
        F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("c")),
        lambda acc, i: F.struct(
            (acc["total"] + acc["c"]).alias("total"),
            (acc["c"] * (n - i).cast("double") / (i + 1).cast("double")).alias("c"),
        ),
        lambda acc: acc["total"] / F.pow(F.lit(2.0), n.cast("double")),
    )
    big = F.aggregate(
        F.sequence(F.lit(0), k),
        F.struct(F.lit(0.0).alias("total"), (-n.cast("double") * F.log(F.lit(2.0))).alias("logc")),
        lambda acc, i: F.struct(
            (acc["total"] + F.exp(acc["logc"])).alias("total"),
            (acc["logc"] + F.log((n - i).cast("double")) - F.log((i + 1).cast("double"))).alias("logc"),
        ),
        lambda acc: acc["total"],
    )
    tail = F.when(n <= 1000, small).otherwise(big)
    return F.when(n == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), 2.0 * tail))
