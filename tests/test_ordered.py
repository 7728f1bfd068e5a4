"""Row numbering inside key groups, split over pieces, against brute force."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F
from gearshift.operators.ordered import sequence_within


def brute(rows, key, order, prev):
    df = pd.DataFrame(rows).sort_values([key, *order], kind="stable")
    df["position"] = df.groupby(key).cumcount()
    df["group_rows"] = df.groupby(key)[key].transform("size")
    df[f"prev_{prev}"] = df.groupby(key)[prev].shift(1)
    return {(r[key], *[r[o] for o in order]): (r["position"], r["group_rows"],
                                               None if pd.isna(r[f"prev_{prev}"]) else r[f"prev_{prev}"])
            for r in df.to_dict("records")}


def test_hot_key_split_over_pieces_matches_brute_force(spark):
    rnd = random.Random(7)
    # One key ("hot") holds most rows; a few cold keys and one single-row key.
    rows = [{"k": "hot", "t": i, "d": rnd.choice("ab")} for i in range(600)]
    rows += [{"k": f"cold{j}", "t": rnd.randrange(10_000), "d": rnd.choice("abc")} for j in range(5) for _ in range(20)]
    rows += [{"k": "alone", "t": 5, "d": "z"}]
    rows = list({(r["k"], r["t"]): r for r in rows}.values())
    df = spark.createDataFrame(rows)
    got = sequence_within(df, ["k"], ["t"], previous=("d",), partitions=16)
    # The hot key really is cut into several pieces.
    pieces = df.repartitionByRange(16, "k", "t").filter(F.col("k") == "hot") \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert pieces > 3
    want = brute(rows, "k", ["t"], "d")
    have = {(r.k, r.t): (r.position, r.group_rows, r.prev_d) for r in got.collect()}
    assert have == want
    assert got.columns == ["d", "k", "t", "position", "prev_d", "group_rows"]


def test_keep_renumbers_only_kept_rows(spark):
    rnd = random.Random(3)
    rows = [{"k": "hot", "t": i, "d": rnd.choice("ab")} for i in range(400)]
    rows += [{"k": f"c{j}", "t": i, "d": rnd.choice("ab")} for j in range(3) for i in range(15)]
    df = spark.createDataFrame(rows)
    got = sequence_within(df, ["k"], ["t"], previous=("d",), partitions=12,
                          keep=lambda: F.col("prev_d").isNull() | (F.col("prev_d") != F.col("d")))
    pdf = pd.DataFrame(rows).sort_values(["k", "t"])
    pdf = pdf[pdf.groupby("k")["d"].shift(1) != pdf["d"]].copy()
    pdf["position"] = pdf.groupby("k").cumcount()
    pdf["group_rows"] = pdf.groupby("k")["k"].transform("size")
    want = {(r.k, r.t): (r.position, r.group_rows) for r in pdf.itertuples()}
    assert {(r.k, r.t): (r.position, r.group_rows) for r in got.collect()} == want
