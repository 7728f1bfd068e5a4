"""Streaming cell counts: restart from the checkpoint, late rows included."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gearshift.operators import clean as C
from gearshift.operators import segments as S
from gearshift.plans import queries as Q
from gearshift.sources.tables import LISTING_COLUMNS
from gearshift.streaming import listings as ST
from tests.conftest import data_dir


def _batch_counts(raw):
    cells = S.assign_clusters(S.core_market(C.clean_listings(raw)))
    return {(r.cluster_id, r.period): (r.n, r.s) for r in
            cells.groupBy("cluster_id", F.last_day("observation_date").alias("period"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s")).collect()}


def test_cell_counts_survive_a_restart_and_count_late_rows(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "listing_rows.parquet")).select(*LISTING_COLUMNS)
    # Land 2024-2026 adverts first, then a second file with all other rows
    # (older adverts arriving late, and rows without a usable date).
    recent_rule = F.col("listing_date").between("2024", "2027")
    recent = raw.filter(recent_rule)
    rest = raw.filter(~recent_rule | F.col("listing_date").isNull())
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    out, checkpoint = f"{work}/table", f"{work}/checkpoint"

    recent.coalesce(1).write.mode("append").parquet(landing)
    first = ST.stream_cell_month_counts(ST.read_listing_stream(spark, landing), out, checkpoint)
    assert first.count() > 0
    assert first.agg(F.min("period")).first()[0].year >= 2024

    rest.coalesce(1).write.mode("append").parquet(landing)
    final = ST.stream_cell_month_counts(ST.read_listing_stream(spark, landing), out, checkpoint)
    got = {(r.cluster_id, r.period): (r.listings_count, r.avg_price) for r in final.collect()}
    assert min(p for _, p in got).year < 2024
    want = _batch_counts(raw)
    assert set(got) == set(want)
    for key, (n, total) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - total / n) <= 1e-9 * abs(total / n)


def test_clean_stream_adds_nothing_when_restarted_without_new_files(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "listing_rows.parquet")).select(*LISTING_COLUMNS)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    raw.coalesce(2).write.mode("append").parquet(landing)
    once = ST.stream_clean_listings(ST.read_listing_stream(spark, landing), f"{work}/t", f"{work}/c").count()
    again = ST.stream_clean_listings(ST.read_listing_stream(spark, landing), f"{work}/t", f"{work}/c").count()
    assert once == again == C.clean_listings(raw).count()


@pytest.fixture(scope="module", params=[1, 3])
def stored_tables(spark, request):
    """The listing tables as folders of one or three part files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("listing_rows", "stored_listings"):
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        rows.repartition(request.param).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_part_files(spark, stored_tables):
    assert Q.stream_clean_listings(spark, stored_tables).count() == Q.clean_listings(spark, stored_tables).count()
    keys = ["snapshot_date", "url"]
    store = Q.append_new_listings(spark, stored_tables).select(*keys)
    for query in (Q.stream_collect_listings, Q.resume_collection):
        merged = query(spark, stored_tables).select(*keys)
        assert merged.exceptAll(store).isEmpty() and store.exceptAll(merged).isEmpty()
    months = Q.cluster_series(spark, stored_tables).count()
    assert Q.stream_cell_month_counts(spark, stored_tables).count() == months


def test_streams_read_a_single_file(spark):
    folder = data_dir("sf0.001")
    assert Q.stream_clean_listings(spark, folder).count() == Q.clean_listings(spark, folder).count()
