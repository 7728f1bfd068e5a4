"""Plan checks: descriptive jobs stay in the JVM, scans read only what they need."""

from __future__ import annotations

import pytest
from gearshift.plans import queries as Q
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_listings", "seasonal_summary", "monthly_market_series", "segment_summary",
                                  "cluster_summary", "buying_advice", "price_histogram", "band_box_stats",
                                  "append_new_listings"
                                  ])
def test_no_python_stage(spark, name):
    plan = physical(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_values_are_parsed_once_and_listings_scanned_once(spark):
    cells = Q.cluster_summary(spark, data_dir("sf0.001"))
    # Two replacements for each of the four numbers that the summary needs.
    assert physical(cells).split("== Initial Plan ==")[0].count("regexp_replace") <= 8
    for query in (Q.price_profile, Q.band_box_stats, Q.price_age_trend, Q.price_histogram):
        df = query(spark, data_dir("sf0.001"))
        df.collect()
        assert physical(df).split("== Initial Plan ==")[0].count("FileScan") == 1
