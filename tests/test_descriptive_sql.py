"""Each descriptive query equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from gearshift.plans import queries as Q
from gearshift.plans import sql as S
from tests.conftest import assert_same_rows, data_dir, rows_of_duck, rows_of_spark

CASES = {
    "coerce_listings": S.COERCE_LISTINGS,
    "valid_listings": S.VALID_LISTINGS,
    "listing_features": S.LISTING_FEATURES,
    "clean_listings": S.CLEAN_LISTINGS,
    "core_market": S.CORE_MARKET,
    "assign_clusters": S.ASSIGN_CLUSTERS,
    "classify_listings": S.CLASSIFY_LISTINGS,
    "assign_segments": S.ASSIGN_SEGMENTS,
    "group_summary": S.GROUP_SUMMARY,
    "seasonal_summary": S.SEASONAL_SUMMARY,
    "weekly_market_series": S.WEEKLY_MARKET_SERIES,
    "monthly_market_series": S.MONTHLY_MARKET_SERIES,
    "segment_monthly": S.SEGMENT_MONTHLY,
    "segment_summary": S.SEGMENT_SUMMARY,
    "core_series": S.CORE_SERIES,
    "recent_reliable_months": S.RECENT_RELIABLE_MONTHS,
    "smoothed_segment_series": S.SMOOTHED_SEGMENT_SERIES,
    "cluster_summary": S.CLUSTER_SUMMARY,
    "cluster_series": S.CLUSTER_SERIES,
    "eligible_series": S.ELIGIBLE_SERIES,
    "coverage_counts": S.COVERAGE_COUNTS,
    "buying_advice": S.BUYING_ADVICE,
    "top_buying_advice": S.TOP_BUYING_ADVICE,
    "price_profile": S.PRICE_PROFILE,
    "price_histogram": S.PRICE_HISTOGRAM,
    "price_age_trend": S.PRICE_AGE_TREND,
    "band_box_stats": S.BAND_BOX_STATS,
    "smoothed_type_series": S.SMOOTHED_TYPE_SERIES,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, name):
    df = getattr(Q, name)(spark, data_dir())
    expected = duck.execute(CASES[name]).description
    assert [c for c in df.columns] == [d[0] for d in expected]
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, CASES[name]))
