"""Keyed market series and keyed baseline backtests."""

from __future__ import annotations
from gearshift.plans import queries as Q
from gearshift.plans import sql as S
from tests.conftest import assert_same_rows, data_dir, rows_of_duck, rows_of_spark


def test_keyed_series_matches_sql(spark, duck):
    df = Q.keyed_market_series(spark, data_dir())
    assert df.columns == [d[0] for d in duck.execute(S.KEYED_MARKET_SERIES).description]
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, S.KEYED_MARKET_SERIES))
