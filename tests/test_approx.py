"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

from gearshift.plans import queries as Q
from gearshift.plans import sql as S
from tests.conftest import data_dir


def test_cell_quartiles_are_cell_prices_within_one_percent_of_rank(spark, duck):
    got = {r.cluster_id: r for r in Q.approx_cell_quantiles(spark, data_dir()).collect()}
    prices = {}
    for cid, price in duck.execute(f"SELECT cluster_id, price FROM ({S.ASSIGN_CLUSTERS})").fetchall():
        prices.setdefault(cid, []).append(price)
    assert set(got) == set(prices)
    for cid, values in prices.items():
        values.sort()
        n = len(values)
        row = got[cid]
        assert row.listings_count == n
        for q, value in ((0.25, row.q25_price), (0.5, row.median_price), (0.75, row.q75_price)):
            assert value in values
            exact_rank = q * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == value]
            distance = 0 if ranks[0] <= exact_rank <= ranks[-1] else \
                min(abs(ranks[0] - exact_rank), abs(ranks[-1] - exact_rank))
            assert distance <= 0.01 * n + 1


def test_distinct_adverts_within_five_percent(spark, duck):
    got = {r.period: r for r in Q.approx_monthly_adverts(spark, data_dir()).collect()}
    exact = duck.execute(f"""
        SELECT last_day(snapshot_date) AS period, count(*) AS sightings, count(DISTINCT url) AS adverts
        FROM ({S.CLEAN_LISTINGS}) WHERE snapshot_date IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {p for p, _, _ in exact}
    for period, sightings, adverts in exact:
        assert got[period].sightings == sightings
        assert abs(got[period].distinct_adverts - adverts) <= 0.05 * adverts + 1
