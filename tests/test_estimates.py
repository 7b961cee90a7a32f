"""The approximate reports against exact counts computed by DuckDB."""

from __future__ import annotations

import pytest

from logyard import jobs
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_buyers_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r["month"]: r["n_buyers"] for r in jobs.approx_distinct_buyers_per_month(spark, path).collect()}
    exact = dict(duck(path).execute("""
        SELECT strftime(ordered_ts, '%Y-%m'), COUNT(DISTINCT client_id) FROM wood_orders
        WHERE ordered_ts IS NOT NULL AND client_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    rows = jobs.approx_quantity_quantiles(spark, path).collect()
    groups = con.execute("""
        SELECT g.wood_type_id, list(oc.quantity) FROM order_contents oc JOIN goods g ON g.id = oc.good_id
        WHERE oc.quantity IS NOT NULL GROUP BY 1""").fetchall()
    values = {k: v for k, v in groups}
    assert {r["wood_type_id"] for r in rows} == set(values)
    for r in rows:
        qs = values[r["wood_type_id"]]
        n = len(qs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            p = r[col]
            assert p in qs
            assert sum(1 for x in qs if x <= p) >= (q - 0.01) * n
            assert sum(1 for x in qs if x < p) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_goods(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    n_total = con.execute("SELECT COUNT(*) FROM order_contents WHERE good_id IS NOT NULL").fetchall()[0][0]
    exact = dict(con.execute(
        "SELECT good_id, COUNT(*) FROM order_contents WHERE good_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r["good_id"]: r["n_lines"] for r in jobs.approx_top_goods(spark, path).collect()}
    assert all(exact[good] >= 0.005 * n_total for good in got)
    for good, n in exact.items():
        if n >= 0.01 * n_total:
            assert good in got
    for good, n in got.items():
        assert abs(n - exact[good]) <= 0.001 * n_total
