"""Properties checked on generated rows: the first-row-per-group aggregate
against a brute-force pick, and results that do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from logyard.operators.windows import first_per_group
from logyard.plans.best_diameter import ranked_sizes
from logyard.plans.monthly_revenue import monthly_revenue
from logyard.schemas import SALES_SCHEMAS
from tests.fixtures import edge_tables

ROWS = st.lists(
    st.tuples(st.integers(0, 3),
              st.one_of(st.none(), st.integers(-5, 5)),
              st.integers(0, 40)),
    min_size=0, max_size=40, unique_by=lambda r: r[2])


def brute_force_first(rows):
    best = {}
    for g, n, oid in rows:
        key = (0 if n is None else 1, -(n or 0), oid)
        if g not in best or key < best[g][0]:
            best[g] = (key, (g, oid, n))
    return Counter(v[1] for v in best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, n int, order_id int")
    got = first_per_group(df, ["g"], [("n", True, True), ("order_id", False, False)],
                          ["order_id", "n"]).collect()
    assert Counter((r["g"], r["order_id"], r["n"]) for r in got) == brute_force_first(rows)


def test_hot_key_split_join_equals_plain_join(spark):
    from logyard.operators.joins import hot_key_split_join
    # Made-up orders: buyer 1 holds most rows, some buyers are unknown or NULL.
    orders = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 11 if i % 7 else None)) for i in range(300)],
        "id bigint, client_id bigint")
    buyers = spark.createDataFrame([(k, f"type {k % 3}") for k in range(1, 9)],
                                   "client_id bigint, client_type string")
    split = hot_key_split_join(orders, buyers, "client_id", "left", hot_share=0.05)
    plain = orders.join(buyers, "client_id", "left")
    assert Counter(tuple(r) for r in split.select("id", "client_id", "client_type").collect()) == \
        Counter(tuple(r) for r in plain.select("id", "client_id", "client_type").collect())


def test_reports_without_broadcasting_buyers(spark, sf0001):
    from logyard.plans.monthly_revenue import revenue_lines
    from logyard.plans.relations import orders_with_client_type
    from logyard.sources.tables import load_sales_tables
    small = load_sales_tables(spark, sf0001)
    large = load_sales_tables(spark, sf0001).never_broadcast("buyers")
    for job in (monthly_revenue, orders_with_client_type, revenue_lines):
        assert Counter(tuple(r) for r in job(small).collect()) == \
            Counter(tuple(r) for r in job(large).collect())


ORDER_ROWS = st.lists(
    st.tuples(st.integers(-50, 10_000),
              st.one_of(st.none(), st.integers(0, 40 * 86_400))),
    min_size=0, max_size=40, unique_by=lambda r: r[0])


def brute_force_backdated(rows):
    import datetime as dt
    base = dt.datetime(2018, 1, 1)
    timed = sorted((i, base + dt.timedelta(seconds=s)) for i, s in rows if s is not None)
    out = []
    for (pid, pts), (oid, ots) in zip(timed, timed[1:]):
        gap = pts - ots
        if gap > dt.timedelta(days=1):
            out.append((oid, ots, pid, gap.days))
    return Counter(out)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ORDER_ROWS, ids_per_range=st.sampled_from([1, 3, 10, 1000]))
@example(rows=[(1, 2 * 86_400), (2, 86_400), (3, 0), (4, None), (9, 86_400 * 3), (10, 86_400 * 2 - 1)],
         ids_per_range=3)
def test_backdated_orders_match_a_sequential_pass(spark, rows, ids_per_range):
    import datetime as dt

    from logyard.plans.quality import backdated_orders
    base = dt.datetime(2018, 1, 1)
    orders = spark.createDataFrame(
        [(i, 1, None if s is None else base + dt.timedelta(seconds=s), None) for i, s in rows],
        SALES_SCHEMAS["wood_orders"])
    t = edge_tables(spark).replace(wood_orders=orders)
    got = backdated_orders(t, ids_per_range).collect()
    assert Counter(tuple(r) for r in got) == brute_force_backdated(rows)
