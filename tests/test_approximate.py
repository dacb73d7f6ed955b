"""Approximate queries stay within their error bounds of exact answers."""

from __future__ import annotations

import math
import os

import pytest

from cartwheel import jobs
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def test_unique_buyers_within_bounds(spark, root):
    got = {r.product_id: r.approx_buyers for r in jobs.approx_unique_buyers_per_product(spark, root).collect()}
    exact = dict(
        duck_for(root)
        .sql(
            "SELECT i.product_id, count(DISTINCT o.customer_id) FROM order_items i "
            "JOIN shop_orders o ON o.order_id = i.order_id GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_active_customers_within_two_percent(spark, root):
    got = {r.month: r for r in jobs.approx_active_customers_by_month(spark, root).collect()}
    exact = duck_for(root).sql(
        "WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL) "
        "SELECT date_trunc('month', order_date)::TIMESTAMP, count(*), count(DISTINCT customer_id) "
        "FROM o GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, orders, customers in exact:
        row = got[month]
        assert row.orders == orders
        assert abs(row.approx_customers - customers) <= 0.02 * customers


def test_quantiles_are_amounts_within_rank_error(spark, root):
    con = duck_for(root)
    amounts = {}
    for month, amount in con.sql(
        "WITH o AS (SELECT DISTINCT * FROM shop_orders) "
        "SELECT date_trunc('month', order_date)::TIMESTAMP, total_amount::DOUBLE FROM o "
        "WHERE status = 'completed' AND order_date IS NOT NULL AND total_amount IS NOT NULL"
    ).fetchall():
        amounts.setdefault(month, []).append(amount)
    rows = jobs.approx_order_value_quantiles(spark, root).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        values = sorted(amounts[row.month])
        n = len(values)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_reproducible_and_stratified(spark, root):
    first = jobs.sample_orders_by_status(spark, root)
    again = jobs.sample_orders_by_status(spark, root).repartition(3)
    ids = [r.order_id for r in first.collect()]
    assert sorted(ids) == sorted(r.order_id for r in again.collect())
    assert len(ids) == len(set(ids))
    sizes = dict(
        duck_for(root)
        .sql("SELECT status, count(DISTINCT order_id) FROM shop_orders GROUP BY 1")
        .fetchall()
    )
    sampled = {}
    for r in first.collect():
        sampled[r.status] = sampled.get(r.status, 0) + 1
    for status, n in sizes.items():
        mean = 0.01 * n
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(sampled.get(status, 0) - mean) <= 3.3 * sd + 1
