"""Edge cases on a small hand-built shop, with results worked out by hand.

As-of instant 2024-03-31: the 90-day cutoff is 2024-01-01 and the 30-day
cutoff 2024-03-01, both exclusive.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.plans import analytics, maintenance
from cartwheel.schema import CUSTOMERS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS

AS_OF = "2024-03-31 00:00:00"
T0 = dt.datetime(2020, 1, 1)


def d(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def m(text):
    return None if text is None else Decimal(text)


@pytest.fixture(scope="module")
def shop(spark):
    # Made-up customers, products, orders and lines for the test.
    customers = spark.createDataFrame(
        [
            (1, "Ada", "ada@example.com", None, None, None, None, None, None, T0, None),
            (2, "Ben", "ben1@example.com", None, None, None, None, None, None, T0, None),
            (3, "Ben", "ben2@example.com", None, None, None, None, None, None, T0, None),
            (4, "Cy", "cy@example.com", None, None, None, None, None, None, T0, None),
            (5, "Xdup", "x@example.com", None, None, None, None, None, None, T0, None),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (1, "Rope", "Climbing", m("20.00"), 10, None, "S1", T0, T0),
            (2, "Tent", "Camping", m("300.00"), 5, None, "S2", T0, T0),
            (3, "Mug", "Accessories", m("8.00"), 0, None, "S3", T0, T0),
        ],
        PRODUCTS,
    )
    order_rows = [
        (1, 1, "2021-03-16", "shipped", "100.00"),
        (2, 1, "2024-01-01", "completed", "200.00"),
        (3, 1, "2024-03-15", "cancelled", "600.00"),
        (4, 1, "2024-03-15", "completed", "300.00"),
        (5, 2, "2024-03-01", "completed", "50.00"),
        (6, 3, "2024-03-10", "completed", "70.00"),
        (7, 3, "2024-03-11", "completed", None),
        (8, 5, None, "completed", "40.00"),
        (9, 99, "2024-03-20", "completed", "10.00"),
    ]
    orders = spark.createDataFrame(
        [(o, c, d(t), s, m(a), None, None, None, None, None, T0, T0) for o, c, t, s, a in order_rows]
        # A redelivered copy of order 4 must count once everywhere.
        + [(4, 1, d("2024-03-15"), "completed", m("300.00"), None, None, None, None, None, T0, T0)],
        SHOP_ORDERS,
    )
    items = spark.createDataFrame(
        [
            (1, 4, 1, 2, m("100.00"), m("0.00")),
            (2, 4, 2, 1, m("0.05"), m("50.00")),
            (3, 5, 1, 5, m("10.00"), m("0.00")),
            (4, 6, 1, 1, m("70.00"), None),
            (5, 3, 2, 3, m("200.00"), m("10.00")),
            (6, 77, 1, 9, m("1.00"), m("0.00")),
        ],
        ORDER_ITEMS,
    )
    return customers, products, orders, items


def rows(df, *cols):
    out = []
    for r in df.collect():
        values = []
        for c in cols:
            v = r[c]
            if isinstance(v, Decimal):
                v = float(v)
            if isinstance(v, float):
                v = round(v, 2)
            values.append(v)
        out.append(tuple(values))
    return out


def test_sales_summary_keeps_null_month(shop):
    _, _, orders, _ = shop
    got = sorted(rows(analytics.sales_summary(orders), "month", "order_count", "total_sales",
                      "avg_order_value", "min_order", "max_order"), key=lambda r: (r[0] is None, r[0]))
    assert got == [(d("2024-01-01"), 1, 200.0, 200.0, 200.0, 200.0),
                   (d("2024-03-01"), 5, 430.0, 107.5, 10.0, 300.0),
                   (None, 1, 40.0, 40.0, 40.0, 40.0)]


def test_delete_keeps_case_and_null_names(shop, spark):
    customers, *_ = shop
    assert sorted(r.customer_id for r in maintenance.delete_duplicate_markers(customers).collect()) == [1, 2, 3, 4]
    extra = spark.createDataFrame(
        [(6, "A_DUP", None, None, None, None, None, None, None, T0, None),
         (7, "Bdup ", None, None, None, None, None, None, None, T0, None),
         (8, None, None, None, None, None, None, None, None, T0, None),
         (9, "dup", None, None, None, None, None, None, None, T0, None)],
        CUSTOMERS,
    )
    kept = maintenance.delete_duplicate_markers(extra)
    assert sorted(r.customer_id for r in kept.collect()) == [6, 7, 8, 9]


def test_reconcile_rounds_once_and_is_idempotent(shop):
    _, _, orders, items = shop
    once = maintenance.reconcile_order_totals(orders, items, max_order_id=6)
    got = sorted(rows(once, "order_id", "total_amount"))
    assert got == [(1, 0.0), (2, 0.0), (3, 540.0), (4, 200.03), (5, 50.0), (6, 0.0),
                   (7, None), (8, 40.0), (9, 10.0)]
    twice = maintenance.reconcile_order_totals(once, items, max_order_id=6)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_insert_with_defaults_fills_defaults(shop):
    customers, _, orders, _ = shop
    rows_ = maintenance.placeholder_orders(customers, orders, now=AS_OF).collect()
    assert [(r.order_id, r.customer_id, r.status, r.total_amount) for r in rows_] == [(10, 4, "pending", None)]
    assert rows_[0].order_date == d(AS_OF) and rows_[0].created_at == d(AS_OF)


def test_consecutive_ids_do_not_depend_on_partitioning(spark, shop):
    _, _, _, items = shop
    a = {r.order_item_id: r.new_id for r in maintenance.assign_ids(items, start=100).collect()}
    b = {r.order_item_id: r.new_id for r in maintenance.assign_ids(items.repartition(5), start=100).collect()}
    assert a == b
    ordered = sorted(items.collect(), key=lambda r: (r.order_id, r.order_item_id))
    assert [a[r.order_item_id] for r in ordered] == list(range(101, 107))


def test_check_constraints_counts_repeated_rows(shop):
    _, _, orders, _ = shop
    got = {(r.rule, r.column_name): (r.violations, r.passed) for r in maintenance.check_constraints(orders).collect()}
    assert got[("unique", "order_id")] == (2, False)
    assert got[("not_null", "order_id")] == (0, False)
