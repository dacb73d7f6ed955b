"""Committed tables, revenue classes, forecast errors and the SQL report function."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel import jobs
from cartwheel.plans import analytics, commits
from cartwheel.schema import AUDIT_LOG, CUSTOMERS, NEW_ORDER_ITEMS, ORDER_ITEMS, SHOP_ORDERS
from cartwheel.session import run_dir
from cartwheel.sources import storage
from tests.compare import assert_same_rows
from tests.conftest import duck_for

DAY = dt.datetime(2024, 1, 1)


def _customer(spark, rows):
    """Customers from (id, name, email); other columns are null or one fixed date."""
    fill = lambda f, r: {"customer_id": r[0], "customer_name": r[1], "email": r[2], "created_at": DAY}.get(f)
    return spark.createDataFrame([tuple(fill(f, r) for f in CUSTOMERS.names) for r in rows], CUSTOMERS)


def _orders(spark, rows):
    """Orders from (id, customer, date, amount), all completed."""
    names = ["order_id", "customer_id", "order_date", "total_amount"]
    full = [dict(zip(names, r)) | {"status": "completed", "created_at": DAY, "updated_at": DAY} for r in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in SHOP_ORDERS.names) for r in full], SHOP_ORDERS)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.product_revenue_classes, analytics.PRODUCT_REVENUE_CLASSES_SQL),
        (jobs.order_line_facts, commits.ORDER_LINE_FACTS_SQL),
    ],
)
def test_jobs_equal_their_statements(spark, request, folder, job, statement):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck_for(root).sql(statement))


def test_readers_of_one_month_skip_the_others(spark, sf001):
    facts = jobs.order_line_facts(spark, sf001)
    month = facts.where("order_month = TIMESTAMP_NTZ '2024-03-01 00:00:00'")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert 0 < month.count() < facts.count()


def test_merging_moves_orders_and_is_final(spark):
    # Made-up addresses for the test.
    people = _customer(spark, [(1, "a", " X@e.org"), (2, "b", "x@E.org "), (3, "c", "x@e.org"), (4, "d", None),
                               (5, "e", ""), (6, "f", " "), (7, "g", "y@e.org")])
    orders = _orders(spark, [(1, 2, DAY, None), (2, 2, DAY, None), (2, 2, DAY, None), (3, 7, DAY, None), (4, 99, DAY, None)])
    location = run_dir(spark, "test")
    merged = commits.merge_duplicate_customers(people, orders, location)
    assert sorted(map(tuple, merged.collect())) == [(2, 1, 2), (3, 1, 0)]
    left = storage.read_current_of(spark, location, "customers")
    moved = storage.read_current_of(spark, location, "shop_orders")
    assert sorted(r[0] for r in left.select("customer_id").collect()) == [1, 4, 5, 6, 7]
    assert sorted(map(tuple, moved.select("order_id", "customer_id").collect())) == [(1, 1), (2, 1), (3, 7), (4, 99)]
    assert commits.merge_duplicate_customers(left, moved, location).count() == 0


def test_a_failed_check_keeps_the_previous_version(spark):
    location = run_dir(spark, "test")
    storage.replace_tables({"t": spark.range(3)}, location)

    def refuse(rows):
        raise ValueError(rows)

    with pytest.raises(ValueError):
        storage.replace_tables({"t": spark.range(5)}, location, check=refuse)
    assert storage.read_current_of(spark, location, "t").count() == 3


def test_new_lines_continue_after_the_largest_key_ever_stored(spark):
    price = Decimal("2.50")
    items = spark.createDataFrame([(4, 1, 1, 1, price, None), (9, 1, 1, 1, price, None)], ORDER_ITEMS)
    feed = [(30, 1, 5, 2, price), (10, 8, 5, 1, price), (10, 8, 5, 1, price), (20, None, 5, 1, price)]
    arrived, location = spark.createDataFrame(feed, NEW_ORDER_ITEMS), run_dir(spark, "test")
    first = commits.append_order_lines(items, arrived, location)
    assert sorted(map(tuple, first.collect())) == [(10, 8, 5, 1, price, Decimal("0.00")), (11, 1, 5, 2, price, Decimal("0.00"))]
    assert storage.read_current_of(spark, location, "set_aside").count() == 1
    later = commits.append_order_lines(items, arrived.where("import_id = 30"), location)
    assert [r.order_item_id for r in later.collect()] == [12]
    assert commits.append_order_lines(items.union(items), arrived, location).count() == 0
    assert storage.read_current_of(spark, location, "order_items").count() == 3


def test_replayed_changes_end_with_the_last_values(spark):
    orders = _orders(spark, [(i, 1, DAY, Decimal("5.00")) for i in range(1, 6)] + [(1, 1, DAY, Decimal("5.00"))])
    # Made-up audit records for the test: id, operation, day, image.
    records = [
        (1, "UPDATE", 3, '{"id": 1, "status": "late"}'),
        (2, "UPDATE", 2, '{"id": 1, "status": "early", "total_amount": 7.5}'),
        (3, "INSERT", 1, '{"id": 2, "status": null, "total_amount": 1e2}'),
        (4, "DELETE", 2, '{"id": 3}'),
        (5, "UPDATE", 3, '{"id": 3, "status": "after the end"}'),
        (6, "UPDATE", 1, '{"id": 4, "total_amount": 1.234}'),
        (7, "UPDATE", 1, '{"id": 4, "status": 5}'),
        (8, "UPDATE", 1, '{"id": 4, "status": "a", "status": "b"}'),
        (9, "UPDATE", 1, '{"id": 99, "status": "absent"}'),
        (10, "UPDATE", 1, '{"id": 5, "total_amount": null}'),
        (11, "UPDATE", 1, '{"id": 4, "total_amount": "6"}'),
        (12, "SELECT", 1, '{"id": 4, "status": "read"}'),
        (13, "UPDATE", 1, None),
        (14, "UPDATE", 1, '{"id": 4, "total_amount": 123456789.5}'),
    ]
    rows = []
    for key, operation, day, image in records:
        old, new = (image, None) if operation == "DELETE" else (None, image)
        known = {"audit_id": key, "table_name": "Orders", "operation": operation, "old_data": old, "new_data": new}
        known["timestamp"] = DAY + dt.timedelta(days=day)
        rows.append(tuple(known.get(f) for f in AUDIT_LOG.names))
    log = spark.createDataFrame(rows, AUDIT_LOG)
    place = run_dir(spark, "replay-test")
    expected = {
        (1, "late", Decimal("7.50")),
        (2, None, Decimal("100.00")),
        (4, "completed", Decimal("5.00")),
        (5, "completed", None),
    }
    for _ in range(2):
        orders = commits.replay_order_changes(orders, log, place)
        assert sorted(map(tuple, orders.select("order_id", "status", "total_amount").collect())) == sorted(expected)
        aside = {r.audit_id for r in storage.read_current_of(spark, place, "set_aside").collect()}
        assert aside >= {5, 6, 7, 8, 9, 11, 13, 14} and not aside & {1, 2, 3, 10, 12}
