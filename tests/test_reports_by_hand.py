"""Reports and building blocks against plain Python over the tables' rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from cartwheel import jobs
from cartwheel.plans import blocks
from tests.conftest import data_dir

CUTOFF = pd.Timestamp("2024-12-02")


class Shop:
    """The rows of one folder: orders once each, grouped by customer."""

    def __init__(self, folder: str):
        self.root = os.path.join(data_dir(), folder)
        self.customers = self.rows("customers")
        self.orders = list({o["order_id"]: o for o in self.rows("shop_orders")}.values())
        self.items = defaultdict(list)
        for item in self.rows("order_items"):
            self.items[item["order_id"]].append(item)
        self.of = defaultdict(list)
        for order in self.orders:
            self.of[order["customer_id"]].append(order)

    def rows(self, table: str) -> list[dict]:
        found = duckdb.sql(f"FROM '{self.root}/{table}.parquet'")
        return [dict(zip(found.columns, row)) for row in found.fetchall()]

    def lines(self, order_id: int) -> tuple[int, int | None]:
        lines = self.items[order_id]
        units = [i["quantity"] for i in lines if i["quantity"] is not None]
        return len(lines), sum(units) if units else None


def amounts(orders: list[dict]) -> list:
    return [o["total_amount"] for o in orders if o["total_amount"] is not None]


def dates(orders: list[dict]) -> list:
    return [o["order_date"] for o in orders if o["order_date"] is not None]


def earlier(shop: Shop, order: dict) -> int:
    return sum(d < order["order_date"] for d in dates(shop.of[order["customer_id"]])) if order["order_date"] else 0


def found(frame, *columns: str) -> Counter:
    return Counter(tuple(r) for r in frame.select(*columns).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request) -> Shop:
    return Shop(request.param)


def test_active_repeat_customers(spark, shop):
    expected = defaultdict(lambda: [0, None])
    for customer in shop.customers:
        orders = shop.of[customer["customer_id"]]
        if len(orders) > 3 and any(d > CUTOFF for d in dates(orders)):
            total = expected[customer["customer_name"]]
            total[0] += len(orders)
            total[1] = sum(amounts(orders), total[1] or 0) if amounts(orders) else total[1]
    result = found(jobs.active_repeat_customers(spark, shop.root), "customer_name", "order_count", "total_spent")
    assert result == Counter((name, *total) for name, total in expected.items())


def test_order_analysis_and_its_parts(spark, shop):
    names = {c["customer_id"]: c["customer_name"] for c in shop.customers}
    completed = [o for o in shop.orders if o["status"] == "completed"]
    expected = Counter(
        (o["order_id"], *shop.lines(o["order_id"]), names.get(o["customer_id"]), earlier(shop, o)) for o in completed
    )
    columns = ["order_id", "item_count", "total_items", "customer_name", "previous_orders"]
    assert found(jobs.order_analysis(spark, shop.root), *columns) == expected
    lines = found(blocks.scalar_aggregate(spark, shop.root), "order_id", "item_count", "total_items")
    assert lines == Counter((o["order_id"], *shop.lines(o["order_id"])) for o in shop.orders)
    counted = found(blocks.count_earlier_orders(spark, shop.root), "order_id", "previous_orders")
    assert counted == Counter((o["order_id"], earlier(shop, o)) for o in shop.orders)


def test_customer_summary(spark, shop):
    expected = Counter()
    for customer in shop.customers:
        orders = shop.of[customer["customer_id"]] if customer["customer_id"] is not None else []
        spent, when = amounts(orders), dates(orders)
        last, first = (max(when), min(when)) if when else (None, None)
        mean = round(float(sum(spent)) / len(spent), 6) if spent else None
        expected[customer["customer_id"], len(orders), sum(spent) if spent else None, last, first, mean] += 1
    result = jobs.customer_summary(spark, shop.root)
    result = result.selectExpr(
        "customer_id", "order_count", "total_spent", "last_order", "first_order", "round(avg_order_value, 6) mean"
    )
    assert found(result, *result.columns) == expected


def test_high_value_and_busy_customers(spark, shop):
    big = {c for c, orders in shop.of.items() if sum(a > 500 for a in amounts(orders)) > 5}
    expected = Counter((c["customer_name"],) for c in shop.customers if c["customer_id"] in big)
    assert found(jobs.high_value_customers(spark, shop.root), "customer_name") == expected
    busy = Counter((c["customer_id"],) for c in shop.customers if len(shop.of[c["customer_id"]]) > 3)
    assert found(blocks.semi_exists_having(spark, shop.root), "customer_id") == busy


def test_top_products(spark, shop):
    units, buyers = Counter(), defaultdict(set)
    for order in shop.orders:
        if order["order_date"] and order["order_date"] > CUTOFF:
            for item in shop.items[order["order_id"]]:
                units[item["product_id"]] += item["quantity"] or 0
                buyers[item["product_id"]].add(order["customer_id"])
    products = {p["product_id"]: p for p in shop.rows("products")}
    best = sorted((p for p in units if p in products), key=lambda p: (-units[p], p))[:20]
    expected = [(products[p]["product_name"], products[p]["category"], len(buyers[p] - {None}), units[p]) for p in best]
    assert [tuple(r) for r in jobs.top_products(spark, shop.root).collect()] == expected


def test_above_average_orders(spark, shop):
    expected = Counter()
    for customer, orders in shop.of.items():
        total, count = sum(amounts(orders)), len(amounts(orders))
        if customer is not None:
            expected.update((o["order_id"],) for o in orders if (o["total_amount"] or 0) * count > total)
    assert found(jobs.above_average_orders(spark, shop.root), "order_id") == expected
