"""Snapshots stay stale until refreshed; the customer table and SQL surface."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import analytics, summaries
from cartwheel.session import shared_dir
from cartwheel.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


def _root(folder="sf0.01"):
    return os.path.join(data_dir(), folder)


def test_sales_summary_matches_duckdb(spark):
    assert_same_rows(jobs.refresh_sales_summary(spark, _root("odd")), duck_for(_root("odd")).sql(analytics.SALES_SUMMARY_SQL))


def test_snapshot_serves_old_rows_until_refresh(spark):
    orders = read_table(spark, _root(), "shop_orders")
    location = f"{shared_dir(spark)}/test-snapshot-{uuid.uuid4().hex[:8]}"
    first = {r.month: r.order_count for r in summaries.refresh_sales_summary(orders, location).collect()}
    changed = orders.where(F.col("order_id") % 2 == 0)
    stale = {r.month: r.order_count for r in summaries.read_sales_summary(spark, location).collect()}
    assert stale == first
    fresh = {r.month: r.order_count for r in summaries.refresh_sales_summary(changed, location).collect()}
    assert fresh != first
    assert {r.month: r.order_count for r in summaries.read_sales_summary(spark, location).collect()} == fresh


def test_customer_360_matches_duckdb(spark):
    for folder in ("sf0.01", "odd"):
        assert_same_rows(jobs.customer_360(spark, _root(folder)), duck_for(_root(folder)).sql(summaries.CUSTOMER_360_SQL))
