"""Table storage keeps old versions on failure; plans push filters and avoid hot paths."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import maintenance
from cartwheel.session import shared_dir
from cartwheel.sources import storage
from cartwheel.sources.tables import read_table
from tests.conftest import data_dir


def _root(folder="sf0.01"):
    return os.path.join(data_dir(), folder)


def test_failing_table_keeps_previous_contents(spark):
    root = _root()
    target = f"{shared_dir(spark)}/test-load-{uuid.uuid4().hex[:8]}"
    extracts = {n: read_table(spark, root, n) for n in maintenance.RETAIL_TABLES}
    first = {(r.table_name, r.written) for r in maintenance.load_retail_tables(spark, extracts, target).collect()}
    assert ("products", True) in first
    before = storage.read_current(spark, f"{target}/products").count()
    # A second extract with a null product name must be rejected whole.
    broken = dict(extracts)
    broken["products"] = extracts["products"].withColumn(
        "product_name", F.when(F.col("product_id") == 1, F.lit(None)).otherwise(F.col("product_name"))
    )
    report = maintenance.load_retail_tables(spark, broken, target)
    written = {r.table_name: r.written for r in report.collect()}
    assert written["products"] is False
    assert storage.read_current(spark, f"{target}/products").count() == before


def test_replace_then_read_returns_newest_version(spark):
    location = f"{shared_dir(spark)}/test-versions-{uuid.uuid4().hex[:8]}"
    storage.replace_table(spark.range(3), location)
    storage.replace_table(spark.range(5), location)
    assert storage.read_current(spark, location).count() == 5
    assert storage.create_if_absent(spark.range(7), location) is False
    with pytest.raises(FileNotFoundError):
        storage.read_current(spark, location + "-missing")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


def test_look_back_filter_reaches_the_scan(spark):
    plan = _plan(jobs.customer_report(spark, _root()))
    assert "PushedFilters" in plan and "order_date" in plan.split("PushedFilters")[1][:400]


def test_reports_use_no_python_and_no_nested_loops(spark):
    for job in (jobs.order_analysis, jobs.above_average_orders, jobs.customer_summary,
                jobs.customer_lifetime_value, jobs.repeat_purchase_gaps, jobs.user_query_sessions):
        plan = _plan(job(spark, _root()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__


def test_wide_order_columns_are_pruned(spark):
    plan = _plan(jobs.customer_summary(spark, _root()))
    scans = [p for p in plan.split("\n") if "FileScan parquet" in p and "shop_orders" in p]
    assert scans and all("notes" not in s and "shipping_address" not in s for s in scans)
