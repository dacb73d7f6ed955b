"""Edits, loads and refreshes touch only the files that they must, and still equal a full run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators.relational import count_earlier, count_earlier_by_hour
from cartwheel.plans import analytics, commits, maintenance, summaries
from cartwheel.session import run_dir
from cartwheel.sources import storage
from cartwheel.sources.tables import orders_once, read_table
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def _rows(frame):
    return sorted(map(str, frame.collect()))


def _stored_in_ranges(spark, orders, files=6):
    location = run_dir(spark, "test-orders")
    storage.replace_table(orders.repartitionByRange(files, "order_id"), location)
    return location


def test_an_edit_leaves_files_without_affected_rows_untouched(spark, sf001):
    orders = orders_once(read_table(spark, sf001, "shop_orders"))
    location = _stored_in_ranges(spark, orders)
    before = set(storage.read_current(spark, location).inputFiles())
    low, note = F.col("order_id") <= 50, {"notes": F.lit("changed")}

    replaced = maintenance.update_stored(spark, location, low, note, ("order_id",))
    after = set(storage.read_current(spark, location).inputFiles())
    assert len(replaced) == 1 and len(before - after) == 1 and len(after & before) == len(before) - 1
    expected = maintenance.update_where(orders, low, note)
    assert _rows(storage.read_current(spark, location)) == _rows(expected)

    assert len(maintenance.delete_stored(spark, location, low)) == 1
    assert _rows(storage.read_current(spark, location)) == _rows(maintenance.delete_where(orders, low))
    assert storage.current_commit(spark, location)["rows"] == storage.read_current(spark, location).count()
    version = storage.current_version(spark, location)
    assert maintenance.delete_stored(spark, location, low) == []
    assert storage.current_version(spark, location) == version


def test_totals_are_reconciled_in_the_affected_files_alone(spark, sf001):
    orders, items = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_items")
    location = _stored_in_ranges(spark, orders_once(orders))
    files = len(storage.read_current(spark, location).inputFiles())
    assert 0 < len(maintenance.reconcile_stored_orders(spark, items, location, 1000)) < files
    expected = _rows(maintenance.reconcile_order_totals(orders, items, 1000))
    assert _rows(storage.read_current(spark, location)) == expected
    assert _rows(jobs.reconcile_order_totals(spark, sf001, location, 1000)) == expected


def test_an_edit_does_not_overwrite_another_one(spark):
    location = run_dir(spark, "test-edit")
    storage.replace_table(spark.range(5), location)

    def interrupted(held):
        storage.replace_table(spark.range(7), location)
        return held

    with pytest.raises(RuntimeError):
        storage.edit_table(spark, location, F.col("id") == 1, interrupted)
    assert storage.read_current(spark, location).count() == 7


def test_a_refresh_after_a_late_order_reads_one_month(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    root, location = run_dir(spark, "test-months"), run_dir(spark, "test-summary")
    by_month = orders.withColumn("m", F.date_format("order_date", "yyyy-MM"))
    by_month.repartition("m").write.partitionBy("m").parquet(root)
    table = lambda: spark.read.schema(orders.schema).parquet(root)
    months = {r[0] for r in by_month.select("m").distinct().collect()}
    assert len(summaries.refresh_changed_months(table(), location)) == len(months)
    full = _rows(analytics.sales_summary(orders))
    assert _rows(summaries.read_sales_summary(spark, location)) == full
    assert summaries.refresh_changed_months(table(), location) == []

    late = orders.where("status = 'completed' and order_date >= '2024-03-01' and order_date < '2024-04-01'").limit(1)
    late = late.withColumns({"order_id": F.lit(10**9), "total_amount": F.lit("9999.99").cast("decimal(10,2)")})
    late.write.parquet(f"{root}/m=2024-03/late")
    late_table = lambda: spark.read.schema(orders.schema).option("recursiveFileLookup", "true").parquet(root)
    read = summaries.refresh_changed_months(late_table(), location)
    assert len(read) == 2 and all("m=2024-03" in path for path in read)
    refreshed = _rows(summaries.read_sales_summary(spark, location))
    assert refreshed == _rows(analytics.sales_summary(late_table())) != full


def test_registering_views_starts_no_job(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("customers", "shop_orders", "order_items")]
    spark.sparkContext.setJobGroup("registering", "views")
    summaries.register_report_views(spark, *tables)
    spark.sparkContext.setJobGroup("later", "other work")
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("registering")) == []


def test_both_ways_to_count_earlier_rows_agree(spark, odd_dir):
    orders = orders_once(read_table(spark, odd_dir, "shop_orders")).select("order_id", "customer_id", "order_date")
    counts = [count(orders, "customer_id", "order_date", "n") for count in (count_earlier, count_earlier_by_hour)]
    assert _rows(counts[0]) == _rows(counts[1])


def test_a_load_of_new_ids_reads_no_old_file(spark):
    location = run_dir(spark, "test-loads")
    storage.create_appendable_if_absent(spark, spark.range(1).schema, location)
    storage.append_new_keys(spark.range(0, 100), location, "id")
    storage.append_new_keys(spark.range(50, 150), location, "id")
    assert storage.read_appendable(spark, location).count() == 150
    for folder, _, names in os.walk(f"{location}/data"):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"deliberately unreadable, to show that nobody reads it")
    storage.append_new_keys(spark.range(200, 300), location, "id")
    with pytest.raises(Exception, match="arquet|footer|READ"):
        storage.append_new_keys(spark.range(120, 130), location, "id")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_valid_rows_are_loaded_and_the_others_set_aside(spark, request, folder):
    root, location = request.getfixturevalue(folder), run_dir(spark, "test-valid")
    found = jobs.load_valid_rows(spark, root, location)
    assert_same_rows(found, duck_for(root).sql(maintenance.LOAD_VALID_ROWS_SQL))
    loaded = {name: storage.read_current_of(spark, location, name) for name in maintenance.RETAIL_TABLES}
    for name, rows in loaded.items():
        aside = storage.read_current_of(spark, location, f"{name}_set_aside")
        assert rows.count() + aside.count() == read_table(spark, root, name).distinct().count()
    again = maintenance.load_retail_tables(spark, loaded, run_dir(spark, "test-retail"))
    if folder == "sf001":
        assert {(r.violations, r.written) for r in again.collect()} == {(0, True)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_product_sales_grow_by_the_months_that_new_lines_touch(spark, request, folder):
    root, location = request.getfixturevalue(folder), run_dir(spark, "test-sales")
    items, orders, arrived = (read_table(spark, root, n) for n in ("order_items", "shop_orders", "new_order_items"))
    first = commits.update_product_sales(items, orders, arrived.limit(0), location)
    assert_same_rows(first, duck_for(root).sql(commits.UPDATE_PRODUCT_SALES_SQL.replace("FROM new_order_items", "FROM new_order_items WHERE false")))
    files = set(first.inputFiles())

    recent = arrived.join(orders.where("order_date >= '2024-12-01'").select("order_id").distinct(), "order_id", "left_semi")
    later = commits.update_product_sales(items, orders, recent.select(arrived.columns), location)
    assert len(files - set(later.inputFiles())) == 1
    for _ in range(2):
        whole = jobs.update_product_sales(spark, root, location)
        assert_same_rows(whole, duck_for(root).sql(commits.UPDATE_PRODUCT_SALES_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_old_orders_move_to_the_archive_once(spark, request, folder):
    root, location = request.getfixturevalue(folder), run_dir(spark, "test-archive")
    orders, items = orders_once(read_table(spark, root, "shop_orders")), read_table(spark, root, "order_items")
    stored = lambda name: storage.read_current_of(spark, location, name)

    def assert_complete():
        assert _rows(stored("shop_orders").unionByName(stored("archived_orders"))) == _rows(orders)
        assert _rows(stored("order_items").unionByName(stored("archived_lines"))) == _rows(items)
        assert stored("archived_lines").join(stored("archived_orders"), "order_id", "left_anti").isEmpty()

    assert_same_rows(jobs.archive_old_orders(spark, root, location), duck_for(root).sql(commits.ARCHIVE_OLD_ORDERS_SQL))
    assert_complete()
    archived = set(stored("archived_orders").inputFiles())
    assert jobs.archive_old_orders(spark, root, location).isEmpty()
    more = jobs.archive_old_orders(spark, root, location, days=300)
    assert more.count() > 0 and archived < set(stored("archived_orders").inputFiles())
    assert_complete()
