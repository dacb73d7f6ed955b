"""Jobs that check and commit whole tables: sales facts, merged customers, new order lines, replayed changes.

Tables that belong together are written below one location and become current
with one commit record, so readers see all of a run's changes or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import DEFAULT_AS_OF, cutoff, line_value, month_start, ts_literal
from cartwheel.operators.relational import ROWS_PER_TASK, consecutive_ids, spread
from cartwheel.plans.analytics import email_key
from cartwheel.plans.audit import image_object, object_id
from cartwheel.session import stored_once
from cartwheel.sources import storage
from cartwheel.sources.tables import audit_once, once_per_key, orders_once


def order_line_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per order line with attributes of its order, customer and product.

    Lines whose order, customer or product is missing stay, with nulls. The
    lines are on the left of every join, where adaptive execution can split a
    product or order that holds many of them.
    """
    placed = orders_once(orders.select("order_id", "customer_id", "order_date", "status"))
    placed = placed.join(
        customers.select("customer_id", F.col("state").alias("customer_state")), "customer_id", "left"
    )
    return (
        items.join(placed, "order_id", "left")
        .join(products.select("product_id", "product_name", "category"), "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            month_start(F.col("order_date")).alias("order_month"),
            "order_date",
            "status",
            "customer_id",
            "customer_state",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            "discount",
            line_value(F.col("quantity"), F.col("unit_price"), F.col("discount"))
            .cast("decimal(38,6)")
            .alias("net_amount"),
        )
    )


ORDER_LINE_FACTS_SQL = """
SELECT i.order_item_id, i.order_id, date_trunc('month', o.order_date)::TIMESTAMP AS order_month,
       o.order_date, o.status, o.customer_id, c.state AS customer_state,
       i.product_id, p.product_name, p.category, i.quantity, i.unit_price, i.discount,
       (i.quantity * i.unit_price * (100 - i.discount) * 0.01)::DECIMAL(38,6) AS net_amount
FROM order_items i
LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_date, status FROM shop_orders) o USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
"""


def store_order_line_facts(facts: DataFrame, location: str) -> DataFrame:
    """Write the facts in one folder per month, so that a reader of one month skips the others.

    Rebalancing gives small months one file and splits large ones.
    """
    storage.replace_table(facts.hint("rebalance", "order_month"), location, partition_by="order_month")
    return storage.read_current(facts.sparkSession, location, facts.schema).select(facts.columns)


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame, location: str) -> DataFrame:
    """Merge customers with equal e-mail keys into the one with the lowest id.

    Commits `customers` without the merged rows, `shop_orders` with their
    orders moved, and `merged`, which is returned: one row per removed
    customer with the customer kept and the number of orders moved. Null and
    empty keys match nothing. A lost or repeated order stops the commit.
    """
    spark = customers.sparkSession
    keyed = customers.select("customer_id", email_key(F.col("email")).alias("_key")).where("_key != ''")
    kept = keyed.groupBy("_key").agg(F.min("customer_id").alias("kept_customer_id"), F.count("*").alias("_n"))
    removed = (
        keyed.join(kept.where("_n > 1"), "_key")
        .where("customer_id != kept_customer_id")
        .select("customer_id", "kept_customer_id")
    )
    once = orders_once(orders)
    placed = once.groupBy("customer_id").agg(F.count("*").alias("orders_moved"))
    merged = removed.join(placed, "customer_id", "left").fillna(0, ["orders_moved"])
    moved = once.join(removed, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_customer_id", "customer_id")
    )
    tables = {
        "merged": merged,
        "customers": customers.join(removed, "customer_id", "left_anti").select(customers.columns),
        "shop_orders": moved.select(orders.columns),
    }

    def check(rows: dict[str, int]) -> None:
        expected = orders.select("order_id").distinct().count()
        if rows["shop_orders"] != expected:
            raise ValueError(f"{rows['shop_orders']} orders written, {expected} expected")

    storage.replace_tables(tables, location, check=check)
    return storage.read_current_of(spark, location, "merged")


def append_order_lines(items: DataFrame, arrived: DataFrame, location: str) -> DataFrame:
    """Load checked order lines and append newly arrived ones under new consecutive keys.

    Commits `order_items`, with the appended lines, and `set_aside`, the
    incomplete new lines. Keys continue after the largest one the table ever
    held, which the commit record keeps, in ascending `import_id` order.
    Returns the appended lines. If the given lines repeat a key or lack a
    required value, nothing is written and the result is empty. A new load
    replaces the whole table, lines that an earlier run appended included;
    their keys are not given again.
    """
    spark = items.sparkSession
    required = ["order_id", "product_id", "quantity", "unit_price"]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    incomplete = items.where(~(complete & F.col("order_item_id").isNotNull()))
    repeated = items.groupBy("order_item_id").count().where("count > 1")
    if not incomplete.isEmpty() or not repeated.isEmpty():
        return items.limit(0)
    stored = storage.current_commit(spark, location)
    loaded = items.agg(F.max("order_item_id")).first()[0] or 0
    mark = max(loaded, stored["upto"] or 0) if stored else loaded
    lines = once_per_key(arrived, "import_id")
    numbered = consecutive_ids(lines.where(complete), ["import_id"], mark, "order_item_id")
    appended = numbered.withColumn("discount", F.lit("0.00")).select(
        [F.col(f.name).cast(f.dataType) for f in items.schema]
    )
    upto = appended.agg(F.max("order_item_id")).first()[0] or mark
    tables = {"order_items": items.unionByName(appended), "set_aside": lines.where(~complete)}
    storage.replace_tables(tables, location, upto)
    return storage.read_current_of(spark, location, "order_items").where(F.col("order_item_id") > mark)


def archive_old_orders(
    orders: DataFrame, items: DataFrame, location: str, as_of: str = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Move orders placed ``days`` days before ``as_of`` or earlier, with their lines, into the archive.

    The tables at ``location`` are `shop_orders` and `order_items`, which start
    with the given rows, and `archived_orders` and `archived_lines`. Only files
    that hold moved rows are written anew, and all four tables change with one
    commit, unless a row were lost or doubled. Orders without a date stay, and
    so do lines that name no moved order. Returns the orders archived by this
    run with their number of lines; a second run finds none.
    """
    spark = orders.sparkSession
    by_order = lambda rows: spread(rows, "order_id", rows.count())
    if storage.current_version(spark, location) is None:
        in_ranges = lambda rows, count: rows.repartitionByRange(
            count // ROWS_PER_TASK + 1, "order_id"
        ).sortWithinPartitions("order_id")
        tables = {
            "shop_orders": in_ranges(by_order(orders).distinct(), orders.count()),
            "order_items": in_ranges(items, items.count()),
        }
        archive = {"archived_orders": orders.limit(0), "archived_lines": items.limit(0)}
        storage.replace_tables(tables | archive, location)
    is_old = F.coalesce(F.col("order_date") <= cutoff(as_of, days), F.lit(False))
    old = stored_once(storage.read_current_of(spark, location, "shop_orders").where(is_old))
    moved = old.select("order_id")
    lines = stored_once(by_order(storage.read_current_of(spark, location, "order_items")).join(moved, "order_id", "left_semi"))
    if not old.isEmpty():
        none = lambda table: table.where(F.lit(False))
        edits = {
            "shop_orders": (lambda table: table.where(is_old), lambda held: held.where(~is_old)),
            "order_items": (
                lambda table: by_order(table).join(moved, "order_id", "left_semi"),
                lambda held: by_order(held).join(moved, "order_id", "left_anti"),
            ),
            "archived_orders": (none, lambda held: old),
            "archived_lines": (none, lambda held: lines),
        }

        def check(grown: dict[str, int]) -> None:
            if grown["shop_orders"] + grown["archived_orders"] or grown["order_items"] + grown["archived_lines"]:
                raise ValueError(f"rows would be lost or doubled: {grown}")

        storage.edit_tables(spark, location, edits, check)
    counts = by_order(lines.select("order_id")).groupBy("order_id").agg(F.count("*").alias("lines_archived"))
    return old.select("order_id", "order_date").join(counts, "order_id", "left").fillna(0, ["lines_archived"])


ARCHIVE_OLD_ORDERS_SQL = """
SELECT o.order_id, o.order_date, (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id)::BIGINT AS lines_archived
FROM (SELECT DISTINCT order_id, order_date FROM shop_orders) o
WHERE o.order_date <= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 365 DAY
"""


def monthly_product_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per month and product over the lines of completed orders."""
    completed = orders.where(F.col("status") == "completed").select("order_id", "order_date")
    month = month_start(F.col("order_date")).alias("month")
    revenue = F.sum(line_value(F.col("quantity"), F.col("unit_price"), F.col("discount")))
    return (
        lines.join(orders_once(completed).select("order_id", month), "order_id")
        .groupBy("month", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.coalesce(revenue, F.lit(0)).cast("decimal(38,6)").alias("revenue"),
        )
    )


def update_product_sales(items: DataFrame, orders: DataFrame, arrived: DataFrame, location: str) -> DataFrame:
    """Add newly arrived order lines to the stored monthly sales per product, and return these.

    The summary at ``location`` starts with the sales of ``items``. Incomplete
    new lines are left out, the others have no discount. Only months that new
    lines fall in are written anew, all with one commit, which also keeps the
    import ids counted so far: a line that is delivered again, even by a later
    run, changes nothing.
    """
    spark = items.sparkSession
    if storage.current_version(spark, location) is None:
        storage.create_grouped(monthly_product_sales(items, orders), location, files_per="month")
    lines = once_per_key(arrived, "import_id").dropna(subset=["order_id", "product_id", "quantity", "unit_price"])
    counted = storage.read_side(spark, location, "counted_imports")
    if counted is not None:
        lines = lines.join(counted, "import_id", "left_anti")
    lines = stored_once(lines)
    if not lines.isEmpty():
        free = lines.withColumn("discount", F.lit(0).cast("decimal(5,2)"))
        more = stored_once(monthly_product_sales(free, orders))
        months = [r["month"] for r in more.select("month").distinct().collect()]
        touched = F.lit(False)
        for month in months:
            touched = touched | F.col("month").eqNullSafe(F.lit(None) if month is None else ts_literal(month))

        def added(held: DataFrame) -> DataFrame:
            total = [F.sum(name).cast(kind).alias(name) for name, kind in more.dtypes[2:]]
            return held.unionByName(more).groupBy("month", "product_id").agg(*total)

        counted = {"counted_imports": lines.select("import_id")}
        storage.edit_table(spark, location, touched, added, files_per="month", also=counted)
    return storage.read_current(spark, location)


#: DuckDB statement of the stored sales after one run of :func:`update_product_sales`.
UPDATE_PRODUCT_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE status = 'completed'),
l AS (SELECT order_id, product_id, quantity, unit_price, discount FROM order_items
      UNION ALL
      SELECT order_id, product_id, quantity, unit_price, 0 FROM (SELECT DISTINCT * FROM new_order_items)
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL)
SELECT date_trunc('month', o.order_date)::TIMESTAMP AS month, l.product_id, count(*)::BIGINT AS line_count,
       sum(l.quantity)::BIGINT AS units,
       coalesce(sum(l.quantity * l.unit_price * (100 - l.discount) * 0.01), 0)::DECIMAL(38,6) AS revenue
FROM l JOIN o USING (order_id) GROUP BY 1, 2
"""


def _order_changes(audit: DataFrame) -> DataFrame:
    """Audited changes of orders: `order_id` (null if the image is unusable), `at` and the new values.

    An image is usable if it is a JSON object with an integer id whose status
    is text or null and whose amount is null or fits the orders' amounts exactly.
    `has_status` and `has_amount` tell a null value from a missing one.
    """
    changes = audit_once(audit).where(
        (F.lower("table_name") == "orders") & F.col("operation").isin("INSERT", "UPDATE", "DELETE")
    )
    deleted = F.col("operation") == "DELETE"
    image = image_object(F.when(deleted, F.col("old_data")).otherwise(F.col("new_data")))
    status, amount = (F.try_variant_get("_image", f"$.{k}", "variant") for k in ("status", "total_amount"))
    money, exact = (F.try_variant_get("_image", "$.total_amount", f"decimal({p})") for p in ("10,2", "38,28"))
    number = F.schema_of_variant(amount).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    usable = (status.isNull() | F.is_variant_null(status) | (F.schema_of_variant(status) == "STRING")) & (
        amount.isNull() | F.is_variant_null(amount) | (number & F.coalesce(money == exact, F.lit(False)))
    )
    return changes.withColumn("_image", image).select(
        *changes.columns,
        F.when(usable, object_id(F.col("_image"))).alias("order_id"),
        F.struct("timestamp", "audit_id").alias("at"),
        deleted.alias("deleted"),
        status.isNotNull().alias("has_status"),
        F.try_variant_get("_image", "$.status", "string").alias("new_status"),
        amount.isNotNull().alias("has_amount"),
        money.alias("new_amount"),
    )


def replay_order_changes(orders: DataFrame, audit: DataFrame, location: str) -> DataFrame:
    """Bring a copy of the orders up to date with the audited changes, in time order.

    The last status and amount that an order's records name are its values
    afterwards, and a deletion is final, since no record holds enough to
    create an order. So one aggregate per order replaces a replay row by row.
    Commits `shop_orders`, which is returned, and `set_aside`: the records
    with an unusable image or an order that was absent by then. A second run
    on the result changes nothing.
    """
    changes = _order_changes(audit)
    final = (
        changes.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(F.when(F.col("deleted"), F.col("at"))).alias("_gone"),
            F.max_by(F.struct("new_status"), F.when(F.col("has_status"), F.col("at"))).alias("_status"),
            F.max_by(F.struct("new_amount"), F.when(F.col("has_amount"), F.col("at"))).alias("_amount"),
        )
    )
    updated = orders_once(orders).join(final, "order_id", "left").where("_gone IS NULL")
    updated = updated.withColumns(
        {
            "status": F.when(F.col("_status").isNull(), F.col("status")).otherwise(F.col("_status.new_status")),
            "total_amount": F.when(F.col("_amount").isNull(), F.col("total_amount")).otherwise(F.col("_amount.new_amount")),
        }
    )
    known = final.join(orders.select("order_id").distinct(), "order_id").select("order_id", "_gone")
    applied = F.col("known") & (F.col("_gone").isNull() | (F.col("at") <= F.col("_gone")))
    set_aside = (
        changes.join(known.withColumn("known", F.lit(True)), "order_id", "left")
        .where(~F.coalesce(applied, F.lit(False)))
        .select(audit.columns)
    )
    storage.replace_tables({"shop_orders": updated.select(orders.columns), "set_aside": set_aside}, location)
    return storage.read_current_of(orders.sparkSession, location, "shop_orders")
