"""Building-block queries: one per family of operators the reports are built from.

Each query runs one kind of operation (a projection, a filter, a join
shape, an aggregate, a sort, a family of scalar functions, a generator or a
storage step) over whole tables, so it can be run, timed and checked on its
own. Every function takes ``(spark, root)`` like the jobs in
:mod:`cartwheel.jobs`; most have a DuckDB statement of the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import (
    DEFAULT_AS_OF,
    gross_value,
    line_value,
    month_start,
    placed_after,
    ts_literal,
    unit_draw,
    week_start,
    whole_years,
)
from cartwheel.operators.relational import count_earlier
from cartwheel.plans import generate
from cartwheel.plans.summaries import register_report_functions
from cartwheel.session import run_dir
from cartwheel.sources import storage
from cartwheel.sources.tables import orders_once, read_table

_DEDUP_ORDERS = "WITH o AS (SELECT DISTINCT * FROM shop_orders)\n"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


# Projections and filters.


def project(spark: SparkSession, root: str) -> DataFrame:
    """Every order with all its columns, a literal and a derived, aliased column."""
    once = orders_once(_orders(spark, root))
    return once.select(
        "*",
        F.lit("shop_orders").alias("source_table"),
        (F.col("total_amount") * 100).cast("bigint").alias("amount_cents"),
    )


PROJECT_SQL = _DEDUP_ORDERS + """
SELECT *, 'shop_orders' AS source_table, (total_amount * 100)::BIGINT AS amount_cents FROM o
"""


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders above 500 and at most 1000, written after they were placed."""
    hits = _orders(spark, root).where(
        (F.col("status") == "completed")
        & (F.col("total_amount") > 500)
        & (F.col("total_amount") <= 1000)
        & (F.col("order_date") < F.col("created_at"))
    )
    return orders_once(hits.select("order_id", "customer_id", "order_date", "total_amount"))


FILTER_COMPARE_SQL = _DEDUP_ORDERS + """
SELECT order_id, customer_id, order_date, total_amount FROM o
WHERE status = 'completed' AND total_amount > 500 AND total_amount <= 1000 AND order_date < created_at
"""


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose name carries the duplicate marker (``LIKE '%_dup'``)
    and whose e-mail does not look like an address (``NOT LIKE '%@%'``) or does."""
    customers = read_table(spark, root, "customers")
    return customers.where(F.col("customer_name").like("%_dup")).select(
        "customer_id",
        "customer_name",
        (~F.col("email").like("%@%")).alias("email_without_at"),
    )


FILTER_LIKE_SQL = """
SELECT customer_id, customer_name, NOT (email LIKE '%@%') AS email_without_at
FROM customers WHERE customer_name LIKE '%_dup'
"""


def filter_recent(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed strictly after the 30-day cutoff."""
    recent = _orders(spark, root).where(placed_after(F.col("order_date"), DEFAULT_AS_OF, 30))
    return orders_once(recent.select("order_id", "customer_id", "order_date"))


FILTER_RECENT_SQL = _DEDUP_ORDERS + """
SELECT order_id, customer_id, order_date FROM o
WHERE order_date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""


# Joins and subqueries.


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their order's customer and their product's name (three-way)."""
    items = read_table(spark, root, "order_items")
    products = read_table(spark, root, "products")
    once = orders_once(_orders(spark, root).select("order_id", "customer_id"))
    return (
        items.select("order_item_id", "order_id", "product_id", "quantity")
        .join(once, "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("order_item_id", "order_id", "customer_id", "product_id", "product_name", "quantity")
    )


JOIN_INNER_SQL = _DEDUP_ORDERS + """
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, p.product_name, i.quantity
FROM order_items i JOIN o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
"""


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with each of its orders, or one row with a null order.

    Customers without orders are added apart: adaptive execution splits a
    customer with very many orders in an inner join, but not on the right of
    a left join.
    """
    customers = read_table(spark, root, "customers").select("customer_id", "customer_name")
    orders = _orders(spark, root).select("order_id", "customer_id")
    without = customers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
    return customers.join(orders_once(orders), "customer_id").unionByName(without, allowMissingColumns=True)


JOIN_LEFT_SQL = _DEDUP_ORDERS + """
SELECT c.customer_id, c.customer_name, o.order_id
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
"""


def semi_exists(spark: SparkSession, root: str) -> DataFrame:
    """Customers for whom an order after the 30-day cutoff exists."""
    customers = read_table(spark, root, "customers")
    recent = _orders(spark, root).where(placed_after(F.col("order_date"), DEFAULT_AS_OF, 30))
    return customers.join(recent.select("customer_id").distinct(), "customer_id", "left_semi").select(
        "customer_id", "customer_name"
    )


SEMI_EXISTS_SQL = """
SELECT customer_id, customer_name FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id
              AND o.order_date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY)
"""


def semi_exists_having(spark: SparkSession, root: str) -> DataFrame:
    """Customers for whom more than three distinct orders exist."""
    customers = read_table(spark, root, "customers")
    busy = (
        orders_once(_orders(spark, root).select("order_id", "customer_id"))
        .groupBy("customer_id")
        .count()
        .where(F.col("count") > 3)
    )
    return customers.join(busy.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "customer_name"
    )



def semi_in(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose id is among those with an order above 500."""
    customers = read_table(spark, root, "customers")
    big = _orders(spark, root).where(F.col("total_amount") > 500).select("customer_id").distinct()
    return customers.join(big, "customer_id", "left_semi").select("customer_id", "customer_name")


SEMI_IN_SQL = """
SELECT customer_id, customer_name FROM customers
WHERE customer_id IN (SELECT customer_id FROM shop_orders WHERE total_amount > 500)
"""


def scalar_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the count and units of its lines, aggregated once and joined."""
    items = read_table(spark, root, "order_items")
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("quantity").cast("bigint").alias("total_items")
    )
    once = orders_once(_orders(spark, root).select("order_id"))
    return once.join(lines, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        "total_items",
    )



def scalar_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its customer's name looked up by key (null when missing)."""
    customers = read_table(spark, root, "customers")
    once = orders_once(_orders(spark, root).select("order_id", "customer_id"))
    return once.join(customers.select("customer_id", "customer_name"), "customer_id", "left").select(
        "order_id", "customer_id", "customer_name"
    )


SCALAR_LOOKUP_SQL = _DEDUP_ORDERS + """
SELECT o.order_id, o.customer_id,
       (SELECT customer_name FROM customers c WHERE c.customer_id = o.customer_id) AS customer_name
FROM o
"""


def count_earlier_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the number of its customer's strictly earlier orders."""
    once = orders_once(_orders(spark, root).select("order_id", "customer_id", "order_date"))
    return count_earlier(once, "customer_id", "order_date", "previous_orders").select(
        "order_id", "customer_id", "previous_orders"
    )



# Aggregations.


def agg_global(spark: SparkSession, root: str) -> DataFrame:
    """One row over all orders: count, distinct customers, amount sum and date range."""
    once = orders_once(
        _orders(spark, root).select("order_id", "customer_id", "order_date", "total_amount")
    )
    return once.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


AGG_GLOBAL_SQL = _DEDUP_ORDERS + """
SELECT count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
       sum(total_amount)::DECIMAL(20,2) AS amount, min(order_date) AS first_order,
       max(order_date) AS last_order
FROM o
"""


def agg_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Orders, orders with an amount, and amount per status and payment method."""
    once = orders_once(
        _orders(spark, root).select("order_id", "status", "payment_method", "total_amount")
    )
    return once.groupBy("status", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("total_amount").alias("orders_with_amount"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount"),
    )


AGG_GROUPED_SQL = _DEDUP_ORDERS + """
SELECT status, payment_method, count(*)::BIGINT AS orders,
       count(total_amount)::BIGINT AS orders_with_amount, sum(total_amount)::DECIMAL(20,2) AS amount
FROM o GROUP BY status, payment_method
"""


def agg_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per month: distinct ordering customers and distinct payment methods."""
    dated = _orders(spark, root).where(F.col("order_date").isNotNull())
    return dated.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("payment_method").alias("payment_methods"),
    )


AGG_DISTINCT_SQL = """
SELECT date_trunc('month', order_date)::TIMESTAMP AS month,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT payment_method)::BIGINT AS payment_methods
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def agg_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Per status: sample standard deviation of order amounts (null below two)."""
    once = orders_once(_orders(spark, root).select("order_id", "status", "total_amount"))
    return once.groupBy("status").agg(
        F.stddev_samp(F.col("total_amount").cast("double")).alias("amount_stddev")
    )


AGG_STDDEV_SQL = _DEDUP_ORDERS + """
SELECT status, stddev_samp(total_amount::DOUBLE) AS amount_stddev FROM o GROUP BY status
"""


def agg_having(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than five distinct orders, with their count."""
    once = orders_once(_orders(spark, root).select("order_id", "customer_id"))
    return (
        once.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > 5)
    )


AGG_HAVING_SQL = _DEDUP_ORDERS + """
SELECT customer_id, count(*)::BIGINT AS order_count FROM o GROUP BY customer_id HAVING count(*) > 5
"""


# Sorts and limits.


def _completed_spend(spark: SparkSession, root: str) -> DataFrame:
    completed = _orders(spark, root).where(F.col("status") == "completed")
    return (
        orders_once(completed.select("order_id", "customer_id", "total_amount"))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast("decimal(20,2)").alias("spent"))
    )


def sort_desc(spark: SparkSession, root: str) -> DataFrame:
    """Customers by completed spend, highest first with unknown spend ahead."""
    return _completed_spend(spark, root).orderBy(F.desc_nulls_first("spent"), F.asc("customer_id"))


SORT_DESC_SQL = _DEDUP_ORDERS + """
SELECT customer_id, sum(total_amount)::DECIMAL(20,2) AS spent FROM o
WHERE status = 'completed' GROUP BY customer_id ORDER BY spent DESC NULLS FIRST, customer_id
"""


def limit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 customers in id order."""
    customers = read_table(spark, root, "customers")
    return customers.select("customer_id", "customer_name").orderBy("customer_id").limit(100)


LIMIT_ROWS_SQL = """
SELECT customer_id, customer_name FROM customers ORDER BY customer_id LIMIT 100
"""


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest orders by amount, ties by lower order id."""
    once = orders_once(_orders(spark, root).select("order_id", "customer_id", "total_amount"))
    return once.orderBy(F.desc_nulls_last("total_amount"), F.asc("order_id")).limit(10)


TOP_K_SQL = _DEDUP_ORDERS + """
SELECT order_id, customer_id, total_amount FROM o
ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 10
"""


def bottom_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogue products with the fewest units sold; never-sold products
    (no units at all) come last, ties by lower product id."""
    items = read_table(spark, root, "order_items")
    products = read_table(spark, root, "products")
    units = items.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    return (
        products.select("product_id", "product_name")
        .join(units, "product_id", "left")
        .orderBy(F.asc_nulls_last("units"), F.asc("product_id"))
        .limit(10)
    )


BOTTOM_K_SQL = """
SELECT p.product_id, p.product_name, u.units FROM products p
LEFT JOIN (SELECT product_id, sum(quantity)::BIGINT AS units FROM order_items GROUP BY product_id) u
  ON u.product_id = p.product_id
ORDER BY u.units ASC NULLS LAST, p.product_id LIMIT 10
"""


# Scalar functions.


def fn_string(spark: SparkSession, root: str) -> DataFrame:
    """Concatenation (null in, null out), padding, repetition and substrings."""
    customers = read_table(spark, root, "customers")
    return customers.select(
        "customer_id",
        F.concat(F.col("customer_name"), F.lit(" <"), F.col("email"), F.lit(">")).alias("label"),
        F.lpad(F.col("customer_id").cast("string"), 8, "0").alias("padded_id"),
        F.repeat(F.lit("*"), 3).alias("stars"),
        F.substring("customer_name", 1, 3).alias("initials"),
    )


FN_STRING_SQL = """
SELECT customer_id, customer_name || ' <' || email || '>' AS label,
       lpad(customer_id::VARCHAR, 8, '0') AS padded_id, repeat('*', 3) AS stars,
       substr(customer_name, 1, 3) AS initials
FROM customers
"""


def fn_date(spark: SparkSession, root: str) -> DataFrame:
    """Month and week starts, the 30-day cutoff test and whole days to the as-of instant."""
    once = orders_once(_orders(spark, root).select("order_id", "order_date"))
    as_of = ts_literal(DEFAULT_AS_OF)
    return once.select(
        "order_id",
        month_start(F.col("order_date")).alias("month"),
        week_start(F.col("order_date")).alias("week"),
        placed_after(F.col("order_date"), DEFAULT_AS_OF, 30).alias("recent"),
        F.floor(F.timestamp_diff("MICROSECOND", F.col("order_date"), as_of) / F.lit(86_400_000_000))
        .cast("bigint")
        .alias("days_before"),
    )


FN_DATE_SQL = _DEDUP_ORDERS + """
SELECT order_id, date_trunc('month', order_date)::TIMESTAMP AS month,
       date_trunc('week', order_date)::TIMESTAMP AS week,
       order_date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY AS recent,
       floor(date_diff('microsecond', order_date, TIMESTAMP '2025-01-01 00:00:00') / 86400000000)::BIGINT AS days_before
FROM o
"""


def fn_whole_years(spark: SparkSession, root: str) -> DataFrame:
    """Completed calendar years between each customer's first and last order."""
    once = orders_once(_orders(spark, root).select("order_id", "customer_id", "order_date"))
    span = once.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")
    )
    return span.withColumn("whole_years", whole_years(F.col("first_order"), F.col("last_order")))


FN_WHOLE_YEARS_SQL = _DEDUP_ORDERS + """
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       date_part('year', age(max(order_date), min(order_date)))::BIGINT AS whole_years
FROM o GROUP BY customer_id
"""


def fn_math(spark: SparkSession, root: str) -> DataFrame:
    """Exact decimal line arithmetic: gross, net after discount and the discount given."""
    items = read_table(spark, root, "order_items")
    gross = gross_value(F.col("quantity"), F.col("unit_price"))
    net = line_value(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    return items.select(
        "order_item_id",
        gross.cast("decimal(20,2)").alias("gross"),
        net.cast("decimal(26,6)").alias("net"),
        (gross - net).cast("decimal(26,6)").alias("discount_given"),
    )


FN_MATH_SQL = """
SELECT order_item_id, (quantity * unit_price)::DECIMAL(20,2) AS gross,
       (quantity * unit_price * (100 - discount) * 0.01)::DECIMAL(26,6) AS net,
       (quantity * unit_price - quantity * unit_price * (100 - discount) * 0.01)::DECIMAL(26,6) AS discount_given
FROM order_items
"""


def fn_cast(spark: SparkSession, root: str) -> DataFrame:
    """Casts: amounts to text and to whole numbers (rounded), ids to text, dates."""
    once = orders_once(_orders(spark, root).select("order_id", "order_date", "total_amount"))
    return once.select(
        "order_id",
        F.col("order_id").cast("string").alias("order_text"),
        F.col("total_amount").cast("string").alias("amount_text"),
        F.round("total_amount", 0).cast("bigint").alias("amount_whole"),
        F.to_date("order_date").alias("order_day"),
    )


FN_CAST_SQL = _DEDUP_ORDERS + """
SELECT order_id, order_id::VARCHAR AS order_text, total_amount::VARCHAR AS amount_text,
       round(total_amount)::BIGINT AS amount_whole, order_date::DATE AS order_day
FROM o
"""


def fn_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Searched CASE bands, COALESCE and GREATEST over order amounts."""
    once = orders_once(_orders(spark, root).select("order_id", "total_amount"))
    amount = F.col("total_amount")
    band = (
        F.when(amount.isNull(), "unknown")
        .when(amount < 100, "small")
        .when(amount < 500, "medium")
        .otherwise("large")
    )
    return once.select(
        "order_id",
        band.alias("size_band"),
        F.coalesce(amount, F.lit(0)).cast("decimal(10,2)").alias("amount_or_zero"),
        F.greatest(F.lit(100), amount).cast("decimal(10,2)").alias("billed_minimum"),
    )


FN_CONDITIONAL_SQL = _DEDUP_ORDERS + """
SELECT order_id,
       CASE WHEN total_amount IS NULL THEN 'unknown' WHEN total_amount < 100 THEN 'small'
            WHEN total_amount < 500 THEN 'medium' ELSE 'large' END AS size_band,
       coalesce(total_amount, 0)::DECIMAL(10,2) AS amount_or_zero,
       greatest(100, total_amount)::DECIMAL(10,2) AS billed_minimum
FROM o
"""


def fn_json(spark: SparkSession, root: str) -> DataFrame:
    """Each order as a JSON object built from its columns, and parsed back."""
    once = orders_once(_orders(spark, root).select("order_id", "status", "total_amount"))
    text = F.to_json(F.struct("order_id", "status", "total_amount"))
    return once.select(
        "order_id",
        text.alias("order_json"),
        F.parse_json(text).alias("order_variant"),
    )


def gen_uniform(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible draw in [0, 1) and a die roll for every order id."""
    once = orders_once(_orders(spark, root).select("order_id"))
    u = unit_draw(42, F.col("order_id"))
    return once.select("order_id", u.alias("u"), generate.uniform_int(u, 1, 6).alias("roll"))


# SQL functions.


def sql_table_function(spark: SparkSession, root: str) -> DataFrame:
    """The customer report called as a SQL table function with its default look-back."""
    register_report_functions(read_table(spark, root, "customers"), read_table(spark, root, "shop_orders"))
    return spark.sql("SELECT * FROM customer_report()")


def sql_scalar_function(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's lifetime value from the SQL scalar function."""
    register_report_functions(read_table(spark, root, "customers"), read_table(spark, root, "shop_orders"))
    return spark.sql(
        "SELECT customer_id, customer_lifetime_value(customer_id) AS lifetime_value "
        "FROM cartwheel_customers"
    )


# Generators, sized from the given tables.


def _count(spark: SparkSession, root: str, name: str, key: str) -> int:
    return read_table(spark, root, name).select(key).distinct().count()


def gen_series(spark: SparkSession, root: str) -> DataFrame:
    """The integers 1 .. number of customers, both ends included."""
    return spark.range(1, _count(spark, root, "customers", "customer_id") + 1)


def gen_weighted_choice(spark: SparkSession, root: str) -> DataFrame:
    """A status drawn with the generator's status weights for every order id."""
    once = orders_once(_orders(spark, root).select("order_id"))
    draw = unit_draw(42, F.lit("status"), F.col("order_id"))
    return once.select("order_id", generate.weighted_choice(draw, generate.STATUS_WEIGHTS).alias("status"))


def _now() -> Column:
    return ts_literal(DEFAULT_AS_OF)


def gen_customers(spark: SparkSession, root: str) -> DataFrame:
    """Generated customers, as many as the given table has."""
    return generate.gen_customers(spark, _count(spark, root, "customers", "customer_id"), 42, _now())


def gen_products(spark: SparkSession, root: str) -> DataFrame:
    """Generated products, as many as the given table has."""
    return generate.gen_products(spark, _count(spark, root, "products", "product_id"), 42, _now())


def gen_orders(spark: SparkSession, root: str) -> DataFrame:
    """Generated orders for the given number of customers, as many as the given orders."""
    customers = _count(spark, root, "customers", "customer_id")
    orders = _count(spark, root, "shop_orders", "order_id")
    return generate.gen_orders(
        spark, orders, customers, 42, _now(), dt.datetime.fromisoformat(DEFAULT_AS_OF)
    )


def gen_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Generated order lines over the given numbers of orders and products."""
    return generate.gen_order_items(
        spark,
        _count(spark, root, "order_items", "order_item_id"),
        _count(spark, root, "shop_orders", "order_id"),
        _count(spark, root, "products", "product_id"),
        42,
    )


def gen_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Generated audit records, as many as the given audit log has."""
    return generate.gen_audit_log(spark, _count(spark, root, "audit_log", "audit_id"), 42, _now())


# Storage.


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The orders extract read under its declared schema, as delivered."""
    return _orders(spark, root)


SCAN_TABLE_SQL = "SELECT * FROM shop_orders"


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the customers as a new table version and read the stored table."""
    location = f"{run_dir(spark, 'replace')}/customers"
    storage.replace_table(read_table(spark, root, "customers"), location)
    return storage.read_current(spark, location)


REPLACE_TABLE_SQL = "SELECT * FROM customers"


def create_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Create the products table in a new folder unless it exists, and read it."""
    location = f"{run_dir(spark, 'create')}/products"
    storage.create_if_absent(read_table(spark, root, "products"), location)
    return storage.read_current(spark, location)


CREATE_IF_ABSENT_SQL = "SELECT * FROM products"
