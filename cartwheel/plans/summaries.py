"""Stored summaries and the SQL surface over the reports.

* The monthly sales summary is stored as a snapshot table that serves the
  same rows until it is explicitly refreshed. A refresh only reads the months
  whose files changed since the last one.
* ``customer_360`` joins lifetime statistics, cadence and lifetime value
  into one wide customer table, computed in one grouped pass over orders.
* ``register_report_views`` exposes reports as named SQL views and the
  customer report and lifetime value as SQL functions, so analysts can use
  them from plain Spark SQL.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import DEFAULT_AS_OF, mean_of, month_start
from cartwheel.operators.relational import count_earlier_by_hour
from cartwheel.plans import reports
from cartwheel.plans.analytics import sales_summary
from cartwheel.plans.reports import lifetime_value_column
from cartwheel.session import stored_once
from cartwheel.sources import storage
from cartwheel.sources.tables import orders_once


def refresh_sales_summary(orders: DataFrame, location: str) -> DataFrame:
    """Recompute the monthly sales summary from ``orders`` and replace the
    snapshot at ``location`` whole; returns the stored snapshot."""
    spark = orders.sparkSession
    tables = {"months": sales_summary(orders), "files": spark.createDataFrame([], _FILES_OF_MONTHS)}
    storage.replace_tables(tables, location)
    return read_sales_summary(spark, location)


def read_sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """The rows of the last refresh, whatever happened to orders since."""
    return storage.read_current_of(spark, location, "months")


#: What tells one state of a file from another, and the months of which it holds orders.
_FILE = ["file_path", "file_modification_time", "file_size"]
_FILES_OF_MONTHS = "month timestamp_ntz, file_path string, file_modification_time timestamp, file_size bigint"


def _of_months(rows: DataFrame, month: Column, months: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of some months, or with ``left_anti`` of all others; null is a month like any other."""
    chosen = F.broadcast(months.select(F.col("month").alias("_month")))
    return rows.join(chosen, month.eqNullSafe(F.col("_month")), how)


def refresh_changed_months(orders: DataFrame, location: str) -> list[str]:
    """Bring the snapshot at ``location`` up to date, reading only months whose files changed.

    ``orders`` must be a whole table as read from parquet files, since its files tell what changed.
    The snapshot remembers which files hold orders of which months. Months of new, replaced and
    removed files are computed anew, from all files that hold them; the others
    keep their rows. The result equals that of :func:`refresh_sales_summary`.
    Returns the files that were summed up, none if nothing changed.
    """
    spark = orders.sparkSession
    month, identity = month_start(F.col("order_date")), [F.col(f"_metadata.{name}").alias(name) for name in _FILE]
    paths = lambda files: sorted(unquote(r[0]) for r in files.select("file_path").distinct().collect())
    read = lambda names: spark.read.schema(orders.schema).parquet(*names)

    present = stored_once(orders.select(*identity).distinct())
    known, kept = spark.createDataFrame([], _FILES_OF_MONTHS), None
    if storage.current_version(spark, location) is not None:
        known, kept = storage.read_current_of(spark, location, "files"), read_sales_summary(spark, location)
    new = paths(present.join(known, _FILE, "left_anti"))
    gone = known.join(present, _FILE, "left_anti").select("month")
    if known.isEmpty():
        kept = None
    elif not new and gone.isEmpty():
        return []
    held = known.join(present, _FILE, "left_semi").select(known.columns)
    if new:
        arrived = stored_once(read(new).select(month.alias("month"), *identity).distinct())
        held, gone = held.unionByName(arrived), gone.unionByName(arrived.select("month"))
    changed = stored_once(gone.distinct())
    summed = paths(_of_months(held, F.col("month"), changed))
    fresh = sales_summary(_of_months(read(summed) if summed else orders.limit(0), month, changed))
    if kept is not None:
        fresh = fresh.unionByName(_of_months(kept, F.col("month"), changed, "left_anti"))
    storage.replace_tables({"months": fresh, "files": held}, location)
    return summed


def customer_360(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One wide row per customer with lifetime statistics and value."""
    once = orders_once(
        orders.select("order_id", "customer_id", "order_date", "status", "total_amount")
    )
    stats = once.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("status") == "completed").alias("completed_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.count("total_amount").alias("amount_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct(month_start(F.col("order_date"))).alias("active_months"),
    )
    stats = lifetime_value_column(stats)
    return customers.select("customer_id", "customer_name", "email").join(
        stats, "customer_id", "left"
    ).select(
        "customer_id",
        "customer_name",
        "email",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        mean_of(F.col("total_spent"), F.col("amount_count")).alias("avg_order_value"),
        "first_order",
        "last_order",
        F.coalesce(F.col("active_months"), F.lit(0)).cast("bigint").alias("active_months"),
        F.coalesce(F.col("lifetime_value"), F.lit(0.0)).alias("lifetime_value"),
    )


CUSTOMER_360_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
s AS (SELECT customer_id, count(*) AS order_count,
             count(*) FILTER (WHERE status = 'completed') AS completed_orders,
             sum(total_amount) AS total_spent, count(total_amount) AS amounts,
             min(order_date) AS first_order, max(order_date) AS last_order,
             count(DISTINCT date_trunc('month', order_date)) AS active_months,
             coalesce(sum(total_amount)::DOUBLE
               + (sum(total_amount)::DOUBLE / nullif(count(total_amount), 0))
                 * (count(*)::DOUBLE / greatest(1, coalesce(date_part('year', age(max(order_date), min(order_date))), 1))::DOUBLE)
                 * 2.0, 0.0) AS lifetime_value
      FROM o GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.email,
       coalesce(s.order_count, 0)::BIGINT AS order_count,
       coalesce(s.completed_orders, 0)::BIGINT AS completed_orders,
       s.total_spent::DECIMAL(20,2) AS total_spent,
       s.total_spent::DOUBLE / nullif(s.amounts, 0) AS avg_order_value,
       s.first_order, s.last_order, coalesce(s.active_months, 0)::BIGINT AS active_months,
       coalesce(s.lifetime_value, 0.0) AS lifetime_value
FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
"""


def store_customer_360(customers: DataFrame, orders: DataFrame, location: str) -> DataFrame:
    """Write the customer 360 table at ``location`` and return it as stored."""
    storage.replace_table(customer_360(customers, orders), location)
    return storage.read_current(customers.sparkSession, location)


#: Names of the views and functions registered by :func:`register_report_views`.
REPORT_VIEWS = ["customer_summary", "order_analysis", "customer_order_patterns"]
REPORT_FUNCTIONS = ["customer_report", "customer_lifetime_value"]

_CUSTOMER_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION customer_report(
    days_back INT DEFAULT 90,
    as_of TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ '{as_of}')
RETURNS TABLE (customer_name STRING, total_orders BIGINT, total_spent DECIMAL(20,2),
               avg_order DOUBLE, last_order TIMESTAMP_NTZ)
RETURN
  SELECT c.customer_name, count(*), CAST(sum(o.total_amount) AS DECIMAL(20,2)),
         CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.total_amount), 0),
         max(o.order_date)
  FROM cartwheel_orders_once o JOIN cartwheel_customers c ON c.customer_id = o.customer_id
  WHERE o.status = 'completed' AND o.order_date > as_of - make_dt_interval(days_back)
  GROUP BY c.customer_name
"""

_LIFETIME_VALUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION customer_lifetime_value(id BIGINT)
RETURNS DOUBLE
RETURN (
  SELECT coalesce(
    CAST(sum(total_amount) AS DOUBLE)
      + (CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0))
        * (CAST(count(*) AS DOUBLE)
           / CAST(greatest(1, timestampdiff(YEAR, min(order_date), max(order_date))) AS DOUBLE))
        * 2.0,
    0.0)
  FROM cartwheel_orders_once WHERE customer_id = id)
"""


_LOOK_BACK_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION slow_customer_report(days_back INT DEFAULT 90)
RETURNS TABLE (customer_name STRING, total_orders BIGINT, total_spent DECIMAL(20,2),
               avg_order DOUBLE, last_order TIMESTAMP_NTZ)
RETURN SELECT * FROM customer_report(days_back, TIMESTAMP_NTZ '{as_of}')
"""


def _register_tables(customers: DataFrame, orders: DataFrame) -> None:
    """The views that the SQL functions read, with only the columns they use."""
    customers.select("customer_id", "customer_name").createOrReplaceTempView("cartwheel_customers")
    used = orders.select("order_id", "customer_id", "order_date", "status", "total_amount")
    orders_once(used).createOrReplaceTempView("cartwheel_orders_once")


def register_report_functions(customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> list[str]:
    """Register the SQL functions ``customer_report(days_back, as_of)``, which returns a table, and
    ``customer_lifetime_value(id)``. Both read de-duplicated orders; registering starts no Spark job."""
    spark = customers.sparkSession
    _register_tables(customers, orders)
    spark.sql(_CUSTOMER_REPORT_FUNCTION.format(as_of=as_of))
    spark.sql(_LIFETIME_VALUE_FUNCTION)
    return REPORT_FUNCTIONS


def customer_report_sql_function(
    customers: DataFrame, orders: DataFrame, days_back: int | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Register the SQL table function ``slow_customer_report(days_back)`` and query it.

    Registering starts no Spark job. ``as_of`` is fixed with the function;
    without ``days_back`` the function's own default of 90 days holds.
    """
    spark = customers.sparkSession
    _register_tables(customers, orders)
    spark.sql(_CUSTOMER_REPORT_FUNCTION.format(as_of=as_of))
    spark.sql(_LOOK_BACK_REPORT_FUNCTION.format(as_of=as_of))
    argument = "" if days_back is None else f"days_back => {int(days_back)}"
    return spark.sql(
        f"SELECT * FROM slow_customer_report({argument}) ORDER BY total_spent DESC NULLS FIRST, customer_name"
    )


def register_report_views(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> list[str]:
    """Register the report views and SQL functions in the session catalog.

    Views: ``customer_summary``, ``order_analysis``,
    ``customer_order_patterns``. Functions: those of
    :func:`register_report_functions`. The bodies depend on the tables alone,
    so registering starts no Spark job, and a query computes only what it
    asks for. Returns the names registered.
    """
    analysis = reports.order_analysis(customers, orders, items, count=count_earlier_by_hour)
    reports.customer_summary(customers, orders).createOrReplaceTempView("customer_summary")
    analysis.createOrReplaceTempView("order_analysis")
    reports.customer_order_patterns(customers, orders).createOrReplaceTempView(
        "customer_order_patterns"
    )
    return REPORT_VIEWS + register_report_functions(customers, orders, as_of)
