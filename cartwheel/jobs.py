"""Runnable jobs: each reads the shop's tables from a folder and runs one plan.

Every job takes ``(spark, root)``, where ``root`` is the folder holding one
parquet file per table (``customers.parquet``, ``shop_orders.parquet``, ...),
and returns a DataFrame. Keyword arguments are the parameters of the plan that
the job runs, such as ``days_back`` and ``as_of`` of a report. Jobs that store
tables write to the ``location`` they are given, or else to a new folder below
the session's checkpoint folder (see :mod:`cartwheel.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import (
    analytics,
    generate,
    approximate,
    audit,
    commits,
    maintenance,
    models,
    operations,
    reports,
    summaries,
)
from cartwheel.session import run_dir
from cartwheel.streaming import jobs as streams
from cartwheel.streaming import replay
from cartwheel.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


# Customer, order and product reports.


def customer_report(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Completed orders after the look-back cutoff, per customer name."""
    return reports.customer_report(*_t(spark, root, "customers", "shop_orders"), **parameters)


def active_repeat_customers(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Names of customers with an order after the cutoff and more than ``min_orders`` orders
    in all, with all-time order count and spend."""
    return reports.active_repeat_customers(*_t(spark, root, "customers", "shop_orders"), **parameters)


def order_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Each completed order with its line count, units, customer name and the number of the
    customer's strictly earlier orders of any status."""
    return reports.order_analysis(*_t(spark, root, "customers", "shop_orders", "order_items"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every customer, all its columns, with lifetime order statistics."""
    return reports.customer_summary(*_t(spark, root, "customers", "shop_orders"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value of every customer, computed in one grouped pass."""
    return reports.customer_lifetime_value(*_t(spark, root, "customers", "shop_orders"))


#: Customer id looked up by :func:`lifetime_value_of_customer`: the shared
#: guest-checkout account, which holds the most orders.
GUEST_CUSTOMER_ID = 1


def lifetime_value_of_customer(spark: SparkSession, root: str, customer_id: int = GUEST_CUSTOMER_ID) -> DataFrame:
    """Lifetime value of one customer id: exactly one row, 0 when unknown."""
    return reports.lifetime_value_of_customer(*_t(spark, root, "shop_orders"), customer_id)


def customer_order_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Ordering cadence and spread of order values for every customer."""
    return reports.customer_order_patterns(*_t(spark, root, "customers", "shop_orders"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of customers, shop_orders (distinct order ids) and products."""
    return reports.table_counts(*_t(spark, root, "customers", "shop_orders", "products"))


def orders_per_customer(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Orders per customer name, zero included, for the first ``limit`` names."""
    return reports.orders_per_customer(*_t(spark, root, "customers", "shop_orders"), **parameters)


def recent_monthly_revenue(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Monthly count and revenue of all orders after the cutoff, any status."""
    return reports.recent_monthly_revenue(*_t(spark, root, "shop_orders"), **parameters)


def high_value_customers(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Names of customers with more than ``min_orders`` orders above ``min_amount``."""
    return reports.high_value_customers(*_t(spark, root, "customers", "shop_orders"), **parameters)


def top_products(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """The ``k`` best sellers by units over lines of orders after the cutoff."""
    return reports.top_products(*_t(spark, root, "products", "order_items", "shop_orders"), **parameters)


def above_average_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose amount is strictly above their own customer's mean amount."""
    return reports.above_average_orders(*_t(spark, root, "shop_orders"))


# Sales, behaviour, catalogue and data-quality analyses.


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total is null or differs from the rounded sum of their discounted
    lines."""
    return analytics.order_total_mismatches(*_t(spark, root, "shop_orders", "order_items"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys referring to a missing customer, order or product."""
    return analytics.orphan_references(
        *_t(spark, root, "customers", "products", "shop_orders", "order_items")
    )


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more customers whose e-mail keys are equal."""
    return analytics.duplicate_customer_emails(*_t(spark, root, "customers"))


def customer_rfm_scores(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Recency, frequency and monetary values with 1-5 scores per customer."""
    return analytics.customer_rfm_scores(*_t(spark, root, "shop_orders"), **parameters)


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units and net revenue of completed orders by product category."""
    return analytics.monthly_category_revenue(
        *_t(spark, root, "shop_orders", "order_items", "products")
    )


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-order monthly cohort ordering again in each later month."""
    return analytics.customer_cohort_retention(*_t(spark, root, "shop_orders"))


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Shortest, longest and mean gap in days between a customer's consecutive orders."""
    return analytics.repeat_purchase_gaps(*_t(spark, root, "shop_orders"))


def discount_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Gross line value and the revenue given away as discounts, per category."""
    return analytics.discount_cost_by_category(*_t(spark, root, "order_items", "products"))


def payment_shipping_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of orders per payment and shipping method combination."""
    return analytics.payment_shipping_mix_by_month(*_t(spark, root, "shop_orders"))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order count and amount per recorded status."""
    return analytics.order_status_by_month(*_t(spark, root, "shop_orders"))


def product_stock_cover(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Days of stock left per product at its sales rate since the cutoff."""
    return analytics.product_stock_cover(*_t(spark, root, "products", "order_items", "shop_orders"), **parameters)


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Customers, completed orders and revenue per customer state."""
    return analytics.revenue_by_state(*_t(spark, root, "customers", "shop_orders"))


def product_pair_copurchase(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders."""
    return analytics.product_pair_copurchase(*_t(spark, root, "order_items"), **parameters)


def late_arriving_orders(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Orders written more than ``lag_hours`` after they were placed."""
    return analytics.late_arriving_orders(*_t(spark, root, "shop_orders"), **parameters)


def new_vs_returning_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, ordering customers split into first-time and returning."""
    return analytics.new_vs_returning_monthly(*_t(spark, root, "shop_orders"))


def top_customers_per_state(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """The ``k`` highest-spending customers of each state on completed orders."""
    return analytics.top_customers_per_state(*_t(spark, root, "customers", "shop_orders"), **parameters)


def line_price_deviation(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Order lines charged more than ``threshold`` (relative) away from list price."""
    return analytics.line_price_deviation(*_t(spark, root, "order_items", "products"), **parameters)


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders per line count, orders without lines included."""
    return analytics.order_size_distribution(*_t(spark, root, "shop_orders", "order_items"))


def products_without_recent_sales(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Catalogue products with no sale after the cutoff, with their last sale."""
    return analytics.products_without_recent_sales(
        *_t(spark, root, "products", "order_items", "shop_orders"), **parameters
    )


# Operational reports.


def dataset_size(spark: SparkSession, root: str) -> DataFrame:
    """Total stored bytes of all files, with a readable label."""
    return operations.dataset_size(*_t(spark, root, "file_manifest"))


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes per table over all its objects, largest first."""
    return operations.table_sizes(*_t(spark, root, "file_manifest"))


def dead_row_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per table, live keys, superseded versions and their share of live rows."""
    return operations.dead_row_ratio(*_t(spark, root, "change_log"))


def latest_row_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every changed row key: the change with the highest seq."""
    return operations.latest_row_versions(*_t(spark, root, "change_log"))


def storage_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table, stored size with live and dead row versions, largest first."""
    return operations.storage_health_report(*_t(spark, root, "file_manifest", "change_log"))


def slowest_queries(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """The ``k`` statements with the highest mean time, skipping ``exclude``."""
    return operations.slowest_queries(*_t(spark, root, "query_log"), **parameters)


def least_used_objects(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """The ``k`` least-read indexes, never-read ones included."""
    return operations.least_used_objects(*_t(spark, root, "file_manifest", "object_reads"), **parameters)


def statement_daily_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per day and statement: calls, failures and execution time statistics."""
    return operations.statement_daily_latency(*_t(spark, root, "query_log"))


def user_query_sessions(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Sessions of calls per user; a call more than ``gap_minutes`` after the user's
    previous call starts a new session."""
    return operations.user_query_sessions(*_t(spark, root, "query_log"), **parameters)


# Audit log.


def audit_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Record counts and time range per table, operation and user."""
    return audit.audit_activity_summary(*_t(spark, root, "audit_log"))


def audit_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Each audit record with the audited row's id and its version number."""
    return audit.audit_row_history(*_t(spark, root, "audit_log"))


def audit_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields whose values differ between the images of an update."""
    return audit.audit_field_changes(*_t(spark, root, "audit_log"))


def load_audit_log(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the audit extract into the audit table at ``location`` or in a new folder."""
    target = location or run_dir(spark, "audit")
    return audit.load_audit_log(
        spark, read_table(spark, root, "audit_log"), f"{target}/audit_log", f"{target}/quarantine"
    )


def order_status_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the periods in which each order had each status at ``location`` or in a new folder."""
    return audit.store_order_status_history(*_t(spark, root, "audit_log"), location or run_dir(spark, "history"))


# Approximate aggregates and sampling.


def approx_unique_buyers_per_product(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Estimated distinct buyers per product over lines of existing orders."""
    return approximate.approx_unique_buyers_per_product(*_t(spark, root, "order_items", "shop_orders"), **parameters)


def approx_order_value_quantiles(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Per month, order count and approximate 50th, 90th and 99th percentile of completed
    order amounts; each value is an actual amount whose rank is within ``1 / accuracy`` of
    the exact rank."""
    return approximate.approx_order_value_quantiles(*_t(spark, root, "shop_orders"), **parameters)


def approx_active_customers_by_month(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Per month, exact order count and estimated distinct ordering customers."""
    return approximate.approx_active_customers_by_month(*_t(spark, root, "shop_orders"), **parameters)


def sample_orders_by_status(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Keep each distinct order with probability ``fraction``, in every status."""
    return approximate.sample_orders_by_status(*_t(spark, root, "shop_orders"), **parameters)


# Table maintenance.


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared orders constraints, rule by rule."""
    return maintenance.check_constraints(*_t(spark, root, "shop_orders"))


def assign_ids(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """New consecutive keys ``start + 1 ..`` in (order_id, order_item_id) order."""
    return maintenance.assign_ids(*_t(spark, root, "order_items"), **parameters)


def insert_with_defaults(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """A defaulted placeholder order for every customer without orders."""
    return maintenance.placeholder_orders(*_t(spark, root, "customers", "shop_orders"), **parameters)


def clone_rows(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Edited copies of customers with ``customer_id <= max_id``, to append."""
    return maintenance.clone_rows(*_t(spark, root, "customers"), **parameters)


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Customers except those whose name matches :data:`DUPLICATE_MARKER`."""
    return maintenance.delete_duplicate_markers(*_t(spark, root, "customers"))


def update_where(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Customers with ``customer_id <= max_id`` get a padded address."""
    return maintenance.lengthen_addresses(*_t(spark, root, "customers"), **parameters)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every column."""
    return maintenance.column_profile(*_t(spark, root, "shop_orders"))


def _extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in maintenance.RETAIL_TABLES}


def load_retail_tables(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Check the four retail extracts and store those that pass at ``location`` or in a new folder."""
    return maintenance.load_retail_tables(spark, _extracts(spark, root), location or run_dir(spark, "retail"))


def load_valid_rows(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the valid rows of the four retail extracts at ``location`` or in a new folder, and set
    the others aside with the rules that they break."""
    return maintenance.load_valid_rows(_extracts(spark, root), location or run_dir(spark, "valid"))


def reconcile_order_totals(
    spark: SparkSession, root: str, location: str | None = None, max_order_id: int = 10000
) -> DataFrame:
    """Reconcile the order totals of the orders table at ``location``, loading it first if there is none."""
    orders, items = _t(spark, root, "shop_orders", "order_items")
    return maintenance.store_reconciled_orders(orders, items, location or run_dir(spark, "reconcile"), max_order_id)


# Stored summaries and the SQL surface.


def refresh_sales_summary(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Refresh the monthly sales snapshot at ``location`` or in a new folder, and read it back."""
    location = location or run_dir(spark, "sales")
    summaries.refresh_changed_months(read_table(spark, root, "shop_orders"), location)
    return summaries.read_sales_summary(spark, location)


def customer_360(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the customer 360 table at ``location`` or in a new folder, and read it back."""
    customers, orders = _t(spark, root, "customers", "shop_orders")
    return summaries.store_customer_360(customers, orders, location or run_dir(spark, "c360"))


def register_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the report views and SQL functions, then query through them:
    each customer's summary with its lifetime value from the SQL function."""
    summaries.register_report_views(spark, *_t(spark, root, "customers", "shop_orders", "order_items"))
    return spark.sql(
        "SELECT s.customer_id, s.order_count, s.total_spent, "
        "customer_lifetime_value(s.customer_id) AS lifetime_value FROM customer_summary s"
    )


def customer_report_sql_function(spark: SparkSession, root: str) -> DataFrame:
    """The customer report called from SQL through its table function."""
    return summaries.customer_report_sql_function(*_t(spark, root, "customers", "shop_orders"))


def product_revenue_classes(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Products in classes A, B and C by their share of revenue, for stock control."""
    return analytics.product_revenue_classes(*_t(spark, root, "products", "order_items", "shop_orders"), **parameters)


def monthly_revenue_forecast_accuracy(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Error of the revenue forecast on held-out months."""
    return models.monthly_revenue_forecast_accuracy(*_t(spark, root, "shop_orders"), **parameters)


def order_line_facts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write one wide row per order line, by month, at ``location`` or in a new folder."""
    facts = commits.order_line_facts(*_t(spark, root, "order_items", "shop_orders", "customers", "products"))
    return commits.store_order_line_facts(facts, location or run_dir(spark, "facts"))


def merge_duplicate_customers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Merge customers with one e-mail address, committing both tables at ``location`` or in a new folder."""
    customers, orders = _t(spark, root, "customers", "shop_orders")
    return commits.merge_duplicate_customers(customers, orders, location or run_dir(spark, "merge"))


def order_lines_after_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the order lines and append newly arrived ones at ``location`` or in a new folder."""
    items, arrived = _t(spark, root, "order_items", "new_order_items")
    return commits.append_order_lines(items, arrived, location or run_dir(spark, "lines"))


def archive_old_orders(spark: SparkSession, root: str, location: str | None = None, **parameters) -> DataFrame:
    """Move old orders with their lines into the archive at ``location`` or in a new folder."""
    orders, items = _t(spark, root, "shop_orders", "order_items")
    return commits.archive_old_orders(orders, items, location or run_dir(spark, "archive"), **parameters)


def update_product_sales(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Add newly arrived order lines to the monthly product sales at ``location`` or in a new folder."""
    tables = _t(spark, root, "order_items", "shop_orders", "new_order_items")
    return commits.update_product_sales(*tables, location or run_dir(spark, "product-sales"))


def replay_audited_order_changes(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Apply the audited changes to the orders and commit them at ``location`` or in a new folder."""
    orders, audit_log = _t(spark, root, "shop_orders", "audit_log")
    return commits.replay_order_changes(orders, audit_log, location or run_dir(spark, "replayed"))


# Streaming jobs, replayed from the stored tables in arrival order.


def _replay(spark, root, table_name, arrival, start, read):
    base = run_dir(spark, f"stream-{table_name}")
    result, checkpoint = f"{base}/result", f"{base}/checkpoint"
    table = read_table(spark, root, table_name)
    replay.replay(
        spark, table, table_name, arrival, f"{base}/landing",
        lambda stream: start(stream, result, checkpoint),
    )
    return read(spark, result)


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order count and revenue kept current from the orders stream, replayed in
    created_at order."""
    return _replay(spark, root, "shop_orders", "created_at",
                   streams.monthly_revenue_stream, streams.read_monthly_revenue)


def stream_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audit record counts and latest timestamp per table and operation, kept current
    from the audit stream."""
    return _replay(spark, root, "audit_log", "audit_id",
                   streams.audit_counts_stream, streams.read_audit_counts)


def stream_statement_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per-statement call counts and execution times of successful calls, kept current
    from the query log stream."""
    return _replay(spark, root, "query_log", "started_at",
                   streams.statement_latency_stream, streams.read_statement_latency)


def stream_dead_row_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Live and dead row versions per table, kept current from the change-log stream
    arriving out of seq order."""
    return _replay(spark, root, "change_log", "changed_at",
                   streams.dead_row_ratio_stream, streams.read_dead_row_ratio)


def stream_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-order line counts and totals, upserted as order lines arrive in line id
    order."""
    return _replay(spark, root, "order_items", "order_item_id",
                   streams.order_totals_stream, streams.read_order_totals)


def stream_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stock left per product, kept current while new order lines arrive."""
    (products,) = _t(spark, root, "products")
    return _replay(spark, root, "new_order_items", "import_id", streams.units_taken_stream,
                   lambda spark, result: streams.read_stock_levels(spark, result, products))


# Generation.


def seed_retail_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generate a dataset as large as the given tables and write it to a new folder."""
    customers, products, orders, items, audits = _t(
        spark, root, "customers", "products", "shop_orders", "order_items", "audit_log"
    )
    sizes = generate.Sizes(
        customers=customers.count(),
        products=products.count(),
        orders=orders.select("order_id").distinct().count(),
        items=items.count(),
        audits=audits.select("audit_id").distinct().count(),
    )
    return generate.seed_retail_dataset(spark, run_dir(spark, "seed"), sizes)


# Models.


def customer_segments(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Cluster customers into ``k`` segments on scaled recency, log order count and log
    spend with k-means."""
    return models.customer_segments(*_t(spark, root, "shop_orders"), **parameters)


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out orders with their cancellation label and predicted probability."""
    _, scored = models.cancellation_risk_model(*_t(spark, root, "shop_orders", "order_items", "customers"))
    return scored


def monthly_revenue_forecast(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Completed-order revenue per month with a linear-trend forecast."""
    return models.monthly_revenue_forecast(*_t(spark, root, "shop_orders"), **parameters)


def product_recommendations(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS on units bought."""
    return models.product_recommendations(*_t(spark, root, "shop_orders", "order_items", "products"), **parameters)


# Further analyses.


def overdue_customers(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Repeat buyers overdue for their next order: time since their last order is more
    than twice their mean gap between orders."""
    return analytics.overdue_customers(*_t(spark, root, "shop_orders"), **parameters)


def statement_latency_regressions(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Statements whose weekly mean execution time jumped above 1.5 times their
    previous active week's mean."""
    return operations.statement_latency_regressions(*_t(spark, root, "query_log"), **parameters)
