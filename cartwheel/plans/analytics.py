"""Sales, customer-behaviour, catalogue and data-quality analyses.

Like the reports, every analysis takes DataFrames and returns one, filters
before de-duplicating orders, and pre-aggregates order lines and orders per
key before joining them to a dimension table. A DuckDB statement of the same
result sits beside each analysis for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import (
    DEFAULT_AS_OF,
    gross_value,
    line_value,
    mean_of,
    month_start,
    placed_after,
    round_money,
    ts_literal,
)
from cartwheel.operators.relational import count_below, join_key_totals, split_into_ranges, spread, top_k_per_group
from cartwheel.session import stored_once
from cartwheel.sources.tables import orders_once

_DEDUP_ORDERS = "WITH o AS (SELECT DISTINCT * FROM shop_orders)\n"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# DuckDB form of a line's exact discounted value.
_SQL_LINE_VALUE = "(i.quantity * i.unit_price * (100 - i.discount) * 0.01)"


def _micros_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end)


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is null or differs from the rounded sum of
    their discounted lines."""
    lines = items.groupBy("order_id").agg(
        F.sum(line_value(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("_raw"),
        F.count(F.lit(1)).alias("line_count"),
    )
    once = orders_once(orders.select("order_id", "total_amount"))
    line_total = round_money(F.coalesce(F.col("_raw"), F.lit(0))).cast("decimal(20,2)")
    return (
        once.join(lines, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            line_total.alias("line_total"),
            F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        )
        .where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("line_total")))
        .withColumn(
            "difference", (F.col("total_amount") - F.col("line_total")).cast("decimal(20,2)")
        )
    )


ORDER_TOTAL_MISMATCHES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
l AS (SELECT i.order_id, sum({_SQL_LINE_VALUE}) AS raw, count(*) AS n
      FROM order_items i GROUP BY i.order_id),
j AS (SELECT o.order_id, o.total_amount, round(coalesce(l.raw, 0), 2)::DECIMAL(20,2) AS line_total,
             coalesce(l.n, 0)::BIGINT AS line_count
      FROM o LEFT JOIN l ON l.order_id = o.order_id)
SELECT order_id, total_amount, line_total, line_count,
       (total_amount - line_total)::DECIMAL(20,2) AS difference
FROM j WHERE total_amount IS NULL OR total_amount <> line_total
"""


def orphan_references(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Rows and distinct keys referring to a missing customer, order or product."""

    def orphans(rows: DataFrame, key: str, parents: DataFrame, parent_key: str, name: str):
        missing = rows.join(
            parents.select(F.col(parent_key).alias(key)), key, "left_anti"
        )
        return missing.agg(
            F.count(F.lit(1)).alias("orphan_rows"),
            F.count_distinct(key).alias("orphan_keys"),
        ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_keys")

    once = orders_once(orders.select("order_id", "customer_id"))
    parts = [
        orphans(once.select("customer_id"), "customer_id", customers, "customer_id",
                "shop_orders.customer_id"),
        orphans(items.select("order_id"), "order_id", orders, "order_id", "order_items.order_id"),
        orphans(items.select("product_id"), "product_id", products, "product_id",
                "order_items.product_id"),
    ]
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return result.select(
        "relation", F.col("orphan_rows").cast("bigint"), F.col("orphan_keys").cast("bigint")
    )


ORPHAN_REFERENCES_SQL = _DEDUP_ORDERS + """
SELECT 'shop_orders.customer_id' AS relation, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT customer_id)::BIGINT AS orphan_keys
FROM o WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'order_items.order_id', count(*)::BIGINT, count(DISTINCT order_id)::BIGINT
FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'order_items.product_id', count(*)::BIGINT, count(DISTINCT product_id)::BIGINT
FROM order_items WHERE product_id NOT IN (SELECT product_id FROM products)
"""


def email_key(email):
    """E-mail address with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Groups of two or more customers whose e-mail keys are equal.

    The ids of a group are part of the result itself, so they are gathered
    per key; all other work is a plain grouped count.
    """
    keyed = customers.where(F.col("email").isNotNull()).select(
        email_key(F.col("email")).alias("email_key"), "customer_id"
    )
    return (
        keyed.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customer_count") >= 2)
    )


DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key,
       count(*)::BIGINT AS customer_count,
       list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def customer_rfm_scores(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary values with 1-5 scores per customer.

    ``score(v) = 1 + floor(5 * customers with a smaller v / customers)``;
    the counts of smaller values come from :func:`count_below`, which needs
    no single-task global sort.
    """
    completed = orders_once(
        orders.where((F.col("status") == "completed") & F.col("order_date").isNotNull()).select(
            "order_id", "customer_id", "order_date", "total_amount"
        )
    )
    per_customer = completed.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
    )
    as_of_ts = ts_literal(as_of)
    values = per_customer.select(
        "customer_id",
        F.floor(_micros_between(F.col("_last"), as_of_ts) / F.lit(_MICROS_PER_DAY))
        .cast("bigint")
        .alias("recency_days"),
        "frequency",
        "monetary",
    )
    # The three metrics in one long table, ranked per metric in one pass;
    # every metric fits decimal(38,2) exactly.
    exact = "decimal(38,2)"
    long = values.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("metric"), (-F.col("recency_days")).cast(exact).alias("value")),
                F.struct(F.lit("f").alias("metric"), F.col("frequency").cast(exact).alias("value")),
                F.struct(F.lit("m").alias("metric"), F.col("monetary").cast(exact).alias("value")),
            )
        ).alias("_m"),
    ).select("customer_id", "_m.metric", "_m.value")
    ranked = count_below(long, "value", "_below", group_cols=["metric"], total_col="_n")
    score = (F.lit(1) + F.floor(F.lit(5) * F.col("_below") / F.col("_n"))).cast("int")
    scores = ranked.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("metric") == m, score)).alias(f"{m}_score") for m in ("r", "f", "m")]
    )
    return values.join(scores, "customer_id").select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


CUSTOMER_RFM_SCORES_SQL = _DEDUP_ORDERS + """,
v AS (
  SELECT customer_id,
         floor(date_diff('microsecond', max(order_date), TIMESTAMP '2025-01-01 00:00:00') / 86400000000)::BIGINT AS recency_days,
         count(*)::BIGINT AS frequency,
         coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS monetary
  FROM o WHERE status = 'completed' AND order_date IS NOT NULL
  GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
  (1 + floor(5 * (SELECT count(*) FROM v v2 WHERE -v2.recency_days < -v.recency_days) / (SELECT count(*) FROM v)))::INTEGER AS r_score,
  (1 + floor(5 * (SELECT count(*) FROM v v2 WHERE v2.frequency < v.frequency) / (SELECT count(*) FROM v)))::INTEGER AS f_score,
  (1 + floor(5 * (SELECT count(*) FROM v v2 WHERE v2.monetary < v.monetary) / (SELECT count(*) FROM v)))::INTEGER AS m_score
FROM v
"""


def _completed_dated(orders: DataFrame, *cols: str) -> DataFrame:
    return orders_once(
        orders.where((F.col("status") == "completed") & F.col("order_date").isNotNull()).select(
            "order_id", *cols
        )
    )


def monthly_category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Monthly units and net revenue of completed orders by product category."""
    completed = _completed_dated(orders, "order_date")
    lines = (
        items.select(
            "order_id",
            "product_id",
            "quantity",
            line_value(F.col("quantity"), F.col("unit_price"), F.col("discount")).alias("_value"),
        )
        .join(completed, "order_id")
        .join(products.select("product_id", "category"), "product_id")
    )
    return lines.groupBy(month_start(F.col("order_date")).alias("month"), "category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        round_money(F.sum("_value")).cast("decimal(38,2)").alias("revenue"),
    )


MONTHLY_CATEGORY_REVENUE_SQL = _DEDUP_ORDERS + f"""
SELECT date_trunc('month', o.order_date)::TIMESTAMP AS month, p.category,
       count(DISTINCT o.order_id)::BIGINT AS orders, sum(i.quantity)::BIGINT AS units,
       round(sum({_SQL_LINE_VALUE}), 2)::DECIMAL(38,2) AS revenue
FROM order_items i JOIN o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
WHERE o.status = 'completed' AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""


def _active_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs of dated orders of any status.

    Distinct orders per customer and month collapse to one row, so dropping
    redelivered copies is implied.
    """
    return (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order monthly cohort ordering again in each later month."""
    active = _active_months(orders).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    offsets = active.withColumn(
        "month_offset", F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::TIMESTAMP AS month
           FROM shop_orders WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       date_diff('month', c.cohort_month, a.month)::INTEGER AS month_offset,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, date_diff('month', c.cohort_month, a.month), s.cohort_size
"""


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Shortest, longest and mean gap in days between a customer's consecutive orders.

    Orders are cut into sorted (customer, date) ranges; gaps are found inside
    each (customer, range) and between the last order of one range and the
    first of the next, so no task holds all orders of one customer, hour or
    instant: the per-customer window sees one row per range.
    """
    dated = split_into_ranges(
        orders_once(
            orders.where(F.col("order_date").isNotNull()).select(
                "order_id", "customer_id", "order_date"
            )
        ),
        ["customer_id"],
        [F.col("order_date"), F.col("order_id")],
    )
    in_range = Window.partitionBy("customer_id", "_part").orderBy("order_date", "order_id")
    inner = dated.withColumn(
        "_gap", _micros_between(F.lag("order_date").over(in_range), F.col("order_date"))
    )
    per_range = inner.groupBy("customer_id", "_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
    )
    across = Window.partitionBy("customer_id").orderBy("_part")
    per_range = per_range.withColumn(
        "_cross_gap", _micros_between(F.lag("_last").over(across), F.col("_first"))
    )
    per_customer = per_range.groupBy("customer_id").agg(
        F.sum("_n").alias("dated_orders"),
        F.least(F.min("_min_gap"), F.min("_cross_gap")).alias("_min"),
        F.greatest(F.max("_max_gap"), F.max("_cross_gap")).alias("_max"),
        _micros_between(F.min("_first"), F.max("_last")).alias("_span"),
    )
    day = F.lit(float(_MICROS_PER_DAY))
    return per_customer.where(F.col("dated_orders") >= 2).select(
        "customer_id",
        F.col("dated_orders").cast("bigint"),
        (F.col("_min") / day).alias("min_gap_days"),
        (F.col("_max") / day).alias("max_gap_days"),
        (F.col("_span") / day / (F.col("dated_orders") - 1)).alias("mean_gap_days"),
    )


REPEAT_PURCHASE_GAPS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             date_diff('microsecond', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM o)
SELECT customer_id, count(*)::BIGINT AS dated_orders,
       min(gap) / 86400000000.0 AS min_gap_days, max(gap) / 86400000000.0 AS max_gap_days,
       date_diff('microsecond', min(order_date), max(order_date)) / 86400000000.0 / (count(*) - 1) AS mean_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


def discount_cost_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Gross line value and the revenue given away as discounts, per category."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("discount").isNull()).alias("_null_lines"),
        F.sum(gross_value(F.col("quantity"), F.col("unit_price"))).alias("_gross"),
        F.sum(
            gross_value(F.col("quantity"), F.col("unit_price"))
            * F.col("discount")
            * F.lit(0.01).cast("decimal(2,2)")
        ).alias("_cost"),
    )
    per_category = per_product.join(products.select("product_id", "category"), "product_id").groupBy(
        "category"
    ).agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_null_lines").cast("bigint").alias("null_discount_lines"),
        F.sum("_gross").cast("decimal(38,2)").alias("gross"),
        round_money(F.sum("_cost")).cast("decimal(38,2)").alias("discount_cost"),
    )
    return per_category.withColumn(
        "discount_share",
        F.when(F.col("gross") != 0, F.col("discount_cost").cast("double") / F.col("gross").cast("double")),
    )


DISCOUNT_COST_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT p.category, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE i.discount IS NULL)::BIGINT AS null_discount_lines,
         sum(i.quantity * i.unit_price)::DECIMAL(38,2) AS gross,
         round(sum(i.quantity * i.unit_price * i.discount * 0.01), 2)::DECIMAL(38,2) AS discount_cost
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  GROUP BY p.category)
SELECT *, CASE WHEN gross <> 0 THEN discount_cost::DOUBLE / gross::DOUBLE END AS discount_share FROM c
"""


def payment_shipping_mix_by_month(orders: DataFrame) -> DataFrame:
    """Monthly share of orders per payment and shipping method combination."""
    dated = orders_once(
        orders.where(F.col("order_date").isNotNull()).select(
            "order_id", "order_date", "payment_method", "shipping_method"
        )
    )
    counts = dated.groupBy(
        month_start(F.col("order_date")).alias("month"), "payment_method", "shipping_method"
    ).agg(F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("orders") / month_total)


PAYMENT_SHIPPING_MIX_BY_MONTH_SQL = _DEDUP_ORDERS + """,
m AS (SELECT date_trunc('month', order_date)::TIMESTAMP AS month, payment_method, shipping_method
      FROM o WHERE order_date IS NOT NULL)
SELECT month, payment_method, shipping_method, count(*)::BIGINT AS orders,
       count(*)::DOUBLE / (SELECT count(*) FROM m m2 WHERE m2.month = m.month) AS share
FROM m GROUP BY month, payment_method, shipping_method
"""


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Monthly order count and amount per recorded status."""
    dated = orders_once(
        orders.where(F.col("order_date").isNotNull()).select(
            "order_id", "order_date", "status", "total_amount"
        )
    )
    return dated.groupBy(month_start(F.col("order_date")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount"),
    )


ORDER_STATUS_BY_MONTH_SQL = _DEDUP_ORDERS + """
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, status, count(*)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(20,2) AS amount
FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def product_stock_cover(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    days: int = 30,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Days of stock left per product at its sales rate since the cutoff."""
    recent = orders.where(placed_after(F.col("order_date"), as_of, days)).select("order_id")
    sold = (
        items.select("order_id", "product_id", "quantity")
        .join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"))
    )
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return (
        products.select("product_id", "stock_quantity")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "stock_quantity",
            units.alias("units_sold"),
            F.when(
                (units > 0) & F.col("stock_quantity").isNotNull(),
                F.col("stock_quantity").cast("double") / (units.cast("double") / F.lit(float(days))),
            ).alias("cover_days"),
        )
    )


PRODUCT_STOCK_COVER_SQL = """
WITH s AS (
  SELECT i.product_id, sum(i.quantity) AS units FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders
                       WHERE order_date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY)
  GROUP BY i.product_id)
SELECT p.product_id, p.stock_quantity, coalesce(s.units, 0)::BIGINT AS units_sold,
       CASE WHEN coalesce(s.units, 0) > 0 AND p.stock_quantity IS NOT NULL
            THEN p.stock_quantity::DOUBLE / (s.units::DOUBLE / 30.0) END AS cover_days
FROM products p LEFT JOIN s ON s.product_id = p.product_id
"""


def product_revenue_classes(
    products: DataFrame, items: DataFrame, orders: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Every product's revenue rank and its class by the share of revenue ranked before it.

    Ranks and running sums are taken inside stored ranges of revenue; the
    totals of earlier ranges, one row per range, are added by a broadcast
    join, so no task sees all products.
    """
    completed = orders.where(F.col("status") == "completed").select("order_id")
    sold = (
        items.join(completed, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(line_value(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("_value"))
    )
    revenue = F.coalesce(round_money(F.col("_value")), F.lit(0)).cast("decimal(38,2)")
    rows = products.select("product_id").join(sold, "product_id", "left").select("product_id", revenue.alias("revenue"))
    ranges = split_into_ranges(rows, [], [F.col("revenue").desc(), F.col("product_id").asc()])
    positive = F.greatest("revenue", F.lit(0)).cast("decimal(27,2)")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranges.groupBy("_part")
        .agg(F.count("*").alias("_n"), F.sum(positive).alias("_sum"))
        .select(
            "_part",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_sum").over(Window.partitionBy()).cast("decimal(27,2)").alias("_all"),
        )
    )
    inside = Window.partitionBy("_part").orderBy(F.col("revenue").desc(), "product_id")
    upto = F.col("_before") + F.sum(positive).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranges.join(F.broadcast(totals), "_part").select(
        "product_id",
        "revenue",
        (F.col("_rank") + F.row_number().over(inside)).alias("revenue_rank"),
        upto.cast("decimal(27,2)").alias("_upto"),
        "_all",
    )
    below = lambda share: F.col("_upto") - F.col("revenue") < F.col("_all") * F.lit(str(share)).cast("decimal(10,8)")
    earns = F.col("revenue") > 0
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        F.when(earns, F.col("_upto").cast("double") / F.col("_all").cast("double")).alias("cumulative_share"),
        F.when(earns & below(a_share), "A").when(earns & below(b_share), "B").otherwise("C").alias("class"),
    )


PRODUCT_REVENUE_CLASSES_SQL = """
WITH r AS (
  SELECT p.product_id, coalesce(round(s.v, 2), 0)::DECIMAL(38,2) AS revenue
  FROM products p LEFT JOIN (
    SELECT i.product_id, sum(i.quantity * i.unit_price * (100 - i.discount) * 0.01) AS v
    FROM order_items i
    WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
    GROUP BY i.product_id) s ON s.product_id = p.product_id),
w AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
         sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS upto,
         sum(greatest(revenue, 0)) OVER () AS total
  FROM r)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN revenue > 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM w
"""


def revenue_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, completed orders and revenue per customer state."""
    completed = orders_once(
        orders.where(F.col("status") == "completed").select("order_id", "customer_id", "total_amount")
    )
    per_customer = completed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    return (
        per_customer.join(customers.select("customer_id", "state"), "customer_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_orders").cast("bigint").alias("orders"),
            F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


REVENUE_BY_STATE_SQL = _DEDUP_ORDERS + """
SELECT c.state, count(DISTINCT o.customer_id)::BIGINT AS customers, count(*)::BIGINT AS orders,
       sum(o.total_amount)::DECIMAL(20,2) AS revenue
FROM o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.status = 'completed'
GROUP BY c.state
"""


#: Product pairs that one task makes and counts.
PAIRS_PER_TASK = 1_000_000


def product_pair_copurchase(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its products appears in
    that many orders, so rarer products are removed before orders are
    paired up (the a-priori rule). The pairing itself is an equi-join on
    ``order_id`` restricted to ``product_a < product_b``, followed by a
    partially aggregated count. The pairs are counted beforehand, so that the
    orders are dealt over enough tasks however many pairs they make.
    """
    baskets = spread(items.select("order_id", "product_id"), "order_id", items.count()).distinct()
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .where(F.col("_orders") >= min_orders)
    )
    kept = stored_once(join_key_totals(baskets, frequent, "product_id", "_orders").select("order_id", "product_id"))
    sizes = kept.groupBy("order_id").count()
    made = sizes.agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    kept = spread(kept, "order_id", made, PAIRS_PER_TASK)
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


PRODUCT_PAIR_COPURCHASE_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT a.product_id AS product_a, c.product_id AS product_b,
       count(DISTINCT a.order_id)::BIGINT AS orders_together
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(DISTINCT a.order_id) >= 2
"""


def late_arriving_orders(orders: DataFrame, lag_hours: float = 24) -> DataFrame:
    """Orders written more than ``lag_hours`` after they were placed."""
    lag = _micros_between(F.col("order_date"), F.col("created_at"))
    late = orders.where(
        F.col("order_date").isNotNull() & (lag > F.lit(int(lag_hours * _MICROS_PER_HOUR)))
    ).select("order_id", "customer_id", "order_date", "created_at")
    return orders_once(late).withColumn(
        "lag_hours_actual",
        _micros_between(F.col("order_date"), F.col("created_at")) / F.lit(float(_MICROS_PER_HOUR)),
    )


LATE_ARRIVING_ORDERS_SQL = _DEDUP_ORDERS + """
SELECT order_id, customer_id, order_date, created_at,
       date_diff('microsecond', order_date, created_at) / 3600000000.0 AS lag_hours_actual
FROM o WHERE order_date IS NOT NULL
  AND date_diff('microsecond', order_date, created_at) > 24 * 3600000000
"""


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Per month, ordering customers split into first-time and returning."""
    active = _active_months(orders).withColumn(
        "_first", F.min("month").over(Window.partitionBy("customer_id"))
    )
    return active.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("_first")).alias("new_customers"),
    ).withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::TIMESTAMP AS month
           FROM shop_orders WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM a GROUP BY customer_id)
SELECT a.month, count(*)::BIGINT AS active_customers,
       count(*) FILTER (WHERE a.month = f.first_month)::BIGINT AS new_customers,
       (count(*) - count(*) FILTER (WHERE a.month = f.first_month))::BIGINT AS returning_customers
FROM a JOIN f USING (customer_id) GROUP BY a.month
"""


def top_customers_per_state(customers: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending customers of each state on completed orders."""
    completed = orders_once(
        orders.where(F.col("status") == "completed").select("order_id", "customer_id", "total_amount")
    )
    spent = (
        completed.groupBy("customer_id")
        .agg(F.sum("total_amount").cast("decimal(20,2)").alias("spent"))
        .where(F.col("spent").isNotNull())
    )
    candidates = spent.join(customers.select("customer_id", "customer_name", "state"), "customer_id")
    ranked = top_k_per_group(
        candidates,
        ["state"],
        [F.desc("spent"), F.asc("customer_id")],
        k,
        salt_col="customer_id",
    )
    return ranked.select(
        "state", F.col("rank").cast("int"), "customer_id", "customer_name", "spent"
    )


TOP_CUSTOMERS_PER_STATE_SQL = _DEDUP_ORDERS + """,
s AS (SELECT customer_id, sum(total_amount)::DECIMAL(20,2) AS spent FROM o
      WHERE status = 'completed' GROUP BY customer_id HAVING sum(total_amount) IS NOT NULL),
r AS (SELECT c.state, row_number() OVER (PARTITION BY c.state ORDER BY s.spent DESC, c.customer_id) AS rank,
             c.customer_id, c.customer_name, s.spent
      FROM s JOIN customers c ON c.customer_id = s.customer_id)
SELECT state, rank::INTEGER AS rank, customer_id, customer_name, spent FROM r WHERE rank <= 3
"""


def line_price_deviation(items: DataFrame, products: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Order lines charged more than ``threshold`` (relative) away from list price."""
    deviation = F.when(
        F.col("list_price") != 0,
        (F.col("unit_price") - F.col("list_price")).cast("double") / F.col("list_price").cast("double"),
    )
    return (
        items.select("order_item_id", "product_id", "unit_price")
        .join(products.select("product_id", F.col("price").alias("list_price")), "product_id")
        .withColumn("deviation", deviation)
        .where(F.abs(F.col("deviation")) > F.lit(threshold))
        .select("order_item_id", "product_id", "unit_price", "list_price", "deviation")
    )


LINE_PRICE_DEVIATION_SQL = """
SELECT i.order_item_id, i.product_id, i.unit_price, p.price AS list_price,
       (i.unit_price - p.price)::DOUBLE / nullif(p.price, 0)::DOUBLE AS deviation
FROM order_items i JOIN products p ON p.product_id = i.product_id
WHERE abs((i.unit_price - p.price)::DOUBLE / nullif(p.price, 0)::DOUBLE) > 0.2
"""


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Number of orders per line count, orders without lines included."""
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    once = orders_once(orders.select("order_id"))
    return (
        once.join(lines, "order_id", "left")
        .select(F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("line_count"))
        .groupBy("line_count")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


ORDER_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
l AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id)
SELECT coalesce(l.n, 0)::BIGINT AS line_count, count(*)::BIGINT AS orders
FROM o LEFT JOIN l USING (order_id) GROUP BY 1
"""


def products_without_recent_sales(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    days: int = 90,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Catalogue products with no sale after the cutoff, with their last sale.

    A product sold recently exactly when its latest sale is after the cutoff,
    so one maximum per product answers both questions. Redelivered orders
    cannot change a maximum, so orders are not de-duplicated here.
    """
    last_sold = (
        items.select("order_id", "product_id")
        .join(orders.select("order_id", "order_date"), "order_id")
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sold_at"))
    )
    return (
        products.select("product_id", "product_name", "category", "stock_quantity")
        .join(last_sold, "product_id", "left")
        .where(~F.coalesce(placed_after(F.col("last_sold_at"), as_of, days), F.lit(False)))
    )


PRODUCTS_WITHOUT_RECENT_SALES_SQL = """
SELECT p.product_id, p.product_name, p.category, p.stock_quantity,
       (SELECT max(o.order_date) FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
        WHERE i.product_id = p.product_id) AS last_sold_at
FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE i.product_id = p.product_id
    AND o.order_date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY)
"""


def sales_summary(orders: DataFrame) -> DataFrame:
    """Monthly statistics of completed orders; null dates form a null month."""
    completed = orders_once(
        orders.where(F.col("status") == "completed").select("order_id", "order_date", "total_amount")
    )
    return completed.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_sales"),
        F.count("total_amount").alias("_amounts"),
        F.min("total_amount").alias("min_order"),
        F.max("total_amount").alias("max_order"),
    ).select(
        "month",
        "order_count",
        "total_sales",
        mean_of(F.col("total_sales"), F.col("_amounts")).alias("avg_order_value"),
        "min_order",
        "max_order",
    )


SALES_SUMMARY_SQL = _DEDUP_ORDERS + """
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count(*)::BIGINT AS order_count,
       sum(total_amount)::DECIMAL(20,2) AS total_sales,
       sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
       min(total_amount) AS min_order, max(total_amount) AS max_order
FROM o WHERE status = 'completed' GROUP BY 1
"""


def overdue_customers(
    orders: DataFrame, factor: float = 2.0, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Repeat buyers whose time since their last order exceeds ``factor``
    times their mean gap between orders.

    Uses dated orders of any status. The mean gap is (latest - earliest) /
    (orders - 1) in days, so it comes from one grouped pass; customers whose
    orders all share one instant (mean gap 0) are left out.
    """
    dated = orders_once(
        orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    )
    per_customer = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("dated_orders"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order"),
    )
    day = F.lit(float(_MICROS_PER_DAY))
    mean_gap = _micros_between(F.col("_first"), F.col("last_order")) / day / (
        F.col("dated_orders") - 1
    )
    since = _micros_between(F.col("last_order"), ts_literal(as_of)) / day
    return (
        per_customer.where(F.col("dated_orders") >= 2)
        .select(
            "customer_id",
            F.col("dated_orders").cast("bigint"),
            "last_order",
            mean_gap.alias("mean_gap_days"),
            since.alias("days_since_last"),
        )
        .where((F.col("mean_gap_days") > 0) & (F.col("days_since_last") > F.lit(factor) * F.col("mean_gap_days")))
        .withColumn("overdue_ratio", F.col("days_since_last") / F.col("mean_gap_days"))
    )


OVERDUE_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, count(*) AS n, min(order_date) AS first_order, max(order_date) AS last_order
      FROM o GROUP BY customer_id HAVING count(*) >= 2),
g AS (SELECT customer_id, n::BIGINT AS dated_orders, last_order,
             date_diff('microsecond', first_order, last_order) / 86400000000.0 / (n - 1) AS mean_gap_days,
             date_diff('microsecond', last_order, TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0 AS days_since_last
      FROM c)
SELECT *, days_since_last / mean_gap_days AS overdue_ratio FROM g
WHERE mean_gap_days > 0 AND days_since_last > 2.0 * mean_gap_days
"""
