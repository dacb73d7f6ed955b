"""Table maintenance: constraint checks, key assignment and bulk edits.

Parquet tables enforce no keys, defaults or lengths, so these jobs do it:
a write is accepted only after its constraint counts are all zero, new keys
continue above the table's high-water mark, and inserts fill omitted columns
with the declared defaults. Edits produce new DataFrames, or change a stored
table by rewriting only the files that hold affected rows. Storing goes through
:mod:`cartwheel.sources.storage`, which makes a new version current only after
it is complete.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import DEFAULT_AS_OF, line_value, round_money, ts_literal
from cartwheel.operators.relational import consecutive_ids
from cartwheel.schema import DEFAULTS, MAX_LENGTH, NOT_NULL, SHOP_ORDERS, TABLES, UNIQUE
from cartwheel.session import stored_once
from cartwheel.sources import storage
from cartwheel.sources.tables import orders_once

_DEDUP_ORDERS = "WITH o AS (SELECT DISTINCT * FROM shop_orders)\n"

#: Constraint rules checked on a raw orders extract, in report order.
ORDER_RULES = [
    ("not_null", "order_id"),
    ("not_null", "customer_id"),
    ("unique", "order_id"),
    ("max_length", "status"),
    ("max_length", "payment_method"),
    ("max_length", "shipping_method"),
    ("precision", "total_amount"),
]

_PRECISION = {"total_amount": (10, 2)}


def _row_rule(rule: str, column: str, table: str) -> Column:
    col = F.col(column)
    if rule == "not_null":
        return F.count_if(col.isNull())
    if rule == "max_length":
        return F.count_if(F.length(col) > F.lit(MAX_LENGTH[table][column]))
    if rule == "precision":
        precision, scale = _PRECISION[column]
        fitted = col.try_cast(f"decimal({precision},{scale})")
        return F.count_if(col.isNotNull() & (fitted.isNull() | (fitted != col)))
    raise ValueError(rule)


def rule_violations(df: DataFrame, table: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Count offending rows per (rule, column) for ``df``.

    Row rules share one aggregation pass; each uniqueness rule is one grouped
    count (nulls never clash) whose map-side partial counts keep hot values
    cheap. Rows come back in ``rules`` order.
    """
    row_rules = [(i, r, c) for i, (r, c) in enumerate(rules) if r != "unique"]
    parts = []
    if row_rules:
        counts = df.agg(*[_row_rule(r, c, table).alias(f"_v{i}") for i, r, c in row_rules])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(i).alias("_order"),
                                F.lit(r).alias("rule"),
                                F.lit(c).alias("column_name"),
                                F.col(f"_v{i}").cast("bigint").alias("violations"),
                            )
                            for i, r, c in row_rules
                        ]
                    )
                ).alias("_r")
            ).select("_r.*")
        )
    for i, (rule, column) in enumerate(rules):
        if rule != "unique":
            continue
        clashes = (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
        )
        parts.append(
            clashes.select(
                F.lit(i).alias("_order"),
                F.lit(rule).alias("rule"),
                F.lit(column).alias("column_name"),
                "violations",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def check_constraints(orders: DataFrame) -> DataFrame:
    """Violations of the declared orders constraints, rule by rule.

    ``passed`` is true on every row when the extract has no violation at all,
    the condition for accepting it as the orders table.
    """
    counts = rule_violations(orders, "shop_orders", ORDER_RULES)
    everything = Window.partitionBy(F.lit(0))
    return (
        counts.withColumn("passed", F.sum("violations").over(everything) == 0)
        .orderBy("_order")
        .select("rule", "column_name", "violations", "passed")
    )


CHECK_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'not_null' AS rule, 'order_id' AS column_name,
         count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS violations FROM shop_orders
  UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'unique', 'order_id', coalesce(sum(n), 0) FROM (
      SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL
      GROUP BY order_id HAVING count(*) > 1)
  UNION ALL SELECT 'max_length', 'status', count(*) FILTER (WHERE length(status) > 50) FROM shop_orders
  UNION ALL SELECT 'max_length', 'payment_method',
         count(*) FILTER (WHERE length(payment_method) > 50) FROM shop_orders
  UNION ALL SELECT 'max_length', 'shipping_method',
         count(*) FILTER (WHERE length(shipping_method) > 50) FROM shop_orders
  UNION ALL SELECT 'precision', 'total_amount',
         count(*) FILTER (WHERE total_amount IS NOT NULL
                            AND (abs(total_amount) >= 100000000 OR total_amount <> round(total_amount, 2)))
         FROM shop_orders)
SELECT rule, column_name, violations::BIGINT AS violations,
       sum(violations) OVER () = 0 AS passed
FROM v
"""


def load_rules(table: str) -> list[tuple[str, str]]:
    """Declared rules of a table: not-null, unique, then maximum length."""
    rules = [("not_null", c) for c in NOT_NULL.get(table, [])]
    rules += [("unique", c) for c in UNIQUE.get(table, [])]
    rules += [("max_length", c) for c in MAX_LENGTH.get(table, {})]
    return rules


#: Tables handled by :func:`load_retail_tables`.
RETAIL_TABLES = ["customers", "products", "shop_orders", "order_items"]


def _repeated_values(rows: DataFrame, column: str) -> int:
    """Rows whose value in ``column`` occurs in more than one row; nulls never clash."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    return counts.where("_n > 1").agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


def load_retail_tables(
    spark: SparkSession, extracts: dict[str, DataFrame], target: str
) -> DataFrame:
    """Check each extract and replace its table below ``target`` if it passes.

    Exact repeated rows are collapsed first. The report lists every rule of
    every table, and ``written`` tells whether the table was replaced; a
    table that fails keeps its previous contents.

    Each extract is read once. Rules on single rows are counted while the new
    version is written, and uniqueness is then checked on the written columns
    alone. A version that fails is never made current; its files stay where
    they are for inspection.
    """
    report = []
    for table in RETAIL_TABLES:
        rules, counted = load_rules(table), Observation()
        counts = [_row_rule(r, c, table).alias(f"{r} {c}") for r, c in rules if r != "unique"]
        found: dict[tuple[str, str], int] = {}

        def passes(written: DataFrame, rules=rules, counted=counted, found=found) -> bool:
            for rule, column in rules:
                unique = rule == "unique"
                found[rule, column] = _repeated_values(written, column) if unique else counted.get[f"{rule} {column}"]
            return not any(found.values())

        rows = extracts[table].distinct().observe(counted, *counts)
        version = storage.replace_table(rows, f"{target}/{table}", check=passes)
        report += [(table, rule, column, n, version is not None) for (rule, column), n in found.items()]
    return spark.createDataFrame(
        report,
        "table_name string, rule string, column_name string, violations bigint, written boolean",
    )


def load_retail_tables_sql() -> str:
    """DuckDB statement of the report of :func:`load_retail_tables`."""
    parts = []
    for table in RETAIL_TABLES:
        src = f"(SELECT DISTINCT * FROM {table})"
        for rule, column in load_rules(table):
            if rule == "not_null":
                cond = f"count(*) FILTER (WHERE {column} IS NULL)"
                parts.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, {cond}::BIGINT AS violations FROM {src}")
            elif rule == "max_length":
                cond = f"count(*) FILTER (WHERE length({column}) > {MAX_LENGTH[table][column]})"
                parts.append(f"SELECT '{table}', '{rule}', '{column}', {cond}::BIGINT FROM {src}")
            else:
                parts.append(
                    f"SELECT '{table}', '{rule}', '{column}', coalesce(sum(n), 0)::BIGINT FROM "
                    f"(SELECT count(*) AS n FROM {src} WHERE {column} IS NOT NULL "
                    f"GROUP BY {column} HAVING count(*) > 1)"
                )
    union = "\nUNION ALL ".join(parts)
    return (
        f"WITH v AS ({union})\n"
        "SELECT table_name, rule, column_name, violations,\n"
        "       sum(violations) OVER (PARTITION BY table_name) = 0 AS written FROM v"
    )


def assign_ids(items: DataFrame, start: int = 0) -> DataFrame:
    """New consecutive keys ``start + 1 ..`` in (order_id, order_item_id) order."""
    return consecutive_ids(
        items.select("order_item_id", "order_id"), ["order_id", "order_item_id"], start
    ).select("order_item_id", "order_id", "new_id")


ASSIGN_IDS_SQL = """
SELECT order_item_id, order_id, row_number() OVER (ORDER BY order_id, order_item_id)::BIGINT AS new_id
FROM order_items
"""


def _default(table: str, column: str, now: Column) -> Column:
    value = DEFAULTS.get(table, {}).get(column)
    dtype = TABLES[table][column].dataType
    if value == "now":
        return now.cast(dtype)
    return F.lit(value).cast(dtype)


def insert_with_defaults(table: str, rows: DataFrame, now: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows shaped as ``table``: supplied columns as given (explicit nulls
    stay null), omitted ones at their declared default, or null."""
    now_col = ts_literal(now)
    schema = TABLES[table]
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else _default(table, f.name, now_col))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def _high_water_mark(df: DataFrame, key: str) -> int:
    """Largest existing key (one scalar), 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def placeholder_orders(
    customers: DataFrame, orders: DataFrame, now: str = DEFAULT_AS_OF
) -> DataFrame:
    """A defaulted placeholder order for every customer without orders.

    New order ids continue above the largest existing id, in ascending
    customer id order.
    """
    ordering = orders.select("customer_id").distinct()
    without = customers.select("customer_id").join(ordering, "customer_id", "left_anti")
    start = _high_water_mark(orders, "order_id")
    numbered = consecutive_ids(without, ["customer_id"], start, out="order_id")
    return insert_with_defaults("shop_orders", numbered, now)


INSERT_WITH_DEFAULTS_SQL = """
SELECT ((SELECT max(order_id) FROM shop_orders) + row_number() OVER (ORDER BY customer_id))::BIGINT AS order_id,
       customer_id, TIMESTAMP '2025-01-01 00:00:00' AS order_date, 'pending' AS status,
       NULL::DECIMAL(10,2) AS total_amount, NULL::VARCHAR AS shipping_address,
       NULL::VARCHAR AS billing_address, NULL::VARCHAR AS payment_method,
       NULL::VARCHAR AS shipping_method, NULL::VARCHAR AS notes,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def clone_rows(customers: DataFrame, max_id: int = 2500, now: str = DEFAULT_AS_OF) -> DataFrame:
    """Edited copies of customers with ``customer_id <= max_id``, to append.

    Names get the suffix ``_dup`` and e-mails the prefix ``dup_``; contact
    columns are copied and the rest take their defaults. New ids continue
    above the largest existing id in source id order.
    """
    start = _high_water_mark(customers, "customer_id")
    sources = customers.where(F.col("customer_id") <= max_id).select(
        F.col("customer_id").alias("_source_id"),
        F.concat(F.col("customer_name"), F.lit("_dup")).alias("customer_name"),
        F.concat(F.lit("dup_"), F.col("email")).alias("email"),
        "phone",
        "address",
        "city",
        "state",
        "zip_code",
    )
    numbered = consecutive_ids(sources, ["_source_id"], start, out="customer_id").drop("_source_id")
    return insert_with_defaults("customers", numbered, now)


CLONE_ROWS_SQL = """
SELECT ((SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY customer_id))::BIGINT AS customer_id,
       customer_name || '_dup' AS customer_name, 'dup_' || email AS email, phone, address, city,
       state, zip_code, 'USA' AS country, TIMESTAMP '2025-01-01 00:00:00' AS created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM customers WHERE customer_id <= 2500
"""


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` except those where ``condition`` is true (null keeps the row)."""
    return df.where(~F.coalesce(condition, F.lit(False)))


#: Pattern of the names that cloned rows carry: any character, then ``dup``.
DUPLICATE_MARKER = "%_dup"


def delete_duplicate_markers(customers: DataFrame) -> DataFrame:
    """Customers except those whose name matches :data:`DUPLICATE_MARKER`."""
    return delete_where(customers, F.col("customer_name").like(DUPLICATE_MARKER))


DELETE_WHERE_SQL = """
SELECT * FROM customers WHERE NOT coalesce(customer_name LIKE '%_dup', false)
"""


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true, each computed from the old row."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


#: Filler appended to lengthened addresses, repeated three times.
ADDRESS_FILLER = "Extra data for size. "


def lengthen_addresses(customers: DataFrame, max_id: int = 1000) -> DataFrame:
    """Customers with ``customer_id <= max_id`` get a padded address."""
    padded = F.concat(F.col("address"), F.lit(" - "), F.repeat(F.lit(ADDRESS_FILLER), 3))
    return update_where(customers, F.col("customer_id") <= max_id, {"address": padded})


UPDATE_WHERE_SQL = """
SELECT customer_id, customer_name, email, phone,
       CASE WHEN customer_id <= 1000 THEN address || ' - ' || repeat('Extra data for size. ', 3)
            ELSE address END AS address,
       city, state, zip_code, country, created_at, updated_at
FROM customers
"""


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every column.

    Counts and extremes come from one plain aggregation in each column's own
    type. Distinct counts come from one narrow unpivot, (column, digest of the
    value as text), de-duplicated map-side and counted per column; the text
    forms are one-to-one with the values for every column type used here. A
    digest has two 64-bit hashes, so what is shuffled does not depend on how
    long texts are, and two values share one with a probability of 2**-128.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(fields):
        col = F.col(field.name)
        aggs += [F.count(col).alias(f"_n{i}"), F.min(col).alias(f"_lo{i}"), F.max(col).alias(f"_hi{i}")]
    stats = df.agg(*aggs).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_col"),
                        F.lit(field.name).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("rows"),
                        (F.col("_rows") - F.col(f"_n{i}")).cast("bigint").alias("nulls"),
                        F.col(f"_lo{i}").cast("string").alias("min_value"),
                        F.col(f"_hi{i}").cast("string").alias("max_value"),
                    )
                    for i, field in enumerate(fields)
                ]
            )
        ).alias("_s")
    ).select("_s.*")
    texts = [F.col(field.name).cast("string") for field in fields]
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_col"),
                        F.when(F.col(field.name).isNotNull(), F.xxhash64(text)).alias("_hash"),
                        F.xxhash64(F.lit("second"), text).alias("_other_hash"),
                    )
                    for i, (field, text) in enumerate(zip(fields, texts))
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    distinct = (
        cells.where(F.col("_hash").isNotNull())
        .groupBy("_col", "_hash", "_other_hash")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("_col")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct"))
    )
    return (
        stats.join(distinct, "_col", "left")
        .select(
            "column_name",
            "rows",
            "nulls",
            F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
            "min_value",
            "max_value",
        )
    )


def column_profile_sql(table: str = "shop_orders") -> str:
    """DuckDB statement for :func:`column_profile` over ``table``."""
    parts = []
    for field in SHOP_ORDERS.fields:
        c = field.name
        if field.dataType.simpleString() == "timestamp_ntz":
            text = "rtrim(rtrim(strftime({v}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
        else:
            text = "{v}::VARCHAR"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, "
            f"(count(*) - count({c}))::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct, "
            f"{text.format(v=f'min({c})')} AS min_value, {text.format(v=f'max({c})')} AS max_value "
            f"FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def reconcile_order_totals(
    orders: DataFrame, items: DataFrame, max_order_id: int = 10000
) -> DataFrame:
    """Orders with totals of ids up to ``max_order_id`` set from their lines.

    The total becomes the exact sum of discounted line values, rounded once
    to cents half away from zero; lines with a null discount contribute
    nothing, and an order without contributing lines gets 0.00. Only lines of
    the chosen orders are read and summed.
    """
    sums = (
        items.where(F.col("order_id") <= max_order_id)
        .groupBy("order_id")
        .agg(F.sum(line_value(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("_sum"))
    )
    once = orders_once(orders)
    recomputed = round_money(F.coalesce(F.col("_sum"), F.lit(Decimal("0")))).cast("decimal(10,2)")
    return once.join(sums, "order_id", "left").select(
        *[
            (
                F.when(F.col("order_id") <= max_order_id, recomputed).otherwise(F.col("total_amount"))
                if name == "total_amount"
                else F.col(name)
            ).alias(name)
            for name in orders.columns
        ]
    )


RECONCILE_ORDER_TOTALS_SQL = _DEDUP_ORDERS + """,
s AS (SELECT order_id, sum(quantity * unit_price * (100 - discount) * 0.01) AS v
      FROM order_items GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CASE WHEN o.order_id <= 10000 THEN round(coalesce(s.v, 0), 2)::DECIMAL(10,2)
            ELSE o.total_amount END AS total_amount,
       o.shipping_address, o.billing_address, o.payment_method, o.shipping_method, o.notes,
       o.created_at, o.updated_at
FROM o LEFT JOIN s ON s.order_id = o.order_id
"""


def reconcile_stored_orders(
    spark: SparkSession, items: DataFrame, location: str, max_order_id: int = 10000
) -> list[str]:
    """Reconcile the totals of the orders table at ``location`` up to ``max_order_id``.

    Only files that hold such an order are written anew. Returns them.
    """
    return storage.edit_table(
        spark,
        location,
        F.col("order_id") <= max_order_id,
        lambda held: reconcile_order_totals(held, items, max_order_id),
        order_by=["order_id"],
    )


def store_reconciled_orders(
    orders: DataFrame, items: DataFrame, location: str, max_order_id: int = 10000
) -> DataFrame:
    """The orders table at ``location`` with reconciled totals.

    If there is no such table yet, ``orders`` are reconciled and stored there,
    in files that hold ranges of order ids. Otherwise the stored orders are
    reconciled with ``items``, and only the affected files are replaced. A new
    version becomes current only when it is complete.
    """
    spark = orders.sparkSession
    if storage.current_version(spark, location) is None:
        made = reconcile_order_totals(orders, items, max_order_id)
        storage.replace_table(made.repartitionByRange("order_id").sortWithinPartitions("order_id"), location)
    else:
        reconcile_stored_orders(spark, items, location, max_order_id)
    return storage.read_current(spark, location)


def update_stored(
    spark: SparkSession, location: str, condition: Column, assignments: dict[str, Column], order_by: tuple[str, ...] = ()
) -> list[str]:
    """``update_where`` on a stored table; only files that hold an affected row are written anew."""
    return storage.edit_table(
        spark, location, condition, lambda held: update_where(held, condition, assignments), order_by
    )


def delete_stored(
    spark: SparkSession, location: str, condition: Column, order_by: tuple[str, ...] = ()
) -> list[str]:
    """``delete_where`` on a stored table; only files that hold a deleted row are written anew."""
    return storage.edit_table(spark, location, condition, lambda held: delete_where(held, condition), order_by)


def mark_broken_rules(rows: DataFrame, table: str) -> DataFrame:
    """The distinct rows with ``broken_rules``: the declared rules that each row breaks.

    Of rows that agree in a unique column, the one with the lowest key is valid
    (of rows that agree in their key, any one of them, but always the same).
    Rows that break a rule of their own are out of that comparison, and nulls
    never clash.
    """
    named = lambda rule, column: F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))
    own = []
    for rule, column in load_rules(table):
        if rule != "unique":
            broken = F.col(column).isNull() if rule == "not_null" else F.length(column) > MAX_LENGTH[table][column]
            own.append(F.when(broken, named(rule, column)))
    order = F.struct(F.col(rows.columns[0]).alias("key"), F.xxhash64(*rows.columns).alias("row"))
    marked = rows.distinct().withColumns({"_order": order, "_own": F.array_compact(F.array(*own))})
    clashes = []
    for i, column in enumerate(UNIQUE.get(table, [])):
        sharing = (
            marked.where(F.col(column).isNotNull() & (F.size("_own") == 0))
            .groupBy(F.col(column).alias(f"_value{i}"))
            .agg(F.min("_order").alias(f"_first{i}"), F.count("*").alias("_n"))
            .where("_n > 1")
            .drop("_n")
        )
        marked = marked.join(sharing, F.col(column) == F.col(f"_value{i}"), "left")
        clashes.append(F.when((F.size("_own") == 0) & (F.col("_order") > F.col(f"_first{i}")), named("unique", column)))
    return marked.select(*rows.columns, F.concat("_own", F.array_compact(F.array(*clashes))).alias("broken_rules"))


def load_valid_rows(extracts: dict[str, DataFrame], location: str) -> DataFrame:
    """Load the rows that meet the declared rules, and set the others aside with their reasons.

    Commits all four tables at once at ``location``, each with a second one
    named ``<table>_set_aside`` that holds the refused rows whole and their
    ``broken_rules``; if the run fails, the previous version stays. Returns one
    row per row set aside and rule that it breaks.
    """
    tables = {}
    for table in RETAIL_TABLES:
        marked = stored_once(mark_broken_rules(extracts[table], table))
        tables[table] = marked.where(F.size("broken_rules") == 0).drop("broken_rules")
        tables[f"{table}_set_aside"] = marked.where(F.size("broken_rules") > 0)
    storage.replace_tables(tables, location)
    spark = next(iter(extracts.values())).sparkSession
    reasons = [
        storage.read_current_of(spark, location, f"{table}_set_aside").select(
            F.lit(table).alias("table_name"),
            F.col(extracts[table].columns[0]).alias("row_key"),
            F.inline("broken_rules"),
        )
        for table in RETAIL_TABLES
    ]
    return reduce(DataFrame.unionByName, reasons)


def _broken_rules_sql(table: str) -> str:
    key = TABLES[table].names[0]
    own = [(rule, column) for rule, column in load_rules(table) if rule != "unique"]
    broken = {
        (rule, column): f"{column} IS NULL" if rule == "not_null" else f"length({column}) > {MAX_LENGTH[table][column]}"
        for rule, column in own
    }
    row = "SELECT '{}' AS table_name, {} AS row_key, '{}' AS rule, '{}' AS column_name FROM {} WHERE {}".format
    parts = [row(table, key, rule, column, f"{table}_once", test) for (rule, column), test in broken.items()]
    valid = " AND ".join(f"({test}) IS NOT TRUE" for test in broken.values())
    for column in UNIQUE.get(table, []):
        ranked = f"(SELECT *, min({key}) OVER (PARTITION BY {column}) AS lowest FROM {table}_once WHERE {valid})"
        parts.append(row(table, key, "unique", column, ranked, f"{column} IS NOT NULL AND {key} > lowest"))
    return "\nUNION ALL ".join(parts)


#: DuckDB statement of the report of :func:`load_valid_rows`.
LOAD_VALID_ROWS_SQL = (
    "WITH "
    + ", ".join(f"{table}_once AS (SELECT DISTINCT * FROM {table})" for table in RETAIL_TABLES)
    + "\n"
    + "\nUNION ALL ".join(map(_broken_rules_sql, RETAIL_TABLES))
)
