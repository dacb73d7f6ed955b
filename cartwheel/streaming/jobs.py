"""Structured Streaming jobs that keep reports current as logs arrive.

Every job reads a stream of table rows, keeps its running state in Spark's
state store under a checkpoint folder, and writes each micro-batch through
``foreachBatch`` into a result table. Each batch's rows land in a new
folder of their own and count only once a commit record names that folder;
a batch that Spark re-runs after a failure finds its commit and adds
nothing, so with the checkpoint every batch is stored exactly once across
stops and restarts, and nothing is ever deleted.
Every ``compact_every`` batches the sink folds the previous snapshot and the
newer batches into a new snapshot version, so reading the result touches
one snapshot plus at most ``compact_every`` batches however long the stream
has run.

Redelivered rows are dropped by Spark's streaming de-duplication with a
watermark on the column the rows arrive in order of, so de-duplication
state is bounded: a row older than the watermark can only be a copy of a row
already seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.expressions import line_value, month_start, round_money
from cartwheel.plans.operations import dead_percentage
from cartwheel.sources import storage

_BATCH = "_batch"

Combine = Callable[[DataFrame], DataFrame]

#: For rows that arrive in id order: a copy comes at most a million ids late.
ID_DELAY = "1 second"
DAY_MICROS = 86_400_000_000


def latest(keys: list[str]) -> Combine:
    """Combine stored rows by keeping each key's row of the newest batch.

    A grouped ``max_by`` on the batch id combines partially on the map side,
    so a key rewritten by every micro-batch does not gather all its versions
    in one task.
    """

    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != _BATCH]
        newest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(_BATCH)).alias("_newest")
        )
        return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])

    return combine


def summed(keys: list[str]) -> Combine:
    """Combine stored rows by summing every non-key column per key."""

    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != _BATCH]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])

    return combine


_COMMITS = "batch long, attempt string"


def _snapshot(spark: SparkSession, location: str) -> tuple[str | None, int]:
    """Version of the newest snapshot and the last batch in it; None and -1 before the first."""
    commit = storage.current_commit(spark, f"{location}/snapshot")
    return (None, -1) if commit is None else (commit["version"], commit["upto"])


def _committed(spark: SparkSession, location: str, after: int) -> dict[int, str]:
    """Folders of the committed batches since the snapshot that ends with batch ``after``.

    Commit records lie in a folder per snapshot, so there are never more to
    read than batches between two snapshots.
    """
    try:
        records = spark.read.schema(_COMMITS).json(f"{location}/_batch_commits/after={after}").collect()
    except AnalysisException:
        return {}
    return {r["batch"]: f"{location}/batches/{_BATCH}={r['batch']}/_attempt={r['attempt']}" for r in records}


def read_result(spark: SparkSession, location: str, combine: Combine) -> DataFrame | None:
    """The current result: the newest snapshot and the batches after it, combined."""
    version, after = _snapshot(spark, location)
    parts = []
    if version is not None:
        snapshot = spark.read.parquet(f"{location}/snapshot/v={version}")
        parts.append(snapshot.withColumn(_BATCH, F.lit(after).cast("long")))
    folders = sorted(_committed(spark, location, after).values())
    if folders:
        batches = spark.read.option("basePath", f"{location}/batches").parquet(*folders)
        parts.append(batches.withColumn(_BATCH, F.col(_BATCH).cast("long")).drop("_attempt"))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return combine(rows)


def result_sink(
    location: str, combine: Combine, compact_every: int = 20
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer storing each batch once and compacting every
    ``compact_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, after = _snapshot(spark, location)
        if batch_id <= after:
            return
        if batch_id not in _committed(spark, location, after):
            attempt = f"a{uuid.uuid4().hex}"
            batch.write.mode("errorifexists").parquet(
                f"{location}/batches/{_BATCH}={batch_id}/_attempt={attempt}"
            )
            spark.createDataFrame([(batch_id, attempt)], _COMMITS).coalesce(1).write.mode(
                "append"
            ).json(f"{location}/_batch_commits/after={after}")
        if (batch_id + 1) % compact_every == 0:
            merged = read_result(spark, location, combine)
            storage.replace_table(merged, f"{location}/snapshot", upto=batch_id)

    return write


def arrived_once(rows: DataFrame, key: str, arrival: str, delay: str) -> DataFrame:
    """Drop redelivered rows (equal ``key``) with a watermark on ``arrival``.

    Rows must arrive in the order of ``arrival``, at most ``delay`` late: a
    later one is taken for a redelivery and dropped. Watermarks need a zoned
    timestamp, so a time is converted for that purpose only, and a whole
    number is read as microseconds; both keep the order, and copies share it.
    """
    time = F.col(arrival)
    if dict(rows.dtypes)[arrival] == "bigint":
        time = F.timestamp_micros(time + DAY_MICROS)  # watermarks start at 1970, which must lie before the first id
    marked = rows.withColumn("_arrived", time.cast("timestamp"))
    return (
        marked.withWatermark("_arrived", delay)
        .dropDuplicates([key, "_arrived"])
        .drop("_arrived")
    )


def _start(
    result: DataFrame, location: str, checkpoint: str, output_mode: str, combine: Combine
) -> StreamingQuery:
    return (
        result.writeStream.outputMode(output_mode)
        .foreachBatch(result_sink(location, combine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Monthly revenue of orders, late orders counted in their own month.


def monthly_revenue_stream(
    orders: DataFrame, location: str, checkpoint: str, arrival_delay: str = "1 hour"
) -> StreamingQuery:
    """Keep order count and revenue per month of ``order_date`` current.

    ``orders`` is a stream of shop_orders rows arriving in ``created_at``
    order. No month is ever closed, so a back-filled order updates its own
    month whenever it arrives; the state holds one row per month.
    """
    once = arrived_once(orders, "order_id", "created_at", arrival_delay)
    monthly = (
        once.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        )
    )
    return _start(monthly, location, checkpoint, "update", latest(["month"]))


def read_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return read_result(spark, location, latest(["month"]))


# Audit record counts per table and operation.


def audit_counts_stream(
    audit: DataFrame, location: str, checkpoint: str, arrival_delay: str = ID_DELAY
) -> StreamingQuery:
    """Keep audit record counts and the latest timestamp per table and operation.

    Records arrive in audit id order while their timestamps may run back by
    any time, so copies are recognised by a watermark on the id.
    """
    once = arrived_once(audit, "audit_id", "audit_id", arrival_delay)
    counts = once.groupBy(F.lower("table_name").alias("table_name"), "operation").agg(
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_at")
    )
    return _start(counts, location, checkpoint, "update", latest(["table_name", "operation"]))


def read_audit_counts(spark: SparkSession, location: str) -> DataFrame:
    return read_result(spark, location, latest(["table_name", "operation"]))


# Statement latency from the query log.


def statement_latency_stream(
    query_log: DataFrame, location: str, checkpoint: str
) -> StreamingQuery:
    """Keep per-statement call counts and execution times of successful calls."""
    per_query = (
        query_log.where(F.col("exec_ms").isNotNull())
        .groupBy("query")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("exec_ms").alias("total_ms"),
            F.max("exec_ms").alias("max_ms"),
        )
    )
    return _start(per_query, location, checkpoint, "update", latest(["query"]))


def read_statement_latency(spark: SparkSession, location: str) -> DataFrame:
    newest = read_result(spark, location, latest(["query"]))
    return newest.select(
        "query",
        "calls",
        "total_ms",
        (F.col("total_ms") / F.col("calls")).alias("avg_ms"),
        "max_ms",
    )


# Live and dead row versions from a change log arriving out of seq order.

_ROW_KEY = ["table_name", "row_key"]


def dead_row_ratio_stream(
    changes: DataFrame, location: str, checkpoint: str, arrival_delay: str = "1 hour"
) -> StreamingQuery:
    """Keep the live state and number of written versions of every row key current.

    Changes arrive in ``changed_at`` order. A key is live if its change with
    the highest ``seq`` is no deletion, so a change arriving late with a lower
    ``seq`` never overrides a newer one. Each batch stores the keys it
    touched, and readers count them per table.
    """
    once = arrived_once(changes, "seq", "changed_at", arrival_delay)
    keys = once.groupBy(*_ROW_KEY).agg(
        F.max_by(F.col("op") != "DELETE", "seq").alias("live"),
        F.count_if(F.col("op").isin("INSERT", "UPDATE")).alias("writes"),
    )
    return _start(keys, location, checkpoint, "update", latest(_ROW_KEY))


def read_dead_row_ratio(spark: SparkSession, location: str) -> DataFrame:
    totals = read_result(spark, location, latest(_ROW_KEY)).groupBy("table_name").agg(
        F.count_if("live").alias("live_tuples"), F.sum("writes").alias("_writes")
    )
    dead = F.col("_writes") - F.col("live_tuples")
    return totals.select(
        "table_name", "live_tuples", dead.alias("dead_tuples"), dead_percentage(dead, F.col("live_tuples")).alias("dead_percentage")
    )


# Per-order line totals, upserted as lines arrive.


def order_totals_stream(
    items: DataFrame, location: str, checkpoint: str, arrival_delay: str = ID_DELAY
) -> StreamingQuery:
    """Upsert per-order line counts and exact, unrounded totals as order lines arrive.

    Lines arrive in ascending line id; each counts once however often it is
    delivered. A line without a discount counts but adds nothing.
    """
    once = arrived_once(items, "order_item_id", "order_item_id", arrival_delay)
    value = line_value(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    totals = once.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(value).alias("raw_total")
    )
    return _start(totals, location, checkpoint, "update", latest(["order_id"]))


def read_order_totals(spark: SparkSession, location: str) -> DataFrame:
    newest = read_result(spark, location, latest(["order_id"]))
    return newest.select(
        "order_id",
        "line_count",
        round_money(F.coalesce("raw_total", F.lit(0)).cast("decimal(38,6)"))
        .cast("decimal(38,2)")
        .alias("line_total"),
    )


# Stock left per product while order lines arrive in any order.


def units_taken_stream(lines: DataFrame, location: str, checkpoint: str) -> StreamingQuery:
    """Keep the units taken per product current as new order lines arrive.

    Lines come in no order and a copy may come at any time, so the state keeps
    every `import_id` seen. Incomplete lines take no stock.
    """
    complete = lines.dropna(subset=["order_id", "product_id", "quantity", "unit_price"])
    taken = (
        complete.select("import_id", "product_id", "quantity")
        .dropDuplicates(["import_id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_taken"))
    )
    return _start(taken, location, checkpoint, "update", latest(["product_id"]))


def read_stock_levels(spark: SparkSession, location: str, products: DataFrame) -> DataFrame:
    """Every product with its stored stock, the units taken since and what is left.

    Stock left is null where the stored stock is, and negative where more was taken.
    """
    taken = read_result(spark, location, latest(["product_id"]))
    units = F.coalesce("units_taken", F.lit(0))
    return products.join(taken, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        units.alias("units_taken"),
        (F.col("stock_quantity") - units).alias("stock_left"),
    )


STREAM_STOCK_LEVELS_SQL = """
WITH taken AS (
  SELECT product_id, sum(quantity)::BIGINT AS units FROM (SELECT DISTINCT * FROM new_order_items)
  WHERE order_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, coalesce(units, 0) AS units_taken,
       p.stock_quantity - coalesce(units, 0) AS stock_left
FROM products p LEFT JOIN taken t ON t.product_id = p.product_id
"""


# DuckDB statements of the final results: each equals the same query over
# the stored table.

STREAM_MONTHLY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count(*)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(20,2) AS revenue
FROM o WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAM_AUDIT_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_log)
SELECT lower(table_name) AS table_name, operation, count(*)::BIGINT AS records, max(timestamp) AS last_at
FROM a GROUP BY 1, 2
"""

STREAM_STATEMENT_LATENCY_SQL = """
SELECT query, count(*)::BIGINT AS calls, sum(exec_ms) AS total_ms, sum(exec_ms) / count(*) AS avg_ms,
       max(exec_ms) AS max_ms
FROM query_log WHERE exec_ms IS NOT NULL GROUP BY query
"""

STREAM_ORDER_TOTALS_SQL = """
SELECT order_id, count(*)::BIGINT AS line_count,
       round(coalesce(sum(quantity * unit_price * (100 - discount) * 0.01), 0), 2)::DECIMAL(38,2) AS line_total
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""
