"""Approximate aggregates and reproducible sampling.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch; both merge partial results map-side, so a product or
month holding a large share of rows adds no hot task. The error targets are
stated per function and checked by the tests against exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import month_start, unit_draw
from cartwheel.sources.tables import orders_once


def approx_unique_buyers_per_product(
    items: DataFrame, orders: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct buyers per product over lines of existing orders.

    With a relative standard deviation of 1% the estimates stay well within
    5% for nearly all products. Redelivered orders repeat a buyer, which a
    distinct count ignores, so orders are not de-duplicated.
    """
    buyers = items.select("order_id", "product_id").join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    return buyers.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month, order count and approximate 50th, 90th and 99th percentile
    of completed order amounts; each value is an actual amount whose rank is
    within ``1 / accuracy`` of the exact rank."""
    completed = orders_once(
        orders.where(
            (F.col("status") == "completed")
            & F.col("order_date").isNotNull()
            & F.col("total_amount").isNotNull()
        ).select("order_id", "order_date", "total_amount")
    )
    quantiles = F.percentile_approx(
        F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        completed.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("_q"))
        .select(
            "month",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_active_customers_by_month(orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per month, exact order count and estimated distinct ordering customers."""
    dated = orders_once(
        orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    )
    return dated.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def sample_orders_by_status(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each distinct order with probability ``fraction``, in every status.

    The draw is a hash of the seed and the order id, so the same seed and
    input give the same rows whatever the partitioning, every status group is
    sampled at the same rate, and copies of an order are kept or dropped
    together, which lets the sample be taken before de-duplication.
    """
    kept = orders.where(unit_draw(seed, F.col("order_id")) < F.lit(fraction)).select(
        "order_id", "customer_id", "order_date", "status", "total_amount"
    )
    return orders_once(kept)
