"""Reading raw table extracts under their declared schemas.

Extracts are delivered at least once: ``shop_orders`` rows, ``audit_log``
rows and ``change_log`` rows may arrive twice, the copies being equal in
every column. The ``*_once`` helpers keep one copy per key. Because copies are
identical, any filter on row values may run before the de-duplication, which
lets Spark push it into the parquet scan; callers should filter first.

Copies are identical, so one copy per key is simply one copy per distinct
row. The rows are hash partitioned on the key alone and then made distinct:
that is one shuffle, hash aggregation works for string columns too, and the
key partitioning is reused by a following join or aggregation on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import TABLES


def table_path(root: str, name: str) -> str:
    """Location of the parquet extract ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def once_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for rows whose copies are identical in every column."""
    return rows.repartition(key).distinct()


def orders_once(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``; redelivered copies are dropped."""
    return once_per_key(orders, "order_id")


def audit_once(audit: DataFrame) -> DataFrame:
    """One row per ``audit_id``; redelivered copies are dropped."""
    return once_per_key(audit, "audit_id")


def changes_once(changes: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered copies are dropped."""
    return once_per_key(changes, "seq")
