"""Declared schemas, column defaults and constraint rules of the shop's tables.

Every table is read under its declared ``StructType`` so that a raw extract
with a drifting physical schema still yields the same columns and types.
Timestamps carry no time zone (``TimestampNTZType``) and money is
``decimal(10,2)``; discounts are percentages in ``decimal(5,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("country", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("stock_quantity", IntegerType()),
    ("description", StringType()),
    ("sku", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

SHOP_ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", TimestampNTZType()),
    ("status", StringType()),
    ("total_amount", MONEY),
    ("shipping_address", StringType()),
    ("billing_address", StringType()),
    ("payment_method", StringType()),
    ("shipping_method", StringType()),
    ("notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

ORDER_ITEMS = _struct(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount", PERCENT),
)

#: Order lines that arrived since the last load; they have no key of their own yet.
NEW_ORDER_ITEMS = _struct(
    ("import_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
)

AUDIT_LOG = _struct(
    ("audit_id", LongType()),
    ("table_name", StringType()),
    ("operation", StringType()),
    ("user_name", StringType()),
    ("timestamp", TimestampNTZType()),
    ("old_data", StringType()),
    ("new_data", StringType()),
)

CHANGE_LOG = _struct(
    ("seq", LongType()),
    ("table_name", StringType()),
    ("row_key", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("source", StringType()),
)

QUERY_LOG = _struct(
    ("call_id", LongType()),
    ("query", StringType()),
    ("user_name", StringType()),
    ("started_at", TimestampNTZType()),
    ("exec_ms", DoubleType()),
    ("rows_returned", LongType()),
)

FILE_MANIFEST = _struct(
    ("path", StringType()),
    ("table_name", StringType()),
    ("object_name", StringType()),
    ("object_kind", StringType()),
    ("bytes", LongType()),
    ("modified_at", TimestampNTZType()),
)

OBJECT_READS = _struct(
    ("read_id", LongType()),
    ("object_name", StringType()),
    ("table_name", StringType()),
    ("read_at", TimestampNTZType()),
    ("reader", StringType()),
    ("rows_read", LongType()),
)


#: Declared schema of every table, by table name.
TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "new_order_items": NEW_ORDER_ITEMS,
    "audit_log": AUDIT_LOG,
    "change_log": CHANGE_LOG,
    "query_log": QUERY_LOG,
    "file_manifest": FILE_MANIFEST,
    "object_reads": OBJECT_READS,
}

#: Primary key of each table (its first column).
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in TABLES.items()}

#: Column defaults applied when an insert leaves a column out. ``"now"`` stands
#: for the insert timestamp supplied by the caller.
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"country": "USA", "created_at": "now", "updated_at": "now"},
    "products": {"stock_quantity": 0, "created_at": "now", "updated_at": "now"},
    "shop_orders": {
        "order_date": "now",
        "status": "pending",
        "created_at": "now",
        "updated_at": "now",
    },
    "order_items": {"discount": 0},
    "audit_log": {"timestamp": "now"},
}

#: Columns declared NOT NULL, by table.
NOT_NULL: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_name", "email"],
    "products": ["product_id", "product_name", "price"],
    "shop_orders": ["order_id", "customer_id"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
}

#: Columns declared UNIQUE, the primary key included, by table.
UNIQUE: dict[str, list[str]] = {
    "customers": ["customer_id", "email"],
    "products": ["product_id", "sku"],
    "shop_orders": ["order_id"],
    "order_items": ["order_item_id"],
}

#: Declared VARCHAR lengths, in characters, by table and column.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "customers": {
        "customer_name": 255,
        "email": 255,
        "phone": 50,
        "city": 100,
        "state": 50,
        "zip_code": 20,
        "country": 100,
    },
    "products": {"product_name": 255, "category": 100, "sku": 50},
    "shop_orders": {"status": 50, "payment_method": 50, "shipping_method": 50},
    "order_items": {},
}
