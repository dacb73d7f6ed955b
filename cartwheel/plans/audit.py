"""Audit-log loading and analyses of the before and after row images.

Images arrive as JSON text. An image is accepted when it parses as a JSON
object in which no key repeats at any level; Spark's ``try_parse_json``
rejects repeated keys, so validation and parsing are one built-in step.
Parsed images are stored as ``VARIANT`` values, which compare independently
of key order and spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from cartwheel.operators.relational import count_earlier, split_into_ranges
from cartwheel.schema import AUDIT_LOG
from cartwheel.sources import storage
from cartwheel.sources.tables import audit_once

_DEDUP_AUDIT = "WITH a AS (SELECT DISTINCT * FROM audit_log)\n"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def image_object(text: Column) -> Column:
    """The image as a VARIANT object, or null when it is not a valid JSON
    object without repeated keys.

    Valid JSON is an object exactly when its first non-blank character is
    ``{``, so the object test reads the text instead of the parsed value. The
    parser stops after the first value, so the text is parsed inside an array,
    where anything that follows an image breaks the array or becomes a second
    element. Only a text with a ``]`` could end the array itself, so such a text is
    also parsed inside an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"image":'), text, F.lit("}")))
    whole = F.when(text.contains("]"), held.isNotNull()).otherwise(F.lit(True))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull() & whole
    return F.when(text.rlike(r"^\s*\{") & alone, F.try_variant_get(listed, "$[0]", "variant"))


def with_images(audit: DataFrame) -> DataFrame:
    """Add ``_old`` and ``_new``: the images as VARIANT objects, else null."""
    return audit.withColumns(
        {"_old": image_object(F.col("old_data")), "_new": image_object(F.col("new_data"))}
    )


def object_id(image: Column) -> Column:
    """The top-level integer ``id`` of a parsed image, else null."""
    value = F.try_variant_get(image, "$.id", "variant")
    return F.when(
        F.schema_of_variant(value).isin(*_INTEGER_TYPES),
        F.try_variant_get(image, "$.id", "bigint"),
    )


def audit_activity_summary(audit: DataFrame) -> DataFrame:
    """Record counts and time range per table, operation and user."""
    return audit_once(audit).groupBy(
        F.lower("table_name").alias("table_name"), "operation", "user_name"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


AUDIT_ACTIVITY_SUMMARY_SQL = _DEDUP_AUDIT + """
SELECT lower(table_name) AS table_name, operation, user_name, count(*)::BIGINT AS records,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM a GROUP BY 1, 2, 3
"""

# DuckDB test of an acceptable image (valid object, no repeated top-level key).
_SQL_OBJECT_OK = (
    "(json_valid({x}) AND json_type({x}) = 'OBJECT' "
    "AND len(json_keys({x})) = len(list_distinct(json_keys({x}))))"
)
_SQL_ID = (
    "CASE WHEN {ok} AND json_type({x}, '$.id') IN ('BIGINT', 'UBIGINT') "
    "THEN json_extract({x}, '$.id')::BIGINT END"
)


def _sql_id(x: str) -> str:
    return _SQL_ID.format(ok=_SQL_OBJECT_OK.format(x=x), x=x)


def audit_row_history(audit: DataFrame) -> DataFrame:
    """Each audit record with the audited row's id and its version number.

    Versions number a row's records by time, then audit id; they are counted
    per row and day and carried across days, so one heavily audited row does
    not end up in a single task.
    """
    once = with_images(audit_once(audit))
    row_id = F.coalesce(object_id(F.col("_new")), object_id(F.col("_old")))
    keyed = once.select(
        "audit_id",
        F.lower("table_name").alias("table_name"),
        row_id.alias("row_id"),
        "operation",
        "timestamp",
    ).where(F.col("row_id").isNotNull())
    numbered = count_earlier(
        keyed, ["table_name", "row_id"], "timestamp", "_earlier", tiebreak="audit_id"
    )
    return numbered.select(
        "audit_id",
        "table_name",
        "row_id",
        "operation",
        "timestamp",
        (F.col("_earlier") + 1).cast("bigint").alias("version"),
    )


AUDIT_ROW_HISTORY_SQL = _DEDUP_AUDIT + f""",
k AS (SELECT audit_id, lower(table_name) AS table_name,
             coalesce({_sql_id("new_data")}, {_sql_id("old_data")}) AS row_id,
             operation, timestamp
      FROM a)
SELECT audit_id, table_name, row_id, operation, timestamp,
       row_number() OVER (PARTITION BY table_name, row_id ORDER BY timestamp, audit_id)::BIGINT AS version
FROM k WHERE row_id IS NOT NULL
"""


def audit_field_changes(audit: DataFrame) -> DataFrame:
    """Top-level fields whose values differ between the images of an update.

    A key present in only one image counts as a change, its missing side
    null. Values are compared and returned as compact JSON text.
    """
    updates = with_images(audit_once(audit.where(F.col("operation") == "UPDATE"))).select(
        "audit_id", F.lower("table_name").alias("table_name"), "_old", "_new"
    ).where(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    as_map = "map<string,variant>"
    old_map = F.variant_get(F.col("_old"), "$", as_map)
    new_map = F.variant_get(F.col("_new"), "$", as_map)
    fields = updates.select(
        "audit_id",
        "table_name",
        F.coalesce(object_id(F.col("_new")), object_id(F.col("_old"))).alias("row_id"),
        old_map.alias("_old_map"),
        new_map.alias("_new_map"),
        F.explode(F.array_union(F.map_keys(old_map), F.map_keys(new_map))).alias("field"),
    )
    values = fields.select(
        "audit_id",
        "table_name",
        "row_id",
        "field",
        F.to_json(F.element_at("_old_map", F.col("field"))).alias("old_value"),
        F.to_json(F.element_at("_new_map", F.col("field"))).alias("new_value"),
    )
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


AUDIT_FIELD_CHANGES_SQL = _DEDUP_AUDIT + f""",
u AS (SELECT audit_id, lower(table_name) AS table_name, old_data, new_data FROM a
      WHERE operation = 'UPDATE' AND {_SQL_OBJECT_OK.format(x="old_data")}
        AND {_SQL_OBJECT_OK.format(x="new_data")}),
k AS (SELECT *, unnest(list_distinct(list_concat(json_keys(old_data), json_keys(new_data)))) AS field
      FROM u),
v AS (SELECT audit_id, table_name, coalesce({_sql_id("new_data")}, {_sql_id("old_data")}) AS row_id,
             field,
             json_extract(old_data, '$."' || field || '"')::VARCHAR AS old_value,
             json_extract(new_data, '$."' || field || '"')::VARCHAR AS new_value
      FROM k)
SELECT * FROM v WHERE old_value IS DISTINCT FROM new_value
"""


def _order_states(audit: DataFrame) -> DataFrame:
    """The last audited state of each order at each time: `status`, and `deleted`, after which there is none.

    Records count if their image is a valid object with an integer id and,
    unless it is that of a deletion, a text as status.
    """
    deleted = F.col("operation") == "DELETE"
    changes = audit.where((F.lower("table_name") == "orders") & F.col("operation").isin("INSERT", "UPDATE", "DELETE"))
    image = image_object(F.when(deleted, F.col("old_data")).otherwise(F.col("new_data")))
    status = F.try_variant_get("_image", "$.status", "variant")
    text = F.when(F.schema_of_variant(status) == "STRING", F.try_variant_get("_image", "$.status", "string"))
    return (
        audit_once(changes)
        .withColumn("_image", image)
        .select("audit_id", "timestamp", object_id(F.col("_image")).alias("order_id"), deleted.alias("deleted"),
                F.when(~deleted, text).alias("status"))
        .where("order_id is not null and (deleted or status is not null)")
        .groupBy("order_id", "timestamp")
        .agg(F.max_by(F.struct("status", "deleted"), "audit_id").alias("state"))
    )


def order_status_history(audit: DataFrame) -> DataFrame:
    """The periods in which each order had each status, from its audited changes.

    Successive records with one status form one period, and a deletion ends
    it. `valid_to` is the time of the order's first record after the period,
    null if there is none. States are compared within sorted ranges, and each
    range takes over the order's last state from the range before, so an order
    with very many records does not end up in one task.
    """
    states = split_into_ranges(_order_states(audit), ["order_id"], [F.col("timestamp").asc()])
    ranges = Window.partitionBy("order_id").orderBy("_part")
    before = states.groupBy("order_id", "_part").agg(F.max_by("state", "timestamp").alias("_last"))
    before = before.select("order_id", "_part", F.lag("_last").over(ranges).alias("_before"))
    in_range = Window.partitionBy("order_id", "_part").orderBy("timestamp")
    previous = F.coalesce(F.lag("state").over(in_range), F.col("_before"))
    changes = states.join(before, ["order_id", "_part"]).withColumn("_previous", previous)
    changes = changes.where(~F.col("state").eqNullSafe(F.col("_previous"))).select("order_id", "_part", "timestamp", "state")

    following = ranges.rowsBetween(1, Window.unboundedFollowing)
    after = changes.groupBy("order_id", "_part").agg(F.min("timestamp").alias("_first"))
    after = after.select("order_id", "_part", F.min("_first").over(following).alias("_after"))
    ended = F.coalesce(F.lead("timestamp").over(in_range), F.col("_after"))
    return (
        changes.join(after, ["order_id", "_part"])
        .select("order_id", F.col("state.status").alias("status"), F.col("timestamp").alias("valid_from"),
                ended.alias("valid_to"), F.col("state.deleted").alias("_deleted"))
        .where("not _deleted")
        .drop("_deleted")
    )


ORDER_STATUS_HISTORY_SQL = _DEDUP_AUDIT + f""",
r AS (SELECT audit_id, timestamp, operation = 'DELETE' AS deleted,
             CASE WHEN operation = 'DELETE' THEN old_data ELSE new_data END AS image
      FROM a WHERE lower(table_name) = 'orders' AND operation IN ('INSERT', 'UPDATE', 'DELETE')),
k AS (SELECT audit_id, timestamp, deleted, {_sql_id("image")} AS order_id,
             CASE WHEN NOT deleted AND {_SQL_OBJECT_OK.format(x="image")} AND json_type(image, '$.status') = 'VARCHAR'
                  THEN json_extract_string(image, '$.status') END AS status
      FROM r),
s AS (SELECT * FROM k WHERE order_id IS NOT NULL AND (deleted OR status IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY order_id, timestamp ORDER BY audit_id DESC) = 1),
c AS (SELECT * FROM s WINDOW w AS (PARTITION BY order_id ORDER BY timestamp)
      QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w OR deleted <> lag(deleted) OVER w),
p AS (SELECT order_id, status, timestamp AS valid_from, deleted,
             lead(timestamp) OVER (PARTITION BY order_id ORDER BY timestamp) AS valid_to FROM c)
SELECT order_id, status, valid_from, valid_to FROM p WHERE NOT deleted
"""


def store_order_status_history(audit: DataFrame, location: str) -> DataFrame:
    """Write the status history as the table at ``location`` and return it as stored."""
    storage.replace_table(order_status_history(audit), location)
    return storage.read_current(audit.sparkSession, location)


_AUDIT_SCHEMA = StructType(
    [
        f if f.name not in ("old_data", "new_data") else StructField(f.name, VariantType(), True)
        for f in AUDIT_LOG.fields
    ]
)


def load_audit_log(
    spark: SparkSession, incoming: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Append audit records with parsed images to the audit table at ``table``.

    The table is created if absent. Rows are stored once per audit id, and ids
    already in the table are skipped, so loading the same input twice adds
    nothing. Rows with an image that is not an acceptable JSON object go, with
    their raw text, to the quarantine table at ``quarantine``. Returns the
    audit table after the load.
    """
    storage.create_appendable_if_absent(spark, _AUDIT_SCHEMA, table)
    storage.create_appendable_if_absent(spark, AUDIT_LOG, quarantine)
    once = with_images(audit_once(incoming))
    good = (F.col("old_data").isNull() | F.col("_old").isNotNull()) & (
        F.col("new_data").isNull() | F.col("_new").isNotNull()
    )
    accepted = once.where(good).select(
        "audit_id",
        "table_name",
        "operation",
        "user_name",
        "timestamp",
        F.col("_old").alias("old_data"),
        F.col("_new").alias("new_data"),
    )
    storage.append_new_keys(accepted, table, "audit_id", given=incoming)
    storage.append_new_keys(once.where(~good).drop("_old", "_new"), quarantine, "audit_id", given=incoming)
    return storage.read_appendable(spark, table)
