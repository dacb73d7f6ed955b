"""Skew-aware relational operators built from DataFrame primitives.

A single customer, product or table may hold a large share of all rows, so
none of these operators sends every row of one key to one task:

* ``spread`` partitions rows by a key so that each task gets about as many.
* ``split_into_ranges`` cuts rows into stored, sorted (key, order) ranges, so
  per-key ordered work runs per (key, range) and carries across ranges.
* ``count_earlier`` counts a key's rows with a strictly earlier timestamp
  inside those ranges and carries each key's totals across ranges;
  ``count_earlier_by_hour`` does so in a plan that starts no job.
* ``join_key_totals`` joins rows with their key's totals and broadcasts those
  of heavy keys.
* ``top_k_per_group`` ranks inside salted sub-groups first and then ranks the
  few survivors of each group.
* ``consecutive_ids`` numbers rows through range partitioning and per-partition
  offsets instead of a single global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import stored_once


#: Rows that one task sorts, groups or joins where partitions follow from the number of rows.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, key: str, count: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Partition ``rows`` by ``key`` into tasks for about ``per_task`` of ``count`` rows each.

    Partitions that Spark sizes by their bytes hold very many rows where these
    are narrow and compress well, and sorting them takes far more memory.
    ``count`` may also be the number of rows that a task makes of its own.
    """
    return rows.repartition(count // per_task + 1, key)


def split_into_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partitions: int | None = None,
) -> DataFrame:
    """Range partition ``df`` by ``keys`` then ``order``, tag each row's range
    with ``_part`` and store the result once.

    Ranges are contiguous in (key, order) and numbered in that order, so a
    key's rows in range ``p`` all come before its rows in range ``p + 1``.
    The bounds come from a sample of the sort keys, so a key with a large
    share of all rows is cut into several ranges; per-key work can run per
    (key, range) and carry results across a key's ranges, of which there are
    at most ``partitions``. The tagged rows are checkpointed, so every later
    use sees the same ranges (a second range exchange could sample different
    bounds) and the input is computed only once; Spark removes them when they
    are no longer used.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    return stored_once(df.repartitionByRange(partitions, *sort).withColumn("_part", F.spark_partition_id()))


def _boundary_keys(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first and last key of every range, as ``_bpart`` and ``_bkey0..``:
    at most two rows per range.

    Only these keys can continue from one range into the next, because the
    ranges are contiguous in key order.
    """
    key = F.struct(*[F.col(k).alias(f"_bkey{i}") for i, k in enumerate(keys)])
    bounds = tagged.groupBy("_part").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    ends = bounds.select(F.col("_part").alias("_bpart"), F.explode(F.array("_lo", "_hi")).alias("_b"))
    return ends.select("_bpart", "_b.*").distinct()


def _key_match(keys: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of ``keys`` with their ``prefix``-numbered copies."""
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"{prefix}{i}"))
        cond = term if cond is None else cond & term
    return cond


def count_earlier(
    df: DataFrame,
    key: str | Sequence[str],
    ts: str,
    out: str = "previous",
    tiebreak: str | None = None,
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: rows of the same ``key`` that come strictly earlier.

    Without ``tiebreak``, rows at the same instant do not count each other;
    with it, rows at the same instant are ordered by ``tiebreak`` (which must
    be unique within a key and instant), so ``out + 1`` numbers the key's rows
    from 1. With ``weight``, the earlier rows' weights are summed instead of
    counted. A null ``ts`` is never earlier than anything and its own row gets
    0. A null key part forms a group of its own, as in a window partition.

    No key, hour or instant is handled by one task. Without ``tiebreak`` the
    rows of one (key, instant) are first collapsed into one weighted row (a
    map-side combined aggregate), so every sort key is unique. The rows are
    then range partitioned by (key, time), which cuts a heavy key into several
    ranges; a window over (key, range) sums the earlier rows inside each range,
    and the totals of the key in earlier ranges are added from a table of
    range-boundary keys, which has at most two rows per range and is
    broadcast. Without ``tiebreak`` the counts are joined back to the rows on
    (key, instant); adaptive execution splits a heavy instant on that join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    amount = F.lit(1).cast("bigint") if weight is None else F.coalesce(F.col(weight), F.lit(0))
    amount = F.when(F.col(ts).isNotNull(), amount).otherwise(F.lit(0))
    if tiebreak is None:
        units = df.groupBy(*keys, ts).agg(F.sum(amount).alias("_amount"))
        order = [F.col(ts).asc_nulls_last()]
    else:
        units = df.withColumn("_amount", amount)
        order = [F.col(ts).asc_nulls_last(), F.col(tiebreak).asc_nulls_last()]
    tagged = split_into_ranges(units, keys, order, partitions)
    in_range = Window.partitionBy(*keys, "_part").orderBy(*order)
    ranked = tagged.withColumn(
        "_within",
        F.coalesce(
            F.sum("_amount").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    ends = _boundary_keys(tagged, keys)
    range_totals = (
        tagged.join(
            F.broadcast(ends),
            _key_match(keys, "_bkey") & (F.col("_part") == F.col("_bpart")),
            "left_semi",
        )
        .groupBy(*keys, "_part")
        .agg(F.sum("_amount").alias("_range_total"))
    )
    offsets = range_totals.select(
        *[F.col(k).alias(f"_okey{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_opart"),
        F.sum("_range_total")
        .over(
            Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_offset"),
    ).where(F.col("_offset").isNotNull())
    counted = ranked.join(
        F.broadcast(offsets),
        _key_match(keys, "_okey") & (F.col("_part") == F.col("_opart")),
        "left",
    ).select(
        *ranked.columns,
        (F.col("_within") + F.coalesce(F.col("_offset"), F.lit(0))).alias("_prior"),
    )
    counts = F.when(F.col(ts).isNull(), F.lit(0)).otherwise(F.col("_prior")).cast("bigint")
    if tiebreak is not None:
        return counted.withColumn(out, counts).drop("_amount", "_part", "_within", "_prior")
    found = counted.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col(ts).alias("_ts"),
        "_prior",
    ).where(F.col("_ts").isNotNull())
    on = F.col(ts) == found["_ts"]
    for i, k in enumerate(keys):
        on = on & df[k].eqNullSafe(found[f"_key{i}"])
    return df.join(found, on, "left").select(
        *[df[c] for c in df.columns],
        F.coalesce(found["_prior"], F.lit(0)).cast("bigint").alias(out),
    )


def count_earlier_by_hour(df: DataFrame, key: str, ts: str, out: str = "previous") -> DataFrame:
    """Add ``out`` like :func:`count_earlier`, in one lazy plan, as the body of a view needs it.

    Rows at one instant are collapsed first. The instants of a key are then
    counted within each hour, and the totals of the earlier hours are added,
    so a task holds one key's instants of an hour, or one key's hours.
    """
    instants = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(F.count("*").alias("_n"))
    instants = instants.withColumn("_hour", F.date_trunc("hour", ts))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy(key, "_hour").agg(F.sum("_n").alias("_n"))
    hours = hours.select(key, "_hour", F.sum("_n").over(before(key).orderBy("_hour")).alias("_earlier_hours"))
    within = F.sum("_n").over(before(key, "_hour").orderBy(ts))
    counted = instants.withColumn("_within", within).join(hours, [key, "_hour"])
    count = F.coalesce("_within", F.lit(0)) + F.coalesce("_earlier_hours", F.lit(0))
    joined = df.join(counted.select(key, ts, count.alias("_count")), [key, ts], "left")
    return joined.select(*df.columns, F.coalesce("_count", F.lit(0)).cast("bigint").alias(out))


#: Rows of one key from which ``join_key_totals`` handles the key apart.
HEAVY_KEY_ROWS = 1_000_000


def join_key_totals(
    rows: DataFrame, totals: DataFrame, key: str, size: str, heavy_rows: int = HEAVY_KEY_ROWS
) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key``, without gathering a heavy key in one task.

    ``totals`` has in ``size`` how many of ``rows`` its key holds. Keys with
    more than ``heavy_rows`` are broadcast, so their rows stay where they are;
    there are at most as many such keys as ``heavy_rows`` fits into the number
    of rows. The rows of all other keys are shuffled. Null keys match nothing.
    """
    heavy = F.broadcast(totals.where(F.col(size) > heavy_rows))
    light = totals.where(F.col(size) <= heavy_rows)
    others = rows.join(heavy.select(key), key, "left_anti").join(light, key)
    return rows.join(heavy, key).unionByName(others)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order_cols`` order.

    ``order_cols`` must order rows totally (end with a unique key), so the
    result is exact. Rows are first ranked within ``salt_buckets`` sub-groups
    of each group, derived from a hash of ``salt_col``; only the top ``k`` of
    every sub-group reach the final per-group ranking.
    """
    groups = [F.col(c) for c in group_cols]
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        local = Window.partitionBy(*groups, salt).orderBy(*order_cols)
        df = df.withColumn("_local_rank", F.row_number().over(local)).where(
            F.col("_local_rank") <= k
        ).drop("_local_rank")
    final = Window.partitionBy(*groups).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def consecutive_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int,
    out: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in ascending ``order_cols`` order.

    ``order_cols`` must be unique per row. Rows are range partitioned and
    sorted, each partition counts its rows, and a running sum over the
    partition counts (one row per partition, so small and broadcast) gives
    each partition its offset. The result does not depend on how the input
    was split. The sorted rows are checkpointed to the shared checkpoint
    folder so that both passes see the same partitions even if an executor is
    lost in between.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first_pos"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_rows")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(
            out,
            F.lit(start).cast("bigint") + F.col("_offset") + (F.col("_pos") - F.col("_first_pos")) + 1,
        )
        .drop("_part", "_pos", "_offset", "_first_pos")
    )


def count_below(
    df: DataFrame,
    value_col: str,
    out: str = "below",
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``out``: the number of rows of the same group with a strictly smaller value.

    Exact and without a single-task global window. Rows are collapsed to one
    row per distinct (group, value), so heavy ties cost nothing. These are cut
    into ``buckets`` sorted ranges, each ranked in its own task, and a running
    sum over the ranges' totals gives every range its offset. With
    ``total_col``, the group's number of non-null rows is added as well.
    Null values get a null count. ``buckets`` defaults to the session's
    shuffle partition count.

    The broadcast table of offsets has one row per range and one more for each
    group that begins inside a range, so ``group_cols`` must name few groups
    (such as a handful of metrics).
    """
    groups = list(group_cols) or ["_all"]
    source = df if group_cols else df.withColumn("_all", F.lit(0))
    values = source.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    ranges = split_into_ranges(values, groups, [F.col(value_col).asc()], buckets)
    in_group = Window.partitionBy(*groups)
    earlier = lambda window: F.coalesce(
        F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = (
        ranges.groupBy(*groups, "_part")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns({"_offset": earlier(in_group.orderBy("_part")), "_group_rows": F.sum("_rows").over(in_group)})
        .drop("_rows")
    )
    within = earlier(Window.partitionBy(*groups, "_part").orderBy(value_col))
    ranked = ranges.withColumn("_within", within).join(F.broadcast(offsets), [*groups, "_part"])
    extra = [F.col("_group_rows").cast("bigint").alias(total_col)] if total_col else []
    ranked = ranked.select(
        *groups,
        value_col,
        (F.col("_offset") + F.col("_within")).cast("bigint").alias(out),
        *extra,
    )
    joined = source.join(ranked, [*groups, value_col], "left")
    return joined if group_cols else joined.drop("_all")
