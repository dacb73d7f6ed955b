"""Skew-safe operators equal brute-force answers on small made-up rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.relational import count_below, count_earlier, join_key_totals, top_k_per_group
from cartwheel.session import shared_dir


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_count_below_matches_brute_force(spark, buckets):
    rng = random.Random(buckets)
    rows = [(i, rng.choice("ab"), rng.choice([None, *range(6)]) if i % 7 else 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = {r.id: (r.below, r.n) for r in count_below(df, "v", "below", ["g"], buckets, "n").collect()}
    for i, g, v in rows:
        if v is None:
            assert got[i] == (None, None)
            continue
        same = [w for _, h, w in rows if h == g and w is not None]
        assert got[i] == (sum(w < v for w in same), len(same))
    ungrouped = {r.id: r.below for r in count_below(df, "v", "below", buckets=buckets).collect()}
    for i, _, v in rows:
        if v is not None:
            assert ungrouped[i] == sum(w is not None and w < v for _, _, w in rows)


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["x", "y", None]), rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 4, salt_col="id", salt_buckets=7)
    result = sorted((r.g or "", r.rank, r.id) for r in got.collect())
    expected = []
    for g in ["x", "y", None]:
        ids = sorted((-v, i) for i, h, v in rows if h == g)[:4]
        expected += [(g or "", n + 1, i) for n, (_, i) in enumerate(ids)]
    assert result == sorted(expected)


def _earlier_rows(spark):
    # Made-up rows for the test: key "hot" holds most rows, many of them at one
    # instant; some keys and times are null; ids are unique.
    rng = random.Random(11)
    rows = []
    for i in range(700):
        if i % 3:
            k, t = "hot", rng.choice([5, 5, 5, *range(40)])
        else:
            k, t = rng.choice(["a", "b", None]), rng.randint(0, 12)
        if i % 17 == 0:
            t = None
        w = None if i % 11 == 0 else float(rng.randint(0, 4))
        rows.append((i, k, t, w))
    df = spark.createDataFrame(rows, "id long, k string, t long, w double").withColumn(
        "ts", F.timestamp_seconds("t").cast("timestamp_ntz")
    )
    return rows, df


@pytest.mark.parametrize("partitions", [1, 6, 23])
def test_count_earlier_matches_brute_force(spark, partitions):
    rows, df = _earlier_rows(spark)
    plain = {r.id: r.n for r in count_earlier(df, "k", "ts", "n", partitions=partitions).collect()}
    weighted = {
        r.id: r.n for r in count_earlier(df, "k", "ts", "n", weight="w", partitions=partitions).collect()
    }
    numbered = {
        r.id: r.n
        for r in count_earlier(df, ["k"], "ts", "n", tiebreak="id", partitions=partitions).collect()
    }
    assert len(plain) == len(weighted) == len(numbered) == len(rows)
    for i, k, t, _ in rows:
        same = [(j, u, w) for j, h, u, w in rows if h == k and u is not None]
        if t is None:
            assert plain[i] == weighted[i] == numbered[i] == 0
            continue
        assert plain[i] == sum(u < t for _, u, _ in same)
        assert weighted[i] == sum(w or 0 for _, u, w in same if u < t)
        assert numbered[i] == sum((u, j) < (t, i) for j, u, _ in same)


def test_count_earlier_reads_stored_ranges_without_pair_joins(spark):
    _, df = _earlier_rows(spark)
    tables = os.path.join(shared_dir(spark), "cartwheel")
    before = os.listdir(tables) if os.path.exists(tables) else []
    plan = count_earlier(df, "k", "ts", "n", tiebreak="id", partitions=6)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan
    assert (os.listdir(tables) if os.path.exists(tables) else []) == before  # no table is left behind
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_count_earlier_on_empty_and_undated_rows(spark):
    empty = spark.createDataFrame([], "id long, k string, ts timestamp_ntz")
    assert count_earlier(empty, "k", "ts", "n").collect() == []
    assert count_earlier(empty, "k", "ts", "n", tiebreak="id").collect() == []
    undated = spark.createDataFrame([(1, "a", None), (2, "a", None)], "id long, k string, ts timestamp_ntz")
    for tiebreak in (None, "id"):
        got = sorted((r.id, r.n) for r in count_earlier(undated, "k", "ts", "n", tiebreak=tiebreak).collect())
        assert got == [(1, 0), (2, 0)]


@pytest.mark.parametrize("heavy_rows", [0, 2, 100])
def test_totals_reach_every_row_whatever_counts_as_heavy(spark, heavy_rows):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    totals = rows.groupBy("k").agg(F.count("*").alias("n"))
    found = join_key_totals(rows, totals, "k", "n", heavy_rows).select("k", "v", "n").collect()
    assert sorted(map(tuple, found)) == [(1, "a", 3), (1, "b", 3), (1, "b", 3), (2, "c", 1)]
