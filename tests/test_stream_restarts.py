"""Restarting streams and replaying batches neither loses nor double counts rows."""

from __future__ import annotations

import os
import uuid

from cartwheel.schema import TABLES
from cartwheel.session import shared_dir
from cartwheel.sources import storage
from cartwheel.sources.tables import read_table
from cartwheel.streaming import jobs as streams
from cartwheel.streaming import replay
from tests.conftest import data_dir


def test_restart_without_new_rows_changes_nothing(spark):
    root = os.path.join(data_dir(), "odd")
    base = f"{shared_dir(spark)}/test-restart-{uuid.uuid4().hex[:8]}"
    result, checkpoint, landing = f"{base}/result", f"{base}/cp", f"{base}/landing"
    orders = read_table(spark, root, "shop_orders")

    def start(stream):
        return streams.monthly_revenue_stream(stream, result, checkpoint)

    replay.replay(spark, orders, "shop_orders", "created_at", landing, start, parts=2)
    first = sorted(map(tuple, streams.read_monthly_revenue(spark, result).collect()))
    again = start(spark.readStream.schema(TABLES["shop_orders"]).parquet(landing))
    again.awaitTermination()
    assert sorted(map(tuple, streams.read_monthly_revenue(spark, result).collect())) == first
    total = sum(r[1] for r in first)
    assert total == orders.where("order_date IS NOT NULL").select("order_id").distinct().count()


def test_replayed_batch_is_stored_once(spark):
    location = f"{shared_dir(spark)}/test-sink-{uuid.uuid4().hex[:8]}"
    combine = streams.latest(["k"])
    sink = streams.result_sink(location, combine, compact_every=100)
    batch = spark.createDataFrame([(1, 5), (2, 7)], "k long, v long")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([(1, 6)], "k long, v long"), 1)
    latest = {r.k: r.v for r in streams.read_result(spark, location, combine).collect()}
    assert latest == {1: 6, 2: 7}
    assert spark.read.parquet(f"{location}/batches").count() == 3
    assert spark.read.json(f"{location}/_batch_commits").count() == 2


def test_compaction_keeps_results_and_bounds_reads(spark):
    location = f"{shared_dir(spark)}/test-compact-{uuid.uuid4().hex[:8]}"
    latest = streams.latest(["k"])
    totals = streams.summed(["k"])
    sink = streams.result_sink(location, latest, compact_every=3)
    sums = streams.result_sink(location + "-sums", totals, compact_every=3)
    expected_latest, expected_sums = {}, {}
    for batch_id in range(8):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 4 + 1)]
        df = spark.createDataFrame(rows, "k long, v long")
        sink(df, batch_id)
        sums(df, batch_id)
        for k, v in rows:
            expected_latest[k] = v
            expected_sums[k] = expected_sums.get(k, 0) + v
    result = streams.read_result(spark, location, latest)
    folders = {path.split("/_attempt=")[0] for path in result.inputFiles() if "/batches/" in path}
    snapshots = {os.path.dirname(path) for path in result.inputFiles() if "/snapshot/" in path}
    assert len(folders) == 2 and len(snapshots) == 1  # batches 6 and 7 follow the snapshot
    assert len(os.listdir(f"{location}/_batch_commits")) == 3
    got = {r.k: r.v for r in result.collect()}
    assert got == expected_latest
    got_sums = {r.k: r.v for r in streams.read_result(spark, location + "-sums", totals).collect()}
    assert got_sums == expected_sums
    commit = storage.current_commit(spark, f"{location}/snapshot")
    assert commit["upto"] == 5
