"""Live and dead row versions from changes that arrive late, over several runs of the stream."""

from __future__ import annotations

import datetime as dt

from cartwheel.schema import TABLES
from cartwheel.session import run_dir
from cartwheel.streaming import jobs as streams


def test_late_changes_never_override_newer_ones(spark):
    # Made-up changes: key 1 is deleted by seq 5, and its older update arrives in the next run.
    base = run_dir(spark, "test-versions")
    schema = TABLES["change_log"]
    runs = [[(1, 1, "INSERT"), (5, 1, "DELETE"), (2, 2, "INSERT")], [(3, 1, "UPDATE"), (6, 2, "UPDATE"), (7, 3, "INSERT")]]
    for number, changes in enumerate(runs):
        values = lambda seq, key, op: {
            "seq": seq, "table_name": "t", "row_key": key, "op": op, "changed_at": dt.datetime(2024, 1, 1, 0, number, seq)
        }
        known = [values(*change) for change in changes]
        kinds = {f.name: f.dataType.typeName() for f in schema}
        rows = [tuple(str(r[n]) if kinds[n] == "string" and n in r else r.get(n) for n in schema.names) for r in known]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{base}/landing")
        streams.dead_row_ratio_stream(stream, f"{base}/result", f"{base}/checkpoint").awaitTermination()
    (found,) = streams.read_dead_row_ratio(spark, f"{base}/result").collect()
    assert (found.live_tuples, found.dead_tuples, found.dead_percentage) == (2, 3, 150.0)
    keys = streams.read_result(spark, f"{base}/result", streams.latest(["table_name", "row_key"]))
    assert sorted((int(r.row_key), r.live, r.writes) for r in keys.collect()) == [(1, False, 2), (2, True, 2), (3, True, 1)]
