"""Loading the audit log (parsed images, quarantine, idempotent re-loads) and the status periods in it."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from cartwheel import jobs
from cartwheel.plans import audit
from cartwheel.schema import AUDIT_LOG
from cartwheel.session import shared_dir
from cartwheel.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


def _fresh(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


def test_load_parses_quarantines_and_is_idempotent(spark):
    ts = dt.datetime(2024, 5, 1, 12, 0)
    # Made-up audit rows for the test, including a truncated image and a repeated key.
    rows = [
        (1, "orders", "INSERT", "svc", ts, None, '{"id": 1, "a": {"b": 2}}'),
        (1, "orders", "INSERT", "svc", ts, None, '{"id": 1, "a": {"b": 2}}'),
        (2, "orders", "UPDATE", "svc", ts, '{"id": 2}', '{"id": 2, "x": '),
        (3, "customers", "UPDATE", None, ts, '{"id": 3, "id": 4}', '{"id": 3}'),
        (4, "customers", "DELETE", "ops", ts, '{"b":1,  "a":2}', None),
        (5, "customers", "UPDATE", "ops", ts, "[1, 2]", '{"id": 5}'),
    ]
    incoming = spark.createDataFrame(rows, AUDIT_LOG)
    base = _fresh(spark, "audit")
    table, quarantine = f"{base}/audit_log", f"{base}/quarantine"
    loaded = audit.load_audit_log(spark, incoming, table, quarantine)
    assert sorted(r.audit_id for r in loaded.collect()) == [1, 4]
    by_id = {r.audit_id: r for r in loaded.selectExpr("audit_id", "to_json(old_data) o", "to_json(new_data) n").collect()}
    assert by_id[4].o == '{"a":2,"b":1}' and by_id[4].n is None
    assert by_id[1].n == '{"a":{"b":2},"id":1}'
    again = audit.load_audit_log(spark, incoming, table, quarantine)
    assert again.count() == 2
    bad = spark.read.parquet(f"{quarantine}/data")
    assert sorted(r.audit_id for r in bad.collect()) == [2, 3, 5]


def test_load_of_extract_keeps_one_row_per_valid_audit_id(spark):
    root = os.path.join(data_dir(), "odd")
    incoming = read_table(spark, root, "audit_log")
    base = _fresh(spark, "audit-odd")
    loaded = audit.load_audit_log(spark, incoming, f"{base}/t", f"{base}/q")
    stored = loaded.count()
    assert stored == loaded.select("audit_id").distinct().count()
    quarantined = spark.read.parquet(f"{base}/q/data").count()
    assert stored + quarantined == incoming.select("audit_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_status_history_matches_its_statement(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = jobs.order_status_history(spark, root)
    assert_same_rows(found, duck_for(root).sql(audit.ORDER_STATUS_HISTORY_SQL))
    assert found.count() > 0


def test_periods_end_with_the_next_state_or_a_deletion(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    put = lambda i, day, op, status: (i, "Orders", op, "app", at(day), None, f'{{"id": 7, "status": "{status}"}}')
    rows = [put(1, 1, "INSERT", "pending"), put(2, 3, "UPDATE", "pending"), put(3, 5, "UPDATE", "shipped")]
    rows += [put(5, 9, "UPDATE", "lost"), put(6, 9, "UPDATE", "completed"), put(8, 20, "INSERT", "completed")]
    rows += [(7, "orders", "DELETE", "app", at(12), '{"id": 7}', None), (9, "orders", "DELETE", "app", at(13), '{"id": 7}', None)]
    rows += [(10, "orders", "UPDATE", "app", at(6), None, '{"id": 7, "status": 3}')]
    found = audit.order_status_history(spark.createDataFrame(rows, AUDIT_LOG)).orderBy("valid_from").collect()
    days = [(r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found]
    assert days == [("pending", 1, 5), ("shipped", 5, 9), ("completed", 9, 12), ("completed", 20, None)]
