"""Maintenance jobs equal their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from cartwheel import jobs
from cartwheel.plans import maintenance
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (jobs.check_constraints, maintenance.CHECK_CONSTRAINTS_SQL, True),
    (jobs.assign_ids, maintenance.ASSIGN_IDS_SQL, False),
    (jobs.insert_with_defaults, maintenance.INSERT_WITH_DEFAULTS_SQL, False),
    (jobs.clone_rows, maintenance.CLONE_ROWS_SQL, False),
    (jobs.delete_where, maintenance.DELETE_WHERE_SQL, False),
    (jobs.update_where, maintenance.UPDATE_WHERE_SQL, False),
    (jobs.column_profile, maintenance.column_profile_sql(), False),
    (jobs.load_retail_tables, maintenance.load_retail_tables_sql(), False),
    (jobs.reconcile_order_totals, maintenance.RECONCILE_ORDER_TOTALS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_maintenance_matches_duckdb(spark, folder, job, sql, ordered):
    root = os.path.join(data_dir(), folder)
    assert_same_rows(job(spark, root), duck_for(root).sql(sql), ordered=ordered)
