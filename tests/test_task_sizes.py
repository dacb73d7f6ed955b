"""Steps that sort or pair up many rows are dealt over tasks by the number of rows."""

from __future__ import annotations

from decimal import Decimal

from cartwheel import jobs
from cartwheel.operators.relational import spread
from cartwheel.plans import analytics, commits
from cartwheel.schema import ORDER_ITEMS
from cartwheel.session import run_dir
from cartwheel.sources import storage


def test_pairs_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    # Made-up order lines: three orders of the same eight products, so 3 * 28 pairs.
    lines = [(10 * o + p, o, p, 1, Decimal("1.00"), Decimal("0")) for o in range(3) for p in range(8)]
    dealt = []
    monkeypatch.setattr(analytics, "spread", lambda rows, key, *size: dealt.append(size) or spread(rows, key, *size))
    monkeypatch.setattr(analytics, "PAIRS_PER_TASK", 20)
    pairs = analytics.product_pair_copurchase(spark.createDataFrame(lines, ORDER_ITEMS)).collect()
    assert (84, 20) in dealt
    assert {(r.product_a, r.product_b): r.orders_together for r in pairs} == {(a, b): 3 for b in range(8) for a in range(b)}


def test_archive_tables_start_in_ranges_of_bounded_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(commits, "ROWS_PER_TASK", 2000)
    location = run_dir(spark, "test-ranges")
    jobs.archive_old_orders(spark, sf001, location, days=100_000)  # nothing is that old
    stored = storage.read_current_of(spark, location, "shop_orders")
    assert len(stored.inputFiles()) >= stored.count() // 2000 > 1
