"""Sessions and purchase gaps that cross the hour buckets used to split the work."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartwheel.plans.analytics import repeat_purchase_gaps
from cartwheel.schema import SHOP_ORDERS

T = dt.datetime(2024, 5, 1, 9, 50)


def test_gaps_across_hours_and_same_instant(spark):
    # Made-up orders for the test: one customer, orders in several hours, two at one instant.
    offsets = [0, 0, 50, 170, 1500]
    rows = [
        (i, 1, T + dt.timedelta(minutes=m), "completed", Decimal("1.00"), None, None, None, None, None, T, T)
        for i, m in enumerate(offsets)
    ]
    got = repeat_purchase_gaps(spark.createDataFrame(rows, SHOP_ORDERS)).first()
    assert got.dated_orders == 5
    assert got.min_gap_days == 0.0
    assert abs(got.max_gap_days - 1330 / 1440) < 1e-12
    assert abs(got.mean_gap_days - 1500 / 1440 / 4) < 1e-12
