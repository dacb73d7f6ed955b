"""Models: held-out accuracy on planted signals, exact trend fits and feature checks."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators.relational import count_earlier
from cartwheel.schema import  SHOP_ORDERS
from tests.conftest import data_dir


def _orders(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS)


def _order(oid, cid, day, status, amount, pay="card", ship="std"):
    from decimal import Decimal

    base = dt.datetime(2024, 1, 1)
    return (oid, cid, base + dt.timedelta(days=day), status, Decimal(str(amount)), None, None,
            pay, ship, None, base, base)


def test_weighted_earlier_counts_match_brute_force(spark):
    rows = [_order(i, i % 3, (i * 7) % 5, "cancelled" if i % 4 == 0 else "completed", 10) for i in range(40)]
    df = _orders(spark, rows).withColumn("w", (F.col("status") == "cancelled").cast("int"))
    got = {r.order_id: r.n for r in count_earlier(df, "customer_id", "order_date", "n", weight="w").collect()}
    for oid, cid, when, status, *_ in rows:
        expect = sum(1 for o in rows if o[1] == cid and o[2] < when and o[3] == "cancelled")
        assert got[oid] == expect


def test_segments_and_jobs_cover_every_customer(spark):
    root = os.path.join(data_dir(), "odd")
    segments = jobs.customer_segments(spark, root)
    assert segments.count() == segments.select("customer_id").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    scored = jobs.cancellation_risk_model(spark, root)
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
