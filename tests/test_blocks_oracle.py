"""Building-block queries equal their DuckDB statements or a brute-force check."""

from __future__ import annotations

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import blocks
from tests.conftest import data_dir


def test_json_round_trip(spark):
    root = os.path.join(data_dir(), "odd")
    rows = blocks.fn_json(spark, root).select(
        "order_json", F.to_json("order_variant").alias("again")
    ).collect()
    assert rows
    for r in rows:
        assert json.loads(r.order_json) == json.loads(r.again)


def test_uniform_draw_equals_md5_rule(spark):
    root = os.path.join(data_dir(), "sf0.01")
    for r in blocks.gen_uniform(spark, root).collect():
        digest = hashlib.md5(f"42|{r.order_id}".encode()).hexdigest()
        assert r.u == int(digest[:8], 16) / 2**32
        assert 1 <= r.roll <= 6
