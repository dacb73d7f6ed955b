"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(value).to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return json.dumps([_norm(v) for v in value])
    if hasattr(value, "tolist"):
        return json.dumps([_norm(v) for v in value.tolist()])
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in records]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.4f}") for v in row)


def assert_same_rows(spark_df, duck_rel, ordered: bool = False) -> None:
    """Rows of the Spark DataFrame equal the DuckDB rows, in any order unless
    ``ordered``. Floats and decimals compare to 1e-6."""
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(duck_rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {g} vs {w}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {i}: {g} != {w}"
