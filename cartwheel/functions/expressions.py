"""Built-in column expressions for dates, money, sizes and reproducible draws.

All date helpers work on timestamps without time zone and never pass through
the session time zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default as-of instant of the look-back reports.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

#: Units of the readable size label, each 1024 times the previous one.
SIZE_UNITS = ["bytes", "kB", "MB", "GB", "TB", "PB"]


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp-without-time-zone literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def cutoff(as_of: str | dt.datetime, days: int) -> Column:
    """``as_of`` minus ``days`` days, as a constant Spark can push into scans."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.fromisoformat(str(as_of))
    return ts_literal(as_of - dt.timedelta(days=days))


def placed_after(order_date: Column, as_of: str | dt.datetime, days: int) -> Column:
    """Strictly after the cutoff; a null date never qualifies."""
    return order_date > cutoff(as_of, days)


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """Midnight of the Monday that starts the week of ``ts``."""
    return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to ``ts``, without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def whole_years(start: Column, end: Column) -> Column:
    """Completed calendar years from ``start`` to ``end``."""
    return F.timestamp_diff("YEAR", start, end)


def mean_of(total: Column, count: Column) -> Column:
    """Exact decimal sum divided by a count, as double; null when count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def line_value(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Exact value of an order line after its percentage discount.

    Null when the discount is null, so such a line drops out of sums.
    """
    gross = quantity.cast("decimal(10,0)") * unit_price
    return gross * (F.lit(Decimal("100.00")) - discount) * F.lit(Decimal("0.01"))


def gross_value(quantity: Column, unit_price: Column) -> Column:
    """Exact undiscounted value of an order line."""
    return quantity.cast("decimal(10,0)") * unit_price


def round_money(value: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places."""
    return F.round(value, scale)


def size_label(num_bytes: Column) -> Column:
    """Readable size: ``'<N> <unit>'`` with the first unit whose N is below 10240.

    N is the byte count divided by a power of 1024, rounded half up.
    """
    expr = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        scaled = F.round(num_bytes.cast("double") / F.lit(float(1024**power)), 0).cast("long")
        label = F.concat(scaled.cast("string"), F.lit(" " + SIZE_UNITS[power]))
        expr = label if expr is None else F.when(scaled < 10240, label).otherwise(expr)
    return expr


def unit_draw(seed: int, *keys: Column) -> Column:
    """A reproducible draw in [0, 1) from a hash of the seed and the keys.

    Unlike ``rand(seed)`` it does not change with the partitioning.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
