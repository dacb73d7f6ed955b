"""Replaying a stored table as a stream, in the order its rows arrived.

A backfill or a rehearsal of a streaming job needs the table's rows to reach
the stream in arrival order. The rows are cut into ``parts`` consecutive
slices of the arrival column at approximate quantiles; each slice is landed
in a folder and the streaming query is started from its checkpoint, run
until it has consumed everything landed (``availableNow``), and stopped.
Every slice after the first therefore also exercises a stop and a resume
from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.schema import TABLES


def arrival_slices(df: DataFrame, arrival: str, parts: int) -> list[DataFrame]:
    """``df`` cut into ``parts`` consecutive slices of ``arrival``.

    Rows with equal arrival values, such as redelivered copies, fall into the
    same slice.
    """
    dtype = dict(df.dtypes)[arrival]
    if dtype.startswith("timestamp"):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        key = F.timestamp_diff("MICROSECOND", epoch, F.col(arrival))
    else:
        key = F.col(arrival)
    keyed = df.withColumn("_arrival", key.cast("double"))
    cuts = keyed.approxQuantile("_arrival", [i / parts for i in range(1, parts)], 0.0001)
    bounds = [None, *sorted(set(cuts)), None]
    slices = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_arrival") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_arrival") <= F.lit(hi))
        slices.append(keyed.where(cond).drop("_arrival"))
    return slices


def replay(
    spark: SparkSession,
    table: DataFrame,
    table_name: str,
    arrival: str,
    landing: str,
    start: Callable[[DataFrame], StreamingQuery],
    parts: int = 4,
) -> None:
    """Land ``table`` slice by slice and run the streaming job after each slice.

    ``start`` receives the stream over ``landing`` and returns the started
    query, which must use an ``availableNow`` trigger and a fixed checkpoint.
    """
    for piece in arrival_slices(table, arrival, parts):
        piece.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(TABLES[table_name]).parquet(landing)
        query = start(stream)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
