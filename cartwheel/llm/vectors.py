"""Helpers for tables of embedding vectors: which rows are usable, and sums of vectors by label."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(column: str = "embedding") -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & (F.size(column) > 0), F.lit(False))


def usual_length(vectors: DataFrame, column: str = "embedding") -> tuple[int, int]:
    """The length that most vectors have, and their number; zeros for an empty table."""
    lengths = vectors.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    found = lengths.orderBy(F.desc("n"), "length").first()
    return (found["length"], found["n"]) if found else (0, 0)


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column, all of whose rows have `length` numbers, as a matrix with a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _add_up(labels: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(labels):
        return labels, counts, sums
    order = np.argsort(labels, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(labels[order]) != 0])
    return labels[order][starts], np.add.reduceat(counts[order], starts), np.add.reduceat(sums[order], starts, axis=0)


def sums_by_label(
    rows: DataFrame, width: int, label: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, counts and sums of the whole-number vectors that `label` gives for each batch of rows.

    Each task adds up its own rows first, so what is shuffled and returned to
    the driver grows with the number of labels, not of rows. Sums of whole
    numbers do not depend on how rows are dealt out.
    """
    schema = pa.schema([("label", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def adding(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, width), np.int64)
        for part in parts:
            total = _add_up(*(np.concatenate(pair) for pair in zip(total, part)))
        labels, counts, sums = total
        lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, width, dtype=np.int32), sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(counts), lists], schema=schema)

    def of_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled = map(label, batches)
        return adding(_add_up(labels, np.ones(len(labels), np.int64), values) for labels, values in labelled)

    def of_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return adding((b["label"].to_numpy(), b["n"].to_numpy(), matrix(b["sums"], width)) for b in batches)

    kinds = "label long, n long, sums array<long>"
    found = rows.mapInArrow(of_rows, kinds).repartition("label").mapInArrow(of_sums, kinds).toArrow().combine_chunks()
    sums = found["sums"].combine_chunks() if len(found) else pa.array([], pa.list_(pa.int64()))
    return found["label"].to_numpy(), found["n"].to_numpy(), matrix(sums, width)
