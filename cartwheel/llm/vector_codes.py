"""Compressing vectors to one byte per part with learned codebooks.

Components become whole numbers, of which a dimension has few different ones.
So the squared differences between these and all codebook entries are
tabulated once for a batch, and the distances of a vector's part are gathered
from the tables and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import store
from cartwheel.llm.vectors import is_usable, matrix, sums_by_label, usual_length
from cartwheel.operators.relational import join_key_totals

#: Rows whose distances to all entries are held at once.
ROWS = 1024
#: Largest component for which the squared distances of 4,096 dimensions still fit 64 bits.
LARGEST = 1 << 24


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each row, ties to the lower one, and its squared distance.

    Both hold whole numbers of at most `LARGEST`; each dimension has a
    dictionary of its values and a table of their squared differences to all entries.
    """
    span = max(np.abs(part).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.int32 if part.shape[1] * (2 * int(span)) ** 2 < 1 << 31 else np.int64
    codes, tables = [], []
    for values, known in zip(part.T, entries.T):
        dictionary, places = np.unique(values, return_inverse=True)
        codes.append(places)
        tables.append(((dictionary[:, None] - known) ** 2).astype(kind))
    index, least = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
    for start in range(0, len(part), ROWS):
        rows = slice(start, start + ROWS)
        distances = tables[0][codes[0][rows]]
        for table, places in zip(tables[1:], codes[1:]):
            distances += table[places[rows]]
        index[rows] = distances.argmin(axis=1)
        least[rows] = distances.min(axis=1)
    return index, least


def _parts(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each part of the batch's vectors with its codebook."""
    count, _, width = codebooks.shape
    vectors = matrix(batch["vector"], count * width)
    return ((vectors[:, i * width : (i + 1) * width], codebook) for i, codebook in enumerate(codebooks))


def learn_codebooks(rows: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Improve codebooks (part, entry, component) by assigning all rows' parts and averaging them, `rounds` times.

    Averages are rounded down; an entry that no part is nearest to stays.
    """
    codebooks = first
    for _ in range(rounds):

        def nearest(batch: pa.RecordBatch, known: np.ndarray = codebooks) -> tuple[np.ndarray, np.ndarray]:
            parts = list(_parts(batch, known))
            labels = [i * known.shape[1] + nearest_entries(*part)[0] for i, part in enumerate(parts)]
            return np.concatenate(labels), np.concatenate([values for values, _ in parts])

        labels, counts, sums = sums_by_label(rows, first.shape[2], nearest)
        codebooks = codebooks.copy()
        codebooks.reshape(-1, first.shape[2])[labels] = sums // counts[:, None]
    return codebooks


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """One byte per part of each vector, and the codebooks that the bytes refer to.

    `vectors` has `vec_id` and `embedding`; components become
    `floor(scale * x)`. Returns a table with `vec_id`, the columns in `keep`,
    `code` (a byte string with one index per part) and `error` (squared
    distance to the entries), and an array of codebooks by part, entry and
    component, which the driver holds: at most 256 entries as long as a vector.

    Codebooks start with the parts of the vectors with the smallest vec_ids,
    so fewer vectors than entries give smaller codebooks. Vectors that are
    null or empty, or hold null or non-finite components, are dropped, and so
    are vectors of another length than most. Repeated rows count as often as
    they occur; rows without a vec_id come last among the first entries. An
    empty table gives an empty result. A length that the parts do not divide
    and components beyond `LARGEST` after scaling raise a ValueError.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte has 1 to 256 entries")
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    rows = store(vectors.where(is_usable()).select(F.col("vec_id").cast("long").alias("vec_id"), *keep, whole.alias("vector")))
    length, _ = usual_length(rows, "vector")
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if largest and largest > LARGEST:
        raise ValueError(f"components beyond {LARGEST} after scaling: choose a smaller scale")
    smallest = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    start = np.array([r.vector for r in smallest], np.int64).reshape(len(smallest), parts, length // parts)
    codebooks = start.transpose(1, 0, 2)
    if smallest:
        codebooks = learn_codebooks(rows, codebooks, rounds)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(*part) for part in _parts(batch, codebooks)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            others = [batch[c] for c in ("vec_id", *keep)]
            made = [*others, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(made, ["vec_id", *keep, "code", "error"])

    kinds = dict(rows.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in ("vec_id", *keep))
    return rows.mapInArrow(encode, f"{schema}, code binary, error long"), codebooks


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of all vectors of the same label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), keep=("label",))
    name = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = store(coded.withColumn("name", name))
    totals = coded.groupBy("name").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    told = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_key_totals(coded, totals, "name", "n").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(told).alias("codebooks_sha256"), "label"
    )
