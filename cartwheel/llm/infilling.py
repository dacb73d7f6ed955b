"""Fill-in-middle texts: training a model to write what is missing between two parts.

A text is cut in three and its parts are exchanged, so that the middle comes
last. The exchange happens in place, in the bytes of the marked text, and the
same rotation the other way round restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.hashing import slices, text_bytes

#: What the prefix, the suffix and the middle start with.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
_WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of a text end: each word with the white space before it, then what white space is left."""
    inside = ~_WHITE_SPACE[data]
    ends = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    return np.r_[ends, len(data)] if len(data) and not inside[-1] else ends


def swap_blocks(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks [start, middle) and [middle, end) by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for first, last in ((start, middle), (middle, end), (start, end)):
        view[first:last] = view[first:last][::-1]


def rotate(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """Mark the parts of a text that is cut at two places, and bring its middle to the end.

    With `suffix_first` the suffix also comes before the prefix.
    """
    data = bytearray(text)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[0:0] = PREFIX
    middle = first + len(PREFIX)
    suffix = second + len(PREFIX) + len(MIDDLE)
    swap_blocks(data, 0 if suffix_first else middle, suffix, len(data))
    return bytes(data)


def rotate_back(output: bytes, form: str) -> bytes:
    """The text that `rotate` was given: `form` is `psm`, `spm`, or `plain` for an unchanged text."""
    if form == "plain":
        return output
    data = bytearray(output)
    if form == "spm":
        swap_blocks(data, 0, data.index(PREFIX), len(data))
    else:
        swap_blocks(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = data.index(mark)
        del data[place : place + len(mark)]
    return bytes(data)


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Turn `percent` of the texts into fill-in-middle examples, the others stay plain.

    Reads `doc_id` and `text` alone. Returns, per row, `doc_id`, `n` (units of
    the text: words with the white space before them), `form` (`plain`, `psm`
    for prefix, suffix, middle, or `spm` for suffix, prefix, middle, which
    `suffix_first` percent of the examples have), `prefix_chars` and
    `middle_chars` (null if plain) and `output`.

    Cuts lie between units. They and the form are drawn from the sha256 of seed
    and doc_id, so that reruns agree and repeated rows get the same output; a
    missing doc_id draws like an empty one. Null and empty texts, and texts
    that hold a mark themselves, stay plain, null as an empty text. An empty
    table gives an empty result.
    """

    def row(doc_id: int | None, data: np.ndarray) -> tuple:
        text, ends = data.tobytes(), unit_ends(data)
        told = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, chosen, order = (int(told[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or chosen % 100 >= percent or any(mark in text for mark in MARKS):
            return doc_id, len(ends), "plain", None, None, text
        places = np.r_[0, ends]
        first, second = sorted(int(places[draw % len(places)]) for draw in (one, two))
        form = "spm" if order % 100 < suffix_first else "psm"
        output = rotate(text, first, second, form == "spm")
        return doc_id, len(ends), form, _characters(data[:first]), _characters(data[first:second]), output

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            texts = (data[a:b] for a, b in zip(offsets[:-1], offsets[1:]))
            columns = zip(*map(row, batch["doc_id"].to_pylist(), texts))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    kinds = {"doc_id": "long", "n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
    arrow = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([*((k, arrow[v]) for k, v in kinds.items()), ("output", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = rows.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add `restored`, the original text, to the rows of `fill_in_middle`; only `output` and `form` are used."""

    def restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            data, offsets = text_bytes(batch["output"])
            texts = (data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:]))
            made = pa.array(map(rotate_back, texts, batch["form"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "restored"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in examples.dtypes)
    made = examples.mapInArrow(restored, f"{schema}, restored binary")
    return made.withColumn("restored", F.col("restored").cast("string"))


def document_examples(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-middle examples of all documents."""
    made = restore_texts(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    digests = {f"{name}_sha256": F.sha2(F.col(column), 256) for name, column in (("output", "output"), ("restored", "restored"))}
    return made.withColumns(digests).drop("output", "restored")
