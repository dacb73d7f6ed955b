"""Packing tokenized documents into as few training sequences as possible.

How documents share sequences depends on their lengths alone, and there are
only as many lengths as a sequence has tokens. So the search runs on a
histogram of lengths, however large the corpus is, and Spark then hands out
the places it found.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.graph import store
from cartwheel.llm.hashing import give_back_memory, slices
from cartwheel.llm.token_counts import Remembered, byte_alphabet

CAPACITY = 2048
#: Fillings looked at for one largest document before the best one so far is taken.
SEARCH_NODES = 400
#: Rows of one length that a task numbers.
RANKED_ROWS = 200_000
PLACES = "length long, first long, last long, each long, sequence long, place long"

Filling = dict[int, int]


def best_filling(lengths: list[int], counts: Filling, space: int) -> Filling:
    """Documents that fill `space` best: how many of each length, out of `counts`.

    `lengths` are the available lengths in rising order. The first filling,
    always taking the longest document that fits, is the best-fit solution and
    the first incumbent. Branching replaces it by fillings that leave less
    space, until one leaves none. Skipping a length that fits the rest exactly
    is dominated and not tried, and a branch is cut when the documents still
    allowed in it cannot leave less than the incumbent.
    """
    best: Filling = {}
    least, nodes = space, 0
    reach = [0, *accumulate(length * counts[length] for length in lengths)]
    stack: list[tuple[int, int, Filling]] = [(space, len(lengths), {})]
    while stack and least and nodes < SEARCH_NODES:
        rest, top, taken = stack.pop()
        nodes += 1
        if rest < least:
            least, best = rest, taken
        if rest - reach[min(top, len(lengths))] >= least:
            continue
        at = min(top, bisect_right(lengths, rest)) - 1
        while at >= 0 and taken.get(lengths[at], 0) >= counts[lengths[at]]:
            at -= 1
        if at < 0:
            continue
        length = lengths[at]
        # Shorter documents alone can only win where this length cannot fill the rest exactly.
        if length != rest and at:
            stack.append((rest, at, taken))
        stack.append((rest - length, at + 1, taken | {length: taken.get(length, 0) + 1}))
    return best


def fill_sequences(counts: Filling, capacity: int) -> list[tuple[Filling, int]]:
    """Fillings with the number of sequences that use each, placing every document once.

    The longest document left opens a sequence and `best_filling` completes
    it. A filling is used as often as its lengths last. That leaves fewer
    documents of one length than fit one sequence, so the number of fillings
    stays below about `capacity * ln(capacity)` for any number of documents.
    """
    counts, lengths, result = dict(counts), sorted(counts), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        filling = dict(best_filling(lengths, counts, capacity - longest))
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[length] // uses for length, uses in filling.items())
        for length, uses in filling.items():
            counts[length] -= times * uses
        lengths = [length for length in lengths if counts[length]]
        result.append((filling, times))
    return result


def _places(counts: Filling, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of ranks within each length, and where their documents go.

    The document of rank `r` goes to sequence `sequence + (r - first) // each`,
    at `place + (r - first) % each * length`.
    """
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in fill_sequences(counts, capacity):
        place = 0
        for length, uses in sorted(filling.items(), reverse=True):
            first = used[length]
            used[length] += uses * times
            rows.append((length, first, used[length], uses, sequence, place))
            place += uses * length
        sequence += times
    return rows


def place_in_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Rows are numbered within their length, in as many parts as keep each task
    small, and looked up in the table of places. That table is broadcast: its
    size depends on the capacity, not on the number of rows (see
    `fill_sequences`). Equal rows are placed one by one; an empty table stays empty.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    keyed = store(pieces.withColumn("_key", F.xxhash64(*columns)))
    counts = {r.length: r["count"] for r in keyed.groupBy("length").count().collect()}  # one row per length
    parts = max(counts.values(), default=0) // RANKED_ROWS + 1
    keyed = keyed.withColumn("_part", F.pmod(F.col("_key"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("length", "_part")
        .count()
        .select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_key")) - 1
    ranked = keyed.withColumn("_number", number).join(starts, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_start") + F.col("_number"))
    places = spark.createDataFrame(_places(counts, capacity), PLACES).withColumnRenamed("length", "_length")
    step = F.col("_rank") - F.col("first")
    inside = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last"))
    return ranked.join(F.broadcast(places), inside).select(
        *columns,
        (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + step % F.col("each") * F.col("length")).alias("offset"),
    )


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of all documents, each ended by id 0 and cut where it exceeds `capacity`.

    Returns `doc_id`, `piece` (from 0), `start`, `length` and `ids` (32-bit
    little-endian). Null and empty texts give the end id alone. `tokenizer` is
    the path of a definition (JSON) that drops white space; every word between
    spaces or line ends is encoded on its own, once per task as a rule, and so
    are equal texts that follow each other.
    Repeated rows give their own pieces; other columns are not read.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(definition)
        normalize, cut, merge = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str, library.model
        special = [t.content for t in library.get_added_tokens_decoder().values()]

        alphabet = dict(enumerate(byte_alphabet()))

        def ids_of(piece: str) -> bytes:
            return b"".join([t.id.to_bytes(4, "little") for t in merge.tokenize(piece)])

        marks = {mark: ids_of(mark) for mark in ",."}

        def encode(word: str) -> bytes:
            mark = marks.get(word[-1:], b"")
            letters = word[:-1] if mark else word
            piece = letters.lower()
            if letters.isalpha() and (letters.isascii() or max(letters) < "\u0300" and piece.isalpha()):
                # Composed Latin letters, perhaps with a full stop or comma: normalizing only lowers them.
                # Lowering a capital I with a dot gives a separate dot, which is cut off.
                if not piece.isascii():
                    piece = piece.encode().decode("latin-1").translate(alphabet)
                return ids_of(piece) + mark
            return b"".join([ids_of(piece) for piece, _ in cut(normalize(word))])

        known = Remembered(encode, limit=400_000)
        before, ids = None, bytes(4)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if text != before:  # the copies of a mix follow each other
                    if any(s in (text or "") for s in special):
                        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                    else:
                        ids = b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" ")))
                    ids += bytes(4)
                    before = text
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, start // (4 * capacity), start // 4, len(part) // 4, part))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        known.clear()
        give_back_memory()

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def standard_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of all documents with their places in sequences of `capacity` tokens.

    Places are found for numbered lengths alone and joined with the ids, so
    that these are never sorted into windows.
    """
    pieces = store(tokenized_pieces(docs, tokenizer, capacity).withColumn("_row", F.monotonically_increasing_id()))
    placed = place_in_sequences(pieces.select("_row", "length"), capacity)
    return pieces.join(placed.drop("length"), "_row").drop("_row")


def document_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie in the packed sequences, with a checksum of their ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = tokenized_pieces(docs, tokenizer or standard_tokenizer())
    return place_in_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
