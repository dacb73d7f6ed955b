"""Removal of long passages that occur more than once anywhere in the corpus.

A string of `width` bytes that starts at two places, in one text or in two, is
repeated, and every byte under it goes. Suffix arrays find the repeats. To
build them in shards, each such string is sent to the shard named by its
smallest inner run of `GRAM` bytes: equal strings have the same one, so they
meet. Runs that occur once in the corpus send nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import store
from cartwheel.llm.hashing import BYTE_VALUES, mix, prefix_hashes, slices, text_bytes
from cartwheel.llm.suffix_array import sorted_suffixes

GRAM = 48
#: Bytes per suffix array, and starts of strings in a long text that are looked at at once.
SHARD = 1 << 20
#: Bytes of neighbouring texts that are looked at together.
BLOCK = 1 << 19
#: Lower bits of a number that hold a place among the bytes looked at at once.
PLACE_BITS = 24
SPANS = "array<struct<start: long, end: long>>"


def span_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` bytes, below 256, from each position that has as many after it."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    hashes, have = BYTE_VALUES[data], 1
    while have < length:
        step = min(have, length - have)
        hashes = hashes[:-step] * (BYTE_VALUES[have] | np.uint64(1)) + hashes[step:]
        have += step
    return mix(hashes)


def anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share their smallest inner run: first start, end of starts, hash.

    `data` holds several texts, cut at `offsets`; strings do not cross a cut.
    Of equal inner runs the leftmost counts, so the choice depends on the string alone.
    Inner runs are compared by the upper bits of their hashes; the lower ones hold their places.
    """
    sizes = np.diff(offsets)
    begin, end = offsets[:-1][sizes >= width], offsets[1:][sizes >= width] - width + 1
    if not len(begin):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    gram = min(GRAM, width)
    hashes = span_hashes(data, gram)
    places = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    have, want = 1, width - gram + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[step:], least[:-step])
        have += step
    edges = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, begin, end]))
    text = np.searchsorted(begin, edges[:-1], side="right") - 1
    inside = np.flatnonzero((text >= 0) & (edges[:-1] < end[text]))
    starts = edges[inside]
    return starts, edges[inside + 1], hashes[(least[starts] & places).astype(np.int64)]


def repeated_starts(chunks: list[bytes], width: int) -> list[np.ndarray]:
    """For each distinct chunk, which of its `width`-byte strings start elsewhere in the chunks too.

    Suffixes that begin with the same `width` bytes are neighbours in the suffix array.
    """
    sizes = np.array([len(c) for c in chunks])
    text = np.frombuffer(b"\0".join(chunks) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0  # strings that reach over the end of a chunk equal no string within one
    order, new = sorted_suffixes(text, width)
    found = np.empty(len(order), bool)
    found[order] = ~(new & np.r_[new[1:], True])
    return [
        found[end - size : end] & (np.arange(size) <= size - width) for end, size in zip(ends.tolist(), sizes.tolist())
    ]


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges.reshape(-1, 2)


def _at_most_twice(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs in order, without the third and later ones among equal pairs."""
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(order), bool)
    new[2:] = (owners[2:] != owners[:-2]) | (hashes[2:] != hashes[:-2])
    return owners[new], hashes[new]


def _repeated_chunks(
    data: np.ndarray, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """For each chunk, the number of the first equal one of its owner, told by 64-bit hashes."""
    first = np.arange(len(starts))
    owned = mix(hashes ^ mix(owners.astype(np.uint64)))
    _, group, sizes = np.unique(owned, return_inverse=True, return_counts=True)
    several = np.flatnonzero(sizes[group] > 1)
    if len(several):
        sums, inverse = prefix_hashes(BYTE_VALUES[data])
        content = (sums[ends[several]] - sums[starts[several]]) * inverse[starts[several]]
        content = mix(content ^ mix((ends - starts)[several].astype(np.uint64)) ^ owned[several])
        _, leader, member = np.unique(content, return_index=True, return_inverse=True)
        first[several] = several[leader][member]
    return first


def _merged(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start and end of spans in rising order of their starts, with those of one owner that touch joined."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.r_[True, (starts[1:] > reach[:-1]) | (owners[1:] != owners[:-1])])
    return np.stack([starts[new], reach[np.r_[new[1:], len(starts)] - 1]], axis=1)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress `text`, so that shuffles move fewer bytes."""
    press = zstandard.ZstdCompressor(level=1).compress
    for batch in slices(batches, "text"):
        packed = pa.array([None if t is None else press(t) for t in batch["text"].cast(pa.binary()).to_pylist()], pa.binary())
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", packed)


def _unpack(packed: bytes | None) -> bytes:
    return zstandard.decompress(packed) if packed else b""


def _packed(frame: DataFrame) -> DataFrame:
    schema = ", ".join(f"`{k}` {'binary' if k == 'text' else t}" for k, t in frame.dtypes)
    return frame.mapInArrow(_pack, schema)


def digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def repeated_spans(texts: DataFrame, width: int = 200) -> DataFrame:
    """Repeated bytes of each distinct text: `digest` and `spans`, sorted and apart from each other.

    `texts` has the columns `digest` and `text`; texts without repeats have no row.
    """

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            steps = range(0, len(data), SHARD) if len(batch) == 1 else [0]  # a long text comes alone
            for start in steps or [0]:
                part = data[start : start + SHARD + width - 1] if len(batch) == 1 else data
                cuts = np.array([0, len(part)]) if len(batch) == 1 else offsets
                starts, _, hashes = anchors(part, cuts, width)
                owners, hashes = _at_most_twice(np.searchsorted(cuts, starts, side="right") - 1, hashes)
                ends = np.searchsorted(owners, np.arange(len(batch) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
                copies = pa.array(np.full(len(batch), int(start == 0)))
                yield pa.RecordBatch.from_arrays([batch["digest"], lists, copies], ["digest", "anchors", "copies"])

    def blocks(texts: Iterable[bytes]) -> Iterator[tuple[bytes, list[int], int, int]]:
        """Neighbouring texts as one string, where they begin and end in it, the number of the first, and its bytes before.

        A long text comes alone, in overlapping parts.
        """
        joined, cuts, first = [], [0], 0
        for i, text in enumerate(texts):
            if cuts[-1] and cuts[-1] + len(text) > BLOCK:
                yield b"".join(joined), cuts, first, 0
                joined, cuts, first = [], [0], i
            if len(text) > SHARD:
                for base in range(0, len(text), SHARD):
                    part = text[base : base + SHARD + width - 1]
                    yield part, [0, len(part)], i, base
                text = b""
            if not cuts[-1]:
                joined, cuts, first = [], [0], i
            joined.append(text)
            cuts.append(cuts[-1] + len(text))
        yield b"".join(joined), cuts, first, 0

    def cut_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchor, bytes and place of each distinct chunk of a text, and 2 if the chunk or the text occurs again.

        Repeats within the text need no suffix array: where they lie follows, without bytes, as start and end.
        """
        for batch in slices(batches, "text", 1 << 19):
            wanted = np.unique(batch["anchors"].flatten().to_numpy())
            copies = batch["copies"].to_numpy()
            for body, cuts, row, base in blocks(map(_unpack, batch["text"].to_pylist())):
                data = np.frombuffer(body, np.uint8)
                starts, ends, hashes = anchors(data, np.array(cuts), width)
                chosen = np.isin(hashes.view(np.int64), wanted)
                starts, ends, hashes = starts[chosen], ends[chosen] + width - 1, hashes[chosen]
                owners = np.searchsorted(cuts, starts, side="right") - 1
                first = _repeated_chunks(data, owners, starts, ends, hashes)
                times = np.bincount(first, minlength=len(first))
                kept, again = np.flatnonzero(times), np.flatnonzero(times[first] > 1)
                chunks = [body[start:end] for start, end in zip(starts[kept].tolist(), ends[kept].tolist())]
                counts = np.maximum(np.minimum(times[kept], 2), copies[row + owners[kept]])
                spans = _merged(owners[again], starts[again], ends[again])
                places = np.r_[starts[kept], spans[:, 0]]
                within = np.searchsorted(cuts, places, side="right") - 1
                offset = base - np.array(cuts)[within]
                columns = [
                    pa.array(np.r_[hashes[kept].view(np.int64), spans[:, 0]]),
                    pa.array(chunks + [None] * len(spans), pa.binary()),
                    batch["digest"].take(pa.array(row + within)),
                    pa.array(places + offset),
                    pa.array(np.r_[counts, spans[:, 1] + offset[len(kept) :]]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "chunk", "digest", "offset", "copies"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor and chunk; equal chunks enter the suffix array once.

        A chunk that shares its anchor with no other one needs none: its strings differ from each other,
        as each has the anchor at another place.
        """
        chunks: list[bytes] = []
        anchored: list[int] = []
        owners: list[list[tuple[bytes, int, int]]] = []
        known: list[tuple[bytes, int, int]] = []
        size, anchor, none = 0, None, np.empty(0, bool)

        def flush() -> Iterator[pa.RecordBatch]:
            keys, firsts, lasts = map(list, zip(*known)) if known else ([], [], [])
            known.clear()
            under = np.array(anchored, np.int64)
            same = np.r_[False, under[1:] == under[:-1], False][: len(under) + 1]
            shared = np.flatnonzero(same[1:] | same[:-1]) if len(under) else []
            compared = dict(zip(shared, repeated_starts([chunks[i] for i in shared], width))) if len(shared) else {}
            for i, (chunk, rows) in enumerate(zip(chunks, owners)):
                flags = compared.get(i, none)
                if sum(copies for *_, copies in rows) > 1:
                    flags = np.arange(len(chunk)) <= len(chunk) - width
                for start, end in _runs(flags).tolist():
                    for key, offset, _ in rows:
                        keys.append(key)
                        firsts.append(offset + start)
                        lasts.append(offset + end + width - 1)
            columns = [pa.array(keys, pa.binary()), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "start", "end"])

        for batch in batches:
            for key, chunk, owner, offset, copies in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if chunk is None:
                    known.append((owner, offset, copies))
                    continue
                if key != anchor and size > SHARD:
                    yield from flush()
                    chunks, anchored, owners, size = [], [], [], 0
                if key != anchor or chunk != chunks[-1]:
                    chunks.append(chunk)
                    anchored.append(key)
                    owners.append([])
                    size += len(chunk)
                owners[-1].append((owner, offset, copies))
                anchor = key
        yield from flush()

    listed = store(texts.mapInArrow(list_anchors, "digest binary, anchors array<long>, copies long").where(F.size("anchors") > 0))
    short = F.xxhash64("digest").alias("short")  # texts that share it only get each other's anchors, too
    single = listed.select(short, F.explode("anchors").alias("anchor"))
    repeated = single.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = single.join(repeated, "anchor").groupBy("short").agg(F.collect_set("anchor").alias("anchors"))
    copies = listed.groupBy("digest").agg(F.sum("copies").alias("copies")).select("digest", "copies", short)
    bodies = store(
        _packed(texts)
        .join(wanted.join(copies, "short"), "digest")
        .select("digest", "text", "anchors", "copies")
        .dropDuplicates(["digest"])
    )
    found = (
        bodies.mapInArrow(cut_chunks, "anchor long, chunk binary, digest binary, offset long, copies long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "chunk")
        .mapInArrow(find, "digest binary, start long, end long")
    )
    return store(found.groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))


def cut_text(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed and that of removed runs."""
    kept, at, removed, runs = [], 0, 0, 0
    for span in spans:
        start, end = span["start"], span["end"]
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            at = start
        if end > at:
            removed += end - at
            at = end
    return b"".join([*kept, text[at:]]), removed, runs


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """Cut repeated passages out of `text`; `n_chars`, where present, follows. Other columns stay.

    A character that a cut leaves only in part goes as well. Null texts stay
    null, empty texts empty, and every row is kept. Passages go wherever they
    occur, the first place included; a repeated row loses its whole text if
    that has `width` bytes or more.
    """
    keyed = docs.withColumn("_digest", digest(F.col("text")))
    spans = repeated_spans(keyed.select(F.col("_digest").alias("digest"), "text"), width)

    def cut(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            pairs = zip(batch["text"].to_pylist(), batch["_spans"].to_pylist())
            left = [None if t is None else cut_text(_unpack(t), s or [])[0].decode("utf-8", "ignore") for t, s in pairs]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(left, pa.string())).drop_columns(["_spans"])

    spans = spans.select(F.col("digest").alias("_digest"), F.col("spans").alias("_spans"))
    joined = _packed(keyed).join(spans, "_digest", "left").select(*docs.columns, "_spans")
    done = joined.mapInArrow(cut, docs.schema)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings, as sizes and a checksum.

    Null texts count as empty; repeated rows and rows without a doc_id are treated like any other.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(F.col("text")).alias("digest"), "text")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, spans in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                text = _unpack(packed)
                kept, removed, runs = cut_text(text, spans or [])
                rows.append((doc_id, len(text), removed, runs, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    kinds = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    schema = pa.schema([*kinds, ("kept_sha256", pa.string())])
    joined = _packed(texts).join(repeated_spans(texts.select("digest", "text")), "digest", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
