"""Near-duplicate documents: SuperMinHash signatures, banding and exact checks.

Documents whose shingle sets have a Jaccard similarity of at least a given
percentage are linked; the linked groups are the connected components.
Signatures only propose groups to compare: every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import components, store
from cartwheel.llm.hashing import slices
from cartwheel.llm.shingles import band_keys, shingle_sets, superminhash

#: With 40 bands of 5 slots, two sets of similarity 0.8 share no band with probability 1.3e-7.
BANDS, ROWS = 40, 5
#: Texts compared at once in a task: at most two blocks of this many.
BLOCK = 512
#: Bytes of text whose signatures are computed together.
SIGNED = 1 << 22


def _sign(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SIGNED):
            sets = [s for part in slices([batch], "text") for s in shingle_sets(part["text"], width)]
            keys = band_keys(superminhash(sets, BANDS * ROWS), BANDS).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["digest"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([k if len(s) else [] for k, s in zip(keys, sets)], pa.list_(pa.int64())),
                ],
                ["doc_id", "digest", "n_shingles", "set_key", "bands"],
            )

    return run


def similar(sets: list[np.ndarray], percent: int, columns: int = 8192) -> np.ndarray:
    """Which pairs of sets have `100 * intersection >= percent * union`, as a matrix.

    Intersections are counted on the elements that at least two sets hold,
    `columns` of them at a time.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    same = elements[1:] == elements[:-1]
    shared = np.r_[False, same] | np.r_[same, False]
    column = np.cumsum(np.r_[True, ~same])[shared]
    column, owner = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1 if len(column) else column, owner[shared]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        part = slice(*np.searchsorted(column, [first, first + columns]))
        held = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - first)), np.float32)
        held[owner[part], column[part] - first] = 1
        common += (held @ held.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _spanning_links(linked: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each connected set of rows of the matrix, links from one node to all others."""
    open_rows = np.ones(len(nodes), bool)
    for root in range(len(nodes)):
        if open_rows[root]:
            open_rows[root], front = False, np.array([root])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & open_rows)
                open_rows[front] = False
                yield from ((int(nodes[root]), int(nodes[i])) for i in front)


def _confirm(width: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the texts of each (leader, i, j) group; groups arrive as sorted runs of rows."""

    def links(nodes: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        if len(sets) > 1:
            yield from _spanning_links(similar(sets, percent), nodes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, np.empty(0, np.int64), []
        for batch in slices(batches, "text"):
            found = []
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("leader", "i", "j")], axis=1)
            new_nodes, new_sets = batch["node"].to_numpy(zero_copy_only=False), shingle_sets(batch["text"], width)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, stop in zip(starts[:-1], starts[1:]):
                if key != tuple(keys[start]):
                    found += links(nodes, sets)
                    key, nodes, sets = tuple(keys[start]), np.empty(0, np.int64), []
                nodes, sets = np.r_[nodes, new_nodes[start:stop]], sets + new_sets[start:stop]
            yield _pairs(found)
        yield _pairs(list(links(nodes, sets)))

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """`doc_id`, `digest` of the text and `n_shingles` of each row, and the `first` document of its group.

    `first` holds the smallest doc_id and digest of the group; it is null for rows that link with nothing.

    Equal sets are merged first, so any number of exact copies is one node.
    Each band bucket names its smallest node as leader. The texts that share a
    leader are compared with each other, in blocks, and only spanning links
    leave the task, so large groups never turn into pairs.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"),
        "text",
    )
    signed = store(
        texts.mapInArrow(
            _sign(width), "doc_id long, digest binary, n_shingles long, set_key binary, bands array<long>"
        )
    )
    # Nodes are numbered, since different texts may share a doc_id; storing them fixes the numbers.
    classes = store(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "digest", "bands")).alias("r"))
        .select("set_key", F.monotonically_increasing_id().alias("node"), "r.doc_id", "r.digest", "r.bands")
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    members = banded.join(buckets.where("leader < last").drop("last"), "band").select("leader", "node").distinct()
    members = store(members)
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    units = (
        members.join(blocks, "leader")
        .select("leader", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("leader", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    wanted = members.select("node").distinct().join(classes.select("node", "doc_id", "digest"), "node")
    bodies = texts.join(wanted, ["doc_id", "digest"]).select("node", "text").dropDuplicates(["node"])
    links = (
        units.join(bodies, "node")
        .repartition("leader", "i", "j")
        .sortWithinPartitions("leader", "i", "j")
        .select("leader", "i", "j", "node", "text")
        .mapInArrow(_confirm(width, percent), "a long, b long")
    )
    labels = classes.select("set_key", "node", F.struct("doc_id", "digest").alias("own")).join(components(links), "node", "left")
    labels = store(labels.withColumn("component", F.coalesce("component", "node")))
    first = labels.groupBy("component").agg(F.min("own").alias("first"), F.count("*").alias("nodes"))
    labels = labels.join(first.where("nodes > 1"), "component", "left")
    labels = labels.select("set_key", F.coalesce("first", "own").alias("first"))
    return signed.join(labels, "set_key", "left").select("doc_id", "digest", "n_shingles", "first")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by `percent` or more.

    Returns one row per row of `docs`: `doc_id`, `n_shingles` (size of its
    set), `component_id` (smallest doc_id reachable over links, itself
    included) and `kept` (whether the row is that document). Only `doc_id` and
    `text` are read, so other columns do not matter.

    Shingles are `width` consecutive words, A-Z lower-cased; a shorter text is
    one shingle. Null texts and texts without words have an empty set and link
    with nothing. A row without a doc_id takes no part: its component is null
    and it is kept. Repeated rows get the same result. Where rows share a
    doc_id but not a text, each row is judged by its own text. An empty table
    gives an empty result.
    """
    named = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
    return (
        _grouped(docs, width, percent)
        .select("doc_id", "n_shingles", named.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates of an earlier one; columns stay as they are.

    Of rows that share a doc_id and a text one is kept, and of texts that share
    a doc_id each is judged on its own; rows without a doc_id all stay.
    """
    alone = F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "digest"))
    kept = _grouped(docs, width, percent).where(F.col("doc_id").isNotNull() & alone).select("doc_id", "digest").distinct()
    rows = docs.select(
        F.struct(*docs.columns).alias("document"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"),
    )
    named = rows.join(kept, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    return named.select("document.*").unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)
