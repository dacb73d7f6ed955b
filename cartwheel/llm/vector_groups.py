"""Groups of near-identical embedding vectors.

Spherical k-means deals the vectors out to cells, and cosines are computed in
blocks within the cells. A vector near the border of its cell is also shown to
the cells across that border, so that few pairs are missed there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import components, store
from cartwheel.llm.vectors import is_usable, matrix, sums_by_label, usual_length
from cartwheel.operators.relational import join_key_totals

#: Rounds in which the centres of the cells are averaged anew.
ROUNDS = 4
#: Vectors on either side of a comparison that a task makes at once.
BLOCK = 4096
#: Unit vectors are added up in whole numbers, as multiples of this fraction.
UNIT = 2.0**-20


def _lengths_of_one(vectors: np.ndarray) -> np.ndarray:
    """The rows divided by their lengths, in double precision and safe for huge and tiny components."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    rows = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return _lengths_of_one(np.stack(rows)) if rows else np.empty((0, 1))


def _packed(vectors: DataFrame, length: int, kind: type) -> DataFrame:
    """Vectors as byte strings, and in `node` the digest that equal ones share; null vectors stay null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["embedding"].drop_null(), length).astype(kind) + kind(0)  # no negative zeros
            packed = iter([row.tobytes() for row in rows])
            column = [next(packed) if known else None for known in batch["embedding"].is_valid().to_pylist()]
            nodes = [p and xxhash.xxh3_128_digest(p) for p in column]
            made = [batch["vec_id"], pa.array(nodes, pa.binary()), pa.array(column, pa.binary())]
            yield pa.RecordBatch.from_arrays(made, ["vec_id", "node", "vector"])

    return vectors.mapInArrow(run, "vec_id long, node binary, vector binary")


def fit_centres(nodes: DataFrame, count: int, kind: type, least: float) -> np.ndarray:
    """Centres of at most `count` cells by spherical k-means over all rows.

    The first centres are the vectors with the smallest digests, which is a
    fair draw. Those within the similarity `least` of an earlier one are left out, so that a
    large group of near copies gets one cell and not many.
    """
    drawn = nodes.orderBy("node").limit(count).select("vector").toArrow()
    centres = _unpacked(drawn["vector"], kind)
    new = [i for i in range(len(centres)) if not (centres[:i] @ centres[i] >= least).any()]
    centres = centres[new]
    for _ in range(ROUNDS):

        def nearest(batch: pa.RecordBatch, known: np.ndarray = centres) -> tuple[np.ndarray, np.ndarray]:
            rows = _unpacked(batch["vector"], kind)
            step = max(1, (1 << 22) // len(known))
            cells = [(rows[i : i + step] @ known.T).argmax(axis=1) for i in range(0, len(rows), step)]
            return np.concatenate([np.empty(0, np.int64), *cells]), np.rint(rows / UNIT).astype(np.int64)

        labels, _, sums = sums_by_label(nodes, centres.shape[1], nearest)
        moved = sums.any(axis=1)
        centres = centres.copy()
        centres[labels[moved]] = _lengths_of_one(sums[moved])
    return centres


def _placed(nodes: DataFrame, centres: np.ndarray, kind: type, least: float, reach: float) -> DataFrame:
    """Add each vector's `cell`, the `others` it is shown to, and whether it is in the `core` of its cell.

    Two linked vectors x and y are at most 2 s apart, with s = sin(angle / 2).
    If they lie in the cells of a and b, one of them is at most s |a - b|
    nearer to its own centre than to the other one. With `reach` 1 such vectors
    are shown to the other cell, and no pair is missed. Any two vectors within
    half the angle of their centre are linked: these are the core.
    """
    half, core = reach * np.sqrt((1 - least) / 2), np.sqrt((1 + least) / 2) + 1e-9

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unpacked(batch["vector"], kind)
            cells, cores, others = [], [], []
            step = max(1, (1 << 21) // len(centres))
            for start in range(0, len(rows), step):
                near = rows[start : start + step] @ centres.T
                cell = near.argmax(axis=1)
                own = near[np.arange(len(cell)), cell]
                apart = np.sqrt(np.maximum(0, 2 - 2 * centres[cell] @ centres.T))
                shown = own[:, None] - near <= half * apart
                shown[np.arange(len(cell)), cell] = False
                cells += cell.tolist()
                cores += (own >= core).tolist()
                others += [np.flatnonzero(s) for s in shown]
            made = [pa.array(cells, pa.int64()), pa.array(cores, pa.bool_()), pa.array(others, pa.list_(pa.int64()))]
            names = ["cell", "core", "others"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *names])

    kinds = ", ".join(f"{name} {kind_}" for name, kind_ in nodes.dtypes)
    return nodes.mapInArrow(run, f"{kinds}, cell long, core boolean, others array<long>")


def _spanning_links(hits: np.ndarray) -> Iterator[tuple[int, int, bool]]:
    """For each connected set of rows and columns, links from one row to all others: (row, other, is a column)."""
    rows, columns = hits.any(axis=1), hits.any(axis=0)
    for root in np.flatnonzero(rows).tolist():
        if rows[root]:
            rows[root], front = False, np.array([root])
            while len(front):
                reached = np.flatnonzero(hits[front].any(axis=0) & columns)
                columns[reached] = False
                front = np.flatnonzero(hits[:, reached].any(axis=1) & rows)
                rows[front] = False
                yield from ((root, i, True) for i in reached.tolist())
                yield from ((root, i, False) for i in front.tolist())


def _compare(kind: type, least: float):
    """Compare a block of a cell's vectors with a block of those that look for partners there.

    Returns links that connect what is connected (`a`, `b`), and for each node `a`
    how many vectors it is linked with (`n`). A pair of two cells that each
    see the other's vector counts in the lower cell alone.
    """
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("n", pa.int64())])

    def run(key: tuple, held: pa.Table, seeking: pa.Table) -> pa.Table:
        if not len(held) or not len(seeking):
            return schema.empty_table()
        cell = key[0].as_py()
        nodes, seekers = held["node"].to_pylist(), seeking["node"].to_pylist()
        vectors, wanted = _unpacked(held["vector"], kind), _unpacked(seeking["vector"], kind)
        hits = np.empty((len(wanted), len(vectors)), bool)
        for start in range(0, len(wanted), 512):
            hits[start : start + 512] = wanted[start : start + 512] @ vectors.T >= least
        place = {node: i for i, node in enumerate(nodes)}
        own = [(i, place[node]) for i, node in enumerate(seekers) if node in place]
        hits[tuple(np.array(own, np.int64).reshape(-1, 2).T)] = False

        homes, home = np.unique(seeking["home"].to_numpy(), return_inverse=True)
        others = held["others"].combine_chunks()
        seen = np.zeros((len(homes), len(vectors)), bool)
        cells, owner = others.flatten().to_numpy(), np.repeat(np.arange(len(vectors)), others.value_lengths())
        at = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
        again = (homes[at] == cells) & (cells < cell)
        seen[at[again], owner[again]] = True
        counted = hits & ~seen[home]
        of_seekers = counted @ held["weight"].to_numpy().astype(np.float64)
        visits = homes[home] != cell
        mutual = counted & (visits[:, None] | held["core"].to_numpy()[None, :])
        of_held = seeking["weight"].to_numpy().astype(np.float64) @ mutual

        links = [(seekers[a], nodes[b] if column else seekers[b], 0) for a, b, column in _spanning_links(hits)]
        found = [*zip(seekers, of_seekers.astype(np.int64).tolist()), *zip(nodes, of_held.astype(np.int64).tolist())]
        links += [(node, None, n) for node, n in found if n]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*links), schema.types)], schema=schema) if links else schema.empty_table()

    return run


def _found(placed: DataFrame, kind: type, least: float) -> DataFrame:
    """Links and link counts between all vectors that meet in a cell, except for pairs within one core."""
    cells = F.when(F.col("core"), F.col("others")).otherwise(F.array_append("others", F.col("cell")))
    seeking = placed.select(F.explode(cells), "cell", "node", "weight", "vector")
    seeking = seeking.toDF("cell", "home", "node", "weight", "vector")
    blocks = F.ceil(F.count("*") / BLOCK).cast("long")
    sizes = (
        placed.groupBy("cell")
        .agg(blocks.alias("parts"))
        .join(seeking.groupBy("cell").agg(blocks.alias("groups")), "cell")
    )
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1).cast("array<bigint>"))
    dealt = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    held = placed.join(sizes, "cell").withColumns({"i": dealt("parts"), "j": every("groups")})
    seeking = seeking.join(sizes, "cell").withColumns({"j": dealt("groups"), "i": every("parts")})
    unit = lambda frame: frame.drop("parts", "groups").groupBy("cell", "i", "j")
    return unit(held).cogroup(unit(seeking)).applyInArrow(_compare(kind, least), "a binary, b binary, n long")


def similar_vectors(vectors: DataFrame, least: float = 0.9, reach: float = 0.5) -> DataFrame:
    """Group vectors whose cosine is at least `least`.

    Returns one row per row of `vectors`: `vec_id`, `n_links` (other vectors
    linked with it directly), `component_id` (smallest vec_id reachable over
    links, itself included) and `kept` (whether the row is that vector). Only
    `vec_id` and `embedding` are read.

    Every link is confirmed by its cosine in double precision. `reach` says how
    far beyond the border of its cell a vector looks for partners: with 1 no
    link can be missed, with 0.5 only pairs whose difference points almost
    straight from one centre to the other, which in many dimensions is rare.

    Vectors that are null, empty or zero, hold null or non-finite components,
    or have another length than most link with nothing, and so do rows without
    a vec_id, whose component is null. Repeated rows count once and get the
    same result. An empty table gives an empty result.

    Equal vectors are merged first. The cells are as many as the square root
    of the number of vectors. Vectors in the core of a cell are all linked
    with each other, which is counted and not compared, so a large group of
    near copies does not turn into pairs.
    """
    kind = np.float32 if dict(vectors.dtypes)["embedding"] == "array<float>" else np.float64
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    fit = is_usable() & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    length, _ = usual_length(named.where(fit))
    taken = F.when(fit & (F.size("embedding") == length), F.col("embedding"))
    rows = store(_packed(named.select("vec_id", taken.alias("embedding")), max(length, 1), kind))
    alone = rows.where("node is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )

    copies = rows.where("node is not null").groupBy("node", "vec_id").agg(F.first("vector").alias("vector"))
    nodes = copies.groupBy("node").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector")
    )
    nodes = store(nodes)
    count = nodes.count()
    if not count:
        return alone.withColumn("kept", F.lit(True))
    centres = fit_centres(nodes, int(np.ceil(np.sqrt(count))), kind, least)
    placed = store(_placed(nodes, centres, kind, least, reach))

    core = placed.where("core").groupBy("cell").agg(F.min("node").alias("b"), F.sum("weight").alias("in_core"), F.count("*").alias("size"))
    cored = join_key_totals(placed.where("core").select("cell", "node", "weight"), core, "cell", "size")
    found = store(_found(placed, kind, least))
    links = found.where("b is not null").select("a", "b").unionByName(cored.select(F.col("node").alias("a"), "b"))
    counts = (
        found.where("b is null")
        .select(F.col("a").alias("node"), "n")
        .unionByName(cored.select("node", (F.col("in_core") - F.col("weight")).alias("n")))
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    named = nodes.select("node", "weight", "first_id").join(components(links), "node", "left")
    named = store(named.withColumn("component", F.coalesce("component", "node")).join(counts, "node", "left"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("size"))
    links_of = (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    judged = join_key_totals(named, smallest, "component", "size").select("node", "weight", links_of, "component_id")
    grouped = join_key_totals(rows.where("node is not null"), judged, "node", "weight")
    result = grouped.select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical vectors among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
