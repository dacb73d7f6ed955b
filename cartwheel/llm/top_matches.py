"""Exact search for the vectors with the highest inner products.

Vectors are kept by dimension, not by row. Scores grow block by block of
dimensions, and after each block the candidates that can no longer reach the
best ones are dropped: the rest of an inner product is at most the product of
the remaining lengths of both vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.graph import store

#: Vectors in a block, and queries in a group; a task holds one of each.
BLOCK, QUERIES = 4096, 512
DIMENSIONS = 16


def best_of_block(queries: np.ndarray, columns: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the columns that can be among its `k` best of this block.

    `columns` holds one vector per column. Both hold whole numbers small enough
    that float64 sums are exact. The `k` best after the first block of dimensions
    are scored in full; the least of them is the score to reach.
    """
    starts = range(0, len(columns), DIMENSIONS)
    squares = np.vstack([(columns[s : s + DIMENSIONS] ** 2).sum(axis=0) for s in starts])
    remaining = np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1][1:], np.zeros(columns.shape[1])]))
    first = queries[:, :DIMENSIONS] @ columns[:DIMENSIONS]
    result = []
    for query, scores in zip(queries, first):
        alive = np.arange(columns.shape[1])
        if len(alive) > k:
            seeds = np.argpartition(-scores, k - 1)[:k]
            reach = (query @ columns[:, seeds]).min()
            for block, start in enumerate(starts):
                if block:
                    scores = scores + query[start : start + DIMENSIONS] @ columns[start : start + DIMENSIONS, alive]
                mass = np.sqrt((query[start + DIMENSIONS :] ** 2).sum())
                possible = scores + mass * remaining[block, alive] * (1 + 1e-9) >= reach
                if not possible.all():
                    alive, scores = alive[possible], scores[possible]
        result.append(alive)
    return result


def _search(k: int, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("query_ids", "queries", "ids", "vectors")))
            for query_ids, queries, ids, vectors in rows:
                ids = np.frombuffer(ids, np.int64)
                columns = np.ascontiguousarray(np.frombuffer(vectors, np.float64).reshape(len(ids), size).T)
                queries = np.frombuffer(queries, np.float64).reshape(-1, size)
                own = int(np.unique(ids, return_counts=True)[1].max())  # rows that a query may have to leave out
                found = []
                for query_id, query, alive in zip(
                    np.frombuffer(query_ids, np.int64), queries, best_of_block(queries, columns, k + own)
                ):
                    alive = alive[ids[alive] != query_id]
                    scores = query @ columns[:, alive]
                    order = np.lexsort((ids[alive], -scores))[:k]
                    found.append((np.full(len(order), query_id), ids[alive][order], scores[order].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"]
                )

    return run


def _packed(vectors: DataFrame, group: Column, names: tuple[str, str], size: int) -> DataFrame:
    """One row per group: the ids and the vectors of its rows as two byte strings."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy().astype(np.int64)
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return pa.table({"part": [key[0].as_py()], names[0]: [ids.tobytes()], names[1]: [flat.tobytes()]})

    schema = f"part long, {names[0]} binary, {names[1]} binary"
    return vectors.withColumn("part", group).groupBy("part").applyInArrow(run, schema)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The `k` rows with the highest inner products for each query row.

    `vectors` has `vec_id` and `embedding`; components become
    `floor(scale * x)` and scores are whole numbers, ties going to the smaller
    vec_id. Every row is a candidate, except for the queries of its own vec_id.
    Returns `query_id`, `rank` (from 1), `vec_id` and `score`.

    Vectors that are null or empty, hold null or non-finite components, or have
    another dimension than most, take no part, nor do rows without a vec_id.
    Repeated rows count once. An empty table gives an empty result.

    Each group of queries meets each block of vectors once, in a task that
    holds just those two; only `k` rows per query leave it.
    """
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = store(
        vectors.where(usable & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct()
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("q"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    empty = "query_id long, rank int, vec_id long, score long"
    if not usual or not usual.q:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == usual["size"])
    groups, blocks = -(-usual.q // QUERIES), -(-usual.n // BLOCK)
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    queries = _packed(rows.where("asks"), part(groups), ("query_ids", "queries"), usual["size"])
    candidates = _packed(rows, part(blocks), ("ids", "vectors"), usual["size"])
    met = candidates.withColumnRenamed("part", "block").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>"))
    )
    found = (
        met.join(queries, "part")
        .select("query_ids", "queries", "ids", "vectors")
        .mapInArrow(_search(k, usual["size"]), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return top_matches(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
