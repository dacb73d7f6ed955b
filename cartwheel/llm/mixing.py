"""Mixing sources to target weights with hash thresholds.

Which documents a source gives follows from a hash of each document, so a
rerun takes the same ones and nothing is sorted. The threshold that meets a
word budget is found in a histogram of the hashes; only the bucket at the
boundary is looked at more closely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.graph import store
from cartwheel.llm.text import words

WEIGHTS = (5, 2, 1)
#: Hashes have 60 bits, read 12 at a time: five levels of 4,096 buckets.
DRAW_BITS, LEVEL_BITS = 60, 12
#: Searches for further documents stop at this share of a source's target.
TOLERANCE = 0.001
PLAN = "source string, source_size long, target double, whole int, takes array<struct<low: long, high: long, size: long>>"


def fill_targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = 3) -> list[float]:
    """Share out the sum of `sizes` by weight, at most `repeats` times its size to each source.

    What a full source leaves is shared among the others by weight, until none is above its limit.
    """
    targets, open_sources, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        unit = rest / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] >= repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        rest -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def _draw(docs: DataFrame) -> Column:
    """A document's hash; rows equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DRAW_BITS)


def _boundary(sized: DataFrame, wanted: dict[str | None, tuple[int, int, float]]) -> dict[str | None, tuple[int, int]]:
    """For each source, the hash below which its documents hold at most `budget` words, and their words.

    `wanted` has the lowest hash, the largest size that a document may have, and the budget.
    """
    spark = sized.sparkSession
    state = {s: (0, 0) for s in wanted}  # the boundary bucket's number, and the words before it
    result: dict[str | None, tuple[int, int]] = {}
    for left in range(DRAW_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        rows = [(s, *wanted[s], *state[s]) for s in wanted if s not in result]
        if not rows:
            break
        table = spark.createDataFrame(rows, "s string, low long, most long, budget double, bucket long, before long")
        inside = F.shiftright("draw", left + LEVEL_BITS) == F.col("bucket")
        counts = (
            sized.join(table, F.col("source").eqNullSafe(F.col("s")) & inside)
            .where("draw >= low and size <= most and size > 0")
            .groupBy("s", "budget", "before", F.shiftright("draw", left).alias("part"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        )
        summed = counts.withColumn("upto", F.col("before") + F.sum("words").over(Window.partitionBy("s").orderBy("part")))
        crossing = summed.where("upto > budget").groupBy("s").agg(F.min(F.struct("part", "upto", "words", "docs")).alias("c"))
        found = {r.s: r.c for r in crossing.collect()}  # one row per source
        for s, *_ in rows:
            if s not in found:  # everything fits
                result[s] = (1 << DRAW_BITS, -1)
            else:
                c = found[s]
                state[s] = (c.part, c.upto - c.words)
                if c.docs == 1 or left == 0:
                    result[s] = (c.part << left, c.upto - c.words)
    return result


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = 3) -> DataFrame:
    """How much each source gives: one row per source of `sized` (`source`, `size`, `draw`).

    Sources in code point order, null last, take the weights in turn. The
    driver holds one row per source, as it does the weights. Returns
    `source_size`, `target`, `whole` (times that every document is taken) and
    `takes`: documents with a hash from `low` to below `high` and at most
    `size` words are taken once more. The first range ends before the document
    that would exceed the target; up to two more fill the gap with smaller ones.
    """
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], repeats)
    whole = {s: min(repeats, int(t // sizes[s])) if sizes[s] else 0 for s, t in zip(names, targets)}
    gap = {s: t - whole[s] * sizes[s] for s, t in zip(names, targets)}
    wanted = {s: (0, max(sizes.values()), gap[s]) for s in names if gap[s] > TOLERANCE * sizes[s]}
    takes: dict[str | None, list] = {s: [] for s in names}
    for _ in range(3):
        found = _boundary(sized, wanted) if wanted else {}
        following = {}
        for s, (high, taken) in found.items():
            low, most, budget = wanted[s]
            takes[s].append((low, high, most))
            if taken >= 0 and budget - taken > TOLERANCE * sizes[s]:
                following[s] = (high, int(budget - taken), budget - taken)
        wanted = following
    rows = [(s, sizes[s], t, whole[s], takes[s]) for s, t in zip(names, targets)]
    return sized.sparkSession.createDataFrame(rows, PLAN)


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    more = F.exists("takes", lambda x: (F.col("draw") >= x.low) & (F.col("draw") < x.high) & (F.col("size") <= x["size"]))
    plan = plan.withColumnRenamed("source", "_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.when(F.col("size") > 0, F.col("whole") + more.cast("int")).otherwise(F.lit(0))
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The documents of a mix, each as often as the mix takes it; columns stay as they are.

    Sizes are words; documents without words are not taken. Rows equal in id
    and text are taken together. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "text", "source")
    sized = sized.select("source", F.size(words(F.col("text"))).cast("long").alias("size"), _draw(docs).alias("draw"))
    plan = mixing_plan(store(sized), weights).withColumnRenamed("source", "mix_source")
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col("source"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        _draw(docs).alias("draw"),
    )
    taken = _with_copies(rows, plan.withColumnRenamed("mix_source", "source"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, in words, repeats counted."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    sized = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size, _draw(docs).alias("draw")))
    return _with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
