"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.relational import join_key_totals
from cartwheel.session import shared_dir


def store(frame: DataFrame) -> DataFrame:
    """Compute a table once into the cluster's shared checkpoint folder."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return frame.checkpoint()


#: Nodes with more than this share of all links are joined without gathering their links in one task.
HUB = 1 / 1000


def _link_to_smallest(links: DataFrame, upward: bool, count: int) -> DataFrame:
    """Link neighbours of each node to the smallest among the node and its neighbours.

    `upward` moves the larger neighbours, otherwise the smaller ones and the
    node. `count` is the number of links.
    """
    if upward:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    least = least.select("a", F.least("a", "m").alias("m"), "n")
    joined = join_key_totals(links, least, "a", "n", max(1, int(HUB * count)))
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    `links` has columns `a` and `b` of one ordered type; direction, repeated
    links and self-links do not matter, links with a null end are ignored. Returns `node` and
    `component` for every node with a link to another one, except that the
    smallest node of each component has no row. An empty table gives an
    empty result.

    Large-star and small-star steps alternate until nothing moves: every node
    ends up linked to its component's smallest. Each step is an aggregate and
    a join. A node with very many links is pre-aggregated, and of these nodes
    there are so few that their smallest neighbours are sent to all tasks. The
    number of steps grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = store(links.distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        links = store(_link_to_smallest(links, upward=True, count=found[0]))
        links = store(_link_to_smallest(links, upward=False, count=found[0]))
