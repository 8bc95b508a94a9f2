"""Connected components of a graph held as a table of links, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitwise.session import work_dir


# The links of a node are dealt to so many tasks.
PARTS = 16


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them (or on the node, if smaller).

    With ``larger_only`` only the neighbours above the node move; otherwise the node itself and
    those below it. Alternating the two keeps connectivity and ends in one star per component.
    The minimum is pre-aggregated and then sent to all parts of a node's links, so a hub with very
    many links burdens no single task.
    """
    if larger_only:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("peer")).union(links.select("b", "a"))
    else:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer"))
    least = near.groupBy("node").agg(F.min("peer").alias("low")).select("node", F.least("node", "low").alias("low"))
    part = F.pmod(F.xxhash64("peer"), F.lit(PARTS))
    everywhere = least.withColumn("part", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")))
    joined = near.withColumn("part", part).join(everywhere, ["node", "part"])
    if larger_only:
        moved = joined.where("peer > node").select(F.col("peer").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("peer").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links are undirected; loops and repeats are ignored, and an end that is null makes no link.
    Nodes without a link are not listed. Every round is checkpointed in the shared folder.
    """
    work_dir(links.sparkSession)
    state = links.where("a != b").distinct().checkpoint()
    seen = None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
        state = _towards_minimum(_towards_minimum(state, True), False).checkpoint()
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
