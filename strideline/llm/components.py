"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.llm.storage import saved


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` every node passes its minimum to its larger neighbours,
    otherwise to its smaller neighbours and itself. Alternating the two keeps
    components intact and ends in one star around each smallest node.
    """
    both = edges.union(edges.select("b", "a")) if larger_only else edges
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(lowest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of long node ids. Returns (id, component) for every
    node that has a link; nodes without one are left out. NULL ends are ignored.
    """
    edges = links.toDF("x", "y").where("x <> y")
    edges = saved(edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    state = None
    while True:
        edges = saved(_toward_minimum(_toward_minimum(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
