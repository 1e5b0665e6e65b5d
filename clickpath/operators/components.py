"""Connected components of an edge table by alternating star steps.

Each round first links every node's larger neighbours to its smallest
neighbour, then every node's smaller neighbours and itself to the smallest of
them. Distances shrink by a constant factor, so a chain of n nodes needs about
log n rounds. A round is two grouped minimums (combined map-side), each joined
back to the edges; a node with very many neighbours is spread over several tasks.
Its edges are checkpointed to the shared folder, so a lost executor only
costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.scans import with_key_summary
from clickpath.runtime import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node of edges: node and component, its component's smallest node.

    left and right are columns of one comparable type; direction, repeats and
    self-loops don't matter. A pair with a NULL end links nothing; its other
    end is still a node.
    """
    ends = materialize(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).distinct())
    nodes = ends.select(F.col("u").alias("node")).union(ends.select("v")).where(F.col("node").isNotNull()).distinct()
    links = ends.where(F.col("u") != F.col("v"))
    before = None
    while True:
        links = materialize(_small_star(_large_star(links)))
        now = links.agg(
            F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")
        ).first()
        if now == before:
            break
        before = now
    return nodes.join(links, nodes.node == links.u, "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _with_smallest(links: DataFrame) -> DataFrame:
    """Adds low, the smallest of u and its neighbours v."""
    return with_key_summary(links, ["u"], [F.min("v").alias("low")], "v").withColumn("low", F.least("u", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    joined = _with_smallest(links.union(links.select("v", "u"))).where(F.col("v") > F.col("u"))
    return joined.select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; links point from larger to smaller."""
    ends = F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")), F.struct("u", F.col("low").alias("v"))))
    return _with_smallest(links).select(ends).where(F.col("u") != F.col("v")).distinct()
