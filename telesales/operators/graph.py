"""Connected components of a bipartite graph.

Left nodes (e.g. employees) are linked through shared right nodes (e.g.
companies).  Each right node ties its left nodes to the smallest of them,
which leaves a graph of left nodes only.  Two steps then alternate: every node
ties its larger neighbours to the smallest node it knows, then its smaller
ones and itself.  Components shrink to stars around their smallest node in a
logarithmic number of rounds, long chains included (Kiveris et al.,
"Connected components in MapReduce and beyond", 2014).  All steps are grouped
minima and joins; each round is checkpointed to keep the plan short and
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns
from telesales.sources.storage import checkpoint_root


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node among it and them; ``links`` are (high, low)."""
    flipped = links.select(F.col("low").alias("high"), F.col("high").alias("low"))
    known = links.union(flipped) if larger else links
    known = known.toDF("node", "other")
    smallest = known.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    moved = known.where("other > node" if larger else "other < node").join(smallest, "node").select("other", "smallest")
    if not larger:
        moved = moved.union(smallest)
    return moved.toDF("high", "low").where("high != low").distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` for every left node of ``edges``; component = smallest linked left id."""
    require_columns(edges, left, right)
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    hubs = pairs.groupBy(right).agg(F.min(left).alias("low"))
    links = pairs.join(hubs, right).select(F.col(left).alias("high"), "low").where("high != low").distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _tie(_tie(links, larger=True), larger=False).checkpoint()
    nodes = pairs.select(left).distinct()
    return nodes.join(links, nodes[left] == links["high"], "left").select(left, F.coalesce("low", left).alias("component"))
