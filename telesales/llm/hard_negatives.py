"""Hard negatives for contrastive training: rows of another label that score almost as well as a positive.

An anchor's positives are its nearest rows of the same label.  The negatives
of a positive are the best rows of other labels that score no more than the
positive and at least a given share of it.  The windows of an anchor's
positives overlap, so they are not searched one by one: the positives' scores
cut the range of scores into slots that don't overlap.  Every task keeps the
best few rows of each slot for each anchor, these are merged across tasks, and
the answer for a positive is the best of its own slot and all slots below it.

Anchors and vectors meet in blocks, whose scores are matrix products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesales.llm.stored import Stored

ANCHOR_BLOCK = 8192
VECTOR_BLOCK = 16384
AT_ONCE = 256  # anchors scored at a time, so that a block's scores stay small


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest finite scores; of equal ones those that come first."""
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > bar)
        found = np.concatenate([above, np.flatnonzero(scores == bar)[: k - len(above)]])
    else:
        found = np.arange(len(scores))
    return found[np.isfinite(scores[found])]


def _meet(anchors: DataFrame, vectors: DataFrame, keys: list[str], pick: Callable, added: tuple[str, ...] = ()) -> DataFrame:
    """What ``pick`` keeps of every block of ``vectors`` for every block of ``anchors`` that agrees on ``keys``.

    ``pick`` gets the scores of a few anchors with all vectors of a block, in
    order of vec_id, and both tables; it returns the rows it keeps.
    """
    many = anchors.count() // ANCHOR_BLOCK + 1
    blocks = vectors.count() // VECTOR_BLOCK + 1
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Both sides may come from one table; new names keep their columns apart.
    left = anchors.toDF(*anchors.columns).withColumn("_a", spread(many)).withColumn("_v", every(blocks))
    right = vectors.withColumn("_v", spread(blocks)).withColumn("_a", every(many))
    names = ["anchor_id", *added, "vec_id", "score"]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id")
            data = _matrix(held).T
            for first in range(0, asked.num_rows, AT_ONCE):
                few = asked.slice(first, AT_ONCE)
                rows += pick(_matrix(few) @ data, few, held)
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    keys = [*keys, "length", "_a", "_v"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, ", ".join(f"{name} long" for name in names))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` holds vec_id, label and vector, an array of whole numbers as
    doubles; scores are inner products, exact while they stay under 2**53.
    Positives are the ``positives`` best other rows of the anchor's label, and
    each gets up to ``negatives`` rows of other labels that score at least
    ``least_percent`` percent of its score and no more than it.  Higher scores
    come first, then smaller vec_id.  Rows without vec_id, label or vector, or
    with a null or infinite component, take no part; rows that repeat a vec_id
    count once; vectors of different lengths are never compared.
    """
    stored = Stored(vectors.sparkSession, "hard-negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    usable = usable.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", F.size("vector").alias("length"), is_anchor.alias("_asked")
    )
    usable = stored.keep(usable.dropDuplicates(["vec_id"]))
    anchors, usable = usable.where("_asked").drop("_asked"), usable.drop("_asked")

    def same_label(scores: np.ndarray, asked: pa.Table, held: pa.Table) -> list[tuple]:
        ids, rows = held["vec_id"].to_numpy(), []
        for own, anchor in zip(scores, asked["vec_id"].to_pylist()):
            own[ids == anchor] = -np.inf
            rows += [(anchor, int(ids[i]), int(own[i])) for i in best(own, positives)]
        return rows

    # All rows met here have the anchor's label, so the label is a key of the blocks.
    near = _meet(anchors, usable, ["label"], same_label)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("slot", F.row_number().over(order)).where(F.col("slot") <= positives)
    near = stored.keep(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "slot"))

    def slots(scores: np.ndarray, asked: pa.Table, held: pa.Table) -> list[tuple]:
        """The best rows of other labels in each slot; slot ``i`` ends at the i-th positive's score, that included."""
        ids, labels, rows = held["vec_id"].to_numpy(), held["label"].to_numpy(), []
        for own, anchor, label, limits in zip(scores, *(asked[c].to_pylist() for c in ("vec_id", "label", "limits"))):
            own[(labels == label) | (own > limits[0]) | (own * 100 < limits[-1] * least_percent)] = -np.inf
            for slot, high in enumerate(limits, 1):
                low = limits[slot] if slot < len(limits) else -np.inf
                inside = np.flatnonzero((own <= high) & (own > low))
                rows += [(anchor, slot, int(ids[i]), int(own[i])) for i in inside[best(own[inside], negatives)]]
        return rows

    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))
    asked = anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _meet(asked, usable, [], slots, ("from_slot",))
    order = Window.partitionBy("anchor_id", "from_slot").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= negatives)

    # At most positives x negatives rows an anchor are left.
    windows = near.join(found, "anchor_id").where("from_slot >= slot")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    windows = windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return windows.where(F.col("score") * 100 >= F.col("positive_score") * least_percent).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
