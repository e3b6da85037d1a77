"""Exact search of the highest inner products by reading sorted lists in step.

Each dimension's values form a list in sorted order.  All lists are read to
the same depth; a vector's unread components are then no better than the last
value read, which bounds its score from above, and no worse than the list's
end, which bounds it from below.  Vectors whose upper bound is under the
k-th highest lower bound drop out; reading goes deeper until few are left,
whose scores are then worked out in full.  No vector is ever looked up while
the lists are read.

Queries and vectors meet in blocks.  Within a pair of blocks the bounds of
all vectors for all queries are matrix products over the values read so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 512
VECTOR_BLOCK = 8192

# Shares of the lists read before the bounds are compared.
DEPTHS = (0.25, 0.5, 0.75)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = pc.list_flatten(table["vector"]).to_numpy()
    return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query, vector, score)`` of the ``k`` best vectors of a block for each query, ties to the smaller id."""
    n = len(vectors)
    lists = np.sort(vectors, axis=0)  # ascending; queries with a negative component read from the low end
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    alive = query_ids[:, None] != ids[None, :]
    for depth in DEPTHS if n > 4 * k else ():
        read = int(n * depth)
        high, low = lists[n - read], lists[read - 1]
        worst = up @ lists[0] + down @ lists[-1]
        seen_high, seen_low = vectors >= high, vectors <= low
        upper = up @ np.maximum(vectors, high).T + down @ np.minimum(vectors, low).T
        # Seen components count in full, the others as the worst value of their list.
        lower = up @ np.where(seen_high, vectors - lists[0], 0).T + down @ np.where(seen_low, vectors - lists[-1], 0).T + worst[:, None]
        lower[~alive] = -np.inf
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        alive &= upper >= bar[:, None]
        if alive.sum() <= 4 * k * len(queries):
            break
    found = []
    if alive.sum() > 0.05 * alive.size:
        scores = np.where(alive, queries @ vectors.T, -np.inf)
        if n > k:
            alive &= scores >= np.partition(scores, n - k, axis=1)[:, n - k][:, None]
    for q, own in enumerate(alive):
        left = np.flatnonzero(own)
        exact = vectors[left] @ queries[q]
        for i in np.lexsort((ids[left], -exact))[:k]:
            found.append((int(query_ids[q]), int(ids[left[i]]), int(exact[i])))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds vec_id and vector, an array of whole numbers as doubles
    (exact while scores stay under 2**53).  Rows take no part if vec_id or the
    vector is null or empty, holds a null or a value that isn't finite.  Ties go to the smaller
    vec_id.  Rows that repeat a vec_id count once.  Vectors of different
    lengths are never compared.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).withColumn("_asked", is_query)
    usable = usable.select(F.col("vec_id").cast("long").alias("id"), "vector", F.size("vector").alias("length"), "_asked").dropDuplicates(["id"])
    n, asked = usable.agg(F.count("*"), F.count_if("_asked")).first()
    vector_blocks, query_blocks = n // VECTOR_BLOCK + 1, asked // QUERY_BLOCK + 1
    spread = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    found = usable.select("id", "vector", "length", spread(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    queries = usable.where("_asked").select("id", "vector", "length", spread(query_blocks).alias("q"), every(vector_blocks).alias("v"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            (query_ids, asked), (ids, held) = _matrix(left), _matrix(right)
            rows = best_of_block(asked, query_ids, held, ids, k)
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["length", "v", "q"]
    best = queries.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
