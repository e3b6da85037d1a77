"""Hard negatives against all scores, on made-up vectors with ties, copies and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telesales.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, score long, slot int"


def _brute(rows, anchors, k, least):
    ids, labels, vectors = (np.array(x) for x in zip(*rows))
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = (vectors @ vectors[a]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            near = [i for i in order if labels[i] != labels[a] and least * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:k], 1)}
    return out


@pytest.mark.parametrize("blocks", [(8192, 16384), (7, 30)])
def test_every_window_matches_all_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", blocks[1])
    draw = np.random.default_rng(1)
    rows = [(i, int(draw.integers(3)), draw.integers(-3, 6, 4).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, [5.0, 5.0, 5.0, 5.0]) for i in range(100)]  # one large group of copies
    odd = [(900, None, [1.0] * 4), (901, 1, None), (902, 1, [None] * 4), (903, 1, [float("inf")] * 4), (None, 1, [1.0] * 4), (904, 9, [1.0]), (905, 1, [])]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows + rows[:5] + odd], SCHEMA).repartition(3)
    got = {tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=4, negatives=4).collect()}
    assert got == _brute(rows, range(0, 400, 10), 4, 80)
    assert len(got) > 300


def test_ties_at_the_last_place_go_to_those_that_come_first():
    scores = np.array([1.0, 3.0, 2.0, 2.0, -np.inf, 2.0])
    assert sorted(hard_negatives.best(scores, 3).tolist()) == [1, 2, 3]
    assert sorted(hard_negatives.best(scores, 9).tolist()) == [0, 1, 2, 3, 5]


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], 1, 1)], SCHEMA)
    assert hard_negatives.mine(one, F.lit(False)).count() == 0
