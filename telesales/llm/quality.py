"""Document quality by pairwise ranking (Bradley-Terry).

Each document has a strength, linear in its byte n-grams; a document of good
quality beats a poor one with a probability that is the logistic function of
the difference of their strengths.  The weights minimise the logistic loss on
the feature differences of such pairs.  All labelled documents are dealt into
groups of bounded size that are fitted side by side; the model is the mean of
their weights.  The cut between good and poor is the quantile of all training
strengths at the share of poor documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.llm import grams

# Labelled texts that are fitted together, about; their features take 16 KB each.
GROUP_TEXTS = 2000
CUT_SCORE = 0.3
BINS = 10_000  # of training strengths, to find the cut


class QualityModel(NamedTuple):
    weights: np.ndarray
    cut: float  # the strength that gets the score CUT_SCORE
    spread: float  # the strength difference that counts as one logistic unit


def fit_strengths(good: np.ndarray, poor: np.ndarray, rounds: int = 200, pairs: int = 4096, penalty: float = 1e-3) -> np.ndarray:
    """Weights that rank ``good`` rows above ``poor`` ones: the mean over all rounds, each of which draws new pairs."""
    draw = np.random.default_rng(7)
    scale = float(np.vstack([good, poor]).std(0).max()) or 1.0
    good, poor = good / np.float32(scale), poor / np.float32(scale)
    w, first, second, total = np.zeros(good.shape[1], np.float32), 0.0, 0.0, np.zeros(good.shape[1])
    for i in range(1, rounds + 1):
        winners, losers = draw.integers(len(good), size=pairs), draw.integers(len(poor), size=pairs)
        lead = np.clip((good @ w)[winners] - (poor @ w)[losers], -60, 60)
        lost = 1 / (1 + np.exp(lead)) / pairs  # how far each pair is from a sure win
        pull = np.bincount(winners, lost, len(good)).astype(np.float32) @ good - np.bincount(losers, lost, len(poor)).astype(np.float32) @ poor
        gradient = penalty * w - pull
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        w = w - 0.05 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
        w = w.astype(np.float32)
        total += w
    return total / rounds / scale


def fit_groups(labelled: DataFrame, groups: int) -> np.ndarray | None:
    """The mean weights of ``groups`` fits that share all rows of ``labelled`` (doc_id, text, quality).

    A group without both good and poor texts has no pairs to learn from.  None if there are no pairs at all.
    """

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        x, good = grams.table_features(rows, grams.AS_WRITTEN), rows["quality"].to_numpy() == 1
        found = [fit_strengths(x[good], x[~good])] if 0 < good.sum() < len(good) else []
        return pa.table({"weights": pa.array(found, pa.list_(pa.float64()))})

    place = F.xxhash64("doc_id")
    dealt = labelled.select(F.pmod(place, F.lit(groups)).alias("group"), place.alias("place"), "text", "quality")
    fits = dealt.groupBy("group").applyInArrow(learn, "weights array<double>")
    means = fits.select(F.posexplode("weights").alias("slot", "weight")).groupBy("slot").agg(F.avg("weight")).collect()
    return np.array([weight for _, weight in sorted(means)]) if means else None


def quantile(values: DataFrame, column: str, share: float) -> float:
    """The middle between the values on both sides of the quantile at ``share``, to a ten-thousandth of their range."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low == high:
        return low
    place = F.floor((F.col(column) - low) / (high - low) * BINS)
    bins = sorted(values.groupBy(place).agg(F.min(column), F.max(column), F.count("*")).collect())
    at = min(int(np.searchsorted(np.cumsum([b[3] for b in bins]), share * sum(b[3] for b in bins))), len(bins) - 2)
    return (bins[at][2] + bins[at + 1][1]) / 2


def fit(documents: DataFrame, labels: DataFrame, group_texts: int = GROUP_TEXTS) -> QualityModel:
    """Learn from all ``documents`` (doc_id, text) that have a quality of 0 or 1 in ``labels``."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    count, share = known.agg(F.count("*"), F.avg(1 - F.col("quality"))).first()
    texts = documents.select("doc_id", "text").where(F.col("text") != "")
    # Labels grow with the documents, so they aren't broadcast.
    w = fit_groups(texts.join(known.hint("merge"), "doc_id"), -(-count // group_texts)) if count else None
    if w is None:
        # Nothing to compare: every text gets the middle score.
        return QualityModel(np.zeros(grams.SLOTS), -1.0, 1.0)
    strengths = grams.scores(texts, w[:, None], grams.AS_WRITTEN).select("doc_id", F.col("_scores")[0].alias("strength"))
    return QualityModel(w, quantile(strengths.join(known, "doc_id"), "strength", share), 1.0)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``text`` replaced by ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1).

    Null and empty texts have no n-grams; they score as a strength of zero.
    """
    kept = [c for c in documents.columns if c != "text"]
    scored = grams.scores(documents, model.weights[:, None], grams.AS_WRITTEN)
    lift = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
    above = (F.col("_scores")[0] - model.cut) / model.spread + lift
    scored = scored.select(*kept, (1 / (1 + F.exp(-above))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))
