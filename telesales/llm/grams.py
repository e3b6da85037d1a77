"""Byte n-gram features of whole texts and linear scores over them.

A text's feature vector holds the share of its n-grams that hash to each
slot, so its length doesn't matter.  A linear model's score is then the mean
weight of the text's n-grams: scoring needs no feature vectors, only one
lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.llm import text
from telesales.llm.stored import with_fields

SLOTS = 4096
SIZES = (1, 3)

# Letters as they are (A-Z as a-z), digits alike, all else as one separator.
WORDS_ONLY = np.where(text.PUNCTUATION, 32, np.arange(256)).astype(np.uint8)
WORDS_ONLY[65:91] += 32
WORDS_ONLY[48:58] = 48
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def _slots(data: np.ndarray, size: int) -> np.ndarray:
    """The slot of the n-gram that starts at each byte."""
    n = max(len(data) - size + 1, 0)
    x = np.full(n, size, np.uint32)
    for i in range(size):
        x = x * np.uint32(0x01000193) ^ data[i : i + n]
    return ((x * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)).astype(np.intp)


def _pieces(block: text.Block, overlap: int, most: int = 1 << 16) -> Iterator[tuple[int, int, int]]:
    """``(text, first byte, end byte)`` runs of about ``most`` bytes, none crossing texts, each with ``overlap`` bytes of the next."""
    for i, (low, high) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
        for first in range(low, high, most):
            yield i, first, min(first + most + overlap, high)


def _shares(block: text.Block, folding: np.ndarray) -> np.ndarray:
    """A row of features per text of the block."""
    data = folding[block.data]
    counts = np.zeros((block.rows.num_rows, SLOTS), np.float32)
    for size in SIZES:
        for i, low, high in _pieces(block, size - 1):
            counts[i] += np.bincount(_slots(data[low:high], size), minlength=SLOTS)
    counts /= np.maximum(counts.sum(1, keepdims=True), 1)
    return counts


def table_features(rows: pa.Table, folding: np.ndarray) -> np.ndarray:
    """The features of each row's ``text``, for a table of bounded size."""
    return np.concatenate([_shares(block, folding) for block in text.blocks(rows.to_batches())])


def features(documents: DataFrame, folding: np.ndarray) -> DataFrame:
    """``documents`` with ``text`` replaced by ``features``, SLOTS float32 values as binary."""
    kept = [c for c in documents.columns if c != "text"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text.blocks(batches):
            vectors = pa.array([row.tobytes() for row in _shares(block, folding)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in kept), vectors], [*kept, "features"])

    return documents.select(*kept, "text").mapInArrow(count, with_fields(documents, "text", "features binary"))


def scores(documents: DataFrame, weights: np.ndarray, folding: np.ndarray, keep_text: bool = False) -> DataFrame:
    """``documents`` with ``text`` replaced by ``_scores``: per column of ``weights`` (SLOTS x models) the mean weight.

    With ``keep_text`` the text stays as well, as the last column before ``_scores``.
    """
    others = [c for c in documents.columns if c != "text"]
    kept = [*others, "text"] if keep_text else others
    shared = documents.sparkSession.sparkContext.broadcast(np.ascontiguousarray(weights.T, np.float32))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for block in text.blocks(batches):
            data, sizes = folding[block.data], np.diff(block.offsets)
            sums = np.zeros((block.rows.num_rows, len(models)))
            for size in SIZES:
                slots = _slots(data, size)
                # n-grams of one text only: those that start early enough in it
                runs = [(i, low, high - size + 1) for i, low, high in _pieces(block, size - 1) if high - low >= size]
                if not runs:
                    continue
                owner, lows, highs = np.array(runs).T
                bounds = np.minimum(np.stack([lows, highs], 1).ravel(), len(slots))
                for m, model in enumerate(models):
                    values = np.append(model[slots], np.float32(0))
                    sums[:, m] += np.bincount(owner, np.add.reduceat(values, bounds)[::2], len(sums))
            grams = np.maximum(sum(np.maximum(sizes - size + 1, 0) for size in SIZES), 1)
            flat = pa.array((sums / grams[:, None]).ravel())
            ends = pa.array(np.arange(0, len(flat) + 1, len(models), dtype=np.int32))
            out = pa.ListArray.from_arrays(ends, flat)
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in kept), out], [*kept, "_scores"])

    added = "text string, _scores array<double>" if keep_text else "_scores array<double>"
    return documents.select(*others, "text").mapInArrow(score, with_fields(documents, "text", added))


def collect_features(sample: DataFrame, folding: np.ndarray, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (a row each) and labels of a sample of bounded size."""
    rows = features(sample, folding).select(label, "features").collect()
    matrix = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(len(rows), SLOTS)
    return matrix, np.array([r[label] for r in rows])


def labelled_ids(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, label)`` of at most ``per_label`` rows of each label, chosen by a hash of doc_id.

    A first cut by the hash alone leaves little more than that of each label,
    so that no task has to order a whole label.
    """
    rows = labelled.select("doc_id", label, F.xxhash64("doc_id").alias("chance"))
    share = F.least(F.lit(1.0), 1.5 * per_label / F.count("*")).alias("share")
    rows = rows.join(F.broadcast(rows.groupBy(label).agg(share)), label)
    near = rows.where((F.col("share") == 1) | (F.col("chance") / 2.0**64 + 0.5 < F.col("share")))
    order = Window.partitionBy(label).orderBy("chance", "doc_id")
    return near.select("doc_id", label, F.row_number().over(order).alias("place")).where(F.col("place") <= per_label).drop("place")


def with_texts(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """A sample of bounded size with its texts; only the ids travel."""
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def labelled_sample(documents: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``per_label`` documents of each label."""
    return with_texts(labelled_ids(documents, label, per_label), documents)
