"""A log-bilinear neural language model that scores whole texts.

Text is lower-cased (A-Z) and cut into words, each text closed by an end
token.  The model predicts units: each of the most frequent words is one,
and all other words share a unit by their last two bytes.  The vectors of the
preceding units, weighted by position, are summed and compared with the vector
of every unit (a matrix product over a batch of positions), which gives
normalised log-probabilities.

Within a shared unit, words of similar frequency form leaves of up to LEAF
words.  A leaf has its smoothed share of the unit's training tokens, and the
choice among its words is a second log-bilinear step: every word has a vector
of its own, compared with the same sum.  So the number of vectors grows with the
corpus, up to KEPT_WORDS, while a position costs no more.  Words rarer than
these, and new ones, have their smoothed share of the unit alone.

Word counts cover all training texts.  The vectors are learned by
noise-contrastive estimation: first on a small sample, then from there on all
training texts, each task on its own, and averaged by the tokens seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesales.llm import text
from telesales.llm.stored import Stored, with_fields

WORD_UNITS = 192
SHAPES = 64
UNITS = WORD_UNITS + SHAPES
SIZE = 16
CONTEXT = 5
NOISE = 32
LEAF = 64  # words that one leaf holds
LEAF_BATCH = 256
WORD_RATE = 0.15
BATCH = 4096
SCORED = 1024  # positions scored at a time, few enough to stay in the processor's cache

# Texts for the first vectors, and the most words that have vectors; every task keeps these.
FIRST_TEXTS = 1000
KEPT_WORDS = 200_000
_SLOT_BITS = 21

END = np.uint64(0x5EED)  # the end token in place of a word hash


class Vocabulary(NamedTuple):
    """Counts of the frequent words, found by the top bits of their hash; words that aren't here are looked up by a join."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    slots: np.ndarray
    shape_totals: np.ndarray  # tokens + distinct words + 1 of each shared unit
    leaves: np.ndarray  # the leaf of each word, or -1 for words that are a unit
    members: np.ndarray  # the words of each leaf, filled up with the place after the last word
    leaf_sizes: np.ndarray
    leaf_totals: np.ndarray  # tokens + distinct words of each leaf
    unit_counts: np.ndarray
    tokens: int
    distinct: int

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        place = self.slots[(words >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        return np.where(self.words[place] == words, place, -1)


def _tokens(block: text.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and shapes of all texts with their end tokens, and where each text's begin."""
    starts, ends, words = text.word_spans(block)
    hashes = text.span_hashes(block.data, starts, ends, fold_case=True)
    last = block.data[ends - 1].astype(np.uint32)
    before = np.where(ends - starts > 1, block.data[np.maximum(ends - 2, 0)], 0).astype(np.uint32)
    shapes = ((last * 31 + before) * np.uint32(0x9E3779B1) >> np.uint32(26)).astype(np.uint8)
    capital = (block.data[ends - 1] >= 65) & (block.data[ends - 1] <= 90) | (before >= 65) & (before <= 90)
    shapes[capital] = 0
    return np.insert(hashes, words[1:], END), np.insert(shapes, words[1:], 0), words + np.arange(len(words))


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, shape, n)``: how often each word hash occurs in ``documents`` (text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, shapes, n = (np.concatenate(x) for x in zip(*held))
            words, at, where = np.unique(words, return_index=True, return_inverse=True)
            return words, shapes[at], np.bincount(where, n).astype(np.int64)

        def row_batch(words: np.ndarray, shapes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(words.view(np.int64)), pa.array(shapes.astype(np.int32)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["word", "shape", "n"])

        for block in text.blocks(batches, most=text.COMBINED_BYTES):
            words, shapes, _ = _tokens(block)
            words, at, n = np.unique(words, return_index=True, return_counts=True)
            held.append((words, shapes[at], n))
            if sum(len(x[0]) for x in held) > 3_000_000:
                held = [summed()]
                if len(held[0][0]) > 1_500_000:
                    yield row_batch(*held.pop())
        if held:
            yield row_batch(*summed())

    counted = documents.select("text").mapInArrow(count, "word long, shape int, n long")
    return counted.groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, counts and shapes of at most ``most`` words, the most frequent first; only these reach the driver."""
    # Steps of nine percent in frequency: a few hundred, however large the corpus.
    step = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    fitting = [at for (at, _), total in zip(sizes, np.cumsum([n for _, n in sizes])) if total <= most]
    top = counts.where(step >= F.lit(min(fitting, default=1 << 30))).select("word", "n", "shape").toArrow()
    words, n, shapes = (top.column(c).to_numpy().astype(np.int64) for c in ("word", "n", "shape"))
    order = np.lexsort((words, -n))
    return words[order].view(np.uint64), n[order], shapes[order]


def build_vocabulary(counts: DataFrame, kept_words: int = KEPT_WORDS) -> Vocabulary:
    by_shape = counts.groupBy("shape").agg(F.sum("n"), F.count("*")).collect()
    words, n, shapes = _most_frequent(counts, kept_words)
    # Where two words share a slot the more frequent one has it, and the other counts as a rare word.
    slot = (words >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    first = np.sort(np.unique(slot, return_index=True)[1])
    words, n, shapes, slot = words[first], n[first], shapes[first], slot[first]
    slots = np.full(1 << _SLOT_BITS, len(words), np.int32)
    slots[slot] = np.arange(len(words))

    totals = np.ones(SHAPES)
    unit_counts = np.zeros(UNITS)
    for shape, tokens, distinct in by_shape:
        totals[shape] += tokens + distinct
        unit_counts[WORD_UNITS + shape] += tokens
    own = min(WORD_UNITS, len(words))
    np.subtract.at(totals, shapes[:own], n[:own] + 1)
    np.subtract.at(unit_counts, WORD_UNITS + shapes[:own], n[:own])
    unit_counts[:own] = n[:own]
    units = np.where(np.arange(len(words)) < own, np.arange(len(words)), WORD_UNITS + shapes)

    by_unit = own + np.argsort(shapes[own:], kind="stable")  # most frequent first within each unit
    begins = np.searchsorted(shapes[by_unit], np.arange(SHAPES + 1))
    rank = np.arange(len(by_unit)) - begins[shapes[by_unit]]
    leaf = rank // LEAF + np.concatenate([[0], np.cumsum(-(-np.diff(begins) // LEAF))])[shapes[by_unit]]
    leaf_sizes = np.bincount(leaf, minlength=1)
    members = np.full((len(leaf_sizes), LEAF), len(words), np.int32)
    members[leaf, rank % LEAF] = by_unit
    leaves = np.full(len(words) + 1, -1, np.int32)
    leaves[by_unit] = leaf
    leaf_totals = np.bincount(leaf, n[by_unit] + 1, minlength=1)

    words, n, units = np.append(words, np.uint64(0)), np.append(n, 0), np.append(units, 0)
    tokens, distinct = (int(sum(r[i] for r in by_shape)) for i in (1, 2))
    return Vocabulary(words, n, units, slots, totals, leaves, members, leaf_sizes, leaf_totals, unit_counts, tokens, distinct)


class Vectors(NamedTuple):
    given: np.ndarray  # of preceding units
    weights: np.ndarray  # of their positions
    asked: np.ndarray  # of predicted units
    bias: np.ndarray
    words: np.ndarray  # of the words within leaves, each with its bias


_SHAPES_OF = ((UNITS, SIZE), (CONTEXT, SIZE), (UNITS, SIZE), (UNITS,))


_ENDS = np.cumsum([int(np.prod(s)) for s in _SHAPES_OF])
_UNIT_ROWS = -(-int(_ENDS[-1]) // (SIZE + 1))


def _as_rows(vectors: Vectors) -> np.ndarray:
    """All vectors as rows of SIZE + 1 numbers: first those of units and positions, then one row for each word."""
    flat = np.concatenate([np.ravel(x) for x in vectors[:-1]])
    return np.concatenate([np.resize(flat, (_UNIT_ROWS, SIZE + 1)), vectors.words])


def _from_rows(rows: np.ndarray) -> Vectors:
    flat = rows[:_UNIT_ROWS].ravel()[: _ENDS[-1]]
    parts = (x.reshape(s).astype(np.float32) for x, s in zip(np.split(flat, _ENDS[:-1]), _SHAPES_OF))
    return Vectors(*parts, rows[_UNIT_ROWS:].astype(np.float32))


def _contexts(units: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The CONTEXT units before each position, nearest first; before a text's start stand end tokens."""
    place = np.arange(len(units)) - np.repeat(begins[:-1], np.diff(begins))
    out = np.zeros((len(units), CONTEXT), np.uint8)
    for j in range(CONTEXT):
        out[j + 1 :, j] = units[: max(len(units) - j - 1, 0)]
        out[place <= j, j] = units[-1] if len(units) else 0  # every text ends with the end token
    return out


def _add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    target[ordered[heads]] += np.add.reduceat(values.take(order, axis=0), heads, axis=0)


class Trainer:
    """Noise-contrastive estimation: tell each unit from NOISE units drawn by frequency."""

    def __init__(self, start: Vectors, known: Vocabulary, rate: float):
        frequency = _frequency(known)
        self.vectors, self.rate, self.seen, self.known = Vectors(*(x.copy() for x in start)), rate, 0, known
        self.share, self.draw = np.cumsum(frequency), np.random.default_rng(11)
        self.lift = np.log(NOISE * frequency).astype(np.float32)
        self.moved = [np.full(x.shape, 1e-2, np.float32) for x in start[:-1]]
        self.words_moved = np.ones(len(start.words), np.float32)
        self.words_seen = np.zeros(len(start.words))

    def learn_words(self, places: np.ndarray, contexts: np.ndarray) -> None:
        """Tell each word within a leaf from as many others as the leaf holds, drawn evenly: each of its words once."""
        mixed = self.draw.permutation(len(places))
        leaves = self.known.leaves[places[mixed]]
        order = mixed[np.argsort(leaves, kind="stable")[np.count_nonzero(leaves < 0) :]]
        places, contexts, leaves = places[order], contexts[order], self.known.leaves[places[order]]
        guess = np.ones((len(order), SIZE + 1), np.float32)
        guess[:, :SIZE] = sum((self.vectors.given * w).take(contexts[:, j], axis=0) for j, w in enumerate(self.vectors.weights))
        bounds = np.flatnonzero(np.diff(leaves, prepend=-1, append=-1)).tolist()
        for first, last in zip(bounds[:-1], bounds[1:]):
            members = self.known.members[leaves[first], : self.known.leaf_sizes[leaves[first]]]
            for i in range(first, last, LEAF_BATCH):
                given = guess[i : min(i + LEAF_BATCH, last)]
                own = np.arange(len(given)), np.searchsorted(members, places[i : i + len(given)])
                words = self.vectors.words[members]
                # As many even draws as words: the noise is as dense as one, so nothing is taken off the logits.
                pull = np.tanh(given @ (words.T * np.float32(0.5)))
                pull = np.float32(-0.5) * pull - np.float32(0.5)
                pull[own] = 1 + 2 * pull[own]
                steps = pull.T @ given
                self.words_moved[members] += np.einsum("rs,rs->r", steps, steps) / (SIZE + 1)
                self.vectors.words[members] = words + WORD_RATE * steps / np.sqrt(self.words_moved[members])[:, None]
        self.words_seen += np.bincount(places, minlength=len(self.words_seen))

    def learn(self, units: np.ndarray, contexts: np.ndarray) -> None:
        given, weights, asked, bias = self.vectors[:-1]
        order = self.draw.permutation(len(units))
        size = min(BATCH, len(units) // 64 + 64)
        for first in range(0, len(units), size):
            batch = order[first : first + size]
            target, before = units[batch], contexts[batch]
            noise = np.minimum(np.searchsorted(self.share, self.draw.random(NOISE)), UNITS - 1).astype(np.uint8)
            held = [given.take(before[:, j], axis=0) for j in range(CONTEXT)]
            guess = sum(x * w for x, w in zip(held, weights))
            real = np.einsum("bs,bs->b", guess, asked[target]) + bias[target] - self.lift[target]
            false = guess @ asked[noise].T + bias[noise] - self.lift[noise]
            pull = 1 / (1 + np.exp(np.clip(real, -30, 30)))
            push = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
            steps = [np.zeros_like(x) for x in self.vectors[:-1]]
            back = pull[:, None] * asked[target] + push @ asked[noise]
            for j in range(CONTEXT):
                _add_rows(steps[0], before[:, j], back * weights[j])
                steps[1][j] = np.einsum("bs,bs->s", back, held[j])
            _add_rows(steps[2], target, pull[:, None] * guess)
            _add_rows(steps[2], noise, push.T @ guess)
            steps[3] += np.bincount(target, pull, UNITS).astype(np.float32)
            steps[3] += np.bincount(noise, push.sum(0), UNITS).astype(np.float32)
            for x, step, moved in zip(self.vectors, steps, self.moved):
                step /= len(batch)
                moved += step * step
                x += self.rate * step / np.sqrt(moved)
        self.seen += len(units)


def _frequency(vocabulary: Vocabulary) -> np.ndarray:
    return (vocabulary.unit_counts + 1) / (vocabulary.unit_counts + 1).sum()


def _units(vocabulary: Vocabulary, place: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return np.where(place >= 0, vocabulary.units[place], WORD_UNITS + shapes.astype(np.int64)).astype(np.uint8)


def _trained(documents: DataFrame, vocabulary, start, rate: float, rounds: int) -> Vectors:
    """Vectors learned by every task from its own texts, averaged by how often each was seen."""
    numbers = [f"v{i}" for i in range(SIZE + 1)]

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        trainer = Trainer(start.value, known, rate)
        for block in text.blocks(batches, most=text.COMBINED_BYTES):
            words, shapes, begins = _tokens(block)
            places = known.find(words)
            units = _units(known, places, shapes)
            contexts = _contexts(units, begins)
            for _ in range(rounds):
                trainer.learn(units, contexts)
                trainer.learn_words(places, contexts)
        if trainer.seen:
            seen = np.concatenate([np.full(_UNIT_ROWS, float(trainer.seen)), trainer.words_seen])
            own = np.flatnonzero(seen)
            values = _as_rows(trainer.vectors)[own] * seen[own, None]
            columns = [pa.array(own.astype(np.int32)), pa.array(seen[own]), *(pa.array(v) for v in np.ascontiguousarray(values.T, np.float32))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "seen", *numbers])

    schema = "place int, seen double, " + ", ".join(f"{c} float" for c in numbers)
    sums = documents.select("text").mapInArrow(train, schema).groupBy("place").agg(*(F.sum(c).alias(c) for c in ["seen", *numbers]))
    table = sums.toArrow()
    rows = _as_rows(start.value)
    total = table.column("seen").to_numpy()
    rows[table.column("place").to_numpy()] = np.stack([table.column(c).to_numpy() / total for c in numbers], axis=1)
    return _from_rows(rows)


def fit(documents: DataFrame, vocabulary: Vocabulary, first_texts: int = FIRST_TEXTS) -> Vectors:
    """Learn the vectors from all of ``documents`` (doc_id, text)."""
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    draw = np.random.default_rng(5)
    words = np.zeros((len(vocabulary.words), SIZE + 1), np.float32)
    within = vocabulary.leaves >= 0
    words[within, SIZE] = np.log((vocabulary.counts[within] + 1) / vocabulary.leaf_totals[vocabulary.leaves[within]])
    words[-1, SIZE] = -1e4  # fills up leaves, and is never chosen
    start = Vectors(
        draw.normal(0, 0.1, _SHAPES_OF[0]).astype(np.float32),
        np.full(_SHAPES_OF[1], 0.5, np.float32),
        draw.normal(0, 0.1, _SHAPES_OF[2]).astype(np.float32),
        np.log(_frequency(vocabulary)).astype(np.float32),
        words,
    )
    few = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(first_texts)
    few = documents.join(F.broadcast(few), "doc_id", "left_semi").select("text").coalesce(1)
    start = _trained(few, shared, context.broadcast(start), 0.1, 3)
    return _trained(documents, shared, context.broadcast(start), 0.03, 1)


def _leaf_choices(by_leaf: np.ndarray, leaves: np.ndarray, guess: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of each position's chosen word (its vector) among the words of its leaf."""
    order = np.argsort(leaves, kind="stable")
    guess = guess[order]
    out, ones = np.empty(len(leaves), np.float32), np.ones(LEAF, np.float32)
    bounds = np.flatnonzero(np.diff(leaves[order], prepend=-1, append=-1)).tolist()
    for first, last in zip(bounds[:-1], bounds[1:]):
        members = by_leaf[leaves[order[first]]]
        for i in range(first, last, SCORED):
            logits = guess[i : min(i + SCORED, last)] @ members
            top = 0
            if logits.max() > 60 or logits.max(1).min() < -60:
                top = logits.max(1)
                logits -= top[:, None]
            out[i : min(i + SCORED, last)] = np.log(np.exp(logits, out=logits) @ ones) + top
    total = np.empty_like(out)
    total[order] = out
    return np.einsum("bs,bs->b", chosen, guess[np.argsort(order)]) - total


def score(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, vectors: Vectors) -> DataFrame:
    """``documents`` with ``text`` replaced by n_tokens, n_known, base_score and score (log10 probabilities).

    base_score takes words on their own, with one added to each count; score
    is the model's.  Null and empty texts hold just the end token.
    """
    kept = [c for c in documents.columns if c != "text"]
    context = documents.sparkSession.sparkContext
    shared, table = context.broadcast(vocabulary), context.broadcast(vectors)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (given, weights, asked, bias, word_vectors) = shared.value, table.value
        by_place = [np.hstack([given * w, np.full((UNITS, 1), 1 / CONTEXT, np.float32)]) for w in weights]
        table_of_all = np.ascontiguousarray(np.hstack([asked, bias[:, None]]).T)
        ones = np.ones(UNITS, np.float32)
        within = np.log10(known.shape_totals.clip(1))
        by_leaf = np.ascontiguousarray(word_vectors[known.members].transpose(0, 2, 1))
        leaf_totals = np.log10(known.leaf_totals.clip(1))
        for block in text.blocks(batches, most=text.COMBINED_BYTES):
            words, shapes, begins = _tokens(block)
            place = known.find(words)
            units = _units(known, place, shapes)
            contexts = _contexts(units, begins)
            leaves = known.leaves[place]
            model = np.empty(len(units))
            inner = np.flatnonzero(leaves >= 0)
            guesses = np.empty((len(units), SIZE + 1), np.float32)
            for i in range(0, len(units), SCORED):
                before = contexts[i : i + SCORED]
                guess = sum(t.take(before[:, j], axis=0) for j, t in enumerate(by_place))
                guesses[i : i + SCORED] = guess
                logits = guess @ table_of_all
                if (top := logits.max()) > 60:
                    logits = np.maximum(logits - top, -80)
                chosen = logits[np.arange(len(logits)), units[i : i + SCORED]]
                model[i : i + SCORED] = chosen - np.log(np.exp(logits, out=logits) @ ones)
            model[inner] += _leaf_choices(by_leaf, leaves[inner], guesses[inner], word_vectors[place[inner]])
            shared_unit = units >= WORD_UNITS
            own = np.where(place >= 0, np.log10(known.counts[place] + 1.0), 0)
            share = np.where(leaves >= 0, leaf_totals[leaves], own) - within[shapes]
            model = model / np.log(10) + np.where(shared_unit, share, 0)
            rare = np.flatnonzero(place < 0)
            ends = np.searchsorted(rare, begins).astype(np.int32)
            columns = [
                pa.array(np.diff(begins)),
                pa.array(np.add.reduceat(place >= 0, begins[:-1], dtype=np.int64)),
                pa.array(np.add.reduceat(own, begins[:-1])),
                pa.array(np.add.reduceat(model, begins[:-1])),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(words[rare].view(np.int64))),
            ]
            names = ["n_tokens", "_known", "_counted", "_model", "_rare"]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in kept), block.rows.column("_row"), *columns], [*kept, "_row", *names])

    added = "_row long, n_tokens long, _known long, _counted double, _model double, _rare array<long>"
    stored = Stored(documents.sparkSession, "language-model")
    rated = stored.keep(documents.select(*kept, F.monotonically_increasing_id().alias("_row"), "text").mapInArrow(rate, with_fields(documents, "text", added)))
    # Words beyond the kept ones get their counts by a join; words never seen in training add nothing.
    rare = rated.select("_row", F.explode("_rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_sum"))
    rated = rated.drop("_rare").join(rare, "_row", "left")
    more = F.coalesce("_sum", F.lit(0.0))
    total = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return rated.select(
        *kept,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("_counted") + more - F.col("n_tokens") * total).alias("base_score"),
        (F.col("_model") + more).alias("score"),
    )


def score_texts(documents: DataFrame, learned_from: Column) -> DataFrame:
    """Learn from the rows of ``documents`` (doc_id, text, ...) where ``learned_from`` holds, then score all rows."""
    stored = Stored(documents.sparkSession, "word-counts")
    training = documents.where(learned_from).select("doc_id", "text")
    counts = stored.keep(count_words(training))
    vocabulary = build_vocabulary(counts)
    return score(documents, counts, vocabulary, fit(training, vocabulary))
