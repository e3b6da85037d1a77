"""Benchmark passages found in documents, reworded ones included.

Documents are cut into passages, and each passage becomes a TF-IDF vector over
the benchmark's words.  A distributed randomised singular value decomposition
of all passages, the items' own among them, gives a latent space in which each
passage is compared with every item, long items in pieces.  Items made mostly of words that are
common in the documents, be it because the item itself stands in many of them,
have no clear place in that space; passages that share runs of words with them
are taken instead.  Near ones are then read word by word: the longest
common subsequence with the item, and whether the item's answer (its last
words) stands there too, decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.llm import text
from telesales.llm.stored import Stored

# Passages overlap by half.
HALF_WORDS = 16
RANK = 64
EXTRA = 8
COMMON = 0.005  # words that occur more often than in this share of passages say nothing about one
NEAR = 0.4  # least cosine of a candidate
SHARED_WEIGHT = 0.3  # least part of an item's TF-IDF weight that a candidate passage holds

# Items that keep less than this part of their weight without the common words are found by runs of words.
TELLING = 0.5
RUN_WORDS = 3

# Share of an item's words found in order: enough alone, or with the answer.
FOUND = 0.75
FOUND_WITH_ANSWER = 0.5
ANSWER_WORDS = 5

# Items handled at a time: what is sent to every task stays this small.
ITEM_BYTES = 4 << 20

# Terms whose sums travel together.
SLICE_TERMS = 512

# Codes of texts, and passages times pieces of items, that are worked on at a time: a task's memory follows these.
PORTION_CODES = 1 << 17
COMPARED = 1 << 21


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]  # each item's words as places in terms
    terms: np.ndarray  # sorted hashes of all words
    pieces: list[np.ndarray]  # the items' words, long items cut into pieces about as long as a passage
    piece_of: np.ndarray  # the item of each piece, as its place in ids


def _item_words(benchmark: DataFrame) -> Items:
    rows = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect() if r["text"]]
    batch = pa.record_batch([pa.array([t for _, t in rows], pa.string())], ["text"])
    ids, words = [], []
    done = 0
    for block in text.blocks([batch]):
        starts, ends, begins = text.word_spans(block, text.PUNCTUATION)
        hashes = text.span_hashes(block.data, starts, ends)
        for i, (low, high) in enumerate(zip(begins[:-1], begins[1:])):
            if high > low:
                ids.append(rows[done + i][0])
                words.append(hashes[low:high])
        done += block.rows.num_rows
    terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
    words = [np.searchsorted(terms, w) for w in words]
    pieces = [np.array_split(w, max(1, len(w) // (2 * HALF_WORDS))) for w in words]
    piece_of = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
    return Items(ids, words, terms, [p for own in pieces for p in own], piece_of)


def _coded(documents: DataFrame, items: Broadcast) -> DataFrame:
    """``(doc_id, codes)``: a text's words as places in the benchmark's terms; -n for n other words in a row."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = items.value.terms
        bits = np.uint64(44)
        slots = np.zeros(1 << 20, bool)
        slots[(terms >> bits).astype(np.int64)] = True
        for block in text.blocks(batches):
            starts, ends, begins = text.word_spans(block, text.PUNCTUATION)
            hashes = text.span_hashes(block.data, starts, ends)
            likely = np.flatnonzero(slots[(hashes >> bits).astype(np.int64)])
            place = np.minimum(np.searchsorted(terms, hashes[likely]), len(terms) - 1)
            real = terms[place] == hashes[likely]
            codes = np.full(len(hashes), -1, np.int32)
            codes[likely[real]] = place[real]
            # Runs of other words become one negative number.
            new_text = np.zeros(len(codes) + 1, bool)
            new_text[begins] = True
            head = (codes >= 0) | new_text[:-1]
            head[1:] |= codes[:-1] >= 0
            heads = np.flatnonzero(head)
            lengths = np.diff(np.append(heads, len(codes)))
            packed = np.where(codes[heads] >= 0, codes[heads], -lengths).astype(np.int32)
            offsets = np.searchsorted(heads, begins).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(packed))], ["doc_id", "codes"])

    return documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(code, "doc_id long, codes array<int>")


def _portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coded texts in portions of at most ``PORTION_CODES`` codes; a longer text is one alone."""
    for batch in batches:
        ends, first = batch.column("codes").offsets.to_numpy(), 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + PORTION_CODES, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _halves(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of a batch of coded texts: term, half passage, word number within the text; and each text's first half."""
    codes = batch.column("codes")
    flat, offsets = codes.flatten().to_numpy(), codes.offsets.to_numpy() - codes.offsets[0].as_py()
    words = np.where(flat < 0, -flat, 1).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(words)])
    owner = np.repeat(np.arange(len(codes)), np.diff(offsets))
    at = ends[:-1] - ends[offsets[:-1]][owner]
    halves = np.diff(ends[offsets]) // HALF_WORDS + 2  # an empty one parts the texts
    firsts = np.concatenate([[0], np.cumsum(halves)])
    real = flat >= 0
    return flat[real], (firsts[owner] + at // HALF_WORDS)[real], at[real], firsts


def _passage_counts(coded: DataFrame) -> np.ndarray:
    """``(term, n)``: how often each term occurs; term -1 counts the passages."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros(0, np.int64), 0
        for batch in _portions(batches):
            terms, _, _, firsts = _halves(batch)
            n = np.bincount(terms, minlength=len(total))
            n[: len(total)] += total
            total, passages = n, passages + firsts[-1]
        found = np.flatnonzero(total)
        columns = [pa.array(np.append(found, -1).astype(np.int32)), pa.array(np.append(total[found], passages).astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    return coded.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).toPandas().to_numpy(np.int64)


def _sums(table: np.ndarray, rows: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Sums of ``table[rows]`` over groups that begin at ``heads``; the groups are short."""
    sizes = np.diff(np.append(heads, len(rows)))
    out = table[rows[heads]]
    for i in range(1, int(sizes.max(initial=1))):
        more = np.flatnonzero(sizes > i)
        out[more] += table[rows[heads[more] + i]]
    return out


def _latent_space(coded: DataFrame, items: Items, weights: Broadcast, rank: int) -> np.ndarray:
    """The leading right singular vectors (terms x rank) of the weighted passages.

    One pass: the passages' cross-product times random vectors is summed over
    all tasks, and its singular vectors follow from that sketch.
    """
    n_terms = len(weights.value)
    width = min(rank + EXTRA, n_terms)
    probes = np.random.default_rng(3).normal(size=(n_terms, width)).astype(np.float32)
    weighted = probes * weights.value[:, None]
    shared = coded.sparkSession.sparkContext.broadcast(weighted)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, width))
        for batch in _portions(batches):
            terms, half, _, _ = _halves(batch)
            weight = weights.value[terms]
            own = np.flatnonzero(weight)
            terms, half = terms[own], half[own]
            for i in range(0, len(terms), 50_000):
                t, h = terms[i : i + 50_000], half[i : i + 50_000]
                heads = np.flatnonzero(np.concatenate([[True], np.diff(h) != 0]))
                passages = _sums(shared.value, t, heads)
                order = np.argsort(t, kind="stable")
                groups = np.flatnonzero(np.concatenate([[True], np.diff(t[order]) != 0]))
                of = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(t))))
                sums = np.add.reduceat(passages[of[order]], groups, axis=0)
                total[t[order][groups]] += sums * weights.value[t[order][groups], None]
        slices = range(0, n_terms, SLICE_TERMS)
        rows = pa.array([total[i : i + SLICE_TERMS].tobytes() for i in slices], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), rows], ["first", "rows"])

    def add(table: pa.Table) -> pa.Table:
        rows = sum(np.frombuffer(r.as_py(), np.float64) for r in table["rows"])
        return pa.table({"first": table["first"].slice(0, 1), "rows": pa.array([rows.tobytes()], pa.binary())})

    schema = "first int, rows binary"
    # In two steps, so that no task adds up the rows of all others.
    parts = coded.mapInArrow(sketch, schema).withColumn("part", F.spark_partition_id() % 32)
    parts = parts.groupBy("first", "part").applyInArrow(add, schema)
    product = np.zeros((n_terms, width))
    for first, rows in parts.groupBy("first").applyInArrow(add, schema).collect():
        product[first : first + SLICE_TERMS] = np.frombuffer(rows, np.float64).reshape(-1, width)
    # The items count as much as all documents, so that each has its place in the space.
    boost = max(float(np.abs(product).sum()), 1.0)
    own = np.zeros_like(product)
    for words in items.pieces:
        np.add.at(own, words, weighted[words].sum(0) * weights.value[words, None])
    product += own * (boost / max(float(np.abs(own).sum()), 1e-9))
    core = probes.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    strong = values > values[-1] * 1e-10 if values[-1] > 0 else np.zeros(len(values), bool)
    left, _, _ = np.linalg.svd(product @ (vectors[:, strong] / np.sqrt(values[strong])), full_matrices=False)
    return left[:, :rank]


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in passage.tolist():
        if found := row & places.get(word, 0):
            row = (row + found | row - found) & full
    return len(item) - row.bit_count()


def _run_keys(terms: np.ndarray, width: int, n_terms: int) -> np.ndarray:
    """A number for every ``width`` consecutive terms, equal only for equal ones."""
    n = max(len(terms) - width + 1, 0)
    keys = np.zeros(n, np.int64)
    for i in range(width):
        keys = keys * n_terms + terms[i : i + n]
    return keys


def _item_runs(pieces: list[np.ndarray], chosen: np.ndarray, n_terms: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted runs of words of the ``chosen`` pieces and the piece of each, by the runs' width."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for i in chosen.tolist():
        width = min(RUN_WORDS, len(pieces[i]))
        keys = np.unique(_run_keys(pieces[i], width, n_terms))
        found.setdefault(width, []).append((keys, np.full(len(keys), i)))
    runs = {}
    for width, parts in found.items():
        keys, owners = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        runs[width] = keys[order], owners[order]
    return runs


def _sharing_runs(
    terms: np.ndarray, half: np.ndarray, at: np.ndarray, runs: dict[int, tuple[np.ndarray, np.ndarray]], pieces: list[np.ndarray], n_terms: int
) -> Iterator[tuple[int, int]]:
    """Passages and pieces that share runs of words.

    Where three in four of a piece's words stand in order, n words leave at
    least n / 4 - 2 runs of three whole; an item's answer alone holds three.
    """
    needed = np.clip([len(w) // 4 - 2 for w in pieces], 1, 2)
    for width, (keys, owners) in runs.items():
        own = _run_keys(terms, width, n_terms)
        last = slice(width - 1, width - 1 + len(own))
        whole = np.flatnonzero((at[last] - at[: len(own)] == width - 1) & (half[last] - half[: len(own)] <= 1))
        low, high = np.searchsorted(keys, own[whole]), np.searchsorted(keys, own[whole], "right")
        sizes = high - low
        piece = owners[np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)]
        place = np.repeat(half[whole], sizes)
        # A half belongs to the passage that it begins and to the one before.
        pairs, hits = np.unique(np.concatenate([place, place - 1]) * len(pieces) + np.tile(piece, 2), return_counts=True)
        pairs = pairs[(pairs >= 0) & (hits >= needed[pairs % len(pieces)])]
        yield from zip((pairs // len(pieces)).tolist(), (pairs % len(pieces)).tolist())


def _search(coded: DataFrame, items: Broadcast, weights: Broadcast, vectors: Broadcast, common: np.ndarray, near: float) -> DataFrame:
    """Documents that hold an item; pieces numbered in ``common`` are searched by runs of words too."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, _, pieces, piece_of = items.value
        table = vectors.value  # terms x rank, weighted
        asked = np.array([table[w].sum(0) for w in pieces])
        sizes = np.linalg.norm(asked, axis=1)
        asked /= np.maximum(sizes, 1e-9)[:, None]
        held = np.concatenate([np.unique(w) + i * len(table) for i, w in enumerate(pieces)])  # piece and term in one number
        # A piece seldom lies within one passage as a whole.
        least = np.array([SHARED_WEIGHT * weights.value[np.unique(w)].sum() * min(1, 1.5 * HALF_WORDS / len(w)) for w in pieces])
        runs = _item_runs(pieces, common, len(table))
        step = max(1, COMPARED // len(pieces))
        for batch in _portions(batches):
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            terms, half, at, firsts = _halves(batch)
            bounds = np.searchsorted(half, firsts)
            telling = np.flatnonzero(weights.value[terms])
            t, h = terms[telling], half[telling]
            candidates = {(passage, int(piece_of[i])) for passage, i in _sharing_runs(terms, half, at, runs, pieces, len(table))}
            edges = np.append(np.arange(0, firsts[-1], step), firsts[-1])
            for low, high in zip(edges[:-1], edges[1:]):
                first, last = np.searchsorted(h, [low, high + 1])
                if first == last:
                    continue
                heads = np.flatnonzero(np.concatenate([[True], np.diff(h[first:last]) != 0]))
                sums = np.zeros((high + 2 - low, table.shape[1]), np.float32)
                sums[h[first:last][heads] - low] = _sums(table, t[first:last], heads)
                passages = sums[:-1] + sums[1:]
                filled = np.flatnonzero(passages.any(1))
                passages = passages[filled]
                dots = passages @ asked.T
                # A passage with little to compare cannot be near.
                norms = np.maximum(np.linalg.norm(passages, axis=1)[:, None], 0.5 * sizes[None, :])
                place, piece = np.nonzero((dots >= near * norms) & (sizes > 0))
                place = filled[place] + low
                begin, end = np.searchsorted(h, place), np.searchsorted(h, place + 2)
                pair = np.repeat(np.arange(len(place)), end - begin)
                term = t[np.arange(len(pair)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]
                key = piece[pair] * len(table) + term
                at_key = np.minimum(np.searchsorted(held, key), len(held) - 1)
                weight = np.bincount(pair, np.where(held[at_key] == key, weights.value[term], 0), len(place))
                close = weight >= least[piece]
                candidates.update(zip(place[close].tolist(), piece_of[piece[close]].tolist()))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for passage, item in sorted(candidates):
                doc = int(np.searchsorted(firsts, passage, "right")) - 1
                if best.get((doc, item), (0.0, 0))[0] == 1:
                    continue  # found whole further ahead
                own = slice(bounds[doc], bounds[doc + 1])
                start, wanted = (passage - firsts[doc]) * HALF_WORDS, words[item]
                reach = len(wanted)
                low, high = np.searchsorted(at[own], [start - reach, start + 2 * HALF_WORDS + reach]) + bounds[doc]
                share = common_words(wanted, terms[low:high]) / len(wanted)
                if share < FOUND:
                    answer, places = wanted[-ANSWER_WORDS:], at[low:high]
                    whole = any(
                        np.array_equal(terms[i : i + len(answer)], answer) and places[i - low + len(answer) - 1] - places[i - low] == len(answer) - 1
                        for i in low + np.flatnonzero(terms[low : high - len(answer) + 1] == answer[0])
                    )
                    if share < FOUND_WITH_ANSWER or not whole:
                        continue
                best[doc, item] = max(best.get((doc, item), (0.0, 0)), (share, -max(int(start), 0)))
            rows = [(doc_ids[doc], ids[item], share, -start) for (doc, item), (share, start) in best.items()]
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "share", "near_word"), r)) for r in rows], schema=found_schema)

    found_schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("share", pa.float64()), ("near_word", pa.int64())])
    return coded.mapInArrow(search, "doc_id long, item_id long, share double, near_word long")


def leaked_items(documents: DataFrame, benchmark: DataFrame, near: float = NEAR) -> DataFrame:
    """``(doc_id, item_id, share, near_word)``: each benchmark item that stands in a document.

    ``share`` is the part of the item's words found in order, ``near_word``
    the word of the document near which they stand.  Words are letters and
    digits, in any case.  Items and documents without words never match.
    Repeated rows of either table match on their own.
    """
    spark = documents.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    found = spark.createDataFrame([], "doc_id long, item_id long, share double, near_word long")
    for part in range(parts):
        items = _item_words(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        if not len(items.terms):
            continue
        shared = spark.sparkContext.broadcast(items)
        coded = Stored(spark, "benchmark-words").keep(_coded(documents, shared))
        counts = _passage_counts(coded)
        passages = max(int(counts[counts[:, 0] == -1, 1].sum()), 1)
        frequency = np.zeros(len(items.terms))
        real = counts[counts[:, 0] >= 0]
        frequency[real[:, 0]] = real[:, 1]
        weights = np.log((passages + 1) / (frequency + 1)).astype(np.float32)
        whole = np.array([weights[np.unique(w)].sum() for w in items.pieces])
        weights[frequency > max(COMMON * passages, 20)] = 0
        common = np.flatnonzero(np.array([weights[np.unique(w)].sum() for w in items.pieces]) <= TELLING * whole)
        shared_weights = spark.sparkContext.broadcast(weights)
        space = _latent_space(coded, items, shared_weights, RANK)
        vectors = spark.sparkContext.broadcast((space * weights[:, None]).astype(np.float32))
        found = found.union(_search(coded, shared, shared_weights, vectors, common, near))
    return found
