"""Phrases whose words occur together far more often than by chance.

Phrases of two to five words are counted exactly, length by length.  Frequent
words get small ids, so that a whole phrase packs into two integers.  These
are permuted invertibly: the leading bits of the result, the quotient, say
where a phrase's counter lies and need two bits each; the remainder is kept in
full, so no two phrases ever share a counter.  Every task builds such counting
quotient filters of its texts, cut by quotient into shards, and the sorted
filters of a shard are merged into one.

A phrase is frequent only if both phrases one word shorter are.  A bit array
of bounded size tells the next pass which ones were; it may let a rare phrase
through to be counted, but never holds back a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.llm import text
from telesales.llm.stored import Stored

LONGEST = 5

# Words with an id, the most frequent ones.  Phrases that hold a rarer word are counted by their word hashes.
WORD_BITS = 21
MOST_WORDS = (1 << WORD_BITS) - 1

FILTER_BITS = 27  # at most, of the bit arrays: 16 MB
SHARD_WORDS = 1 << 22  # words of text for each shard of the counters
HELD = 1 << 21  # phrases that a task gathers before it combines them

BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x09, 0x20]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


# ------------------------------------------------------------------- words


def _keys(block: text.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit key of every word, and whether the next word follows in the same piece of text.

    Keys tell words apart within and between languages.
    """
    starts, ends, words = text.word_spans(block, SEPARATORS)
    langs = pc.dictionary_encode(block.rows["lang"])
    seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    seeds = np.array(seeds, np.uint64)[langs.indices.to_numpy()]
    keys = text.mix(text.span_hashes(block.data, starts, ends, fold_case=True) ^ np.repeat(seeds, np.diff(words)))
    breaks = np.cumsum(BREAKS[block.data], dtype=np.int32)
    follows = np.zeros(len(starts), bool)
    follows[:-1] = breaks[starts[1:]] == breaks[ends[:-1] - 1]
    last = words[1:] - 1
    follows[last[last >= 0]] = False
    return starts, ends, keys, follows


def vocabulary(documents: DataFrame) -> DataFrame:
    """``(lang, key, word, n)``: how often each word occurs in each language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text.blocks(batches, most=text.COMBINED_BYTES):
            starts, ends, keys, _ = _keys(block)
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            raw = LOWER[block.data].tobytes()
            words = [raw[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())]
            owners = np.searchsorted(block.offsets, starts[first], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [block.rows["lang"].take(pa.array(owners)), pa.array(found.view(np.int64)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)],
                ["lang", "key", "word", "n"],
            )

    found = documents.mapInArrow(count, "lang string, key long, word string, n long")
    return found.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _bits(table: DataFrame, hashed: str) -> np.ndarray | None:
    """A bit array with the bit of every value of the 64-bit column ``hashed`` set; its size is a power of two."""
    size = table.count()
    if not size:
        return None
    bits = min(max((16 * size).bit_length(), 15), FILTER_BITS)
    # Spark's bitmaps count places from 1, 4096 bytes a bucket.
    place = F.shiftrightunsigned(hashed, 64 - bits) + 1
    buckets = table.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    out = np.zeros(((1 << bits) >> 15, 4096), np.uint8)
    for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _has(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    place = (hashed >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


# ------------------------------------------------ packed phrases and counters


def _widths(size: int) -> tuple[int, int]:
    """Bits of the two integers that hold ``size`` word ids."""
    return (size + 1) // 2 * WORD_BITS, size // 2 * WORD_BITS


def pack(ids: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` word ids from each place ``at`` on, as two integers."""
    lanes = np.zeros((2, len(at)), np.uint64)
    first = (size + 1) // 2
    for i in range(size):
        lanes[int(i >= first)] |= ids[at + i] << np.uint64((i if i < first else i - first) * WORD_BITS)
    return lanes[0], lanes[1]


def unpack(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The word ids of each packed phrase, a row each."""
    first, mask = (size + 1) // 2, np.uint64(MOST_WORDS)
    return np.stack([((a if i < first else b) >> np.uint64((i if i < first else i - first) * WORD_BITS)) & mask for i in range(size)], 1)


def permute(a: np.ndarray, b: np.ndarray, size: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Scramble packed phrases one to one; ``back`` undoes it.

    Each half is changed by a hash of the other in turn, so every step can be repeated to take it back.
    """
    in_a, in_b = (np.uint64((1 << width) - 1) for width in _widths(size))
    for step in (3, 2, 1, 0) if back else (0, 1, 2, 3):
        if step % 2 == 0:
            a = a ^ (text.mix(b + np.uint64(step + 1)) & in_a)
        else:
            b = b ^ (text.mix(a + np.uint64(step + 1)) & in_b)
    return a, b


def _smallest(values: np.ndarray, bits: int) -> np.ndarray:
    return values.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= bits))


def to_filter(a: np.ndarray, b: np.ndarray, counts: np.ndarray, size: int, shard_bits: int) -> dict:
    """Sorted, permuted phrases of one shard as a counting quotient filter."""
    width = _widths(size)[0] - shard_bits
    quotient_bits = min(len(a).bit_length(), width)
    rest_bits = width - quotient_bits
    inner = a & np.uint64((1 << width) - 1)
    # A one for each phrase and a zero after each quotient.
    runs = np.zeros(len(a) + (1 << quotient_bits), np.uint8)
    runs[(inner >> np.uint64(rest_bits)).astype(np.int64) + np.arange(len(a))] = 1
    return {
        "shard": int(a[0] >> np.uint64(width)),
        "quotient_bits": quotient_bits,
        "runs": np.packbits(runs).tobytes(),
        "rest_a": _smallest(inner & np.uint64((1 << rest_bits) - 1), rest_bits).tobytes(),
        "rest_b": _smallest(b, _widths(size)[1]).tobytes(),
        "counts": counts.astype(np.uint32).tobytes(),
    }


FILTER = "shard int, quotient_bits int, runs binary, rest_a binary, rest_b binary, counts binary"


def from_filter(row: dict, size: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted phrases and their counts that a filter holds."""
    counts = np.frombuffer(row["counts"], np.uint32)
    n, width = len(counts), _widths(size)[0] - shard_bits
    rest_bits = width - row["quotient_bits"]
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["runs"], np.uint8)))[:n] - np.arange(n)
    rest = [np.frombuffer(row[c], f"u{len(row[c]) // n}").astype(np.uint64) for c in ("rest_a", "rest_b")]
    a = np.uint64(row["shard"]) << np.uint64(width) | quotients.astype(np.uint64) << np.uint64(rest_bits) | rest[0]
    return a, rest[1], counts.astype(np.int64)


def _merge(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of several sorted parts in order, each once with its counts summed."""
    a, b, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((b, a))
    a, b, counts = a[order], b[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else np.zeros(0, np.intp)
    return a[first], b[first], np.add.reduceat(counts, first) if len(a) else counts


def _count(documents: DataFrame, size: int, keys: np.ndarray, shorter: np.ndarray | None, least: int, shard_bits: int) -> DataFrame:
    """``(words, a, hashed)``: phrases of ``size`` words with ids that occur ``least`` times, as word keys."""
    shared = documents.sparkSession.sparkContext.broadcast((keys, shorter))

    def filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, allowed = shared.value
        parts, held = [], 0

        def combined() -> pa.RecordBatch:
            a, b, counts = _merge(parts)
            shards = a >> np.uint64(_widths(size)[0] - shard_bits)
            cuts = [*np.flatnonzero(np.diff(shards, prepend=shards[:1] + np.uint64(1))).tolist(), len(a)]
            rows = [to_filter(a[i:j], b[i:j], counts[i:j], size, shard_bits) for i, j in zip(cuts, cuts[1:])]
            names = [field.split()[0] for field in FILTER.split(", ")]
            types = [pa.int32() if field.endswith("int") else pa.binary() for field in FILTER.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], t) for n, t in zip(names, types)], names)

        for block in text.blocks(batches):
            _, _, found, follows = _keys(block)
            ids = np.minimum(np.searchsorted(known, found), len(known) - 1)
            usable = known[ids] == found
            ids = ids.astype(np.uint64)
            for length in range(2, size + 1):
                if length == size and allowed is not None:
                    at = np.flatnonzero(usable)
                    usable[at] = _has(allowed, _phrase_hash(*pack(ids, at, length - 1)))
                usable[:-1] &= usable[1:] & follows[: len(usable) - 1]
                usable = usable[:-1]
            at = np.flatnonzero(usable)
            parts.append((*permute(*pack(ids, at, size), size), np.ones(len(at), np.int64)))
            held += len(at)
            if held > HELD:
                parts = [_merge(parts)]
                held = len(parts[0][0])
                if held > HELD // 2:
                    yield combined()
                    parts, held = [], 0
        if held:
            yield combined()

    def merge(rows: pa.Table) -> pa.Table:
        a, b, counts = _merge([from_filter(row, size, shard_bits) for row in rows.to_pylist()])
        frequent = counts >= least
        a, b = permute(a[frequent], b[frequent], size, back=True)
        words = shared.value[0][unpack(a, b, size).astype(np.int64)].view(np.int64)
        ends = pa.array(np.arange(0, words.size + 1, size, dtype=np.int32))
        hashed = _phrase_hash(a, b).view(np.int64)
        return pa.table({"words": pa.ListArray.from_arrays(ends, pa.array(words.ravel())), "a": counts[frequent], "hashed": hashed})

    return documents.mapInArrow(filters, FILTER).groupBy("shard").applyInArrow(merge, "words array<long>, a long, hashed long")


def _phrase_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return text.mix(a ^ text.mix(b + np.uint64(1)))


def _count_rare(documents: DataFrame, keys: np.ndarray, rare: np.ndarray, least: int) -> DataFrame:
    """``(words, a)``: phrases with a frequent word that has no id, counted by their word keys."""
    shared = documents.sparkSession.sparkContext.broadcast((keys, rare))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, without = shared.value
        for block in text.blocks(batches):
            _, _, found, follows = _keys(block)
            has_id = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
            no_id = ~has_id & _has(without, found)
            usable, holds = has_id | no_id, no_id
            for size in range(2, LONGEST + 1):
                n = max(len(found) - size + 1, 0)
                usable = usable[:n] & (has_id | no_id)[size - 1 :] & follows[size - 2 : len(follows) - 1]
                holds = holds[:n] | no_id[size - 1 :]
                at = np.flatnonzero(usable & holds)
                words = found[at[:, None] + np.arange(size)].view(np.int64)
                ends = pa.array(np.arange(0, words.size + 1, size, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(words.ravel()))], ["words"])

    found = documents.mapInArrow(find, "words array<long>")
    return found.groupBy("words").agg(F.count("*").alias("a")).where(F.col("a") >= least)


def _with_ids(frequent: DataFrame, most: int) -> int:
    """The least count at which no more than ``most`` words are left, in powers of two."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    total = 0
    for row in sorted(frequent.groupBy(power).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            return 2 << row["power"]
    return 0


# --------------------------------------------------------------- collocations


def frequent_phrases(documents: DataFrame, words: DataFrame, stored: Stored, least: int, most_words: int = MOST_WORDS) -> DataFrame:
    """``(words, a)``: every phrase of 2 to 5 words that occurs ``least`` times in one language, as word keys."""
    frequent = words.where(F.col("n") >= least)
    bar = _with_ids(frequent, most_words)
    keys = np.sort(frequent.where(F.col("n") >= bar).select("key").toArrow()["key"].to_numpy().view(np.uint64))
    rare = _bits(frequent.where(F.col("n") < bar), "key")
    total = words.agg(F.sum("n")).first()[0] or 0
    shard_bits = min((total // SHARD_WORDS).bit_length(), 14)
    found, shorter = [], None
    for size in range(2, LONGEST + 1):
        if not len(keys) or (size > 2 and shorter is None):
            break
        counted = stored.keep(_count(documents, size, keys, shorter, least, shard_bits))
        found.append(counted.select("words", "a"))
        shorter = _bits(counted, "hashed")
    if rare is not None:
        found.append(stored.keep(_count_rare(documents, keys if len(keys) else np.zeros(1, np.uint64), rare, least)))
    out = documents.sparkSession.createDataFrame([], "words array<long>, a long")
    for part in found:
        out = out.union(part)
    return out


def collocations(documents: DataFrame, least_count: int = 100, per_language: int = 2000, most_words: int = MOST_WORDS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that say most about each other's parts.

    ``documents`` holds text and lang; a null lang is ``und``, a null text
    empty.  Words are lower-cased (A-Z); phrases never cross punctuation, line
    breaks or texts.  ``a`` counts a phrase, ``l`` and ``r`` its two parts at
    the cut with the lowest score, and ``n`` all words of the language; the
    score is 1000 times how much more often the parts meet than by chance.  A
    phrase that never occurs outside a longer one is left out.
    """
    stored = Stored(documents.sparkSession, "phrases")
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words = stored.keep(vocabulary(texts))
    phrases = stored.keep(frequent_phrases(texts, words, stored, least_count, most_words))

    single = words.where(F.col("n") >= least_count)
    parts = phrases.union(single.select(F.array("key"), "n"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = phrases.where(size > 2).select(inner.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    alone = phrases.join(longer, "words", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    of_lang = single.select(F.col("key").alias("_first"), "lang").join(totals, "lang")
    alone = alone.withColumn("_first", F.col("words")[0]).join(of_lang, "_first")

    cuts = alone.select("lang", "n", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    score = F.expr("cast(1000 as decimal(38, 0)) * a * n div (cast(l as decimal(38, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "n", "words", "a").agg(lowest).select("lang", "n", "words", "a", "cut.*")

    # Texts are needed only for phrases that can be among the first, ties included.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = stored.keep(scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= per_language))
    spelled = first.select("words", F.posexplode("words").alias("at", "key")).join(single.select("key", "word"), "key")
    spelled = spelled.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = first.join(spelled, "words").withColumn("phrase", F.array_join("spelled.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language)
    return named.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
