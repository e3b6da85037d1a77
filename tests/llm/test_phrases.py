"""Phrase counts and scores against plain Python, and the counters' exact round trip.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telesales.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words string, n long"


def _brute(rows, least, per_language):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in common.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= common[q[i:j]]}
        rows = []
        for phrase in common.keys() - inside:
            a = common[phrase]
            cuts = ((count[phrase[:k]], count[phrase[k:]], k) for k in range(1, len(phrase)))
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for x, y, k in cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        ranked = enumerate(sorted(rows)[:per_language], 1)
        out += [(lang, rank, p.decode(), -a, x, y, total[lang], -s) for rank, (s, a, p, x, y) in ranked]
    return out


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(6)
    words = "New york York is is a big city é ñandú don't x1 the the of".split()
    ends = [" ", " ", " ", " ", "\t", ", ", ". ", "\n", " - "]
    texts = ["".join(rnd.choice(words) + rnd.choice(ends) for _ in range(rnd.randint(0, 90))) for _ in range(80)]
    texts += [None, "", " \t.,", "ha " * 3000, "once upon a time there was " * 40, "once upon a time there was"]
    return [(t, rnd.choice(["en", "fr", None, "und"])) for t in texts]


@pytest.mark.parametrize("most_words, per_language", [(phrases.MOST_WORDS, 2000), (phrases.MOST_WORDS, 7), (5, 2000), (0, 2000)])
def test_phrases_match_plain_counts(spark, rows, most_words, per_language):
    """Also when only some of the frequent words, or none, get an id."""
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(4)
    got = phrases.collocations(docs, least_count=10, per_language=per_language, most_words=most_words).collect()
    assert sorted(map(tuple, got)) == sorted(_brute(rows, 10, per_language))


def test_tables_without_frequent_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "a b c", "en", "", 1)], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [2, 3, 4, 5])
@pytest.mark.parametrize("shard_bits", [0, 3])
def test_filters_keep_every_phrase_and_count(size, shard_bits):
    draw = np.random.default_rng(size)
    ids = draw.integers(0, phrases.MOST_WORDS, 3000 + size, endpoint=True).astype(np.uint64)
    at = np.arange(3000)
    packed = phrases.pack(ids, at, size)
    assert (phrases.unpack(*packed, size) == ids[at[:, None] + np.arange(size)]).all()
    mixed = phrases.permute(*packed, size)
    assert all((x == y).all() for x, y in zip(phrases.permute(*mixed, size, back=True), packed))
    order = np.lexsort(mixed[::-1])
    a, b = mixed[0][order], mixed[1][order]
    shards = a >> np.uint64(phrases._widths(size)[0] - shard_bits)
    for shard in np.unique(shards):
        own = shards == shard
        row = phrases.to_filter(a[own], b[own], at[own] + 1, size, shard_bits)
        back = phrases.from_filter(row, size, shard_bits)
        assert all((x == y).all() for x, y in zip(back, (a[own], b[own], at[own] + 1)))
