"""Quality rules against plain Python counts, and limits that follow the source.  All texts are made up."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telesales.llm import quality_rules
from telesales.llm.stored import Stored

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, limits string"
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c d e f g h a b c d e f g h i",
    "x x x x x x x x x",
    "same line\nsame line\n\n\nother\n  \n  \nsame line",
    "#tag $5 & <b> | 100% * é ñandú \x0b\x0c end",
    "long " * 30000,
]


def _counts(text):
    """The measures of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measures_match_plain_counts(spark):
    rnd = random.Random(2)
    texts = TEXTS + [" ".join(rnd.choice("ab cd ef".split()) for _ in range(rnd.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, "s", "taken", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in quality_rules.measure(docs).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def judged(spark):
    """Two sources, one of forum posts full of symbols, each with documents unlike its others; and a tiny source."""
    rnd = random.Random(3)

    def prose(symbols):
        words = [rnd.choice("the quick brown foxes jumped over lazy dogs again today".split()) for _ in range(80)]
        return " ".join(w + "#$" if rnd.random() < symbols else w for w in words)

    rows = [(i, prose(0), "en", "news", "", "") for i in range(400)]
    rows += [(1000 + i, prose(0.3), "en", "forum", "", "") for i in range(400)]
    rows += [(2000, prose(0.3), "en", "news", "", ""), (2001, "x" * 40 + " " + "abcdefghijklmnop " * 80, "en", "forum", "", "")]
    rows += [(3000, prose(0), "en", "tiny", "", ""), (3001, prose(0), None, None, "", ""), (3002, None, "en", "news", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return {r.doc_id: r for r in quality_rules.judge(docs, F.col("n_words") == 0).collect()}


def test_limits_follow_each_source(judged):
    assert all(judged[i].kept for i in judged if i < 2000)
    assert not judged[2000].kept  # usual in the forum, not in the news
    assert not judged[2001].kept


def test_small_and_unnamed_sources_use_wider_ranges(judged):
    assert judged[3000].kept and judged[3001].kept
    assert judged[3002].base_failed and not judged[3002].kept
    assert len(judged) == 805


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA), F.col("n_words") < 20).count() == 0


def test_sketches_of_sources_merge_to_those_of_the_language(spark):
    docs = spark.createDataFrame([(i, "w" * (1 + i % 9), "en", f"s{i % 40}", "", "") for i in range(1000)], SCHEMA)
    ranges = quality_rules.usual_ranges(quality_rules.measure(docs), Stored(spark, "test")).collect()
    assert len(ranges) == 40
    # No source has enough documents: all share the range of the language, whose quartiles are 3, 5 and 7.
    assert {(r.limits.word_length_low, r.limits.word_length_high) for r in ranges} == {(3 - 10.0, 7 + 10.0)}
