"""The corpus pipeline, stage by stage and as a whole.  All texts and benchmark items are made up."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from telesales.llm import bpe, suffix_dedup

# `_id`, `doc` and `_cut` are columns that the stages must carry along unharmed.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, doc string, _cut string"
COMMON = {"en": "the and of to is that with for was from", "de": "der und die das nicht ist ein mit von auch"}


def prose(seed, lang="en", words=60):
    rnd = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(rnd.choice([*COMMON[lang].split(), "".join(rnd.choices(letters, k=6))]) for _ in range(words))


def table(spark, texts):
    rows = [(i, t, "en", "web", len(t) if t is not None else None, "a", "b", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_first_occurrence_of_a_passage_stays(spark):
    passage = prose(1, words=120)
    texts = {
        1: "First � text. " + passage + " End one.",
        2: "Second � text, é" + passage + "é and its end.",
        3: passage,
        4: "Nothing repeated � here.",
        5: None,
        6: prose(2, words=100) + " twice " + prose(2, words=100),
    }
    docs = table(spark, texts)
    out = corpus_pipeline.drop_repeated_strings(spark, docs, "")
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == docs.columns
    assert got.keys() == {1, 2, 4, 5, 6}  # 3 held nothing else
    assert got[1].text == texts[1] and got[4].text == texts[4] and got[5].text is None
    assert got[2].text == "Second � text, éé and its end."
    assert got[6].text in (prose(2, words=100) + " twice ", prose(2, words=100) + " twice")
    assert all(r.n_chars == len(r.text) and (r._id, r.doc, r._cut) == ("a", "b", "c") for r in got.values() if r.text)


def test_passages_of_short_words_are_taken_out_too(spark):
    """Sixty words of under 400 bytes, once with other spaces."""
    passage = " ".join(f"{chr(97 + i % 26)}{i}" for i in range(60))
    texts = {1: "First é. " + passage + " End  one.", 2: "Second\n é,  " + passage.replace(" ", "  ") + " and\n its  end.", 3: passage, 4: "a b  c", 5: None}
    assert len(passage) < 300
    docs = table(spark, texts)
    out = corpus_pipeline.drop_repeated_strings(spark, docs, "")
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == docs.columns
    assert {i: r.text for i, r in got.items()} == {1: texts[1], 2: "Second\n é,  and\n its  end.", 4: texts[4], 5: None}
    assert all(r.n_chars == len(r.text) for r in got.values() if r.text)


@pytest.mark.parametrize("most_per_anchor", [10_000, 1])
def test_later_occurrences_match_brute_force(spark, most_per_anchor):
    rnd = random.Random(5)
    parts = ["".join(rnd.choices("abc é", k=50)) for _ in range(6)]
    texts = {i: "".join(rnd.choice(parts)[rnd.randint(0, 9) :] for _ in range(rnd.randint(0, 6))) for i in range(40)}
    length, seen, want = 20, set(), {}
    for i, text in texts.items():
        data = text.encode()
        cut = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                cut[k : k + length] = b"\1" * length
            seen.add(data[k : k + length])
        want[i] = {k for k, c in enumerate(cut) if c}
    spans = suffix_dedup.repeated_spans(table(spark, texts), length, most_per_anchor, keep_first=True).collect()
    got = {i: set() for i in texts}
    for r in spans:
        got[r.doc_id].update(range(r.low, r.high))
    assert got == want


def test_seams_never_cut_characters():
    text = "aéb€c".encode()
    for low in range(len(text)):
        for high in range(low, len(text) + 1):
            a, b = suffix_dedup.whole_characters(text, low, high)
            if a < b:
                assert low <= a and b <= high
                (text[:a] + text[b:]).decode()


def test_one_document_of_each_group_stays(spark):
    texts = {1: prose(1), 2: prose(1) + " more", 3: prose(2), 4: None, 5: ""}
    got = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 5]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus of two languages with a near copy, a shared passage, a leaked item and a text in no known language."""
    texts = {i: (prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 60)}
    texts[200] = texts[0][0] + " copied", "en"
    texts[201] = prose(900, words=80) + " " + prose(901, words=150), "en"
    texts[202] = prose(902, words=80) + " " + prose(901, words=150), None
    texts[203] = prose(903) + " " + prose(950, words=40) + " " + prose(904), "en"
    texts[204] = "όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα", "en"
    texts[205] = None, "en"
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, "web", len(t or "")) for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{out}/documents.parquet")
    items = [(1, prose(950, words=40)), (2, prose(951, words=40))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, texts


def test_documents_with_a_benchmark_item_go(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    got = corpus_pipeline.drop_benchmark_items(spark, docs, folder[0])
    assert {r.doc_id for r in docs.select("doc_id").subtract(got.select("doc_id")).collect()} == {203}


def test_whole_run(spark, folder):
    out, texts = folder
    got = {r.doc_id: r.tokens for r in corpus_pipeline.run(spark, out).collect()}
    assert got.keys() == texts.keys() - {200, 203, 204, 205}
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    assert all(library.decode(got[i]) == texts[i][0] for i in got if i != 202)
    assert library.decode(got[202]).strip() == prose(902, words=80)


def test_stages_take_empty_tables(spark):
    empty = table(spark, {1: "x"}).where(F.lit(False))
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_strings):
        assert stage(spark, empty, "").count() == 0
