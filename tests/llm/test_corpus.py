"""Corpus operators against brute force on small rows, odd ones included.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from telesales.llm import (
    bpe,
    contamination,
    grams,
    language,
    language_model,
    near_duplicates,
    quality,
    suffix_dedup,
    text,
    token_counts,
    topk_search,
)

WORDS = "alpha beta gamma delta The of and é ñandú x1 42 don't stop. end,".split()
SCHEMA = "doc_id long, text string, lang string, kept int, score double, removed string"


def _texts():
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 150))) for _ in range(40)]
    texts += [texts[3], texts[3] + " more", "copy " + texts[5] + "  \n", texts[7][:200] + texts[8]]
    texts += [None, "", "  \t ", "?! 123", "word", "é" * 300, "a b\x0bc\n\n  d " * 200, "long " * 9000]
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with nulls, empty and long texts, copies, and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, 1, None, "x") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, rows, empty):
    ranks = bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs.union(docs.limit(3)), ranks, 50, 12), ranks).collect()}
    for i, t in rows:
        assert got[i].tokens == library.encode_ordinary(t or "")
        assert bytes(got[i].decoded).decode() == (t or "")
    assert bpe.encode(empty, ranks).count() == 0


def test_blank_lines_at_a_seam_encode_as_in_the_whole_text(spark):
    ranks = bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    body = "The end.\n\nNext one:\n\n\n  then more.  And\t\tso on\n \nuntil it ends. "
    texts = [(i, "x" * i + body * 3) for i in range(len(body))]
    got = bpe.encode(spark.createDataFrame(texts, "doc_id long, text string"), ranks, 50, 12).collect()
    assert {r.doc_id: r.tokens for r in got} == {i: library.encode_ordinary(t) for i, t in texts}


def test_token_counts_match_the_library(docs, rows, empty, spark):
    path = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    more = [(1000, "a<|endoftext|>b <|startoftext|>"), (1001, "ΑΣ İx it's I'LL 漢字 🙂🙂 12³"), (None, "no id")]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    for r in token_counts.count_tokens(frame, path).collect():
        text = dict(rows + more)[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(empty, path).count() == 0


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, rows, empty):
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(200)]
    family = []
    for i in range(60):  # one group whose members differ in up to six words
        own = list(base)
        for _ in range(rnd.randint(0, 6)):
            own[rnd.randrange(200)] = f"new{rnd.randrange(10**6)}"
        family.append((500 + i, " ".join(own)))
    frame = docs.select("doc_id", "text").union(spark.createDataFrame([*family, (None, family[0][1])], "doc_id long, text string"))
    sets = {i: _shingles(t) for i, t in rows + family}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared * 100 >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(frame, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_pairs_compared_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Copies that lack a few words each: many are just short of a link, and few need a comparison."""
    rnd, compared = random.Random(8), []
    copies = [(i, " ".join(f"w{k}" for k in range(150) if k not in set(rnd.sample(range(150), i % 6)))) for i in range(400)]
    for name in ("_alike", "_linked"):
        check = getattr(near_duplicates, name)
        monkeypatch.setattr(near_duplicates, name, lambda pairs, *rest, check=check: (compared.append(pairs.count()), check(pairs, *rest))[1])
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), percent=85).collect()}
    sets, group = {i: _shingles(t) for i, t in copies}, {i: i for i, _ in copies}
    for a, b in combinations(sorted(sets), 2):
        if group[a] != group[b] and len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert got == group and 50 < len(set(group.values())) < 350
    assert sum(compared) < 20 * len(copies)


def test_bands_follow_the_threshold():
    """Signatures drawn at random for pairs right at the threshold: the stated chance of a miss is the counted one."""
    draw = np.random.default_rng(6)
    assert near_duplicates.band_rows(85) == 8 and near_duplicates.band_rows(80) == 6
    bands = np.argsort(draw.random((near_duplicates.BANDS, near_duplicates.MINIMA)), axis=1)[:, :8]
    equal = draw.random((20_000, near_duplicates.MINIMA)) < 0.7
    apart = ~equal[:, bands].all(2).any(1)
    assert apart.mean() == pytest.approx(near_duplicates.missed(70, 8), abs=0.02)
    for percent in (50, 70, 90, 99):
        assert near_duplicates.missed(percent, near_duplicates.band_rows(percent)) <= near_duplicates.MOST_MISSED


@pytest.mark.parametrize("most_per_anchor", [10_000, 1])
def test_repeated_strings_match_brute_force(docs, rows, empty, most_per_anchor):
    length, texts, want = 30, {i: (t or "").encode() for i, t in rows}, {}
    times = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for i, t in texts.items():
        cut = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                cut[k : k + length] = b"\1" * length
        spans = sum(1 for part in bytes(cut).split(b"\0") if part)
        want[i] = len(t), sum(cut), spans, hashlib.sha256(bytes(x for x, c in zip(t, cut) if not c)).hexdigest()
    got = suffix_dedup.cut_repeats(docs, length, most_per_anchor).select("doc_id", "_cut.*").collect()
    found = {r.doc_id: (r.n_bytes, sum(s.high - s.low for s in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in got}
    assert found == want
    assert suffix_dedup.cut_repeats(empty).count() == 0


def test_top_k_matches_all_scores(spark):
    rnd = random.Random(8)
    vectors = {i: [float(rnd.randint(-9, 9)) for _ in range(6)] for i in range(400)}
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (None, [9.0] * 6)]
    frame = spark.createDataFrame([*vectors.items(), *odd, (5, vectors[5])], "vec_id long, vector array<double>")
    want = set()
    for q in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(scores[:5])}
    got = topk_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want and len(got) == len(want)
    assert topk_search.top_k(frame.where("false"), F.lit(True)).count() == 0


def test_text_scores_count_words_exactly(docs, rows, empty):
    got = {r.doc_id: r for r in language_model.score_texts(docs.select("doc_id", "text"), F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base)
    assert all(r.score < 0 for r in got.values())
    assert language_model.score_texts(empty.select("doc_id", "text"), F.lit(True)).count() == 0


def test_probabilities_of_all_words_sum_to_one(spark):
    """Kept words, rarer ones and one new word for each shared unit make up the whole, whatever the vectors."""
    known = {f"w{i:x}{'ab' if i % 2 else 'cd'}": 1 + 3000 // (i + 1) for i in range(1500)}
    frame = spark.createDataFrame([(0, " ".join(w for w, n in known.items() for _ in range(n)))], "doc_id long, text string")
    counts = language_model.count_words(frame).cache()
    vocabulary = language_model.build_vocabulary(counts, kept_words=1200)
    assert 500 < (vocabulary.leaves >= 0).sum() < 1200 and vocabulary.leaf_sizes.max() == language_model.LEAF

    draw = np.random.default_rng(2)
    units, size = language_model.UNITS, language_model.SIZE
    # All units give the same context, so a word is as likely after any other.
    given = np.tile(draw.normal(0, 0.3, size), (units, 1))
    parts = [given, draw.normal(0, 1, (language_model.CONTEXT, size)), draw.normal(0, 1, (units, size)), draw.normal(0, 1, units)]
    words = draw.normal(0, 1, (len(vocabulary.words), size + 1))
    words[-1] = [0] * size + [-1e4]
    vectors = language_model.Vectors(*(x.astype(np.float32) for x in [*parts, words]))

    endings = [a + b for a in "abcdefghijklmnopqrstuvwxyz0123456789" for b in "abcdefghijklmnopqrstuvwxyz0123456789"]
    new = {}
    for ending in endings:
        block = next(text.blocks([pa.RecordBatch.from_pydict({"text": [f"new{ending}"]})]))
        new.setdefault(int(language_model._tokens(block)[1][0]), f"new{ending}")
    assert len(new) == language_model.SHAPES
    asked = spark.createDataFrame(list(enumerate(["", *known, *new.values()])), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score(asked, counts, vocabulary, vectors).collect()}
    end = scores.pop(0)
    assert 10**end + sum(10 ** (s - end) for s in scores.values()) == pytest.approx(1, abs=1e-3)


def test_model_beats_single_words_on_held_out_texts(spark):
    rnd = random.Random(3)
    topics = ["the and of to is that with for was this".split(), "der und die das nicht ist ein mit von zu".split()]
    made = [(i, " ".join(rnd.choice(topics[i % 2]) for _ in range(80))) for i in range(600)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    held_out = language_model.score_texts(frame, F.col("doc_id") < 500).where("doc_id >= 500")
    sums = held_out.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    # Knowing the topic saves nearly one bit a word.
    assert sums.model - sums.base > 100 * 80 * 0.6 * math.log10(2)


def test_model_tells_rare_words_apart_by_topic(spark):
    """Words that share a unit by their ending still follow the topic, each by a vector of its own."""
    rnd = random.Random(7)
    common = ["the and of to is that with for was this".split(), "der und die das nicht ist ein mit von zu".split()]
    rare = [[f"w{topic}{i:03d}ab" for i in range(150)] for topic in range(2)]
    made = [(i, " ".join(rnd.choice((common if k % 2 else rare)[i % 2]) for k in range(80))) for i in range(3000)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    training = frame.where("doc_id < 2700")
    counts = language_model.count_words(training).cache()
    vocabulary = language_model.build_vocabulary(counts)
    vectors = language_model.fit(training, vocabulary)
    alike = vectors._replace(words=vectors.words * np.append(np.zeros(language_model.SIZE, np.float32), np.float32(1)))
    held_out = frame.where("doc_id >= 2700")
    told, even = (language_model.score(held_out, counts, vocabulary, v).agg(F.avg("score")).first()[0] for v in (vectors, alike))
    assert told - even > 10 * 0.6 * math.log10(2)


def test_languages_of_held_out_texts(spark, docs):
    common = {"en": "the and of to is that with", "de": "der und die das nicht ist ein", "fr": "le et les des une est que", "es": "el los una por que del con"}
    rnd = random.Random(1)
    made = [(i, " ".join(rnd.choice(common[c].split()) for _ in range(30)), c) for i, c in enumerate(sorted(common) * 40)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit(frame.where("doc_id % 4 < 4 and doc_id < 120"))
    got = language.predict(frame.where("doc_id >= 120"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in language.predict(docs.select("doc_id", "text"), model).collect()}
    assert [odd[i] for i in range(44, 48)] == ["und"] * 4
    assert language.predict(frame.select("doc_id", "text"), language.fit(frame.where("false"))).where("lang_pred != 'und'").count() == 0


def test_language_stage_drops_texts_in_no_known_language(spark):
    common = {"en": "the and of to is that with", "de": "der und die das nicht ist ein"}
    rnd = random.Random(2)
    made = [(i, " ".join(rnd.choice(common[c].split()) for _ in range(30)), c if i % 9 else None) for i, c in enumerate(sorted(common) * 60)]
    odd = [(900, "όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια", "en"), (901, "12 ?!", "en"), (902, None, "de")]
    frame = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, frame, "").collect()}
    assert got == {i: sorted(common)[i % 2] for i, _, _ in made}
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "").collect()
    assert {r.doc_id for r in kept} == {i for i, _, _ in made} | {900}


def test_quality_of_held_out_texts(spark, docs):
    rnd = random.Random(1)
    made = [(i, " ".join(rnd.choice(WORDS) + ("$$$" if i % 5 == 0 else "") for _ in range(40)), int(i % 5 > 0)) for i in range(300)]
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality.fit(frame.select("doc_id", "text"), frame.where("doc_id < 200").select("doc_id", "quality"))
    got = quality.score(frame.where("doc_id >= 200"), model).collect()
    assert sum(r.quality == r.predicted for r in got) >= 0.97 * len(got)
    assert quality.score(docs.select("doc_id", "text"), model).where("score between 0 and 1").count() == docs.count()


def test_quality_is_learned_from_every_labelled_text(spark):
    # Each text has a sign of its own, so a text that's left out would leave a weight of zero.
    made = [(i, chr(0x4E00 + i) * 3, i % 2) for i in range(2600)]
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality.fit(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))
    held = grams.table_features(pa.table({"text": [t for _, t, _ in made]}), grams.AS_WRITTEN).any(0)
    assert held.sum() > 2000
    assert (model.weights[held] != 0).all()


def test_quality_cut_lies_at_the_share_of_poor_texts(spark):
    values = spark.range(1000).selectExpr("double(id) AS x")
    assert quality.quantile(values, "x", 0.25) == 249.5
    assert quality.quantile(values.where("x = 7"), "x", 0.25) == 7


def test_benchmark_items_are_found_in_any_case_and_lightly_reworded(spark, docs, empty):
    rnd = random.Random(6)

    def word():
        return "".join(rnd.choice("abdeilmnorstu") for _ in range(7))

    def filler(n):
        return " ".join(word() for _ in range(n))

    items = [(i, filler(30) + ".") for i in range(20)] + [(99, None), (98, "")]
    reworded = [w if k % 6 else word() for k, w in enumerate(items[1][1].split())]
    texts = [(0, f"{filler(80)} {items[0][1].upper()} {filler(70)}"), (1, f"{filler(60)}, {' '.join(reworded)} {filler(9)}")]
    texts += [(i, filler(200)) for i in range(2, 60)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(texts, "doc_id long, text string").union(docs.where("doc_id > 43").select(F.col("doc_id") + 1000, "text"))
    got = {(r.doc_id, r.item_id) for r in contamination.leaked_items(frame, benchmark).collect()}
    assert got == {(0, 0), (1, 1)}
    assert contamination.leaked_items(empty, benchmark).count() == 0
    assert contamination.leaked_items(frame, benchmark.where("false")).count() == 0


def test_benchmark_search_takes_texts_in_small_portions():
    sizes = [40_000, 0, 80_000, 30_000, 200_000, 5, 0]  # made up: one text is longer than a portion
    codes = pa.array([np.arange(n, dtype=np.int32) for n in sizes], pa.list_(pa.int32()))
    batch = pa.record_batch([pa.array(range(len(sizes)), pa.int64()), codes], ["doc_id", "codes"])
    portions = list(contamination._portions([batch.slice(1), batch.slice(0, 0), batch.slice(0, 1)]))
    assert [p["doc_id"].to_pylist() for p in portions] == [[1, 2, 3], [4], [5, 6], [0]]
    assert [len(p["codes"].flatten()) for p in portions] == [110_000, 200_000, 5, 40_000]
    assert [contamination._halves(p)[3][-1] for p in portions] == [80_000 // 16 + 30_000 // 16 + 6, 200_000 // 16 + 2, 4, 40_000 // 16 + 2]


def test_benchmark_items_in_many_documents_are_all_found(spark):
    rnd = random.Random(8)
    common = [f"common{i}" for i in range(12)]

    def filler(n):
        return " ".join(rnd.choice(common) if rnd.random() < 0.3 else f"w{rnd.getrandbits(40)}" for _ in range(n))

    often = [f"item{i}" for i in range(30)]
    items = [(0, " ".join(often)), (1, " ".join(rnd.choice(common) for _ in range(24))), (2, "common3 common4")]
    texts = [f"{filler(rnd.randint(20, 90))} {items[0][1]} {filler(40)}" for _ in range(60)]
    texts += [f"{filler(50)} {' '.join(w if k % 5 else 'other' for k, w in enumerate(often))} {filler(40)}"]
    texts += [f"{filler(35)} {items[1][1]} {filler(40)}"] + [filler(150) for _ in range(60)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.leaked_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {d for d, i in got if i == 0} == set(range(61))
    assert {d for d, i in got if i == 1} == {61}
    assert {d for d, i in got if i == 2} >= {d for d, t in enumerate(texts) if items[2][1] in t}


def test_long_benchmark_items_are_found(spark):
    rnd = random.Random(9)
    vocabulary = [f"w{i}" for i in range(4000)]

    def filler(n):
        return rnd.choices(vocabulary, k=n)

    items = [filler(n) for n in (40, 120, 200, 300, 600, 1500)]
    texts = [[*filler(70), *words, *filler(90)] for words in items]
    texts += [[*filler(33), *(w if k % 6 else "other" for k, w in enumerate(items[4])), *filler(20)]]
    texts += [[*filler(50), *items[5][:500], *filler(50)]] + [filler(300) for _ in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = contamination.leaked_items(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(6)} | {(6, 4)}
    assert all(r.share == 1 for r in found if r.doc_id < 6)


def test_labelled_samples_are_bounded_and_keep_small_labels_whole(spark):
    rows = [(i, f"text {i}", "common" if i % 100 else "rare") for i in range(5000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = [r["label"] for r in grams.labelled_sample(documents, "label", 200).collect()]
    assert (sample.count("common"), sample.count("rare")) == (200, 50)
