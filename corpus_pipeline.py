"""From raw documents to token ids, ready for training a language model.

Each stage takes the documents that the one before kept, as
``(spark, docs, sf_dir)``, and returns a DataFrame; ``run`` writes each result
as Parquet and reads it back for the next.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telesales.llm import bpe, contamination, language, near_duplicates, substring_dedup, suffix_dedup
from telesales.llm.stored import Stored


def _apart(docs: DataFrame) -> DataFrame:
    """``(doc, text)`` with all other columns in ``doc``, so that none of their names can clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"), "text")


def _together(apart: DataFrame, columns: list[str], changed: dict[str, Column]) -> DataFrame:
    """The ``columns`` again, some of them ``changed``."""
    return apart.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in the language where it is missing, and drop texts without any letter or in none of the corpus's languages.

    Without any labelled text no language can be learned; all texts with letters stay then.
    """
    model = language.fit(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(_apart(docs), model, only_known=True, keep_text=True)
    found = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return _together(found, docs.columns, {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred")})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows without a doc_id stay."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take strings of 400 bytes and passages of 50 words that occurred before out of the texts; their first occurrence stays.

    Strings also repeat within one text, passages in another one.  Documents that hold nothing else go.
    """
    cut = suffix_dedup.cut_repeats(_apart(docs).select("doc.doc_id", "text", "doc"), keep_first=True)
    same = F.size("_cut.removed") == 0
    text = F.when(same, F.col("text")).otherwise(F.col("_cut.kept").cast("string")).alias("text")
    cut = Stored(spark, "without-strings").keep(cut.select("doc_id", text, "doc", same.alias("same")))
    # 50 words can be shorter than 400 bytes.
    cut = substring_dedup.cut_passages(cut, width=50)
    same, text = F.col("same") & F.col("_left").isNull(), F.coalesce("_left", "text")
    cut = cut.where(same | text.rlike(r"\S")).withColumn("text", text)
    return _together(cut, docs.columns, {"text": F.col("text"), "n_chars": F.length("text").cast("long")})


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = contamination.leaked_items(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, tokens, n_bytes)``: byte-pair ids of each text, and the bytes that they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), ranks), ranks)
    return decoded.select("doc_id", "tokens", F.length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("benchmark items", drop_benchmark_items),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    stored = Stored(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = stored.keep(stage(spark, docs, sf_dir))
    return docs
