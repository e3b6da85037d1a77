"""Corpus queries: one function of ``(spark, data_dir)`` each.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``
as Parquet.  Tokenizer files come from the folder named by the environment
variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesales.llm import (
    bpe,
    contamination,
    hard_negatives,
    language,
    language_model,
    near_duplicates,
    phrases,

    quality,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    token_counts,
    topk_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, as counts and digests."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048 tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def _held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out of the training."""
    documents = _table(spark, data_dir, "documents")
    model = language.fit(documents.where(~_held_out(5, 0)))
    return language.predict(documents.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out of the training."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit(documents.where(~_held_out(5, 0)), _table(spark, data_dir, "labels").where(~_held_out(5, 0)))
    return quality.score(documents.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their shingles, directly or through others."""
    groups = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document holds, as counts and a digest."""
    cleaned = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), width=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def _whole(column: str) -> F.Column:
    """Vector components in steps of 1/256, as whole numbers."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def _finite(column: str) -> F.Column:
    return F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    embeddings = _table(spark, data_dir, "embeddings").where(_finite("embedding"))
    vectors = embeddings.select("vec_id", _whole("embedding").alias("vector"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as counts and a digest."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = suffix_dedup.cut_repeats(documents, length=400).select("doc_id", "_cut.*")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document; a seventh of the documents is held out of the training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", _held_out(7, 2).alias("held_out"), "text")
    return language_model.score_texts(documents, ~F.col("held_out"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the items they hold."""
    return contamination.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol, line and repeat counts, and whether they are usual for its language and source."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(documents, failed).select("doc_id", *counts, "base_failed", "kept")


def hard_negatives_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding and its five nearest of the same label, the closest ones of other labels.

    A seventh of the labels is moved to the next one first, as wrongly labelled rows would be.
    """
    embeddings = _table(spark, data_dir, "embeddings").where(_finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = embeddings.select("vec_id", label.alias("label"), _whole("embedding").alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=5, least_percent=80)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"), least_count=100, per_language=2000)
