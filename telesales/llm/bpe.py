"""Byte-level byte-pair encoding and decoding of whole texts.

Texts up to ``chunk_chars`` are encoded as they are.  Longer ones are cut
into chunks that overlap, which are split into pre-tokens in parallel.  The
splitter remembers nothing, so once two neighbouring chunks agree on one
boundary within their overlap they agree on all that follow: the text is cut
there, and the resulting pieces are encoded in parallel, each giving exactly
the ids it has within the whole text.  Where an overlap holds no common
boundary (a run of a single pre-token), the rest of that text stays one piece.
Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesales.llm.stored import with_fields

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def read_ranks(ranks_file: str) -> bytes:
    """The rank file: per line a token in base 64 and its rank."""
    with open(ranks_file, "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)  # kept by a worker from task to task
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(ranks: bytes) -> list[bytes]:
    parsed = parse_ranks(ranks)
    table = [b""] * (max(parsed.values(), default=-1) + 1)
    for token, rank in parsed.items():
        table[rank] = token
    return table


def pre_token_starts(text: str, pattern: regex.Pattern) -> list[int]:
    return [m.start() for m in pattern.finditer(text)]


def _tokens(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``texts`` with its string column ``text`` replaced by ``tokens``."""
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in texts.columns if c != "text"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            for first in range(0, batch.num_rows, 512):  # bounds the ids held at once
                ids = [np.array(encoding.encode_ordinary(t.as_py()), np.int32) for t in text[first : first + 512]]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                own = batch.slice(first, len(ids))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), tokens], [*kept, "tokens"])

    return texts.select(*kept, "text").mapInArrow(encode, with_fields(texts, "text", "tokens array<int>"))


def _chunks(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``(text_key, part, text)``: each chunk with the first ``overlap`` characters of the next."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                text = text.as_py()
                parts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key] * len(parts), pa.string()),
                        pa.array(range(len(parts)), pa.int32()),
                        pa.array([text[i : i + chunk + overlap] for i in parts], pa.string()),
                    ],
                    ["text_key", "part", "text"],
                )

    return long_texts.mapInArrow(cut, "text_key string, part int, text string")


def _boundaries(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Adds the pre-token starts in both overlaps, as ``head`` and ``tail`` counted from the overlap's start.

    Starts after white space are left out: at a text's end white space is split in another way than before a word.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text"):
                text = text.as_py()
                starts = [s for s in pre_token_starts(text, pattern) if not text[max(s - 1, 0)].isspace()]
                heads.append([s for s in starts if 0 < s < overlap])
                tails.append([s - chunk for s in starts if s > chunk])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(split, "text_key string, part int, text string, head array<int>, tail array<int>")


def _pieces(chunks: DataFrame, chunk: int) -> DataFrame:
    """``(text_key, piece, text)``: whole pre-tokens only, in order, covering each text once."""
    order = Window.partitionBy("text_key").orderBy("part")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    found = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    cuts = chunks.withColumn("found", found).withColumn("cut", F.when(F.count_if(F.col("found").isNull()).over(so_far) == 0, F.col("found")))
    cuts = cuts.withColumn("from", F.coalesce(F.lag("cut").over(order), F.lit(0))).withColumn(
        "piece", F.count("cut").over(order.rowsBetween(Window.unboundedPreceding, -1))
    )
    own = F.col("text").substr(F.col("from") + 1, F.lit(chunk) + F.coalesce("cut", F.lit(0)) - F.col("from"))
    parts = F.array_sort(F.collect_list(F.struct("part", own.alias("own"))))
    return cuts.groupBy("text_key", "piece").agg(F.concat_ws("", F.transform(parts, lambda p: p["own"])).alias("text"))


def text_key(text: Column) -> Column:
    """Stands for a long text while its pieces are apart."""
    return F.sha2(text, 256)


def encode(
    documents: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """``(doc_id, tokens)`` for every row of ``documents`` (doc_id, text), without special tokens.

    Null and empty texts have no tokens; repeated rows each give a row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = _tokens(texts.where(~is_long), ranks)
    long_texts = texts.where(is_long).select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    chunks = _chunks(long_texts.select("text_key", "text"), chunk_chars, overlap_chars)
    chunks = chunks.dropDuplicates(["text_key", "part"])  # a repeated text is encoded once
    pieces = _pieces(_boundaries(chunks, chunk_chars, overlap_chars), chunk_chars)
    encoded = _tokens(pieces.repartition("text_key", "piece"), ranks)
    ordered = F.array_sort(F.collect_list(F.struct("piece", "tokens")))
    whole = encoded.groupBy("text_key").agg(F.flatten(F.transform(ordered, lambda p: p["tokens"])).alias("tokens"))
    return short.unionByName(long_texts.select("doc_id", "text_key").join(whole, "text_key").select("doc_id", "tokens"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded`` (binary), the joined bytes of ``tokens``, to ``(doc_id, tokens)``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def join_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _token_bytes(shared.value).__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                own = batch.slice(first, 512)
                decoded = [b"".join(map(of, t.values.to_numpy().tolist())) for t in own.column("tokens")]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(decoded, pa.binary())], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(join_bytes, f"doc_id {dict(encoded.dtypes)['doc_id']}, tokens array<int>, decoded binary")
