"""Byte strings of a fixed length that occur more than once, found by suffix order.

Equal strings hold the same anchor: the group of bytes with the least hash
among all groups within.  Neighbouring strings mostly share their anchor, so
a text falls into stretches with one anchor each.  Only stretches whose
anchor occurs again can repeat; equal stretches are looked at once.

The remaining stretches form collections, aligned at their anchors, whose
suffixes are sorted column by column: each round puts one more symbol in
front of every stretch, and updates the order of the collection (the
Burrows-Wheeler transform keeps just this order) and the common prefixes of
neighbours by one sequential pass.  A suffix that shares its first ``length``
bytes with a neighbour is a repeated string.

An anchor met in very many different surroundings would make a collection
too large for one task.  The strings around it are told apart by their hashes
instead, counted across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.llm import text
from telesales.llm.stored import Stored, with_fields

STRING_BYTES = 400

# Stretches sorted together, and the most that one anchor may bring.
COLLECTION = 20_000
MOST_PER_ANCHOR = 10_000

_SEGMENT = 1 << 18
_NONE = 0xFF  # stands where a stretch has no symbol; never part of UTF-8
SPANS = "array<struct<low:int,high:int>>"


def _stretches(documents: DataFrame, length: int) -> DataFrame:
    """``(doc_id, low, size, at, anchor, content)``: strings starting at ``low`` and after, with one anchor.

    The stretch covers ``size`` bytes from ``low``; its anchor lies ``at`` bytes in.
    """
    group = max(1, length // 4)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text.blocks(batches):
            doc_ids, offsets = block.rows.column(0).to_numpy(), block.offsets
            for first in range(0, max(len(block.data) - length + 1, 0), _SEGMENT):
                data = block.data[first : first + _SEGMENT + length - 1]
                hashes = text.window_hashes(text.byte_codes(data), group)
                bits = np.uint64(len(data).bit_length())
                ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
                anchors = (text.sliding_minimum(ranked, length - group + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                low_doc, high_doc = np.searchsorted(offsets, [first, first + len(anchors)], "right")
                for end in (offsets[low_doc : high_doc + 1] - first).tolist():
                    anchors[max(end - length + 1, 0) : max(end, 0)] = -1  # strings that would run into the next text
                edges = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)]])
                lows, highs = edges[:-1], edges[1:] + length - 1
                real = np.flatnonzero(anchors[lows] >= 0)
                if not len(real):
                    continue
                lows, highs = lows[real], highs[real]
                at = anchors[lows] - lows
                content = text.mix(text.span_hashes(data, lows, highs) + at.astype(np.uint64))
                owner = np.searchsorted(offsets, lows + first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[owner]),
                        pa.array((lows + first - offsets[owner]).astype(np.int32)),
                        pa.array((highs - lows).astype(np.int32)),
                        pa.array(at.astype(np.int32)),
                        pa.array(hashes[anchors[lows]].view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    ["doc_id", "low", "size", "at", "anchor", "content"],
                )

    schema = "doc_id long, low int, size int, at int, anchor long, content long"
    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(cut, schema)


def repeated_suffixes(
    pieces: list[bytes], at: np.ndarray, length: int, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(piece, start, leads)`` of every suffix whose first ``length`` bytes begin a suffix of another piece, aligned at ``at``.

    ``leads`` says whether none of the pieces with that string has a lower value in ``places``.
    """
    m, left = len(pieces), int(at.max())
    right = max(len(p) - int(a) for p, a in zip(pieces, at))
    table = np.full((m, left + right), _NONE, np.uint8)
    for row, piece, a in zip(table, pieces, at.tolist()):
        row[left - a : left - a + len(piece)] = np.frombuffer(piece, np.uint8)
    columns = np.ascontiguousarray(table.T)
    order, common = np.arange(m), np.zeros(m + 1, np.int32)  # common: with the piece before, in order
    found, leads = np.zeros((2, left + right, m), bool)
    for column in range(left + right - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] != _NONE)
        between = np.minimum.reduceat(common, moved + 1)[:-1]
        common = np.zeros(m + 1, np.int32)
        common[1:m] = np.where(same, between + 1, 0)
        order = order[moved]
        if column <= left + right - length:
            found[column, order] = np.maximum(common[:-1], common[1:]) >= length
            classes = np.flatnonzero(common[:-1] < length)
            least = np.minimum.reduceat(places[order], classes)
            leads[column, order] = places[order] == np.repeat(least, np.diff(classes, append=m))
    piece, column = np.nonzero(found.T)
    return piece, column - (left - at[piece]), leads[column, piece]


def _texts_of(stretches: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds the bytes of each stretch as ``piece``."""
    texts = documents.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("_bytes"))
    wanted = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("low", "size", "at", "anchor", "content", "n", "hot")).alias("_all"))
    both = texts.join(wanted, "doc_id").select("doc_id", "_bytes", F.explode("_all").alias("s"))
    piece = F.expr("substring(_bytes, s.low + 1, s.size)")
    fields = ["s.at", "s.anchor", "s.content", "s.n", "s.hot", F.col("doc_id").alias("one_doc"), F.col("s.low").alias("one_low")]
    return both.select(*fields, piece.alias("piece")).where(F.length("piece") == F.col("s.size"))


#: What identifies a stretch: its anchor and content, and the first text that holds it.
KEYS = ["anchor", "content", "one_doc", "one_low"]
KEY_TYPES = "anchor long, content long, one_doc long, one_low int"


def _sorted_collections(pieces: DataFrame, length: int, collections: int) -> DataFrame:
    """KEYS with ``(low, high, leads)``: bytes of a stretch covered by repeated strings, from its start.

    ``leads`` marks strings whose first occurrence is in the first text that holds the stretch.
    """

    def sort(table: pa.Table) -> pa.Table:
        # Of equal stretches two are enough to find what they repeat.
        copies = np.minimum(table["n"].to_numpy(), 2)
        row = np.repeat(np.arange(table.num_rows), copies)
        held, at = table["piece"].to_pylist(), table["at"].to_numpy()[row]
        anchored = table["one_low"].to_numpy() + table["at"].to_numpy()
        places = np.empty(table.num_rows, np.int64)
        places[np.lexsort((anchored, table["one_doc"].to_numpy()))] = np.arange(table.num_rows)
        piece, start, leads = repeated_suffixes([held[i] for i in row.tolist()], at, length, places[row])
        first = np.concatenate([[True], np.diff(row) != 0])[piece]
        piece, start, leads = row[piece[first]], start[first], leads[first]
        low, high = text.runs(start, piece * 2 + leads) if len(piece) else (piece, piece)
        out = table.select(KEYS).take(pa.array(piece[low]))
        out = out.append_column("low", pa.array(start[low].astype(np.int32)))
        out = out.append_column("high", pa.array((start[high - 1] + length).astype(np.int32)))
        return out.append_column("leads", pa.array(leads[low]))

    grouped = pieces.withColumn("_collection", F.pmod(F.xxhash64("anchor"), F.lit(collections))).groupBy("_collection")
    return grouped.applyInArrow(sort, f"{KEY_TYPES}, low int, high int, leads boolean")


def _counted_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same result for anchors with too many surroundings: every string's hash, counted."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, piece in enumerate(batch.column("piece")):
                hashes = text.window_hashes(text.byte_codes(np.frombuffer(piece.as_py(), np.uint8)), length)
                own = batch.slice(i, 1).select([*KEYS, "n"]).take(pa.array(np.zeros(len(hashes), np.int64)))
                columns = [*own.columns, pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, [*KEYS, "n", "low", "string"])

    all_strings = pieces.select(*KEYS, "n", "piece").mapInArrow(strings, f"{KEY_TYPES}, n long, low int, string long")
    place = F.struct("one_doc", F.col("one_low") + F.col("low"))
    again = all_strings.groupBy("string").agg(F.sum("n").alias("times"), F.min(place).alias("first")).where("times > 1")
    return all_strings.join(again, "string").select(*KEYS, "low", (F.col("low") + length).alias("high"), (place == F.col("first")).alias("leads"))


def repeated_spans(
    documents: DataFrame, length: int = STRING_BYTES, most_per_anchor: int = MOST_PER_ANCHOR, keep_first: bool = False
) -> DataFrame:
    """``(doc_id, low, high)``: bytes ``low`` to ``high`` (exclusive) covered by strings that occur again.

    With ``keep_first`` only by strings that occur before, in a text with a smaller doc_id or earlier in the same one.
    """
    stored = Stored(documents.sparkSession, "repeated-strings")
    stretches = stored.keep(_stretches(documents, length))
    place = F.struct("doc_id", "low", "size", "at")
    kinds = stretches.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("one"))
    anchors = stretches.groupBy("anchor").agg(F.count("*").alias("all")).where("all > 1")
    sizes = kinds.join(anchors.select("anchor"), "anchor").groupBy("anchor").agg((F.count("*") > most_per_anchor).alias("hot"))
    wanted = kinds.join(sizes, "anchor").select("one.*", "anchor", "content", "n", "hot")
    pieces = stored.keep(_texts_of(wanted, documents))
    collections = pieces.where("not hot").count() // COLLECTION + 1
    found = _sorted_collections(pieces.where("not hot"), length, collections).union(_counted_strings(pieces.where("hot"), length))
    found = found.select(*KEYS, F.col("low").alias("_low"), F.col("high").alias("_high"), "leads")
    spans = stretches.join(found, ["anchor", "content"])
    if keep_first:
        spans = spans.where(~(F.col("leads") & (F.col("doc_id") == F.col("one_doc")) & (F.col("low") == F.col("one_low"))))
    return spans.select(
        "doc_id", (F.col("low") + F.col("_low")).alias("low"), (F.col("low") + F.col("_high")).alias("high")
    )


def whole_characters(body: bytes, low: int, high: int) -> tuple[int, int]:
    """The largest run of whole UTF-8 characters within ``low`` to ``high``."""
    while low < len(body) and body[low] & 0xC0 == 0x80:
        low += 1
    while high < len(body) and body[high] & 0xC0 == 0x80:
        high -= 1
    return low, high


def cut_repeats(
    documents: DataFrame, length: int = STRING_BYTES, most_per_anchor: int = MOST_PER_ANCHOR, keep_first: bool = False
) -> DataFrame:
    """``documents`` (doc_id, text, ...) with a column ``_cut`` of n_bytes, removed and kept.

    ``removed`` lists maximal runs of bytes covered by a string of ``length``
    bytes that also starts anywhere else, in the same text or another;
    ``kept`` (binary) joins the other bytes.  Strings are judged on the input
    and never cross texts.  Null and empty texts have no bytes.  Rows without
    a doc_id stay whole and don't count; rows that repeat a doc_id should be
    copies of each other.

    With ``keep_first`` the first occurrence of every string stays, by doc_id
    and place, and characters are never cut in two: those at a seam stay.
    """
    spans = repeated_spans(documents, length, most_per_anchor, keep_first).withColumnRenamed("doc_id", "_id")
    spans = spans.groupBy("_id").agg(F.collect_set(F.struct("low", "high")).alias("_spans"))
    marked = documents.join(spans, F.col("doc_id") == F.col("_id"), "left").select(documents["*"], "_spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("low", pa.int32()), ("high", pa.int32())])
        names = ["n_bytes", "removed", "kept"]
        for batch in batches:
            bodies = pc.fill_null(pc.cast(pc.cast(batch.column("text"), pa.string()), pa.binary()), b"")
            removed, kept = [], []
            for body, spans in zip(bodies, batch.column("_spans").to_pylist()):
                body, cuts = body.as_py(), text.merged([(s["low"], s["high"]) for s in spans or []])
                if keep_first:
                    cuts = [(low, high) for low, high in (whole_characters(body, *c) for c in cuts) if low < high]
                edges = [0, *(x for c in cuts for x in c), len(body)]
                removed.append([{"low": low, "high": high} for low, high in cuts])
                kept.append(b"".join(body[low:high] for low, high in zip(edges[::2], edges[1::2])))
            sizes = pc.cast(pc.binary_length(bodies), pa.int64())
            result = pa.StructArray.from_arrays([sizes, pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], result], [*batch.schema.names[:-1], "_cut"])

    return marked.mapInArrow(cut, with_fields(marked, "_spans", f"_cut struct<n_bytes:long,removed:{SPANS},kept:binary>"))
