"""Vectorised views of text columns inside Arrow tasks: blocks, word spans, hashes.

A block is a run of rows with their texts as one byte array, so that words
and windows of many documents are found by a few numpy calls.  Blocks hold
a bounded number of bytes (a longer text forms a block alone).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
COMBINED_BYTES = 4 << 20  # for operators that combine what a block holds before it travels
SEGMENT = 1 << 15  # symbols hashed at a time, few enough to stay in the processor's cache

# White space that separates words: 09-0D and 20 (hexadecimal).
SPACES = np.zeros(256, bool)
SPACES[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

# Everything but ASCII letters and digits and the bytes of longer characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = False

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    size = max(SEGMENT + 4096, n)
    if size not in _POWERS:
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        pair = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        if size > SEGMENT + 4096:
            return pair
        _POWERS[size] = pair
    return _POWERS[size]


class Block(NamedTuple):
    rows: pa.RecordBatch
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # where each text begins, and the end of the last


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of at most ``most`` text bytes; null texts count as empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text = batch.column(batch.schema.get_field_index(column))
        if not pa.types.is_large_binary(text.type):
            text = pc.cast(pc.cast(text, pa.large_string()), pa.large_binary())
        text = pc.fill_null(text, b"")
        _, where, held = text.buffers()
        offsets = np.frombuffer(where, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            own = offsets[first : last + 1]
            yield Block(batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0])
            first = last
    # A worker lives on for later stages; it shouldn't hold on to what this one took.
    pa.default_memory_pool().release_unused()


def word_spans(block: Block, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and in all)."""
    inside = ~separators[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    joined = inside[1:] & inside[:-1] & ~edge[1:-1]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~joined
    stops[:-1] &= ~joined
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; both ``starts`` and ``ends`` ascend.

    With ``fold_case`` A-Z hash as a-z.  Prefix sums of a polynomial give all
    hashes at once, in segments so that memory doesn't grow with the text.
    """
    codes = _FOLDED if fold_case else _CODES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT, "right")))
        low, high = starts[i], ends[j - 1]
        up, down = _powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[: high - low], out=sums[1:])
        own = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[own]) * down[own]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive symbols, modulo 2**64."""
    n = len(symbols) - width + 1
    out = np.empty(max(n, 0), np.uint64)
    for i in range(0, n, SEGMENT):
        j = min(i + SEGMENT, n)
        up, down = _powers(j - i + width)
        sums = np.zeros(j - i + width, np.uint64)
        np.cumsum(symbols[i : j + width - 1] * up[: j - i + width - 1], out=sums[1:])
        out[i:j] = (sums[width:] - sums[: j - i]) * down[: j - i]
    return mix(out)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """Bytes as scrambled 64-bit symbols for ``window_hashes``."""
    return _CODES[data]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    rows = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs(starts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive ``starts`` of one owner begin and end, as positions in the arrays."""
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(owners) != 0)) + 1
    return np.concatenate([[0], breaks]).astype(np.int64), np.concatenate([breaks, [len(starts)]]).astype(np.int64)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], high)
        else:
            out.append((low, high))
    return out
