"""Token counts of a byte-pair vocabulary with word ends, without encoding.

Each piece starts as one symbol per byte; the adjacent pair of lowest merge
rank is taken from a heap and joined in a linked list until no pair is
left to merge.  The count is the number of initial symbols less the merges.
Pieces never span white space, so a text's count is the sum over its words,
and the counts of words seen before are remembered in each task.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words and pieces that a task remembers before it starts afresh.
REMEMBERED = 1_500_000
SCHEMA = "doc_id long, n_bytes long, n_tokens long"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordCounts(dict):
    """Maps a word (bytes without ASCII white space) to its number of tokens, worked out when first asked."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        model = tokenizer["model"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        split = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        specials = [t["content"] for t in tokenizer["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.letters = byte_letters()
        self.of_pieces: dict[str, int] = {}

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8")
        n = 0
        if self.specials and "<" in text:
            found = self.specials.split(text)
            n, parts = len(found) - 1, found
        else:
            parts = [text]
        for part in parts:
            if not part.isascii():
                # A capital sigma is lower-cased on its own, whatever stands around it.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for piece in self.pieces.findall(part.lower()):
                if (known := self.of_pieces.get(piece)) is None:
                    known = self.of_pieces[piece] = self.piece(piece)
                n += known
        if len(self) + len(self.of_pieces) >= REMEMBERED:
            self.clear()
            self.of_pieces.clear()
        self[word] = n
        return n

    def piece(self, piece: str) -> int:
        symbols: list[str | None] = [self.letters[b] for b in piece.encode("utf-8")]
        symbols[-1] += self.word_end
        n = len(symbols)
        ranks, after, before = self.ranks, list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # one of the two has been merged since
            merges += 1
            symbols[i], symbols[j] = pair[0] + pair[1], None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            h = before[i]
            if h >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[new], h, new))
        return n - merges


@lru_cache(maxsize=1)  # kept by a worker from task to task
def _word_counts(tokenizer: str) -> WordCounts:
    return WordCounts(json.loads(tokenizer))


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``documents`` (doc_id, text).

    ``tokenizer_file`` is a tokenizer description in JSON: byte-level pairs
    with word ends, texts composed and lower-cased, white space dropped.  Its
    special strings count as one token each.  A null or empty text has no
    bytes and no tokens; repeated rows each give a row.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(shared.value)
        of = counts.__getitem__
        for batch in batches:
            text = pc.fill_null(pc.cast(batch.column(1), pa.large_string()), "")
            tokens = [sum(map(of, t.as_py().encode("utf-8").split())) for t in text]
            size = pc.cast(pc.binary_length(text), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(count, SCHEMA)
