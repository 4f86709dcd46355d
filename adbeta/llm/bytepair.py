"""Byte-level BPE encoding as a tree reduction, and decoding.

Encodings of neighbouring pieces can be joined, and joining is associative,
so a piece is encoded by halves and the halves are joined. A join encodes a
window around the seam anew and widens it until the tokens next to the window
are stable: a row of tokens is the encoding of its bytes exactly if each two
neighbours are the encoding of their own bytes, and tokens away from the seam
already are. A wrong guess of the window therefore costs time, never tokens.

Null texts count as empty and give no tokens. Equal rows give equal rows. Any
other columns of the input stay out of the way: only the id and text columns
are read.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.llm.chunks import SPACE, SPACED, Memory
from adbeta.llm.tables import map_rows, text_or_empty, tokenizer_file

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: Halves begin at multiples of this, where runs of one sign align with their long tokens.
ALIGN = 64

#: Pieces of at most so many bytes are encoded directly.
LEAF = 6


class TreeEncoder:
    """Encodes bytes by a table of token ranks (the lowest rank merges first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.bytes_of[rank] = piece
        self._stable: dict[tuple[int, int], bool] = {}
        self._short: dict[bytes, list[int]] = {}
        self.memory = Memory(lambda chunks: [array("I", self.chunk(c)).tobytes() for c in chunks])

    def merge(self, piece: bytes) -> list[int]:
        """Encodes a short piece directly: merge the leftmost lowest-ranked pair while there is one."""
        ranks, parts = self.ranks, [piece[i : i + 1] for i in range(len(piece))]
        none = len(self.bytes_of)
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def short(self, piece: bytes) -> list[int]:
        """:meth:`merge`, remembered: short pieces come back in many words."""
        known = self._short.get(piece)
        if known is None:
            if len(self._short) > 100_000:
                self._short.clear()
            known = self._short[piece] = self.merge(piece)
        return known

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are the encoding of their bytes."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) > 300_000:
                self._stable.clear()
            known = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
            self._stable[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring pieces, from their encodings."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.short(self.decode(left[-i:] + right[:j]))
            left_holds = i == len(left) or self.stable(left[-i - 1], window[0])
            right_holds = j == len(right) or self.stable(window[-1], right[j])
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            i, j = i * (1 if left_holds else 2), j * (1 if right_holds else 2)

    def encode(self, piece: bytes) -> list[int]:
        """Encodes a piece of any length by halves."""
        rank = self.ranks.get(piece)
        if rank is not None:
            return [rank]
        if len(piece) <= LEAF:
            return self.short(piece)
        half = len(piece) // 2
        half = half // ALIGN * ALIGN or half
        return self.join(self.encode(piece[:half]), self.encode(piece[half:]))

    def chunk(self, text: str) -> list[int]:
        """Encodes the pieces of a text without white space inside, one by one."""
        return [i for piece in SPLIT.findall(text) for i in self.encode(piece.encode("utf-8", "replace"))]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a row of tokens."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def texts(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            self.memory.trim()
            yield b"".join(map(self.memory.__getitem__, SPACED.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> TreeEncoder:
    """The encoder of a rank file (lines of base64 token and rank), kept by each Python process."""
    with open(path, "rb") as lines:
        return TreeEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines) if a})


def encode(docs: DataFrame, ranks: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: its id and ``ids``, the token ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of the rank file on every executor; it defaults to
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches):
        coder = encoder(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
        with coder.memory:
            for batch in batches:
                yield from zip((r[0] for r in batch), coder.texts([r[1] for r in batch]), strict=True)

    return map_rows(docs.select(id_column, text_or_empty(text_column)), f"{id_column} {kind}, ids binary", rows, 64)


def decode(encoded: DataFrame, ranks: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """Per row of :func:`encode`'s result: its id, ``ids`` and ``decoded``, the bytes they stand for (null ids: none)."""
    kind = encoded.schema[id_column].dataType.simpleString()

    def rows(batches):
        coder = encoder(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
        for batch in batches:
            for key, ids in batch:
                yield key, ids, coder.decode(np.frombuffer(ids, "<u4").tolist())

    return map_rows(
        encoded.select(id_column, F.coalesce("ids", F.lit(b"")).alias("ids")),
        f"{id_column} {kind}, ids binary, decoded binary",
        rows,
        64,
    )
