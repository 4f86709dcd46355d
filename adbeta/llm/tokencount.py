"""Counting the tokens of texts by merging many words at once.

The words a batch of texts brings for the first time lie end to end in one
array of symbols. In each step every word merges its own lowest-ranked pair,
all of them in the same few array operations, until no word has a pair left to
merge; what survives are its tokens. Counts are remembered by word.

Null texts count as empty: no bytes, no tokens. Only the id and text columns
are read.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.llm.bytepair import SPLIT
from adbeta.llm.chunks import SPACED, Memory
from adbeta.llm.tables import map_rows, text_or_empty, tokenizer_file

#: A rank that no pair has.
NEVER = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next free one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(256 + rest.index(b)) for b in range(256)]


class TokenCounter:
    """Counts tokens as a byte-level BPE file of the tokenizers library gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        vocabulary = told["model"]["vocab"]
        self.first = np.array([vocabulary[c] for c in byte_symbols()], np.int64)
        self.width = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        special = [t["content"] for t in told["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.memory = Memory(self.count_chunks)

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NEVER)

    def survivors(self, words: list[bytes]) -> np.ndarray:
        """How many symbols are left of each word (none is empty) when nothing merges any more."""
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.first[np.frombuffer(b"".join(words), np.uint8)]
        left = np.bincount(word, minlength=len(words))
        while len(symbol) > 1:
            rank = self.rank(symbol[:-1] * self.width + symbol[1:])
            rank[word[:-1] != word[1:]] = NEVER
            rank = np.append(rank, NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            hit = (rank == lowest) & (rank != NEVER)
            # In a run of overlapping pairs (aaaa), each second one merges, from the left.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            symbol[hit] = self.merged[rank[hit]]
            left -= np.bincount(word[hit], minlength=len(words))
            stay = (lowest != NEVER) & ~np.append(False, hit[:-1])  # words without a pair are done
            symbol, word = symbol[stay], word[stay]
        return left

    def count_chunks(self, chunks: list[str]) -> list[int]:
        found: list[int] = []
        for at in range(0, len(chunks), 50_000):
            pieces = [SPLIT.findall(c) for c in chunks[at : at + 50_000]]
            words = [p.encode("utf-8", "replace") for ps in pieces for p in ps]
            owner = np.repeat(np.arange(len(pieces)), [len(ps) for ps in pieces])
            found += np.bincount(owner, self.survivors(words), len(pieces)).astype(int).tolist()
        return found

    def texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as that one token."""
        chunks, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            chunks.append([c for p in parts for c in SPACED.findall(p)])
            extra.append(len(parts) - 1)
        self.memory.learn(chunks)
        return [sum(map(self.memory.__getitem__, c)) + e for c, e in zip(chunks, extra, strict=True)]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept by each Python process."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, limit: int = 1024, path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per text: its id, ``n_bytes`` of UTF-8, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``path`` is the tokenizer's file on every executor; it defaults to
    byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches):
        count = counter(path or tokenizer_file("byte_bpe_50k.json"))
        with count.memory:
            for batch in batches:
                for (key, text), n in zip(batch, count.texts([r[1] for r in batch]), strict=True):
                    yield key, len(text.encode("utf-8", "replace")), n

    counted = map_rows(docs.select(id_column, text_or_empty(text_column)), f"{id_column} {kind}, n_bytes long, n_tokens long", rows)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
