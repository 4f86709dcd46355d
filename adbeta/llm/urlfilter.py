"""Allow and block rules for URLs, held in cascades of Bloom filters.

A rule is a host and the beginning of a path (``example.com/en/``) and fits the
host with all its subdomains. The keys a URL could match are known from the URL
alone: each suffix of its host with each length of path that some rule has.
Over all keys of the corpus, a first filter holds the listed ones, a second the
others that the first lets pass by chance, a third the listed ones that the
second lets pass, and so on until none is left. Answers are therefore exact for
every URL of the corpus, no table is joined, and only the filters are sent out:
some 1.5 bits for each halving of the error, per listed key.

A null URL, or one without ``://``, has an empty host and path, and no rule
fits it. Repeated rows are judged alike. URLs that no rule fits get ``default``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.llm.shingles import mix
from adbeta.llm.tables import map_rows
from adbeta.plans.workspace import cut_lineage

#: More bits than this (1 GB) are refused: such a list is to be split by host first.
MOST_BITS = 1 << 33


def fingerprints(keys: list[str]) -> np.ndarray:
    """Two independent 64-bit numbers for each key."""
    if not keys:
        return np.zeros((0, 2), np.uint64)
    words = np.array(keys, dtype=object)
    return np.stack([pd.util.hash_array(words, hash_key=k, categorize=False) for k in ("first key of two", "other key of two")], 1)


@dataclass(frozen=True)
class Level:
    """One Bloom filter."""

    seed: int
    n_bits: int
    n_hashes: int
    words: np.ndarray = field(repr=False, default=None)

    @staticmethod
    def sized(seed: int, n_keys: int, error: float) -> Level:
        n_bits = max(64, math.ceil(n_keys * math.log(1 / error) / math.log(2) ** 2))
        if n_bits > MOST_BITS:
            raise ValueError(f"a filter of {n_keys} keys takes {n_bits} bits, more than {MOST_BITS}")
        return Level(seed, n_bits, max(1, round(math.log2(1 / error))))

    def places(self, prints: np.ndarray) -> np.ndarray:
        """The bits of each key, a row for each."""
        a = mix(prints[:, 0] + np.uint64(self.seed))
        b = mix(prints[:, 1] ^ a) | np.uint64(1)
        return (a[:, None] + np.arange(self.n_hashes, dtype=np.uint64) * b[:, None]) % np.uint64(self.n_bits)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        at = self.places(prints)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def depth(levels: list[Level], prints: np.ndarray) -> np.ndarray:
    """How many levels in a row hold each key; odd for the listed ones once the cascade is whole."""
    found, left = np.zeros(len(prints), np.int64), np.arange(len(prints))
    for level in levels:
        left = left[level.holds(prints[left])]
        found[left] += 1
    return found


def _filled(keys: DataFrame, listed: bool, levels: list[Level], new: Level) -> Level:
    """``new`` with the keys of one kind that all ``levels`` hold."""

    def rows(batches):
        for batch in batches:
            prints = np.array([(a, b) for a, b, kind in batch if kind == listed], np.int64).reshape(-1, 2).view(np.uint64)
            at = new.places(prints[depth(levels, prints) == len(levels)]).ravel()
            bits = np.left_shift(np.uint64(1), at & np.uint64(63)).view(np.int64)
            yield from set(zip((at >> np.uint64(6)).tolist(), bits.tolist(), strict=True))

    found = map_rows(keys, "word long, bits long", rows, 8192).groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toPandas()
    words = np.zeros(-(-new.n_bits // 64), np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return Level(new.seed, new.n_bits, new.n_hashes, words)


def _passing(keys: DataFrame, listed: bool, levels: list[Level]) -> int:
    def rows(batches):
        for batch in batches:
            prints = np.array([(a, b) for a, b, kind in batch if kind == listed], np.int64).reshape(-1, 2).view(np.uint64)
            yield (int((depth(levels, prints) == len(levels)).sum()),)

    return map_rows(keys, "n long", rows, 8192).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def build_cascade(keys: DataFrame) -> list[Level]:
    """The cascade over ``a``, ``b`` (a key's fingerprints) and ``listed``; keys must be distinct."""
    keys = cut_lineage(keys.select("a", "b", "listed"))
    counts = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    levels, kind, n = [], True, counts.get(True, 0)
    error = min(0.5, max(1e-6, n / max(1, counts.get(False, 0))))
    while n:
        levels.append(_filled(keys, kind, levels, Level.sized(len(levels) + 1, n, error)))
        kind, error = not kind, 0.5
        n = _passing(keys, kind, levels)
    return levels


def host_and_path(url: str = "url") -> list:
    """Columns ``host`` (A-Z lower-cased) and ``path`` of a URL column."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return [
        F.translate(F.regexp_extract(text, parts, 1), upper, lower).alias("host"),
        F.regexp_extract(text, parts, 2).alias("path"),
    ]


def candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """The rules that could fit a URL, longest first (of equals, the longer host)."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    found = [h + path[:n] for h in hosts if h for n in lengths if n <= len(path)]
    return sorted(found, key=len, reverse=True)


def judge(spark: SparkSession, pages: DataFrame, rules: dict[str, str], default: str = "allow", id_column: str = "page_id") -> DataFrame:
    """Per page: its id, ``host``, ``path``, the longest ``rule`` that fits, and its ``verdict``.

    ``rules`` maps host and path (``example.com/en/``) to ``allow`` or ``block``.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    lengths = sorted({len(r) - r.index("/") for r in rules})
    urls = pages.select(id_column, *host_and_path())

    def keys(batches):
        for batch in batches:
            found = {c for host, path in set(batch) for c in candidates(host, path, lengths)}
            yield from fingerprints(list(found)).view(np.int64).tolist()

    corpus = map_rows(urls.select("host", "path"), "a long, b long", keys, 8192).distinct()
    cascades = {}
    for verdict in sorted(set(rules.values())):
        listed = fingerprints([r for r, v in rules.items() if v == verdict]).view(np.int64).tolist()
        own = spark.createDataFrame(listed, "a long, b long").withColumn("listed", F.lit(True))
        everything = corpus.withColumn("listed", F.lit(False)).unionByName(own)
        cascades[verdict] = build_cascade(everything.groupBy("a", "b").agg(F.max("listed").alias("listed")))
    shared = spark.sparkContext.broadcast(cascades)

    def rows(batches):
        for batch in batches:
            options = [candidates(host, path, lengths) for _, host, path in batch]
            prints = fingerprints([c for cs in options for c in cs])
            verdicts = np.full(len(prints), None, object)
            for verdict, levels in shared.value.items():
                verdicts[depth(levels, prints) % 2 == 1] = verdict
            at = 0
            for row, cs in zip(batch, options, strict=True):
                fits = next(((c, v) for c, v in zip(cs, verdicts[at : at + len(cs)], strict=True) if v), (None, default))
                yield *row, *fits
                at += len(cs)

    return map_rows(urls, f"{id_column} {kind}, host string, path string, rule string, verdict string", rows, 4096)
