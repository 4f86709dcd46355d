"""Quality rules on what a text repeats within itself, found by suffix arrays.

The suffixes of all texts of a batch are sorted by their words; a text's
suffixes stay among themselves. The common prefix of neighbours in that order
gives, for each word, the longest passage from there on that the text has
twice, and so the maximal repeated passages. A text is rejected if those of at
least ``min_words`` words cover too much of it together, or if one of them is
too long. Plain counts of words, symbols and repeated lines come along.

A null or empty text has no words and is rejected as too short. Equal texts get
equal verdicts. All input columns are kept by :func:`good_documents`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from adbeta.llm.tables import map_rows, text_or_empty

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\v\f"


@dataclass(frozen=True)
class Limits:
    """What a text may repeat: shares are of its words."""

    least_words: int = 50
    #: Share of words in three-word windows that occur twice or more.
    most_window_share: float = 0.5
    #: Repeated passages count from this length on.
    min_words: int = 8
    #: Share of words that such passages cover together. Their words also lie in repeated windows, so this is the lower limit.
    most_covered: float = 0.4
    #: Share of words of the longest repeated passage, which covers twice as much at least if it does not overlap itself.
    most_longest: float = 0.2


def longest_repeats(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on occur once more in the same text.

    ``codes`` are numbers of words, ``text`` the ascending numbers of their texts.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    # rank: where the group of suffixes that agree so far begins in sorted order. Only ties are sorted on.
    key = text.astype(np.int64) * (int(codes.max()) + 1) + codes
    rank, suffixes, active = np.zeros(n, np.int64), np.empty(n, np.int64), np.arange(n)
    levels, step = [], 0
    while len(active):
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        place = np.arange(len(active))
        first_old = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        first_new = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), place, 0))
        rank[active] = old + first_new - first_old
        suffixes[old + place - first_old] = active
        levels.append(np.append(rank, -1))
        tied = np.append(first_new[1:] == first_new[:-1], False)
        tied |= np.append(False, tied[:-1])
        active = active[tied]
        step = step * 2 or 1
        beyond = active + step
        inside = (beyond < n) & (text[np.minimum(beyond, n - 1)] == text[active])
        key = rank[active] * (n + 1) + np.where(inside, rank[np.minimum(beyond, n - 1)] + 1, 0)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    live = np.arange(n - 1)
    for level in range(len(levels) - 1, -1, -1):
        ranks, size = levels[level], 1 << level
        same = live[ranks[a] == ranks[b]]
        common[same] += size
        a[same] += size
        b[same] += size
    longest = np.zeros(n, np.int64)
    longest[suffixes] = np.maximum(np.append(common, 0), np.append(0, common))
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in the union of spans."""
    ends = np.zeros(n + 1, np.int64)
    np.add.at(ends, starts, 1)
    np.subtract.at(ends, starts + lengths, 1)
    return np.cumsum(ends[:n]) > 0


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _measure(rows: list, limits: Limits) -> list[tuple]:
    words = [text.encode("utf-8", "surrogatepass").split() for _, text in rows]
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(rows)), sizes)
    codes = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))[0]
    longest = longest_repeats(codes, owner)
    n = len(codes)
    per_text = lambda flags: np.bincount(owner[flags], minlength=len(rows))
    three = np.flatnonzero(longest >= 3)
    window = per_text(covered(three, np.full(len(three), 3), n))
    long = np.flatnonzero(longest >= limits.min_words)
    cover = per_text(covered(long, longest[long], n))
    most = np.zeros(len(rows), np.int64)
    np.maximum.at(most, owner[long], longest[long])
    return [
        (
            key,
            int(sizes[i]),
            len(text) - sum(map(text.count, BLANKS)),
            sum(map(text.count, SYMBOLS)),
            repeated_lines(text),
            int(window[i]),
            int(cover[i]),
            int(most[i]),
        )
        for i, (key, text) in enumerate(rows)
    ]


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)


def measure(docs: DataFrame, limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: its id, the counts of :data:`MEASURES`, ``base_failed`` and ``kept``.

    The id column may have any type, also that of a whole row.
    """
    schema = StructType([docs.schema[id_column], *_parse_datatype_string(MEASURES)])

    def rows(batches):
        for batch in batches:
            yield from _measure(batch, limits)

    found = map_rows(docs.select(id_column, text_or_empty(text_column)), schema, rows)
    n = F.col("n_words")
    failed = (n < limits.least_words) | (F.col("n_repeat_words") > limits.most_window_share * n)
    repeats = (F.col("n_covered_words") > limits.most_covered * n) | (F.col("longest_repeat") > limits.most_longest * n)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)


def good_documents(docs: DataFrame, limits: Limits = Limits(), text_column: str = "text") -> DataFrame:
    """The rows whose texts are kept, with all their columns."""
    whole = docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text"))
    return measure(whole, limits, "document").filter("kept").select("document.*")
