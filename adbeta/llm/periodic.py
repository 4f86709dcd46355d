"""Finding runs: stretches of words in which the same few words come again and again.

A run has a smallest period ``q`` (words ``q`` apart are identical), holds it at
least ``TIMES`` times and at least ``LEAST`` words in all, and no neighbouring
word continues it.

Small periods are detected by comparing the text with itself shifted. For larger
ones, each scale ``t`` (a power of two) selects a string synchronising set:
places whose window of ``t`` words has the lowest hash among the windows that
begin up to ``t`` words after the first. Whether a place is selected depends only
on the ``2 t`` words from there on, so a run selects the same places in each
repetition, and the nearest two with equal words are one period apart. Windows
inside runs of a period up to ``t / 4`` select nothing, which keeps the sets
sparse; those runs are known from smaller scales. A selected place comes at
least every ``t`` words of a run whose period is from ``t`` up to ``2 t``, so
every such run is proposed. Proposals are compared word by word and widened to
the run's ends.

A null or empty text has no words and no runs. Equal texts have equal runs.
Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from adbeta.llm.shingles import mix
from adbeta.llm.tables import map_rows, text_or_empty

#: A run is at least so many words long,
LEAST = 6
#: and at least so many times its period.
TIMES = 4

#: Periods below this are found by comparing shifted texts; the first scale.
SMALL = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(np.iinfo(np.uint64).max)


def shifted_runs(codes: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Runs of all periods below ``SMALL`` as arrays of start, end and period."""
    found, same = [], {}
    for q in range(1, min(SMALL, len(codes))):
        equal = (codes[q:] == codes[:-q]) & (text[q:] == text[:-q])
        same[q] = equal
        edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
        start, end = edges[::2], edges[1::2] + q
        long = end - start >= max(LEAST, TIMES * q)
        start, end = start[long], end[long]
        for p in range(1, q // 2 + 1):
            if q % p == 0 and len(start):  # a multiple of the smallest period repeats that one
                differs = np.append(0, np.cumsum(~same[p]))
                smallest = differs[start + q] > differs[start]
                start, end = start[smallest], end[smallest]
        found.append(np.stack([start, end, np.full(len(start), q)], axis=1))
    return found


def synchronising_set(window: np.ndarray, t: int, periodic: np.ndarray) -> np.ndarray:
    """Which places are selected, from the hashes of the windows of ``t`` words that begin at each.

    ``periodic`` marks windows inside runs of small periods, which select nothing.
    """
    own = np.where(periodic, _NONE, mix(window))
    low, width = own, 1
    while width <= t:  # the least of own[i : i + width], doubled up to t + 1 places
        step = min(width, t + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return (low != _NONE) & ((own[: len(low)] == low) | (own[t:] == low))


def _widen(codes: np.ndarray, first: int, last: int, start: int, end: int, q: int) -> tuple[int, int]:
    """The widest ``[start, end)`` around a stretch of period ``q`` inside the text ``[first, last)``."""
    step = 2 * q
    while start > first:
        at = max(first, start - step)
        differs = np.flatnonzero(codes[at:start] != codes[at + q : start + q])
        if len(differs):
            start = at + int(differs[-1]) + 1
            break
        start, step = at, step * 2
    step = 2 * q
    while end < last:
        to = min(last, end + step)
        differs = np.flatnonzero(codes[end:to] != codes[end - q : to - q])
        if len(differs):
            end += int(differs[0])
            break
        end, step = to, step * 2
    return start, end


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of texts that lie end to end: rows of start, end and period, by start and then period.

    ``codes`` are numbers of words and ``sizes`` the words of each text.
    """
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = shifted_runs(codes, text)
    # From scale to scale only texts that can hold a run of its periods stay in these arrays.
    place, window = np.arange(len(codes)), mix(codes.astype(np.uint64) + _STEP)
    width, t = 1, SMALL
    while len(place) and int(sizes.max(initial=0)) >= TIMES * t:
        long = sizes[text[place]] >= TIMES * t
        place, window = place[long], window[long]
        while width < t:
            window = mix(window[:-width] * _STEP + window[width:])
            width *= 2
        runs = np.concatenate(found)
        small = runs[runs[:, 2] <= t // TIMES]
        inside = np.zeros(len(codes) + 1, np.int64)
        long = small[:, 1] - small[:, 0] >= t
        np.add.at(inside, small[long, 0], 1)
        np.subtract.at(inside, small[long, 1] - t + 1, 1)
        periodic = np.cumsum(inside)[place[: len(window)]] > 0
        if len(window) > t:
            chosen = np.flatnonzero(synchronising_set(window, t, periodic))
            chosen = chosen[place[chosen] + 2 * t <= ends[text[place[chosen]]]]
            found.append(_proposed(codes, text, sizes, ends, place[chosen], window[chosen], window[chosen + t], t))
        window = np.append(window, np.zeros(len(place) - len(window), np.uint64))
        t *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _proposed(codes, text, sizes, ends, at, left, right, t) -> np.ndarray:
    """Runs of periods from ``t`` up to ``2 t`` from the selected places ``at`` and the hashes of their words."""
    context = mix(mix(left * _STEP + right) ^ text[at].astype(np.uint64))
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    period = np.diff(at)
    pairs = np.flatnonzero((context[1:] == context[:-1]) & (period >= t) & (period < 2 * t))
    start, period = at[pairs], period[pairs]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Pairs of one period whose words overlap belong to one stretch.
    new = np.append(True, (np.diff(period) != 0) | (np.diff(start) >= 2 * t))[: len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    runs = set()
    for a, b, q in zip(start[first].tolist(), start[last].tolist(), period[first].tolist(), strict=True):
        stop = int(ends[text[a]])
        begin = stop - int(sizes[text[a]])
        b += q + 2 * t
        if np.array_equal(codes[a : b - q], codes[a + q : b]):
            a, b = _widen(codes, begin, stop, a, b, q)
            if b - a >= TIMES * q:
                runs.add((a, b, q))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _rows(batch: list) -> list[tuple]:
    words = [text.encode().split() for _, text in batch]
    sizes = np.array([len(w) for w in words], np.int64)
    codes = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))[0]
    runs = find_runs(codes, sizes)
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(repeated, runs[:, 1], 1)
    repeated = np.cumsum(repeated) > 0
    starts = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(codes)))
    found = []
    for i, (key, _) in enumerate(batch):
        own = runs[cuts[i] : cuts[i + 1]] - [starts[i], starts[i], 0]
        kept = words[i]
        if len(own):
            kept = [w for w, again in zip(kept, repeated[starts[i] : starts[i] + sizes[i]].tolist(), strict=True) if not again]
        stretches = [{"start": a, "length": b - a, "period": q} for a, b, q in own.tolist()]
        found.append((key, stretches, b" ".join(kept).decode("utf-8")))
    return found


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: its id, ``runs`` in order, and ``collapsed``, its words with each run's first period only.

    Words stand between ASCII white space and are numbered from 0. The words of
    ``collapsed`` are joined by one space; a word goes if any run repeats it.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            yield from _rows(batch)

    schema = f"{id_column} {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_rows(docs.select(id_column, text_or_empty(text_column)), schema, rows)
