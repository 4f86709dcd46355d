"""Runs of repeated words against a plain search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from made_texts import prose

from adbeta.llm import periodic


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and period of each run, by comparing every word with the one a period before."""
    found = []
    for q in range(1, len(words) // periodic.TIMES + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                inner = words[start:i]
                smaller = any(q % p == 0 and inner[p:] == inner[:-p] for p in range(1, q))
                if i - start >= max(periodic.LEAST, periodic.TIMES * q) and not smaller:
                    found.append((start, i, q))
                start = i - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(pick: random.Random) -> list[int]:
    """Numbers for words: stretches of many periods, some with runs inside, some broken by one other word."""
    words: list[int] = []
    for _ in range(pick.randrange(5)):
        kinds = pick.choice([1, 2, 3, 50])
        period = [pick.randrange(kinds) for _ in range(pick.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40, 70]))]
        if pick.random() < 0.3:
            period = period[:1] * pick.randrange(1, 30) + period
        stretch = (period * 9)[: pick.randrange(len(period) * 7 + 1)]
        if stretch and pick.random() < 0.3:
            stretch[pick.randrange(len(stretch))] = 99
        words += stretch + [pick.randrange(kinds) for _ in range(pick.randrange(4))]
    return words


@pytest.mark.parametrize("seed", range(15))
def test_runs_equal_a_plain_search(seed):
    pick = random.Random(seed)
    texts = [made_up(pick) for _ in range(12)]
    sizes = np.array([len(t) for t in texts], np.int64)
    runs = periodic.find_runs(np.array([w for t in texts for w in t], np.int64), sizes)
    expected, at = [], 0
    for t in texts:
        expected += [(a + at, b + at, q) for a, b, q in plain_runs(t)]
        at += len(t)
    assert [tuple(r) for r in runs.tolist()] == expected


def test_collapsed_texts_keep_the_first_period(docs, texts, spark):
    found = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    assert set(found) == set(texts)
    for key, text in texts.items():
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        kept = [w for i, w in enumerate(words) if not any(a + q <= i < b for a, b, q in runs)]
        assert [tuple(r) for r in found[key]["runs"]] == [(a, b - a, q) for a, b, q in runs]
        assert found[key]["collapsed"] == b" ".join(kept).decode()
    assert found[11]["collapsed"] == "same words again and again"
    assert len(found[9]["collapsed"].split()) == 6000


def test_one_very_long_run_and_no_documents(spark, no_docs):
    period = prose(3, 5000)
    row = periodic.collapse_runs(spark.createDataFrame([(1, f"{period} " * 9)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 45_000, 5000)]
    assert row["collapsed"] == period
    assert periodic.collapse_runs(no_docs).count() == 0
