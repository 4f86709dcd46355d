"""Mixing sources to target weights against a plain version of sharing out."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from made_texts import prose
from pyspark.sql import functions as F

from adbeta.llm import mixing


def shared_out(sizes: dict, weights: tuple, share: float, most: float) -> dict:
    """Deals words out by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def sources(spark):
    """Sources of very unlike sizes, one without a name and one without words."""
    texts = [("big", prose(i, 300)) for i in range(60)] + [("mid", prose(i, 40)) for i in range(50)]
    texts += [("tiny", "two words")] * 3 + [(None, prose(i, 25)) for i in range(20)] + [("void", None), ("void", " \n")]
    rows = [(i, text, source, "x", 1) for i, (source, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies int").repartition(4)


@pytest.mark.parametrize("share", [0.5, 1.5, 5.0])
def test_targets_equal_sharing_out_again_and_again(sources, share):
    weights = (3, 1, 2)
    rows = mixing.count_copies(sources, weights, share, most=2).collect()
    size = Counter()
    for row in rows:
        assert row["size"] == len(re.findall(mixing.WORD, row["document"]["text"] or ""))
        size[row["document"]["source"]] += row["size"]
    expected = {s: 2 * n for s, n in size.items()} if share > 2 else shared_out(size, weights, share, 2)
    taken = Counter()
    for row in rows:
        source = row["document"]["source"]
        assert row["source_size"] == size[source]
        assert row["target"] == pytest.approx(expected[source])
        assert row["copies"] <= 2
        taken[source] += row["size"] * row["copies"]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(300 if source == "big" else 40, 0.05 * target)


def test_the_mix_repeats_whole_rows_and_is_the_same_again(sources):
    copies = {r["document"]["doc_id"]: r["copies"] for r in mixing.count_copies(sources, (1,), 1.5).collect()}
    mixed = mixing.mix(sources, (1,), 1.5)
    assert mixed.columns == sources.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({k: n for k, n in copies.items() if n})
    again = mixing.count_copies(sources.repartition(7), (1,), 1.5).collect()
    assert {r["document"]["doc_id"]: r["copies"] for r in again} == copies


def test_no_documents_and_bad_weights(sources):
    assert mixing.mix(sources.filter(F.lit(False)), (1, 2)).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        mixing.count_copies(sources, (1, 0))
