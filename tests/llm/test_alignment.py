"""Aligned tokens against comparing all bytes one by one."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_texts import prose
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adbeta.llm import alignment
from adbeta.llm.tables import tokenizer_file


def plain(texts: dict) -> dict:
    """Groups and links of each text from the byte ranges of its tokens."""
    left = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = {}
    for key, text in texts.items():
        whole = f" {text or ''}"
        offsets = left.encode(whole, add_special_tokens=False)
        a = list(zip(offsets.ids, (left.decode([i]) for i in offsets.ids)))
        b = [(i, right.id_to_piece(i)) for i in right.encode(text or "")]
        size = lambda p: 1 if p.startswith("<0x") and len(p) == 6 else len(p.replace("▁", " ").encode())
        told = b"".join(bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for _, p in b)
        if not text or told != whole.encode():
            found[key] = ("", [])
            continue
        symbols = {i: t for t, i in left.get_vocab().items()}
        ends = [np.cumsum([len(symbols[i]) for i, _ in a]).tolist(), np.cumsum([size(p) for _, p in b]).tolist()]
        owner = [[k for k, (s, e) in enumerate(zip([0, *x], x)) for _ in range(s, e)] for x in ends]
        links = sorted(set(zip(*owner)))
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = []
        for s, e in zip([0, *shared], shared):
            sides = [dict.fromkeys(o[s:e]) for o in owner]
            groups.append("|".join(",".join(str(t[k][0]) for k in side) for t, side in zip((a, b), sides)))
        found[key] = (";".join(groups), [(a[i][0], b[j][0]) for i, j in links])
    return found


@pytest.fixture(scope="module")
def odd_texts(texts):
    pick = random.Random(4)
    signs = ["ab ", " a  b", "x\n y", "éß 语", "0 1-. ", "</s> <|endoftext|>", "naïve the ", "\t\x1c\xa0 q"]
    made = {100 + i: "".join(pick.choices(pick.choice(signs), k=pick.randint(1, 60))) for i in range(150)}
    return {k: t for k, t in texts.items() if len(t or "") < 9000} | made | {90: "one ▁ two", 91: "same text", 92: "same text", 93: " "}


def test_groups_and_links_equal_comparing_bytes(spark, odd_texts):
    expected = plain(odd_texts)
    rows = [(k, t, "x", 0) for k, t in odd_texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, count long").repartition(3)
    found = {r["doc_id"]: r for r in alignment.align_tokens(docs).collect()}
    assert set(found) == set(expected)
    for key, (groups, links) in expected.items():
        assert found[key]["groups"] == groups, odd_texts[key]
        assert [(x >> 32, x & 0xFFFFFFFF) for x in np.frombuffer(found[key]["links"], "<i8").tolist()] == links
        assert found[key]["n_groups"] == (groups.count(";") + 1 if groups else 0)


@pytest.mark.parametrize("block", [300, 4_000_000])
def test_links_are_counted_over_all_texts(spark, odd_texts, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block)
    expected = plain(odd_texts)
    count = Counter(pair for _, links in expected.values() for pair in links)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame(list(odd_texts.items()), "doc_id long, text string").repartition(3)
    aligned = alignment.align_tokens(docs).withColumn("block", F.lit("own column")).drop("groups")
    rows = alignment.count_links(aligned).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        links = expected[row["doc_id"]][1]
        best = sum(count[pair] == highest[pair[1]] for pair in links)
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (len(links), best, sum(map(count.__getitem__, links)))


def test_no_documents_have_no_links(no_docs):
    assert alignment.count_links(alignment.align_tokens(no_docs)).count() == 0
