"""The corpus pipeline over rows with missing and repeated ids."""

from __future__ import annotations

import numpy as np
import pytest
from made_texts import prose

import corpus_pipeline
from adbeta.llm import bytepair
from adbeta.llm.tables import tokenizer_file

#: Made up for the test.
ITEM = prose(70, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with an extra column named like one of the operators' own, and one benchmark item."""
    texts = [
        (1, prose(1, 100)),
        (1, prose(2, 100)),  # another text with the same id
        (None, prose(3, 100)),
        (None, prose(4, 100) + " mail jo@mail.example.org"),
        (5, prose(5, 100)),
        (5, prose(5, 100)),  # the same row again
        (6, prose(5, 98) + " another end"),
        (7, f"{prose(7, 60)} {ITEM} {prose(8, 60)}"),
        (8, "too short"),
        (9, None),
        (10, ""),
        (11, "again and again " * 50),
    ]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(*row, i) for i, row in enumerate(texts)], "doc_id long, text string, kept long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_decides_about_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "kept"]
        left.append(sorted(r["kept"] for r in docs.collect()))
    good, single, unleaked, redacted = left
    assert good == list(range(8))
    assert single[:4] == [0, 1, 2, 3] and len(single) == 6 and single[-1] == 7
    assert unleaked == redacted == single[:-1]
    assert docs.filter("kept = 3").first()["text"] == prose(4, 100) + " mail [EMAIL]"


def test_ids_decode_to_the_texts_that_were_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    coder = bytepair.encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = {coder.decode(np.frombuffer(r["ids"], "<u4").tolist()).decode() for r in rows}
    assert len(rows) == 5 and {prose(1, 100), prose(2, 100), prose(3, 100), prose(4, 100) + " mail [EMAIL]"} < decoded
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in rows)


def test_no_documents_give_no_ids(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
