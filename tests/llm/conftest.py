"""Rows for the tests of the text operators: odd ones among plain ones."""

from __future__ import annotations

import os
import sys

import pytest
from made_texts import prose

# Spark's Python workers find the library as this process does.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in sys.path if p)

@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by document id; all are made up for the tests."""
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: "one",
        5: "Déjà vu:  naïve façade… 语言 🙂 it's <|endoftext|> \x1c\x85 end \n\n",
        6: prose(6, 400),
        7: prose(6, 400),
        8: prose(6, 390) + " other end of this text",
        9: prose(9, 6000),
        10: "=" * 5000 + "ab" * 3000,
        11: "same words again and again " * 60,
        12: prose(12, 80),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, one of them named like an operator's own."""
    rows = [(k, t, None, "src0", k) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hash long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
