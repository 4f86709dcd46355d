"""From raw documents to token ids: each stage works on what the one before kept.

    python corpus_pipeline.py DATA_DIR

A stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
as Parquet and read again for the next one. Stages that filter return the
columns they got and decide about rows, not about ids: rows without an id, or
with one that others have too, are kept or dropped like all others. Rows with
null or empty texts are too short for the first stage and end there.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.llm import bytepair, decontaminate, neardup, personal, repetition
from adbeta.llm.tables import table
from adbeta.plans.workspace import run_folder, stage
from adbeta.session import build_session


def numbered(docs: DataFrame) -> DataFrame:
    """``doc_id`` (a number of its own for each row), ``text`` and the whole row as ``document``; stored, so numbers stay."""
    rows = stage(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("document")), "numbered")
    return rows.select("doc_id", "document.text", "document")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents long enough that do not repeat themselves too much."""
    return repetition.good_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = numbered(docs)
    kept = neardup.group_duplicates(rows).filter("kept").select("doc_id")
    return rows.join(kept, "doc_id", "left_semi").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return rows.join(leaks, "doc_id", "left_anti").select("document.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal.redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers) of each document."""
    return bytepair.encode(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, apply) in enumerate(STAGES):
        apply(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
