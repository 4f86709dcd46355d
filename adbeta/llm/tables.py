"""Reading text tables and running Python over them batch by batch."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


#: Rows that Spark hands to Python at a time. Both sides hold them whole: 10,000 texts, the usual number, take hundreds of MB.
BATCH_ROWS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; ``folder`` defaults to the TOKENIZER_DIR of the process that asks."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bound_batches(spark: SparkSession) -> None:
    """Lowers the session's number of rows that go to Python together to :data:`BATCH_ROWS`; results do not depend on it."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def map_rows(df: DataFrame, schema: str | StructType, rows: Callable[[Iterator[list]], Iterator[tuple]], size: int = 512) -> DataFrame:
    """``rows`` gets a partition's rows as an iterator of lists and yields result rows.

    Results leave in batches of ``size`` rows, so memory follows the batch, not the partition.
    """
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)
    bound_batches(df.sparkSession)

    def run(batches):
        def lists():
            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    part = batch.slice(at, size)
                    yield list(zip(*(c.to_pylist() for c in part.columns), strict=True))

        def pack(held):
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        held = []
        for row in rows(lists()):
            held.append(row)
            if len(held) >= size:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return df.mapInArrow(run, schema)


def text_or_empty(column: str = "text"):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)
