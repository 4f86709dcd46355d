"""The event log as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adbeta.sources.schemas import AD_EVENTS


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log at ``path`` (a table folder or one file) as a stream."""
    reader = spark.readStream.schema(AD_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path if (not os.path.exists(path) or os.path.isdir(path)) else path + "*"
    return reader.parquet(source)
