"""Readers for the stored tables.

Every read declares its schema, so nothing is inferred and Catalyst can prune
columns and push filters down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.config import as_date
from adbeta.functions.columns import hour_start
from adbeta.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table, under its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name or "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """The input tables of a folder, each read lazily on demand."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, name), name)

    @property
    def ad_events(self) -> DataFrame:
        return self.table("ad_events")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @property
    def creative_hours(self) -> DataFrame:
        return self.table("creative_hours")

    @property
    def load_marks(self) -> DataFrame:
        return self.table("load_marks")

    @property
    def audit_counts(self) -> DataFrame:
        return self.table("audit_counts")

    @property
    def published_params(self) -> DataFrame:
        return self.table("published_params")


def scan_events(
    events: DataFrame,
    sites: Iterable[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Log rows of the given sites with ``start <= ds < end``.

    The bounds are literals on plain columns, so they reach the Parquet scan
    as pushed filters (and prune partitions of a ``ds``-partitioned log).
    """
    out = events
    if sites is not None:
        out = out.where(F.col("site").isin(list(sites)))
    if start is not None:
        out = out.where(F.col("ds") >= F.lit(as_date(start)))
    if end is not None:
        out = out.where(F.col("ds") < F.lit(as_date(end)))
    return out


def scan_hourly_facts(facts: DataFrame, site: str | None, offset_seconds: int) -> DataFrame:
    """One site's stored hourly facts plus ``ts``, the instant the hour starts."""
    out = facts if site is None else facts.where(F.col("site") == F.lit(site))
    return out.withColumn("ts", hour_start("ds", "hour", offset_seconds))
