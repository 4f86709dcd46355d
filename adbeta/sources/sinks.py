"""Writers for the maintained tables.

The fact table is Parquet partitioned by (ds, site). Rewrites replace whole
partitions with dynamic partition overwrite, so untouched partitions keep
their files. Inputs of a rewrite are staged first, so a job never overwrites
files it is still reading.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adbeta.sources.schemas import HOURLY_FACTS

FACT_PARTITIONS = ["ds", "site"]


def _clustered(df: DataFrame) -> DataFrame:
    """Rows clustered by (ds, site) for a partitioned write.

    The rebalance hint lets adaptive execution split a (ds, site) partition
    that holds a large share of the rows over several write tasks (a hot
    site stays parallel) and merge small ones, so files come out near the
    advisory size instead of one per task and partition.
    """
    return df.hint("rebalance", *FACT_PARTITIONS)


def create_fact_table(facts: DataFrame, dest: str, schema: T.StructType = HOURLY_FACTS) -> None:
    """Writes ``facts`` as a new table partitioned by (ds, site), replacing any old one."""
    (
        _clustered(facts.select(*schema.fieldNames()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(dest)
    )


def read_fact_table(spark, dest: str, schema: T.StructType = HOURLY_FACTS) -> DataFrame:
    """The fact table at ``dest`` in its declared column order."""
    return spark.read.schema(schema).parquet(dest).select(*schema.fieldNames())


def overwrite_partitions(
    rows: DataFrame,
    dest: str,
    touched: Iterable[tuple],
    schema: T.StructType = HOURLY_FACTS,
) -> None:
    """Replaces partitions (ds, site) of the table at ``dest`` with ``rows``.

    ``rows`` must already be staged (not read from ``dest``). Every partition
    listed in ``touched`` that receives no row is emptied explicitly, since
    dynamic overwrite leaves partitions without new rows untouched.
    """
    (
        _clustered(rows.select(*schema.fieldNames()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(dest)
    )
    spark = rows.sparkSession
    filled = {(r["ds"], r["site"]) for r in rows.select(*FACT_PARTITIONS).distinct().collect()}
    data_schema = T.StructType([f for f in schema.fields if f.name not in FACT_PARTITIONS])
    for ds, site in touched:
        if (ds, site) in filled:
            continue
        part = os.path.join(dest, f"ds={ds.isoformat()}", f"site={site}")
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(part)


def write_table(df: DataFrame, dest: str, mode: str = "append") -> None:
    """Appends to (``append``) or replaces (``overwrite``) a plain Parquet table."""
    df.write.mode(mode).parquet(dest)


def write_documents(bodies: DataFrame, dest: str, env: str, version: int) -> None:
    """Writes each site's body as UTF-8 JSON text under ``dest/env=../site=../version=..``.

    A version published again replaces its document; other versions stay.
    """
    (
        bodies.select(F.lit(env).alias("env"), "site", F.lit(version).alias("version"), "body")
        .repartition("site")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("env", "site", "version")
        .option("encoding", "UTF-8")
        .text(dest)
    )
