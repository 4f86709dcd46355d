"""Joins that send a side to all executors only when it was counted and found small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.plans.workspace import cut_lineage

#: Rows of a few numbers each; some 50 MB at most.
MOST_BROADCAST_ROWS = 1_000_000


def staged_side(df: DataFrame) -> DataFrame:
    """``df`` stored, and marked for broadcast if it has few rows; else the join shuffles both sides."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df
