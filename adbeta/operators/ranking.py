"""Competition ranking over a whole DataFrame without a single-task window.

A window ordered over all rows runs in one task. Here the rank is built from
distinct values instead: values are bucketed by approximate quantiles, each
bucket's row count gives the offset of the buckets before it, and only the
distinct values inside one bucket are ordered together. Ties, including a
value shared by a large share of the rows, collapse to one distinct value
before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_descending(df: DataFrame, column: str, name: str = "rank", buckets: int = 256) -> DataFrame:
    """Adds ``name`` = 1 + number of rows with a strictly greater non-null value.

    Equal values share a rank; null values all rank after every non-null row.
    """
    v = F.col(column)
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = values.where(v.isNotNull()).agg(F.percentile_approx(column, fractions).alias("b")).first()["b"] or []
    bound_array = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<double>")
    bucketed = values.withColumn(
        "_bucket",
        F.when(v.isNull(), F.lit(buckets + 1)).otherwise(F.size(F.filter(bound_array, lambda b: b > v))),
    )
    per_bucket = bucketed.groupBy("_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    # At most buckets + 2 rows: ordering them in one task is bounded.
    offsets = per_bucket.select(
        "_bucket",
        (
            F.sum("_bucket_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_bucket").orderBy(v.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = bucketed.join(offsets, "_bucket").select(
        column,
        (
            F.lit(1)
            + F.coalesce(F.col("_offset"), F.lit(0))
            + F.coalesce(F.sum("_rows").over(inside), F.lit(0))
        ).cast("int").alias(name),
    )
    return df.join(ranked_values, df[column].eqNullSafe(ranked_values[column]), "left").drop(ranked_values[column])
