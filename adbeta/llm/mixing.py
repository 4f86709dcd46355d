"""Mixing the documents of several sources to target weights by repeating them.

The words of each source are added up first. From them and the weights follows
how many words the mix wants of each source, and so how often each of its
documents is repeated: ``floor(rate)`` times, and once more with the fraction
that is left as probability. That draw is a hash of the document and a seed,
so a rerun, or a task that runs again, repeats the same documents.

One long document can move a small source far from its target. Each source
therefore gets the one of ``DRAWS`` seeds whose documents add up closest to
what is wanted.

Null and empty texts have no words; they are repeated like the other documents
of their source. Documents without a source are a source of their own. Rows
that are equal in id and text are drawn together. All columns are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adbeta.llm.joins import staged_side
from adbeta.plans.workspace import cut_lineage

#: What stands between white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Seeds that each source can choose from.
DRAWS = 32


def plan_sources(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``: the words the mix wants of each.

    ``weights`` go to the sources in code point order, null last, and start over
    when there are more sources. Together the targets are ``share`` times all
    words, but none exceeds ``most`` times its source; what a source can't give
    the others share by weight. The table has one row for each source, which is
    why one task may order it.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be above 0")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(most))
    weighed = sizes.withColumn("weight", F.get(given, place % len(weights))).withColumn("limit", limit)
    # Sources reach their limits in this order as the words for each unit of weight rise. The level at which
    # all words are dealt out is the highest that any number of full sources leaves to the others.
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    full = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (wanted - full("limit")) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def _copies(key: Column, seed: Column) -> Column:
    """How often a document with this key is repeated; ``rate`` is its source's."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")


def count_copies(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per row: the row itself as ``document``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words; see :func:`plan_sources` for the parameters.
    """
    sized = docs.select(
        F.struct("*").alias("document"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_column, text_column).alias("key"),
    )
    counted = cut_lineage(sized.select("source", "size", "key"))
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    planned = plan_sources(sizes, weights, share, most).withColumnRenamed("source", "of")
    rates = staged_side(planned.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))

    of_source = F.col("source").eqNullSafe(F.col("of"))
    taken = lambda seed: F.sum(F.col("size") * _copies(F.col("key"), F.lit(seed)))
    tried = [F.struct(F.abs(taken(seed) - F.col("target")).alias("miss"), F.lit(seed).alias("seed")) for seed in range(DRAWS)]
    source = ["of", "source_size", "target", "rate"]
    drawn = counted.join(rates, of_source).groupBy(*source).agg(F.array_min(F.array(*tried)).alias("best"))
    chosen = staged_side(drawn.select(*source, "best.seed"))
    return sized.join(chosen, of_source).select(
        "document", "size", "source_size", "target", _copies(F.col("key"), F.col("seed")).alias("copies")
    )


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, **columns: str) -> DataFrame:
    """The documents of the mix, each as often as :func:`count_copies` says, with all their columns."""
    counted = count_copies(docs, weights, share, most, **columns)
    return counted.select(F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")).select("document.*")
