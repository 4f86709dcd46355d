"""Lift monitoring and creative series over the stored facts.

The lift report asks whether serving several creatives in one line item beats
the average of those creatives: per line-item day the pooled CTR is compared
with the mean creative CTR, then averaged over runs of the same creative set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adbeta.functions.columns import ratio
from adbeta.operators.ranking import rank_descending

KEY = ["campaign_id", "line_item_id", "creative_id"]


def creative_days(facts: DataFrame, start: dt.date, end: dt.date, min_prints: int) -> DataFrame:
    """Daily prints and clicks per creative in ``[start, end]``, kept at ``min_prints`` or more."""
    keys = ["ds", "site", *KEY]
    return (
        facts.where(F.col("ds").between(F.lit(start), F.lit(end)))
        .groupBy(*keys)
        .agg(F.sum("n_prints").alias("n_prints"), F.sum("n_clicks").alias("n_clicks"))
        .where(F.col("n_prints") >= F.lit(min_prints))
    )


def line_item_daily_ctr(days: DataFrame) -> DataFrame:
    """Per line-item day with two or more creatives: the set, mean and pooled CTR (percent)."""
    ids = F.array_sort(F.collect_list(F.col("creative_id")))
    creative_ctr = F.lit(100.0) * ratio("n_clicks", "n_prints")
    return (
        days.groupBy("ds", "site", "campaign_id", "line_item_id")
        .agg(
            F.array_join(F.transform(ids, lambda x: x.cast("string")), ",").alias("creative_ids"),
            F.count_distinct("creative_id").alias("n_creatives"),
            F.sum("n_prints").alias("n_prints"),
            F.sum("n_clicks").alias("n_clicks"),
            F.avg(creative_ctr).alias("avg_ctr_by_creative"),
        )
        .withColumn("ctr_by_line_item", F.lit(100.0) * ratio("n_clicks", "n_prints"))
        .where(F.col("n_creatives") > 1)
    )


def creative_set_lift(daily_ctr: DataFrame) -> DataFrame:
    """Per line item and creative set: lift of pooled over mean CTR, over runs longer than two days."""
    keys = ["site", "campaign_id", "line_item_id", "creative_ids", "n_creatives"]
    agg = daily_ctr.groupBy(*keys).agg(
        F.min("ds").alias("min_ds"),
        F.max("ds").alias("max_ds"),
        F.sum("n_prints").alias("n_prints"),
        F.avg("avg_ctr_by_creative").alias("avg_ctr_by_creative"),
        F.avg("ctr_by_line_item").alias("ctr_by_line_item"),
        F.sum("n_clicks").alias("n_clicks"),
    )
    lift = F.col("ctr_by_line_item") - F.col("avg_ctr_by_creative")
    return (
        agg.withColumn("n_days", (F.datediff("max_ds", "min_ds") + 1).cast("int"))
        .where(F.col("n_days") > 2)
        .select(
            *keys[:5],
            "min_ds",
            "max_ds",
            "n_prints",
            "avg_ctr_by_creative",
            "ctr_by_line_item",
            "n_days",
            "n_clicks",
            (F.col("avg_ctr_by_creative") * F.col("n_prints") / F.lit(100.0)).alias("avg_ctr_by_creative_x_n_prints"),
            (lift * F.col("n_prints") / F.lit(100.0)).alias("additional_clicks"),
            lift.alias("lift"),
            F.try_divide(lift, F.col("avg_ctr_by_creative")).alias("relative_increment"),
        )
    )


def lift_summary(lift: DataFrame) -> DataFrame:
    """Total additional clicks, the baseline clicks and their ratio."""
    return lift.agg(
        F.sum("additional_clicks").alias("total_additional_clicks"),
        F.sum("avg_ctr_by_creative_x_n_prints").alias("baseline_clicks"),
    ).withColumn("relative_lift", F.try_divide(F.col("total_additional_clicks"), F.col("baseline_clicks")))


def rank_by_lift(lift: DataFrame) -> DataFrame:
    """Lift rows ranked by relative increment, largest first, nulls last."""
    return rank_descending(lift, "relative_increment", "rank").orderBy("rank")


def creative_ctr_series(facts: DataFrame, campaign_id: int, line_item_id: int, start: dt.date) -> DataFrame:
    """Daily prints, clicks and CTR per creative of one line item, all sites together."""
    return (
        facts.where(
            (F.col("campaign_id") == F.lit(campaign_id))
            & (F.col("line_item_id") == F.lit(line_item_id))
            & (F.col("ds") >= F.lit(start))
        )
        .groupBy("ds", *KEY)
        .agg(F.sum("n_prints").alias("n_prints"), F.sum("n_clicks").alias("n_clicks"))
        .withColumn("ctr", ratio("n_clicks", "n_prints"))
        .orderBy("ds", "creative_id")
    )


def creative_totals(series: DataFrame) -> DataFrame:
    """Totals per creative plus a 'Total' row; CTR computed after summing."""
    rolled = series.rollup("creative_id").agg(
        F.sum("n_prints").alias("n_prints"),
        F.sum("n_clicks").alias("n_clicks"),
        F.grouping("creative_id").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("creative_id").cast("string")).alias("label"),
        "n_prints",
        "n_clicks",
        ratio("n_clicks", "n_prints").alias("ctr"),
    )


def print_share(series: DataFrame) -> DataFrame:
    """Each creative's share of its line item's prints on the day.

    The day total is an aggregate joined back on (ds, line item), so no
    window gathers a line item's rows into one task.
    """
    day = ["ds", "campaign_id", "line_item_id"]
    totals = series.groupBy(*day).agg(F.sum("n_prints").alias("_day_prints"))
    return series.join(totals, day, "left").select(
        *day, "creative_id", "n_prints", ratio("n_prints", "_day_prints").alias("share")
    )


def cumulative_ctr(series: DataFrame) -> DataFrame:
    """Running prints, clicks and CTR per creative over its days in the series."""
    w = (
        Window.partitionBy("campaign_id", "line_item_id", "creative_id")
        .orderBy("ds")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.select(
        "ds",
        "creative_id",
        F.sum("n_prints").over(w).alias("cum_prints"),
        F.sum("n_clicks").over(w).alias("cum_clicks"),
    ).withColumn("cum_ctr", ratio("cum_clicks", "cum_prints"))


def pivot_by_creative(series: DataFrame, value: str, creatives: list[int] | None = None) -> DataFrame:
    """Day x creative matrix of ``value``; absent cells are null.

    Passing the creative ids avoids the extra job Spark runs to discover
    the pivot values.
    """
    grouped = series.groupBy("ds")
    pivoted = grouped.pivot("creative_id", creatives) if creatives is not None else grouped.pivot("creative_id")
    return pivoted.agg(F.first(value)).orderBy("ds")


def coverage(facts: DataFrame, start: dt.date) -> DataFrame:
    """Distinct campaigns, distinct line items and total prints from ``start`` on."""
    return facts.where(F.col("ds") >= F.lit(start)).agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct("line_item_id").alias("line_items"),
        F.sum("n_prints").alias("n_prints"),
    )


def multi_creative_coverage(daily_ctr: DataFrame) -> DataFrame:
    """Coverage over the line-item days that served several creatives."""
    return daily_ctr.agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct("line_item_id").alias("line_items"),
        F.sum("n_prints").alias("n_prints"),
    )


def lift_summary_by_site(lift: DataFrame) -> DataFrame:
    """:func:`lift_summary` per site."""
    return lift.groupBy("site").agg(
        F.sum("additional_clicks").alias("total_additional_clicks"),
        F.sum("avg_ctr_by_creative_x_n_prints").alias("baseline_clicks"),
    ).withColumn("relative_lift", F.try_divide(F.col("total_additional_clicks"), F.col("baseline_clicks")))


def fact_drift(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Hourly facts recomputed from the log beside the stored ones, per hour key.

    Stored rows of one key are summed first (the table may hold a key twice),
    so the full outer match meets at most one row per key on each side.
    ``side`` is 'both', 'recomputed' or 'stored'; the deltas are recomputed
    minus stored, null when a side is missing.
    """
    keys = ["ds", "hour", "site", *KEY]
    counts = ["n_prints", "n_clicks", "n_conversions"]
    s = stored.groupBy(*keys).agg(*[F.sum(c).alias(f"stored_{c}") for c in counts]).withColumn("_s", F.lit(True)).alias("s")
    r = recomputed.select(*keys, *counts).withColumn("_r", F.lit(True)).alias("r")
    cond = None
    for k in keys:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    joined = r.join(s, cond, "full")
    side = (
        F.when(F.col("_r").isNotNull() & F.col("_s").isNotNull(), F.lit("both"))
        .when(F.col("_r").isNotNull(), F.lit("recomputed"))
        .otherwise(F.lit("stored"))
    )
    return joined.select(
        *[F.when(F.col("_r").isNotNull(), F.col(f"r.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in keys],
        *[F.col(f"r.{c}").alias(c) for c in counts],
        *[F.col(f"stored_{c}") for c in counts],
        *[(F.col(f"r.{c}") - F.col(f"stored_{c}")).alias(f"delta_{c}") for c in counts],
        side.alias("side"),
    )
