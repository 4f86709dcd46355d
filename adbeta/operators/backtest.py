"""How well estimates would have predicted, or did predict, what creatives achieved.

:func:`posterior_backtest` replays the click posteriors of many past days at
once. A creative's daily rows are few, so everything that was known before a day
is a running or sliding sum over them: no day and no recency window is run by
itself. :func:`published_calibration` holds the rates of published documents
against the hours in which each document was the one in force.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adbeta.config import CONVERSION_STRATEGY, Settings
from adbeta.functions.columns import hour_start
from adbeta.operators.documents import is_json_array, read_parameters

KEY = ["campaign_id", "line_item_id", "creative_id"]


def posterior_backtest(
    daily: DataFrame, start: dt.date, end: dt.date, windows: Sequence[int], minimum_prints: int
) -> DataFrame:
    """Per recency window: how its click posteriors predicted the next day, for each day from ``start`` to ``end``.

    ``daily`` are daily totals per site and creative. A day is predicted from
    earlier days only, also for eligibility and strategy. Errors are weighed by prints.
    """
    whole = daily.where(F.col("site").isNotNull() & F.col("line_item_id").isNotNull() & F.col("campaign_id").isNotNull())
    # One shuffle serves both: a creative's history is matched without its campaign, its lifetime with it.
    day = F.unix_date("ds")
    history = Window.partitionBy("site", "line_item_id", "creative_id").orderBy(day)
    lifetime = Window.partitionBy("site", "line_item_id", "creative_id", "campaign_id").orderBy(day)
    earlier = lambda order: order.rangeBetween(Window.unboundedPreceding, -1)

    def sums(rows: Window) -> F.Column:
        return F.struct(
            F.count(F.lit(1)).over(rows).alias("rows"), F.sum("n_prints").over(rows).alias("prints"), F.sum("n_clicks").over(rows).alias("clicks")
        )

    known = whole.select(
        "ds",
        "n_prints",
        "n_clicks",
        F.sum("n_prints").over(earlier(lifetime)).alias("lifetime_prints"),
        F.max("strategy").over(earlier(lifetime)).alias("known_strategy"),
        sums(earlier(history)).alias("all"),
        *[sums(history.rangeBetween(-days, -1)).alias(f"last{days}") for days in windows],
    )
    scored = known.where(
        F.col("ds").between(F.lit(start), F.lit(end))
        & (F.col("n_prints") != 0)
        & (F.col("lifetime_prints") >= minimum_prints)
        & ~F.col("known_strategy").eqNullSafe(F.lit(CONVERSION_STRATEGY))
    )

    def rate(days: int) -> F.Column:
        recent = F.col(f"last{days}")
        used = F.when(recent["rows"] >= days, recent).otherwise(F.col("all"))
        return (used["clicks"] + 1) / (used["prints"] + 2)

    predictions = F.array(*[F.struct(F.lit(days).alias("window_days"), rate(days).alias("p")) for days in windows])
    each = scored.select("n_prints", "n_clicks", F.inline(predictions))
    error = F.col("n_prints") * F.pow(F.col("n_clicks") / F.col("n_prints") - F.col("p"), 2)
    return each.groupBy("window_days").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum("n_prints").alias("n_prints"),
        F.sum("n_clicks").alias("n_clicks"),
        F.sum(F.col("n_prints") * F.col("p")).alias("expected_clicks"),
        (F.sum(error) / F.sum("n_prints")).alias("squared_error"),
    )


def documents_in_force(published: DataFrame, instants: DataFrame) -> DataFrame:
    """``site``, ``ts`` and ``artifact_id``: for each instant and environment the latest document published by then.

    Of documents published at the same instant, the greatest version counts,
    then the greatest id. Documents and instants are put on one timeline, from
    which each instant reads the last document before it.
    """
    documents = published.where(is_json_array(F.col("body"))).select(
        "site", "env", F.col("published_at").alias("ts"), F.struct("version", "artifact_id").alias("document")
    )
    environments = documents.select("site", "env").distinct()
    asked = instants.select("site", "ts").distinct().join(environments, "site").withColumn("asks", F.lit(True))
    timeline = Window.partitionBy("site", "env").orderBy("ts", F.col("asks").isNotNull(), "document")
    last = F.last("document", ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = documents.unionByName(asked, allowMissingColumns=True).withColumn("last", last)
    return placed.where("asks AND last IS NOT NULL").select("site", "ts", "env", "last.artifact_id")


def published_calibration(facts: DataFrame, published: DataFrame, lifetime: DataFrame, settings: Settings) -> DataFrame:
    """Per document and creative: the published rate and what the creative achieved while the document was in force.

    ``lifetime`` gives each creative's strategy, which decides whether clicks or
    conversions are successes. A creative counts if its document lists it
    exactly once, with both parameters above 0.
    """
    hours = (
        facts.withColumn("ts", hour_start("ds", "hour", settings.offset_seconds))
        .where(F.col("ts").isNotNull())
        .groupBy("site", "ts", *KEY)
        .agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("n_prints", "n_clicks", "n_conversions")])
    )
    forced = documents_in_force(published, hours)
    achieved = (
        hours.join(forced, ["site", "ts"])
        .groupBy("artifact_id", "env", "site", *KEY)
        .agg(*[F.sum(c).alias(c) for c in ("n_prints", "n_clicks", "n_conversions")])
    )
    listed = (
        read_parameters(published)
        .withColumnRenamed("line_item", "line_item_id")
        .groupBy("artifact_id", *KEY)
        .agg(F.count(F.lit(1)).alias("entries"), F.max("alpha").alias("alpha"), F.max("beta").alias("beta"))
        .where("entries = 1 AND alpha > 0 AND beta > 0")
    )
    strategies = lifetime.select("site", *KEY, "strategy")
    rated = achieved.join(listed, ["artifact_id", *KEY]).join(strategies, ["site", *KEY], "left")
    successes = F.when(F.col("strategy") == CONVERSION_STRATEGY, F.col("n_conversions")).otherwise(F.col("n_clicks"))
    return rated.withColumn("n_successes", successes).withColumn("published_rate", F.col("alpha") / (F.col("alpha") + F.col("beta"))).select(
        "artifact_id",
        "env",
        "site",
        *KEY,
        "n_prints",
        "n_successes",
        (F.col("n_prints") * F.col("published_rate")).alias("expected_successes"),
        "published_rate",
        F.try_divide(F.col("n_successes").cast("double"), F.col("n_prints").cast("double")).alias("observed_rate"),
    )
