"""Beta posteriors per creative and default priors per line item.

Click-strategy creatives are scored on a recency window of daily rows;
conversion-strategy creatives on lifetime totals. Line items get a pooled,
weakened prior that the bidder uses for creatives without enough history.
All of it is column arithmetic over aggregates; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.config import CONVERSION_STRATEGY, Settings

KEY = ["campaign_id", "line_item_id", "creative_id"]
HISTORY_KEY = ["site", "line_item_id", "creative_id"]
LIFETIME_COLUMNS = ["site", *KEY, "strategy", "n_prints", "n_clicks", "n_conversions", "hours"]


def creative_history(eligible: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Each eligible creative's daily rows before ``as_of``.

    Rows match on site, line item and creative; the campaign is the eligible
    creative's own.
    """
    before = daily.where(F.col("ds") < F.lit(as_of)).select(*HISTORY_KEY, "ds", "n_prints", "n_clicks")
    return eligible.select("site", "campaign_id", "line_item_id", "creative_id").join(
        before, HISTORY_KEY, "inner"
    ).select("site", *KEY, "ds", "n_prints", "n_clicks")


def _window_sums(eligible: DataFrame, daily: DataFrame, settings: Settings) -> DataFrame:
    """``eligible`` with window_prints, window_clicks, full_window and rows_used added."""
    as_of = settings.require_as_of()
    since = as_of - dt.timedelta(days=settings.window_days)
    recent = F.col("ds") >= F.lit(since)
    per_creative = (
        daily.where(F.col("ds") < F.lit(as_of))
        .groupBy(*HISTORY_KEY)
        .agg(
            F.count_if(recent).alias("recent_rows"),
            F.sum(F.when(recent, F.col("n_prints"))).alias("recent_prints"),
            F.sum(F.when(recent, F.col("n_clicks"))).alias("recent_clicks"),
            F.count(F.lit(1)).alias("all_rows"),
            F.sum("n_prints").alias("all_prints"),
            F.sum("n_clicks").alias("all_clicks"),
        )
    )
    full = F.coalesce(F.col("recent_rows"), F.lit(0)) >= F.lit(settings.window_days)
    zero = F.lit(0).cast("bigint")
    return eligible.join(per_creative, HISTORY_KEY, "left").select(
        *eligible.columns,
        F.coalesce(F.when(full, F.col("recent_prints")).otherwise(F.col("all_prints")), zero).alias("window_prints"),
        F.coalesce(F.when(full, F.col("recent_clicks")).otherwise(F.col("all_clicks")), zero).alias("window_clicks"),
        full.alias("full_window"),
        F.coalesce(F.when(full, F.col("recent_rows")).otherwise(F.col("all_rows")), zero).alias("rows_used"),
    )


def recency_window(eligible: DataFrame, daily: DataFrame, settings: Settings) -> DataFrame:
    """Recent prints and clicks per eligible creative.

    Days in ``[as_of - window_days, as_of)`` are summed when there are at least
    ``window_days`` such daily rows; otherwise the whole history before
    ``as_of`` is. The daily rows are reduced to one row per creative before
    the join, so the join is one-to-one.
    """
    return _window_sums(eligible.select("site", *KEY), daily, settings)


def _is_conversion() -> F.Column:
    return F.coalesce(F.col("strategy") == F.lit(CONVERSION_STRATEGY), F.lit(False))


def click_posterior(eligible: DataFrame, window: DataFrame) -> DataFrame:
    """alpha = clicks + 1, beta = prints - clicks + 1 over the recency window."""
    rows = eligible.where(~_is_conversion()).select("site", *KEY).join(window, ["site", *KEY], "inner")
    return rows.select(
        "site",
        *KEY,
        (F.col("window_clicks") + 1).cast("double").alias("alpha"),
        (F.col("window_prints") - F.col("window_clicks") + 1).cast("double").alias("beta"),
    )


def conversion_posterior(eligible: DataFrame) -> DataFrame:
    """alpha = conversions + 1, beta = prints - conversions + 1 over lifetime totals."""
    return eligible.where(_is_conversion()).select(
        "site",
        *KEY,
        (F.col("n_conversions") + 1).cast("double").alias("alpha"),
        (F.col("n_prints") - F.col("n_conversions") + 1).cast("double").alias("beta"),
    )


def creative_posteriors(eligible: DataFrame, daily: DataFrame, settings: Settings) -> DataFrame:
    """Lifetime columns plus alpha and beta chosen by strategy.

    The daily history is reduced per creative and joined once to the
    eligible creatives, which carry the lifetime totals themselves.
    """
    window = _window_sums(eligible, daily, settings)
    conv = _is_conversion()
    return window.select(
        *LIFETIME_COLUMNS,
        F.when(conv, F.col("n_conversions") + 1)
        .otherwise(F.col("window_clicks") + 1)
        .cast("double")
        .alias("alpha"),
        F.when(conv, F.col("n_prints") - F.col("n_conversions") + 1)
        .otherwise(F.col("window_prints") - F.col("window_clicks") + 1)
        .cast("double")
        .alias("beta"),
    )


def _prior_columns(settings: Settings) -> list[F.Column]:
    d = F.col("n_creatives").cast("double") * F.col("hours").cast("double") * F.lit(float(settings.divider))
    s = F.when(_is_conversion(), F.col("n_conversions")).otherwise(F.col("n_clicks")).cast("double")
    return [
        F.try_divide(s, d) + 1,
        F.try_divide(F.col("n_prints").cast("double") - s, d) + 1,
        F.lit(float(settings.epsilon)),
    ]


def line_item_priors(totals: DataFrame, settings: Settings) -> DataFrame:
    """Default prior per line item, pooled and weakened.

    With d = n_creatives * hours * divider and s the conversions (conversion
    strategy) or clicks: alpha = s / d + 1, beta = (prints - s) / d + 1.
    """
    alpha, beta, epsilon = _prior_columns(settings)
    return totals.select(
        "site", "campaign_id", "line_item_id", "strategy",
        alpha.alias("alpha"), beta.alias("beta"), epsilon.alias("epsilon"),
    )


def _creative_list(posteriors: DataFrame) -> F.Column:
    creative = F.struct(
        F.col("creative_id").cast("bigint").alias("creative_id"),
        F.col("alpha").alias("alpha"),
        F.col("beta").alias("beta"),
    )
    return F.array_sort(F.collect_list(creative)).alias("creatives")


def attach_defaults(posteriors: DataFrame, priors: DataFrame) -> DataFrame:
    """Per line item: its creatives' (id, alpha, beta) sorted by id, plus its prior.

    The list holds one entry per eligible creative of one line item, so its
    length follows the catalogue of the line item, not the traffic.
    """
    lists = posteriors.groupBy("site", "campaign_id", "line_item_id").agg(_creative_list(posteriors))
    return lists.join(
        priors.select(
            "site",
            "campaign_id",
            "line_item_id",
            F.col("alpha").alias("default_alpha"),
            F.col("beta").alias("default_beta"),
            "epsilon",
        ),
        ["site", "campaign_id", "line_item_id"],
        "left",
    )


def line_item_defaults(posteriors: DataFrame, settings: Settings) -> DataFrame:
    """:func:`attach_defaults` in one aggregation.

    Posteriors carry each eligible creative's lifetime totals, so the line
    item's creative list and the totals behind its prior come from the same
    grouping, with no second pass and no join.
    """
    grouped = posteriors.groupBy("site", "campaign_id", "line_item_id").agg(
        _creative_list(posteriors),
        F.count(F.lit(1)).alias("n_creatives"),
        F.sum("n_prints").alias("n_prints"),
        F.sum("n_clicks").alias("n_clicks"),
        F.sum("n_conversions").alias("n_conversions"),
        F.max("hours").alias("hours"),
        F.max("strategy").alias("strategy"),
    )
    return grouped.select(
        "site",
        "campaign_id",
        "line_item_id",
        "creatives",
        *[c.alias(n) for c, n in zip(_prior_columns(settings), ["default_alpha", "default_beta", "epsilon"])],
    )


def bidder_document(with_defaults: DataFrame) -> DataFrame:
    """One row per (site, campaign): its line items sorted by id, each with
    creatives and a default prior, in the bidder's document shape."""
    line_item = F.struct(
        F.col("line_item_id").alias("line_item"),
        F.col("creatives").alias("creatives"),
        F.struct(F.col("default_alpha").alias("alpha"), F.col("default_beta").alias("beta")).alias("default"),
        F.col("epsilon").alias("epsilon"),
    )
    return with_defaults.groupBy("site", "campaign_id").agg(
        F.array_sort(F.collect_list(line_item)).alias("line_items")
    )
