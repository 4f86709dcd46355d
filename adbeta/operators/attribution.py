"""Click attribution and the hourly creative fact.

A click is credited to a print when both carry the same print id and site,
the click's user is the print's user or unknown, and the click comes at most
``click_window`` whole seconds after the print. There is no lower bound
unless one is set: a click logged before its print still counts.

Two formulations are offered:

* :func:`attribute_clicks` emits one row per (print, matching click), and
  builds no other pairs.
* :func:`flag_clicked_prints` answers only "was this print clicked?". With no
  lower bound only the earliest click per (print id, site, user) can decide
  that, so clicks are first reduced to that minimum (a partial aggregate that
  collapses repeated clicks map-side). A print meets at most two of these
  summaries, each through an equi-join: its own user's, and that of unknown
  users. The hourly facts use this form, so no print x click pairs are built
  however many users share a print id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.functions.columns import local_hour, within_click_window

KEY = ["campaign_id", "line_item_id", "creative_id"]
HOUR_KEY = ["ds", "hour", "site", *KEY]


def with_clicks(prints: DataFrame, clicks: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Prints with ``clicks``, the list of the clicks credited to each (click_id, ts and log date).

    Clicks of known users are looked up by print id, site and user, those of
    unknown users by print id and site. Each lookup gives a print the list of
    its own clicks, so users who share a print id never meet each other's.
    """
    found = clicks.where(F.col("print_id").isNotNull() & F.col("ts").isNotNull())

    def lists(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.collect_list(F.struct("click_id", "ts", "ds")).alias(name))

    named = lists(found.where(F.col("user_id").isNotNull()), ["print_id", "site", "user_id"], "_named")
    unknown = lists(found.where(F.col("user_id").isNull()), ["print_id", "site"], "_unknown")
    keyed = prints.withColumn("_print_id", F.col("print_id")).withColumn("print_id", _spread_key())
    met = keyed.join(named, ["print_id", "site", "user_id"], "left").join(unknown, ["print_id", "site"], "left")
    own = F.concat(F.coalesce("_named", F.array()), F.coalesce("_unknown", F.array()))
    in_time = F.filter(
        own, lambda c: within_click_window(F.col("ts"), c["ts"], settings.click_window, settings.click_lower_bound)
    )
    columns = [F.col("_print_id").alias(c) if c == "print_id" else F.col(c) for c in prints.columns]
    return met.select(*columns, in_time.alias("clicks"))


def attribute_clicks(prints: DataFrame, clicks: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Left join of valid prints to valid clicks; one row per match, else target 0."""
    matches = with_clicks(prints, clicks, settings).select("*", F.explode_outer("clicks").alias("click"))
    return matches.select(
        "id",
        "ds",
        local_hour(F.col("ts"), settings.offset_seconds).alias("hour"),
        "site",
        "print_id",
        *KEY,
        F.col("click.click_id").alias("click_id"),
        F.col("click").isNotNull().cast("int").alias("target"),
    )


def flag_clicked_prints(
    prints: DataFrame, clicks: DataFrame, settings: Settings = Settings(), click_days: int | None = None
) -> DataFrame:
    """Print rows with ``target`` 1 when some click is credited to them.

    With ``click_days``, a click logged more than so many days before the
    print's own log date is never credited.

    Each print row appears once, so :func:`dedupe_prints` over this equals it
    over :func:`attribute_clicks`, without building print x click pairs (see
    the module notes). With a lower bound set, the matches themselves are built.
    """
    if settings.click_lower_bound is not None:
        pairs = attribute_clicks(prints, clicks, settings)
        return pairs.drop("click_id", "print_id").distinct()
    # Earliest click per (print id, site, user); a null user is its own group.
    known = clicks.where(F.col("print_id").isNotNull() & F.col("ts").isNotNull())
    if click_days is None:
        firsts = known.groupBy("print_id", "site", "user_id").agg(F.min("ts").alias("first_ts"))
    else:
        # One earliest click for each log date: the lists are as long as the loaded dates are many.
        daily = known.groupBy("print_id", "site", "user_id", "ds").agg(F.min("ts").alias("ts"))
        firsts = daily.groupBy("print_id", "site", "user_id").agg(F.collect_list(F.struct("ds", "ts")).alias("first_ts"))
    named = firsts.where(F.col("user_id").isNotNull()).withColumnRenamed("first_ts", "named_ts")
    unknown = firsts.where(F.col("user_id").isNull()).select("print_id", "site", F.col("first_ts").alias("unknown_ts"))
    keyed = prints.withColumn("print_id", _spread_key())
    flagged = keyed.join(named, ["print_id", "site", "user_id"], "left").join(unknown, ["print_id", "site"], "left")

    def credited(first_ts: str) -> F.Column:
        if click_days is None:
            return within_click_window(F.col("ts"), F.col(first_ts), settings.click_window)
        found = F.exists(
            first_ts,
            lambda c: (c["ds"] >= F.date_sub("ds", click_days))
            & within_click_window(F.col("ts"), c["ts"], settings.click_window),
        )
        return F.coalesce(found, F.lit(False))

    return flagged.select(
        "id",
        "ds",
        local_hour(F.col("ts"), settings.offset_seconds).alias("hour"),
        "site",
        *KEY,
        (credited("named_ts") | credited("unknown_ts")).cast("int").alias("target"),
    )


def _spread_key() -> F.Column:
    """The print id; where it is missing, a text no click has, so such prints spread over all tasks."""
    return F.coalesce(F.col("print_id"), F.concat(F.lit("\0"), F.coalesce("id", F.lit(""))))


def dedupe_prints(attributed: DataFrame) -> DataFrame:
    """Distinct (id, ds, hour, site, key, target): many clicks count once."""
    return attributed.select("id", "ds", "hour", "site", *KEY, "target").distinct()


def hourly_prints_clicks(deduped: DataFrame) -> DataFrame:
    """Prints and clicked prints per (ds, hour, site, key); sample_type is null."""
    return deduped.groupBy(*HOUR_KEY).agg(
        F.lit(None).cast("string").alias("sample_type"),
        F.count(F.lit(1)).alias("n_prints"),
        F.sum("target").cast("bigint").alias("n_clicks"),
    )


def hourly_conversions(conversions: DataFrame) -> DataFrame:
    """Distinct orders per conversion hour, site and key."""
    return conversions.groupBy(*HOUR_KEY).agg(F.count_distinct("order_id").alias("n_conversions"))


def attach_conversions(hourly: DataFrame, conversions_per_hour: DataFrame) -> DataFrame:
    """Adds each hour's conversion count; conversions without prints are lost."""
    return hourly.join(conversions_per_hour, HOUR_KEY, "left").select(
        *HOUR_KEY,
        "sample_type",
        "n_prints",
        "n_clicks",
        F.coalesce(F.col("n_conversions"), F.lit(0).cast("bigint")).alias("n_conversions"),
    )


def attach_strategy(hourly: DataFrame, strategies: DataFrame) -> DataFrame:
    """Labels each hourly row with its campaign's strategy (null when unknown).

    The strategy dimension has one row per campaign, so the join never
    multiplies fact rows; Catalyst broadcasts it when its measured size is
    under the broadcast threshold and shuffles it otherwise.
    """
    return hourly.join(strategies, "campaign_id", "left").select(
        *HOUR_KEY, "sample_type", "n_prints", "n_clicks", "n_conversions", "strategy"
    )


def click_hourly_facts(
    prints: DataFrame, clicks: DataFrame, settings: Settings = Settings(), click_days: int | None = None
) -> DataFrame:
    """Hourly prints and attributed clicks, the click-only fact."""
    return hourly_prints_clicks(dedupe_prints(flag_clicked_prints(prints, clicks, settings, click_days)))


def hourly_performance(
    prints: DataFrame,
    clicks: DataFrame,
    conversions: DataFrame,
    strategies: DataFrame,
    settings: Settings = Settings(),
    click_days: int | None = None,
) -> DataFrame:
    """The hourly creative fact: prints, attributed clicks, orders and strategy."""
    hourly = click_hourly_facts(prints, clicks, settings, click_days)
    with_orders = attach_conversions(hourly, hourly_conversions(conversions))
    return attach_strategy(with_orders, strategies)


def daily_counts_unattributed(
    prints: DataFrame, clicks: DataFrame, truncate_creative: bool = False
) -> DataFrame:
    """Daily shortcut: prints and raw clicks per day and creative, unattributed.

    Both sides are aggregated before the join, so the join meets one row per
    group on each side. Clicks can exceed prints. ``truncate_creative`` keeps
    only the first four characters of the creative id, as an older report did.
    """
    keys = ["ds", "site", *KEY]

    def shape(df: DataFrame) -> DataFrame:
        if truncate_creative:
            df = df.withColumn("creative_id", F.substring(F.col("creative_id").cast("string"), 1, 4).cast("bigint"))
        return df

    n_prints = shape(prints).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_prints"))
    n_clicks = shape(clicks).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_clicks"))
    return n_prints.join(n_clicks, keys, "left").select(
        *keys, "n_prints", F.coalesce("n_clicks", F.lit(0).cast("bigint")).alias("n_clicks")
    )


def late_click_keys(prints: DataFrame, clicks: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Distinct fact keys of prints with a credited click that was logged on a later day than the print."""
    late = F.exists("clicks", lambda c: c["ds"] > F.col("ds"))
    hour = local_hour(F.col("ts"), settings.offset_seconds).alias("hour")
    return with_clicks(prints, clicks, settings).where(late).select("ds", hour, "site", *KEY).distinct()
