"""Reports over the stored hourly facts: roll-ups and Beta estimation.

Site is a grouping key everywhere, so one run estimates every site at once
and no value depends on another site's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adbeta.config import Settings
from adbeta.operators import backtest
from adbeta.operators import estimation as est
from adbeta.operators import rollups as ru
from adbeta.plans import defaults as d
from adbeta.sources.tables import Tables, scan_hourly_facts as scan_site


def scan_hourly_facts(spark: SparkSession, data_dir: str, site: str = d.FACT_SITE, settings: Settings = d.SETTINGS) -> DataFrame:
    """One site's stored facts with the instant each hour starts."""
    return scan_site(Tables(spark, data_dir).creative_hours, site, settings.offset_seconds)


def recent_facts(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """The last ``lookback_days`` days of stored facts, with an integer hour."""
    return ru.recent_facts(Tables(spark, data_dir).creative_hours, settings.require_as_of(), settings.lookback_days)


def creative_lifetime(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Lifetime totals and hour span per site and creative."""
    return ru.creative_lifetime(Tables(spark, data_dir).creative_hours, settings)


def creative_daily(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Daily totals per site and creative."""
    return ru.creative_daily(Tables(spark, data_dir).creative_hours, settings)


def _inputs(spark: SparkSession, data_dir: str, settings: Settings):
    facts = Tables(spark, data_dir).creative_hours
    eligible = ru.eligible_creatives(ru.creative_lifetime(facts, settings), settings.minimum_prints)
    return eligible, ru.creative_daily(facts, settings)


def eligible_creatives(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Creatives with enough lifetime prints for their own posterior."""
    return _inputs(spark, data_dir, settings)[0]


def line_item_totals(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Totals of each line item's eligible creatives."""
    return ru.line_item_totals(_inputs(spark, data_dir, settings)[0])


def recency_window(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Recent daily sums per eligible creative, with the whole-history fallback."""
    eligible, daily = _inputs(spark, data_dir, settings)
    return est.recency_window(eligible, daily, settings)


def creative_history(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Each eligible creative's daily rows before the run date."""
    eligible, daily = _inputs(spark, data_dir, settings)
    return est.creative_history(eligible, daily, settings.require_as_of())


def click_posterior(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Click-through posteriors of non-conversion creatives."""
    eligible, daily = _inputs(spark, data_dir, settings)
    return est.click_posterior(eligible, est.recency_window(eligible, daily, settings))


def conversion_posterior(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Conversion-rate posteriors of conversion-strategy creatives."""
    return est.conversion_posterior(_inputs(spark, data_dir, settings)[0])


def posteriors_from_facts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Creative posteriors computed from any fact table."""
    eligible = ru.eligible_creatives(ru.creative_lifetime(facts, settings), settings.minimum_prints)
    return est.creative_posteriors(eligible, ru.creative_daily(facts, settings), settings)


def priors_from_facts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Line-item priors computed from any fact table."""
    eligible = ru.eligible_creatives(ru.creative_lifetime(facts, settings), settings.minimum_prints)
    return est.line_item_priors(ru.line_item_totals(eligible), settings)


def creative_posteriors(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Per eligible creative: lifetime totals plus alpha and beta."""
    return posteriors_from_facts(Tables(spark, data_dir).creative_hours, settings)


def all_sites_estimation(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Creative posteriors of every site in one run, site as a grouping key."""
    return creative_posteriors(spark, data_dir, settings)


def line_item_priors(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Default Beta prior per line item."""
    return priors_from_facts(Tables(spark, data_dir).creative_hours, settings)


def documents_from_facts(facts: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """(attach_defaults rows, bidder_document rows) from any fact table."""
    with_defaults = est.line_item_defaults(posteriors_from_facts(facts, settings), settings)
    return with_defaults, est.bidder_document(with_defaults)


def attach_defaults(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Each line item's creative list with its default prior and epsilon."""
    return documents_from_facts(Tables(spark, data_dir).creative_hours, settings)[0]


def bidder_document(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """The bidder's nested document, one row per site and campaign."""
    return documents_from_facts(Tables(spark, data_dir).creative_hours, settings)[1]


def posterior_backtest(
    spark: SparkSession,
    data_dir: str,
    start=d.REPLAY_START,
    end=d.REPLAY_END,
    windows=d.REPLAY_WINDOWS,
    settings: Settings = d.SETTINGS,
) -> DataFrame:
    """Which recency window would have predicted the next day's click-through rates best."""
    daily = ru.creative_daily(Tables(spark, data_dir).creative_hours, settings)
    return backtest.posterior_backtest(daily, start, end, windows, settings.minimum_prints)


def published_calibration(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Whether the rates of published documents came true while each document was in force."""
    tables = Tables(spark, data_dir)
    facts = tables.creative_hours
    return backtest.published_calibration(facts, tables.published_params, ru.creative_lifetime(facts, settings), settings)
