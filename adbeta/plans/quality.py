"""Rule suites on the stored facts and on the posteriors, and the validation log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.functions.columns import LOG_STAMP_PATTERN, well_formed_ds_hour
from adbeta.operators import events as ev
from adbeta.operators import quality as qa
from adbeta.operators import rollups as ru
from adbeta.plans import defaults as d
from adbeta.plans.estimation import posteriors_from_facts
from adbeta.plans.facts import site_frame
from adbeta.plans.workspace import cut_lineage, run_folder
from adbeta.sources.schemas import VALIDATION_LOG
from adbeta.sources.sinks import create_fact_table, read_fact_table, write_table
from adbeta.sources.tables import Tables

INPUT_PROCESS = "init_data"
OUTPUT_PROCESS = "artifact_data"
LOG_PROCESS = "event_log"


def fact_report(spark: SparkSession, facts: DataFrame, settings: Settings) -> DataFrame:
    """Full rule report (with rule order, type and arguments) of the input suite."""
    recent = ru.recent_facts(facts, settings.require_as_of(), settings.lookback_days)
    return qa.rule_report(recent, qa.hourly_fact_suite(settings.sites), "site", site_frame(spark, settings.sites))


def posterior_report(spark: SparkSession, posteriors: DataFrame, settings: Settings) -> DataFrame:
    """Full rule report of the output suite."""
    return qa.rule_report(posteriors, qa.posterior_suite(), "site", site_frame(spark, settings.sites))


def hourly_fact_checks(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """The 25 input rules per site on its recent stored facts."""
    return fact_report(spark, Tables(spark, data_dir).creative_hours, settings).select(*qa.REPORT_COLUMNS)


def posterior_checks(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """The 13 output rules per site on its creative posteriors."""
    posteriors = posteriors_from_facts(Tables(spark, data_dir).creative_hours, settings)
    return posterior_report(spark, posteriors, settings).select(*qa.REPORT_COLUMNS)


def validation_summary(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Per site: overall success and rule counts of the input suite."""
    return qa.validation_summary(hourly_fact_checks(spark, data_dir, settings))


def fact_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact keys that occur more than once."""
    return qa.fact_key_uniqueness(Tables(spark, data_dir).creative_hours)


def append_to_log(spark: SparkSession, rows: DataFrame, log_path: str) -> None:
    """Appends validation-log rows; earlier rows are never rewritten."""
    write_table(rows.select(*VALIDATION_LOG.fieldNames()), log_path, "append")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(VALIDATION_LOG).parquet(log_path)


def input_log_rows(spark: SparkSession, facts: DataFrame, settings: Settings) -> DataFrame:
    return qa.validation_log_rows(fact_report(spark, facts, settings), INPUT_PROCESS, settings.require_as_of())


def output_log_rows(spark: SparkSession, facts: DataFrame, settings: Settings) -> DataFrame:
    report = posterior_report(spark, posteriors_from_facts(facts, settings), settings)
    return qa.validation_log_rows(report, OUTPUT_PROCESS, settings.require_as_of())


def fact_input_validation(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Runs the input suite per site and appends one log row per site."""
    log = os.path.join(run_folder(spark, "fact_input_validation"), "validation_log")
    append_to_log(spark, input_log_rows(spark, Tables(spark, data_dir).creative_hours, settings), log)
    return read_log(spark, log)


def posterior_validation(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Runs the output suite per site and appends one log row per site."""
    log = os.path.join(run_folder(spark, "posterior_validation"), "validation_log")
    append_to_log(spark, output_log_rows(spark, Tables(spark, data_dir).creative_hours, settings), log)
    return read_log(spark, log)


def append_validation_log(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Both suites' runs appended to a new, empty log."""
    facts = Tables(spark, data_dir).creative_hours
    log = os.path.join(run_folder(spark, "validation_log"), "validation_log")
    append_to_log(spark, input_log_rows(spark, facts, settings), log)
    append_to_log(spark, output_log_rows(spark, facts, settings), log)
    return read_log(spark, log)


def fact_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new fact table with the fullest row of each key, for tables whose loads were appended twice."""
    table = os.path.join(run_folder(spark, "fact_table_repair"), "facts")
    create_fact_table(qa.fullest_rows(Tables(spark, data_dir).creative_hours), table)
    return read_fact_table(spark, table)


def unexpected_values(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Every text value that breaks a text rule on the facts, the log or the cursor, with its row count."""
    tables = Tables(spark, data_dir)
    recent = ru.recent_facts(tables.creative_hours, settings.require_as_of(), settings.lookback_days)
    known_site = F.col("site").isin(list(settings.sites))
    stamped = F.col("server_timestamp").rlike(LOG_STAMP_PATTERN)
    log_rules = {"log_site_in_set": ("site", known_site), "log_timestamp_format": ("server_timestamp", stamped)}
    return (
        qa.unexpected_values(recent, {"fact_site_in_set": ("site", known_site)})
        .unionByName(qa.unexpected_values(tables.ad_events, log_rules))
        .unionByName(qa.unexpected_values(tables.load_marks, {"cursor_format": ("ds_hour", well_formed_ds_hour("ds_hour"))}))
    )


def log_report(events: DataFrame, settings: Settings) -> DataFrame:
    """Rules on the raw log: known user column, sites, time stamps, and the ids of valid prints."""
    parsed = ev.parse_events(events, also=("server_timestamp", "event_data"))
    payload = F.coalesce(ev.whole_object(F.col("event_data")), F.lit("{}"))
    written = parsed.select("*", F.json_tuple(payload, *ev.KEY).alias(*[f"written_{k}" for k in ev.KEY]))
    every_row = F.lit(True)
    rules = {
        "site_in_set": (F.col("site"), every_row, F.col("site").isin(list(settings.sites))),
        "timestamp_format": (F.col("server_timestamp"), every_row, F.col("server_timestamp").rlike(LOG_STAMP_PATTERN)),
    }
    rules |= {f"{k}_number": (F.col(f"written_{k}"), ev.is_valid_print(settings), F.col(k).isNotNull()) for k in ev.KEY}
    user = events.schema["user"].dataType if "user" in events.columns else None
    exists = "user_id" in getattr(user, "names", [])
    columns = qa.value_report(written, rules)
    found = events.sparkSession.createDataFrame([("user_id_exists", exists, [])], "rule string, success boolean, partial_unexpected_counts array<struct<value: string, count: bigint>>")
    return found.unionByName(columns, allowMissingColumns=True).select(*columns.columns)


def log_validation_row(report: DataFrame, process: str, execution_date) -> DataFrame:
    """The run as one row of the validation log, for all sites together."""
    kinds = {"user_id_exists": "expect_column_to_exist", "site_in_set": "expect_column_values_to_be_in_set", "timestamp_format": "expect_column_values_to_match_regex"}
    kind = F.coalesce(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.col("rule")], F.lit("expect_column_values_to_be_of_type"))
    named = report.select(
        F.lit(None).cast("string").alias("site"),
        "success",
        F.col("rule").alias("rule_order"),
        kind.alias("expectation_type"),
        F.to_json(F.struct("rule")).alias("args"),
    )
    return qa.validation_log_rows(named, process, execution_date)


def event_log_validation(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None) -> DataFrame:
    """Checks the raw log before it is loaded and appends the run to the validation log of ``folder``.

    A failed rule is logged and shows in the report; it never stops the run.
    """
    report = cut_lineage(log_report(Tables(spark, data_dir).ad_events, settings))
    log = os.path.join(folder or run_folder(spark, "event_log_validation"), "validation_log")
    append_to_log(spark, log_validation_row(report, LOG_PROCESS, settings.require_as_of()), log)
    return report
