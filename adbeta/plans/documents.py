"""Publishing, reading, checking and promoting the bidder's parameter documents."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from adbeta.config import Settings
from adbeta.operators import documents as doc
from adbeta.plans import defaults as d
from adbeta.plans.estimation import documents_from_facts
from adbeta.plans.facts import print_gate
from adbeta.plans.workspace import run_folder
from adbeta.sources.sinks import write_documents
from adbeta.sources.tables import Tables, scan_events


def parameter_bodies(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Per configured site, the JSON body the bidder receives."""
    tables = Tables(spark, data_dir)
    since = settings.require_as_of() - dt.timedelta(days=settings.lookback_days)
    gate = print_gate(spark, scan_events(tables.ad_events, settings.sites, since), settings)
    _, bidder = documents_from_facts(tables.creative_hours, settings)
    return doc.document_bodies(bidder, gate, settings.published_name)


def publish_parameters(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, version: int = 1) -> DataFrame:
    """Serialises each site's document and writes it as UTF-8 JSON, versioned by env and site."""
    bodies = parameter_bodies(spark, data_dir, settings)
    dest = os.path.join(run_folder(spark, "published_parameters"), "documents")
    write_documents(bodies, dest, settings.env, version)
    return bodies


def read_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published documents as flat rows, one per creative."""
    return doc.read_parameters(Tables(spark, data_dir).published_params)


def published_document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed-shape flags per published document."""
    return doc.document_checks(Tables(spark, data_dir).published_params)


def parameters_promotion(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Copies each site's newest test document to production and writes it there."""
    promoted = doc.promote(Tables(spark, data_dir).published_params)
    dest = os.path.join(run_folder(spark, "promoted_parameters"), "documents")
    write_documents(promoted, dest, "prod", version)
    return promoted


def promotion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What promoting each site's newest test document would change in production."""
    return doc.promotion_preview(Tables(spark, data_dir).published_params)
