"""Building a SparkSession with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on. The session time zone is pinned to UTC so that
# timestamps print as instants; all local-hour arithmetic applies the
# reporting offset explicitly and does not depend on it.
JOB_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets small shuffles keep several partitions; large ones are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "adbeta", **conf: str) -> SparkSession:
    """A session with :data:`JOB_CONF` applied; extra ``conf`` overrides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
