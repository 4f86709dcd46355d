"""adbeta: ad-creative performance on Spark.

The package turns a raw log of impressions ("prints"), clicks and order
conversions into hourly creative facts, rolls those facts up, estimates the
Beta(alpha, beta) parameters a bidder uses to choose between creatives, checks
the data with rule suites, reports lift, reconciles two counting jobs and
publishes the bidder's parameter documents.

Layout:

* ``functions``  column expressions shared by every operator (instants, ids,
  local hours, crawler detection).
* ``sources``    declared schemas, table readers and writers.
* ``operators``  pure ``DataFrame -> DataFrame`` steps.
* ``plans``      runnable jobs and reports over a folder of tables.
* ``streaming``  Structured Streaming versions of the load.
"""

from adbeta.config import Settings, SITES, BOT_TOKENS

__all__ = ["Settings", "SITES", "BOT_TOKENS"]
