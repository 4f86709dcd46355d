"""Reconciliation with a second, independent counting job.

The audit recount follows the other job's looser rules: any content source,
no validity test, no de-duplication, and hours in UTC. Each print counts
once per matching click (or once when unmatched), so

    n_clicks = sum of matching clicks,
    n_prints = n_clicks + number of unmatched prints,

which is computed without pairing them. A print's matching clicks are those
before the end of its window, so prints and clicks are put on one timeline,
each print where its window ends, and running counts of clicks are read off
there. The rows are as many as prints and clicks, however often a print id
or a user repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.functions.columns import ratio, utc_hour

KEY = ["campaign_id", "line_item_id", "creative_id"]
AUDIT_KEY = ["cday", "chour", "content_source", *KEY]


def recompute_hourly_counts(prints: DataFrame, clicks: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Prints and attributed clicks by day, UTC hour, source and key, the audit way.

    Repeated rows are counted before they reach the timeline. Its first shuffle,
    by print id, serves both running counts: of the print's own user and of
    unknown users. Prints without a print id match nothing and are spread out.
    """
    group = [F.col("ds").alias("cday"), utc_hour(F.col("ts")).alias("chour"), "content_source", *KEY]
    window_end = F.unix_micros("ts") + F.lit((settings.click_window + 1) * 1_000_000)
    spread = F.coalesce("print_id", F.concat(F.lit("\0"), F.coalesce("id", F.lit(""))))
    shown = prints.groupBy(spread.alias("print_id"), "user_id", window_end.alias("at"), *group).agg(F.count(F.lit(1)).alias("prints"))
    clicked = (
        clicks.where(F.col("print_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("print_id", "user_id", F.unix_micros("ts").alias("at"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    timeline = shown.unionByName(clicked, allowMissingColumns=True)
    # At the same instant prints come first: a click at the very end of the window is too late.
    until_now = lambda *keys: (
        Window.partitionBy(*keys).orderBy("at", F.col("clicks").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unknown = F.sum(F.when(F.col("user_id").isNull(), F.col("clicks"))).over(until_now("print_id"))
    named = F.sum(F.when(F.col("user_id").isNotNull(), F.col("clicks"))).over(until_now("print_id", "user_id"))
    zero = F.lit(0).cast("bigint")
    counted = timeline.withColumn("_unknown", unknown).withColumn("_named", named).where(F.col("prints").isNotNull())
    matches = counted.withColumn("matches", F.coalesce("_unknown", zero) + F.coalesce("_named", zero))
    return matches.groupBy(*AUDIT_KEY).agg(
        F.sum(F.col("prints") * F.col("matches")).alias("n_clicks"),
        F.sum(F.col("prints") * F.greatest("matches", F.lit(1).cast("bigint"))).alias("n_prints"),
    )


def reconcile_counts(recount: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer match on the audit key; one-sided rows are labelled.

    Stored copies of one row are first collapsed to a row with a copy count
    (a partial aggregate, so repeated rows are combined before the shuffle)
    and expanded again after the join; a stored key repeated many times
    therefore costs one row per map task in the shuffle, not one per copy.
    """
    r = recount.withColumn("_r", F.lit(True)).alias("r")
    s = (
        stored.groupBy(*AUDIT_KEY, F.col("n_clicks").alias("artifact_n_clicks"), F.col("n_prints").alias("artifact_n_prints"))
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_s", F.lit(True))
        .alias("s")
    )
    cond = None
    for k in AUDIT_KEY:
        c = F.col(f"r.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = r.join(s, cond, "full")
    side = (
        F.when(F.col("_r").isNotNull() & F.col("_s").isNotNull(), F.lit("both"))
        .when(F.col("_r").isNotNull(), F.lit("recount"))
        .otherwise(F.lit("stored"))
    )
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    return joined.select(
        *[F.when(F.col("_r").isNotNull(), F.col(f"r.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in AUDIT_KEY],
        F.col("r.n_clicks").alias("n_clicks"),
        F.col("r.n_prints").alias("n_prints"),
        "artifact_n_clicks",
        "artifact_n_prints",
        side.alias("side"),
        F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy"),
    ).drop("_copy")


COMPLETE_COLUMNS = [*AUDIT_KEY, "n_clicks", "n_prints", "artifact_n_clicks", "artifact_n_prints"]


def complete_rows(reconciled: DataFrame) -> DataFrame:
    """Reconciled rows where no count or key part is null."""
    return reconciled.select(*COMPLETE_COLUMNS).dropna("any")


def compare_ctr(complete: DataFrame) -> DataFrame:
    """Per creative: both sides' totals and click-through rates."""
    return (
        complete.groupBy(*KEY)
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            F.sum("n_prints").alias("n_prints"),
            F.sum("artifact_n_clicks").alias("artifact_n_clicks"),
            F.sum("artifact_n_prints").alias("artifact_n_prints"),
        )
        .withColumn("recount_ctr", ratio("n_clicks", "n_prints"))
        .withColumn("stored_ctr", ratio("artifact_n_clicks", "artifact_n_prints"))
    )
