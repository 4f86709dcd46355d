"""Data-quality rule suites compiled into one aggregation per input.

A suite is a list of :class:`Rule`. :func:`rule_report` evaluates all of a
suite's row rules in a single grouped aggregation (one pass, partial
aggregation before the shuffle), plus one extra aggregation per uniqueness
rule, and returns one row per (group, rule). Value rules skip nulls and count
them as missing; not-null rules count nulls as unexpected. Type rules read
the schema only.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adbeta.config import SITES

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class Rule:
    """One expectation. ``kind`` is type, not_null, in_set, between, pair_ge or unique."""

    name: str
    kind: str
    columns: tuple[str, ...]
    args: dict = field(default_factory=dict)

    @property
    def expectation_type(self) -> str:
        return {
            "type": "expect_column_values_to_be_of_type",
            "not_null": "expect_column_values_to_not_be_null",
            "in_set": "expect_column_values_to_be_in_set",
            "between": "expect_column_values_to_be_between",
            "pair_ge": "expect_column_pair_values_a_to_be_greater_than_b",
            "unique": "expect_compound_columns_to_be_unique",
            "regex": "expect_column_values_to_match_regex",
            "exists": "expect_column_to_exist",
        }[self.kind]

    def args_json(self) -> str:
        cols = list(self.columns)
        payload = {"rule": self.name}
        payload.update({"column": cols[0]} if len(cols) == 1 else {"columns": cols})
        payload.update(self.args)
        return json.dumps(payload, sort_keys=True)


def expect_type(column: str, type_name: str) -> Rule:
    return Rule(f"type_{column}_{type_name}", "type", (column,), {"type_": type_name})


def expect_not_null(column: str) -> Rule:
    return Rule(f"not_null_{column}", "not_null", (column,))


def expect_in_set(column: str, values: Sequence[str], name: str | None = None) -> Rule:
    return Rule(name or f"{column}_in_set", "in_set", (column,), {"value_set": list(values)})


def expect_between(column: str, lo=None, hi=None, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_between", "between", (column,), {"min_value": lo, "max_value": hi})


def expect_pair_greater(a: str, b: str, or_equal: bool = True, name: str | None = None) -> Rule:
    return Rule(name or f"{a}_ge_{b}", "pair_ge", (a, b), {"or_equal": or_equal})


def expect_unique(columns: Sequence[str], name: str) -> Rule:
    return Rule(name, "unique", tuple(columns))


def expect_regex(column: str, pattern: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_matches", "regex", (column,), {"regex": pattern})


def expect_column_exists(column: str) -> Rule:
    return Rule(f"exists_{column}", "exists", (column,))


def _type_ok(schema: T.StructType, column: str, type_name: str) -> bool:
    if column not in schema.fieldNames():
        return False
    dtype = schema[column].dataType
    if type_name == "integer":
        return isinstance(dtype, _INTEGER_TYPES)
    if type_name == "double":
        return isinstance(dtype, (T.DoubleType, T.FloatType))
    if type_name == "string":
        return isinstance(dtype, T.StringType)
    return dtype.simpleString() == type_name


def _is_numeric(schema: T.StructType, column: str) -> bool:
    return column in schema.fieldNames() and isinstance(schema[column].dataType, T.NumericType)


def _row_rule_columns(rule: Rule) -> tuple[Column, Column]:
    """(missing, unexpected) row predicates of a row-level rule."""
    cols = [F.col(c) for c in rule.columns]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    if rule.kind == "not_null":
        return F.lit(False), cols[0].isNull()
    if rule.kind == "in_set":
        bad = ~cols[0].isin(list(rule.args["value_set"]))
    elif rule.kind == "between":
        lo, hi = rule.args.get("min_value"), rule.args.get("max_value")
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (cols[0] < F.lit(lo))
        if hi is not None:
            bad = bad | (cols[0] > F.lit(hi))
    elif rule.kind == "pair_ge":
        bad = (cols[0] < cols[1]) if rule.args.get("or_equal", True) else (cols[0] <= cols[1])
    elif rule.kind == "regex":
        bad = ~cols[0].rlike(rule.args["regex"])
    else:
        raise ValueError(f"not a row rule: {rule.kind}")
    return any_null, ~any_null & F.coalesce(bad, F.lit(False))


def rule_report(df: DataFrame, rules: Sequence[Rule], group: str = "site", groups: DataFrame | None = None) -> DataFrame:
    """One row per (group, rule): success, element, missing and unexpected counts,
    their percents and a bounded sample (least and greatest) of offending values.

    ``groups`` (one row per group value) makes every group appear, with rules
    over zero rows passing; without it only groups present in ``df`` appear.
    """
    schema = df.schema
    aggs = [F.count(F.lit(1)).alias("_elements")]
    for i, rule in enumerate(rules):
        if rule.kind in ("type", "exists", "unique"):
            continue
        missing, unexpected = _row_rule_columns(rule)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
        aggs.append(F.count_if(unexpected).alias(f"_u{i}"))
        # A bounded sample of offending values: the least and greatest. Only
        # numeric columns are sampled, which keeps the aggregation buffer
        # fixed-width and so hash-based.
        if _is_numeric(schema, rule.columns[0]):
            offending = F.when(unexpected, F.col(rule.columns[0]))
            aggs.append(F.min(offending).alias(f"_lo{i}"))
            aggs.append(F.max(offending).alias(f"_hi{i}"))
    stats = df.groupBy(group).agg(*aggs)
    for i, rule in enumerate(rules):
        if rule.kind != "unique":
            continue
        complete = F.lit(True)
        for c in rule.columns:
            complete = complete & F.col(c).isNotNull()
        per_key = (
            df.groupBy(group, *rule.columns)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(~complete).alias("_incomplete"))
        )
        dup = per_key.groupBy(group).agg(
            F.sum(F.when(F.col("_incomplete"), F.col("_n"))).alias(f"_m{i}"),
            F.sum(F.when(~F.col("_incomplete") & (F.col("_n") > 1), F.col("_n"))).alias(f"_u{i}"),
        )
        stats = stats.join(dup, group, "left")
    if groups is not None:
        stats = groups.join(stats, group, "left")
    zero = F.lit(0).cast("bigint")
    entries = []
    for i, rule in enumerate(rules):
        elements = F.coalesce(F.col("_elements"), zero)
        no_sample = F.array().cast("array<string>")
        if rule.kind == "type":
            ok = _type_ok(schema, rule.columns[0], rule.args["type_"])
            missing, unexpected, success, sample = zero, zero, F.lit(ok), no_sample
        elif rule.kind == "exists":
            missing, unexpected, success = zero, zero, F.lit(rule.columns[0] in schema.fieldNames())
            sample = no_sample
        else:
            missing = F.coalesce(F.col(f"_m{i}"), zero)
            unexpected = F.coalesce(F.col(f"_u{i}"), zero)
            success = unexpected == 0
            sample = (
                F.array_distinct(
                    F.filter(
                        F.array(F.col(f"_lo{i}").cast("string"), F.col(f"_hi{i}").cast("string")),
                        lambda x: x.isNotNull(),
                    )
                )
                if rule.kind != "unique" and _is_numeric(schema, rule.columns[0])
                else no_sample
            )
        checked = elements - missing
        entries.append(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(i).alias("rule_order"),
                F.lit(rule.expectation_type).alias("expectation_type"),
                F.lit(rule.args_json()).alias("args"),
                success.alias("success"),
                elements.alias("element_count"),
                missing.alias("missing_count"),
                unexpected.alias("unexpected_count"),
                F.try_divide(F.lit(100.0) * unexpected, checked.cast("double")).alias("unexpected_percent"),
                F.try_divide(F.lit(100.0) * missing, elements.cast("double")).alias("missing_percent"),
                F.try_divide(F.lit(100.0) * unexpected, elements.cast("double")).alias("unexpected_percent_total"),
                sample.alias("unexpected_sample"),
            )
        )
    return stats.select(group, F.inline(F.array(*entries)))


REPORT_COLUMNS = ["site", "rule", "success", "element_count", "missing_count", "unexpected_count", "unexpected_percent"]


def validation_summary(report: DataFrame, group: str = "site") -> DataFrame:
    """Per group: overall success and evaluated, passed and failed rule counts."""
    return report.groupBy(group).agg(
        F.bool_and("success").alias("success"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("unsuccessful"),
    ).withColumn("success_percent", F.lit(100.0) * F.col("successful") / F.col("evaluated"))


def validation_log_rows(report: DataFrame, process: str, execution_date, group: str = "site") -> DataFrame:
    """One validation-log row per group: outcome, statistics and each rule's result."""
    result = F.struct(
        F.col("rule_order"),
        F.struct(
            F.col("expectation_type").alias("expectation_type"),
            F.col("success").alias("success"),
            F.col("args").alias("args"),
        ).alias("r"),
    )
    per_group = report.groupBy(group).agg(
        F.bool_and("success").alias("success"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("unsuccessful"),
        F.array_sort(F.collect_list(result)).alias("_results"),
    )
    return per_group.select(
        F.lit(execution_date).cast("date").alias("execution_date"),
        F.lit(process).alias("process"),
        group,
        "success",
        F.struct(
            F.col("evaluated").cast("bigint").alias("evaluated"),
            F.col("successful").cast("bigint").alias("successful"),
            F.col("unsuccessful").cast("bigint").alias("unsuccessful"),
            (F.lit(100.0) * F.col("successful") / F.col("evaluated")).alias("success_percent"),
        ).alias("success_statistics"),
        F.transform("_results", lambda x: x.getField("r")).alias("expectations"),
    )


def hourly_fact_suite(sites: Sequence[str] = SITES) -> list[Rule]:
    """The 25 input rules on recent stored facts (with ``int_hour``)."""
    return [
        expect_type("hour", "string"),
        expect_type("int_hour", "integer"),
        expect_type("site", "string"),
        expect_type("n_prints", "integer"),
        expect_type("n_clicks", "integer"),
        expect_type("n_conversions", "integer"),
        expect_type("strategy", "string"),
        expect_type("campaign_id", "integer"),
        expect_type("line_item_id", "integer"),
        expect_type("creative_id", "integer"),
        expect_not_null("site"),
        expect_not_null("n_prints"),
        expect_not_null("n_clicks"),
        expect_not_null("n_conversions"),
        expect_not_null("campaign_id"),
        expect_not_null("line_item_id"),
        expect_not_null("creative_id"),
        expect_in_set("site", sites, "site_in_set"),
        expect_between("n_prints", 0, None, "n_prints_min_0"),
        expect_between("n_clicks", 0, None, "n_clicks_min_0"),
        expect_between("n_conversions", 0, None, "n_conversions_min_0"),
        expect_between("int_hour", 0, 23, "int_hour_0_23"),
        expect_pair_greater("n_prints", "n_clicks", True, "prints_ge_clicks"),
        expect_pair_greater("n_prints", "n_conversions", True, "prints_ge_conversions"),
        expect_unique(["ds", "hour", "campaign_id", "line_item_id", "creative_id"], "unique_ds_hour_key"),
    ]


def posterior_suite() -> list[Rule]:
    """The 13 output rules on creative posteriors."""
    return [
        expect_type("alpha", "double"),
        expect_type("beta", "double"),
        expect_type("campaign_id", "integer"),
        expect_type("line_item_id", "integer"),
        expect_type("creative_id", "integer"),
        expect_not_null("alpha"),
        expect_not_null("beta"),
        expect_not_null("campaign_id"),
        expect_not_null("line_item_id"),
        expect_not_null("creative_id"),
        expect_between("alpha", 1, None, "alpha_min_1"),
        expect_between("beta", 1, None, "beta_min_1"),
        expect_unique(["campaign_id", "line_item_id", "creative_id"], "unique_key"),
    ]


def fact_key_uniqueness(facts: DataFrame) -> DataFrame:
    """Stored fact keys occurring more than once, with copy count, sameness and prints.

    Rows of a key are identical when the least and greatest whole row agree,
    which is a plain partial aggregate rather than a distinct count.
    """
    keys = ["ds", "hour", "site", "campaign_id", "line_item_id", "creative_id"]
    row = F.struct(*[F.col(c) for c in facts.columns])
    return (
        facts.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(row).eqNullSafe(F.max(row)).alias("identical"),
            F.sum("n_prints").alias("total_prints"),
        )
        .where(F.col("n_rows") > 1)
    )


def fullest_rows(facts: DataFrame) -> DataFrame:
    """One whole row per fact key: the one with most prints, then clicks, conversions, strategy, sample type.

    The greatest struct is a partial aggregate, so copies collapse before the
    shuffle; nulls are smallest.
    """
    key = ["ds", "hour", "site", "campaign_id", "line_item_id", "creative_id"]
    ranked = ["n_prints", "n_clicks", "n_conversions", "strategy", "sample_type"]
    best = facts.groupBy(*key).agg(F.max(F.struct(*ranked)).alias("best"))
    return best.select(*key, "best.*").select(*facts.columns)


def unexpected_values(rows: DataFrame, rules: dict[str, tuple[str, F.Column]]) -> DataFrame:
    """``rule``, ``value`` and ``n_rows`` of all texts that break a rule.

    ``rules`` maps a name to a text column and the test its values must pass;
    nulls are missing, not unexpected. All rules share one scan.
    """
    broken = [
        F.when(F.col(column).isNotNull() & ~passes, F.struct(F.lit(rule).alias("rule"), F.col(column).alias("value")))
        for rule, (column, passes) in rules.items()
    ]
    found = rows.select(F.explode(F.array_compact(F.array(*broken))).alias("found")).select("found.*")
    return found.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def value_report(rows: DataFrame, rules: dict[str, tuple[F.Column, F.Column, F.Column]], examples: int = 20) -> DataFrame:
    """Per rule: its outcome, counts and percents, and the commonest values that break it.

    ``rules`` maps a name to a text value, whether a row is checked at all, and
    the test that values must pass; nulls are missing. One pass counts each
    rule's offending values and, as one more value, the rows that pass; only
    the ``examples`` commonest are listed, ties in text order.
    """
    checked = [
        F.when(
            applies,
            F.struct(
                F.lit(rule).alias("rule"),
                F.when(value.isNull(), "missing").when(F.coalesce(passes, F.lit(False)), "passes").otherwise("breaks").alias("outcome"),
                F.when(~F.coalesce(passes, F.lit(False)), value).alias("value"),
            ),
        )
        for rule, (value, applies, passes) in rules.items()
    ]
    found = rows.select(F.inline(F.array_compact(F.array(*checked))))
    counted = found.groupBy("rule", "outcome", "value").agg(F.count(F.lit(1)).alias("n"))
    # Spark keeps only the first rows of each task before it gathers a rule's values.
    order = Window.partitionBy("rule").orderBy(F.desc("n"), "value")
    common = counted.where(F.col("outcome") == "breaks").withColumn("place", F.row_number().over(order)).where(F.col("place") <= examples)
    listed = F.array_sort(F.collect_list(F.struct("place", "value", F.col("n").alias("count"))))
    commonest = common.groupBy("rule").agg(F.transform(listed, lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))).alias("partial_unexpected_counts"))

    zero = F.lit(0).cast("bigint")
    of = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("n"))), zero)
    totals = counted.groupBy("rule").agg(F.sum("n").alias("element_count"), of("missing").alias("missing_count"), of("breaks").alias("unexpected_count"))
    names = rows.sparkSession.createDataFrame([(name,) for name in rules], "rule string")
    whole = names.join(totals, "rule", "left").join(commonest, "rule", "left").fillna(0, ["element_count", "missing_count", "unexpected_count"])
    percent = lambda part, of_rows: F.try_divide(F.lit(100.0) * F.col(part), of_rows.cast("double"))
    elements = F.col("element_count")
    return whole.select(
        "rule",
        (F.col("unexpected_count") == 0).alias("success"),
        "element_count",
        "missing_count",
        percent("missing_count", elements).alias("missing_percent"),
        "unexpected_count",
        percent("unexpected_count", elements - F.col("missing_count")).alias("unexpected_percent"),
        percent("unexpected_count", elements).alias("unexpected_percent_total"),
        F.coalesce("partial_unexpected_counts", F.array().cast("array<struct<value: string, count: bigint>>")).alias("partial_unexpected_counts"),
    )
