"""Schemas of every stored table, declared rather than inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DB = T.StringType(), T.LongType(), T.DateType(), T.BooleanType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AD_EVENTS = _struct(
    ("id", S),
    ("ds", D),
    ("site", S),
    ("event", S),
    ("path", S),
    ("server_timestamp", S),
    ("user", _struct(("user_id", S))),
    ("device", _struct(("user_agent", S))),
    ("event_data", S),
)

CAMPAIGNS = _struct(("campaign_id", L), ("campaign_type", S), ("goal", S))

HOURLY_FACTS = _struct(
    ("ds", D),
    ("hour", S),
    ("site", S),
    ("campaign_id", L),
    ("line_item_id", L),
    ("creative_id", L),
    ("sample_type", S),
    ("n_prints", L),
    ("n_clicks", L),
    ("n_conversions", L),
    ("strategy", S),
)

CLICK_HOURLY_FACTS = _struct(*[(f.name, f.dataType) for f in HOURLY_FACTS.fields[:9]])

CURSOR = _struct(("site", S), ("ds_hour", S))

AUDIT_COUNTS = _struct(
    ("cday", D),
    ("chour", L),
    ("content_source", S),
    ("campaign_id", L),
    ("line_item_id", L),
    ("creative_id", L),
    ("n_clicks", L),
    ("n_prints", L),
)

PUBLISHED_PARAMS = _struct(
    ("artifact_id", L),
    ("artifact_name", S),
    ("env", S),
    ("site", S),
    ("version", L),
    ("published_at", T.TimestampType()),
    ("body", S),
)

# Print and click payloads: every field read as text, numbers included.
FLAT_PAYLOAD = _struct(
    ("print_id", S),
    ("click_id", S),
    ("content_source", S),
    ("valid", S),
    ("campaign_id", S),
    ("line_item_id", S),
    ("creative_id", S),
)

_KEY_TEXT = _struct(("campaign_id", S), ("line_item_id", S), ("creative_id", S))

# Order conversion payload: the attributed events and the order.
CONVERSION_PAYLOAD = _struct(
    ("events", T.ArrayType(_struct(("event_data", _KEY_TEXT)))),
    ("conversion", _struct(("order_id", S))),
)

SUCCESS_STATISTICS = _struct(
    ("evaluated", L), ("successful", L), ("unsuccessful", L), ("success_percent", DB)
)
EXPECTATION_RESULT = _struct(("expectation_type", S), ("success", B), ("args", S))
VALIDATION_LOG = _struct(
    ("execution_date", D),
    ("process", S),
    ("site", S),
    ("success", B),
    ("success_statistics", SUCCESS_STATISTICS),
    ("expectations", T.ArrayType(EXPECTATION_RESULT)),
)

SCHEMAS: dict[str, T.StructType] = {
    "ad_events": AD_EVENTS,
    "campaigns": CAMPAIGNS,
    "creative_hours": HOURLY_FACTS,
    "load_marks": CURSOR,
    "audit_counts": AUDIT_COUNTS,
    "published_params": PUBLISHED_PARAMS,
}
