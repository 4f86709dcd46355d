"""Cleaning the raw event log: parsing, crawler removal, prints, clicks,
conversions and the campaign strategy dimension.

Filters on plain log columns (``event``, ``path``, ``site``, ``ds``) come
before any JSON parsing so they are pushed to the scan; each payload is
parsed once with a narrow schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.config import (
    CLICK_EVENT,
    CONVERSION_PATH,
    DSP_SOURCE,
    PRINT_EVENT,
    PROGRAMMATIC,
    Settings,
)
from adbeta.functions.columns import bot_agent, instant, local_hour, whole_number
from adbeta.sources.schemas import CONVERSION_PAYLOAD

KEY = ["campaign_id", "line_item_id", "creative_id"]

PARSED_COLUMNS = [
    "id", "ds", "site", "event", "path", "ts", "user_id", "user_agent",
    "print_id", "click_id", "content_source", "valid",
    "campaign_id", "line_item_id", "creative_id",
]


PAYLOAD_FIELDS = ["print_id", "click_id", "content_source", "valid", "campaign_id", "line_item_id", "creative_id"]


def parse_events(events: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every log row with typed fields: instant, user, agent, payload ids, key.

    Payload text values are kept as written; ids become bigint whether the
    JSON holds a number or text (trimmed; empty or junk gives null).
    Invalid JSON gives null payload fields. The payload is parsed once per
    row by ``json_tuple``; as a generator it also keeps later filters on
    payload fields from re-parsing the text. ``also`` names log columns to keep.
    """
    fields = events.select(
        *also,
        "id",
        "ds",
        "site",
        "event",
        "path",
        instant("server_timestamp").alias("ts"),
        F.col("user.user_id").alias("user_id"),
        F.col("device.user_agent").alias("user_agent"),
        # A null text can give the fields of the row before it; an empty object cannot.
        F.json_tuple(F.coalesce(whole_object(F.col("event_data")), F.lit("{}")), *PAYLOAD_FIELDS).alias(*[f"_{f}" for f in PAYLOAD_FIELDS]),
    )
    return fields.select(
        *also,
        *PARSED_COLUMNS[:8],
        *[F.col(f"_{f}").alias(f) for f in PAYLOAD_FIELDS[:4]],
        *[whole_number(F.col(f"_{k}")).alias(k) for k in KEY],
    )


def whole_object(text: F.Column) -> F.Column:
    """A JSON object's text; null where other text follows it, which Spark's JSON functions would ignore.

    A text whose only closing brace is its last character has nothing after its
    object. Others are put inside an array and an object:
    more text is an error in at least one of them.
    """
    flat = F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text)
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.when(flat, text).when(in_array & in_object, text)


def drop_bots(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Log rows whose user agent is present and holds no crawler token."""
    return events.where(~bot_agent(F.col("device.user_agent"), settings.bot_tokens))


PRINT_COLUMNS = ["id", "ds", "site", "print_id", "user_id", "ts", *KEY]
CLICK_COLUMNS = ["ds", "site", "user_id", "print_id", "click_id", "ts"]


def is_valid_print(settings: Settings = Settings()) -> F.Column:
    """Whether a parsed log row is a DSP print marked valid and not of a crawler."""
    of_source = (F.col("event") == PRINT_EVENT) & (F.col("content_source") == DSP_SOURCE) & (F.col("valid") == "true")
    return of_source & ~bot_agent(F.col("user_agent"), settings.bot_tokens)


def valid_prints(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Valid human impressions: DSP print events marked valid, crawlers removed."""
    parsed = parse_events(events.where(F.col("event") == PRINT_EVENT))
    return parsed.where(is_valid_print(settings)).select(*PRINT_COLUMNS)


def valid_clicks(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Human DSP clicks on the known sites; click validity is not tested."""
    parsed = parse_events(
        events.where((F.col("event") == CLICK_EVENT) & F.col("site").isin(list(settings.sites)))
    )
    return parsed.where(
        (F.col("content_source") == DSP_SOURCE) & ~bot_agent(F.col("user_agent"), settings.bot_tokens)
    ).select(*CLICK_COLUMNS)


def dsp_clicks_with_key(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Human DSP clicks with their creative key (any site, validity ignored)."""
    parsed = parse_events(events.where(F.col("event") == CLICK_EVENT))
    return parsed.where(
        (F.col("content_source") == DSP_SOURCE) & ~bot_agent(F.col("user_agent"), settings.bot_tokens)
    )


def _order_columns(payload: F.Column) -> dict[str, F.Column]:
    """The creative of a conversion's first attributed event, and its order."""
    p = F.from_json(payload, CONVERSION_PAYLOAD)
    first = F.get(p.getField("events"), 0).getField("event_data")
    order = p.getField("conversion").getField("order_id")
    return {k: whole_number(first.getField(k)) for k in KEY} | {"order_id": order}


def conversion_events(events: DataFrame, settings: Settings = Settings(), also: tuple[str, ...] = ()) -> DataFrame:
    """Order conversions keyed by the first attributed event's creative.

    No crawler, validity, source or site filter applies. The hour is the
    conversion's own local hour. ``also`` names log columns to keep.
    """
    return events.where(F.col("path") == CONVERSION_PATH).select(
        "ds",
        local_hour(instant("server_timestamp"), settings.offset_seconds).alias("hour"),
        "site",
        *[c.alias(name) for name, c in _order_columns(whole_object(F.col("event_data"))).items()],
        *also,
    )


#: What one pass over the log sorts its rows into.
KINDS = ["print", "click", "order"]


def typed_log(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Valid prints, valid clicks and order conversions in one pass, told apart by ``kind``.

    The rows of a kind are those of :func:`valid_prints`, :func:`valid_clicks`
    or :func:`conversion_events`; columns that the kind lacks are null. Each
    payload is parsed and each agent tested once. A row can be of two kinds.
    """
    is_order = F.coalesce(F.col("path") == CONVERSION_PATH, F.lit(False))
    wanted = events.where(F.col("event").isin(PRINT_EVENT, CLICK_EVENT) | (F.col("path") == CONVERSION_PATH))
    parsed = parse_events(wanted, also=("event_data",))
    dsp = (F.col("content_source") == DSP_SOURCE) & F.when(
        F.col("event").isin(PRINT_EVENT, CLICK_EVENT), ~bot_agent(F.col("user_agent"), settings.bot_tokens)
    )
    is_print = (F.col("event") == PRINT_EVENT) & (F.col("valid") == "true")
    is_click = (F.col("event") == CLICK_EVENT) & F.col("site").isin(list(settings.sites))
    traffic = F.when(dsp, F.when(is_print, "print").when(is_click, "click"))
    kinds = F.array_compact(F.array(traffic, F.when(is_order, "order")))
    order = F.struct(*[c.alias(n) for n, c in _order_columns(F.when(is_order, whole_object(F.col("event_data")))).items()])
    sorted_out = parsed.withColumn("order", order).withColumn("kind", F.explode(kinds))
    of_order = F.col("kind") == "order"
    return sorted_out.select(
        "kind", "id", "ds", "site", "print_id", "click_id", "user_id", "ts",
        *[F.when(of_order, F.col("order")[k]).otherwise(F.col(k)).alias(k) for k in KEY],
        F.when(of_order, F.col("order.order_id")).alias("order_id"),
    )


def of_kind(typed: DataFrame, kind: str, settings: Settings = Settings()) -> DataFrame:
    """The rows of one kind of :func:`typed_log` with that kind's own columns."""
    rows = typed.where(F.col("kind") == kind)
    if kind == "order":
        return with_local_hour(rows, settings).select("ds", "hour", "site", *KEY, "order_id")
    return rows.select(*(PRINT_COLUMNS if kind == "print" else CLICK_COLUMNS))


def campaign_strategy(campaigns: DataFrame) -> DataFrame:
    """One strategy per programmatic campaign, decoded from its doubly encoded goal.

    The goal must be a JSON string holding a JSON object; its ``strategy``
    value is kept as written. With several rows per campaign the greatest
    strategy in text order wins, so ``conversion`` beats ``awareness``.
    """
    goal = F.col("goal")
    inner = F.when(F.ltrim(goal).startswith('"'), F.get_json_object(goal, "$"))
    strategy = F.get_json_object(inner, "$.strategy")
    return (
        campaigns.where(F.col("campaign_type") == PROGRAMMATIC)
        .select("campaign_id", strategy.alias("strategy"))
        .groupBy("campaign_id")
        .agg(F.max("strategy").alias("strategy"))
    )


def with_local_hour(prints: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Adds the two-digit reporting hour of ``ts``; ``ds`` stays as logged."""
    return prints.withColumn("hour", local_hour("ts", settings.offset_seconds))
