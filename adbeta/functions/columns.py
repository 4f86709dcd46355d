"""Typed readings of the log's text fields and time arithmetic.

Time arithmetic is done on epoch seconds and microseconds so the results do
not depend on the session time zone: a fixed reporting offset is applied
explicitly wherever a local hour or date is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a logged instant: date 'T' time, optional fraction, then an
# offset +-HHMM or 'Z', e.g. 2024-03-13T06:03:13.198-0400.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX"

# A cursor entry: local hour as YYYY-MM-DDTHH with an hour from 00 to 23.
DS_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])\z"

# A logged instant with milliseconds and a numeric offset behind UTC.
LOG_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}-[0-9]{4}\z"

_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text: Column | str) -> Column:
    """The instant written in ``text``; null when absent or malformed."""
    return F.try_to_timestamp(_col(text), F.lit(INSTANT_FORMAT))


def whole_number(value: Column | str) -> Column:
    """A payload id as bigint: text is trimmed; empty or non-numeric is null."""
    return F.trim(_col(value)).try_cast("bigint")


def local_hour(ts: Column | str, offset_seconds: int) -> Column:
    """Two-digit hour ('00'-'23') of an instant shifted by a fixed offset."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds)
    hour = F.pmod(F.floor(secs / F.lit(3600)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day (0-23) of an instant in UTC, as bigint."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("bigint")


def int_hour(hour: Column | str) -> Column:
    """The hour text read as a whole number; null when not numeric."""
    return F.trim(_col(hour)).try_cast("bigint")


def hour_start(ds: Column | str, hour: Column | str, offset_seconds: int) -> Column:
    """Instant at which local hour ``hour`` of day ``ds`` starts.

    Null when the hour is null or not a number from 0 to 23.
    """
    h = int_hour(hour)
    valid = h.between(0, 23)
    secs = (
        F.unix_date(_col(ds)).cast("bigint") * F.lit(86_400)
        + h * F.lit(3600)
        - F.lit(offset_seconds)
    )
    return F.when(valid, F.timestamp_seconds(secs))


def ds_hour_text(ds: Column | str, hour: Column | str) -> Column:
    """Cursor text 'YYYY-MM-DDTHH' of a fact row; null when the hour is null."""
    return F.concat(_col(ds).cast("string"), F.lit("T"), _col(hour))


def well_formed_ds_hour(text: Column | str) -> Column:
    """True when the text is YYYY-MM-DDTHH with a real date and hour 00-23."""
    t = _col(text)
    return F.coalesce(
        t.rlike(DS_HOUR_PATTERN)
        & F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def ds_hour_start(text: Column | str, offset_seconds: int) -> Column:
    """Instant at which the cursor hour 'YYYY-MM-DDTHH' starts."""
    t = _col(text)
    return hour_start(F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"), F.substring(t, 12, 2), offset_seconds)


def bot_agent(user_agent: Column | str, tokens: Iterable[str]) -> Column:
    """True for crawler traffic: a null agent, or one containing a token.

    The agent is lower-cased once per row and bound to a lambda variable
    (``exists`` over a one-element array), so the token tests share it
    instead of each lower-casing a possibly very long text again.
    """
    tokens = [t.lower() for t in tokens]

    def any_token(ua: Column) -> Column:
        hit = F.lit(False)
        for token in tokens:
            hit = hit | ua.contains(token)
        return hit

    lowered = F.lower(_col(user_agent))
    return F.coalesce(F.exists(F.array(lowered), any_token), F.lit(True))


def within_click_window(
    print_ts: Column, click_ts: Column, click_window: int, lower_bound: int | None = None
) -> Column:
    """Whole-second delay from print to click, truncated toward zero, is at most the window.

    A click earlier than its print passes unless ``lower_bound`` (seconds) is
    given, in which case the click must not precede the print by more than it.
    Null instants never pass.
    """
    delay = F.unix_micros(click_ts) - F.unix_micros(print_ts)
    ok = delay < F.lit((click_window + 1) * _MICROS)
    if lower_bound is not None:
        ok = ok & (delay >= F.lit(-lower_bound * _MICROS))
    return F.coalesce(ok, F.lit(False))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
