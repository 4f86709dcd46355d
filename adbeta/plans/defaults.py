"""Parameters the packaged reports and jobs run with by default."""

from __future__ import annotations

import datetime as dt

from adbeta.config import Settings

# Run date of the daily jobs ("today").
REPORT_DATE = dt.date(2024, 3, 28)
# First partition date of a full backfill.
BACKFILL_START = dt.date(2024, 3, 1)
# Date range of the lift monitor (inclusive) and its daily print floor.
LIFT_START = dt.date(2024, 3, 2)
LIFT_END = dt.date(2024, 3, 27)
LIFT_MIN_PRINTS = 100
# Coverage window.
COVERAGE_START = dt.date(2024, 3, 5)
COVERAGE_END = dt.date(2024, 3, 27)
# The line item followed by the creative series reports.
SERIES_CAMPAIGN = 4417
SERIES_LINE_ITEM = 12001
SERIES_START = dt.date(2024, 3, 5)
# The reconciliation and daily-shortcut window (half-open on ds) and site.
AUDIT_SITE = "MLA"
AUDIT_START = dt.date(2024, 3, 1)
AUDIT_END = dt.date(2024, 3, 29)
# Event-log scan example.
SCAN_SITES = ("MLA", "MLB")
SCAN_START = dt.date(2024, 3, 5)
SCAN_END = dt.date(2024, 3, 12)
# Fact-row deletion example (inclusive dates).
DELETE_SITE = "MLB"
DELETE_START = dt.date(2024, 3, 10)
DELETE_END = dt.date(2024, 3, 12)
# Site read by the single-site fact scan.
FACT_SITE = "MLA"
# Hours before the cursor that the click-only load recomputes.
LATE_CLICK_HOURS = 24
# Days and recency windows that the replay of the click posteriors covers.
REPLAY_START = dt.date(2024, 3, 8)
REPLAY_END = dt.date(2024, 3, 27)
REPLAY_WINDOWS = (1, 3, 7, 14)
# Lower bound of the streaming click band, seconds.
STREAM_LOWER_BOUND = 300
# How far behind the newest instant a streamed row may arrive and still match.
STREAM_RETENTION = "30 days"

SETTINGS = Settings(as_of=REPORT_DATE)
