"""Parameters of the pipeline, with the production defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The eight marketplace sites the pipeline serves.
SITES: tuple[str, ...] = ("MLA", "MLB", "MLC", "MCO", "MLM", "MLU", "MEC", "MPE")

# Crawler markers: a user agent whose lower-cased text contains any of these
# substrings is treated as bot traffic.
BOT_TOKENS: tuple[str, ...] = (
    "libwww",
    "wget",
    "lwp",
    "bbbike",
    "java",
    "spider",
    "crawl",
    "slurp",
    "bot",
    "feedburner",
    "googleimageproxy",
    "google web preview",
)

# Event names and paths of the raw log.
PRINT_EVENT = "display_prints"
CLICK_EVENT = "display_clicks"
CONVERSION_PATH = "/display/attribution/orders"
DSP_SOURCE = "DSP"
PROGRAMMATIC = "PROGRAMMATIC"
CONVERSION_STRATEGY = "conversion"


@dataclass(frozen=True)
class Settings:
    """Everything a run depends on; nothing reads the clock.

    ``as_of`` is the run date ("today"); it is required by the jobs that
    look back from it and unused by the rest.
    """

    as_of: dt.date | None = None
    sites: tuple[str, ...] = SITES
    utc_offset: str = "-04:00"
    click_window: int = 86_400
    click_lower_bound: int | None = None
    divider: float = 1.0
    minimum_prints: int = 500
    window_days: int = 3
    epsilon: float = 0.2
    lookback_days: int = 7
    env: str = "test"
    artifact_name: str = "ctr_beta_parameters"
    bot_tokens: tuple[str, ...] = field(default=BOT_TOKENS)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def offset_seconds(self) -> int:
        return parse_offset(self.utc_offset)

    @property
    def published_name(self) -> str:
        return f"{self.env}_{self.artifact_name}"

    def require_as_of(self) -> dt.date:
        if self.as_of is None:
            raise ValueError("this step needs Settings.as_of (the run date)")
        return self.as_of


def parse_offset(text: str) -> int:
    """Seconds east of UTC for '-04', '-4', '-04:00', '+0530' or 'Z'."""
    t = text.strip()
    if t in ("Z", "UTC", "+00", "-00"):
        return 0
    sign = -1 if t.startswith("-") else 1
    body = t.lstrip("+-").replace(":", "")
    if len(body) <= 2:
        hours, minutes = int(body), 0
    else:
        hours, minutes = int(body[:-2]), int(body[-2:])
    return sign * (hours * 3600 + minutes * 60)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
