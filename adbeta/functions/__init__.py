"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from adbeta.functions.columns import (
    bot_agent,
    ds_hour_text,
    hour_start,
    instant,
    int_hour,
    local_hour,
    ratio,
    utc_hour,
    well_formed_ds_hour,
    whole_number,
    within_click_window,
)

__all__ = [
    "bot_agent",
    "ds_hour_text",
    "hour_start",
    "instant",
    "int_hour",
    "local_hour",
    "ratio",
    "utc_hour",
    "well_formed_ds_hour",
    "whole_number",
    "within_click_window",
]
