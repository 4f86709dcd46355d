"""Every runnable report and job by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adbeta.plans import audit, cursor, documents, estimation, facts, jobs, monitoring, quality
from adbeta.streaming.attribution import stream_attribute_clicks, stream_hourly_counts
from adbeta.streaming.load import stream_incremental_load

Runnable = Callable[..., DataFrame]

# (spark, data_dir) functions that return more than one DataFrame.
_COMPOSITE = {"lift_report"}


def _is_runnable(fn) -> bool:
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    if [p.name for p in params[:2]] != ["spark", "data_dir"]:
        return False
    return all(p.default is not inspect.Parameter.empty or p.kind == p.VAR_KEYWORD for p in params[2:])


def runnables() -> dict[str, Runnable]:
    """Name -> function of (spark, data_dir, **parameters)."""
    modules = [facts, cursor, estimation, documents, quality, monitoring, audit, jobs]
    out: dict[str, Runnable] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            if name not in _COMPOSITE and _is_runnable(fn):
                out[name] = fn
    for fn in (stream_attribute_clicks, stream_hourly_counts, stream_incremental_load):
        out[fn.__name__] = fn
    return dict(sorted(out.items()))


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    return runnables()[name](spark, data_dir, **params)
