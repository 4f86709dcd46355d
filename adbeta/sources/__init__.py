"""Declared schemas, table readers and writers."""

from adbeta.sources.schemas import SCHEMAS
from adbeta.sources.tables import Tables, read_table, scan_events, scan_hourly_facts

__all__ = ["SCHEMAS", "Tables", "read_table", "scan_events", "scan_hourly_facts"]
