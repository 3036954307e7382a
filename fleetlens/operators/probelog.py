"""Legacy watcher logs to probe rows, with the other lines kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.probelog import is_probe_line, parsed_fields

PROBE_ROW_COLUMNS = ["host", "path", "ts", "level", "outcome", "duration_ms", "line"]


def parse_probe_log(lines: DataFrame) -> DataFrame:
    """One row per probe line (repeated lines included), whatever the layout."""
    v = F.col("value")
    fields = parsed_fields(v)
    return (lines.where(is_probe_line(v))
            .select("host", "path", *[c.alias(n) for n, c in fields.items()], v.alias("line")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Nonempty lines that are not probe lines (debug, deploy, kill, junk)."""
    v = F.col("value")
    return lines.where((v != "") & ~is_probe_line(v)).select("host", "path", "value")
