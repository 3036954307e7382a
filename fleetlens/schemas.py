"""Explicit schemas of the fleet tables (never inferred).

All timestamps are instants (``TimestampType``); the jobs run with the session
time zone pinned to UTC so every hour and day key is a UTC one.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROBES = _schema(
    ("host", StringType()), ("port", IntegerType()), ("check_kind", StringType()),
    ("round_id", LongType()), ("attempt", IntegerType()), ("ts", TimestampType()),
    ("outcome", StringType()), ("duration_ms", DoubleType()), ("error", StringType()),
    ("received_at", TimestampType()),
)

NODES = _schema(
    ("host", StringType()), ("port", IntegerType()), ("name", StringType()),
    ("path", StringType()), ("log_path", StringType()), ("probe_kind", StringType()),
    ("watched", BooleanType()),
)

POLICY = _schema(
    ("host", StringType()), ("attempts", IntegerType()), ("need_timeouts", IntegerType()),
    ("counted", ArrayType(StringType())), ("saturation", StringType()),
    ("threshold", IntegerType()), ("factor", DoubleType()),
    ("unmatched_line_triggers", BooleanType()), ("control_probe", BooleanType()),
    ("deploy_gate", BooleanType()), ("stale_limit_s", IntegerType()),
    ("pause_s", IntegerType()), ("ops_recipients", StringType()),
    ("group_recipients", StringType()),
)

PROBE_LOG = _schema(("host", StringType()), ("path", StringType()), ("value", StringType()))

AUTH_LOG = _schema(("host", StringType()), ("value", StringType()))

STATUS_FILES = _schema(
    ("host", StringType()), ("port", IntegerType()), ("snapshot_ts", TimestampType()),
    ("value", StringType()),
)

FLAG_READS = _schema(
    ("host", StringType()), ("port", IntegerType()), ("flag", StringType()),
    ("ts", TimestampType()), ("value", StringType()),
)

DB_SESSIONS = _schema(
    ("snapshot_ts", TimestampType()), ("db_host", StringType()), ("pid", LongType()),
    ("usename", StringType()), ("state", StringType()), ("query_start", TimestampType()),
    ("query", StringType()),
)

INGEST_ROWS = _schema(
    ("order_id", LongType()), ("created_dt", TimestampType()), ("source", StringType()),
    ("status", StringType()), ("amount", DoubleType()),
)

HOST_LINES = _schema(
    ("host", StringType()), ("ts", TimestampType()), ("source", StringType()),
    ("line_no", IntegerType()), ("value", StringType()),
)

RESTART_ATTEMPTS = _schema(
    ("restart_id", LongType()), ("host", StringType()), ("port", IntegerType()),
    ("attempt", IntegerType()), ("ts", TimestampType()), ("action", StringType()),
    ("ok", BooleanType()),
)

RESTART_LISTINGS = _schema(
    ("restart_id", LongType()), ("attempt", IntegerType()), ("phase", StringType()),
    ("taken_at", TimestampType()), ("line_no", IntegerType()), ("value", StringType()),
)

BAN_NETS = _schema(("net", StringType()), ("added_at", TimestampType()))
BANS = _schema(("ip", StringType()), ("rule", StringType()), ("added_at", TimestampType()))

TABLES: dict[str, StructType] = {
    "probes": PROBES,
    "nodes": NODES,
    "policy": POLICY,
    "probe_log": PROBE_LOG,
    "auth_log": AUTH_LOG,
    "status_files": STATUS_FILES,
    "flag_reads": FLAG_READS,
    "db_sessions": DB_SESSIONS,
    "ingest_rows": INGEST_ROWS,
    "host_lines": HOST_LINES,
    "restart_attempts": RESTART_ATTEMPTS,
    "restart_listings": RESTART_LISTINGS,
    "bans": BANS,
    "ban_nets": BAN_NETS,
}

# Outcome names a probe attempt can have, in the order the watchers test them.
OUTCOMES = ("ok", "ReadTimeout", "ConnectionError", "RequestException", "Exception")
