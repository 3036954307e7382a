"""Continuous forms of the fleet jobs (see ``fleetlens.streaming.jobs``)."""

from fleetlens.streaming.jobs import (
    STREAM_INGEST_PULSE_SQL,
    STREAM_OFFENDERS_SQL,
    STREAM_RESTART_DECISIONS_SQL,
    STREAM_STUCK_SESSIONS_SQL,
    stream_ingest_pulse,
    stream_offenders,
    stream_pool_saturation,
    stream_probe_log_archive,
    stream_probe_merge,
    stream_queue_down,
    stream_restart_decisions,
    stream_round_timeouts,
    stream_stale_deploys,
    stream_stuck_sessions,
)

__all__ = [
    "STREAM_INGEST_PULSE_SQL",
    "STREAM_OFFENDERS_SQL",
    "STREAM_RESTART_DECISIONS_SQL",
    "STREAM_STUCK_SESSIONS_SQL",
    "stream_ingest_pulse",
    "stream_offenders",
    "stream_pool_saturation",
    "stream_probe_log_archive",
    "stream_probe_merge",
    "stream_queue_down",
    "stream_restart_decisions",
    "stream_round_timeouts",
    "stream_stale_deploys",
    "stream_stuck_sessions",
]
