"""Streams equal their batch forms, over many micro-batches and across a stop."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import assert_same, duck, normalize, spark_rows
from fleetlens import streaming
from fleetlens.plans import flags, probes, status
from fleetlens.streaming import jobs

CASES = [
    (streaming.stream_offenders, streaming.STREAM_OFFENDERS_SQL),
    (streaming.stream_ingest_pulse, streaming.STREAM_INGEST_PULSE_SQL),
    (streaming.stream_round_timeouts, probes.ROUND_TIMEOUTS_SQL),
    (streaming.stream_restart_decisions, streaming.STREAM_RESTART_DECISIONS_SQL),
    (streaming.stream_probe_log_archive, probes.PROBE_LOG_LOAD_SQL),
    (streaming.stream_probe_merge, probes.PROBE_TABLE_MERGE_SQL),
    (streaming.stream_stuck_sessions, streaming.STREAM_STUCK_SESSIONS_SQL),
    (streaming.stream_queue_down, probes.CONFIRMED_DOWN_SQL),
    (streaming.stream_pool_saturation, status.SATURATION_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_stale_deploys_stream_equals_batch(spark, sf_dir):
    got = normalize(spark_rows(streaming.stream_stale_deploys(spark, sf_dir)))
    want = normalize(spark_rows(flags.stale_deploy_alerts(spark, sf_dir)))
    assert got == want and len(got) > 0


# Auth lines carry no time column; they arrive in the order of their leading time.
AUTH_TIME_ORDER = (r"try_strptime('2026 ' || regexp_replace(substr(value, 1, 15), '\s+', ' ', 'g'), "
                   r"'%Y %b %d %H:%M:%S') NULLS LAST")


def _split(src: str, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Cut a table into ``parts`` files in arrival order (row order unless ``order``)."""
    if order:
        table = duckdb.sql(f"SELECT * FROM read_parquet('{src}') ORDER BY {order}").to_arrow_table()
    else:
        table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _staged(src: str, parts: int, first: int,
            order: str | None = None) -> tuple[str, list[str]]:
    """A landing folder holding the first ``first`` slices; the rest are returned."""
    stage = tempfile.mkdtemp(prefix="slices-", dir=tempfile.gettempdir())
    landing = tempfile.mkdtemp(prefix="landing-", dir=tempfile.gettempdir())
    paths = _split(src, stage, parts, order)
    for p in paths[:first]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    return landing, paths[first:]


def _land(landing: str, rest: list[str]) -> None:
    for p in rest:
        os.link(p, os.path.join(landing, os.path.basename(p)))


RESUMED = {
    "ingest_pulse": ("ingest_rows", "created_dt NULLS LAST", jobs.start_ingest_pulse, jobs.read_ingest_pulse, streaming.STREAM_INGEST_PULSE_SQL),
    "stuck_sessions": ("db_sessions", None, jobs.start_stuck_sessions, None, streaming.STREAM_STUCK_SESSIONS_SQL),
    "queue_down": ("probes", None, jobs.start_queue_down, jobs.read_queue_down, probes.CONFIRMED_DOWN_SQL),
    "pool_saturation": ("status_files", None, jobs.start_pool_saturation, None, status.SATURATION_SCORE_SQL),
}
