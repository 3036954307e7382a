"""Reports over the stored history of probes, restarts and process listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import history as hi
from fleetlens.operators import hosts as ho
from fleetlens.operators import probes as pr
from fleetlens.plans.common import Tables
from fleetlens.plans.hosts import PS_ROWS_SQL
from fleetlens.plans.probes import ATTEMPTS_SQL, ROUNDS_SQL

ERROR_CATALOGUE_SQL = f"""WITH {ATTEMPTS_SQL}
SELECT outcome, regexp_replace(string_split(error, chr(10))[1], '[0-9]+', '#', 'g') AS kind, count(*) AS attempts,
       count(DISTINCT (host, port)) AS nodes, min(ts) AS first_ts, max(ts) AS last_ts
FROM attempts WHERE error IS NOT NULL GROUP BY 1, 2"""

LATENCY_DRIFT_SQL = f"""WITH {ATTEMPTS_SQL},
daily AS (SELECT host, port, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n, median(duration_ms) AS median_ms
          FROM attempts WHERE outcome = 'ok' AND duration_ms IS NOT NULL AND NOT isnan(duration_ms) GROUP BY 1, 2, 3)
SELECT d.*, median(b.median_ms) AS usual_ms, d.median_ms > 1.5 * median(b.median_ms) AS slower
FROM daily d LEFT JOIN daily b ON b.host = d.host AND b.port = d.port AND b.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.host, d.port, d.day, d.n, d.median_ms"""

POLICY_REPLAY_SQL = f"""WITH {ATTEMPTS_SQL},
own AS (SELECT DISTINCT host, need_timeouts, list_sort(list_distinct(list_filter(coalesce(counted, []), lambda o: o <> 'ok'))) AS counted
        FROM policy),
rules AS (SELECT DISTINCT need_timeouts, counted FROM own),
tried AS (SELECT a.host, a.port, a.round_id, r.need_timeouts, r.counted, min(a.ts) AS round_ts,
                 count(*) FILTER (WHERE list_contains(r.counted, a.outcome)) >= r.need_timeouts AS due
          FROM attempts a, rules r
          WHERE a.host IN (SELECT host FROM policy) AND (a.host, a.port) IN (SELECT (host, port) FROM nodes WHERE watched)
          GROUP BY a.host, a.port, a.round_id, r.need_timeouts, r.counted)
SELECT host, need_timeouts, array_to_string(counted, ',') AS outcomes, count(*) AS rounds, count(*) FILTER (WHERE due) AS due,
       count(DISTINCT (port, date_trunc('hour', round_ts))) FILTER (WHERE due) AS restarts,
       EXISTS (SELECT 1 FROM own o WHERE o.host = t.host AND o.need_timeouts = t.need_timeouts AND o.counted = t.counted) AS current
FROM tried t GROUP BY host, need_timeouts, counted"""

RESTART_EFFECT_SQL = f"""WITH {ATTEMPTS_SQL}, {ROUNDS_SQL},
followed AS (SELECT *, lead(round_ts) OVER node AS next_ts, lead(due) OVER node AS still FROM rounds
             WINDOW node AS (PARTITION BY host, port ORDER BY round_ts, round_id)),
cases AS (SELECT *, EXISTS (SELECT 1 FROM restart_attempts r WHERE r.host = f.host AND r.port = f.port
                            AND r.ts > f.round_ts AND r.ts <= f.next_ts) AS restarted
          FROM followed f WHERE due AND next_ts IS NOT NULL)
SELECT host, restarted, count(*) AS cases, count(*) FILTER (WHERE still) AS still_due, count(*) FILTER (WHERE still) / count(*) AS still_due_share
FROM cases GROUP BY 1, 2"""

SILENT_RESTARTS_SQL = f"""WITH {PS_ROWS_SQL},
shown AS (SELECT host, ts, pid, unnest(regexp_extract_all(cmd, '(?:-Dhttp\\.port=|--port )(\\d+)(?: |$)', 1)) AS p
          FROM procs WHERE NOT is_grep AND pid IS NOT NULL),
seen AS (SELECT s.host, n.port, s.ts, min(s.pid) AS pid FROM shown s JOIN nodes n ON n.host = s.host AND n.watched
         AND n.port::VARCHAR = s.p GROUP BY ALL),
pairs AS (SELECT host, port, ts AS before_ts, lead(ts) OVER node AS after_ts, pid AS old_pid, lead(pid) OVER node AS new_pid FROM seen
          WINDOW node AS (PARTITION BY host, port ORDER BY ts))
SELECT * FROM pairs p WHERE old_pid <> new_pid AND NOT EXISTS (
  SELECT 1 FROM restart_attempts r WHERE r.host = p.host AND r.port = p.port AND r.ts > p.before_ts AND r.ts <= p.after_ts)"""


def error_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kinds of probe errors with where and when each appeared, to notice new faults."""
    return hi.error_catalogue(Tables(spark, base_dir).probes)


def latency_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes that answer more slowly than in the week before, ahead of their first timeouts."""
    return hi.latency_drift(Tables(spark, base_dir).probes)


def policy_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watched nodes' history under every restart rule in use, to choose a host's rule by."""
    t = Tables(spark, base_dir)
    return hi.policy_replay(pr.watched_probes(t.probes, t.nodes), t.policy)


def restart_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether failing nodes do better after a restart than when left alone."""
    t = Tables(spark, base_dir)
    return hi.restart_effect(pr.rounds(t.probes, t.policy), t.restart_attempts)


def silent_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processes replaced without a recorded restart: crashes and restarts by hand."""
    t = Tables(spark, base_dir)
    return hi.silent_restarts(ho.process_rows(t.host_lines), t.nodes, t.restart_attempts)


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = ("error_catalogue", "latency_drift", "policy_replay", "restart_effect", "silent_restarts")
