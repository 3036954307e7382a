"""Jobs over process and socket listings, database sessions and order ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import hosts as hs
from fleetlens.operators import sessions as ss
from fleetlens.plans.common import Tables, latest

PS_ROWS_SQL = """ps AS (
  SELECT host, ts, line_no, value,
         list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f
  FROM host_lines WHERE source = 'ps'),
procs AS (
  SELECT host, ts, line_no, value, f[1] AS "user", try_cast(f[2] AS BIGINT) AS pid,
         array_to_string(f[8:], ' ') AS cmd, starts_with(array_to_string(f[8:], ' '), 'grep') AS is_grep
  FROM ps)"""

PROCESS_LISTING_PARSE_SQL = f"""WITH {PS_ROWS_SQL}
SELECT host, ts, line_no, "user", pid, cmd, is_grep FROM procs"""

MISSING_PROCESSES_SQL = f"""WITH {PS_ROWS_SQL},
listings AS (SELECT DISTINCT host, ts FROM procs),
running AS (SELECT DISTINCT host, ts,
                   unnest(regexp_extract_all(cmd, '(?:-Dhttp\\.port=|--port )(\\d+)(?: |$)', 1)) AS p
            FROM procs WHERE NOT is_grep)
SELECT l.host, l.ts, n.port, n.name
FROM listings l JOIN nodes n ON n.host = l.host AND n.watched
WHERE NOT EXISTS (SELECT 1 FROM running r WHERE r.host = l.host AND r.ts = l.ts
                  AND r.p = CAST(n.port AS VARCHAR))"""

PROCESS_COUNTS_SQL = f"""WITH {PS_ROWS_SQL}
SELECT host, ts, count(*) FILTER (WHERE contains(value, 'java') AND NOT is_grep) AS matches
FROM procs GROUP BY 1, 2"""

FIRST_MATCHES_PER_LISTING_SQL = f"""WITH {PS_ROWS_SQL}
SELECT host, ts, line_no, pid, cmd, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY host, ts ORDER BY line_no) AS rank
  FROM procs WHERE contains(value, 'java') AND NOT is_grep)
WHERE rank <= 20"""

LISTENING_PORTS_SQL = """
WITH ns AS (SELECT host, ts, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f
            FROM host_lines WHERE source = 'netstat'),
listings AS (SELECT DISTINCT host, ts FROM ns),
listen AS (SELECT DISTINCT host, ts, string_split(f[4], ':')[-1] AS p FROM ns WHERE f[6] = 'LISTEN')
SELECT l.host, l.ts, n.port,
       EXISTS (SELECT 1 FROM listen x WHERE x.host = l.host AND x.ts = l.ts
               AND x.p = CAST(n.port AS VARCHAR)) AS up
FROM listings l JOIN (SELECT DISTINCT host, port FROM nodes WHERE watched) n ON n.host = l.host"""

STUCK_ROWS_SQL = """stuck AS (
  SELECT *, (epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS age_s FROM db_sessions
  WHERE starts_with(state, 'idle in') AND query_start IS NOT NULL
    AND epoch_us(snapshot_ts) - epoch_us(query_start) > 60000000)"""

# Moment by default: the newest snapshot of the table.
STUCK_SESSIONS_SQL = f"""WITH {STUCK_ROWS_SQL},
latest AS (SELECT db_host, max(snapshot_ts) AS snapshot_ts FROM db_sessions
           WHERE snapshot_ts <= (SELECT max(snapshot_ts) FROM db_sessions) GROUP BY db_host)
SELECT s.db_host, s.pid, s.snapshot_ts, s.state, s.age_s
FROM stuck s JOIN latest l ON s.db_host = l.db_host AND s.snapshot_ts = l.snapshot_ts"""

SESSION_STATE_COUNTS_SQL = """
SELECT snapshot_ts, db_host, count(*) AS sessions,
       count(*) FILTER (WHERE state = 'active') AS active,
       count(*) FILTER (WHERE state = 'idle') AS idle,
       count(*) FILTER (WHERE starts_with(state, 'idle in')) AS in_transaction,
       count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN ('active', 'idle')
                        AND NOT starts_with(state, 'idle in')) AS other,
       count(*) FILTER (WHERE state IS NULL) AS no_state
FROM db_sessions GROUP BY 1, 2"""

STUCK_SESSION_EPISODES_SQL = f"""WITH {STUCK_ROWS_SQL}
SELECT db_host, pid, query_start, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(*) AS snapshots, max(age_s) AS max_age_s,
       bool_or(state = 'idle in transaction (aborted)') AS aborted
FROM stuck GROUP BY 1, 2, 3"""

# Moment by default: the newest order.
INGEST_PULSE_SQL = """
WITH m AS (SELECT max(created_dt) AS as_of FROM ingest_rows)
SELECT m.as_of - INTERVAL 5 MINUTE AS window_start, m.as_of AS window_end,
       (SELECT count(*) FROM ingest_rows WHERE created_dt > m.as_of - INTERVAL 5 MINUTE
        AND created_dt <= m.as_of) AS n
FROM m"""

INGEST_COUNTS_5MIN_SQL = """
WITH b AS (SELECT epoch_us(created_dt) // 300000000 AS k, count(*) AS n FROM ingest_rows
           WHERE created_dt IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(k) FROM b), (SELECT max(k) FROM b) + 1)) AS k)
SELECT make_timestamptz(g.k * 300000000) AS bucket_start, coalesce(b.n, 0) AS n
FROM g LEFT JOIN b USING (k)"""

INGEST_GAPS_SQL = """
WITH t AS (SELECT DISTINCT created_dt AS t FROM ingest_rows WHERE created_dt IS NOT NULL),
p AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM t)
SELECT prev AS gap_start, t AS gap_end, (epoch_us(t) - epoch_us(prev)) / 1e6 AS gap_s
FROM p WHERE prev IS NOT NULL AND epoch_us(t) - epoch_us(prev) > 300000000"""


def process_listing_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return hs.process_rows(Tables(spark, base_dir).host_lines).drop("value")


def missing_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hs.missing_processes(hs.process_rows(t.host_lines), t.nodes)


def process_counts(spark: SparkSession, base_dir: str, keyword: str = "java") -> DataFrame:
    return hs.process_counts(hs.process_rows(Tables(spark, base_dir).host_lines), keyword)


def first_matches_per_listing(spark: SparkSession, base_dir: str, keyword: str = "java",
                              n: int = 20) -> DataFrame:
    return hs.first_matches(hs.process_rows(Tables(spark, base_dir).host_lines), keyword, n)


def listening_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hs.listening_ports(t.host_lines, t.nodes)


def stuck_sessions_at(spark: SparkSession, base_dir: str, as_of: dt.datetime,
                      older_than_s: int = ss.STUCK_SECONDS) -> DataFrame:
    return ss.stuck_sessions(Tables(spark, base_dir).db_sessions, as_of, older_than_s)


def stuck_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stuck transactions in each database host's newest snapshot."""
    sessions = Tables(spark, base_dir).db_sessions
    as_of = latest(sessions, "snapshot_ts") or dt.datetime(1970, 1, 1)
    return ss.stuck_sessions(sessions, as_of)


def session_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.session_state_counts(Tables(spark, base_dir).db_sessions)


def stuck_session_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.stuck_session_episodes(Tables(spark, base_dir).db_sessions)


def ingest_pulse_at(spark: SparkSession, base_dir: str, as_of: dt.datetime) -> DataFrame:
    return ss.ingest_pulse(Tables(spark, base_dir).ingest_rows, as_of)


def ingest_pulse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in the five minutes up to the newest order."""
    orders = Tables(spark, base_dir).ingest_rows
    as_of = latest(orders, "created_dt") or dt.datetime(1970, 1, 1)
    return ss.ingest_pulse(orders, as_of)


def ingest_counts_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.ingest_counts(Tables(spark, base_dir).ingest_rows)


def ingest_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.ingest_gaps(Tables(spark, base_dir).ingest_rows)


INGEST_BASELINE_SQL = """
WITH o AS (SELECT source, date_trunc('hour', timezone('UTC', created_dt)) AS h FROM ingest_rows WHERE created_dt IS NOT NULL),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM o),
grid AS (SELECT s.source, hours.h, count(o.h) AS n FROM (SELECT DISTINCT source FROM o) s CROSS JOIN hours
         LEFT JOIN o ON o.source = s.source AND o.h = hours.h GROUP BY 1, 2)
SELECT g.source, timezone('UTC', g.h) AS hour_start, g.n AS orders, median(x.n)::DOUBLE AS expected, g.n < 0.5 * median(x.n) AS low
FROM grid g LEFT JOIN grid x ON x.source = g.source AND hour(x.h) = hour(g.h) AND x.h <> g.h
GROUP BY g.source, g.h, g.n"""


def ingest_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per source and hour against what is usual at that hour of day."""
    return ss.ingest_baseline(Tables(spark, base_dir).ingest_rows)


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = (
    "process_listing_parse",
    "missing_processes",
    "process_counts",
    "first_matches_per_listing",
    "listening_ports",
    "stuck_sessions",
    "session_state_counts",
    "stuck_session_episodes",
    "ingest_pulse",
    "ingest_counts_5min",
    "ingest_gaps",
    "ingest_baseline",
)
