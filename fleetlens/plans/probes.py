"""Jobs over probe attempts and poll rounds, and over the legacy watcher logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import probelog as plog
from fleetlens.operators import probes as pr
from fleetlens.plans.common import Tables
from fleetlens.session import fresh_path
from fleetlens.sources.sinks import merge_into, write_batch, with_day

# Probe attempts once each (copies are equal in round_id, attempt).
ATTEMPTS_SQL = "attempts AS (SELECT DISTINCT ON (round_id, attempt) * FROM probes)"

PROBE_TABLE_MERGE_SQL = """
SELECT DISTINCT ON (round_id, attempt) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM probes"""

ROUNDS_SQL = """rounds AS (
  SELECT a.host, a.port, a.round_id, min(a.ts) AS round_ts, count(*)::INTEGER AS attempts,
         (count(*) FILTER (WHERE list_contains(p.counted, a.outcome) AND a.outcome <> 'ok'))::INTEGER AS counted,
         count(*) FILTER (WHERE list_contains(p.counted, a.outcome) AND a.outcome <> 'ok') >= p.need_timeouts AS due
  FROM attempts a JOIN policy p USING (host)
  GROUP BY a.host, a.port, a.round_id, p.need_timeouts)"""

ROUND_TIMEOUTS_SQL = f"WITH {ATTEMPTS_SQL}, {ROUNDS_SQL} SELECT * FROM rounds"

NODE_AVAILABILITY_DAILY_SQL = f"""WITH {ATTEMPTS_SQL}
SELECT host, port, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'ok') / count(*) AS ok_ratio,
       count(DISTINCT round_id) AS rounds
FROM attempts GROUP BY 1, 2, 3"""

TIMEOUT_STREAKS_SQL = f"""WITH {ATTEMPTS_SQL}, {ROUNDS_SQL},
t AS (SELECT *, row_number() OVER (PARTITION BY host, port ORDER BY round_ts, round_id)
              - row_number() OVER (PARTITION BY host, port, due ORDER BY round_ts, round_id) AS grp
      FROM rounds)
SELECT host, port, first(round_id ORDER BY round_ts, round_id) AS first_round_id,
       min(round_ts) AS start_ts, max(round_ts) AS end_ts, count(*) AS rounds
FROM t WHERE due GROUP BY host, port, grp HAVING count(*) >= 3"""

OUTCOME_MIX_HOURLY_SQL = f"""WITH {ATTEMPTS_SQL}
SELECT date_trunc('hour', ts) AS hour_start, check_kind, outcome, count(*) AS attempts,
       count(DISTINCT (host, port)) AS nodes
FROM attempts GROUP BY 1, 2, 3"""

PROBE_ENRICHMENT_SQL = f"""WITH {ATTEMPTS_SQL}
SELECT a.host, a.port, a.round_id, a.attempt, a.ts, a.outcome, a.duration_ms,
       n.name, n.path, n.log_path, n.probe_kind
FROM attempts a LEFT JOIN nodes n ON a.host = n.host AND a.port = n.port"""

UNREGISTERED_OR_UNWATCHED_PROBES_SQL = f"""WITH {ATTEMPTS_SQL}
SELECT a.host, a.port, CASE WHEN n.host IS NULL THEN 'unregistered' ELSE 'unwatched' END AS problem,
       count(*) AS attempts, min(a.ts) AS first_ts, max(a.ts) AS last_ts
FROM attempts a LEFT JOIN nodes n ON a.host = n.host AND a.port = n.port
WHERE n.host IS NULL OR NOT n.watched
GROUP BY 1, 2, 3"""

PROBE_KIND_ASSIGNMENT_SQL = f"""WITH {ATTEMPTS_SQL},
e AS (SELECT host, port, CASE WHEN probe_kind = 'tcp' THEN 'tcp'
                              WHEN port IN (9006, 7000) THEN 'version' ELSE 'api' END AS expected
      FROM nodes WHERE watched)
SELECT e.host, e.port, e.expected,
       (SELECT count(*) FROM attempts a
        WHERE a.host = e.host AND a.port = e.port AND a.check_kind <> e.expected) AS mismatched
FROM e"""

LATE_PROBE_REPORT_SQL = """
SELECT host, CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s, count(*) AS rows
FROM probes GROUP BY 1, 2
HAVING count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) > 0"""

CONFIRMED_DOWN_SQL = """
WITH a AS (SELECT DISTINCT ON (round_id, attempt) * FROM probes WHERE check_kind = 'tcp')
SELECT a2.host, a2.port, a2.round_id, a2.ts, a1.outcome AS first_outcome, a2.outcome
FROM a a2 LEFT JOIN a a1 ON a1.round_id = a2.round_id AND a1.attempt = 1
WHERE a2.attempt = 2 AND a2.outcome <> 'ok'"""

PROBE_LINE_PATTERN = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?) {0,2}(info|error) {0,2}"
                      r"(API check: ok|ReadTimeout check:|ConnectionError check:|RequestException check:)")

PROBE_LOG_LOAD_SQL = rf"""
SELECT host, path,
       timezone('UTC', try_cast(regexp_extract(value, '{PROBE_LINE_PATTERN}', 1) AS TIMESTAMP)) AS ts,
       regexp_extract(value, '{PROBE_LINE_PATTERN}', 2) AS level,
       CASE WHEN regexp_extract(value, '{PROBE_LINE_PATTERN}', 3) = 'API check: ok' THEN 'ok'
            ELSE split_part(regexp_extract(value, '{PROBE_LINE_PATTERN}', 3), ' ', 1) END AS outcome,
       try_cast(nullif(regexp_extract(value, '(\d+(?:\.\d+)?)(?:ms)?$', 1), '') AS DOUBLE) AS duration_ms,
       value AS line
FROM probe_log WHERE regexp_matches(value, '{PROBE_LINE_PATTERN}')"""


def probe_table(probes: DataFrame) -> DataFrame:
    """The merged probe table's rows: one per (round_id, attempt), with its UTC day."""
    return with_day(pr.unique_attempts(probes), "ts")


def merge_probes(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert a raw probe batch into the day-partitioned probe table at ``path``.

    Replays and reruns do not grow the table; late rows land in the day of
    their own ts.
    """
    merge_into(spark, with_day(batch, "ts"), path, pr.ATTEMPT_KEY, "day")


def probe_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all probe rows into a new table, replay the same input, return the content.

    The second merge is the rerun after a stop: it must change nothing.
    """
    probes = Tables(spark, base_dir).probes
    path = fresh_path(spark, "probe-table")
    merge_probes(spark, probes, path)
    merge_probes(spark, probes, path)
    cols = [*probes.columns, "day"]
    return spark.read.parquet(path).select(*cols)


def round_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.rounds(t.probes, t.policy).select(
        "host", "port", "round_id", "round_ts", "attempts", "counted", "due")


def node_availability_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.node_availability_daily(Tables(spark, base_dir).probes)


def probe_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.latency_quantiles(Tables(spark, base_dir).probes)


def timeout_streaks(spark: SparkSession, base_dir: str, min_rounds: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.timeout_streaks(pr.rounds(t.probes, t.policy), min_rounds)


def outcome_mix_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.outcome_mix_hourly(pr.unique_attempts(Tables(spark, base_dir).probes, "ts", "host", "port", "check_kind", "outcome"))


def probe_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.enrich(pr.unique_attempts(t.probes, "host", "port", "ts", "outcome", "duration_ms"), t.nodes)


def unregistered_or_unwatched_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.registry_drift(t.probes, t.nodes)


def probe_kind_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.probe_kind_assignment(t.probes, t.nodes)


def late_probe_report(spark: SparkSession, base_dir: str, limit_seconds: int = 3600) -> DataFrame:
    return pr.late_probe_report(Tables(spark, base_dir).probes, limit_seconds)


def probe_log_render(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.render_log(pr.unique_attempts(Tables(spark, base_dir).probes, "host", "port", "ts", "outcome", "error", "duration_ms"))


def probe_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.attempt_durations(pr.unique_attempts(Tables(spark, base_dir).probes, "host", "port", "ts", "duration_ms"))


def confirmed_down(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.confirmed_down(Tables(spark, base_dir).probes)


def probe_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe rows parsed from the legacy watcher logs, whatever the layout."""
    return plog.parse_probe_log(Tables(spark, base_dir).probe_log)


def store_probe_log(lines: DataFrame, rows_path: str, quarantine_path: str, batch: str) -> None:
    """Parsed probe rows by host and day; other nonempty lines to quarantine. A batch can be stored again."""
    rows = with_day(plog.parse_probe_log(lines), "ts")
    write_batch(rows, rows_path, ["host", "day"], batch)
    write_batch(plog.quarantine(lines), quarantine_path, [], batch)


def probe_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return plog.quarantine(Tables(spark, base_dir).probe_log)


def probe_failure_alerts(attempts: DataFrame) -> DataFrame:
    return pr.probe_failures(attempts).select(
        "ts", "host", "port", F.lit("probe_failure").alias("kind"))


HOST_INCIDENTS_SQL = f"""WITH {ATTEMPTS_SQL}, {ROUNDS_SQL},
due AS (SELECT r.host, r.port, r.round_id, r.round_ts FROM rounds r JOIN nodes n ON n.host = r.host AND n.port = r.port
        WHERE r.due AND n.watched),
opened AS (SELECT *, coalesce(epoch_us(round_ts) - lag(epoch_us(round_ts)) OVER (PARTITION BY host ORDER BY round_ts, round_id)
                              > 900000000, true)::INTEGER AS opens FROM due),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY round_ts, round_id ROWS UNBOUNDED PRECEDING) AS incident
             FROM opened)
SELECT host, min(round_ts) AS start_ts, max(round_ts) AS end_ts, count(*) AS rounds, count(DISTINCT port) AS nodes,
       (SELECT count(*) FROM nodes w WHERE w.host = numbered.host AND w.watched) AS watched_nodes
FROM numbered GROUP BY host, incident"""


def host_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages per host over all its watched nodes, to tell host trouble from node trouble."""
    t = Tables(spark, base_dir)
    due = pr.rounds(pr.watched_probes(t.probes, t.nodes), t.policy).where("due")
    return pr.host_incidents(due, t.nodes)


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = (
    "probe_table_merge",
    "round_timeouts",
    "node_availability_daily",
    "probe_latency_quantiles",
    "timeout_streaks",
    "outcome_mix_hourly",
    "probe_enrichment",
    "unregistered_or_unwatched_probes",
    "probe_kind_assignment",
    "late_probe_report",
    "probe_log_render",
    "probe_durations",
    "confirmed_down",
    "probe_log_load",
    "probe_log_quarantine",
    "host_incidents",
)
