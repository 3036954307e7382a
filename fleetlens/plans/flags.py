"""Jobs over flag reads: stale deploys, deploy episodes, gated rounds, current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import flags as fl
from fleetlens.operators import probes as pr
from fleetlens.plans.common import Tables
from fleetlens.plans.probes import ATTEMPTS_SQL, ROUNDS_SQL
from fleetlens.sources.rawfiles import read_flag_files
from fleetlens.sources.sinks import overwrite_partitions

DEPLOY_READS_SQL = """deploy_reads AS (
  SELECT host, ts, value, replace(value, chr(10), '') = 'deploying' AS dep
  FROM flag_reads WHERE flag = 'deploy')"""

DEPLOY_EPISODES_SQL = f"""WITH {DEPLOY_READS_SQL},
n AS (SELECT *, sum(CASE WHEN dep THEN 0 ELSE 1 END)
                OVER (PARTITION BY host ORDER BY ts, value ROWS UNBOUNDED PRECEDING) AS island
      FROM deploy_reads),
g AS (SELECT host, island, min(ts) FILTER (WHERE NOT dep) AS anchor,
             min(ts) FILTER (WHERE dep) AS start_ts, count(*) FILTER (WHERE dep) AS reads
      FROM n GROUP BY 1, 2)
SELECT a.host, a.start_ts, b.anchor AS end_ts, a.reads,
       (epoch_us(b.anchor) - epoch_us(a.start_ts)) / 1e6 AS duration_s
FROM g a LEFT JOIN g b ON a.host = b.host AND b.island = a.island + 1
WHERE a.reads > 0"""

DEPLOY_SUPPRESSED_ROUNDS_SQL = f"""WITH {ATTEMPTS_SQL}, {ROUNDS_SQL}, {DEPLOY_READS_SQL},
rr AS (SELECT r.*, (SELECT d.dep FROM deploy_reads d WHERE d.host = r.host AND d.ts <= r.round_ts
                    ORDER BY d.ts DESC, d.value DESC LIMIT 1) AS dep
       FROM rounds r JOIN policy p USING (host) WHERE p.deploy_gate)
SELECT host, port, CAST(timezone('UTC', round_ts) AS DATE) AS day, count(*) AS suppressed,
       count(*) FILTER (WHERE due) AS due_suppressed
FROM rr WHERE dep GROUP BY 1, 2, 3"""

FLAG_GATED_DECISIONS_SQL = f"""WITH {ATTEMPTS_SQL}, {ROUNDS_SQL},
restart_reads AS (SELECT host, port, ts, value,
                         try_cast(trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) AS v
                  FROM flag_reads WHERE flag = 'restart'),
g AS (SELECT r.host, r.port, r.round_id, r.round_ts,
             (SELECT f.v FROM restart_reads f WHERE f.host = r.host AND f.port = r.port
                AND f.ts <= r.round_ts ORDER BY f.ts DESC, f.value DESC LIMIT 1) AS flag_value
      FROM rounds r WHERE r.due)
SELECT *, coalesce(flag_value <> 0, false) AS blocked FROM g"""

# No bound on the moment by default.
FLAG_STATE_LOAD_SQL = """
SELECT host, port, flag, ts, value,
       CASE WHEN flag = 'restart'
            THEN try_cast(trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS restart_flag,
       CASE WHEN flag = 'deploy' THEN replace(value, chr(10), '') = 'deploying' END AS deploying
FROM flag_reads
QUALIFY row_number() OVER (PARTITION BY host, port, flag ORDER BY ts DESC, value DESC) = 1"""


# Files keep the time of their last change in milliseconds.
FLAG_FILE_SQL = f"SELECT * REPLACE (date_trunc('milliseconds', ts) AS ts) FROM ({FLAG_STATE_LOAD_SQL})"


def flag_file_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of all flags, read from the flag files below ``folder``."""
    return fl.flag_state(read_flag_files(spark, folder))


def stale_deploy_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fl.stale_deploy_alerts(t.flag_reads, t.policy)


def deploy_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.deploy_episodes(Tables(spark, base_dir).flag_reads)


def deploy_suppressed_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fl.deploy_suppressed_rounds(pr.rounds(t.probes, t.policy), t.flag_reads, t.policy)


def flag_gated_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    due = pr.rounds(t.probes, t.policy).where(F.col("due"))
    return fl.flag_gated(due, t.flag_reads)


def flag_state_load_at(spark: SparkSession, base_dir: str,
                       as_of: dt.datetime | None = None) -> DataFrame:
    return fl.flag_state(Tables(spark, base_dir).flag_reads, as_of)


def flag_state_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every flag file: latest restart flag per node, deploy flag per host."""
    return flag_state_load_at(spark, base_dir)


def write_flag_state(state: DataFrame, path: str) -> None:
    """Replace the state table only for the (host, port) partitions present."""
    overwrite_partitions(state, path, ["host", "port"])


DEPLOY_IMPACT_SQL = f"""WITH {ATTEMPTS_SQL},
done AS (SELECT host, start_ts, end_ts FROM ({DEPLOY_EPISODES_SQL}) WHERE end_ts IS NOT NULL),
sides AS (
  SELECT d.host, d.start_ts, d.end_ts, a.outcome = 'ok' AS ok, a.ts < d.start_ts AND a.ts >= d.start_ts - INTERVAL 15 MINUTE AS before,
         a.ts >= d.end_ts AND a.ts < d.end_ts + INTERVAL 15 MINUTE AS after
  FROM done d LEFT JOIN attempts a ON a.host = d.host),
counts AS (
  SELECT host, start_ts, end_ts, count(*) FILTER (WHERE before) AS before_attempts, count(*) FILTER (WHERE before AND ok) AS before_ok,
         count(*) FILTER (WHERE after) AS after_attempts, count(*) FILTER (WHERE after AND ok) AS after_ok
  FROM sides GROUP BY 1, 2, 3)
SELECT *, CASE WHEN before_attempts > 0 AND after_attempts > 0
               THEN after_ok * before_attempts < before_ok * after_attempts END AS worse FROM counts"""


def deploy_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each host answered probes in the 15 minutes before and after every finished deployment."""
    t = Tables(spark, base_dir)
    return fl.deploy_impact(fl.deploy_episodes(t.flag_reads), t.probes)


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = (
    "stale_deploy_alerts",
    "deploy_episodes",
    "deploy_suppressed_rounds",
    "flag_gated_decisions",
    "flag_state_load",
    "deploy_impact",
)
