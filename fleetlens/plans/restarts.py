"""Jobs that decide restarts, assess their outcome, and build the alert feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts as al
from fleetlens.operators import flags as fl
from fleetlens.operators import probes as pr
from fleetlens.operators import restarts as rs
from fleetlens.operators import status as st
from fleetlens.plans.common import Tables
from fleetlens.plans.status import ACTIVE_VALUES_SQL
from fleetlens.functions.status import POOL_BLOCK
from fleetlens.sources.sinks import with_day, write_batch

_DUMP_ACTIVE = ACTIVE_VALUES_SQL.replace("string_split(value,", "string_split(coalesce(dump, ''),")

WATCHDOG_DECISIONS_SQL = f"""
WITH attempts AS (
  SELECT DISTINCT ON (p.round_id, p.attempt) p.*
  FROM probes p WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.host = p.host AND n.port = p.port
                              AND n.watched)),
rounds AS (
  SELECT a.host, a.port, a.round_id, min(a.ts) AS round_ts,
         count(*) FILTER (WHERE list_contains(p.counted, a.outcome) AND a.outcome <> 'ok') AS counted,
         any_value(p.need_timeouts) AS need, any_value(p.deploy_gate) AS deploy_gate,
         any_value(p.saturation) AS saturation, any_value(p.threshold) AS threshold,
         any_value(p.factor) AS factor
  FROM attempts a JOIN policy p USING (host) GROUP BY a.host, a.port, a.round_id),
cand AS (SELECT * FROM rounds WHERE counted >= need),
open_rounds AS (
  SELECT c.* FROM cand c
  WHERE NOT coalesce(c.deploy_gate, false)
     OR NOT coalesce((SELECT replace(d.value, chr(10), '') = 'deploying' FROM flag_reads d
                      WHERE d.flag = 'deploy' AND d.host = c.host AND d.ts <= c.round_ts
                      ORDER BY d.ts DESC, d.value DESC LIMIT 1), false)),
with_dump AS (
  SELECT o.*, (SELECT s.value FROM status_files s WHERE s.host = o.host AND s.port = o.port
               AND s.snapshot_ts <= o.round_ts ORDER BY s.snapshot_ts DESC LIMIT 1) AS dump
  FROM open_rounds o),
pools AS (
  SELECT *, regexp_extract_all(coalesce(dump, ''), '{POOL_BLOCK}', 2) AS s,
            regexp_extract_all(coalesce(dump, ''), '{POOL_BLOCK}', 3) AS a
  FROM with_dump),
scored AS (
  SELECT *, CASE
    WHEN saturation = 'active_count' THEN
      coalesce(list_bool_or(list_transform({_DUMP_ACTIVE}, lambda v: v > threshold)), false)
    WHEN saturation = 'pool' THEN
      len(a) = 0 OR len(list_filter(range(1, len(a) + 1), lambda i:
          try_cast(trim(substr(a[i], strpos(a[i], ':') + 1), ' ' || chr(9)) AS INTEGER) * factor
          > try_cast(trim(substr(s[i], strpos(s[i], ':') + 1), ' ' || chr(9)) AS INTEGER)
          AND strpos(a[i], ':') > 0 AND strpos(s[i], ':') > 0)) > 0
    ELSE true END AS saturated
  FROM pools)
SELECT host, port, round_id, round_ts, counted::INTEGER AS counted,
       CASE WHEN row_number() OVER (PARTITION BY host, port, date_trunc('hour', round_ts)
                                    ORDER BY round_ts, round_id) = 1
            THEN 'restart' ELSE 'suppressed' END AS decision
FROM scored WHERE saturated"""

RESTART_OUTCOMES_SQL = """
WITH attempts AS (SELECT DISTINCT ON (round_id, attempt) * FROM probes),
ra AS (SELECT DISTINCT ON (restart_id, attempt) * FROM restart_attempts),
r AS (SELECT restart_id, any_value(host) AS host, any_value(port) AS port, min(ts) AS restart_ts,
             count(*)::INTEGER AS attempts_used,
             NOT bool_or(coalesce(ok, false)) AND count(*) = 3 AS gave_up
      FROM ra GROUP BY restart_id),
rn AS (SELECT *, lead(restart_ts) OVER (PARTITION BY host, port ORDER BY restart_ts, restart_id)
                 AS next_ts FROM r),
x AS (SELECT rn.restart_id, a.outcome,
             row_number() OVER (PARTITION BY rn.restart_id ORDER BY a.ts, a.round_id, a.attempt) AS k
      FROM rn JOIN attempts a ON a.host = rn.host AND a.port = rn.port AND a.ts > rn.restart_ts
                              AND (rn.next_ts IS NULL OR a.ts <= rn.next_ts))
SELECT rn.restart_id, rn.host, rn.port, rn.restart_ts, rn.attempts_used, rn.gave_up,
       (count(x.k) FILTER (WHERE x.outcome = 'ok'))::INTEGER AS ok_probes,
       count(x.k) FILTER (WHERE x.outcome = 'ok') >= 2 AS recovered
FROM rn LEFT JOIN x ON x.restart_id = rn.restart_id AND x.k <= 4
GROUP BY rn.restart_id, rn.host, rn.port, rn.restart_ts, rn.attempts_used, rn.gave_up"""

RESTART_RATE_DAILY_SQL = """
WITH ra AS (SELECT DISTINCT ON (restart_id, attempt) * FROM restart_attempts),
r AS (SELECT restart_id, any_value(host) AS host, any_value(port) AS port, min(ts) AS restart_ts,
             count(*) AS attempts_used,
             count(*) FILTER (WHERE NOT coalesce(ok, false)) AS failed_attempts,
             NOT bool_or(coalesce(ok, false)) AND count(*) = 3 AS gave_up
      FROM ra GROUP BY restart_id)
SELECT host, port, CAST(timezone('UTC', restart_ts) AS DATE) AS day, count(*) AS restarts,
       sum(attempts_used)::BIGINT AS attempts, sum(failed_attempts)::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE gave_up) AS gave_up
FROM r GROUP BY 1, 2, 3"""

RECIPIENT_LIST_SQL = """
SELECT DISTINCT host, list, recipient FROM (
  SELECT host, 'ops' AS list, trim(unnest(string_split(coalesce(ops_recipients, ''), ','))) AS recipient
  FROM policy
  UNION ALL
  SELECT host, 'group', trim(unnest(string_split(coalesce(group_recipients, ''), ',')))
  FROM policy)
WHERE recipient <> ''"""


def decisions(t: Tables) -> DataFrame:
    policy = al.checked_policy(t.policy, t.nodes)
    rounds = pr.rounds(pr.watched_probes(t.probes, t.nodes), policy)
    return rs.watchdog_decisions(rounds, policy, t.status_files, t.flag_reads)


def watchdog_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart decision for every due round of every watched node."""
    return decisions(Tables(spark, base_dir))


def write_decisions(decided: DataFrame, path: str, batch: str) -> None:
    """Store the decisions of one run in a table partitioned by the UTC day of the round."""
    write_batch(with_day(decided, "round_ts"), path, ["day"], batch)


def restart_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    summary = rs.restart_summary(t.restart_attempts)
    rec = rs.recovery(summary.select("restart_id", "host", "port", "restart_ts"),
                      t.probes)
    return (summary.join(rec.select("restart_id", "ok_probes", "recovered"), "restart_id")
            .select("restart_id", "host", "port", "restart_ts", "attempts_used", "gave_up",
                    "ok_probes", "recovered"))


def restart_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.restart_rate_daily(rs.restart_summary(Tables(spark, base_dir).restart_attempts))


def control_probe_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A control probe of another watched node of the host beside every restart request."""
    t = Tables(spark, base_dir)
    # Rounds fold copies themselves; the control side folds them after keeping
    # only hosts that ask for control probes.
    requests = pr.rounds(pr.watched_probes(t.probes, t.nodes), t.policy).where(F.col("due"))
    return rs.control_probe_pairs(requests, t.probes, t.nodes, t.policy)


def alerts(t: Tables) -> DataFrame:
    """Unrouted alerts: restarts, probe failures of watched nodes, stale deploys."""
    restarts = (decisions(t).where(F.col("decision") == "restart")
                .select(F.col("round_ts").alias("ts"), "host", "port",
                        F.lit("restart").alias("kind")))
    # Copies of an attempt are equal, so filtering before de-duplicating gives the
    # same rows; the outcome filter reaches the scan and only failures shuffle.
    failures = (pr.unique_attempts(pr.probe_failures(pr.watched_probes(t.probes, t.nodes)), "ts", "host", "port")
                .select("ts", "host", "port", F.lit("probe_failure").alias("kind")))
    stale = (fl.stale_deploy_alerts(t.flag_reads, t.policy)
             .select(F.col("alert_ts").alias("ts"), "host", F.lit(None).cast("int").alias("port"),
                     F.lit("stale_deploy").alias("kind")))
    return restarts.unionByName(failures).unionByName(stale)


def alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert, one row per recipient; nothing is sent."""
    t = Tables(spark, base_dir)
    return al.route(alerts(t), t.policy)


def alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every routed alert with the subject and body a mailer would send."""
    return al.alert_messages(alert_feed(spark, base_dir))


def write_alerts(routed: DataFrame, path: str, batch: str) -> None:
    """Store the routed alerts of one run in a table partitioned by UTC day."""
    write_batch(with_day(routed, "ts"), path, ["day"], batch)


RESTART_VERIFICATION_SQL = r"""
WITH tries AS (SELECT DISTINCT ON (restart_id, attempt) restart_id, attempt, host, port, ts FROM restart_attempts),
seen AS (
  SELECT t.restart_id, t.attempt, l.phase, l.taken_at,
         coalesce(f[6] = 'LISTEN' AND regexp_extract(f[4], '[^:]*$') = t.port::VARCHAR, false) AS shown
  FROM tries t JOIN (SELECT *, regexp_split_to_array(trim(value, E' \t'), '\s+') AS f FROM restart_listings) l
    ON l.restart_id = t.restart_id AND l.attempt = t.attempt AND l.taken_at > t.ts)
SELECT t.restart_id, t.attempt, any_value(t.host) AS host, any_value(t.port) AS port, any_value(t.ts) AS ts,
       NOT bool_or(s.shown) FILTER (WHERE s.phase = 'stop') AS freed,
       bool_or(s.shown) FILTER (WHERE s.phase = 'start') AS listening,
       (epoch_us(max(s.taken_at) FILTER (WHERE s.phase = 'start')) - epoch_us(any_value(t.ts))) / 1e6 AS delay_s
FROM tries t LEFT JOIN seen s ON s.restart_id = t.restart_id AND s.attempt = t.attempt
GROUP BY t.restart_id, t.attempt"""


def restart_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restart attempt, whether the port was freed and was listening again."""
    t = Tables(spark, base_dir)
    return rs.restart_verification(t.restart_attempts, t.restart_listings)


def service_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue, start and thread-pool alerts of watched nodes, routed to their recipients."""
    t = Tables(spark, base_dir)
    return al.service_alerts(pr.confirmed_down(t.probes), rs.restart_verification(t.restart_attempts, t.restart_listings),
                             pr.rounds(t.probes, t.policy), st.active_summary(t.status_files, t.policy), t.nodes, t.policy)


def recipient_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.recipient_list(Tables(spark, base_dir).policy)


def policy_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return al.policy_problems(t.policy, t.nodes)


def load_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy table, after validation (raises when anything is inconsistent)."""
    t = Tables(spark, base_dir)
    return al.checked_policy(t.policy, t.nodes)


POLICY_CHECK_SQL = """
SELECT host, NULL::INTEGER AS port, problem FROM (
  SELECT host, 'no_threshold' AS problem FROM policy WHERE saturation = 'active_count' AND threshold IS NULL
  UNION ALL SELECT host, 'no_factor' FROM policy WHERE saturation = 'pool' AND factor IS NULL
  UNION ALL SELECT host, 'bad_outcome' FROM policy
    WHERE len(list_filter(coalesce(counted, []), lambda o: o IS NULL OR o NOT IN
          ('ok', 'ReadTimeout', 'ConnectionError', 'RequestException', 'Exception'))) > 0
  UNION ALL SELECT host, 'need_over_attempts' FROM policy WHERE need_timeouts > attempts
  UNION ALL SELECT host, 'no_stale_limit' FROM policy WHERE deploy_gate AND stale_limit_s IS NULL
  UNION ALL SELECT host, 'bad_saturation' FROM policy
    WHERE saturation IS NULL OR saturation NOT IN ('none', 'active_count', 'pool'))
UNION ALL
SELECT host, port, 'no_policy' FROM nodes WHERE host NOT IN (SELECT host FROM policy)"""


RESTART_AUDIT_SQL = f"""
WITH decided AS (SELECT * FROM ({WATCHDOG_DECISIONS_SQL}) WHERE decision = 'restart'),
ran AS (SELECT restart_id, any_value(host) AS host, any_value(port) AS port, min(ts) AS restart_ts
        FROM restart_attempts GROUP BY restart_id),
answers AS (
  SELECT r.*, d.round_id, d.round_ts FROM ran r LEFT JOIN decided d
    ON d.host = r.host AND d.port = r.port AND d.round_ts <= r.restart_ts AND d.round_ts > r.restart_ts - INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY r.restart_id ORDER BY d.round_ts DESC) = 1)
SELECT host, port, CASE WHEN round_id IS NULL THEN 'unplanned'
                        WHEN row_number() OVER (PARTITION BY host, port, round_id ORDER BY restart_ts, restart_id) = 1 THEN 'done'
                        ELSE 'repeated' END AS verdict, round_id, round_ts, restart_id, restart_ts FROM answers
UNION ALL
SELECT host, port, 'missed', round_id, round_ts, NULL, NULL FROM decided d
WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.host = d.host AND a.port = d.port AND a.round_id = d.round_id)"""


def restart_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restarts that ran beside those the policy called for."""
    t = Tables(spark, base_dir)
    return rs.restart_audit(rs.restart_summary(t.restart_attempts), decisions(t).where("decision = 'restart'"))


def alert_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert feed with alike alerts of 15 minutes folded into one message."""
    return al.alert_digest(alert_feed(spark, base_dir))


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = (
    "watchdog_decisions",
    "restart_outcomes",
    "restart_rate_daily",
    "control_probe_pairs",
    "alert_feed",
    "alert_messages",
    "recipient_list",
    "policy_check",
    "restart_verification",
    "service_alerts",
    "restart_audit",
    "alert_digest",
)
