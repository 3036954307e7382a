"""Daily per-host health report over probes, restarts and deploy flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import flags as fl
from fleetlens.operators import health as hl
from fleetlens.operators import restarts as rs
from fleetlens.plans.common import Tables

# Expects a relation stale_deploy_alerts(host, alert_ts) beside the fleet tables:
# the deploy-flag walk is a sequential fold that plain SQL does not state.
HOST_HEALTH_DAILY_SQL = """
WITH att AS (
  SELECT pr.host, pr.port, pr.round_id, pr.attempt, min(pr.ts) AS ts,
         max(CASE WHEN pr.outcome = 'ok' THEN 1 ELSE 0 END) AS ok,
         max(CASE WHEN coalesce(list_contains(po.counted, pr.outcome) AND pr.outcome <> 'ok', false) THEN 1 ELSE 0 END) AS c,
         max(po.need_timeouts) AS need
  FROM probes pr LEFT JOIN policy po ON po.host = pr.host
  GROUP BY pr.host, pr.port, pr.round_id, pr.attempt),
rnd AS (
  SELECT host, port, round_id, min(ts) AS round_ts, count(*) AS n, sum(ok) AS ok,
         sum(c) AS c, max(need) AS need
  FROM att GROUP BY host, port, round_id),
pd AS (
  SELECT host, CAST(round_ts AS DATE) AS day, count(*) AS rounds, sum(n) AS attempts,
         sum(ok) AS ok, count(*) FILTER (WHERE coalesce(c >= need, false)) AS due_rounds
  FROM rnd GROUP BY ALL),
rs AS (
  SELECT restart_id, any_value(host) AS host, min(ts) AS restart_ts,
         count(DISTINCT attempt) AS used, bool_or(coalesce(ok, false)) AS any_ok
  FROM restart_attempts GROUP BY restart_id),
rd AS (
  SELECT host, CAST(restart_ts AS DATE) AS day, count(*) AS restarts,
         count(*) FILTER (WHERE NOT any_ok AND used = 3) AS gave_up
  FROM rs GROUP BY ALL),
sd AS (
  SELECT host, CAST(alert_ts AS DATE) AS day, count(*) AS stale_deploy_alerts
  FROM stale_deploy_alerts GROUP BY ALL),
keys AS (SELECT host, day FROM pd UNION SELECT host, day FROM rd UNION SELECT host, day FROM sd)
SELECT k.host, k.day, coalesce(pd.rounds, 0), coalesce(pd.attempts, 0), coalesce(pd.ok, 0),
       CASE WHEN coalesce(pd.attempts, 0) > 0 THEN pd.ok / pd.attempts END,
       coalesce(pd.due_rounds, 0), coalesce(rd.restarts, 0), coalesce(rd.gave_up, 0),
       coalesce(sd.stale_deploy_alerts, 0)
FROM keys k
LEFT JOIN pd ON pd.host IS NOT DISTINCT FROM k.host AND pd.day IS NOT DISTINCT FROM k.day
LEFT JOIN rd ON rd.host IS NOT DISTINCT FROM k.host AND rd.day IS NOT DISTINCT FROM k.day
LEFT JOIN sd ON sd.host IS NOT DISTINCT FROM k.host AND sd.day IS NOT DISTINCT FROM k.day"""


def host_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fleet host and UTC day: probe rounds, attempts, ok share, due rounds,
    restarts started, restarts that gave up and stale-deploy alerts.

    Database hosts are named apart from fleet hosts, so their session
    snapshots have no row here.
    """
    t = Tables(spark, base_dir)
    return hl.host_health_daily(
        hl.probe_days(t.probes, t.policy),
        hl.restart_days(rs.restart_summary(t.restart_attempts)),
        hl.stale_days(fl.stale_deploy_alerts(t.flag_reads, t.policy)))


JOBS = ("host_health_daily",)
