"""Per-host daily health: probe rounds, availability, restarts and stale deploys side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import small
from fleetlens.operators.probes import attempt_counts

METRICS = ["rounds", "attempts", "ok", "due_rounds", "restarts", "gave_up", "stale_deploy_alerts"]


def probe_days(probes: DataFrame, policy: DataFrame) -> DataFrame:
    """Per host and UTC day of a round's first attempt: rounds, attempts, ok attempts, due rounds.

    Attempts fold into their round and rounds into the day, two hash aggregates
    that both combine map-side. A round is due when its counted attempts reach
    the host's ``need_timeouts``; hosts without a policy row keep their rounds
    and have none due.
    """
    pol = small(policy.select("host", F.col("counted").alias("_outcomes"), "need_timeouts"))
    counts = F.coalesce(F.array_contains(F.col("_outcomes"), F.col("outcome")) & (F.col("outcome") != "ok"), F.lit(False))
    per_round = attempt_counts(probes.join(pol, "host", "left"), ["host", "port", "round_id"],
                               {"ok": F.coalesce(F.col("outcome") == "ok", F.lit(False)), "counted": counts}, ts=F.min, need_timeouts=F.max)
    due = F.coalesce(F.col("counted") >= F.col("need_timeouts"), F.lit(False))
    return (per_round.groupBy("host", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rounds"), F.sum("attempts").alias("attempts"),
                 F.sum("ok").alias("ok"), F.count_if(due).alias("due_rounds")))


def restart_days(summary: DataFrame) -> DataFrame:
    """Per host and UTC day of a restart's first attempt: restarts and how many gave up."""
    return (summary.groupBy("host", F.to_date("restart_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("restarts"), F.count_if("gave_up").alias("gave_up")))


def stale_days(alerts: DataFrame) -> DataFrame:
    """Per host and UTC day: stale-deploy alerts raised."""
    return (alerts.groupBy("host", F.to_date("alert_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("stale_deploy_alerts")))


def host_health_daily(probe_rows: DataFrame, restart_rows: DataFrame,
                      stale_rows: DataFrame) -> DataFrame:
    """One row per (host, day) present in any input, with every count (0 where absent).

    The three per-day summaries are stacked with ``unionByName`` and summed in
    one aggregate instead of chained full outer joins: each side is already
    small (hosts x days), partial sums run before the single shuffle, and a
    host missing from one side needs no null-key handling.
    """
    def widen(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select("host", "day", *[
            (F.col(m) if m in present else F.lit(None)).cast("long").alias(m) for m in METRICS])

    stacked = widen(probe_rows).unionByName(widen(restart_rows)).unionByName(widen(stale_rows))
    summed = stacked.groupBy("host", "day").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in METRICS])
    ok_ratio = F.when(F.col("attempts") > 0, F.col("ok") / F.col("attempts"))
    return summed.select("host", "day", "rounds", "attempts", "ok", ok_ratio.alias("ok_ratio"),
                         "due_rounds", "restarts", "gave_up", "stale_deploy_alerts")
