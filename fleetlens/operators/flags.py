"""Flag files: deploy flags per host, restart flags per node.

A deploy read counts as deploying when its text, with every newline removed,
is exactly ``deploying``. A restart flag is the trimmed text read as an
integer; any non-zero value means "already restarted" until an outside reset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import ts_lit
from fleetlens.operators.asof import asof_join
from fleetlens.operators.joins import small
from fleetlens.operators.sequence import running_count


def is_deploying(value: Column) -> Column:
    return F.regexp_replace(value, "\n", "") == F.lit("deploying")


def restart_flag_value(value: Column) -> Column:
    return F.trim(value, F.lit(" \t\n\r\f\u000b")).try_cast("int")


def deploy_reads(flag_reads: DataFrame) -> DataFrame:
    return (flag_reads.where(F.col("flag") == "deploy")
            .select("host", "ts", "value", is_deploying(F.col("value")).alias("deploying")))


def restart_reads(flag_reads: DataFrame) -> DataFrame:
    return (flag_reads.where(F.col("flag") == "restart")
            .select("host", "port", "ts", "value",
                    restart_flag_value(F.col("value")).alias("flag_value")))


def _islands(reads: DataFrame) -> DataFrame:
    """Number reads per host so that a non-deploying read opens a new island.

    Island k holds the k-th non-deploying read followed by the deploying reads
    up to the next non-deploying one; island 0 holds deploying reads seen
    before any other value.
    """
    return running_count(reads, ["host"], "ts", [F.col("value")], ~F.col("deploying"), "island")


def _walked(flag_reads: DataFrame, policy: DataFrame) -> DataFrame:
    """Per host and island the times of its deploying reads, and the deadline and alerts after walking them."""
    gated = small(policy.where(F.col("deploy_gate"))
                  .select("host", F.col("stale_limit_s").cast("long").alias("_limit_s")))
    reads = deploy_reads(flag_reads).join(gated, "host")
    isl = _islands(reads)
    per_island = (isl.groupBy("host", "island")
                  .agg(F.min(F.when(~F.col("deploying"), F.col("ts"))).alias("_anchor"),
                       # A repeated read at the same instant cannot change
                       # the walk, so copies collapse (map-side) in the set.
                       F.sort_array(F.collect_set(F.when(F.col("deploying"),
                                                         F.unix_micros("ts")))).alias("_times"),
                       F.max("_limit_s").alias("_limit_s")))
    limit_us = F.col("_limit_s") * F.lit(1_000_000)
    start = F.coalesce(F.unix_micros("_anchor") + limit_us, F.lit(-(2 ** 62)).cast("long"))
    init = F.struct(start.alias("deadline"), F.array().cast("array<bigint>").alias("alerts"))
    folded = F.aggregate(
        "_times", init,
        lambda acc, t: F.when(t > acc["deadline"],
                              F.struct((t + limit_us).alias("deadline"),
                                       F.concat(acc["alerts"], F.array(t)).alias("alerts")))
        .otherwise(acc))
    return per_island.withColumn("_folded", folded)


def stale_deploy_alerts(flag_reads: DataFrame, policy: DataFrame) -> DataFrame:
    """Alerts when a host's deploy flag stays on longer than its stale limit.

    Walking a host's reads in time order with a deadline (initially before
    every read): a non-deploying read sets deadline = ts + limit; a deploying
    read later than the deadline alerts and sets deadline = ts + limit. The
    deadline only depends on reads since the last non-deploying one, so the
    walk runs per island as a fold over the island's sorted times, inside one
    row (``aggregate``), with no Python.
    """
    return (_walked(flag_reads, policy).where(F.size("_times") > 0)
            .select("host", F.timestamp_micros(F.col("_times")[0]).alias("deploy_start"),
                    F.explode("_folded.alerts").alias("_a"))
            .select("host", F.timestamp_micros("_a").alias("alert_ts"), "deploy_start"))


def deploy_watch_state(flag_reads: DataFrame, policy: DataFrame) -> DataFrame:
    """Where the walk of ``stale_deploy_alerts`` stands after the given reads, per host.

    ``deadline_us`` is the moment after which a deploying read alerts, and
    ``start_us`` the start of the deployment that is still on, else null.
    """
    last = F.max_by(F.struct(F.col("_folded.deadline").alias("deadline_us"), F.get("_times", F.lit(0)).alias("start_us")), "island")
    return _walked(flag_reads, policy).groupBy("host").agg(last.alias("s")).select("host", "s.deadline_us", "s.start_us")


def deploy_episodes(flag_reads: DataFrame) -> DataFrame:
    """Maximal runs of deploying reads per host, with their end (null if open)."""
    isl = _islands(deploy_reads(flag_reads))
    per_island = (isl.groupBy("host", "island")
                  .agg(F.min(F.when(~F.col("deploying"), F.col("ts"))).alias("anchor_ts"),
                       F.min(F.when(F.col("deploying"), F.col("ts"))).alias("start_ts"),
                       F.count_if("deploying").alias("reads")))
    nxt = per_island.select("host", (F.col("island") - 1).alias("island"),
                            F.col("anchor_ts").alias("end_ts"))
    return (per_island.where(F.col("reads") > 0)
            .join(nxt, ["host", "island"], "left")
            .select("host", "start_ts", "end_ts", "reads",
                    ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1e6)
                    .alias("duration_s")))


def with_deploy_state(round_rows: DataFrame, flag_reads: DataFrame) -> DataFrame:
    """Add ``deploying``: the host's latest deploy read at or before round_ts.

    Reads at the same instant as the round apply to it; among reads at the
    same instant the larger text wins.
    """
    reads = deploy_reads(flag_reads)
    out = asof_join(round_rows, reads, ["host"], "round_ts", "ts",
                    {"deploying": F.col("deploying")}, tiebreak=[F.col("value")])
    return out.withColumn("deploying", F.coalesce(F.col("deploying"), F.lit(False)))


def deploy_suppressed_rounds(round_rows: DataFrame, flag_reads: DataFrame,
                             policy: DataFrame) -> DataFrame:
    gated = small(policy.where(F.col("deploy_gate")).select("host"))
    r = with_deploy_state(round_rows.join(gated, "host", "left_semi"), flag_reads)
    return (r.where(F.col("deploying"))
            .groupBy("host", "port", F.to_date("round_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("suppressed"),
                 F.count_if("due").alias("due_suppressed")))


def flag_gated(due_rounds: DataFrame, flag_reads: DataFrame) -> DataFrame:
    """Due rounds with the node's latest restart flag at or before round_ts."""
    reads = restart_reads(flag_reads)
    out = asof_join(due_rounds, reads, ["host", "port"], "round_ts", "ts",
                    {"flag_value": F.col("flag_value")}, tiebreak=[F.col("value")])
    blocked = F.col("flag_value").isNotNull() & (F.col("flag_value") != 0)
    return out.select("host", "port", "round_id", "round_ts", "flag_value",
                      blocked.alias("blocked"))


def flag_state(flag_reads: DataFrame, as_of=None) -> DataFrame:
    """Latest read per (host, port, flag); ties broken by the larger text."""
    reads = flag_reads
    if as_of is not None:
        reads = reads.where(F.col("ts") <= ts_lit(as_of))
    latest = (reads.groupBy("host", "port", "flag")
              .agg(F.max(F.struct("ts", "value")).alias("_l"))
              .select("host", "port", "flag", "_l.ts", "_l.value"))
    restart = F.col("flag") == "restart"
    deploy = F.col("flag") == "deploy"
    return latest.select(
        "host", "port", "flag", "ts", "value",
        F.when(restart, restart_flag_value(F.col("value"))).alias("restart_flag"),
        F.when(deploy, is_deploying(F.col("value"))).alias("deploying"))


def deploy_impact(episodes: DataFrame, probes: DataFrame, window_seconds: int = 900) -> DataFrame:
    """Probe attempts of the host shortly before each finished deployment and shortly after it.

    Each side of a deployment is listed under the time buckets it touches (two
    at most), so probes meet only the deployments near them. ``probes`` may
    hold copies; they are folded after that.
    """
    length = window_seconds * 1_000_000
    done = episodes.where(F.col("end_ts").isNotNull()).select("host", "start_ts", "end_ts")
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    sides = (done.select("*", F.explode(F.array(F.struct(F.lit(False).alias("after"), (start - length).alias("low")),
                                                F.struct(F.lit(True).alias("after"), end.alias("low")))).alias("_s"))
             .select("host", "start_ts", "end_ts", "_s.after", "_s.low")
             .withColumn("_b", F.explode(F.sequence(F.floor(F.col("low") / F.lit(length)),
                                                    F.floor((F.col("low") + length - 1) / F.lit(length))))))
    at = F.unix_micros("ts")
    near = (probes.select("host", "round_id", "attempt", "outcome", at.alias("_at"), F.floor(at / F.lit(length)).alias("_b"))
            .join(small(sides), ["host", "_b"]).where((F.col("_at") >= F.col("low")) & (F.col("_at") < F.col("low") + length))
            .select("host", "start_ts", "end_ts", "after", "round_id", "attempt", "outcome").distinct())
    ok = F.col("outcome") == "ok"
    counts = near.groupBy("host", "start_ts", "end_ts").agg(
        F.count_if(~F.col("after")).alias("before_attempts"), F.count_if(~F.col("after") & ok).alias("before_ok"),
        F.count_if("after").alias("after_attempts"), F.count_if(F.col("after") & ok).alias("after_ok"))
    # Shares compared crosswise, in whole numbers.
    worse = F.col("after_ok") * F.col("before_attempts") < F.col("before_ok") * F.col("after_attempts")
    both = (F.col("before_attempts") > 0) & (F.col("after_attempts") > 0)
    return (done.join(counts, ["host", "start_ts", "end_ts"], "left")
            .fillna(0, ["before_attempts", "before_ok", "after_attempts", "after_ok"])
            .withColumn("worse", F.when(both, worse)))
