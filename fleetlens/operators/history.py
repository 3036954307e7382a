"""What the stored history tells: new faults, slower services, and whether rules and restarts do any good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import hour_start
from fleetlens.operators.asof import asof_join
from fleetlens.operators.hosts import PORT_ARG
from fleetlens.operators.joins import small
from fleetlens.operators.probes import NODE_KEY, unique_attempts
from fleetlens.operators.sequence import with_next
from fleetlens.session import shared_dir


def error_kind(error: Column) -> Column:
    """The first line of an error text with every number as ``#``, so ports and tracebacks don't part alike errors."""
    return F.regexp_replace(F.substring_index(error, "\n", 1), "[0-9]+", "#")


def error_catalogue(probes: DataFrame) -> DataFrame:
    """Per outcome and kind of error: attempts, nodes, and when it was first and last seen.

    ``probes`` may hold copies of an attempt.
    """
    failed = unique_attempts(probes.where(F.col("error").isNotNull()).withColumn("kind", error_kind(F.col("error"))),
                             *NODE_KEY, "ts", "outcome", "kind")
    # One row per node first, so nodes are counted without gathering a common kind in one task.
    per_node = failed.groupBy("outcome", "kind", *NODE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_node.groupBy("outcome", "kind").agg(
        F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("nodes"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def latency_drift(probes: DataFrame, ratio: float = 1.5, days: int = 7) -> DataFrame:
    """Per node and day, the median response time against the usual one of the ``days`` before.

    ``usual_ms`` is the median of the daily medians; days without an answered
    probe are left out, and it is null when there is none. ``slower`` says that
    the day's median is over ``ratio`` times the usual one.
    """
    answered = probes.where((F.col("outcome") == "ok") & F.col("duration_ms").isNotNull() & ~F.isnan("duration_ms"))
    daily = (unique_attempts(answered, *NODE_KEY, "ts", "duration_ms")
             .groupBy(*NODE_KEY, F.to_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.median("duration_ms").alias("median_ms")))
    before = Window.partitionBy(*NODE_KEY).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    past = F.sort_array(F.collect_list("median_ms").over(before))
    middle = (F.get("_past", F.floor((F.size("_past") - 1) / 2).cast("int")) + F.get("_past", F.floor(F.size("_past") / 2).cast("int"))) / 2
    return (daily.withColumn("_past", past).withColumn("usual_ms", F.when(F.size("_past") > 0, middle)).drop("_past")
            .withColumn("slower", F.col("median_ms") > ratio * F.col("usual_ms")))


def restart_rules(policy: DataFrame) -> DataFrame:
    """Per host its rule: ``need_timeouts`` failures with an outcome of the sorted array ``counted``."""
    counted = F.filter(F.coalesce("counted", F.array().cast("array<string>")), lambda o: o.isNotNull() & (o != "ok"))
    return policy.select("host", "need_timeouts", F.array_sort(F.array_distinct(counted)).alias("counted")).distinct()


def policy_replay(probes: DataFrame, policy: DataFrame) -> DataFrame:
    """How often every restart rule in use would have restarted every host.

    Returns a row per host of ``policy`` with probes and per rule: the host's
    rounds, those ``due`` under the rule, and ``restarts``, at most one per
    node and calendar hour. ``current`` marks the host's own rule. Rounds that
    failed alike in the same hour are counted together before the rules are tried.
    """
    own = restart_rules(policy)
    attempts = unique_attempts(probes.join(small(policy.select("host").distinct()), "host", "left_semi"), *NODE_KEY, "ts", "outcome")
    alike = (attempts.groupBy(*NODE_KEY, "round_id")
             .agg(F.min("ts").alias("ts"), F.sort_array(F.collect_list("outcome")).alias("outcomes"))
             .groupBy(*NODE_KEY, hour_start(F.col("ts")).alias("hour"), "outcomes").agg(F.count(F.lit(1)).alias("n")))
    # The distinct rules of the policy table are few.
    rules = [F.struct(F.lit(r["need_timeouts"]).cast("int").alias("need_timeouts"),
                      F.array(*map(F.lit, r["counted"])).cast("array<string>").alias("counted"))
             for r in own.select("need_timeouts", "counted").distinct().collect()]
    every = F.explode(F.array(*rules) if rules else F.array().cast("array<struct<need_timeouts:int,counted:array<string>>>"))
    failures = F.size(F.filter("outcomes", lambda o: F.array_contains("counted", o)))
    hours = (alike.select("*", every.alias("rule")).select("*", "rule.*")
             .withColumn("due", F.when(failures >= F.col("need_timeouts"), F.col("n")).otherwise(0))
             .groupBy(*NODE_KEY, "hour", "need_timeouts", "counted").agg(F.sum("n").alias("n"), F.sum("due").alias("due")))
    totals = hours.groupBy("host", "need_timeouts", "counted").agg(
        F.sum("n").alias("rounds"), F.sum("due").alias("due"), F.count_if(F.col("due") > 0).alias("restarts"))
    mine = small(own.select(F.col("host").alias("_host"), F.col("need_timeouts").alias("_need"), F.col("counted").alias("_counted")))
    same = (F.col("host") == F.col("_host")) & F.col("need_timeouts").eqNullSafe(F.col("_need")) & (F.col("counted") == F.col("_counted"))
    return totals.join(mine, same, "left").select(
        "host", "need_timeouts", F.array_join("counted", ",").alias("outcomes"), "rounds", "due", "restarts",
        F.col("_host").isNotNull().alias("current"))


def _restarted_between(df: DataFrame, attempts: DataFrame, after: str, until: str) -> DataFrame:
    """Add ``restarted``: a restart attempt of the node came after ``after`` and at or before ``until``."""
    tries = attempts.select(*NODE_KEY, F.col("ts").alias("_tried")).distinct()
    found = asof_join(df, tries, NODE_KEY, until, "_tried", {"_last": F.col("_tried")})
    return found.withColumn("restarted", F.coalesce(F.col("_last") > F.col(after), F.lit(False))).drop("_last")


def restart_effect(rounds: DataFrame, attempts: DataFrame) -> DataFrame:
    """How often a due round is followed by another one, with and without a restart in between.

    ``rounds`` are all poll rounds; the last one of a node has no next round and is no case.
    """
    # Read twice to find next rounds, so the narrow rounds are written once.
    shared_dir(rounds.sparkSession)
    kept = rounds.select(*NODE_KEY, "round_id", "round_ts", "due").checkpoint()
    cases = (with_next(kept, NODE_KEY, "round_ts", ["round_id", "due"], "next").where(F.col("due") & F.col("next").isNotNull())
             .select(*NODE_KEY, "round_ts", F.col("next.round_ts").alias("next_ts"), F.col("next.due").alias("still")))
    return (_restarted_between(cases, attempts, "round_ts", "next_ts").groupBy("host", "restarted")
            .agg(F.count(F.lit(1)).alias("cases"), F.count_if("still").alias("still_due"))
            .withColumn("still_due_share", F.col("still_due") / F.col("cases")))


def silent_restarts(procs: DataFrame, nodes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Watched nodes whose process id changed between two listings without a restart attempt in between.

    ``procs`` are parsed process lines. Listings that don't show the node
    running are passed over; of several processes the smallest id counts.
    """
    watched = small(nodes.where("watched").select("host", "port", F.col("port").cast("string").alias("_port")).distinct())
    seen = (procs.where(~F.col("is_grep") & F.col("pid").isNotNull())
            .select("host", "ts", "pid", F.explode(F.regexp_extract_all("cmd", F.lit(PORT_ARG), 1)).alias("_port"))
            .join(watched, ["host", "_port"]).groupBy(*NODE_KEY, "ts").agg(F.min("pid").alias("pid")))
    changed = (with_next(seen, NODE_KEY, "ts", ["pid"], "next").where(F.col("next.pid") != F.col("pid"))
               .select(*NODE_KEY, F.col("ts").alias("before_ts"), F.col("next.ts").alias("after_ts"),
                       F.col("pid").alias("old_pid"), F.col("next.pid").alias("new_pid")))
    return _restarted_between(changed, attempts, "before_ts", "after_ts").where(~F.col("restarted")).drop("restarted")
