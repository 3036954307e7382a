"""Probe attempts and poll rounds.

A probe row is one attempt of one poll round of one node (host, port).
Replayed batches repeat rows; copies are equal in (round_id, attempt), so any
copy serves. Round-level answers need no separate de-duplication pass: copies
fold into their attempt inside the round aggregation, which shuffles once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.probelog import render_line
from fleetlens.functions.text import hour_start, millis_between, seconds_between
from fleetlens.operators.joins import small
from fleetlens.operators.sequence import running_count

ATTEMPT_KEY = ["round_id", "attempt"]
NODE_KEY = ["host", "port"]
FAILURE_OUTCOMES = ("ConnectionError", "RequestException", "Exception")


def unique_attempts(probes: DataFrame, *columns: str) -> DataFrame:
    """One row per (round_id, attempt), with those ``columns`` besides, by default all.

    Copies of an attempt are equal, so grouping by all columns kept folds them,
    in a hash aggregate that needs no sorting.
    """
    return (probes.select(*dict.fromkeys([*ATTEMPT_KEY, *columns])) if columns else probes).distinct()


def watched_probes(probes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Probes of registry nodes marked watched (semi join on the node key)."""
    watched = small(nodes.where(F.col("watched")).select(*NODE_KEY).distinct())
    return probes.join(watched, NODE_KEY, "left_semi")


def attempt_counts(probes: DataFrame, by: list[str], hits: dict[str, Column], **extremes: Callable[[str], Column]) -> DataFrame:
    """Per ``by``: distinct ``attempts``, how many of them meet each condition of ``hits``, and the ``extremes``.

    ``extremes`` takes the least or greatest value of columns; ``probes`` may
    hold copies. Attempts 0 to 63 are bits of a number, and copies set the same
    bit. So one hash aggregate with one short row per group folds them, and as it
    starts map-side, a batch replayed millions of times collapses inside every
    task before it moves. Other attempts are rare and fold by their number before.
    """
    number = F.col("attempt")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number)
    rows = probes.select(*by, "attempt", *extremes, *[c.cast("long").alias(f"_{n}") for n, c in hits.items()])
    usual = rows.where(number.between(0, 63)).select(
        *by, *extremes, bit.alias("_seen"), *[(F.col(f"_{n}") * bit).alias(f"_{n}") for n in hits])
    others = (rows.where((number < 0) | (number > 63) | number.isNull()).groupBy(*by, "attempt")
              .agg(F.lit(1).alias("_more"), *[F.max(f"_{n}").alias(f"_more_{n}") for n in hits],
                   *[least_or_most(c).alias(c) for c, least_or_most in extremes.items()])
              .drop("attempt"))

    def both(name: str) -> Column:
        usually, more = F.bit_count(F.bit_or(f"_{name}")), F.sum(f"_more_{name}" if name in hits else "_more")
        return F.coalesce(usually + more, usually, more)

    return (usual.unionByName(others, allowMissingColumns=True).groupBy(*by)
            .agg(both("seen").alias("attempts"), *[both(n).alias(n) for n in hits],
                 *[least_or_most(c).alias(c) for c, least_or_most in extremes.items()]))


def rounds(probes: DataFrame, policy: DataFrame) -> DataFrame:
    """Per poll round: round_ts, attempts, counted attempts, due.

    ``counted`` are distinct attempts whose outcome is in the host's counted
    list; the round is due when counted >= need_timeouts. Hosts without a
    policy row are dropped by the (broadcast) inner join.
    """
    pol = small(policy.select("host", F.col("counted").alias("_outcomes"), "need_timeouts"))
    counts = F.array_contains(F.col("_outcomes"), F.col("outcome")) & (F.col("outcome") != "ok")
    per_round = attempt_counts(probes.join(pol, "host"), ["host", "port", "round_id"], {"counted": counts}, ts=F.min, need_timeouts=F.max)
    counted = F.coalesce("counted", F.lit(0)).cast("int")
    return per_round.select("host", "port", "round_id", F.col("ts").alias("round_ts"), F.col("attempts").cast("int").alias("attempts"),
                            counted.alias("counted"), (counted >= F.col("need_timeouts")).alias("due"))


def node_availability_daily(probes: DataFrame) -> DataFrame:
    """Per node and UTC day: attempts, ok attempts, their ratio and rounds.

    Attempts fold into their round and rounds into the day; both steps combine
    map-side, so copies never pile up in a task.
    """
    day_key = ["host", "port", "day"]
    per_round = attempt_counts(probes.withColumn("day", F.to_date("ts")), [*day_key, "round_id"], {"ok": F.col("outcome") == "ok"})
    return (per_round.groupBy(*day_key)
            .agg(F.sum("attempts").alias("attempts"), F.sum("ok").alias("ok"),
                 F.count(F.lit(1)).alias("rounds"))
            .withColumn("ok_ratio", F.col("ok") / F.col("attempts"))
            .select("host", "port", "day", "attempts", "ok", "ok_ratio", "rounds"))


def latency_quantiles(probe_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95 of successful durations per node and hour.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most n/accuracy), so a busy node-hour costs no more memory than a quiet one.
    ``probe_rows`` may hold copies: they are equal, so successful rows are kept
    first (the filter reaches the scan) and only those are folded.
    """
    ok = unique_attempts(probe_rows.where((F.col("outcome") == "ok")
                                          & F.col("duration_ms").isNotNull()), "host", "port", "ts", "duration_ms")
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return (ok.groupBy("host", "port", hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("host", "port", "hour_start", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def timeout_streaks(round_rows: DataFrame, min_rounds: int = 3) -> DataFrame:
    """Maximal runs of consecutive due rounds per node with at least ``min_rounds``.

    A due round's run is identified by how many non-due rounds of the node
    came before it (a bucketed running count), so no window spans a node's
    whole history.
    """
    order = [F.col("round_id")]
    tagged = running_count(round_rows, NODE_KEY, "round_ts", order, ~F.col("due"), "_island")
    return (tagged.where(F.col("due"))
            .groupBy("host", "port", "_island")
            .agg(F.min(F.struct("round_ts", "round_id")).alias("_first"),
                 F.max(F.struct("round_ts", "round_id")).alias("_last"),
                 F.count(F.lit(1)).alias("rounds"))
            .where(F.col("rounds") >= min_rounds)
            .select("host", "port", F.col("_first.round_id").alias("first_round_id"),
                    F.col("_first.round_ts").alias("start_ts"),
                    F.col("_last.round_ts").alias("end_ts"), "rounds"))


def outcome_mix_hourly(attempts: DataFrame) -> DataFrame:
    return (attempts.groupBy(hour_start(F.col("ts")).alias("hour_start"), "check_kind", "outcome")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("host", "port").alias("nodes")))


def enrich(attempts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach the registry entry by (host, port); unknown nodes keep nulls."""
    reg = small(nodes.select("host", "port", "name", "path", "log_path", "probe_kind")
                .dropDuplicates(NODE_KEY))
    return (attempts.join(reg, NODE_KEY, "left")
            .select("host", "port", "round_id", "attempt", "ts", "outcome", "duration_ms",
                    "name", "path", "log_path", "probe_kind"))


def registry_drift(probe_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Probed nodes missing from the registry or marked not watched.

    Probes of watched registry nodes are dropped first (broadcast anti join);
    copies are equal, so only the remaining rows are folded into attempts.
    """
    watched = small(nodes.where(F.col("watched")).select(*NODE_KEY).distinct())
    attempts = unique_attempts(probe_rows.join(watched, NODE_KEY, "left_anti"), *NODE_KEY, "ts")
    per_node = (attempts.groupBy(*NODE_KEY)
                .agg(F.count(F.lit(1)).alias("attempts"), F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts")))
    reg = small(nodes.select("host", "port", "watched").dropDuplicates(NODE_KEY)
                .withColumn("_known", F.lit(True)))
    problem = (F.when(F.col("_known").isNull(), "unregistered")
               .when(~F.coalesce(F.col("watched"), F.lit(False)), "unwatched"))
    return (per_node.join(reg, NODE_KEY, "left")
            .withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("host", "port", "problem", "attempts", "first_ts", "last_ts"))


# Ports served by the version page instead of the API.
VERSION_PORTS = (9006, 7000)


def expected_check(nodes: DataFrame) -> DataFrame:
    """Which check each watched node should get."""
    expected = (F.when(F.col("probe_kind") == "tcp", "tcp")
                .when(F.col("port").isin(*VERSION_PORTS), "version")
                .otherwise("api"))
    return (nodes.where(F.col("watched")).dropDuplicates(NODE_KEY)
            .select("host", "port", expected.alias("expected")))


def probe_kind_assignment(probe_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per watched node, its expected check and how many attempts used another one.

    Mismatching rows are kept first (broadcast join on the node); copies are
    equal, so only those rows are folded into attempts.
    """
    exp = expected_check(nodes)
    wrong = (probe_rows.join(small(exp), NODE_KEY)
             .where(F.col("check_kind") != F.col("expected")))
    mism = unique_attempts(wrong, *NODE_KEY).groupBy(*NODE_KEY).agg(F.count(F.lit(1)).alias("mismatched"))
    return (exp.join(mism, NODE_KEY, "left")
            .select("host", "port", "expected",
                    F.coalesce(F.col("mismatched"), F.lit(0)).cast("long").alias("mismatched")))


def late_probe_report(probes: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per host and day: rows that arrived more than ``limit_seconds`` late."""
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    return (probes.groupBy("host", F.to_date("ts").alias("day"))
            .agg(F.count_if(delay > limit_seconds).alias("late_rows"),
                 F.max(delay).alias("max_delay_s"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("late_rows") > 0))


def render_log(attempts: DataFrame, layout: str = "d") -> DataFrame:
    """Probe attempts as watcher log lines (``layout`` as in ``functions.probelog``)."""
    return attempts.select("host", "port", "round_id", "attempt",
                           render_line(F.col("ts"), F.col("outcome"), F.col("error"),
                                       F.col("duration_ms"), layout).alias("line"))


def attempt_durations(attempts: DataFrame) -> DataFrame:
    """Elapsed ms per attempt from its own start and end instants.

    The end instant is start + duration. ``since_round_start_ms`` is what a
    watcher that starts its clock once per round would report for the same
    attempt (the second attempt then includes the first and the pause).
    """
    end = F.timestamp_micros(F.unix_micros("ts") + F.round(F.col("duration_ms") * 1000).cast("long"))
    w = Window.partitionBy("round_id")
    return (attempts.withColumn("end_ts", end)
            .withColumn("_round_start", F.min("ts").over(w))
            .select("host", "port", "round_id", "attempt", F.col("ts").alias("start_ts"), "end_ts",
                    millis_between(F.col("end_ts"), F.col("ts")).alias("elapsed_ms"),
                    millis_between(F.col("end_ts"), F.col("_round_start"))
                    .alias("since_round_start_ms")))


def confirmed_down(probes: DataFrame) -> DataFrame:
    """TCP rounds whose second check is not ok; the first check is only shown.

    Copies of an attempt are equal, so max() over them is the attempt's value
    and no separate de-duplication is needed.
    """
    # Only the first two attempts matter; the filter reaches the scan.
    tcp = probes.where((F.col("check_kind") == "tcp") & F.col("attempt").isin(1, 2))
    a1, a2 = F.col("attempt") == 1, F.col("attempt") == 2
    return (tcp.groupBy("host", "port", "round_id")
            .agg(F.max(F.when(a2, F.col("ts"))).alias("ts"),
                 F.max(F.when(a1, F.col("outcome"))).alias("first_outcome"),
                 F.max(F.when(a2, F.col("outcome"))).alias("outcome"))
            .where(F.col("outcome").isNotNull() & (F.col("outcome") != "ok")))


def probe_failures(attempts: DataFrame) -> DataFrame:
    """Attempts failing in a way that raises an ops alert (not plain timeouts)."""
    return attempts.where(F.col("outcome").isin(*FAILURE_OUTCOMES))


def host_incidents(due_rounds: DataFrame, nodes: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Due rounds of all nodes of a host, grouped while each is at most the gap after the one before.

    Rounds within one time bucket as long as the gap always belong together, so
    they fold into one row per host and bucket first; only those rows are put
    in order. Incidents may cross midnight or last for days.
    """
    gap_us = gap_seconds * 1_000_000
    at = F.unix_micros("round_ts")
    buckets = (due_rounds.groupBy("host", F.floor(at / F.lit(gap_us)).alias("_b"))
               .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_n"),
                    F.collect_set("port").alias("_ports")))
    order = Window.partitionBy("host").orderBy("_b")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(order) > gap_us, F.lit(True))
    numbered = (buckets.withColumn("_opens", opens.cast("int"))
                .withColumn("_incident", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    incidents = (numbered.select("host", "_incident", "_first", "_last", "_n", F.posexplode("_ports").alias("_i", "_port"))
                 .groupBy("host", "_incident")
                 .agg(F.timestamp_micros(F.min("_first")).alias("start_ts"), F.timestamp_micros(F.max("_last")).alias("end_ts"),
                      F.sum(F.when(F.col("_i") == 0, F.col("_n"))).alias("rounds"), F.count_distinct("_port").alias("nodes")))
    watched = small(nodes.where("watched").groupBy("host").agg(F.count(F.lit(1)).alias("watched_nodes")))
    return incidents.join(watched, "host").select("host", "start_ts", "end_ts", "rounds", "nodes", "watched_nodes")
