"""Continuous forms of the fleet jobs (Structured Streaming).

Every job has a ``start_*`` function that wires a streaming DataFrame to an
exactly-once sink under ``out`` (with its checkpoint under ``out`` too) and a
``read_*`` function that returns the current result from the sink. The
``(spark, base_dir)`` forms run the stream over a table with an available-now
trigger into a new folder of the shared checkpoint location and return the
result; they finish when the input is drained and can be re-run on the same
folder to resume.

State is bounded by event time: aggregations group by an event-time window
and carry a watermark (the lateness allowance), so old state is evicted.
A poll round is grouped by (round, day window); the rare round that straddles
midnight is combined when the sink is read.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetlens.functions import authlog as A
from fleetlens.functions.status import pool_blocks, saturation_score
from fleetlens.functions.text import hour_start, ts_lit
from fleetlens.operators import probelog as plog
from fleetlens.operators import security as sec
from fleetlens.operators.flags import deploy_watch_state, is_deploying
from fleetlens.operators.joins import small
from fleetlens.operators.sessions import STUCK_SECONDS, stuck_rows
from fleetlens.plans import security as plan_sec
from fleetlens.plans.common import Tables
from fleetlens.plans.probes import ATTEMPTS_SQL, ROUNDS_SQL
from fleetlens.schemas import TABLES
from fleetlens.session import fresh_path, prepare
from fleetlens.sources.sinks import merge_into, with_day, write_batch
from fleetlens.sources.tables import table_path
from fleetlens.streaming.io import (
    KeyedUpdates,
    finish,
    run_append_files,
    run_foreach_batch,
    run_update,
    stream_table,
)

LATENESS = "3 days"
ROUND_WINDOW = "1 day"
DAY_US = 86_400_000_000


def _paths(out: str) -> tuple[str, str]:
    return os.path.join(out, "data"), os.path.join(out, "checkpoint")


# ---------------------------------------------------------------- offenders
def start_offenders(auth_stream: DataFrame, out: str, year: int = sec.DEFAULT_YEAR,
                    limit: int = sec.BAN_LIMIT, lateness: str = LATENESS, available_now=True):
    """Failed passwords per address and calendar hour; rows over ``limit`` are emitted."""
    data, ckpt = _paths(out)
    v = F.col("value")
    failed = (auth_stream.where(A.is_failed_password(v))
              .select(A.syslog_ts(v, year).alias("ts"), A.source_address(v).alias("ip"))
              .where(F.col("ts").isNotNull()))
    counts = (failed.withWatermark("ts", lateness)
              .groupBy(F.window("ts", "1 hour"), "ip").agg(F.count(F.lit(1)).alias("failures"))
              .where(F.col("failures") > limit)
              .select(F.col("window.start").alias("hour_start"), "ip", "failures"))
    return run_update(counts, KeyedUpdates(data, ["hour_start", "ip"]), ckpt, available_now)


def read_offenders(spark: SparkSession, out: str) -> DataFrame:
    return KeyedUpdates(_paths(out)[0], ["hour_start", "ip"]).read(spark)


def stream_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    out = fresh_path(spark, "stream-offenders")
    finish(start_offenders(stream_table(spark, table_path(base_dir, "auth_log"), "auth_log"), out))
    return read_offenders(spark, out)


STREAM_OFFENDERS_SQL = "WITH" + plan_sec.FAILED_LINES_SQL + """
SELECT date_trunc('hour', ts) AS hour_start, ip, count(*) AS failures
FROM failed WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 8"""


# ------------------------------------------------------------- ingest pulse
def start_ingest_pulse(order_stream: DataFrame, out: str, lateness: str = "1 hour",
                       available_now=True):
    """Orders per 5-minute window sliding by one minute."""
    data, ckpt = _paths(out)
    counts = (order_stream.where(F.col("created_dt").isNotNull())
              .withWatermark("created_dt", lateness)
              .groupBy(F.window("created_dt", "5 minutes", "1 minute"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "n"))
    return run_update(counts, KeyedUpdates(data, ["window_start"]), ckpt, available_now)


def read_ingest_pulse(spark: SparkSession, out: str) -> DataFrame:
    return KeyedUpdates(_paths(out)[0], ["window_start"]).read(spark)


def stream_ingest_pulse(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    out = fresh_path(spark, "stream-ingest-pulse")
    finish(start_ingest_pulse(stream_table(spark, table_path(base_dir, "ingest_rows"),
                                           "ingest_rows"), out))
    return read_ingest_pulse(spark, out)


STREAM_INGEST_PULSE_SQL = """
SELECT s AS window_start, s + INTERVAL 5 MINUTE AS window_end, count(*) AS n
FROM (SELECT date_trunc('minute', created_dt) - INTERVAL 1 MINUTE * k AS s
      FROM ingest_rows, range(0, 5) r(k) WHERE created_dt IS NOT NULL)
GROUP BY s"""


# ----------------------------------------------------------- round timeouts
def start_round_timeouts(probe_stream: DataFrame, policy: DataFrame, out: str,
                         lateness: str = LATENESS, available_now=True):
    """Per (round, day window): first attempt time and the sets of (counted) attempts.

    Replayed copies of an attempt fall into the same sets, so they count once
    across micro-batches without a separate de-duplication state.
    """
    data, ckpt = _paths(out)
    pol = small(policy.select("host", "counted", "need_timeouts"))
    counts = F.array_contains(F.col("counted"), F.col("outcome")) & (F.col("outcome") != "ok")
    rounds = (probe_stream.join(pol, "host")
              .withWatermark("ts", lateness)
              .groupBy("host", "port", "round_id", F.window("ts", ROUND_WINDOW))
              .agg(F.min("ts").alias("round_ts"),
                   F.collect_set("attempt").alias("attempt_set"),
                   F.collect_set(F.when(counts, F.col("attempt"))).alias("counted_set"),
                   F.max("need_timeouts").alias("need_timeouts"))
              .select("host", "port", "round_id", F.col("window.start").alias("window_start"),
                      "round_ts", "attempt_set", "counted_set", "need_timeouts"))
    return run_update(rounds, KeyedUpdates(data, ["round_id", "window_start"]), ckpt,
                      available_now)


def read_round_timeouts(spark: SparkSession, out: str, since_us: int | None = None) -> DataFrame:
    """Whole rounds, put together from their parts; optionally only parts of days from ``since_us`` on."""
    parts = KeyedUpdates(_paths(out)[0], ["round_id", "window_start"]).read(spark)
    if since_us is not None:
        parts = parts.where(F.unix_micros("window_start") >= since_us)
    merged = (parts.groupBy("host", "port", "round_id")
              .agg(F.min("round_ts").alias("round_ts"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("attempt_set")))).alias("attempts"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("counted_set")))).alias("counted"),
                   F.max("need_timeouts").alias("_need")))
    return (merged.withColumn("due", F.col("counted") >= F.col("_need"))
            .select("host", "port", "round_id", "round_ts", "attempts", "counted", "due"))


def stream_round_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = fresh_path(spark, "stream-round-timeouts")
    finish(start_round_timeouts(stream_table(spark, table_path(base_dir, "probes"), "probes"),
                                t.policy, out))
    return read_round_timeouts(spark, out)


# -------------------------------------------------------- restart decisions
# Rows of the round sink, as the restart-decision stream reads them.
ROUND_PART_SCHEMA = StructType([
    StructField("host", StringType()), StructField("port", IntegerType()),
    StructField("round_id", LongType()), StructField("window_start", TimestampType()),
    StructField("round_ts", TimestampType()),
    StructField("attempt_set", ArrayType(IntegerType())),
    StructField("counted_set", ArrayType(IntegerType())),
    StructField("need_timeouts", IntegerType()), StructField("epoch", LongType()),
])


RESTART_HOUR_SCHEMA = "host string, port int, hour_start timestamp, day date, batch string"


def start_restart_decisions(rounds_out: str, out: str, available_now=True):
    """The hour of every due round, following the round sink.

    A new part of a round, or a late attempt, changes the whole round: it is
    read with its parts of the day before and after, and its newest decision
    counts. So rounds across midnight are due when their parts are together.
    """
    data, ckpt = _paths(out)
    spark = SparkSession.getActiveSession()
    # An empty table to begin with, so that the first batch can look at it too.
    spark.createDataFrame([], "host string, port int, hour_start timestamp").write.mode("append").parquet(data)
    parts = spark.readStream.schema(ROUND_PART_SCHEMA).parquet(_paths(rounds_out)[0])
    hours = ["host", "port", "hour_start"]

    def decide(batch: DataFrame, epoch_id: int) -> None:
        first = batch.agg(F.min(F.unix_micros("window_start"))).first()[0]
        if first is None:
            return
        rounds = read_round_timeouts(spark, rounds_out, first - DAY_US)
        due = (rounds.where("due").join(batch.select("round_id").distinct(), "round_id", "left_semi")
               .select("host", "port", hour_start(F.col("round_ts")).alias("hour_start")).distinct())
        # An hour is emitted once: those of the same days that other batches wrote are left out.
        told = (spark.read.schema(RESTART_HOUR_SCHEMA).parquet(data)
                .where((F.col("day") >= F.to_date(F.timestamp_micros(F.lit(first - DAY_US)))) & (F.col("batch") != str(epoch_id))))
        write_batch(with_day(due.join(told, hours, "left_anti"), "hour_start"), data, ["day"], str(epoch_id))

    return run_foreach_batch(parts, decide, ckpt, "append", available_now)


def read_restart_decisions(spark: SparkSession, out: str) -> DataFrame:
    """(node, hour) once for every hour holding a due round."""
    return spark.read.schema(RESTART_HOUR_SCHEMA).parquet(_paths(out)[0]).select("host", "port", "hour_start")


def stream_restart_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rounds_out = fresh_path(spark, "stream-rounds")
    finish(start_round_timeouts(stream_table(spark, table_path(base_dir, "probes"), "probes"),
                                t.policy, rounds_out))
    out = fresh_path(spark, "stream-restart-decisions")
    finish(start_restart_decisions(rounds_out, out))
    return read_restart_decisions(spark, out)


STREAM_RESTART_DECISIONS_SQL = f"""WITH {ATTEMPTS_SQL}, {ROUNDS_SQL}
SELECT DISTINCT host, port, date_trunc('hour', round_ts) AS hour_start FROM rounds WHERE due"""


# ------------------------------------------------------------ stale deploys
ALERT_SCHEMA = StructType([
    StructField("host", StringType()), StructField("alert_ts", TimestampType()),
    StructField("deploy_start", TimestampType()), StructField("dropped_late", LongType()),
    StructField("walk", LongType()), StructField("from_us", LongType()),
])
STATE_SCHEMA = StructType([
    StructField("deadline_us", LongType()), StructField("start_us", LongType()),
    StructField("settled_us", LongType()), StructField("walk", LongType()),
    StructField("ts_us", ArrayType(LongType())), StructField("value", ArrayType(StringType())),
    StructField("deploying", ArrayType(LongType())), StructField("limit_s", ArrayType(LongType())),
])
NO_DEADLINE = -(2 ** 62)
READ_COLUMNS = ["ts_us", "value", "deploying", "limit_s"]


def _walk(reads: pd.DataFrame, deadline: int, start: int | None) -> tuple[list[tuple[int, int]], int, int | None]:
    """Alerts of a host's reads in time order, and the deadline and deploy start after them."""
    alerts = []
    for ts_us, deploying, limit_s in zip(reads["ts_us"], reads["deploying"], reads["limit_s"]):
        limit_us = int(limit_s) * 1_000_000
        if not deploying:
            deadline, start = ts_us + limit_us, None
            continue
        start = ts_us if start is None else start
        if deadline < ts_us:
            alerts.append((ts_us, start))
            deadline = ts_us + limit_us
    return alerts, deadline, start


def _stale_walk(lateness_us: int):
    """Walk a host's deploy reads, keeping those that late ones may still come between.

    Reads older than the allowance are settled. The newer ones stay in the
    state and are walked again together with what arrives; that walk's alerts
    replace the earlier ones of the same stretch when the sink is read.
    """
    def step(key, batches, state: GroupState):
        arrived = pd.concat(list(batches))
        if state.exists:
            deadline, start, settled, walk, *kept = state.get
        else:
            deadline, start = (None if pd.isna(v) else int(v) for v in arrived[["deadline_us", "start_us"]].iloc[0])
            settled, walk, kept = NO_DEADLINE, 0, [[], [], [], []]
        new = pd.concat([pd.DataFrame(dict(zip(READ_COLUMNS, kept))), arrived[READ_COLUMNS]])
        on_time = new[new["ts_us"] > settled].sort_values(["ts_us", "value"], kind="mergesort").astype(
            {"ts_us": int, "deploying": int, "limit_s": int})
        alerts = _walk(on_time, deadline, start)[0]
        rows = pd.DataFrame([(key[0], a, s, None, walk, settled) for a, s in alerts]
                            + [(key[0], None, None, len(new) - len(on_time), walk, settled)], columns=ALERT_SCHEMA.names)
        for name in ("alert_ts", "deploy_start"):
            rows[name] = pd.to_datetime(rows[name].astype("Int64"), unit="us", utc=True)
        rows["dropped_late"] = rows["dropped_late"].astype("Int64")
        if len(on_time):
            limit = max(settled, int(on_time["ts_us"].max()) - lateness_us)
            old = on_time["ts_us"] <= limit
            _, deadline, start = _walk(on_time[old], deadline, start)
            settled, on_time = limit, on_time[~old]
        state.update((deadline, start, settled, walk + 1, *[on_time[c].tolist() for c in READ_COLUMNS]))
        yield rows

    return step


def start_stale_deploys(flag_stream: DataFrame, policy: DataFrame, out: str, available_now=True,
                        lateness_s: int = 86_400, history: DataFrame | None = None):
    """Per-host deadline walk with ``applyInPandasWithState``.

    ``history`` holds flag reads from before the stream, if any. Each host's
    walk goes on from them, so a deployment under way keeps its start and its
    deadline. Pass the same history when the stream is started again.
    Reads may arrive up to ``lateness_s`` behind the host's newest one; later
    ones are dropped and counted.
    """
    data, ckpt = _paths(out)
    gated = small(policy.where(F.col("deploy_gate"))
                  .select("host", F.col("stale_limit_s").alias("limit_s")))
    reads = (flag_stream.where(F.col("flag") == "deploy").join(gated, "host")
             .select("host", F.unix_micros("ts").alias("ts_us"), "value",
                     is_deploying(F.col("value")).cast("long").alias("deploying"),
                     F.col("limit_s").cast("long").alias("limit_s")))
    if history is None:
        reads = reads.withColumns({"deadline_us": F.lit(NO_DEADLINE), "start_us": F.lit(None).cast("long")})
    else:
        reads = (reads.join(small(deploy_watch_state(history, policy)), "host", "left")
                 .withColumn("deadline_us", F.coalesce("deadline_us", F.lit(NO_DEADLINE))))
    alerts = reads.groupBy("host").applyInPandasWithState(
        _stale_walk(lateness_s * 1_000_000), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return run_append_files(alerts, data, ckpt, None, available_now)


def read_stale_deploys(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that no later walk over the same stretch has replaced."""
    rows = spark.read.parquet(_paths(out)[0])
    later = rows.where(F.col("alert_ts").isNull()).select("host", (F.col("walk") - 1).alias("walk"), F.col("from_us").alias("_again"))
    alerts = rows.where(F.col("alert_ts").isNotNull()).join(later, ["host", "walk"], "left")
    return (alerts.where(F.col("_again").isNull() | (F.unix_micros("alert_ts") <= F.col("_again")))
            .select("host", "alert_ts", "deploy_start"))


def read_dropped_late(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(_paths(out)[0])
    return (rows.where(F.col("dropped_late") > 0)
            .groupBy("host").agg(F.sum("dropped_late").alias("dropped_late")))


def stream_stale_deploys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = fresh_path(spark, "stream-stale-deploys")
    finish(start_stale_deploys(stream_table(spark, table_path(base_dir, "flag_reads"),
                                            "flag_reads"), t.policy, out))
    return read_stale_deploys(spark, out)


def deploy_takeover_from(spark: SparkSession, base_dir: str, start: dt.datetime) -> DataFrame:
    """Stale-deploy alerts from ``start`` on, by a stream that takes over from the reads stored before."""
    t, out = Tables(spark, base_dir), fresh_path(spark, "stream-takeover")
    reads = stream_table(spark, table_path(base_dir, "flag_reads"), "flag_reads").where(F.col("ts") >= ts_lit(start))
    finish(start_stale_deploys(reads, t.policy, out, history=t.flag_reads.where(F.col("ts") < ts_lit(start))))
    return read_stale_deploys(spark, out)


def stream_deploy_takeover(spark: SparkSession, base_dir: str) -> DataFrame:
    return deploy_takeover_from(spark, base_dir, dt.datetime(2026, 5, 11))


# -------------------------------------------------------- probe log archive
def start_probe_log_archive(line_stream: DataFrame, out: str, available_now=True):
    """Parsed probe rows appended by host and day; other nonempty lines to quarantine."""
    data, ckpt = _paths(out)
    rows = with_day(plog.parse_probe_log(line_stream), "ts")
    q1 = run_append_files(rows, data, ckpt, ["host", "day"], available_now)
    q2 = run_append_files(plog.quarantine(line_stream), os.path.join(out, "quarantine"),
                          os.path.join(out, "quarantine-checkpoint"), None, available_now)
    return q1, q2


def read_probe_log_archive(spark: SparkSession, out: str) -> DataFrame:
    # Declared, because an archive without any probe line has no file to infer it from.
    schema = plog.parse_probe_log(spark.createDataFrame([], TABLES["probe_log"])).schema
    return spark.read.schema(schema).parquet(_paths(out)[0]).select(*plog.PROBE_ROW_COLUMNS)


def stream_probe_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    out = fresh_path(spark, "stream-probe-log")
    for q in start_probe_log_archive(stream_table(spark, table_path(base_dir, "probe_log"),
                                                  "probe_log"), out):
        finish(q)
    return read_probe_log_archive(spark, out)


# -------------------------------------------------------------- probe merge
def start_probe_merge(probe_stream: DataFrame, target: str, checkpoint: str, available_now=True):
    """Upsert every micro-batch into the day-partitioned probe table (idempotent)."""
    spark = SparkSession.getActiveSession()

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_into(spark, with_day(batch, "ts"), target, ["round_id", "attempt"], "day")

    return run_foreach_batch(probe_stream, upsert, checkpoint, "append", available_now)


def stream_probe_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    out = fresh_path(spark, "stream-probe-merge")
    target, ckpt = _paths(out)
    probes = stream_table(spark, table_path(base_dir, "probes"), "probes")
    finish(start_probe_merge(probes, target, ckpt))
    cols = [f.name for f in probes.schema.fields] + ["day"]
    return spark.read.parquet(target).select(*cols)


# ----------------------------------------------------------- stuck sessions
def start_stuck_sessions(session_stream: DataFrame, out: str, older_than_s: int = STUCK_SECONDS,
                         available_now=True):
    data, ckpt = _paths(out)
    stuck = stuck_rows(session_stream, older_than_s).select(
        "snapshot_ts", "db_host", "pid", "state", "age_s")
    return run_append_files(stuck, data, ckpt, None, available_now)


def stream_stuck_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    out = fresh_path(spark, "stream-stuck-sessions")
    finish(start_stuck_sessions(stream_table(spark, table_path(base_dir, "db_sessions"),
                                             "db_sessions"), out))
    return spark.read.parquet(_paths(out)[0])


STREAM_STUCK_SESSIONS_SQL = """
SELECT snapshot_ts, db_host, pid, state, (epoch_us(snapshot_ts) - epoch_us(query_start)) / 1e6 AS age_s
FROM db_sessions
WHERE starts_with(state, 'idle in') AND query_start IS NOT NULL
  AND epoch_us(snapshot_ts) - epoch_us(query_start) > 60000000"""


# --------------------------------------------------------------- queue down
def start_queue_down(probe_stream: DataFrame, out: str, lateness: str = LATENESS,
                     available_now=True):
    data, ckpt = _paths(out)
    a1, a2 = F.col("attempt") == 1, F.col("attempt") == 2
    parts = (probe_stream.where(F.col("check_kind") == "tcp")
             .withWatermark("ts", lateness)
             .groupBy("host", "port", "round_id", F.window("ts", ROUND_WINDOW))
             .agg(F.max(F.when(a2, F.col("ts"))).alias("ts"),
                  F.max(F.when(a1, F.col("outcome"))).alias("first_outcome"),
                  F.max(F.when(a2, F.col("outcome"))).alias("outcome"))
             .select("host", "port", "round_id", F.col("window.start").alias("window_start"),
                     "ts", "first_outcome", "outcome"))
    return run_update(parts, KeyedUpdates(data, ["round_id", "window_start"]), ckpt, available_now)


def read_queue_down(spark: SparkSession, out: str) -> DataFrame:
    parts = KeyedUpdates(_paths(out)[0], ["round_id", "window_start"]).read(spark)
    return (parts.groupBy("host", "port", "round_id")
            .agg(F.max("ts").alias("ts"), F.max("first_outcome").alias("first_outcome"),
                 F.max("outcome").alias("outcome"))
            .where(F.col("outcome").isNotNull() & (F.col("outcome") != "ok")))


def stream_queue_down(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    out = fresh_path(spark, "stream-queue-down")
    finish(start_queue_down(stream_table(spark, table_path(base_dir, "probes"), "probes"), out))
    return read_queue_down(spark, out)


# ---------------------------------------------------------- pool saturation
def start_pool_saturation(dump_stream: DataFrame, policy: DataFrame, out: str,
                          available_now=True):
    """Score each arriving dump of a pool-rule host (stateless, exactly-once file sink)."""
    data, ckpt = _paths(out)
    pol = small(policy.where(F.col("saturation") == "pool").select("host", "factor"))
    score = saturation_score(pool_blocks(F.col("value")), F.col("factor"))
    scored = (dump_stream.join(pol, "host")
              .select("host", "port", "snapshot_ts", score.alias("score"),
                      (score > 0).alias("due")))
    return run_append_files(scored, data, ckpt, None, available_now)


def stream_pool_saturation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = fresh_path(spark, "stream-pool-saturation")
    finish(start_pool_saturation(stream_table(spark, table_path(base_dir, "status_files"),
                                              "status_files"), t.policy, out))
    return spark.read.parquet(_paths(out)[0]).distinct()
