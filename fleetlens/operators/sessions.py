"""Database session snapshots and the shop's order ingest.

Stuck transactions: sessions whose state starts with 'idle in' and whose query
started more than a limit before the snapshot. Ingest pulse: orders created in
a trailing window; an empty window means a stalled shop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import seconds_between, ts_lit
from fleetlens.operators.joins import small

STUCK_SECONDS = 60
INGEST_WINDOW = dt.timedelta(minutes=5)


def stuck_rows(sessions: DataFrame, older_than_s: int = STUCK_SECONDS) -> DataFrame:
    """Snapshot rows of sessions stuck in a transaction, with their age in seconds."""
    age = seconds_between(F.col("snapshot_ts"), F.col("query_start"))
    age_us = F.unix_micros("snapshot_ts") - F.unix_micros("query_start")
    return (sessions.where(F.col("state").startswith("idle in") & F.col("query_start").isNotNull()
                           & (age_us > F.lit(older_than_s * 1_000_000)))
            .withColumn("age_s", age))


def stuck_sessions(sessions: DataFrame, as_of, older_than_s: int = STUCK_SECONDS) -> DataFrame:
    """Stuck sessions in each database host's latest snapshot at or before ``as_of``."""
    upto = sessions.where(F.col("snapshot_ts") <= ts_lit(as_of))
    latest = small(upto.groupBy("db_host").agg(F.max("snapshot_ts").alias("snapshot_ts")))
    return (stuck_rows(upto, older_than_s).join(latest, ["db_host", "snapshot_ts"], "left_semi")
            .select("db_host", "pid", "snapshot_ts", "state", "age_s"))


def session_state_counts(sessions: DataFrame) -> DataFrame:
    st = F.col("state")
    in_tx = st.startswith("idle in")
    return (sessions.groupBy("snapshot_ts", "db_host")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(st == "active").alias("active"),
                 F.count_if(st == "idle").alias("idle"),
                 F.count_if(in_tx).alias("in_transaction"),
                 F.count_if(st.isNotNull() & (st != "active") & (st != "idle") & ~in_tx)
                 .alias("other"),
                 F.count_if(st.isNull()).alias("no_state")))


def stuck_session_episodes(sessions: DataFrame, older_than_s: int = STUCK_SECONDS) -> DataFrame:
    """One row per stuck transaction (db_host, pid, query_start) over the history."""
    return (stuck_rows(sessions, older_than_s)
            .groupBy("db_host", "pid", "query_start")
            .agg(F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("snapshots"), F.max("age_s").alias("max_age_s"),
                 F.bool_or(F.col("state") == "idle in transaction (aborted)").alias("aborted")))


def ingest_pulse(orders: DataFrame, as_of: dt.datetime,
                 length: dt.timedelta = INGEST_WINDOW) -> DataFrame:
    """Orders with created_dt in (as_of - length, as_of]; always exactly one row."""
    start = as_of - length
    c = F.col("created_dt")
    return (orders.where((c > ts_lit(start)) & (c <= ts_lit(as_of)))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(ts_lit(start).alias("window_start"),
                    ts_lit(as_of).alias("window_end"), "n"))


def ingest_counts(orders: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Orders per fixed bucket from the first to the last bucket, empty ones included.

    The bucket grid is generated from the one-row min/max aggregate; its size
    is the history span divided by the bucket, independent of the row count.
    """
    step_us = bucket_minutes * 60 * 1_000_000
    b = F.floor(F.unix_micros("created_dt") / F.lit(step_us)) * F.lit(step_us)
    counted = (orders.where(F.col("created_dt").isNotNull())
               .groupBy(b.alias("_b")).agg(F.count(F.lit(1)).alias("n")))
    grid = (counted.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.lit(step_us).cast("long"))).alias("_b")))
    return (grid.join(counted, "_b", "left")
            .select(F.timestamp_micros("_b").alias("bucket_start"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def ingest_gaps(orders: DataFrame, limit: dt.timedelta = INGEST_WINDOW) -> DataFrame:
    """Consecutive order times further apart than ``limit``.

    Orders within one bucket of that length are never further apart, so the
    first and last order of every bucket are enough: one scan, one aggregate,
    and one row per bucket of history to put in order.
    """
    bucket = F.floor(F.unix_micros("created_dt") / F.lit(int(limit.total_seconds() * 1_000_000)))
    ends = (orders.where(F.col("created_dt").isNotNull()).groupBy(bucket.alias("_b"))
            .agg(F.min("created_dt").alias("gap_end"), F.max("created_dt").alias("_last")))
    gap_s = seconds_between(F.col("gap_end"), F.col("gap_start"))
    return (ends.withColumn("gap_start", F.lag("_last").over(Window.orderBy("_b")))
            .where(gap_s > limit.total_seconds()).select("gap_start", "gap_end", gap_s.alias("gap_s")))


def ingest_baseline(orders: DataFrame, share: float = 0.5) -> DataFrame:
    """Orders per source and hour beside the median of the source's other days at that hour.

    Hours without orders count, from the first hour of any source to the last.
    ``low`` marks hours under ``share`` times the median. After the first
    aggregate, the work grows with sources and hours, not with orders.
    """
    hour = F.floor(F.unix_seconds("created_dt") / 3600)
    counted = (orders.where(F.col("created_dt").isNotNull()).groupBy("source", hour.alias("_h"))
               .agg(F.count(F.lit(1)).alias("orders")))
    first, last = counted.agg(F.min("_h"), F.max("_h")).first()
    hours = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))
    grid = (counted.select("source").distinct().withColumn("_h", F.explode(hours)).join(counted, ["source", "_h"], "left")
            .fillna(0, ["orders"]))
    # One row per source and hour of day, with a sorted entry per day of history.
    days = (grid.groupBy("source", F.pmod("_h", F.lit(24)).alias("_of_day"))
            .agg(F.sort_array(F.collect_list(F.struct("orders", "_h"))).alias("_days")))
    others = F.size("_days") - 1

    def other(nth):
        """The ``nth`` smallest count once the row's own entry is left out."""
        return F.get("_days", F.when(nth < F.col("_i"), nth).otherwise(nth + 1))["orders"]

    middle = (other(F.floor((others - 1) / 2).cast("int")) + other(F.floor(others / 2).cast("int"))) / 2
    return (days.select("source", "_days", F.posexplode("_days").alias("_i", "_own"))
            .select("source", F.timestamp_seconds(F.col("_own._h") * 3600).alias("hour_start"),
                    F.col("_own.orders").alias("orders"), F.when(others > 0, middle).alias("expected"))
            .withColumn("low", F.col("orders") < share * F.col("expected")))
