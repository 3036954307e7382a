"""SSH brute-force detection over bastion auth logs.

The classic cron check counts ``Failed password ... ssh2`` lines per address in
one calendar hour and bans addresses above a limit. Here every count is a
grouped aggregate over the whole fleet and history: partial aggregation runs
before the shuffle, so one address that fails all the time (a hot key) costs
one row per task, not one task holding all its lines.
"""

from __future__ import annotations

import datetime as dt
import ipaddress

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import authlog as A
from fleetlens.functions.text import hour_start, ts_lit
from fleetlens.operators.joins import small

DEFAULT_YEAR = 2026
BAN_LIMIT = 8  # failures per address and hour before a ban (strictly more than)


def failed_logins(auth_log: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per failed SSH password line: host, ts, ip, user, invalid_user."""
    v = F.col("value")
    return (auth_log.where(A.is_failed_password(v))
            .select("host",
                    A.syslog_ts(v, year).alias("ts"),
                    A.source_address(v).alias("ip"),
                    A.user_name(v).alias("user"),
                    A.is_invalid_user(v).alias("invalid_user")))


def failed_login_counts(failed: DataFrame) -> DataFrame:
    """Failures and distinct bastions per (hour_start, ip)."""
    return (failed.groupBy(hour_start(F.col("ts")).alias("hour_start"), "ip")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("host").alias("hosts")))


def scan_hour(as_of: dt.datetime, lookback_minutes: int = 10) -> dt.datetime:
    """The calendar hour that holds ``as_of - lookback``: the hour a scan inspects."""
    moment = as_of - dt.timedelta(minutes=lookback_minutes)
    return moment.replace(minute=0, second=0, microsecond=0)


def ban_report(failed: DataFrame, bans: DataFrame, as_of: dt.datetime,
               limit: int = BAN_LIMIT, lookback_minutes: int = 10) -> DataFrame:
    """Addresses over ``limit`` failures in the scan hour and whether a ban is new.

    Ban lookup is exact text equality (an address is not banned by another
    address that merely contains it).
    """
    start = scan_hour(as_of, lookback_minutes)
    end = start + dt.timedelta(hours=1)
    offenders = (failed.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end)))
                 .groupBy("ip").agg(F.count(F.lit(1)).alias("failures"))
                 .where(F.col("failures") > limit))
    banned = small(bans.select("ip").distinct().withColumn("_banned", F.lit(True)))
    return (offenders.join(banned, "ip", "left")
            .select(ts_lit(start).cast("timestamp").alias("hour_start"), "ip", "failures",
                    F.col("_banned").isNull().alias("new_ban")))


def bastion_offenders(failed: DataFrame, limit: int = BAN_LIMIT) -> DataFrame:
    """Per bastion host and hour, addresses over ``limit`` failures on that host."""
    return (failed.groupBy("host", hour_start(F.col("ts")).alias("hour_start"), "ip")
            .agg(F.count(F.lit(1)).alias("failures"))
            .where(F.col("failures") > limit))


def ban_gaps(counts: DataFrame, bans: DataFrame, limit: int = BAN_LIMIT) -> DataFrame:
    """Addresses that crossed the hourly limit at some point and have no ban rule."""
    over = F.col("failures") > limit
    per_ip = (counts.groupBy("ip")
              .agg(F.min(F.when(over, F.col("hour_start"))).alias("first_hour"),
                   F.count_if(over).alias("offense_hours"),
                   F.max(F.when(over, F.col("failures"))).alias("max_failures"),
                   F.sum("failures").alias("total_failures"))
              .where(F.col("offense_hours") > 0))
    return per_ip.join(small(bans.select("ip").distinct()), "ip", "left_anti")


def attacker_profile(failed: DataFrame) -> DataFrame:
    """Per address: active span, failures, bastions, user names, share of invalid users."""
    return (failed.groupBy("ip")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("host").alias("hosts"),
                 F.count_distinct("user").alias("users"),
                 F.avg(F.col("invalid_user").cast("double")).alias("invalid_share")))


def attacked_user_names(failed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most tried user names per UTC day (ties: name in code-point order).

    ``row_number() <= top`` is planned as a window group limit, which keeps
    only the best rows per day in every task before the final ranking.
    """
    per_name = (failed.groupBy(F.to_date("ts").alias("day"), "user")
                .agg(F.count(F.lit(1)).alias("tries")))
    w = Window.partitionBy("day").orderBy(F.col("tries").desc(), F.col("user").asc())
    return (per_name.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "user", "tries"))


def distinct_attackers_hourly(failed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per hour (rsd 1 %)."""
    return (failed.groupBy(hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.approx_count_distinct("ip", rsd).alias("distinct_ips")))


def heavy_hitter_addresses(failed: DataFrame, top: int = 20) -> DataFrame:
    """Top ``top`` addresses by failures per UTC day.

    Counts are exact (partial aggregation bounds the shuffle to distinct
    (day, address) pairs), which is within any error bound; the per-day top-k
    is a window group limit.
    """
    per_ip = (failed.groupBy(F.to_date("ts").alias("day"), "ip")
              .agg(F.count(F.lit(1)).alias("failures")))
    w = Window.partitionBy("day").orderBy(F.col("failures").desc(), F.col("ip").asc())
    return (per_ip.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= top).drop("_r"))


def bastion_daily_summary(auth_log: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per bastion host and day: lines by kind (failed, accepted, closed, other)."""
    v = F.col("value")
    return (auth_log.groupBy("host", F.to_date(A.syslog_ts(v, year)).alias("day"),
                             A.line_kind(v).alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines")))


def breach_suspects(auth_log: DataFrame, year: int = DEFAULT_YEAR, limit: int = BAN_LIMIT) -> DataFrame:
    """Accepted logins from addresses that had failed more than ``limit`` times in some hour before.

    Failures fold into one row per address and second. What an address did
    before the login's hour comes from hourly sums, and the rest from within
    that hour, so an address that fails all the time is spread over its hours.
    """
    v = F.col("value")
    logins = (auth_log.where((A.line_kind(v) == "accepted") & v.contains(" from "))
              .select("host", A.syslog_ts(v, year).alias("ts"), A.login_user(v).alias("user"), A.login_address(v).alias("ip"),
                      F.lit(0).cast("long").alias("n")))
    failed = failed_logins(auth_log, year).groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("n"))
    lines = (failed.unionByName(logins, allowMissingColumns=True).where(F.col("ts").isNotNull() & F.col("ip").isNotNull())
             .withColumn("_hour", hour_start(F.col("ts"))))
    failure_ts = F.when(F.col("n") > 0, F.col("ts"))
    before = Window.partitionBy("ip").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (lines.groupBy("ip", "_hour").agg(F.sum("n").alias("_n"), F.max(failure_ts).alias("_last"))
             .select("ip", "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"),
                     F.coalesce(F.max("_n").over(before), F.lit(0)).alias("_most"), F.max("_last").over(before).alias("_last")))
    within = (Window.partitionBy("ip", "_hour").orderBy(F.unix_seconds("ts")).rangeBetween(Window.unboundedPreceding, -1))
    return (lines.withColumns({"_here": F.coalesce(F.sum("n").over(within), F.lit(0)), "_here_last": F.max(failure_ts).over(within)})
            .where(F.col("n") == 0).join(hours, ["ip", "_hour"]).where(F.greatest("_most", "_here") > limit)
            .select("host", "ts", "user", "ip", (F.col("_earlier") + F.col("_here")).alias("failures"),
                    F.coalesce("_here_last", "_last").alias("last_failure")))


def _network(text: str | None) -> tuple[int, int, bytes] | None:
    """Family, bits and first bits of ``address`` or ``address/bits``; None for anything else."""
    address, slash, bits = (text or "").partition("/")
    try:
        ip = ipaddress.ip_address(address)
    except ValueError:
        return None
    most = ip.max_prefixlen
    if "%" in address or slash and not (bits.isascii() and bits.isdigit() and int(bits) <= most):
        return None
    size = int(bits) if slash else most
    return ip.version, size, (int(ip) >> most - size).to_bytes(16, "big")


def network_bans(counts: DataFrame, bans: DataFrame, nets: DataFrame, limit: int = BAN_LIMIT) -> DataFrame:
    """Addresses over the hourly limit, with the narrowest banned network that covers each.

    An address is looked up under its first bits, once for every length that a
    banned network has (at most 33 for IPv4 and 129 for IPv6), so the join is by equality.
    """
    @F.pandas_udf("version int, bits int, prefix binary")
    def networks(texts: pd.Series) -> pd.DataFrame:
        rows = [_network(t) or (None, None, None) for t in texts]
        return pd.DataFrame(rows, columns=["version", "bits", "prefix"]).astype({"version": "Int32", "bits": "Int32"})

    offenders = counts.where(F.col("failures") > limit).groupBy("ip").agg(F.count(F.lit(1)).alias("offense_hours"))
    known = (nets.select("net").distinct().select("net", networks("net").alias("n")).select("net", "n.*")
             .where("bits is not null"))
    known = known.groupBy("version", "bits", "prefix").agg(F.min("net").alias("net"))
    lengths = known.select("version", "bits").distinct()

    @F.pandas_udf("binary")
    def first_bits(ips: pd.Series, bits: pd.Series) -> pd.Series:
        return pd.Series([_network(f"{ip}/{n}")[2] for ip, n in zip(ips, bits)], dtype=object)

    asked = (offenders.where(~F.col("ip").contains("/")).select("ip", networks("ip").alias("n"))
             .select("ip", "n.version").join(F.broadcast(lengths), "version")
             .select("ip", "version", "bits", first_bits("ip", "bits").alias("prefix")))
    best = (asked.join(known, ["version", "bits", "prefix"])
            .groupBy("ip").agg(F.max_by("net", "bits").alias("network")))
    banned = bans.select("ip").distinct().withColumn("_listed", F.lit(True))
    return (offenders.join(best, "ip", "left").join(banned, "ip", "left")
            .select("ip", "offense_hours", "network", (F.col("network").isNotNull() | F.col("_listed").isNotNull()).alias("banned")))


#: Addresses that an hour's sketch can tell apart; it miscounts by at most 3.5 / 16384 of the hour's failures.
SKETCHED_ADDRESSES = 12_288


def attack_hours(failed: DataFrame) -> DataFrame:
    """Small figures of every hour that can be added up: failures, and sketches of the addresses."""
    return (failed.groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("ip", 14).alias("addresses"),
                 F.expr(f"approx_top_k_accumulate(ip, {SKETCHED_ADDRESSES})").alias("busiest")))


def attack_spans(hours: DataFrame, spans: DataFrame, top: int = 20) -> DataFrame:
    """Failures, distinct and busiest addresses of every span (span_start, span_end), from ``attack_hours`` alone."""
    inside = (F.col("hour_start") >= F.col("span_start")) & (F.col("hour_start") < F.col("span_end"))
    merged = (hours.join(F.broadcast(spans.distinct()), inside).groupBy("span_start", "span_end")
              .agg(F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("distinct_ips"),
                   F.expr(f"approx_top_k_estimate(approx_top_k_combine(busiest, {SKETCHED_ADDRESSES}), {top})").alias("found")))
    return merged.select("span_start", "span_end", "lines", "distinct_ips", F.explode("found").alias("f")).select(
        "span_start", "span_end", "lines", "distinct_ips", F.col("f.item").alias("ip"), F.col("f.count").alias("failures"))
