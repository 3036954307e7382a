"""Jobs over bastion auth logs: failed logins, offenders, bans, attacker views.

Expected-result SQL (DuckDB dialect, tables as views) states what each exact job
returns; the tests compare the jobs with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import security as sec
from fleetlens.plans.common import Tables, latest
from fleetlens.session import fresh_path, prepare
from fleetlens.sources.sinks import with_day, write_batch

# Failed SSH password lines with their UTC time (year 2026) and address.
FAILED_LINES_SQL = r"""
failed AS (
  SELECT host,
         timezone('UTC', try_strptime(
           '2026 ' || regexp_extract(value, '^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})', 1)
           || ' ' || lpad(regexp_extract(value, '^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})', 2), 2, '0')
           || ' ' || regexp_extract(value, '^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})', 3),
           '%Y %b %d %H:%M:%S')) AS ts,
         list_filter(regexp_split_to_array(value, '\s+'), lambda x: x <> '')[-4] AS ip,
         regexp_matches(value, 'Failed password.*for invalid user ') AS invalid_user,
         CASE WHEN regexp_matches(value, 'Failed password.*for invalid user ')
              THEN regexp_extract(value, 'Failed password.*?for invalid user (\S+)', 1)
              ELSE regexp_extract(value, 'Failed password.*?for (\S+)', 1) END AS "user"
  FROM auth_log
  WHERE contains(value, 'Failed password') AND contains(value, 'ssh2')
)"""

AUTH_LOG_LOAD_SQL = "WITH" + FAILED_LINES_SQL + """
SELECT host, ts, ip, "user", invalid_user FROM failed"""

FAILED_LOGIN_COUNTS_SQL = "WITH" + FAILED_LINES_SQL + """
SELECT date_trunc('hour', ts) AS hour_start, ip, count(*) AS failures,
       count(DISTINCT host) AS hosts
FROM failed GROUP BY 1, 2"""

# Scan moment by default: ten minutes into the latest hour in which some
# address crossed the limit (the latest scan that found offenders), else ten
# minutes after the latest failed line.
BAN_REPORT_SQL = "WITH" + FAILED_LINES_SQL + """,
hourly AS (SELECT date_trunc('hour', ts) AS h, ip, count(*) AS n FROM failed GROUP BY 1, 2),
scan AS (SELECT coalesce((SELECT max(h) FROM hourly WHERE n > 8),
                         (SELECT date_trunc('hour', max(ts)) FROM failed)) AS h)
SELECT scan.h AS hour_start, f.ip, count(*) AS failures,
       NOT EXISTS (SELECT 1 FROM bans b WHERE b.ip = f.ip) AS new_ban
FROM failed f, scan
WHERE f.ts >= scan.h AND f.ts < scan.h + INTERVAL 1 HOUR
GROUP BY scan.h, f.ip HAVING count(*) > 8"""

BASTION_OFFENDERS_SQL = "WITH" + FAILED_LINES_SQL + """
SELECT host, date_trunc('hour', ts) AS hour_start, ip, count(*) AS failures
FROM failed GROUP BY 1, 2, 3 HAVING count(*) > 8"""

BAN_GAPS_SQL = "WITH" + FAILED_LINES_SQL + """,
hourly AS (SELECT date_trunc('hour', ts) AS hour_start, ip, count(*) AS failures
           FROM failed GROUP BY 1, 2)
SELECT ip, min(hour_start) FILTER (WHERE failures > 8) AS first_hour,
       count(*) FILTER (WHERE failures > 8) AS offense_hours,
       max(failures) FILTER (WHERE failures > 8) AS max_failures,
       sum(failures)::BIGINT AS total_failures
FROM hourly
WHERE ip NOT IN (SELECT ip FROM bans)
GROUP BY ip HAVING count(*) FILTER (WHERE failures > 8) > 0"""

ATTACKER_PROFILE_SQL = "WITH" + FAILED_LINES_SQL + """
SELECT ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS failures,
       count(DISTINCT host) AS hosts, count(DISTINCT "user") AS users,
       avg(invalid_user::DOUBLE) AS invalid_share
FROM failed GROUP BY ip"""

ATTACKED_USER_NAMES_SQL = "WITH" + FAILED_LINES_SQL + """,
per AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, "user", count(*) AS tries FROM failed GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, "user", tries FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY tries DESC, "user") AS rank
  FROM per) WHERE rank <= 10"""

BASTION_DAILY_SUMMARY_SQL = r"""
SELECT host,
       CAST(try_strptime(
           '2026 ' || regexp_extract(value, '^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})', 1)
           || ' ' || lpad(regexp_extract(value, '^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})', 2), 2, '0')
           || ' ' || regexp_extract(value, '^([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})', 3),
           '%Y %b %d %H:%M:%S') AS DATE) AS day,
       CASE WHEN contains(value, 'Failed password') AND contains(value, 'ssh2') THEN 'failed'
            WHEN contains(value, 'Accepted ') THEN 'accepted'
            WHEN contains(value, 'Connection closed by') OR contains(value, 'Received disconnect from')
              THEN 'closed'
            ELSE 'other' END AS kind,
       count(*) AS lines
FROM auth_log GROUP BY 1, 2, 3"""


def auth_log_load(spark: SparkSession, base_dir: str, year: int = sec.DEFAULT_YEAR) -> DataFrame:
    """Failed SSH password attempts: host, ts, ip, user, invalid_user."""
    return sec.failed_logins(Tables(spark, base_dir).auth_log, year)


def write_failed_logins(failed: DataFrame, path: str, batch: str) -> None:
    """Store the failed logins of one batch of log lines, partitioned by day."""
    write_batch(with_day(failed, "ts"), path, ["day"], batch)


def failed_login_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures and distinct bastions per address and hour, over the whole history."""
    return sec.failed_login_counts(auth_log_load(spark, base_dir))


def ban_report_at(spark: SparkSession, base_dir: str, as_of: dt.datetime,
                  year: int = sec.DEFAULT_YEAR, limit: int = sec.BAN_LIMIT) -> DataFrame:
    t = Tables(spark, base_dir)
    return sec.ban_report(sec.failed_logins(t.auth_log, year), t.bans, as_of, limit)


def ban_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest ban scan that found offenders.

    The scan moment is ten minutes into the latest hour in which some address
    crossed the limit (or, when none ever did, ten minutes after the latest
    failed line); the scan itself reads the whole log.
    """
    failed = auth_log_load(spark, base_dir)
    counts = sec.failed_login_counts(failed)
    hour = latest(counts.where(F.col("failures") > sec.BAN_LIMIT), "hour_start")
    if hour is None:
        last = latest(failed, "ts") or dt.datetime(1970, 1, 1)
        hour = last.replace(minute=0, second=0, microsecond=0)
    return ban_report_at(spark, base_dir, hour + dt.timedelta(minutes=10))


def record_ban_scan(report: DataFrame, log_path: str, new_bans_path: str, batch: str) -> None:
    """A log row for every offender of a scan, banned or not; new bans to their own table."""
    write_batch(report.withColumn("day", F.to_date("hour_start")), log_path, ["day"], batch)
    write_batch(report.where(F.col("new_ban")).select("ip", "hour_start", "failures"), new_bans_path, [], batch)


def bastion_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.bastion_offenders(auth_log_load(spark, base_dir))


def ban_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sec.ban_gaps(sec.failed_login_counts(sec.failed_logins(t.auth_log)), t.bans)


def network_bans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses over the failure limit, and whether a ban of them or of their network is in force."""
    t = Tables(spark, base_dir)
    return sec.network_bans(sec.failed_login_counts(sec.failed_logins(t.auth_log)), t.bans, t.ban_nets)


def store_attack_hours(spark: SparkSession, base_dir: str, path: str) -> None:
    """Store each hour's attack figures; later questions about any span need only these."""
    sec.attack_hours(sec.failed_logins(Tables(spark, base_dir).auth_log).where("ts is not null")).write.mode("overwrite").parquet(path)


def attack_span_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every day with an attack, the figures of the seven days that end with it."""
    prepare(spark)
    path = fresh_path(spark, "attack-hours")
    store_attack_hours(spark, base_dir, path)
    hours = spark.read.parquet(path)
    end = F.date_trunc("day", "hour_start") + F.expr("INTERVAL 1 DAY")
    return sec.attack_spans(hours, hours.select((end - F.expr("INTERVAL 7 DAYS")).alias("span_start"), end.alias("span_end")))


def attacker_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.attacker_profile(auth_log_load(spark, base_dir))


def attacked_user_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.attacked_user_names(auth_log_load(spark, base_dir))


def distinct_attackers_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.distinct_attackers_hourly(auth_log_load(spark, base_dir))


def heavy_hitter_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.heavy_hitter_addresses(auth_log_load(spark, base_dir))


def bastion_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.bastion_daily_summary(Tables(spark, base_dir).auth_log)


BREACH_SUSPECTS_SQL = "WITH" + FAILED_LINES_SQL + r""",
logins AS (
  SELECT row_number() OVER () AS id, host, "user", ip, timezone('UTC', try_strptime(
           '2026 ' || t[1] || ' ' || lpad(t[2], 2, '0') || ' ' || t[3], '%Y %b %d %H:%M:%S')) AS ts
  FROM (SELECT host, regexp_extract(value, '^.* from (\S+)', 1) AS ip,
               nullif(regexp_extract(value, 'Accepted.*? for (\S+)', 1), '') AS "user",
               string_split_regex(value, '\s+') AS t
        FROM auth_log WHERE contains(value, 'Accepted ') AND contains(value, ' from ')
                        AND NOT (contains(value, 'Failed password') AND contains(value, 'ssh2')))),
hourly AS (
  SELECT l.id, date_trunc('hour', f.ts) AS h, count(*) AS n, max(f.ts) AS last
  FROM logins l JOIN failed f ON f.ip = l.ip AND f.ts < l.ts GROUP BY 1, 2)
SELECT any_value(l.host) AS host, any_value(l.ts) AS ts, any_value(l."user") AS "user", any_value(l.ip) AS ip,
       sum(h.n)::BIGINT AS failures, max(h.last) AS last_failure
FROM logins l JOIN hourly h ON h.id = l.id GROUP BY l.id HAVING max(h.n) > 8"""


def breach_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that worked from addresses that had been guessing passwords."""
    return sec.breach_suspects(Tables(spark, base_dir).auth_log)


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = (
    "auth_log_load",
    "failed_login_counts",
    "ban_report",
    "bastion_offenders",
    "ban_gaps",
    "attacker_profile",
    "attacked_user_names",
    "distinct_attackers_hourly",
    "heavy_hitter_addresses",
    "bastion_daily_summary",
    "breach_suspects",
    "network_bans",
    "attack_span_figures",
)
