"""Jobs over status dumps: pool table, active counts, saturation, parse failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.status import POOL_BLOCK
from fleetlens.operators import status as st
from fleetlens.plans.common import Tables, latest
from fleetlens.sources.sinks import with_day, write_batch


def _int_after_colon_sql(x: str) -> str:
    return (f"CASE WHEN strpos({x}, ':') > 0 THEN "
            f"try_cast(trim(substr({x}, strpos({x}, ':') + 1), ' ' || chr(9)) AS INTEGER) END")


# Header, size and active lines of the pool blocks of every dump, as aligned lists.
BLOCKS_SQL = f"""blocks AS (
  SELECT host, port, snapshot_ts,
         regexp_extract_all(value, '{POOL_BLOCK}', 1) AS h,
         regexp_extract_all(value, '{POOL_BLOCK}', 2) AS s,
         regexp_extract_all(value, '{POOL_BLOCK}', 3) AS a
  FROM status_files)"""

# One row per pool block of every dump (one all-null row for a dump without blocks).
POOL_ROWS_SQL = BLOCKS_SQL + f""",
pool_rows AS (
  SELECT host, port, snapshot_ts, split_part(h[i], ':', 1) AS pool,
         {_int_after_colon_sql('s[i]')} AS max_count,
         {_int_after_colon_sql('a[i]')} AS active_count
  FROM blocks, LATERAL (SELECT unnest(CASE WHEN len(h) = 0 THEN [NULL]
                                           ELSE range(1, len(h) + 1) END) AS i))"""

ACTIVE_VALUES_SQL = ("list_filter(list_transform(list_filter(string_split(value, chr(10)), "
                     "lambda l: starts_with(l, 'Active count')), "
                     f"lambda l: {_int_after_colon_sql('l')}), lambda v: v IS NOT NULL)")

POOL_STATUS_LOAD_SQL = f"WITH {POOL_ROWS_SQL} SELECT * FROM pool_rows"

ACTIVE_SUMMARY_SQL = f"""
WITH d AS (SELECT s.host, s.port, s.snapshot_ts, s.value, p.threshold, p.unmatched_line_triggers,
                  {ACTIVE_VALUES_SQL} AS vals
           FROM status_files s JOIN policy p USING (host) WHERE p.saturation = 'active_count')
SELECT DISTINCT host, port, snapshot_ts, coalesce(vals[-1], 0) AS last_active,
       coalesce(list_bool_or(list_transform(vals, lambda v: v > threshold)), false) AS over_limit,
       coalesce(list_bool_or(list_transform(vals, lambda v: v > threshold)), false)
       OR (coalesce(unmatched_line_triggers, false)
           AND len(list_filter(string_split(value, chr(10)),
                               lambda l: l <> '' AND NOT starts_with(l, 'Active count'))) > 0)
         AS triggered
FROM d"""

SATURATION_SCORE_SQL = f"""WITH {BLOCKS_SQL},
scored AS (
  SELECT b.host, b.port, b.snapshot_ts,
         CASE WHEN len(b.h) = 0 THEN 100
              ELSE len(list_filter(range(1, len(b.h) + 1), lambda i:
                     {_int_after_colon_sql('b.a[i]')} * p.factor > {_int_after_colon_sql('b.s[i]')}))
         END::INTEGER AS score
  FROM blocks b JOIN policy p USING (host) WHERE p.saturation = 'pool')
SELECT DISTINCT host, port, snapshot_ts, score, score > 0 AS due FROM scored"""

STATUS_PARSE_FAILURES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT s.host, s.port, s.snapshot_ts,
         CASE WHEN trim(regexp_replace(s.value, '\\s+', ' ', 'g')) = '' THEN 'empty'
              WHEN p.saturation = 'pool'
                   AND len(regexp_extract_all(s.value, '{POOL_BLOCK}', 1)) = 0 THEN 'no_pool'
              WHEN p.saturation = 'active_count' AND len({ACTIVE_VALUES_SQL}) = 0
                THEN 'no_active_count' END AS reason
  FROM status_files s JOIN policy p USING (host)
  WHERE p.saturation IN ('pool', 'active_count'))
WHERE reason IS NOT NULL"""

POOL_UTILIZATION_DAILY_SQL = f"""WITH {POOL_ROWS_SQL}
SELECT host, port, pool, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, count(*) AS dumps,
       max(active_count / max_count) AS max_ratio, avg(active_count / max_count) AS avg_ratio,
       max(active_count) AS max_active
FROM pool_rows WHERE pool IS NOT NULL AND max_count > 0 GROUP BY 1, 2, 3, 4"""

# Moment by default: the latest dump of the table.
LAST_STATUS_PER_NODE_SQL = f"""
SELECT host, port, snapshot_ts, length(value)::INTEGER AS chars,
       len(regexp_extract_all(value, '{POOL_BLOCK}', 1))::INTEGER AS pools
FROM status_files
WHERE snapshot_ts <= (SELECT max(snapshot_ts) FROM status_files)
QUALIFY row_number() OVER (PARTITION BY host, port ORDER BY snapshot_ts DESC) = 1"""


def pool_status_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool size and active count per pool block of every status dump."""
    return st.pool_status(Tables(spark, base_dir).status_files)


def write_pool_status(pools: DataFrame, path: str, batch: str) -> None:
    """Store the pools of one batch of status dumps, partitioned by day."""
    write_batch(with_day(pools, "snapshot_ts"), path, ["day"], batch)


def active_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return st.active_summary(t.status_files, t.policy)


def saturation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return st.saturation_score(t.status_files, t.policy)


def status_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return st.parse_failures(t.status_files, t.policy)


def pool_utilization_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.pool_utilization_daily(st.pool_status(Tables(spark, base_dir).status_files))


def last_status_per_node_at(spark: SparkSession, base_dir: str, as_of: dt.datetime) -> DataFrame:
    return st.last_status(Tables(spark, base_dir).status_files, as_of)


def last_status_per_node(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest dump per node as of the newest dump in the table."""
    dumps = Tables(spark, base_dir).status_files
    as_of = latest(dumps, "snapshot_ts") or dt.datetime(1970, 1, 1)
    return st.last_status(dumps, as_of)


# The (spark, base_dir) jobs of this module, for the command line.
JOBS = (
    "pool_status_load",
    "active_summary",
    "saturation_score",
    "status_parse_failures",
    "pool_utilization_daily",
    "last_status_per_node",
)
