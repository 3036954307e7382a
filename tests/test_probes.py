"""Probe and round jobs against their expected-result SQL, plus hand-made rounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, spark_rows
from fleetlens.operators import probes as pr
from fleetlens.plans import probes as plan
from fleetlens.schemas import POLICY, PROBES

CASES = [
    (plan.probe_table_merge, plan.PROBE_TABLE_MERGE_SQL),
    (plan.round_timeouts, plan.ROUND_TIMEOUTS_SQL),
    (plan.node_availability_daily, plan.NODE_AVAILABILITY_DAILY_SQL),
    (plan.timeout_streaks, plan.TIMEOUT_STREAKS_SQL),
    (plan.outcome_mix_hourly, plan.OUTCOME_MIX_HOURLY_SQL),
    (plan.probe_enrichment, plan.PROBE_ENRICHMENT_SQL),
    (plan.unregistered_or_unwatched_probes, plan.UNREGISTERED_OR_UNWATCHED_PROBES_SQL),
    (plan.probe_kind_assignment, plan.PROBE_KIND_ASSIGNMENT_SQL),
    (plan.late_probe_report, plan.LATE_PROBE_REPORT_SQL),
    (plan.confirmed_down, plan.CONFIRMED_DOWN_SQL),
    (plan.probe_log_load, plan.PROBE_LOG_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_expected_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_render_then_parse_round_trip(spark, sf_dir):
    probes = pr.unique_attempts(spark.read.schema(PROBES).parquet(f"{sf_dir}/probes.parquet"))
    probes = probes.where(F.col("outcome") != "Exception")
    lines = pr.render_log(probes).join(probes.select("round_id", "attempt", "ts", "outcome",
                                                     "duration_ms"), ["round_id", "attempt"])
    parsed = plan.plog.parse_probe_log(lines.select("host", F.lit("p").alias("path"),
                                                    F.col("line").alias("value"),
                                                    "round_id", "attempt")
                                       .withColumnRenamed("value", "value"))
    assert parsed.count() == probes.count()
    back = (lines.select("line", "ts", "outcome", "duration_ms")
            .join(parsed.select("line", F.col("ts").alias("ts2"), F.col("outcome").alias("o2"),
                                F.col("duration_ms").alias("d2")), "line"))
    bad = back.where(~(F.col("ts").eqNullSafe(F.col("ts2")) & (F.col("outcome") == F.col("o2"))
                       & F.col("duration_ms").eqNullSafe(F.col("d2"))))
    assert bad.count() == 0


def test_round_policy_rules(spark):
    t0 = dt.datetime(2026, 5, 4, 10, 0, 0)
    s = dt.timedelta(seconds=6)

    def att(rid, n, outcome):
        return ("h", 9000, "api", rid, n, t0 + n * s, outcome, 1.0, None, t0)

    rows = [att(1, 1, "ReadTimeout"), att(1, 2, "ReadTimeout"), att(1, 2, "ReadTimeout"),
            att(2, 1, "ReadTimeout"), att(2, 2, "ok"),
            att(3, 1, "ReadTimeout"), att(3, 2, "ConnectionError")]
    probes = spark.createDataFrame(rows, PROBES)

    def policy(counted):
        return spark.createDataFrame([("h", 2, 2, counted, "none", None, None, False, False, False,
                                       None, 6, "a@example.com", "b@example.com")], POLICY)

    due = {r.round_id for r in pr.rounds(probes, policy(["ReadTimeout"])).where("due").collect()}
    assert due == {1}
    due = {r.round_id for r in pr.rounds(probes, policy(["ReadTimeout", "ConnectionError"]))
           .where("due").collect()}
    assert due == {1, 3}
    one = {r.round_id: (r.attempts, r.counted) for r in pr.rounds(probes, policy(["ReadTimeout"]))
           .collect()}
    assert one[1] == (2, 2)


def _shuffled_rows(df) -> int:
    """Rows that the shuffles of ``df`` write when it runs."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
        plans, total = [df._jdf.queryExecution().executedPlan()], 0
        while plans:
            plan = plans.pop()
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
            if plan.nodeName() == "Exchange":
                total += plan.metrics().apply("shuffleRecordsWritten").value()
        return total
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _attempts(spark, numbers, n_rounds=1):
    t0 = dt.datetime(2026, 5, 4, 10, 0, 0)
    rows = [("h", 9000, "api", r, n, t0, "ok" if n == 1 else "ReadTimeout", 1.0, None, t0) for r in range(n_rounds) for n in numbers]
    return spark.createDataFrame(rows, PROBES)


def _policy(spark):
    return spark.createDataFrame([("h", 2, 2, ["ReadTimeout"], "none", None, None, False, False, False,
                                   None, 6, "a@example.com", "b@example.com")], POLICY)


def test_rounds_move_once_and_not_by_attempt(spark):
    # A round that two tasks hold in part moves as two rows.
    assert 50 <= _shuffled_rows(pr.rounds(_attempts(spark, [1, 2, 3, 3], 50), _policy(spark))) < 100
    # The day's row of each task moves too.
    assert _shuffled_rows(pr.node_availability_daily(_attempts(spark, [1, 2, 3, 3], 50))) < 120


def test_every_attempt_number_counts_once(spark):
    numbers = [-1, 0, 1, 63, 64, 65, 127, 1000]
    probes = _attempts(spark, [*numbers, *numbers])
    row = pr.rounds(probes, _policy(spark)).first()
    assert (row.attempts, row.counted, row.due) == (8, 7, True)
    row = pr.node_availability_daily(probes).first()
    assert (row.attempts, row.ok, row.rounds) == (8, 1, 1)
