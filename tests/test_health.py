"""Daily host health: the Spark job against SQL plus a plain loop for the deploy-flag walk."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from conftest import assert_same, duck
from test_folds import _walk
from fleetlens.operators import health as hl
from fleetlens.plans import health
from fleetlens.schemas import POLICY, PROBES

T0 = dt.datetime(2026, 5, 4, 23, 59, 0)


def _with_expected_stale(con) -> None:
    limits = dict(con.execute("SELECT host, stale_limit_s FROM policy WHERE deploy_gate").fetchall())
    rows = []
    for host, limit in limits.items():
        reads = con.execute(
            "SELECT timezone('UTC', ts), value FROM flag_reads WHERE flag = 'deploy' AND host = ?",
            [host]).fetchall()
        rows += [(host, a) for a, _ in _walk(reads, limit)]
    alerts = pd.DataFrame(rows, columns=["host", "alert_ts"]).astype({"alert_ts": "datetime64[us]"})
    con.register("stale_deploy_alerts", alerts)


def test_matches_expected(spark, sf_dir):
    con = duck(sf_dir)
    _with_expected_stale(con)
    got = health.host_health_daily(spark, sf_dir)
    assert assert_same(got, con, health.HOST_HEALTH_DAILY_SQL) > 0
    assert got.where(F.col("stale_deploy_alerts") > 0).count() > 0
    assert got.where(F.col("restarts") > 0).count() > 0


def test_odd_rows(spark, odd_dir):
    con = duck(odd_dir)
    _with_expected_stale(con)
    assert_same(health.host_health_daily(spark, odd_dir), con, health.HOST_HEALTH_DAILY_SQL)


def test_hand_rows(spark):
    def probe(host, rnd, attempt, minutes, outcome):
        return (host, 80, "api", rnd, attempt, T0 + dt.timedelta(minutes=minutes), outcome,
                1.0, None, T0)
    rows = [
        # A round that starts before midnight and ends after it counts on its first day.
        probe("h1", 1, 1, 0, "ReadTimeout"), probe("h1", 1, 2, 2, "ReadTimeout"),
        probe("h1", 1, 2, 2, "ReadTimeout"),  # a replayed copy
        probe("h1", 2, 1, 5, "ok"),
        # A host without a policy keeps its rounds but has none due.
        probe("nopolicy", 7, 1, 5, "ReadTimeout"), probe("nopolicy", 7, 2, 6, "ReadTimeout"),
    ]
    probes = spark.createDataFrame(rows, PROBES)
    policy = spark.createDataFrame(
        [("h1", 2, 2, ["ReadTimeout"], "none", None, None, False, False, False, None, 6,
          "ops@example.com", "a@example.com")], POLICY)
    restarts = spark.createDataFrame(
        [("h1", T0 + dt.timedelta(minutes=3), 3, True), ("h2", T0, 1, False)],
        "host string, restart_ts timestamp, attempts_used int, gave_up boolean")
    stale = spark.createDataFrame([("h2", T0 + dt.timedelta(days=1))],
                                  "host string, alert_ts timestamp")
    out = hl.host_health_daily(hl.probe_days(probes, policy), hl.restart_days(restarts),
                               hl.stale_days(stale))
    got = sorted(tuple(r) for r in out.collect())
    d0, d1 = T0.date(), T0.date() + dt.timedelta(days=1)
    assert got == [
        ("h1", d0, 1, 2, 0, 0.0, 1, 0, 0, 0),
        ("h1", d1, 1, 1, 1, 1.0, 0, 1, 1, 0),
        ("h2", d0, 0, 0, 0, None, 0, 1, 0, 0),
        ("h2", d1, 0, 0, 0, None, 0, 0, 0, 1),
        ("nopolicy", d1, 1, 2, 0, 0.0, 0, 0, 0, 0),
    ]
