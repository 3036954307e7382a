"""History reports on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import history

T0 = dt.datetime(2026, 5, 4, 23, 30)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_errors_that_differ_in_numbers_or_traces_are_one_kind(spark):
    errors = ["port 9001 refused\n  at line 3", "port 80 refused", "port 80 refused", "Port 80 refused", "\nlost", "", None]
    made = [("h", i % 2, i, 1, at(i), "Exception", e) for i, e in enumerate(errors)]
    probes = spark.createDataFrame(made + made[2:3],
                                   "host string, port int, round_id long, attempt int, ts timestamp, outcome string, error string")
    got = rows(history.error_catalogue(probes), "kind", "attempts", "nodes")
    assert got == [("", 2, 2), ("Port # refused", 1, 1), ("port # refused", 3, 2)]


def test_days_are_held_against_the_week_before_only(spark):
    days = {0: [10.0], 1: [20.0, 40.0], 3: [31.0], 9: [100.0], 20: [1.0]}
    made = [("h", 1, 100 * d + i, 1, at(1440 * d), "ok", ms) for d, all_ms in days.items() for i, ms in enumerate(all_ms)]
    probes = spark.createDataFrame(made + made[:1] + [("h", 1, 7, 1, at(0), "ok", float("nan")), ("h", 1, 8, 1, at(0), "ok", None)],
                                   "host string, port int, round_id long, attempt int, ts timestamp, outcome string, duration_ms double")
    got = [tuple(r) for r in history.latency_drift(probes).orderBy("day").select("n", "median_ms", "usual_ms", "slower").collect()]
    assert got == [(1, 10.0, None, None), (2, 30.0, 10.0, True), (1, 31.0, 20.0, True), (1, 100.0, 31.0, True), (1, 1.0, None, None)]


def test_restarts_between_rounds(spark):
    rounds = spark.createDataFrame([("h", 1, i, at(m), due) for i, (m, due) in enumerate(
        [(0, True), (10, True), (20, False), (3000, True), (3010, True)])], "host string, port int, round_id long, round_ts timestamp, due boolean")
    # At the first round (too early), at the third (counts), and long before the fourth.
    tries = spark.createDataFrame([("h", 1, at(m)) for m in (0, 20, 20, 2000)], "host string, port int, ts timestamp")
    got = rows(history.restart_effect(rounds, tries), "restarted", "cases", "still_due", "still_due_share")
    assert got == [(False, 2, 2, 1.0), (True, 1, 0, 0.0)]
