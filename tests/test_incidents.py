"""Incidents, deploy impact, ingest baseline, login suspects, restart audit and alert digest on small rows."""

from __future__ import annotations

import datetime as dt
import random

from fleetlens.operators import flags, probes, security, sessions
from fleetlens.sources.rawfiles import load_raw_files, read_dumps

T0 = dt.datetime(2026, 5, 4, 23, 50)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_incidents_join_rounds_up_to_the_gap(spark):
    times = [(1, 0), (2, 900), (1, 1800), (1, 2701), (1, 90_000)]
    due = spark.createDataFrame([("h", p, at(s)) for p, s in times], "host string, port int, round_ts timestamp")
    nodes = spark.createDataFrame([("h", 1, True), ("h", 2, True), ("h", 3, False)], "host string, port int, watched boolean")
    got = rows(probes.host_incidents(due, nodes), "start_ts", "end_ts", "rounds", "nodes", "watched_nodes")
    assert got == [(at(0), at(1800), 3, 2, 2), (at(2701), at(2701), 1, 1, 2), (at(90_000), at(90_000), 1, 1, 2)]


def test_deploy_impact_edges_and_copies(spark):
    episodes = spark.createDataFrame([("h", at(1000), at(2000)), ("h", at(50_000), at(50_100)), ("h", at(90_000), None)],
                                     "host string, start_ts timestamp, end_ts timestamp")
    tries = [(99, "ok"), (100, "ok"), (100, "ok"), (999, "ok"), (1000, "ReadTimeout"), (2000, "ok"), (2899, "ReadTimeout"), (2900, "ok")]
    ids = {s: i for i, s in enumerate(sorted({s for s, _ in tries}))}
    seen = spark.createDataFrame([("h", ids[s], 1, at(s), o) for s, o in tries],
                                 "host string, round_id long, attempt int, ts timestamp, outcome string")
    got = rows(flags.deploy_impact(episodes, seen), "start_ts", "before_attempts", "before_ok", "after_attempts", "after_ok", "worse")
    assert got == [(at(1000), 2, 2, 2, 1, True), (at(50_000), 0, 0, 0, 0, None)]


def test_ingest_baseline_leaves_the_hour_itself_out(spark):
    day = dt.datetime(2026, 5, 4, 10)
    made = [("a", day + dt.timedelta(days=d, minutes=m)) for d, n in enumerate([4, 6, 1, 9]) for m in range(n)] + [("b", day), ("c", None)]
    orders = spark.createDataFrame(made, "source string, created_dt timestamp")
    df = sessions.ingest_baseline(orders)
    assert df.count() == 2 * 73
    assert rows(df.where("source = 'a' and orders > 0"), "orders", "expected", "low") == [
        (1, 6.0, True), (4, 6.0, False), (6, 4.0, False), (9, 4.0, False)]
    assert sessions.ingest_baseline(orders.where("source = 'c'")).count() == 0


def test_breach_needs_a_bad_hour_strictly_before(spark):
    # Log lines made up for this test.
    def failed(hms, ip):
        return ("b1", f"May  4 {hms} b1 sshd[1]: Failed password for root from {ip} port 1 ssh2")

    def login(hms, ip):
        return ("b2", f"May  4 {hms} b2 sshd[1]: Accepted password for ann from {ip} port 1 ssh2")

    lines = ([failed(f"10:00:{s:02d}", "192.0.2.1") for s in range(9)] + [failed("11:00:00", "192.0.2.1")]
             + [failed("10:59:59", "192.0.2.2")] * 5 + [failed("11:00:00", "192.0.2.2")] * 5
             + [login("10:00:08", "192.0.2.1"), login("10:00:09", "192.0.2.1"), login("12:00:00", "192.0.2.1"),
                login("12:00:00", "192.0.2.2"), login("12:00:00", "192.0.2.3")])
    got = rows(security.breach_suspects(spark.createDataFrame(lines, "host string, value string")),
               "host", "ts", "user", "ip", "failures", "last_failure")
    d = dt.datetime(2026, 5, 4)
    assert got == [("b2", d.replace(hour=10, second=9), "ann", "192.0.2.1", 9, d.replace(hour=10, second=8)),
                   ("b2", d.replace(hour=12), "ann", "192.0.2.1", 10, d.replace(hour=11))]


def test_raw_files_keep_every_character(spark, tmp_path):
    for name, content in {"probe_log/host=a%2Fb/path=%2Fvar%2Fx+y.log/1.txt": "one\r\n\n two ", "auth_log/host=b/1.txt": "é\n",
                          "status_files/host=a+b/port=80/snapshot_ts=2026-05-04 10%3A00%3A00.5/1.txt": "",
                          "status_files/host=a+b/port=81/snapshot_ts=2026-05-04 10%3A00%3A00/1.txt": "x\n\n"}.items():
        file = tmp_path / name
        file.parent.mkdir(parents=True)
        file.write_bytes(content.encode())
    ten = dt.datetime(2026, 5, 4, 10)
    log = ("probe_log", "a/b", "/var/x+y.log", None, None)
    assert rows(load_raw_files(spark, str(tmp_path)), "*") == sorted([
        (*log, "one\r"), (*log, ""), (*log, " two "), ("auth_log", "b", None, None, None, "é"),
        ("status_files", "a+b", None, 80, ten.replace(microsecond=500_000), ""), ("status_files", "a+b", None, 81, ten, "x\n\n")], key=repr)


def test_dumps_are_read_by_spark_alone_with_empty_ones(spark, tmp_path):
    # Made-up dumps; a file of two bytes that are no text keeps its place.
    for n, text in enumerate([b"", b"pool 1\n", b"", b"\xff!", "\u00e4 +%".encode()]):
        place = tmp_path / f"host=a%2Fb+{n % 2}" / "port=80" / f"snapshot_ts=2026-05-04 10%3A00%3A0{n}"
        place.mkdir(parents=True)
        (place / "1.txt").write_bytes(text)
    dumps = read_dumps(spark, str(tmp_path))
    assert "RDD" not in dumps._jdf.queryExecution().optimizedPlan().toString()
    found = dumps.selectExpr("host", "port", "second(snapshot_ts) AS s", "value").orderBy("s").collect()
    assert [tuple(r) for r in found] == [("a/b+0", 80, 0, ""), ("a/b+1", 80, 1, "pool 1\n"), ("a/b+0", 80, 2, ""),
                                         ("a/b+1", 80, 3, "\ufffd!"), ("a/b+0", 80, 4, "\u00e4 +%")]
