"""Hand-made rows for the rules' edge cases (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators import hosts as hs
from fleetlens.operators import probelog as plog
from fleetlens.operators import probes as pr
from fleetlens.operators import sessions as ss
from fleetlens.schemas import (DB_SESSIONS, HOST_LINES, INGEST_ROWS, NODES, POLICY, PROBE_LOG,
                               PROBES)

T0 = dt.datetime(2026, 5, 4, 11, 0, 0)


def sec(n: float) -> dt.timedelta:
    return dt.timedelta(seconds=n)


def policy(spark, host, saturation="none", threshold=None, factor=None, unmatched=False):
    return spark.createDataFrame([(host, 2, 2, ["ReadTimeout"], saturation, threshold, factor,
                                   unmatched, False, False, None, 6, "o@example.com",
                                   "g@example.com")], POLICY)


def test_stuck_session_states_and_ages(spark):
    snap = T0
    rows = [(snap, "db", 1, "u", "idle", snap - sec(61), "q"),
            (snap, "db", 2, "u", "idle in transaction", snap - sec(61), "q"),
            (snap, "db", 3, "u", "idle in transaction (aborted)", snap - sec(61), "q"),
            (snap, "db", 4, "u", "idle in transaction", snap - sec(60), "q"),
            (snap, "db", 5, "u", "idle in transaction", None, "q"),
            (snap, "db", 6, "u", None, snap - sec(100), "q"),
            (snap - sec(30), "db", 7, "u", "idle in transaction", snap - sec(500), "q")]
    df = spark.createDataFrame(rows, DB_SESSIONS)
    got = sorted(r.pid for r in ss.stuck_sessions(df, snap + sec(5)).collect())
    assert got == [2, 3]


def test_ingest_window_is_open_at_start(spark):
    rows = [(1, T0 - dt.timedelta(minutes=5), "app", "paid", 1.0),
            (2, T0 - dt.timedelta(minutes=5) + dt.timedelta(microseconds=1), "app", "paid", 1.0),
            (3, T0, "app", "paid", 1.0), (4, None, "app", "paid", 1.0),
            (5, T0 + sec(1), "app", "paid", 1.0)]
    df = spark.createDataFrame(rows, INGEST_ROWS)
    assert ss.ingest_pulse(df, T0).first().n == 2
    assert ss.ingest_pulse(df, T0 - dt.timedelta(days=1)).first().n == 0


def _pool(name, size, active):
    header = f"{name} execution pool:"
    return f"{header}\n{'~' * len(header)}\nPool size: {size}\nActive count: {active}\n"


def _probe(rid, n, ts, outcome, host="h", port=1, kind="api"):
    return (host, port, kind, rid, n, ts, outcome, 1.0, None, ts)


def test_second_check_decides(spark):
    rows = [_probe(1, 1, T0, "ConnectionError", kind="tcp"), _probe(1, 2, T0 + sec(6), "ok", kind="tcp"),
            _probe(2, 1, T0, "ok", kind="tcp"), _probe(2, 2, T0 + sec(6), "ConnectionError", kind="tcp"),
            _probe(2, 2, T0 + sec(6), "ConnectionError", kind="tcp")]
    got = [(r.round_id, r.first_outcome, r.outcome) for r in
           pr.confirmed_down(spark.createDataFrame(rows, PROBES)).collect()]
    assert got == [(2, "ok", "ConnectionError")]


def _nodes(spark):
    return spark.createDataFrame([("h", 9000, "n9000", "/srv", None, "api", True),
                                  ("h", 9001, "n9001", "/srv", None, "api", True),
                                  ("h", 9002, "n9002", "/srv", None, "api", False)], NODES)


def test_listening_port_is_parsed(spark):
    lines = [("h", T0, "netstat", 1, "tcp  0  0 0.0.0.0:19000   0.0.0.0:*   LISTEN   1/java"),
             ("h", T0, "netstat", 2, "tcp  0  0 10.0.0.1:22  10.0.0.9:9001  ESTABLISHED 2/sshd"),
             ("h", T0 + sec(60), "netstat", 1, "tcp6 0 0 :::9000   :::*   LISTEN   1/java")]
    got = {(r.ts, r.port): r.up for r in
           hs.listening_ports(spark.createDataFrame(lines, HOST_LINES), _nodes(spark)).collect()}
    assert got == {(T0, 9000): False, (T0, 9001): False,
                   (T0 + sec(60), 9000): True, (T0 + sec(60), 9001): False}


def test_missing_process_needs_exact_port(spark):
    ps = "deploy  10  1  0 10:00 ?  00:01:00 /usr/bin/java -Dhttp.port={} -jar app.jar"
    lines = [("h", T0, "ps", 1, ps.format(19000)), ("h", T0, "ps", 2, ps.format(9001)),
             ("h", T0, "ps", 3, "root 11 2 0 10:00 pts/0 00:00:00 grep -Dhttp.port=9000 java")]
    procs = hs.process_rows(spark.createDataFrame(lines, HOST_LINES))
    got = [(r.port, r.name) for r in hs.missing_processes(procs, _nodes(spark)).collect()]
    assert got == [(9000, "n9000")]
    assert hs.process_counts(procs).first().matches == 2


def test_probe_line_layouts(spark):
    lines = ["2026-05-04 10:16:24.866656  infoAPI check: ok 41.219409",
             "2026-05-04 10:16:25  info  API check: ok response ms: 98.5",
             "2026-05-04 10:16:26.5 error ReadTimeout check: timed out (read timeout=5.002) 5003.05ms",
             "2026-05-04 10:16:27infoAPI check: ok87.6",
             "2026-05-04 10:16:28  error  ConnectionError check: refused (port 9004)",
             "2026-05-04 10:16:29  debug  timeouts: 1", "", "  "]
    df = spark.createDataFrame([("h", "/log", v) for v in lines], PROBE_LOG)
    got = [(r.ts, r.level, r.outcome, r.duration_ms)
           for r in plog.parse_probe_log(df).orderBy("ts").collect()]
    d = dt.datetime(2026, 5, 4, 10, 16)
    assert got == [(d + sec(24.866656), "info", "ok", 41.219409),
                   (d + sec(25), "info", "ok", 98.5),
                   (d + sec(26.5), "error", "ReadTimeout", 5003.05),
                   (d + sec(27), "info", "ok", 87.6),
                   (d + sec(28), "error", "ConnectionError", None)]
    assert plog.quarantine(df).count() == 2


def test_streaks_need_three_in_a_row(spark):
    flags = [True, True, True, False, True, True, False, True, True, True, True]
    rows = [("h", 1, i, T0 + dt.timedelta(hours=7 * i), f) for i, f in enumerate(flags)]
    df = spark.createDataFrame(rows, "host string, port int, round_id long, round_ts timestamp, due boolean")
    got = sorted((r.first_round_id, r.rounds) for r in pr.timeout_streaks(df).collect())
    assert got == [(0, 3), (7, 4)]


def test_every_layout_reads_back(spark):
    from fleetlens.functions.probelog import LAYOUTS
    rows = [_probe(1, 1, T0 + dt.timedelta(microseconds=250), "ok"),
            _probe(1, 2, T0 + sec(6), "ReadTimeout"),
            ("h", 1, "api", 2, 1, T0 + sec(60), "ConnectionError", None, "refused\\nagain", T0)]
    attempts = spark.createDataFrame(rows, PROBES).withColumn(
        "error", F.when(F.col("outcome") == "ReadTimeout", F.lit("Read timed out. (read timeout=5.002)"))
        .otherwise(F.col("error")))
    want = {(r.round_id, r.attempt): (r.ts, r.outcome, r.duration_ms) for r in attempts.collect()}
    for layout in LAYOUTS:
        lines = pr.render_log(attempts, layout).select(
            "round_id", "attempt", F.lit("h").alias("host"), F.lit("/log").alias("path"),
            F.col("line").alias("value"))
        parsed = plog.parse_probe_log(lines.select("host", "path", "value"))
        got = {(r.ts, r.outcome, r.duration_ms) for r in parsed.collect()}
        expect = {(t, o, None if layout == "e" else d) for t, o, d in want.values()}
        assert got == expect, layout


def test_classify_probe(spark):
    from fleetlens.functions.probelog import classify_probe
    df = spark.createDataFrame([(None,), ("ReadTimeout",), ("ConnectTimeout",), ("ConnectionError",),
                                ("TooManyRedirects",), ("ValueError",)], "c string")
    got = [r.o for r in df.select(classify_probe(F.col("c")).alias("o")).collect()]
    assert got == ["ok", "ReadTimeout", "ConnectionError", "ConnectionError", "RequestException",
                   "Exception"]


def test_merge_upserts_and_replay_writes_nothing(spark):
    import glob
    import tempfile

    from fleetlens.plans.probes import merge_probes
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "probes")
    day2 = T0 + dt.timedelta(days=1)
    first = spark.createDataFrame([_probe(1, 1, T0, "ok"), _probe(1, 2, T0 + sec(6), "ok"),
                                   _probe(2, 1, day2, "ok")], PROBES)
    merge_probes(spark, first, target)
    files = sorted(glob.glob(f"{target}/day=*/*.parquet"))
    merge_probes(spark, first, target)
    assert sorted(glob.glob(f"{target}/day=*/*.parquet")) == files
    update = spark.createDataFrame([_probe(1, 2, T0 + sec(6), "ReadTimeout"),
                                    _probe(3, 1, T0 + sec(60), "ok")], PROBES)
    merge_probes(spark, update, target)
    got = {(r.round_id, r.attempt): r.outcome for r in spark.read.parquet(target).collect()}
    assert got == {(1, 1): "ok", (1, 2): "ReadTimeout", (2, 1): "ok", (3, 1): "ok"}
    # The untouched day keeps its files.
    assert glob.glob(f"{target}/day=2026-05-05/*.parquet") == [
        f for f in files if "day=2026-05-05" in f]
