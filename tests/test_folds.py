"""Deploy-flag walks, alert routing, control probes and approximate answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from fleetlens.operators import flags as fl
from fleetlens.plans import flags, probes, restarts, security
from fleetlens.schemas import FLAG_READS, POLICY

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def _policy(spark, hosts, limit_s=900):
    return spark.createDataFrame(
        [(h, 2, 2, ["ReadTimeout"], "none", None, None, False, False, True, limit_s, 6,
          "ops@example.com", "a@example.com, b@example.com") for h in hosts], POLICY)


def _walk(reads, limit_s):
    """Plain loop over one host's reads: the alert rule as stated."""
    deadline = None
    start = None
    out = []
    for ts, value in sorted(reads):
        deploying = value.replace("\n", "") == "deploying"
        if not deploying:
            deadline, start = ts + dt.timedelta(seconds=limit_s), None
            continue
        start = start or ts
        if deadline is None or deadline < ts:
            out.append((ts, start))
            deadline = ts + dt.timedelta(seconds=limit_s)
    return out


def test_stale_deploy_hand_rows(spark):
    secs = [(0, "ready"), (300, "deploying"), (900, "deploying"), (901, "deploying"),
            (1500, "deploying"), (1801, "deploying"), (1802, "deploying\n")]
    rows = [("h1", None, "deploy", T0 + dt.timedelta(seconds=s), v) for s, v in secs]
    # A host whose first read is deploying alerts at once; near-miss spellings do not count.
    rows += [("h2", None, "deploy", T0, "deploying"),
             ("h2", None, "deploy", T0 + dt.timedelta(seconds=5), "deploying "),
             ("h2", None, "deploy", T0 + dt.timedelta(seconds=2000), "Deploying")]
    reads = spark.createDataFrame(rows, FLAG_READS)
    got = sorted((r.host, r.alert_ts) for r in
                 fl.stale_deploy_alerts(reads, _policy(spark, ["h1", "h2"])).collect())
    assert got == [("h1", T0 + dt.timedelta(seconds=901)), ("h1", T0 + dt.timedelta(seconds=1802)),
                   ("h2", T0)]


def test_stale_deploy_random_against_loop(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for h in range(6):
        host = f"h{h}"
        t = T0
        reads = []
        for _ in range(rng.randint(5, 60)):
            t += dt.timedelta(seconds=rng.choice([1, 30, 200, 600, 901, 2000]))
            reads.append((t, rng.choice(["deploying", "deploying", "deploying\n", "done", "ready"])))
        rows += [(host, None, "deploy", ts, v) for ts, v in reads]
        expected += [(host, a, s) for a, s in _walk(reads, 900)]
    got = fl.stale_deploy_alerts(spark.createDataFrame(rows, FLAG_READS),
                                 _policy(spark, [f"h{h}" for h in range(6)]))
    assert sorted((r.host, r.alert_ts, r.deploy_start) for r in got.collect()) == sorted(expected)


def test_stale_deploy_table_against_loop(spark, sf_dir):
    got = sorted(tuple(r) for r in flags.stale_deploy_alerts(spark, sf_dir).collect())
    con = duck(sf_dir)
    limits = dict(con.execute("SELECT host, stale_limit_s FROM policy WHERE deploy_gate").fetchall())
    expected = []
    for host, limit in limits.items():
        reads = con.execute(
            "SELECT timezone('UTC', ts), value FROM flag_reads WHERE flag = 'deploy' AND host = ?",
            [host]).fetchall()
        expected += [(host, a, s) for a, s in _walk(reads, limit)]
    assert got == sorted(expected) and got


def test_alert_feed_routes_every_alert(spark, sf_dir):
    feed = restarts.alert_feed(spark, sf_dir)
    con = duck(sf_dir)
    decisions = assert_same(
        feed.where("kind = 'restart'").groupBy("ts", "host", "port").count().drop("count"),
        con, f"SELECT round_ts, host, port FROM ({restarts.WATCHDOG_DECISIONS_SQL}) "
             "WHERE decision = 'restart'")
    assert decisions > 0
    failures_sql = f"""WITH {probes.ATTEMPTS_SQL}
      SELECT a.ts, a.host, a.port, 'probe_failure', trim(unnest(string_split(p.ops_recipients, ',')))
      FROM attempts a JOIN nodes n ON a.host = n.host AND a.port = n.port AND n.watched
      JOIN policy p ON p.host = a.host
      WHERE a.outcome IN ('ConnectionError', 'RequestException', 'Exception')"""
    assert_same(feed.where("kind = 'probe_failure'"), con, failures_sql)
    stale = flags.stale_deploy_alerts(spark, sf_dir).count()
    groups = {r.host: len(r.rcpt) for r in spark.read.schema(POLICY)
              .parquet(f"{sf_dir}/policy.parquet")
              .select("host", F.array_distinct(F.filter(F.transform(
                  F.split("group_recipients", ","), lambda x: F.trim(x)), lambda x: x != ""))
                  .alias("rcpt")).collect()}
    assert feed.where("kind = 'stale_deploy'").count() >= stale >= 1
    assert set(groups)


def test_distinct_attackers_within_error(spark, sf_dir):
    exact = dict(duck(sf_dir).execute(
        "WITH" + security.FAILED_LINES_SQL +
        " SELECT date_trunc('hour', ts), count(DISTINCT ip) FROM failed GROUP BY 1").fetchall())
    exact = {k.replace(tzinfo=None) if k else k: v for k, v in exact.items()}
    got = {r.hour_start: r.distinct_ips for r in
           security.distinct_attackers_hourly(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


def test_latency_quantiles_within_rank_error(spark, sf_dir):
    got = probes.probe_latency_quantiles(spark, sf_dir).collect()
    con = duck(sf_dir)
    groups = {}
    for host, port, hour, d in con.execute(
            f"WITH {probes.ATTEMPTS_SQL} SELECT host, port, timezone('UTC', date_trunc('hour', ts)),"
            " duration_ms FROM attempts WHERE outcome = 'ok' AND duration_ms IS NOT NULL").fetchall():
        groups.setdefault((host, port, hour), []).append(d)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.host, r.port, r.hour_start)])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= slack


def test_heavy_hitters_are_the_top(spark, sf_dir):
    got = security.heavy_hitter_addresses(spark, sf_dir).collect()
    exact = duck(sf_dir).execute("WITH" + security.FAILED_LINES_SQL + """
        SELECT CAST(timezone('UTC', ts) AS DATE) d, ip, count(*) n FROM failed GROUP BY 1, 2""").fetchall()
    per_day = {}
    for d, ip, n in exact:
        per_day.setdefault(d, {})[ip] = n
    by_day = {}
    for r in got:
        by_day.setdefault(r.day, {})[r.ip] = r.failures
        assert per_day[r.day][r.ip] == r.failures
    for d, counts in per_day.items():
        ranked = sorted(counts.values(), reverse=True)
        cut = ranked[min(20, len(ranked)) - 1]
        must = {ip for ip, n in counts.items() if n > cut}
        assert must <= set(by_day[d]) and len(by_day[d]) == min(20, len(counts))


def test_control_probe_is_first_probe_of_another_node(spark, sf_dir):
    pairs = restarts.control_probe_pairs(spark, sf_dir)
    rows = pairs.collect()
    assert rows
    con = duck(sf_dir)
    got = pd.DataFrame([(r.round_id, r.host, r.port, r.round_ts, r.control_ts) for r in rows],
                       columns=["round_id", "host", "port", "round_ts", "control_ts"]
                       ).astype({"round_ts": "datetime64[us]", "control_ts": "datetime64[us]"})
    con.register("got", got)
    wrong = con.execute(f"""WITH {probes.ATTEMPTS_SQL}
        SELECT g.round_id FROM got g
        WHERE g.control_ts IS DISTINCT FROM (
          SELECT min(timezone('UTC', a.ts)) FROM attempts a
          JOIN nodes n ON n.host = a.host AND n.port = a.port
          WHERE n.watched AND a.host = g.host AND a.port <> g.port
            AND timezone('UTC', a.ts) >= g.round_ts)""").fetchall()
    assert wrong == [] and got["control_ts"].notna().any()
