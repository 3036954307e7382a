"""Banned networks and hourly attack figures against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from fleetlens.operators import security as sec
from fleetlens.plans import security


def test_narrowest_network_wins(spark):
    nets = ["10.0.0.0/8", "10.1.9.9/16", "10.1.0.0/16", "10.1.2.3", "2001:DB8::/32", "2001:db8:0:0::1/64", "0.0.0.0/33", " 1.1.1.1",
            "9.9.9.9/", "::/0", None, "8.8.8.0/255.255.255.0"]
    ips = {"10.2.0.1": "10.0.0.0/8", "10.1.0.1": "10.1.0.0/16", "10.1.2.3": "10.1.2.3", "2001:db8::5": "2001:db8:0:0::1/64",
           "2001:db8:1::5": "2001:DB8::/32", "fe80::1": "::/0", "1.1.1.1": None, "9.9.9.9": None, "8.8.8.8": None, "not-an-ip": None}
    hour = dt.datetime(2026, 5, 4)
    counts = spark.createDataFrame([(hour, ip, 9) for ip in ips] + [(hour, "10.9.9.9", 8)], "hour_start timestamp, ip string, failures long")
    bans = spark.createDataFrame([("9.9.9.9",), ("9.9.9.9",)], "ip string")
    got = sec.network_bans(counts, bans, spark.createDataFrame([(n,) for n in nets] * 2, "net string")).collect()
    assert {r.ip: r.network for r in got} == ips and len(got) == len(ips)
    assert {r.ip for r in got if r.banned} == {ip for ip, net in ips.items() if net} | {"9.9.9.9"}


def test_span_figures_within_their_error(spark, sf_dir):
    lines = [(r.ts, r.ip) for r in security.auth_log_load(spark, sf_dir).select("ts", "ip").collect() if r.ts]
    spans = {}
    for r in security.attack_span_figures(spark, sf_dir).collect():
        spans.setdefault((r.span_start, r.span_end), []).append(r)
    days = {ts.date() for ts, _ in lines}
    assert {end.date() - dt.timedelta(days=1) for _, end in spans} == days
    for (start, end), rows in spans.items():
        true = Counter(ip for ts, ip in lines if start <= ts < end)
        total = sum(true.values())
        assert {r.lines for r in rows} == {total} and abs(rows[0].distinct_ips - len(true)) <= 0.05 * len(true)
        assert len(rows) <= 20 and all(abs(r.failures - true[r.ip]) <= 0.001 * total for r in rows)
        least = true.most_common(20)[-1][1] if len(true) >= 20 else 0
        assert {ip for ip, n in true.items() if n > least + 0.002 * total} <= {r.ip for r in rows}
