"""Log and flag files that land in folders, and database copies that survive broken runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.probelog import shortest_double
from fleetlens.plans.flags import flag_file_state
from fleetlens.streaming import jobs

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _put(folder: str, name: str, text: str, *owner: str) -> str:
    place = os.path.join(folder, *owner)
    os.makedirs(place, exist_ok=True)
    path = os.path.join(place, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_flag_files_have_their_own_time(spark):
    folder = tempfile.mkdtemp(prefix="flags-")
    files = {("host=a", "port=", "flag=deploy"): "deploying\n", ("host=a", "port=9001", "flag=restart"): " 2",
             ("host=b", "port=9001", "flag=restart"): ""}
    for n, (owner, text) in enumerate(files.items()):
        os.utime(_put(folder, "value", text, *owner), ns=((1_777_888_999_123 + n) * 1_000_000,) * 2)
    rows = flag_file_state(spark, folder).withColumn("ms", F.unix_millis("ts")).orderBy("ms").collect()
    assert [(r.host, r.port, r.flag, r.value, r.restart_flag, r.deploying, r.ms - 1_777_888_999_123) for r in rows] == [
        ("a", None, "deploy", "deploying\n", None, True, 0), ("a", 9001, "restart", " 2", 2, None, 1),
        ("b", 9001, "restart", "", None, None, 2)]


@pytest.fixture
def url() -> str:
    """A database in memory that only this process sees."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex[:10]};create=true"


def test_durations_have_the_fewest_digits(spark):
    values = [245.0, 0.5, 1e-5, 3e9, 12.25, 0.0]
    text = spark.createDataFrame([(v,) for v in values], "x double").select(shortest_double(F.col("x")).alias("t")).collect()
    assert [r.t for r in text] == ["245", "0.5", "0.00001", "3000000000", "12.25", "0"]


def test_takeover_anywhere_in_the_history(spark, small_dir):
    from fleetlens.plans.flags import stale_deploy_alerts
    every = {tuple(r) for r in stale_deploy_alerts(spark, small_dir).collect()}
    for start in (dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 8, 12), dt.datetime(2027, 1, 1)):
        got = {tuple(r) for r in jobs.deploy_takeover_from(spark, small_dir, start).collect()}
        assert got == {a for a in every if a[1] >= start}
