"""Stored tables keep what earlier batches wrote, streams see folders and whole rounds; all rows are made up."""

import datetime as dt
import os
import tempfile

import pytest

from fleetlens import streaming
from fleetlens.operators.probes import rounds
from fleetlens.plans import probes, restarts, security, status
from fleetlens.schemas import TABLES

T0 = dt.datetime(2026, 5, 4, 10)


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="writers-"), name)


def probe(round_id, attempt, ts, outcome="ReadTimeout"):
    return ("h1", 9000, "api", round_id, attempt, ts, outcome, None, None, ts)


WRITERS = [
    (status.write_pool_status, "host string, port int, snapshot_ts timestamp, pool string"),
    (security.write_failed_logins, "host string, port int, ts timestamp, user string"),
    (restarts.write_decisions, "host string, port int, round_ts timestamp, decision string"),
    (restarts.write_alerts, "host string, port int, ts timestamp, recipient string"),
]


@pytest.mark.parametrize("write,schema", WRITERS)
def test_batches_of_one_day_add_up_and_reruns_add_nothing(spark, write, schema):
    path = fresh("table")
    for batch, name in (("a", "x"), ("b", "y"), ("b", "y")):
        write(spark.createDataFrame([("h", 1, T0, name)] * 2, schema), path, batch)
    got = spark.read.parquet(path)
    assert sorted(r[3] for r in got.select(*schema.replace(",", "").split()[::2]).collect()) == ["x", "x", "y", "y"]
    assert {str(r["day"]) for r in got.collect()} == {"2026-05-04"}


def test_ban_scan_and_probe_log_tables(spark):
    log, bans = fresh("log"), fresh("bans")
    report = spark.createDataFrame([(T0, "1.2.3.4", 9, True), (T0, "1.2.3.5", 12, False)],
                                   "hour_start timestamp, ip string, failures long, new_ban boolean")
    for _ in range(2):
        security.record_ban_scan(report, log, bans, "scan-1")
    assert spark.read.parquet(log).count() == 2 and spark.read.parquet(bans).count() == 1
    rows, other = fresh("rows"), fresh("other")
    lines = spark.createDataFrame([("h", "p", "2026-05-04 10:00:00  info  API check: ok response ms: 5"), ("h", "p", "made up")],
                                  TABLES["probe_log"])
    for _ in range(2):
        probes.store_probe_log(lines, rows, other, "day-1")
    assert spark.read.parquet(rows).count() == 1 and spark.read.parquet(other).count() == 1


def test_merge_reads_only_the_days_of_the_batch(spark):
    target = fresh("probes")
    days = [T0 + dt.timedelta(days=d) for d in range(3)]
    probes.merge_probes(spark, spark.createDataFrame([probe(i, 1, t) for i, t in enumerate(days)], TABLES["probes"]), target)
    os.rename(f"{target}/day=2026-05-04", f"{target}/_hidden")  # not needed for a batch of another day
    probes.merge_probes(spark, spark.createDataFrame([probe(2, 1, days[2]), probe(2, 2, days[2])], TABLES["probes"]), target)
    assert spark.read.parquet(target).count() == 3


def test_archive_without_probe_lines(spark, tmp_path):
    spark.createDataFrame([("h", "p", "no probe line")], TABLES["probe_log"]).write.parquet(str(tmp_path / "probe_log.parquet"))
    assert streaming.stream_probe_log_archive(spark, str(tmp_path)).count() == 0
