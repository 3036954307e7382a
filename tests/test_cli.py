"""The command line finds every job and stores a job's rows."""

from __future__ import annotations

import os
import tempfile

from fleetlens.__main__ import jobs, main


def test_every_listed_job_is_callable():
    table = jobs()
    assert len(table) >= 60
    assert all(callable(f) for f in table.values())


def test_run_writes_partitioned_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "decisions")
    assert main(["run", "round_timeouts", "--input", small_dir, "--output", out,
                 "--partition-by", "day"]) == 0
    stored = spark.read.parquet(out)
    assert "day" in stored.columns and stored.count() > 0
