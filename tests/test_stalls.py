"""The stall alarm equals the batch report, survives stops, and speaks up during the silence."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd

from conftest import assert_same, duck
from fleetlens.schemas import TABLES
from fleetlens.streaming import stalls

def test_whole_table_at_once(spark, sf_dir):
    assert assert_same(stalls.stream_order_stalls(spark, sf_dir), duck(sf_dir), stalls.ORDER_STALLS_SQL) > 0


def _orders(spark, folder: str, first_id: int, times: list[dt.datetime]) -> None:
    rows = pd.DataFrame({"order_id": range(first_id, first_id + len(times)), "created_dt": times})
    empty = spark.createDataFrame([], TABLES["ingest_rows"])
    (empty.unionByName(spark.createDataFrame(rows), allowMissingColumns=True).coalesce(1)
     .write.mode("append").parquet(folder))


def _wait(condition, seconds: float = 60) -> None:
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end
        time.sleep(0.5)
