"""Read the fleet tables with their explicit schemas.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of parquet
files). Reading with the declared schema keeps column types stable across
writers and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one fleet table."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
