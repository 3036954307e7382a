"""Table access and written intermediate tables of the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import fresh_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``, on any file system Spark reads."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files that every executor sees, so a lost
    executor costs the tasks it ran and not the steps before them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
