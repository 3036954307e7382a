"""Shared pieces of the jobs: table access and data-derived default moments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import from_micros
from fleetlens.session import prepare
from fleetlens.sources.tables import read_table


class Tables:
    """Lazy access to the fleet tables under one folder, with job settings applied."""

    def __init__(self, spark: SparkSession, base_dir: str):
        prepare(spark)
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def utc(moment: dt.datetime) -> dt.datetime:
    """A UTC moment as a naive datetime (the session time zone is UTC)."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment


def latest(df: DataFrame, col: Column | str) -> dt.datetime | None:
    """The largest value of a timestamp column: one scalar, used as a default 'now'."""
    col = F.col(col) if isinstance(col, str) else col
    value = df.agg(F.max(F.unix_micros(col)).alias("m")).first()["m"]
    return from_micros(value) if value is not None else None


def earliest(df: DataFrame, col: Column | str) -> dt.datetime | None:
    """The smallest value of a timestamp column, as one scalar."""
    col = F.col(col) if isinstance(col, str) else col
    value = df.agg(F.min(F.unix_micros(col)).alias("m")).first()["m"]
    return from_micros(value) if value is not None else None
