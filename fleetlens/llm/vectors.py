"""Which vectors can be compared, and samples of them for fitting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose cosine is defined.

    Null or zero vectors, ones that hold null, NaN or infinite components, ones
    of another length than most, and rows without a vec_id are left out.
    """
    sound = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("embedding", lambda x: x != 0))
    if size is None:
        most = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
        size = most["size"] if most else 0
    return sound.where(F.size("embedding") == size)


def matrix(column) -> np.ndarray:
    """Vectors as rows of doubles."""
    return np.array([np.asarray(v, float) for v in column], float)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` of the vectors, drawn by a hash, at length one."""
    drawn = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(rows).collect()
    return unit(matrix(r[0] for r in drawn)) if drawn else np.zeros((0, 1))
