"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it sees (large star, then
small star). Chains shrink geometrically, so a handful of rounds settles any
group. Links stay in Spark tables throughout; only a row count and a
checksum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def _least(links: DataFrame, by: str, other: str) -> DataFrame:
    """Per ``by`` node the smallest node among itself and its ``other`` ends."""
    return (links.groupBy(F.col(by).alias("hub")).agg(F.min(other).alias("low"))
            .select("hub", F.least("hub", "low").alias("low")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    return (both.join(_least(both, "a", "b"), F.col("a") == F.col("hub"))
            .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _least(down, "a", "b")
    moved = (down.join(low, F.col("a") == F.col("hub"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return (moved.union(low.select(F.col("hub").alias("a"), F.col("low").alias("b")))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is its smallest node.

    ``links`` has two columns of node ids of one type, in any direction,
    repeated or not. Nodes without a link to another node are not returned.
    """
    a, b = links.columns
    current = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                     .where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b"), F.col("b")).distinct())
        seen = state
        current = stored(_small_star(_large_star(current)), "links")
