"""Shuffle rows uniformly into shards of equal size, moving every row once.

Each input partition is permuted where it lies. How many of its rows go to
which shard is drawn from the multivariate hypergeometric law: what a uniform
shuffle of all rows would give, with shard sizes exact. Rows then move to their
shard and are permuted again there. Only row counts pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table

#: Cells that a shard's order is cut into, so that no task sorts a whole shard.
CELLS = 256


def draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows drawn from ``good`` and ``bad`` ones are good, at any size."""
    low, high = max(0, taken - bad), min(good, taken)
    total = good + bad
    if low == high:
        return low
    mean = taken * good / total
    reach = 12 + 12 * (mean * (bad / total) * ((total - taken) / max(1, total - 1))) ** 0.5
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return low + min(int(np.searchsorted(sums, rng.random() * sums[-1], side="right")), high - low)


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sums are at most one apart."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    sent = np.zeros((len(sizes), shards), np.int64)
    for p, size in enumerate(sizes):
        room = sum(free)
        for s in range(shards):
            room -= free[s]
            sent[p, s] = draw(rng, free[s], room, size)
            size -= sent[p, s]
            free[s] -= int(sent[p, s])
    return sent


def shuffled_into_shards(df: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """``df`` with ``_shard`` (0 to ``shards`` - 1) and ``_slot`` (gapless from 0 within the shard).

    All rows are kept, nulls, empty texts and repeated rows included; an empty
    table stays empty. A column of ``df`` named _shard or _slot is replaced.
    """
    spark = df.sparkSession
    rows = df.select(F.struct("*").alias("row"), F.rand(seed).alias("at")).sortWithinPartitions("at")
    # The id holds the partition and, below bit 33, the place in its new order.
    placed = stored(rows.select("row", F.monotonically_increasing_id().alias("id")), "permuted")
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    sent = communication_matrix([r["count"] for r in sizes], shards, seed)
    bounds = spark.createDataFrame([(r["part"], np.cumsum(m).tolist()) for r, m in zip(sizes, sent)],
                                   "part long, bounds array<long>")
    # One row per input partition.
    moved = (placed.withColumns({"part": part, "place": place}).join(F.broadcast(bounds), "part")
             .withColumn("shard", F.size(F.filter("bounds", lambda b: b <= F.col("place"))))
             .withColumn("draw", F.xxhash64(F.lit(seed), "id")))
    moved = moved.withColumn("cell", F.pmod("draw", F.lit(CELLS)).cast("int")).select("row", "shard", "cell", "draw", "id")
    in_order = Window.partitionBy("shard").orderBy("cell")
    # At most CELLS rows per shard.
    cells = moved.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = cells.select("shard", "cell", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("draw", "id")) - 1
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("_shard", "_slot")]
    return (moved.withColumn("nth", nth).join(F.broadcast(before), ["shard", "cell"])
            .select(*kept, F.col("shard").alias("_shard"), (F.col("before") + F.col("nth")).alias("_slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_into_shards(table(spark, base_dir, "documents"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
