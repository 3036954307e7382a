"""Near-duplicate vectors through binary codes that are learnt by iterative quantisation.

Rotations are learnt that bring the vectors close to the corners of a cube, so
that the signs make balanced codes. Slices of the codes are the keys of several
hash tables; vectors that share a key in any table are compared exactly. Longer
keys part more close pairs, so there are more tables then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.components import components
from fleetlens.llm.vectors import matrix, sample, unit, usable

#: Bits of the longest key, and the share of pairs at the least cosine that may meet in no table.
LONGEST_KEY, MISSED = 16, 0.001
#: Vectors drawn to learn the rotations.
FIT_ROWS = 20_000
#: Vectors of one key that are compared in one block with as many others.
BLOCK = 1024


def tables_needed(bits: int, least: float) -> int:
    """Tables in which all but ``MISSED`` of the pairs at cosine ``least`` share a key of ``bits`` bits at least once.

    A plane through the origin parts two vectors with a chance in proportion to their angle.
    """
    shared = (1 - np.arccos(least) / np.pi) ** bits
    return max(1, int(np.ceil(np.log(MISSED) / np.log1p(-min(shared, 0.999)))))


def learn_rotations(x: np.ndarray, bits: int, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """``bits`` directions whose signs are the code, by iterative quantisation.

    As many rotations are learnt, from different starts, as it takes.
    """
    rng = np.random.default_rng(seed)
    x = x - x.mean(0)
    size = x.shape[1]
    parts = []
    for _ in range(-(-bits // size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            corners = np.where(x @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(x.T @ corners)
            turn = left @ right
        parts.append(turn)
    return np.concatenate(parts, axis=1)[:, :bits]


def table_keys(x: np.ndarray, turns: np.ndarray, bits: int) -> np.ndarray:
    """The key of every vector in every table: the next ``bits`` bits of the code.

    Signs are taken from the origin and not from the mean: seen from there, close vectors may stand far apart.
    """
    return (x @ turns >= 0).reshape(len(x), -1, bits) @ (1 << np.arange(bits))


def compare(x: np.ndarray, keys: np.ndarray, copies: np.ndarray, table_no: int, side: np.ndarray | None,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector how many others it links to, and one that it is connected with.

    Pairs that already met in an earlier table don't count again. With
    ``side``, only pairs across the two sides are compared.
    """
    hit = np.triu(x @ x.T >= least, 1)
    if side is not None:
        hit &= side[:, None] != side
    a, b = np.nonzero(hit)
    for earlier in range(table_no):
        fresh = keys[a, earlier] != keys[b, earlier]
        a, b = a[fresh], b[fresh]
    links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    group = np.arange(len(x))
    while True:
        low = group.copy()
        np.minimum.at(low, a, group[b])
        np.minimum.at(low, b, group[a])
        low = low[low]
        if (low == group).all():
            return links.astype(np.int64), group
        group = low


def _whole_blocks(batches: Iterator[pd.DataFrame], block: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows of ``batches``, cut only between blocks."""
    held = None
    for batch in batches:
        if len(batch):
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[block] == rows[block].iloc[-1]).all(axis=1).to_numpy()
            held = rows[last]
            yield rows[~last]
    if held is not None:
        yield held


def near_vectors(vectors: DataFrame, least: float = 0.9, bits: int | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (vec_id, embedding).

    Two vectors link when they are found in one table and their cosine is at
    least ``least``. Equal vectors are compared once and counted as often as
    they occur. Rows that :func:`usable` leaves out link with nothing. Keys have
    ``bits`` bits, by default more for larger tables; that changes the work, not
    the share of links found.
    """
    distinct = (usable(vectors).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()))
    distinct = stored(distinct, "distinct-vectors")
    count = distinct.count()
    block = ["table", "key", "low", "high"]
    # Keys grow with the table, so that those sharing one by chance stay few.
    bits = bits or min(LONGEST_KEY, max(4, count.bit_length() - 8))
    turns = learn_rotations(sample(distinct, FIT_ROWS), bits * tables_needed(bits, least)) if count else None

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["keys"] = list(table_keys(unit(matrix(batch["embedding"])), turns, bits))
                yield batch

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches, block):
            if not len(rows):
                continue
            of = rows[block].to_numpy()
            cuts = [0, *(np.flatnonzero((of[1:] != of[:-1]).any(1)) + 1), len(rows)]
            x, keys = unit(matrix(rows["embedding"])), np.stack(rows["keys"].to_numpy())
            nodes, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
            for i, j in zip(cuts, cuts[1:]):
                if j - i > 1:
                    across = side[i:j] if of[i, 2] != of[i, 3] else None
                    links, group = compare(x[i:j], keys[i:j], copies[i:j], of[i, 0], across, least)
                    has = links > 0
                    if has.any():
                        yield pd.DataFrame({"node": nodes[i:j][has], "links": links[has], "near": nodes[i:j][group[has]]})

    kind = distinct.schema["embedding"].dataType.simpleString()
    coded = stored(distinct.select("node", "copies", "embedding").mapInPandas(
        code, f"node long, copies long, embedding {kind}, keys array<int>"), "coded-vectors")
    # At most one row for each key of each table.
    crowded = (coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
               .where(F.col("count") > BLOCK).select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    listed = (coded.select("*", F.posexplode("keys").alias("table", "key"))
              .join(F.broadcast(crowded), ["table", "key"], "left").fillna(1, ["parts"])
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "copies", "embedding", "keys", "table", "key", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).alias("side")))
    links = stored(listed.repartition(*block).sortWithinPartitions(*block)
                   .mapInPandas(link, "node long, links long, near long"), "vector-links")
    groups = components(links.select("node", "near"))
    nodes = (distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = nodes.join(named, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    named = F.col("vec_id").isNotNull()
    return (vectors.select("vec_id", "embedding").join(known, "embedding", "left")
            .select("vec_id", F.when(named, F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(named, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .fillna(0, ["n_links"]).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(table(spark, base_dir, "embeddings"), 0.9)
