"""Nearest vectors through learnt partitions.

The neighbour graph of a sample is cut into balanced partitions with few
neighbours apart. A small network learns which partition a vector's neighbours
are in. It places every row in one partition and sends each query to the most
probable ones, as many as held-out vectors needed; there all rows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.vectors import matrix, sample, unit, usable

#: Vectors drawn to learn partitions, neighbours of each in the graph, and partitions.
FIT_ROWS, NEIGHBOURS, PARTITIONS = 10_000, 10, 16
#: Share of the nearest neighbours that the partitions searched must hold for held-out vectors.
COVER = 0.97
#: Rows and queries that are compared in one block.
ROW_BLOCK, QUERY_BLOCK = 4096, 1024


def neighbour_graph(x: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest others of every vector, nearest first."""
    out = []
    for i in range(0, len(x), 500):
        near = x[i:i + 500] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        best = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
        out.append(np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1))
    return np.concatenate(out)


def balanced_partitions(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """The partition of every vector: halves of halves along the widest directions, then improved.

    A vector moves to where most of its neighbours are while that partition is
    at most a twentieth over its even share.
    """
    part = np.zeros(len(x), np.int64)
    for _ in range(parts.bit_length() - 1):
        for p in np.unique(part):
            of = np.flatnonzero(part == p)
            axis = np.linalg.svd(x[of] - x[of].mean(0), full_matrices=False)[2][0]
            order = of[np.argsort(x[of] @ axis)]
            part[order], part[order[len(of) // 2:]] = 2 * p, 2 * p + 1
    most, sizes = int(1.05 * len(x) / parts) + 1, np.bincount(part, minlength=parts)
    a, b = np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (a, part[b]), 1)
        np.add.at(votes, (b, part[a]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        moved = 0
        for i in np.argsort(-gain)[:np.count_nonzero(gain > 0)]:
            if sizes[best[i]] < most:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """Scores the partitions for a vector; ``probes`` of them are searched. Without weights there is one."""

    weights: list[np.ndarray]
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.zeros((len(x), 1))
        a, b, c, d = self.weights
        return np.maximum(x @ a + b, 0) @ c + d


def _train(x: np.ndarray, shares: np.ndarray, hidden: int = 64, steps: int = 1500, rate: float = 0.005) -> Router:
    rng = np.random.default_rng(5)
    size, parts = x.shape[1], shares.shape[1]
    router = Router([rng.normal(0, (2 / size) ** 0.5, (size, hidden)) * size ** 0.5 / 4, np.zeros(hidden),
                     rng.normal(0, hidden ** -0.5, (hidden, parts)), np.zeros(parts)], parts)
    first, second = ([np.zeros_like(w) for w in router.weights] for _ in range(2))
    for step in range(1, steps + 1):
        i = rng.integers(0, len(x), 256)
        inner = np.maximum(x[i] @ router.weights[0] + router.weights[1], 0)
        out = np.exp((s := inner @ router.weights[2] + router.weights[3]) - s.max(1, keepdims=True))
        error = (out / out.sum(1, keepdims=True) - shares[i]) / len(i)
        back = error @ router.weights[2].T * (inner > 0)
        for n, grad in enumerate([x[i].T @ back, back.sum(0), inner.T @ error, error.sum(0)]):
            first[n] += 0.1 * (grad - first[n])
            second[n] += 0.001 * (grad * grad - second[n])
            router.weights[n] -= rate * (first[n] / (1 - 0.9 ** step)) / (np.sqrt(second[n] / (1 - 0.999 ** step)) + 1e-8)
    return router


def learn_router(x: np.ndarray, parts: int = PARTITIONS, neighbours: int = NEIGHBOURS, cover: float = COVER) -> Router:
    """Fit on unit vectors; ``parts`` is a power of two. Few vectors make one partition."""
    if len(x) < 20 * parts:
        return Router([], 1)
    graph = neighbour_graph(x, neighbours)
    part = balanced_partitions(x, graph, parts)
    shares = np.zeros((len(x), parts))
    np.add.at(shares, (np.repeat(np.arange(len(x)), neighbours), part[graph.ravel()]), 1 / neighbours)
    held_out = np.arange(len(x)) % 5 == 0
    router = _train(x[~held_out], shares[~held_out])
    scores = router.scores(x)
    place = scores.argmax(1)
    # Where the partition of each near neighbour stands in the order of the vector's partitions.
    rank = np.argsort(np.argsort(-scores[held_out], axis=1), axis=1)
    needed = np.take_along_axis(rank, place[graph[held_out][:, :5]], axis=1).ravel()
    router.probes = int(np.quantile(needed, cover, method="higher")) + 1
    return router


def nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``rows`` of every query; equal cosines go to the smaller vec_id."""
    x, q = matrix(rows["embedding"]), matrix(queries["embedding"])
    lengths, ids = np.linalg.norm(x, axis=1), rows["vec_id"].to_numpy()
    found = []
    near = unit(q) @ (x / lengths[:, None]).T
    for i, query_id in enumerate(queries["vec_id"]):
        near[i, ids == query_id] = -np.inf
        least = np.partition(near[i], -k)[-k] if len(x) > k else -2.0
        # Matrix products may round equal vectors apart; the closest are measured again one by one.
        of = np.flatnonzero(near[i] >= max(least - 1e-9, -2))
        score = (x[of] * q[i]).sum(1) / (lengths[of] * np.linalg.norm(q[i]))
        best = np.lexsort((ids[of], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[of][best], "score": score[best]}))
    return pd.concat(found)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    Both tables have vec_id (long) and embedding. Rows without a usable vector
    neither search nor are found, and no query finds rows of its own id. Other
    rows that repeat are found as often as they occur; a repeated query
    searches once, with the smallest of its vectors.
    """
    rows = stored(usable(vectors), "vectors")
    # Copies find each other in one partition, so a vector counts once in what the router learns.
    drawn = sample(rows.select("embedding").distinct(), FIT_ROWS)
    asked = usable(queries, drawn.shape[1]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    router = learn_router(drawn)
    kind = rows.schema["embedding"].dataType.simpleString()

    def place(probes: int):
        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    batch["parts"] = list(np.argsort(-router.scores(unit(matrix(batch["embedding"]))), axis=1)[:, :probes])
                    yield batch
        return of

    schema = f"vec_id long, embedding {kind}, parts array<int>"
    placed = stored(rows.mapInPandas(place(1), schema).withColumn("part", F.col("parts")[0]).drop("parts"), "placed-vectors")
    sent = stored(asked.mapInPandas(place(router.probes), schema).withColumn("part", F.explode("parts")).drop("parts"), "queries")
    # One row per partition.
    blocks = (placed.groupBy("part").agg(F.ceil(F.count("*") / ROW_BLOCK).cast("int").alias("row_blocks"))
              .join(sent.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Every row in one block of its partition, once for each block of the other table."""
        return (df.join(F.broadcast(blocks), "part")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("part", "row_block", "query_block", "vec_id", "embedding"))

    keys = ["part", "row_block", "query_block"]

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(a, b, k)

    found = (dealt(placed, "row_block", "query_block").groupBy(*keys)
             .cogroup(dealt(sent, "query_block", "row_block").groupBy(*keys))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = table(spark, base_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
