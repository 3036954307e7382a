"""Vector search and near-duplicates against brute force over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import partitions, quantised

ODD = [(None, [1.0, 0.0]), (900_001, None), (900_002, [0.0] * 16), (900_003, [float("nan")] * 16),
       (900_004, [None] + [1.0] * 15), (900_005, [1.0, 2.0]), (900_006, [float("inf")] * 16), (900_007, [])]


@pytest.fixture(scope="module")
def made_up():
    """Loose groups, a tight one of near copies, and exact copies."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16))
    x[1000:1200] = x[0] + rng.normal(size=(200, 16)) * 0.1
    x[1200:1260] = x[1]
    return x.astype("f4").astype(float)


def frame(spark, x, odd=True):
    rows = [(i, v.tolist(), "label") for i, v in enumerate(x)] + [(*r, None) for r in ODD if odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, part string").repartition(4)


@pytest.mark.parametrize("blocks", [(4096, 1024), (50, 7)])
def test_search_finds_what_brute_force_finds(spark, monkeypatch, made_up, blocks):
    monkeypatch.setattr(partitions, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(partitions, "QUERY_BLOCK", blocks[1])
    vectors = frame(spark, made_up)
    got = partitions.search(vectors, vectors.where("vec_id % 20 = 0"), k=5).toPandas()
    x = made_up / np.linalg.norm(made_up, axis=1)[:, None]
    asked, hits = range(0, 1500, 20), 0
    assert sorted(set(got["query_id"])) == list(asked)
    for q, part in got.sort_values("rank").groupby("query_id"):
        near = x @ x[q]
        near[q] = -2
        best = np.lexsort((np.arange(1500), -near.round(12)))[:5]
        hits += len(set(best) & set(part["vec_id"]))
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(part["score"], near[part["vec_id"]])
        assert (np.diff(part["score"]) <= 0).all()
    assert hits >= 0.9 * 5 * len(asked)


def test_router_learns_from_every_vector_once(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(partitions, "FIT_ROWS", 300)
    monkeypatch.setattr(partitions, "learn_router", lambda x: learnt.append(x) or partitions.Router([], 1))
    x = np.random.default_rng(9).normal(size=(1000, 16)).astype("f4").astype(float)
    first = frame(spark, x[:500], odd=False).orderBy(F.xxhash64("embedding")).first()["vec_id"]
    x[500:] = x[first]
    vectors = frame(spark, x, odd=False)
    partitions.search(vectors, vectors.limit(1))
    assert len(learnt[0]) == len(np.unique(learnt[0], axis=0)) == 300


def test_search_in_few_or_no_rows(spark, made_up):
    few = frame(spark, made_up[:3])
    assert partitions.search(few, few, k=5).count() == 6
    assert partitions.search(few.limit(0), few).count() == 0
    assert partitions.search(few, few.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 40])
def test_links_are_those_of_brute_force(spark, monkeypatch, made_up, block):
    monkeypatch.setattr(quantised, "BLOCK", block)
    got = quantised.near_vectors(frame(spark, made_up)).toPandas()
    x = made_up / np.linalg.norm(made_up, axis=1)[:, None]
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(1500)
    for _ in range(50):
        group = np.minimum(group, np.where(links, group, 9999).min(1))
    assert len(got) == 1500 + len(ODD)
    odd = got[~(got["vec_id"] < 1500)]
    assert (odd["n_links"] == 0).all() and odd["kept"].all()
    got = got[got["vec_id"] < 1500].sort_values("vec_id")
    found = got["n_links"].to_numpy()
    assert (found <= links.sum(1)).all() and found.sum() >= 0.95 * links.sum()
    assert (got["component_id"].to_numpy() == group).mean() > 0.97
    assert quantised.near_vectors(frame(spark, made_up).limit(0)).count() == 0


def test_close_pairs_are_found_by_the_longest_keys(spark):
    rng = np.random.default_rng(8)
    x, away = rng.normal(size=(2, 1500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    away -= (away * x).sum(1)[:, None] * x
    away /= np.linalg.norm(away, axis=1)[:, None]
    pairs = np.concatenate([x, 0.905 * x + (1 - 0.905 ** 2) ** 0.5 * away])
    got = quantised.near_vectors(frame(spark, pairs, odd=False), bits=quantised.LONGEST_KEY).toPandas()
    assert got["n_links"].max() == 1 and got["n_links"].mean() >= 0.99
    assert got["kept"].sum() == 3000 - got["n_links"].sum() / 2
