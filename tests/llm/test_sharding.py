"""Exact shard sizes, uniform shuffles and odd rows."""

import numpy as np

from fleetlens.llm.sharding import communication_matrix, draw, shuffled_into_shards


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    got = [draw(rng, 30, 50, 20) for _ in range(20_000)]
    want = rng.hypergeometric(30, 50, 20, 20_000)
    assert abs(np.mean(got) - np.mean(want)) < 0.06 and abs(np.std(got) - np.std(want)) < 0.06
    assert draw(rng, 0, 9, 5) == 0 and draw(rng, 9, 0, 5) == 5 and draw(rng, 3, 4, 7) == 3
    big = draw(rng, 10 ** 11, 15 * 10 ** 11, 10 ** 9)
    assert abs(big - 10 ** 9 / 16) < 10 ** 6


def test_matrix_sums():
    sizes = [0, 17, 500, 3, 81]
    sent = communication_matrix(sizes, 7, seed=2)
    assert sent.sum(1).tolist() == sizes and sent.min() >= 0
    assert set(sent.sum(0)) <= {sum(sizes) // 7, sum(sizes) // 7 + 1}


def test_shards_keep_every_row_and_mix_them(spark):
    rows = [(i // 2, None if i % 5 == 0 else f"text {i}", i) for i in range(4001)] + [(None, "", None)] * 3
    df = spark.createDataFrame(rows, "doc_id long, row string, _slot long").repartition(6)
    out = shuffled_into_shards(df, 5).toPandas()
    assert list(out.columns) == ["doc_id", "row", "_shard", "_slot"] and len(out) == 4004
    assert sorted(out["doc_id"].dropna()) == sorted(r[0] for r in rows if r[0] is not None)
    for _, part in out.groupby("_shard"):
        assert sorted(part["_slot"]) == list(range(len(part))) and len(part) in (800, 801)
        assert abs(part["doc_id"].mean() - 1000) < 100
        assert abs(part["doc_id"].corr(part["_slot"])) < 0.15
    assert shuffled_into_shards(df.limit(0), 5).count() == 0
