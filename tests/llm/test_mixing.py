"""Marginals after raking, and the sampled shares."""

import numpy as np
import pytest

from fleetlens.llm import mixing
from fleetlens.llm.mixing import mixed, mixing_probabilities, rake, tempered


def test_raking_meets_all_marginals_within_the_tokens_there_are():
    rng = np.random.default_rng(2)
    tokens = rng.integers(50, 1000, (6, 4, 3)).astype(float)
    tokens[0] *= 5
    targets = [tempered(tokens.sum(axis=a), 0.8) for a in ((1, 2), (0, 2), (0, 1))]
    weights = rake(tokens, targets, 0.5)
    assert (weights <= tokens + 1e-9).all()
    for axes, target in zip(((1, 2), (0, 2), (0, 1)), targets):
        assert np.allclose(weights.sum(axis=axes) / weights.sum(), target, atol=1e-6)


def test_samples_follow_the_probabilities(spark):
    rows = [(i, f"word {i} " * 10, "web" if i % 4 else "wiki", "en") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    out = mixing_probabilities(docs).selectExpr("row.source", "probability", "sampled").toPandas()
    for _, part in out.groupby("source"):
        assert abs(part["sampled"].mean() - part["probability"].mean()) < 0.03
    assert abs(out["sampled"].mean() - 0.8) < 0.03


@pytest.mark.parametrize("local_cells", [200_000, 0])
def test_equal_sources_have_equal_chances_however_many_there_are(spark, monkeypatch, local_cells):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", local_cells)
    rows = [(i, "word " * 10, f"site{i % 400}", f"l{i % 80}") for i in range(800)] + [(-1, "word " * 4000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mixing_probabilities(docs, budget=0.3).selectExpr("row.source", "probability").toPandas()
    assert len(got) == 801
    small = got[got["source"].notna()]["probability"]
    assert small.max() - small.min() < 1e-6
    assert small.min() > got[got["source"].isna()]["probability"].item()


def test_fits_in_memory_and_as_a_table_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROUNDS", 3)
    rows = [(f"s{i % 7}" if i % 7 else None, f"l{i % 3}", "general", i * i % 50) for i in range(21)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n long")
    one, other = ({r[:3]: r["probability"] for r in fit(cells, 0.6, 0.7).collect()}
                  for fit in (mixing.local_chances, mixing.table_chances))
    assert one.keys() == other.keys() and len(one) == 21
    assert all(abs(one[k] - other[k]) < 1e-9 for k in one)


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (1, "", "s", "en", 2), (1, "", "s", "en", 2), (2, "a | b " * 9000, "s", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic int")
    kept = mixed(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 1 or doc_id is null").count() == 3
    assert mixed(docs.limit(0)).count() == 0
