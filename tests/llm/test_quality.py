"""Held-out accuracy of the quality scores, and odd rows."""

import numpy as np
import pytest

from fleetlens.llm import quality


def made_up(n, rng):
    """Made-up texts: sentences of short words, and shouted noise in one of four."""
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(list("abcdeilnorstu"), rng.integers(2, 9))) for _ in range(rng.integers(20, 90))]
        bad = rng.random() < 0.25
        text = "!! ".join(words).upper() if bad else " ".join(words).capitalize() + "."
        rows.append((i, text, int(not bad)))
    return rows


def test_learns_from_good_and_unlabelled_texts_alone(spark):
    rows = made_up(1500, np.random.default_rng(1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2], "doc_id long, quality int")
    network = quality.learn_from_labels(docs, labels)
    scores = network.score(np.array([quality.features(r[1]) for r in rows]))
    right = [(s >= quality.KEEP_FROM) == bool(r[2]) for s, r in zip(scores, rows) if not r[0] % 2]
    assert np.mean(right) > 0.97


def test_keeps_columns_and_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a", 0.5), (None, "Some words here.", None, None), (1, "", "a", 0.1), (2, "x" * 300_000, "b", 1.0)],
        "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (2, 1), (2, 0)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    kept.collect()


@pytest.mark.parametrize("rows", [[], [(1, "A text.")]])
def test_without_labels_nothing_is_rejected(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(docs, labels).count() == len(rows)
