"""Importance resampling against a plain version, and its effect on what is drawn."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from fleetlens.llm.common import table
from fleetlens.llm.resampling import benchmark_like, resample, word_offsets

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target, percent=25, least_words=20):
    s = Counter(f for _, t in docs for f in plain_features(t)[1])
    t = Counter(f for text in target for f in plain_features(text)[1])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n, features = plain_features(text)
        gain = [math.floor(1000 * math.log((t[f] + 1) * s_all / ((s[f] + 1) * t_all))) for f in features]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    best = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(best[:percent * len(best) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_equals_plain_version(spark, small_dir):
    docs = [tuple(r) for r in table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in table(spark, small_dir, "benchmark").select("text").collect()]
    got = sorted(tuple(r) for r in benchmark_like(spark, small_dir).collect())
    assert got == plain_resample(docs, target)
    assert sum(r[4] is not None for r in got) > 20


def test_words_of_long_texts_are_not_cut():
    text = "ab-Cé " * 3000 + "x" * 9000 + "!" + "日本" * 10
    assert [text[a:b] for a, b in word_offsets(text)] == WORDS.findall(text)


def test_draws_what_resembles_the_target(spark):
    # Made-up texts: every fourth is about ships, as the target is.
    topics = ["harbour mast sail anchor tide keel", "oven flour yeast dough salt crust", "a b c d e f", "g h i j k l"]
    docs = spark.createDataFrame([(i, f"{topics[i % 4]} " * 10) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([("sail anchor tide keel harbour",)] * 30, "text string")
    drawn = resample(docs, target).where("rank is not null").collect()
    # Weights 2.57 apart make them 13 times as likely at each draw: about 70 of 100, where chance gives 25.
    assert len(drawn) == 100 and sum(r.doc_id % 4 == 0 for r in drawn) > 60


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "word " * 25), (3, "word " * 25), (3, "word " * 25), (4, "... !!"), (5, "x " * 19)]
    docs = spark.createDataFrame([(*r, 0, "s") for r in rows], "doc_id long, text string, score int, features string")
    target = spark.createDataFrame([(None,), ("word",)], "text string")
    got = resample(docs, target, percent=100).collect()
    assert len(got) == len(rows)
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert {r.doc_id: (r.n_features, r.weight) for r in got if r.doc_id in (1, 2, 4)} == {1: (0, 0), 2: (0, 0), 4: (0, 0)}
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == len(rows)
