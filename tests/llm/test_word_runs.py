"""Periodic word runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

import pytest

from fleetlens.llm.word_runs import collapse_runs, run_report, runs_of, without_repeats


def plain_runs(words, least_words, least_periods):
    runs = []
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if end > start and length >= max(least_words, least_periods * q) and not smaller:
                runs.append((start, length, q))
            start = end + 1
    return sorted(runs)


@pytest.mark.parametrize("least_words,least_periods", [(6, 4), (2, 2), (4, 3), (9, 2)])
def test_runs_equal_plain_search(least_words, least_periods):
    rng = random.Random(5)
    for _ in range(250):
        words = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.6:
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:at] = (words[at:at + period] * 30)[:rng.randint(1, 50)]
        assert runs_of(words, least_words, least_periods) == plain_runs(words, least_words, least_periods)


def test_long_text_with_one_run():
    words = [b"a", b"b", b"a"] * 20_000
    assert runs_of(words) == [(0, 60_000, 3)]
    assert without_repeats(words, runs_of(words)) == [b"a", b"b", b"a"]


# Made-up texts, some of them odd on purpose.
TEXTS = [(1, None), (2, ""), (3, " \t\n"), (4, "no repeats in here at all"), (5, "so " * 7 + "it goes"),
         (5, "so " * 7 + "it goes"), (None, "a b a b a b a b "), (6, "x y x y x y x y z z z z z z")]


def report_row(doc_id, text):
    words = (text or "").encode().split()
    runs = plain_runs(words, 6, 4)
    best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    kept = b" ".join(without_repeats(words, runs))
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_report_over_odd_rows(spark):
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id long, text string, runs string")
    got = [tuple(r) for r in run_report(docs).collect()]
    assert sorted(got, key=str) == sorted([report_row(*t) for t in TEXTS], key=str)
    assert run_report(docs.limit(0)).count() == 0


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    kept = {r.doc_id: r.collapsed for r in collapse_runs(docs).collect()}
    assert kept[5] == "so it goes" and kept[6] == "x y z" and kept[1] == kept[2] == kept[3] == ""
