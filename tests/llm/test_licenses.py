"""Licence scans against plain searches over small made-up texts."""

import random

from fleetlens.llm import licenses
from fleetlens.llm.licenses import NOTICES, PHRASES, Automaton, licences, words_of


def test_longest_runs_are_those_of_a_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        texts = {"".join(rng.choices("abc", k=rng.randint(1, 9))): str(i) for i in range(3)}
        spaced = {" ".join(t): n for t, n in texts.items()}
        auto = Automaton(spaced, {})
        text = "".join(rng.choices("abcd", k=40))
        got = {i: n for i, _, n in auto.statistics(words_of(" ".join(text)))}
        for i in range(len(text)):
            want = max((n for n in range(i + 2) if any(text[i + 1 - n:i + 1] in t for t in texts)), default=0)
            assert got.get(i, 0) == want
        whole = sorted((i, n) for t, n in texts.items() for i in range(len(text)) if text.startswith(t, i))
        assert sorted(auto.scan(words_of(" ".join(text)))[0]) == whole


def test_notices_are_found_with_changes_inside():
    for label, notice in NOTICES.items():
        words = notice.split()
        changed = ["Here", "begins", "it"] + words[:12] + ["Acme", "Corp"] + words[13:] + ["and", "ends"]
        spans = licences().scan(words_of(" ".join(changed)))[1]
        best = max(spans, key=lambda s: s.share)
        assert best.label == label and 0.85 < best.share <= 1
        assert best.first in (2, 3)
    assert licences().scan(words_of(NOTICES["mit"][:150] + " x" * 30))[1] == []
    twice = licences().scan(words_of(NOTICES["isc"] + " and another text " * 20 + NOTICES["isc"]))[1]
    assert [s.label for s in twice].count("isc") == 2


def test_odd_rows(spark):
    rows = [(1, "The MIT-license. mit  LICENSE", "x"), (1, "The MIT-license. mit  LICENSE", "x"), (None, None, "y"), (2, "", None),
            (3, "word " * 200_000 + "GNU General Public License", "z"), (4, "mit licenseé", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {(r["doc_id"], r["n_words"], tuple((p["first"], p["label"]) for p in r["phrases"]))
           for r in licenses.find_licenses(docs).collect()}
    assert got == {(1, 5, ((1, "mit"), (3, "mit"))), (None, 0, ()), (2, 0, ()), (3, 200_004, ((200_001, "gpl"),)), (4, 2, ())}
    assert licenses.find_licenses(docs.limit(0)).count() == 0
    assert set(PHRASES.values()) <= set(NOTICES)
