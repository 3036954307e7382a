"""SimHash groups against a plain all-pairs version over small made-up texts."""

import random

import pytest
import xxhash

from fleetlens.llm import simhash


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def plain_groups(prints, bits=3):
    group = {p: p for p in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits and group[a] > group[b]:
                    group[a], moved = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n ", "One", "one TWO", "É É x\ty\x0bz É", "a b c " * 50, "\x1c a b c d"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_very_long_text(monkeypatch):
    text = " ".join(str(i * i) for i in range(5000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("paired", [256, 1])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, paired):
    """Also when every list counts as crowded."""
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(3)
    prints = set()
    for _ in range(25):
        p = rng.getrandbits(64)
        for _ in range(4):
            prints.add(simhash._signed(p))
            for b in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << b
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.close_fingerprints(df)
    assert all(((r.a if "a" in r else r[0]) ^ r[1]) & (2 ** 64 - 1) for r in links.collect())
    assert all((((r[0] ^ r[1]) & (2 ** 64 - 1)).bit_count() <= 3) for r in links.collect())
    got = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    want = plain_groups(sorted(prints))
    assert {p: got.get(p, p) for p in prints} == want


def test_groups_and_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(7, base, "x"), (3, base.upper(), None), (3, base.upper(), None), (9, base + " tail", "x"),
            (4, None, "x"), (5, "", "y"), (None, base, "x"), (None, "alone in the world of texts", "z"),
            (8, "quite another text with other words", "fp")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.with_groups(docs).collect()}
    assert {(7, 3), (3, 3), (None, 3), (4, 4), (5, 4), (None, None), (8, 8)} <= got
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] or 0) for r in kept.collect())
    assert [i for i in ids if i != 9] == [0, 3, 4, 8]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.keep_one_of_each(docs).count() == 0
