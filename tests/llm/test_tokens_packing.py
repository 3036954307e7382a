"""Token ids against the tokenizer on whole texts; packing plans against their rules."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import tokens
from fleetlens.llm.packing import pack, packed, plan_slots, sequences

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def whole(name):
    t = Tokenizer.from_file(tokens.tokenizer_path(name))
    return lambda text: b"".join(i.to_bytes(4, "little") for i in t.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(name):
    encode, plain = tokens.Encoder(tokens.tokenizer_path(name), capacity=50), whole(name)
    bits = ["a", "B", "é", "İ", "Ж", "ǅ", "ᄀ", "ᅡ", "ệ", "\u0958", "ng", "don't", "'s", ".", ",", " ", "  ", "\n", "\t", " ", "\x1c", "́", "²", "3", "_", "!", "ﬁ", "Σ", "漢",
            "　", "<|endoftext|>", "<|startoftext|>", "\x00"]

    @settings(max_examples=3000, deadline=None)
    @given(st.lists(st.sampled_from(bits), max_size=12).map("".join))
    def check(text):
        assert encode.ids(text) == plain(text)

    check()


@pytest.mark.parametrize("name", FILES)
def test_long_texts_are_cut_at_white_space(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SPAN", 5)
    text = "Some words, and  more.\n\nThen 3.5 end" * 3
    assert tokens.Encoder(tokens.tokenizer_path(name)).ids(text) == whole(name)(text)


def test_plan_gives_every_piece_its_own_place():
    rng = random.Random(5)
    for size in (7, 64, 4096):
        counts = {rng.randint(1, size): rng.randint(1, 40) for _ in range(60)}
        seen, used = {n: set() for n in counts}, {}
        for length, rank, n, first, each, offset in plan_slots(counts, size):
            for i in range(n):
                assert rank + i not in seen[length]
                seen[length].add(rank + i)
                at = offset + i % each * length
                used.setdefault(first + i // each, []).append((at, at + length))
        assert all(seen[n] == set(range(c)) for n, c in counts.items())
        for spans in used.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= size
            assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        least = -(-sum(n * c for n, c in counts.items()) // size)
        assert len(used) <= 1.25 * least + 1


def test_packed_documents(spark):
    rng = random.Random(1)
    rows = [(i % 90, " ".join(rng.choices(["tree", "stone", "river", "x"], k=rng.randint(0, 900))), i) for i in range(100)]
    rows += [(100, None, 1), (None, "word", 1), (101, "word " * 9000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    out = packed(docs).toPandas()
    assert out[out.doc_id == 101]["length"].sort_values().tolist() == [9001 - 8192, 4096, 4096]
    assert out[out.doc_id == 100]["length"].tolist() == [1]
    for _, part in out.sort_values("offset").groupby("sequence_id"):
        ends = part["offset"] + part["length"]
        assert part["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 4096
    assert len(out.groupby(["sequence_id", "offset"])) == len(out)
    assert packed(docs.limit(0)).count() == 0


def test_sequences_hold_every_token(spark):
    docs = spark.createDataFrame([(i, "tree stone " * (i * 40)) for i in range(60)] + [(99, None)], "doc_id long, text string")
    pieces = packed(docs, with_ids=True)
    whole_ids = {r.sequence_id: bytes(r.ids) for r in sequences(pieces).collect()}
    encode, rebuilt = whole(FILES[1]), {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        part = whole_ids[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
        rebuilt[r.doc_id] = rebuilt.get(r.doc_id, b"") + part
    assert rebuilt == {r.doc_id: encode(r.text or "") + (1).to_bytes(4, "little") for r in docs.collect()}
    assert max(map(len, whole_ids.values())) <= 4 * 4096


def test_other_columns_pass_through(spark):
    pieces = spark.createDataFrame([(3, "a", 9), (3, "b", 9), (2, None, None)], "length int, task string, row int")
    out = pack(pieces, 6)
    assert out.columns == ["length", "task", "row", "sequence_id", "offset"]
    assert {(r["task"], r["length"]) for r in out.collect()} == {("a", 3), ("b", 3), (None, 2)}
