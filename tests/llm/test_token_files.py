"""Exact round trips of packed ids and of whole tables."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import token_files
from fleetlens.llm.tokens import tokenizer_path
from fleetlens.session import fresh_path


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2 ** 64 - 1), st.integers(0, 63), st.integers(1, 700)), max_size=8))
def test_any_ids_come_back(runs):
    ids = np.array([value >> shift for value, shift, n in runs for _ in range(n)], "<u8")
    words, firsts, escaped = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(words, firsts, escaped, len(ids)) == ids).all()
    assert len(firsts) == -(-len(ids) // token_files.BLOCK)


@pytest.mark.parametrize("record_ids", [1 << 16, 20])
def test_files_hold_every_document_in_order(spark, monkeypatch, record_ids):
    monkeypatch.setattr(token_files, "RECORD_IDS", record_ids)
    monkeypatch.setattr(token_files, "FILE_RECORDS", 3)
    rows = [(i * 7 % 300, f"Text {i}, with words. " * (i % 9), "s") for i in range(300)]
    rows += [(None, "no id", "s"), (500, None, None), (501, "", "s"), (-4, "ENDBLOCK\n" * 30_000, "s"), (500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    path, tokenizer = fresh_path(spark, "files"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, tokenizer, end_id=0)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    whole, start = Tokenizer.from_file(tokenizer), 0
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == start and ids == whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        start += len(ids)


def test_no_rows(spark):
    docs, path = spark.createDataFrame([], "doc_id long, text string"), fresh_path(spark, "files")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    assert token_files.read_token_files(spark, path).count() == 0
