"""The whole pipeline: what it keeps can be rebuilt from the packed tokens, also from odd and empty tables."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
from fleetlens.llm.common import table
from fleetlens.llm.tokens import encoder, tokenizer_path


def rebuilt(spark, folder):
    ids = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect():
        ids.setdefault(r.doc_id, b"")
        assert len(ids[r.doc_id]) == 4 * r.start
        ids[r.doc_id] += bytes(r.ids)
    return ids


def test_kept_documents_are_whole(spark, odd_dir):
    texts = {r.doc_id: r.text for r in table(spark, odd_dir, "documents").collect()}
    got = rebuilt(spark, odd_dir)
    encode = encoder(tokenizer_path("word_bpe_49k.json")).ids
    assert 0 < len(got) < len(texts)
    assert all(ids == encode(texts[doc_id]) + (1).to_bytes(4, "little") for doc_id, ids in got.items())


def test_no_documents(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="no-documents-")
    table(spark, odd_dir, "documents").limit(0).write.parquet(os.path.join(folder, "documents.parquet"))
    table(spark, odd_dir, "labels").write.parquet(os.path.join(folder, "labels.parquet"))
    assert rebuilt(spark, folder) == {}
