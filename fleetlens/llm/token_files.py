"""Token ids of documents in binary files, packed into 64-bit words by Simple-8b.

A file is a run of records, each closed by ``MARK``. A record holds whole
documents, as little-endian 64-bit words:

    4 words        part, ids of the part before this record, ids here, documents here
    2 per document doc_id; its number of ids (bit 63: the doc_id is null)
    3 words        blocks, packed words, escaped ids
    1 per block    number of the block's first packed word
    packed words   4 bits say how many ids of how many bits fill the other 60
    escaped ids    ids of over 60 bits, in full

A block is ``BLOCK`` ids and starts on a new word, so blocks can be decoded
apart or, as here, all at once without a loop. Parts follow each other in
ascending doc_id order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import table
from fleetlens.llm.tokens import encoder, tokenizer_path
from fleetlens.session import fresh_path

#: Bits of an id by selector; 60 // bits ids fill a word.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
ESCAPE = 15
BLOCK = 1024
#: Ends every record; eight bytes keep the next one aligned.
MARK = "ENDBLOCK"
#: Pieces that the encoder remembers.
KNOWN_PIECES = 600_000
#: A record is closed at so many ids, a file at so many records.
RECORD_IDS, FILE_RECORDS = 1 << 16, 128


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words, the first word of every block, and the escaped ids."""
    n = len(ids)
    ids = ids.astype("<u8")
    # The least selector for each id. Room after every block lets its last word be part empty.
    blocks = -(-n // BLOCK)
    need = np.zeros((blocks, BLOCK + 64), np.uint8)
    flat = np.zeros(blocks * BLOCK, np.uint8)
    for width in WIDTHS:
        flat[:n] += ids >= 1 << int(width)
    need[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    most = [need]  # the largest need of 1, 2, 4, ... ids from each place on
    for j in range(5):
        most.append(most[j].copy())
        np.maximum(most[j][:, :-1 << j], most[j][:, 1 << j:], out=most[j + 1][:, :-1 << j])
    kind = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    for k in range(len(WIDTHS) - 1, -1, -1):
        count = int(COUNTS[k])
        part = most[count.bit_length() - 1]
        rest = count - (1 << count.bit_length() - 1)
        kind[np.maximum(part[:, :BLOCK], part[:, rest:rest + BLOCK]) <= k] = k
    kind = kind.ravel()[:n]
    place = np.arange(n)
    step = np.minimum(np.append(COUNTS, [1, 1])[kind], np.minimum(BLOCK - place % BLOCK, n - place))
    starts, at, steps = [], 0, step.astype(np.uint8).tobytes()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    kind, step = kind[starts], step[starts]
    words = kind.astype("<u8") << np.uint64(60)
    for k, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        of = np.flatnonzero(kind == k)
        slots = np.arange(count)
        here = slots < step[of, None]
        values = np.where(here, ids[np.minimum(starts[of, None] + slots, n - 1)], 0).astype("<u8")
        words[of] |= np.bitwise_or.reduce(values << (slots * width).astype("<u8"), axis=1)
    escapes = np.flatnonzero(kind == ESCAPE)
    words[escapes] |= np.arange(len(escapes), dtype="<u8")
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)).astype("<u8"), ids[starts[escapes]]


def unpack_ids(words: np.ndarray, firsts: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of :func:`pack_ids`."""
    ids = np.zeros(n, "<u8")
    kind = (words >> np.uint64(60)).astype(np.int64)
    count = np.append(COUNTS, [1, 1])[kind]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts.astype(np.int64), len(words))))
    starts = before - before[firsts.astype(np.int64)][block] + block * BLOCK
    ends = np.minimum((block + 1) * BLOCK, n)
    for k, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        of = np.flatnonzero(kind == k)
        slots = np.arange(count)
        values = words[of, None] >> (slots * width).astype("<u8") & np.uint64((1 << int(width)) - 1)
        places = starts[of, None] + slots
        here = places < ends[of, None]
        ids[places[here]] = values[here]
    escapes = np.flatnonzero(kind == ESCAPE)
    ids[starts[escapes]] = escaped[(words[escapes] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def _record(part: int, before: int, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    values = np.frombuffer(b"".join(ids), "<u4")
    words, firsts, escaped = pack_ids(values)
    docs = np.array([(0 if d is None else d, len(i) // 4 - (1 << 63 if d is None else 0))
                     for d, i in zip(doc_ids, ids)], "<i8")
    return b"".join([np.array([part, before, len(values), len(ids)], "<i8").tobytes(), docs.tobytes(),
                     np.array([len(firsts), len(words), len(escaped)], "<i8").tobytes(),
                     firsts.tobytes(), words.tobytes(), escaped.tobytes()])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every ``text`` and ``end_id`` to files under ``path``, in doc_id order.

    ``docs`` has doc_id (long; nulls first) and text (null: empty); repeated
    rows are all written. Texts are sorted before they are encoded, so they are
    encoded once, and Spark's own writer commits the files on any file system.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, end, part = encoder(tokenizer, KNOWN_PIECES).ids, end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        doc_ids, ids, held, before = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(None if doc_id is None else int(doc_id))
                ids.append(of(text) + end)
                held += len(ids[-1]) // 4
                if held >= RECORD_IDS:
                    yield pd.DataFrame({"record": [_record(part, before, doc_ids, ids)]})
                    doc_ids, ids, held, before = [], [], 0, before + held
        if ids:
            yield pd.DataFrame({"record": [_record(part, before, doc_ids, ids)]})

    # Ids travel as text: pandas has no 64-bit integers beside nulls.
    (docs.select(F.col("doc_id").cast("long").alias("at"), "text").repartitionByRange("at").sortWithinPartitions("at")
     .select(F.col("at").cast("string").alias("doc_id"), "text").mapInPandas(encode, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", MARK)
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _records(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per record its first four words, its documents, and the word after them."""
    words = np.frombuffer(content, "<i8")
    at = 0
    while at < len(words):
        head = words[at:at + 4]
        body = at + 4 + 2 * int(head[3])
        yield head, words[at + 4:body].reshape(-1, 2), body
        at = body + 3 + int(words[body:body + 3].sum()) + 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document under ``path``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(h[0], h[2]) for c in batch["content"] for h, _, _ in _records(c)],
                               columns=["part", "n"])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                words = np.frombuffer(content, "<u8")
                for (part, before, n, _), docs, at in _records(content):
                    a, b, c = np.cumsum([at + 3, *words[at:at + 2].astype(int)])
                    ids = unpack_ids(words[b:c], words[a:b], words[c:c + int(words[at + 2])], int(n)).astype("<u4")
                    counts = docs[:, 1] & ((1 << 63) - 1)
                    ends = np.cumsum(counts)
                    yield pd.DataFrame({
                        "doc_id": [None if m < 0 else str(d) for d, m in docs], "part": part,
                        "inside": before + ends - counts,
                        "ids": [ids[e - k:e].tobytes() for e, k in zip(ends, counts)]})

    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInPandas(sizes, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    # One row per written part.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (files.mapInPandas(decode, "doc_id string, part long, inside long, ids binary")
            .join(F.broadcast(before), "part")
            .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("before") + F.col("inside")).alias("start"), "ids"))


def token_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    path = fresh_path(spark, "token-files")
    write_token_files(table(spark, base_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json", folder), end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
