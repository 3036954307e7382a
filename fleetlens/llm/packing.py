"""Pack tokenised documents into fixed-length sequences with little padding.

Best-fit decreasing over the histogram of lengths: the plan handles runs of
equal lengths at once, so it costs as much for a thousand documents as for a
trillion. Documents then take planned slots by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 4096


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length, in runs.

    A run ``(length, rank, n, sequence, each, offset)`` places the ``n`` pieces
    of that length from that rank on, ``each`` in every sequence from
    ``sequence`` on, the first of them at ``offset``.
    """
    runs, opened = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # space left -> first sequence and number of sequences
    spaces: list[int] = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(spaces, length)
            if i < len(spaces):
                space = spaces[i]
                first, n = free[space].pop()
                if not free[space]:
                    del free[space], spaces[i]
            else:
                space, first, n = size, opened, -(-left // (size // length))
                opened += n
            each = space // length
            if left < each:
                each = left
            used = min(n, left // each)
            runs.append((length, rank, used * each, first, each, size - space))
            rank, left = rank + used * each, left - used * each
            for rest, at, many in ((space - each * length, first, used), (space, first + used, n - used)):
                if rest and many:
                    if rest not in free:
                        free[rest] = []
                        insort(spaces, rest)
                    free[rest].append((at, many))
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by their ``length`` (1 to ``size``).

    Other columns pass through. Ranks within a length are counted per input
    task and then shifted, so no task sees all pieces of a frequent length. They
    follow row numbers that are stored with the pieces, so a task that runs
    again gives the same places.
    """
    rows = stored(pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"),
                                F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("nth")), "pieces")
    by_task = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    shifts = by_task.withColumn("shift", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = rows.sparkSession.createDataFrame(
        plan_slots(counts, size), "length long, rank long, n long, first long, each long, start long")
    order = Window.partitionBy("length", "task").orderBy("nth")
    ranked = (rows.withColumn("at", F.row_number().over(order) - 1)
              .join(shifts.drop("n"), ["length", "task"]).withColumn("at", F.col("at") + F.col("shift")))
    inside = (F.col("at") >= F.col("rank")) & (F.col("at") < F.col("rank") + F.col("n"))
    nth = F.col("at") - F.col("rank")
    return (ranked.join(F.broadcast(runs.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & inside)
            .select("row.*", (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("start") + nth % F.col("each") * F.col("length")).alias("offset")))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The ids of every document and ``end_id``, in pieces of at most ``size`` ids.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit integers). A null text has only
    the end id.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).ids, end_id.to_bytes(4, "little")
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            out, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    out.append((doc_id, n, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 1 << 23:
                    yield pd.DataFrame(out, columns=names)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    narrow = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return (narrow.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def packed(docs: DataFrame, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids.

    ``with_ids`` adds the ids themselves, as :func:`sequences` needs them. A
    null or empty text is a piece with only the end id; repeated rows are
    packed as often as they occur; without rows there are no sequences.
    """
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json", folder), end_id=1)
    ids = ["ids"] if with_ids else []
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *ids))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of whole sequences, little-endian unsigned 32-bit integers, from packed pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda got, part: F.concat(got, part["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed(table(spark, base_dir, "documents"))
