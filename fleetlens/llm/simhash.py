"""Near-duplicate texts by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.components import components

SEED = 42
# Shingles whose bits are counted at once; bounds the memory of a very long text.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j - 1], SEED) for i, j in zip([0, *ends], last)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i:i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


# The 14 sets of four byte positions whose numbers cancel under XOR. Any five of
# the eight positions hold exactly one of them whole.
BLOCKS = [tuple(i for i in range(8) if m >> i & 1) for m in range(256)
          if m.bit_count() == 4 and not reduce(xor, (i for i in range(8) if m >> i & 1))]
#: Fingerprints that share four bytes are compared pair by pair up to this many.
PAIRED = 256


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _mask(positions: tuple[int, ...]) -> int:
    return sum(255 << 8 * i for i in positions)


def _close(a: str, b: str, max_bits: int) -> Column:
    """Whether two fingerprints share enough whole bytes and differ in few enough bits."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    shared = sum(((F.shiftrightunsigned(differ, 8 * i).bitwiseAND(F.lit(255))) == 0).cast("int")
                 for i in range(8))
    return (shared >= 8 - max_bits) & (F.bit_count(differ) <= max_bits)


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links that join up all close fingerprints of crowded lists, without pairing them.

    Every fingerprint also stands for those one or two bits away. Two that are
    up to three bits apart meet at one that is a single bit from the first and
    two from the second. All who meet there link to its smallest member within
    one bit, so links grow with the fingerprints and not with their pairs.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = []
    for n, block in enumerate(BLOCKS):
        free = [1 << b for b in range(64) if b // 8 not in block]
        for size in range(far + 1):
            flips += [(n, _signed(sum(bits)), size) for bits in combinations(free, size)]
    flip = crowded.sparkSession.createDataFrame(flips, "block int, flip long, bits int")
    met = (crowded.join(F.broadcast(flip), "block")
           .select("block", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"), "fp", "bits"))
    low = (met.where(F.col("bits") <= near).groupBy("block", "at").agg(F.min("fp").alias("low")))
    return met.join(low, ["block", "at"]).where("fp <> low").select("fp", "low").distinct()


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints up to ``max_bits`` (at most 3) apart.

    ``prints`` has one column ``fp`` of distinct 64-bit fingerprints. Three
    bits touch at most three of the eight bytes, so close fingerprints share
    five bytes by position. The index lists each fingerprint under 14 sets of
    four positions, of which any five hold one; whoever meets in a list has
    its shared bytes tallied, and pairs that reach the minimum are verified.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    lists = F.array(*[F.struct(F.lit(n).alias("block"), F.col("fp").bitwiseAND(F.lit(_signed(_mask(b))))
                               .alias("shared")) for n, b in enumerate(BLOCKS)])
    index = prints.select("fp", F.explode(lists).alias("e")).select("fp", "e.block", "e.shared")
    sizes = index.groupBy("block", "shared").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(index.join(sizes, ["block", "shared"]), "fingerprint-index")
    few = met.where(F.col("size") <= PAIRED).drop("size")
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["block", "shared"])
             .where((F.col("a") < F.col("b")) & _close("a", "b", max_bits)).select("a", "b"))
    crowded = met.where(F.col("size") > PAIRED).select("block", "fp")
    return pairs.union(_crowded_links(crowded, max_bits)).distinct()


def with_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``keys``, ``fp`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id of the group of texts that links of
    at most ``max_bits`` differing bits connect. Rows with a null doc_id join
    groups like any other; a group of such rows alone has a null component_id.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    marked = stored(docs.select("doc_id", *keys, of("text").alias("fp")), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = components(close_fingerprints(firsts.select("fp"), max_bits))
    groups = stored(firsts.join(joined, F.col("fp") == F.col("node"), "left")
                    .select("fp", "first_id", F.coalesce("component", "fp").alias("component")), "groups")
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(named, "component").select("fp", "component_id"), "fp")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return with_groups(table(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document left of every near-duplicate group.

    The one with the smallest doc_id stays. Rows that repeat a doc_id and its
    text count as one document.
    """
    row = {"_row_a": F.xxhash64("doc_id", "text"), "_row_b": F.hash("text", "doc_id")}
    keyed = docs.withColumns(row)
    best = (with_groups(keyed, shingle_words, max_bits, tuple(row))
            .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("apart"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *row)).alias("best")))
    return (keyed.dropDuplicates(list(row)).join(best.select("best._row_a", "best._row_b"), list(row), "left_semi")
            .select(docs.columns))
