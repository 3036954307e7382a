"""Draws documents that resemble a target collection, by importance weights of hashed word features.

Every run of one or two words counts in a bucket of its CRC-32. A bucket's gain
says how much more often the target collection fills it than the documents do;
a document's weight is its mean gain. Seeded Gumbel noise on the weights turns
taking the highest scores into sampling without replacement.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from fleetlens.llm.common import stored, table

#: Digits, letters and all non-ASCII characters make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CUT = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Characters that are split at once; the splitter slows down on long texts.
_SPAN = 1 << 12


@functools.cache
def _splitter() -> PreTokenizer:
    return Split(Regex(WORD), "removed", invert=True)


def word_offsets(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every word of ``text``."""
    split, at = _splitter().pre_tokenize_str, 0
    while at < len(text):
        cut = _CUT.search(text, at + _SPAN)
        end = cut.start() if cut else len(text)
        for _, (first, last) in split(text[at:end]):
            yield at + first, at + last
        at = end


def feature_buckets(text: str | None, buckets: int, most_words: int = 2) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``most_words`` words, joined by one space.

    A-Z count as a-z.
    """
    text = (text or "").translate(_LOWER)
    words = [text[a:b].encode("utf-8", "surrogatepass") for a, b in word_offsets(text)]
    runs = list(map(crc32, words))
    out = [np.array(runs, np.int64)]
    spaced = [b" " + word for word in words]
    for size in range(1, most_words):
        # The checksum of a run goes on from that of the run one word shorter.
        runs = list(map(crc32, spaced[size:], runs))
        out.append(np.array(runs, np.int64))
    return len(words), np.concatenate(out) % buckets


def with_features(docs: DataFrame, buckets: int, most_words: int = 2, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys``, ``n_words`` and ``features`` (buckets as packed integers) of every row of ``docs``."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    @F.pandas_udf("n_words long, features binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = [feature_buckets(t, buckets, most_words) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "features": [f.astype(kind).tobytes() for _, f in rows]})

    return docs.select(*keys, count("text").alias("f")).select(*keys, "f.n_words", "f.features")


def histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """Features in every bucket; tasks add up their own rows first, and only sums reach the driver."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                sums += np.bincount(np.frombuffer(features, kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": sums})

    total = np.zeros(buckets, np.int64)
    for bucket, n in featured.select("features").mapInPandas(add, "bucket int, n long").groupBy("bucket").sum("n").collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target; empty ones count as one."""
    n = len(source)
    s_all, t_all = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on ``seed`` and ``key`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             most_words: int = 2, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs`` (doc_id, text).

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and ranked from 1, the highest score first, ties to the smaller doc_id;
    ``rank`` is null for the others. Null texts, here and in ``target``
    (text), have no features; a text without any has weight 0. Rows with one
    doc_id get the same noise; a null doc_id comes last among ties.
    """
    featured = stored(with_features(docs, buckets, most_words, ("doc_id",)), "features")
    gain = gains(histogram(featured, buckets), histogram(with_features(target, buckets, most_words), buckets))
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    @F.pandas_udf("n_features long, weight long")
    def weigh(features: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(f, kind) for f in features]
        return pd.DataFrame({"n_features": [len(f) for f in found],
                             "weight": [int(gain[f].sum()) // len(f) if len(f) else 0 for f in found]})

    scored = stored(featured.select("doc_id", "n_words", weigh("features").alias("w"))
                    .select("doc_id", "n_words", "w.n_features", "w.weight",
                            (F.col("w.weight") + _noise(F.col("doc_id"), seed)).alias("score")), "scores")
    return _ranked(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``rank`` for the best ``percent`` of the eligible rows.

    Scores are whole numbers between about -50,000 and 70,000, so their counts
    fit in one task and a broadcast. Noise spreads documents over the scores,
    so ranking those of one score at a time leaves no large group.
    """
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    above = counts.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
                          F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("draw"))
    placed = scored.join(F.broadcast(above), "score", "left")
    near = F.coalesce(eligible & (F.col("above") < F.col("draw")), F.lit(False))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    drawn = placed.where(near).withColumn("rank", place).withColumn(
        "rank", F.when(F.col("rank") <= F.col("draw"), F.col("rank")))
    return drawn.unionByName(placed.where(~near).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the texts of the benchmark."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
