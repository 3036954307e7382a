"""Text quality scores learnt from trusted good texts and unlabelled web text.

Positive-unlabelled learning: only texts known to be good carry a label, and
unlabelled texts are a mixture in which a share ``prior`` is good too. The
network minimises the unbiased risk of that mixture, kept non-negative
(Kiryo et al., 2017), so it can't fit the unlabelled texts as if all were bad.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import table

#: Texts drawn for the fit, of trusted good ones and of unlabelled ones alike.
FIT_ROWS = 20_000
#: Texts that score lower are rejected.
KEEP_FROM = 0.3

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = slice(65, 91)
_PLAIN = np.frombuffer(b".,;:'\"-()?!", np.uint8)
_SYMBOLS = np.setdiff1d([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], _PLAIN)
N_FEATURES = 13


def features(text: str | None) -> list[float]:
    """Counts that tell prose from shouting, tables, symbol noise and repetition.

    They depend on the text alone, whatever its language; an empty text has
    zeros throughout.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * N_FEATURES
    n, size = len(words), len(raw)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = max(1, of[_LETTERS].sum())
    counts = Counter(words)
    lines = raw.split(b"\n")
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(n),
        letters / n,
        of[_UPPER].sum() / letters,
        of[_SYMBOLS].sum() / n,
        of[_PLAIN].sum() / n,
        (of[33] + of[63]) / n,
        of[48:58].sum() / size,
        of[10] / n,
        sum(map(bytes.isalpha, words)) / n,
        np.log(len(counts) + 1) / np.log(n + 1),
        max(counts.values()) / n,
        1 - (pairs + 1) / n,
        1 - len(set(lines)) / len(lines),
    ]


@dataclass
class Network:
    """A one-layer network on standardised features; ``score`` is within 0 to 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def margin(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.tanh(x @ a + b)
        return hidden @ c + d, hidden

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.standard(x))[0]))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, *, hidden: int = 16, steps: int = 3000,
        batch: int = 1024, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> Network:
    """Minimise the non-negative unbiased risk with sigmoid loss.

    ``good`` holds features of trusted positives, ``mixed`` of unlabelled
    texts, ``prior`` the share of positives among the latter.
    """
    rng = np.random.default_rng(seed)
    net = Network(mixed.mean(0), mixed.std(0) + 1e-6, [
        rng.normal(0, good.shape[1] ** -0.5, (good.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    good, mixed = net.standard(good), net.standard(mixed)
    first = [np.zeros_like(w) for w in net.weights]
    second = [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        p = good[rng.integers(0, len(good), batch)]
        u = mixed[rng.integers(0, len(mixed), batch)]
        x = np.concatenate([p, u])
        out, h = net.margin(x)
        s = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        slope = s * (1 - s)
        # The loss of calling a text bad is s, of calling it good 1 - s.
        rest = s[batch:].mean() - prior * s[:batch].mean()
        if rest >= 0:
            g = np.concatenate([-2 * prior * slope[:batch], slope[batch:]]) / batch
        else:
            g = np.concatenate([prior * slope[:batch], -slope[batch:]]) / batch
        gh = np.outer(g, net.weights[2]) * (1 - h * h)
        for i, grad in enumerate([x.T @ gh, gh.sum(0), h.T @ g, g.sum(keepdims=True)]):
            grad = grad + decay * net.weights[i]
            first[i] += 0.1 * (grad - first[i])
            second[i] += 0.001 * (grad * grad - second[i])
            net.weights[i] -= (rate * (first[i] / (1 - 0.9 ** step))
                               / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8))
    return net


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return texts.map(features)


def _matrix(df: DataFrame) -> np.ndarray:
    rows = [r[0] for r in df.select("x").collect()]
    return np.array(rows, float).reshape(len(rows), N_FEATURES)


def learn_quality(docs: DataFrame, trusted: DataFrame, prior: float,
                  fit_rows: int = FIT_ROWS) -> Network | None:
    """Fit on ``docs`` (doc_id, text), of which the ids in ``trusted`` are known to be good.

    At most ``fit_rows`` trusted ids and about as many unlabelled texts, drawn
    evenly, are read for the fit. None when there is nothing to learn from.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    good = _matrix(docs.join(F.broadcast(ids), "doc_id").select("doc_id", text_features("text").alias("x"))
                   .groupBy("doc_id").agg(F.first("x").alias("x")))
    share = min(1.0, fit_rows / max(1, docs.count()))
    mixed = _matrix(docs.sample(share, seed=7).select(text_features("text").alias("x")))
    if not len(good) or not len(mixed):
        return None
    return fit(good, mixed, prior)


def quality_score(text: Column, network: Network | None) -> Column:
    """The score of each text; 0.5 throughout when no network could be fitted."""
    if network is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t) for t in texts], float).reshape(len(texts), N_FEATURES)
        return pd.Series(network.score(rows))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by their CRC-32; their labels are never learnt from.

    A null id counts as an empty one, which is held out.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Fit with the good texts of ``labels`` (doc_id, quality) outside the held-out fifth.

    The class prior is the share of good texts among those labels. A document
    with contradicting labels is not trusted.
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    prior = known.agg(F.avg("quality")).first()[0]
    return learn_quality(docs, known.where("quality = 1"), prior) if prior else None


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    network = learn_from_labels(docs, table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text scores under the limit."""
    network = learn_from_labels(docs, labels)
    return docs.where(quality_score(F.col("text"), network) >= KEEP_FROM)
