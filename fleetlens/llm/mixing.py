"""Sample documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table

#: Topics by the first pattern that a text holds; texts without any are "general".
TOPICS = {"legal": r"(?i)\blicen[cs]e", "contacts": r"\w@\w+\.\w", "tables": r" \| "}
#: What a cell of documents has in common; nulls are a category like others.
AXES = ["source", "lang", "topic"]
#: Cells that are fitted in memory; more are fitted as a Spark table.
LOCAL_CELLS = 200_000
#: Most rounds of a fit, and the change, as a share of the tokens to keep, at which it ends.
ROUNDS, SETTLED = 200, 1e-9


def topic_of(text: Column, patterns: dict[str, str] = TOPICS) -> Column:
    return F.coalesce(*[F.when(text.rlike(p), name) for name, p in patterns.items()], F.lit("general"))


def tempered(totals: np.ndarray, power: float) -> np.ndarray:
    """Shares in proportion to ``totals ** power``: under 1 it lifts small categories."""
    raised = np.where(totals > 0, totals.astype(float) ** power, 0)
    return raised / raised.sum()


def rake(tokens: np.ndarray, targets: list[np.ndarray], budget: float, places: list[np.ndarray] | None = None) -> np.ndarray:
    """Token weights per cell whose sums along each axis match ``targets``.

    Iterative proportional fitting: scale the cells to one marginal after the
    other until all hold. ``budget`` is the share of all tokens to keep. No
    cell can give more tokens than it has, so cells that would are held there
    and the others make up for them. ``tokens`` is a full grid, or a list of
    cells with the place of each along every axis in ``places``.
    """
    if places is None:
        places = [axis.ravel() for axis in np.indices(tokens.shape)]
    most = tokens.ravel().astype(float)
    weights, total = most, budget * most.sum()
    for _ in range(ROUNDS):
        before = weights
        for place, target in zip(places, targets):
            have = np.bincount(place, weights, len(target))
            weights = weights * np.divide(target * total, have, out=np.zeros_like(have), where=have > 0)[place]
        weights = np.minimum(weights, most)
        if np.abs(weights - before).max() <= SETTLED * total:
            break
    return weights.reshape(tokens.shape)


def local_chances(cells: DataFrame, budget: float, power: float) -> DataFrame:
    """``cells`` (source, lang, topic, n) with the probability of each, fitted in memory."""
    rows = cells.orderBy(*AXES).collect()
    tokens = np.array([r["n"] for r in rows], float)
    chances = np.ones(len(rows))
    if tokens.sum() > 0:
        places = [pd.factorize(np.array([r[name] for r in rows], object), use_na_sentinel=False)[0] for name in AXES]
        targets = [tempered(np.bincount(place, tokens), power) for place in places]
        np.divide(rake(tokens, targets, budget, places), tokens, out=chances, where=tokens > 0)
    return cells.sparkSession.createDataFrame(
        [(*r, c) for r, c in zip(rows, chances.tolist())], "source string, lang string, topic string, n long, probability double")


def table_chances(cells: DataFrame, budget: float, power: float) -> DataFrame:
    """The same as :func:`local_chances` for any number of cells: each round of :func:`rake` is a written table."""
    total = budget * (cells.agg(F.sum("n")).first()[0] or 0)
    if not total:
        return cells.withColumn("probability", F.lit(1.0))

    def with_sums(df: DataFrame, name: str, value: Column, to: str) -> DataFrame:
        sums = df.groupBy(F.col(name).alias("of")).agg(F.sum(value).alias(to))
        return df.join(sums, F.col(name).eqNullSafe(F.col("of"))).drop("of")

    weights = cells.withColumn("weight", F.col("n").cast("double"))
    for name in AXES:
        raised = F.when(F.col("all") > 0, F.col("all") ** power).otherwise(0.0)
        whole = cells.groupBy(name).agg(F.sum("n").alias("all")).agg(F.sum(raised)).first()[0]
        weights = with_sums(weights, name, F.col("n"), "all").withColumn(f"{name}_goal", raised / whole * total).drop("all")
    weights = stored(weights, "mixing-weights")
    for _ in range(ROUNDS):
        scaled = weights.withColumn("before", F.col("weight"))
        for name in AXES:
            scaled = with_sums(scaled, name, F.col("weight"), "have").withColumn("weight", F.when(
                F.col("have") > 0, F.col("weight") * F.col(f"{name}_goal") / F.col("have")).otherwise(0.0)).drop("have")
        scaled = stored(scaled.withColumn("weight", F.least("weight", F.col("n").cast("double"))), "mixing-weights")
        weights = scaled.drop("before")
        if scaled.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] <= SETTLED * total:
            break
    return weights.select(*AXES, "n", F.when(F.col("n") > 0, F.col("weight") / F.col("n")).otherwise(1.0).alias("probability"))


def mixing_probabilities(docs: DataFrame, budget: float = 0.8, power: float = 0.7,
                         seed: int = 42) -> DataFrame:
    """Every document as struct ``row`` with ``topic``, ``n_tokens``, ``probability`` and ``sampled``.

    Every source, language and topic has a target of its own: its tempered
    share of all tokens (words). A document is sampled when a hash of its id and text
    falls under its cell's probability, so reruns and copies agree. Documents
    without words have probability 1 and cost nothing.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                         F.col("lang").cast("string").alias("lang"), topic_of(text).alias("topic"),
                         F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_tokens"),
                         (F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0 ** 64 + 0.5).alias("draw"))
    cells = stored(marked.groupBy(*AXES).agg(F.sum("n_tokens").alias("n")), "mixing-cells")
    if cells.count() <= LOCAL_CELLS:
        chance = F.broadcast(local_chances(cells, budget, power))
    else:
        chance = table_chances(cells, budget, power)
    chance = chance.select(*[F.col(name).alias(f"of_{name}") for name in AXES], "probability")
    return (marked.join(chance, F.col("source").eqNullSafe(F.col("of_source")) & F.col("lang").eqNullSafe(F.col("of_lang"))
                        & (F.col("topic") == F.col("of_topic")))
            .select("row", "topic", "n_tokens", "probability",
                    ((F.col("draw") < F.col("probability")) | (F.col("n_tokens") == 0)).alias("sampled")))


def source_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's sampling probability under the target mix, and whether it is drawn."""
    return mixing_probabilities(table(spark, base_dir, "documents")).select(
        "row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "probability", "sampled")


def mixed(docs: DataFrame) -> DataFrame:
    """The sampled documents, with the columns of ``docs``."""
    return mixing_probabilities(docs).where("sampled").select("row.*")
