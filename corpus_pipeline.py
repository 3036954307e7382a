"""From raw documents to packed training sequences, one written stage after the other.

Bad texts go, one document of every near-duplicate group stays, sources,
languages and topics are sampled to their target shares, and what is left is
packed into sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import stored, table
from fleetlens.llm.mixing import mixed
from fleetlens.llm.packing import packed
from fleetlens.llm.quality import keep_good
from fleetlens.llm.simhash import keep_one_of_each


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs, shingle_words=3, max_bits=3)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed(docs, with_ids=True)


STAGES = [
    ("quality filter", quality_filter),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces with their token ids.

    ``fleetlens.llm.packing.sequences`` joins them into training sequences. Null
    and empty texts are judged like others; of repeated rows one stays.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
