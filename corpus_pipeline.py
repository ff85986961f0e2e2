"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the rows its predecessor kept and is written before the
next one starts, so a failed stage restarts from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcurate.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from nestcurate.sources.tables import fresh_dir, load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return toxicity.drop_toxic(docs, load(spark, sf_dir, "labels"), queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix whose sources, languages and topics have their target shares of the tokens."""
    return mixing.in_mix(mixing.mix_corpus(docs, queries.MIX_EXPONENT, queries.MIX_KEEP))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return sharding.histogram_shards(docs, queries.shard_key(), queries.shard_size(), queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept as Parquet under the shared folder."""
    docs = load(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
