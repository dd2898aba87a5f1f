"""From raw documents to training shards.

Each stage takes the session, what the stage before it kept and the folder of
the landed tables.  Its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, language_id, mixing, near_duplicates, queries, sharding
from pitwall.llm.rows import read_corpus, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.accepted(docs, queries.language_model(spark, sf_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones."""
    return near_duplicates.one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return contamination.decontaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until sources have their target weights."""
    return mixing.mixed(docs, shards=queries.SHARDS)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its slot there."""
    return sharding.stratified_shards(docs, queries.SHARDS)


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
