"""Turns raw documents into shuffled training shards, stage by stage.

``run`` applies the stages in order. Each one reads what its predecessor
wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotide.llm.contamination import without_passages
from emotide.llm.language import in_known_language
from emotide.llm.mixing import sampled_documents
from emotide.llm.near_duplicates import drop_near_duplicates
from emotide.llm.sharding import shuffled_shards
from emotide.session import stored, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; set ``lang`` on the others."""
    return in_known_language(docs, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, threshold=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))


def sample_to_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to tempered shares of source, language and topic; rare ones may be repeated."""
    return sampled_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its slot in it."""
    return shuffled_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", sample_to_mix),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
