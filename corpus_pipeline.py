"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on every document
its predecessor kept. ``run`` writes each stage's result as Parquet to the shared
folder and reads it back for the next one, so a lost executor costs one stage at most.

1. language: drops documents whose text has no letter, and so no language.
2. near copies: keeps one document of each group linked by similar word shingles.
3. benchmark: drops documents that contain a benchmark item.
4. mixture: takes documents of each source up to its target weight.
5. shards: adds the shard of each document; shards have nearly equal bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm import decontaminate, jobs, language_id, mixing, set_join, sharding
from feedpulse.session import new_run_dir

#: Share of the remaining tokens that the mixture takes.
MIXTURE_SHARE = 0.7


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.keep_identified(docs, jobs.language_model(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return set_join.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, jobs.read(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.Mixture(docs, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, budget=MIXTURE_SHARE).select(docs)


def training_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.with_shard(docs, jobs.SHARDS)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; returns the sharded documents."""
    docs, folder = jobs.read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, tables_dir).write.parquet(path := f"{folder}/stage-{number}")
        docs = spark.read.parquet(path)
    return docs
