"""From raw documents to training shards, in five stages.

Every stage takes the session, the documents left by the stage before it and the folder of the tables,
and returns documents; the last adds where they go. ``run`` writes each result to the shared work
folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederline.llm import contamination, lang_id, mixing, resharding, shingle_join
from feederline.llm.stored import stored

OLD_SHARDS, NEW_SHARDS = 16, 24


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the corpus' languages."""
    return lang_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh the square root of their size."""
    return mixing.mix_sources(docs, copy_column="mixed_copy").select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Move documents from the hashed layout to shards of equal bytes."""
    return resharding.reshard(docs, resharding.hashed_shard(OLD_SHARDS), OLD_SHARDS, [1] * NEW_SHARDS)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("assign_shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
