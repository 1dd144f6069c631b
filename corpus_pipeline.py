"""From raw documents to the shards of a training corpus.

Every stage takes (spark, docs, tables_dir) and works on all documents that the one before it kept.
``run`` writes each result as Parquet in the shared folder, where the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from bramble.llm.tables import stored
from bramble.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts. It learns from the labelled documents of the
    given tables."""
    model = toxicity.fit(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "labels").where(jobs.TOXICITY_LEARNED))
    return docs.where(toxicity.score_column(model, "text") < jobs.REJECTED_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.DIFFERING_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the numbers that give every source its target share of the words."""
    mixed = mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_PASSES)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the number of their shard."""
    return sharding.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
