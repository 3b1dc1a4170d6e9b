"""The training-corpus pipeline: from raw documents to sharded, mixed, clean ones.

Each stage takes ``(spark, docs, sf_dir)``, the documents that the stage before
kept and the folder of the other tables, and returns a DataFrame.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontamination, langid, mixing, near_copies, sharding
from paddock.llm.queries import SHARDS
from paddock.llm.tables import Work, read


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, of random letters, or in a language that no document is labelled with."""
    return langid.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_matches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, literally or with changed names and numbers."""
    return decontamination.remove_matches(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target words."""
    return mixing.mix_documents(docs)


def add_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard."""
    return sharding.add_shard(docs, SHARDS)


STAGES = [
    ("identify languages", keep_identified),
    ("drop near copies", drop_near_copies),
    ("drop benchmark matches", drop_benchmark_matches),
    ("mix sources", mix_sources),
    ("add shards", add_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    work = Work(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"{number}_{name.replace(' ', '_')}")
    return docs
