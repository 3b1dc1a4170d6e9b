"""The corpus operators over whole tables, with production parameters.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import (decontamination, langid, mixing, near_copies, near_vectors, personal_data, repeats,
                         sharding, token_counts, toxicity, warc)
from paddock.llm.tables import read

SHARDS = sharding.even_tree(regions=4, racks=2, shards=2)
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived as a WARC record, read back and indexed."""
    return warc.archive_pages(read(spark, folder, "pages"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return langid.identify_documents(read(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 16 shards, and its shard if one more is added."""
    return sharding.shard_documents(read(spark, folder, "documents"), SHARDS)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources reach their target words."""
    return mixing.plan_mix(read(spark, folder, "documents")).drop("source", "copies")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def find_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other names and numbers."""
    return decontamination.find_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, cards and phone numbers in every document."""
    return personal_data.find_personal_data(read(spark, folder, "documents"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets are at least 0.8 similar."""
    return near_copies.find_near_copies(read(spark, folder, "documents"))


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.93."""
    return near_vectors.find_near_vectors(read(spark, folder, "embeddings"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window.

    The environment variable ``TOKENIZER_DIR`` names the folder of tokenizer files.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(read(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
