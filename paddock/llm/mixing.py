"""Mixing sources to target weights by whole and hash-drawn repeats of documents.

The words of each source are added up.  The mix's total is shared over the
sources by weight; a source that would be repeated more than ``most_repeats``
times stops there, and what it leaves is shared again by weight.  Target over
size is a source's repetition rate: each of its documents is taken
``floor(rate)`` times, and once more when a hash of its id falls below the
rate's fraction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.tables import Work
from paddock.operators.outcomes import dense_positions

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """``weights`` repeat over the sources in code-point order, the null source last."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    most_repeats: float = 2.0
    seed: int = 17


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix, work: Work) -> DataFrame:
    """``source``, ``source_size``, ``target`` from the size of every document.

    Weights follow the sources' positions, which are numbered without a global
    sort in one task.  The level at which uncapped sources stand (target over
    weight) rises with each pass until no source is above its cap; each pass
    sends one row to the driver.
    """
    spark = sizes.sparkSession
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("place", F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"),
                                      F.coalesce("source", F.lit(""))))
    per_source = work.keep(per_source, "source_sizes")
    placed = dense_positions(per_source, "place", "position", int(spark.conf.get("spark.sql.shuffle.partitions")))
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    placed = work.keep(placed.select(
        "source", "source_size", (F.col("source_size") * mix.most_repeats).alias("cap"),
        F.element_at(weights, (F.col("position") % len(mix.weights) + 1).cast("int")).alias("weight")), "source_weights")

    level, capped_before = 0.0, -1
    while True:
        capped = F.col("cap") <= F.col("weight") * F.lit(level)
        row = placed.agg(F.sum("source_size").alias("total"), F.count_if(capped).alias("capped"),
                         F.sum(F.when(capped, F.col("cap"))).alias("fixed"),
                         F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if row["capped"] == capped_before or not row["open"]:
            break
        capped_before = row["capped"]
        level = max(level, ((row["total"] or 0) * mix.share - (row["fixed"] or 0.0)) / row["open"])
    if not row["open"]:
        level = float("inf")
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level))
    return placed.select("source", "source_size", target.alias("target"))


def copies_of(key: Column, target: Column, source_size: Column, seed: int) -> Column:
    """How often a document is taken: the rate's whole part, plus one by a draw on the id's hash."""
    rate = F.when(source_size > 0, target / source_size).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def plan_mix(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    A null source is a source of its own and a null text has size 0.  Repeated
    rows share one draw.  Other columns are ignored; an empty table gives an
    empty plan.
    """
    work = Work(documents.sparkSession, "mix")
    sizes = work.keep(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = broadcast_if_small(source_targets(sizes, mix, work).withColumnRenamed("source", "_source"))
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies_of(F.col("doc_id"), F.col("target"), F.col("source_size"), mix.seed))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: every document row as often as the plan takes it, with all its columns.

    Null and empty texts count no words but are drawn like others of their
    source, unless the whole source has none; then they go.  Repeated rows share
    one draw.  An empty table gives an empty one.
    """
    work = Work(documents.sparkSession, "mix")
    sizes = documents.select("source", word_count(F.col("text")).alias("size"))
    targets = broadcast_if_small(source_targets(sizes, mix, work).withColumnRenamed("source", "_source"))
    rows = documents.select(F.struct("*").alias("row"))
    times = copies_of(F.col("row.doc_id"), F.col("target"), F.col("source_size"), mix.seed)
    return (rows.join(targets, F.col("row.source").eqNullSafe(F.col("_source")))
            .select("row", F.explode(F.array_repeat(F.lit(True), times.cast("int"))).alias("_copy"))
            .select("row.*"))
