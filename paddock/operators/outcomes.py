"""Shared pieces of the bulk write jobs: outcome rows, first-wins and dense numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from paddock.functions.messages import outcome_message


def status_of(reason: Column, codes: dict[str, int]) -> Column:
    """Map a reason token to its status; no reason means accepted (0)."""
    expr = F.when(reason.isNull(), F.lit(0))
    for token, code in codes.items():
        expr = expr.when(reason == token, F.lit(code))
    return expr.cast("int")


def outcome_columns(job: str, codes: dict[str, int], reason: str = "_reason") -> list[Column]:
    return [F.col("seq").cast("long").alias("seq"),
            status_of(F.col(reason), codes).alias("status"),
            F.col(reason).alias("reason"),
            outcome_message(job, "seq", reason).alias("message")]


def first_seq(df: DataFrame, keys: list[str], eligible: Column, name: str = "_first") -> DataFrame:
    """Per key, the lowest seq among eligible rows (a first-come-first-served winner).

    A grouped minimum with map-side partial aggregation, not a window: a key
    requested millions of times still shuffles one partial row per task, and
    the join back can be split by adaptive skew handling.
    """
    return df.where(eligible).groupBy(*keys).agg(F.min("seq").alias(name))


def dense_positions(df: DataFrame, order_col: str, name: str, partitions: int) -> DataFrame:
    """Add ``name``: each row's 0-based position in ascending ``order_col`` (unique).

    Rows are range partitioned and sorted on ``order_col`` and checkpointed, as
    ranges drawn a second time could differ; a row's position is the row count
    of all earlier partitions (a prefix sum over one small row per partition,
    broadcast) plus its index within its own partition.  No step puts all rows
    in one task, unlike a global ``row_number()`` window.
    """
    ranged = (df.repartitionByRange(partitions, order_col).sortWithinPartitions(order_col)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))
