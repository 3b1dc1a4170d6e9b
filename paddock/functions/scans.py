"""Running aggregates per key that never put one key in one task.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a key holding a third of all rows becomes a third of the job on one
core.  :func:`running` gives the same running sums and maxima while spreading
a hot key over many tasks:

1. Rows are range partitioned on (key, order), so a hot key is split over
   several consecutive partitions, in order.
2. Running values are computed inside each (partition, key) piece.
3. Only the first key of a partition can continue from earlier partitions,
   and only from partitions whose last key is that same key.  One summary row
   per partition (its first key, its last key and that key's totals) gives
   each partition's carry-in; the summaries and carries have one row per
   partition and are broadcast back.

The range-partitioned rows are checkpointed to the shared checkpoint folder,
which fixes each row's partition and cuts the lineage.

Spreading costs a checkpoint, a sampling pass and an extra shuffle, so it is
used only when some key holds more than ``HOT_KEY_ROWS`` rows; otherwise a
plain window is planned.  Callers that already know the largest group size
pass ``spread`` themselves and skip the check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

# Largest number of rows of one key that a single window task may take.
HOT_KEY_ROWS = 1_000_000


@dataclass(frozen=True)
class Running:
    """Output ``name``: the running ``op`` ("sum" or "max") of ``value`` per key.

    ``exclusive`` leaves out the row itself (the frame ends one row before).
    """

    name: str
    op: str
    value: Column
    exclusive: bool = False


def _agg(op: str, c: Column) -> Column:
    return F.sum(c) if op == "sum" else F.max(c)


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "max":
        return F.greatest(carry, local)
    return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)


def largest_group(df: DataFrame, keys: list[str]) -> int:
    """Rows of the most frequent key (a grouped count with map-side partial counts)."""
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def _windowed(df: DataFrame, keys: list[str], order: list[str], specs: list[Running]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    inc, exc = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    for s in specs:
        df = df.withColumn(s.name, _agg(s.op, s.value).over(exc if s.exclusive else inc))
    return df


def running(df: DataFrame, keys: list[str], order: list[str], specs: list[Running],
            partitions: int | None = None, spread: bool | None = None) -> DataFrame:
    """Add each spec's running aggregate per ``keys`` in ``order`` (see the module docstring).

    ``spread`` forces (True) or skips (False) splitting keys over tasks; by
    default keys are split only when one holds more than ``HOT_KEY_ROWS``.
    """
    if spread is None:
        spread = largest_group(df, keys) > HOT_KEY_ROWS
    if not spread:
        return _windowed(df, keys, order, specs)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = {s.name: f"_v_{i}" for i, s in enumerate(specs)}
    t = df
    for s in specs:
        t = t.withColumn(vals[s.name], s.value)
    # The partition id is fixed once by a checkpoint: evaluated again in another
    # plan, adaptive execution could coalesce the ranges differently.
    t = t.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()) \
        .checkpoint(eager=True)
    inc = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    exc = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for s in specs:
        t = t.withColumn(f"_inc_{s.name}", _agg(s.op, F.col(vals[s.name])).over(inc))
        if s.exclusive:
            t = t.withColumn(f"_exc_{s.name}", _agg(s.op, F.col(vals[s.name])).over(exc))

    # A piece's total is added up from its values: with ties in the order, no row's running
    # value need be the total.
    key = F.struct(*[F.col(k) for k in keys])
    totals = t.groupBy("_part", *keys).agg(*[_agg(s.op, F.col(vals[s.name])).alias(s.name) for s in specs])
    last = F.max(F.struct(key.alias("k"), *[F.col(s.name) for s in specs]))
    summary = totals.groupBy("_part").agg(F.min(key).alias("_first"), last.alias("_last"))
    p, q = summary.alias("p"), summary.alias("q")
    carries = (p.join(q, (F.col("q._part") < F.col("p._part")) & F.col("q._last.k").eqNullSafe(F.col("p._first")))
               .groupBy(F.col("p._part").alias("_part"), F.col("p._first").alias("_first"))
               .agg(*[_agg(s.op, F.col(f"q._last.{s.name}")).alias(f"_carry_{s.name}") for s in specs]))
    t = t.join(F.broadcast(carries), "_part", "left")
    continues = key.eqNullSafe(F.col("_first"))
    for s in specs:
        local = F.col(f"_exc_{s.name}" if s.exclusive else f"_inc_{s.name}")
        carry = F.col(f"_carry_{s.name}")
        t = t.withColumn(s.name, F.when(continues & carry.isNotNull(), _combine(s.op, carry, local))
                         .otherwise(local))
    drop = ["_part", "_first", *vals.values(), *[f"_carry_{s.name}" for s in specs],
            *[f"_inc_{s.name}" for s in specs], *[f"_exc_{s.name}" for s in specs if s.exclusive]]
    return t.drop(*drop)
