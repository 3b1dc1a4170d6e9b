"""Sharding by a hierarchical weighted hash tree.

A row descends from the root over regions and racks to a shard.  At each node
every child makes a draw ``-ln(u) / weight``, where ``u`` is a hash of the key
and the child's name; the smallest draw wins, so a child wins in proportion to
its weight.  A changed weight alters that child's draws alone: rows move only
into a child that grew, or out of one that shrank.  Below, the same holds
inside the subtree.  A new region with a single shard therefore takes rows
only into itself.

Everything is column expressions: no shuffle is needed to place a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

# Rows of a shard are numbered in this many hash buckets, so that no task sorts a whole shard.
SLOT_BUCKETS = 4096


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree; names of regions and racks need only be unique among siblings."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` x ``racks`` x ``shards`` leaves of equal weight, numbered from 0."""
    leaves = [(f"region-{a}", f"rack-{b}") for a in range(regions) for b in range(racks) for _ in range(shards)]
    return [Shard(a, b, i) for i, (a, b) in enumerate(leaves)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", "rack-0", number, weight)]


def _winner(key: Column, draws: list[tuple[str, float, int]]) -> Column:
    """The id of the child with the smallest weighted draw; ties go to the smaller id."""
    if len(draws) == 1:
        return F.lit(draws[0][2])
    options = []
    for path, weight, number in draws:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        options.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(number).alias("id")))
    return F.array_min(F.array(*options))["id"]


def _descend(key: Column, leaves: list[tuple[tuple[str, ...], float, int]], path: str = "") -> Column:
    """``leaves``: (names still to descend, weight, shard number)."""
    children: dict[str, list] = {}
    for names, weight, number in leaves:
        children.setdefault(names[0], []).append((names[1:], weight, number))
    ordered = sorted(children)
    choice = _winner(key, [(f"{path}/{name}", sum(w for _, w, _ in children[name]), i)
                           for i, name in enumerate(ordered)])
    below = [F.lit(children[name][0][2]) if not children[name][0][0]
             else _descend(key, children[name], f"{path}/{name}") for name in ordered]
    if len(below) == 1:
        return below[0]
    out = F.when(choice == 0, below[0])
    for i, column in enumerate(below[1:-1], 1):
        out = out.when(choice == i, column)
    return out.otherwise(below[-1])


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of ``key``.  Shards without a positive weight get nothing.

    Rows with a null key all go to one shard.
    """
    leaves = [((s.region, s.rack, f"shard-{s.number}"), s.weight, s.number) for s in tree if s.weight > 0]
    if not leaves:
        raise ValueError("the tree has no shard with a positive weight")
    return _descend(key, leaves).cast("int")


def number_slots(rows: DataFrame, shard: str, key: str, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Add ``slot``: within each shard, 0, 1, 2, ... without gaps.

    A shard's rows are numbered inside hash buckets of ``key``, each starting
    where the one before it ends.  The table of bucket sizes has at most
    ``buckets`` rows a shard, so it is broadcast.  Rows with equal keys are
    numbered in the order of their other columns.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)).cast("int")
    rest = [c for c in rows.columns if c not in (shard, key)]
    sizes = rows.select(F.col(shard).alias("shard"), bucket.alias("bucket")).groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("shard").alias("_shard"), F.col("bucket").alias("_bucket"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_own_bucket").orderBy(key, *rest)
    return (rows.withColumn("_own_bucket", bucket)
            .withColumn("_rank", F.row_number().over(within))
            .join(F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_own_bucket") == F.col("_bucket")))
            .withColumn("slot", (F.col("_start") + F.col("_rank") - 1).cast("long"))
            .drop("_shard", "_bucket", "_start", "_own_bucket", "_rank"))


def shard_documents(documents: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """One row per document: its shard, slot and size, and its shard once the tree has one more.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    Repeated rows each get a slot of their own.  Columns other than ``doc_id``
    and ``text`` are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"))
    return number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def add_shard(documents: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Every document row with its ``shard``; a column of that name is replaced.

    Only the id decides, so null texts are placed like others and repeated rows
    go to one shard.  An empty table gives an empty one.
    """
    return documents.withColumn("shard", shard_of(F.col("doc_id"), tree))
