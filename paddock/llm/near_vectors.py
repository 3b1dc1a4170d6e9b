"""Near-duplicate embeddings by cross-polytope hashing, confirmed by exact cosines.

A vector is turned by random sign flips and fast Hadamard transforms; the axis
it then lies closest to, with its sign, is its hash.  Two or more such hashes
name a bucket, more of them the more vectors share a label, so buckets stay
small.  Every table also enters a vector under its second-best axes (multiprobe).

Vectors of one bucket are linked to one of them, its hub, where they point
roughly the same way.  Those that don't are compared with all others of the
bucket that they could be near to, block against block.  What stays connected is
a group of candidates.  Inside a group every pair is compared once, in double
precision, and only counts and a spanning tree of the links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.cells import per_cell
from paddock.llm.graph import connected_components
from paddock.llm.tables import Work

COSINE = 0.93
TABLES = 12
TURNS = 3
# Axes that name a bucket: at least two, and more while a bucket would hold over CROWDED vectors on average.
FEWEST_AXES, MOST_AXES = 2, 5
CROWDED = 4
# Vectors that reach this cosine with their bucket's hub are linked to it.
ROUGHLY = 0.75
# Half-precision cosines are off by less than this.
SLACK = 0.005
# A vector this close to the hub can't be near one that is not even roughly close to it.
SURELY = float(np.cos(np.arccos(ROUGHLY) - np.arccos(COSINE))) + SLACK
BLOCK = 256
# Up to so many half-precision vectors are sent to every task.
BROADCAST_VECTORS = 100_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def n_axes(rows: int, width: int) -> int:
    """How many axes name a bucket where ``rows`` vectors of a padded ``width`` share a label."""
    n = FEWEST_AXES
    while n < MOST_AXES and (n + 1) * rows > CROWDED * (2 * width) ** n:
        n += 1
    return n


def buckets(x: np.ndarray, rows: int) -> np.ndarray:
    """For every row its bucket numbers in each table: the closest axes, and each second-best once.

    ``rows`` is the number of vectors with the same label.  From four axes on
    there are more tables, as near vectors then share a bucket less often.
    """
    n, own = x.shape
    width = 1 << max(1, int(own - 1).bit_length())
    parts = n_axes(rows, width)
    padded = np.zeros((n, width))
    padded[:, :own] = x
    out = []
    for table in range(round(TABLES * 1.5 ** max(0, parts - 3))):
        best, second = [], []
        for part in range(parts):
            signs = np.random.default_rng([table, part, width]).choice([-1.0, 1.0], (TURNS, width))
            y = padded
            for s in signs:
                y = hadamard(y * s)
            axes = np.argpartition(-np.abs(y), 1, 1)[:, :2]
            size = np.take_along_axis(y, axes, 1)
            swap = np.abs(size[:, 0]) < np.abs(size[:, 1])
            codes = axes * 2 + (size > 0)
            codes[swap] = codes[swap][:, ::-1]
            best.append(codes[:, 0])
            second.append(codes[:, 1])
        for other in range(-1, parts):
            code = np.full(n, table)
            for part in range(parts):
                code = code * 2 * width + (second if part == other else best)[part]
            out.append(code)
    return np.stack(out, 1)


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _halves(units: pd.Series) -> np.ndarray:
    """Unit vectors from their half-precision bytes; shorter ones are filled up with zeros."""
    longest = max(map(len, units))
    return np.frombuffer(b"".join(u.ljust(longest, b"\0") for u in units), "<f2").reshape(len(units), -1).astype(np.float32)


def _linked_in_cells(rows: pd.DataFrame) -> pd.DataFrame:
    """``a`` and ``b``: a spanning tree of the near pairs in each ``cell`` (in order) with at least one ``far`` vector."""
    x, width = _halves(rows["unit"]), rows["unit"].map(len).to_numpy()
    cell, far, ids = rows["cell"].to_numpy(), rows["far"].to_numpy(), rows["id"].to_numpy()
    at, step, pairs = np.arange(len(rows)), 0, []
    while len(at):  # every row with the next one, the one after it and so on, as long as the cell is the same
        step += 1
        at = at[at + step < len(rows)]
        at = at[cell[at] == cell[at + step]]
        one = at[(far[at] | far[at + step]) & (width[at] == width[at + step])]
        one = one[np.einsum("ij,ij->i", x[one], x[one + step]) >= COSINE - SLACK]
        pairs.append(np.stack([one, one + step]))
    a, b = np.concatenate(pairs, 1)
    root = np.arange(len(rows))
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, a, lower)
        np.minimum.at(root, b, lower)
    tied = root != np.arange(len(rows))
    return pd.DataFrame({"a": ids[root[tied]], "b": ids[tied]})


def _link_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = int((rows["cell"] != rows["cell"].iat[-1]).sum())  # the last cell may go on in the next batch
        if last:
            yield _linked_in_cells(rows[:last])
        held = rows[last:]
    if held is not None:
        yield _linked_in_cells(held)


def link_candidates(hashed: DataFrame, work: Work) -> DataFrame:
    """``a`` and ``b``: links that connect all near vectors which share a bucket.

    ``hashed`` has ``id``, ``unit`` (half-precision bytes) and ``buckets``.
    """
    units = hashed.select("id", "unit")
    if units.limit(BROADCAST_VECTORS + 1).count() <= BROADCAST_VECTORS:
        units = F.broadcast(units)
    entries = hashed.select("id", F.explode("buckets").alias("bucket"))
    shared = work.keep(entries.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                       .where("hub != last").drop("last"), "buckets")
    placed = work.keep(entries.join(broadcast_if_small(shared), "bucket").where("hub != id"), "placed")

    @F.pandas_udf("float")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        same = a.map(len) == b.map(len)
        out = pd.Series(-1.0, a.index)
        if same.any():
            out[same] = np.einsum("ij,ij->i", _halves(a[same]), _halves(b[same]))
        return out

    judged = work.keep(placed.select("hub", "id").distinct().join(units, "id")
                       .join(units.select(F.col("id").alias("hub"), F.col("unit").alias("other")), "hub")
                       .select("hub", "id", cosine("unit", "other").alias("cosine")), "judged")
    to_hub = judged.where(F.col("cosine") >= ROUGHLY).select(F.col("hub").alias("a"), F.col("id").alias("b"))

    rest = work.keep(placed.join(judged.where(F.col("cosine") < SURELY), ["hub", "id"])
                     .select("bucket", "id", (F.col("cosine") < ROUGHLY).alias("far")), "rest")
    sizes = (rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count_if("far").alias("n_far")).where("n > 1 and n_far > 0")
             .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
                     F.ceil(F.col("n_far") / BLOCK).cast("int").alias("far_blocks")))
    # A cell is one block of far vectors and one of all; a far vector meets every block, the others every far block.
    place = F.xxhash64("id")
    own, own_far = F.pmod(place, "blocks"), F.pmod(place, "far_blocks")
    met = F.transform(F.sequence(F.lit(0), F.col("far_blocks") - 1), lambda k: F.xxhash64("bucket", k.cast("long"), own))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64("bucket", own_far, k.cast("long")))
    cells = F.when(F.col("far"), F.array_union(met, meets)).otherwise(met)
    apart = (rest.join(sizes, "bucket").select("id", "far", F.explode(cells).alias("cell")).join(units, "id")
             .repartition("cell").sortWithinPartitions("cell").mapInPandas(_link_cells, "a long, b long"))
    return to_hub.unionByName(apart.distinct())


def _usable(vector: str) -> Column:
    """Not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def find_near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels and a cosine of at least 0.93 are linked.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id that
    links lead to.  A null label, and a vector that is null, zero, or has null
    or non-finite components, links with nothing, nor do vectors of different
    lengths.  Equal vectors are compared once.  Other columns are ignored; an
    empty table gives an empty result.
    """
    work = Work(embeddings.sparkSession, "near_vectors")
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.col("label").isNotNull() & _usable("embedding"))
    classes = work.keep(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
                        "classes")

    alike = classes.groupBy("label", F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("rows"))

    @F.pandas_udf("codes array<long>, unit binary")
    def hashes(vectors: pd.Series, rows: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(index=vectors.index, columns=["codes", "unit"], dtype=object)
        for (_, n), same in vectors.groupby([vectors.map(len), rows]):
            units = _units(same)
            out.loc[same.index, "codes"] = pd.Series(list(buckets(units, n)), same.index)
            out.loc[same.index, "unit"] = pd.Series([u.tobytes() for u in units.astype("<f2")], same.index)
        return out

    hashed = work.keep(classes.withColumn("width", F.size("embedding")).join(broadcast_if_small(alike), ["label", "width"])
                       .select("id", "label", "width", hashes("embedding", "rows").alias("found"))
                       .select("id", "found.unit", F.transform("found.codes", lambda c: F.xxhash64("label", "width", c)).alias("buckets")),
                       "hashed")
    near = link_candidates(hashed, work)
    groups = work.keep(connected_components(near, work, "groups"), "members")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        x, ids, block, copies = _units(cell["embedding"]), cell["id"].to_numpy(), cell["block"].to_numpy(), cell["copies"].to_numpy()
        linked = (x @ x.T >= COSINE) & (cell["label"].to_numpy()[:, None] == cell["label"].to_numpy())
        if block.min() != block.max():
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        root = ids.copy()
        while True:  # the smallest id among each row's linked ones, until nothing changes
            lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"id": ids, "links": linked @ copies, "root": root})

    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64(
        "component", F.least(F.col("block"), k), F.greatest(F.col("block"), k)))
    members = (groups.join(broadcast_if_small(sizes), "component").withColumn("block", block)
               .join(classes, "id").withColumn("cell", F.explode(cells)))
    found = work.keep(per_cell(members.select("cell", "id", "label", "embedding", "copies", "block"), compare,
                               "id long, links long, root long"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), work, "components")
    known = work.keep(classes.join(counts, "id", "left").join(components, "id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "known")
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(known, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
