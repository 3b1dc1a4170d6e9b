"""Hard negatives for embeddings: rows of other labels that score nearly as high as an anchor's positives.

The rows are indexed in a tree in the manner of GNAT.  A node has up to ``FAN``
split points, and each row below it belongs to the closest one.  For every pair
of split points the node stores the range of distances from the first to the
rows of the second.  A search is for rows whose score lies in a window; these
lie in a ring around the anchor, and seen from any split point in a ring around
that, so subtrees whose range misses the ring are left out.  The leaves that
remain are compared in full, so results are exact.

Scores are inner products.  With one more component that gives every row the
length of the longest one, a higher score means a smaller distance.

The shape of the tree comes from at most ``SAMPLE`` rows, which also bounds its
size; ranges and leaves cover all rows.  Leaves that hold many rows, such as
copies of one vector, are compared in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from paddock.llm.cells import per_cell
from paddock.llm.tables import Work

FAN = 16
SAMPLE = 20_000
BLOCK = 4096  # rows, and anchors, that are compared with each other at a time
POSITIVES, NEGATIVES = 5, 3
# The window of a negative's score, in hundredths of the positive's.
LOWEST, HIGHEST = 50, 95
SCALE = 256
LARGEST = float(1 << 30)
_AT_ONCE = 256


@dataclass
class Node:
    """``points`` (split points), the node or leaf number below each, and the distance ranges ``low`` and ``high``."""

    points: np.ndarray
    below: list[Node | int] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


class RangeTree:
    """The tree over rows whose longest has the squared length ``longest``."""

    def __init__(self, sample: np.ndarray, rows: int, longest: float):
        self.longest, self.leaves, self.nodes = longest, 0, []
        self.root = self._grow(self.lifted(sample), rows)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Rows with the component that makes them all equally long."""
        return np.hstack([x, np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))[:, None]])

    def _grow(self, sample: np.ndarray, rows: float) -> Node | int:
        """A subtree for ``rows`` rows, of which ``sample`` are known; a leaf once they fit in a block."""
        if rows > BLOCK and len(sample) > 2 * FAN:
            # Each split point is the candidate farthest from those before it.
            candidates, chosen = sample[:4 * FAN], [0]
            apart = distances(candidates, candidates)
            while len(chosen) < FAN and apart[chosen].min(0).max() > 0:
                chosen.append(int(apart[chosen].min(0).argmax()))
            if len(chosen) > 1:
                node = Node(candidates[chosen])
                self.nodes.append(node)
                nearest = distances(sample, node.points).argmin(1)
                node.below = [self._grow(sample[nearest == i], rows * (nearest == i).mean()) for i in range(len(chosen))]
                node.low, node.high = np.full((2, len(chosen), len(chosen)), [[[np.inf]], [[-np.inf]]])
                return node
        self.leaves += 1
        return self.leaves - 1

    def place(self, x: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
        """(leaf of every row, distance ranges of these rows by ``node``, ``point`` and ``subtree``)."""
        leaf, ranges = np.zeros(len(x), np.int64), []
        numbers = {id(n): i for i, n in enumerate(self.nodes)}

        def descend(at: Node | int, rows: np.ndarray) -> None:
            if isinstance(at, int):
                leaf[rows] = at
                return
            away = distances(lifted[rows], at.points)
            nearest = away.argmin(1)
            for i in np.unique(nearest):
                own = away[nearest == i]
                ranges.append(pd.DataFrame({"node": numbers[id(at)], "point": np.arange(len(at.points)), "subtree": i,
                                            "low": own.min(0), "high": own.max(0)}))
                descend(at.below[i], rows[nearest == i])

        lifted = self.lifted(x)
        descend(self.root, np.arange(len(x)))
        return leaf, pd.concat(ranges) if ranges else pd.DataFrame(columns=["node", "point", "subtree", "low", "high"])

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[list[int]]:
        """For every anchor the leaves that may hold rows with scores from ``low`` to ``high``."""
        square = (anchors * anchors).sum(1)
        inner, outer = (np.sqrt(np.maximum(square + self.longest - 2 * score, 0))[:, None, None] for score in (high, low))
        slack = 1e-6 * (1 + np.sqrt(square + self.longest))[:, None, None]
        flat = np.hstack([anchors, np.zeros((len(anchors), 1))])
        out: list[list[int]] = [[] for _ in anchors]

        def descend(at: Node | int, rows: np.ndarray) -> None:
            if isinstance(at, int):
                for row in rows:
                    out[row].append(at)
                return
            away = distances(flat[rows], at.points)[:, :, None]
            nearest = np.maximum(away - outer[rows], inner[rows] - away)
            meets = (at.high >= nearest - slack[rows]) & (at.low <= away + outer[rows] + slack[rows])
            for i, below in enumerate(at.below):
                if len(met := rows[meets[:, :, i].all(1)]):
                    descend(below, met)

        descend(self.root, np.arange(len(anchors)))
        return out


def usable_vectors(embeddings: DataFrame, work: Work) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers, as bytes) of the rows that take part."""
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (embeddings.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("x"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & finite)
            .groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0

    @F.pandas_udf("binary")
    def whole(vectors: pd.Series) -> pd.Series:
        out = np.zeros((len(vectors), width))
        for row, v in zip(out, vectors):
            row[:len(v)] = np.clip(np.floor(SCALE * v), -LARGEST, LARGEST)
        return pd.Series([row.tobytes() for row in out.astype("<f8")])

    return work.keep(rows.select("id", "label", whole("x").alias("vector")), "vectors")


def build_tree(vectors: DataFrame, work: Work) -> tuple[RangeTree, DataFrame]:
    """The tree over all ``vectors``, and the vectors with their ``leaf``."""

    @F.pandas_udf("double")
    def square(v: pd.Series) -> pd.Series:
        return pd.Series((matrix(v) ** 2).sum(1))

    rows, longest = vectors.agg(F.count("id"), F.max(square("vector"))).first()
    sample = vectors.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    tree = RangeTree(matrix(sample), rows, longest)

    @F.pandas_udf("long")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(tree.place(matrix(v))[0])

    def ranges(batches):
        for b in batches:
            yield tree.place(matrix(b["vector"]))[1]

    placed = work.keep(vectors.withColumn("leaf", leaf("vector")), "placed")
    # One row per split point and subtree; the sample's size bounds their number.
    found = (vectors.select("vector").mapInPandas(ranges, "node long, point long, subtree long, low double, high double")
             .groupBy("node", "point", "subtree").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
    for r in found:
        tree.nodes[r.node].low[r.point, r.subtree], tree.nodes[r.node].high[r.point, r.subtree] = r.low, r.high
    return tree, placed


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` best-scored rows of each key with their ``rank``; smaller ids first where scores are equal."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def _scored(cell: pd.DataFrame):
    """For every anchor of a cell: its row, and the cell's other rows by id with their scores."""
    rows = cell[~cell["asks"]].sort_values("id")
    anchors = cell[cell["asks"]]
    if not len(rows) or not len(anchors):
        return
    x, ids, labels = matrix(rows["vector"]).T, rows["id"].to_numpy(), rows["label"].to_numpy()
    for at in range(0, len(anchors), _AT_ONCE):
        some = anchors.iloc[at:at + _AT_ONCE]
        for anchor, scores in zip(some.itertuples(), np.clip(matrix(some["vector"]) @ x, -2.0**62, 2.0**62).astype(np.int64)):
            yield anchor, ids, labels, scores


def closest_positives(cell: pd.DataFrame) -> pd.DataFrame:
    """The best-scored rows with the anchor's label."""
    out = []
    for anchor, ids, labels, scores in _scored(cell):
        same = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
        best = same[np.argsort(-scores[same], kind="stable")[:POSITIVES]]
        out.append(pd.DataFrame({"anchor_id": anchor.id, "id": ids[best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "id": [], "score": []}, dtype="int64")


def highest_in_windows(cell: pd.DataFrame) -> pd.DataFrame:
    """For each positive of an anchor the best-scored rows of other labels within its window."""
    out = []
    for anchor, ids, labels, scores in _scored(cell):
        other = np.flatnonzero(labels != anchor.label)
        other = other[np.argsort(-scores[other], kind="stable")]
        falling = -scores[other]
        for positive in anchor.positives:
            score = positive["score"]
            first = np.searchsorted(falling, -(HIGHEST * score // 100))
            last = np.searchsorted(falling, LOWEST * score // -100, side="right")
            out += [(anchor.id, positive["id"], score, ids[i], scores[i]) for i in other[first:min(last, first + NEGATIVES)]]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"], dtype="int64")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` where ``is_anchor`` (a condition on ``vec_id``) holds.

    An anchor's positives are the five other rows of its label with the highest
    scores, negatives up to three rows of other labels whose score is 50 to 95%
    of the positive's, higher scores first, ties by smaller id.  A score is the
    inner product of the vectors, each component x taken as floor(256 * x), at
    most 2**30 in size; it is exact below 2**53.  One row per negative:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component or a non-finite one take no
    part.  Shorter vectors are filled up with zeros.  Of rows that share an id
    the one with the smallest label and vector counts.  Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    work = Work(spark, "hard_negatives")
    vectors = usable_vectors(embeddings, work)
    if vectors.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    tree, placed = build_tree(vectors, work)
    anchors = placed.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id")
    parts = -(-anchors.count() // BLOCK)

    # A cell holds one block of a leaf's rows; cells of a leaf are numbered one after the other.
    blocks = np.ones(tree.leaves, np.int64)
    for r in placed.groupBy("leaf").count().collect():
        blocks[r["leaf"]] = -(-r["count"] // BLOCK)
    first = np.cumsum(blocks) - blocks

    @F.pandas_udf("long")
    def cell_of(leaf: pd.Series, place: pd.Series) -> pd.Series:
        return first[leaf] + place % blocks[leaf]

    @F.pandas_udf("array<long>")
    def cells_met(vector: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        met = tree.search(matrix(vector), low.to_numpy(), high.to_numpy())
        return pd.Series([np.concatenate([np.arange(first[i], first[i] + blocks[i]) for i in leaves] or [np.zeros(0, np.int64)]) for leaves in met])

    def compare(asking: DataFrame, work_in_cell, schema: str) -> DataFrame:
        """``asking`` (anchors with the ``cells`` they meet) against the rows of these cells."""
        part = lambda cell, number: (F.col(cell) * max(parts, 1) + number).alias("cell")
        asking = asking.withColumn("at", F.explode("cells")).drop("cells")
        asking = asking.withColumn("cell", part("at", F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))))).drop("at")
        rows = celled.select("id", "label", "vector", "cell", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part"))
        rows = rows.withColumn("cell", part("cell", F.col("part"))).drop("part")
        return per_cell(rows.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True),
                        work_in_cell, schema)

    celled = work.keep(placed.withColumn("cell", cell_of("leaf", F.xxhash64("id"))), "cells")
    asking = celled.join(anchors.select("id"), "id", "left_semi").select("id", "label", "vector", "cell")

    # The positives found in an anchor's own cell tell how far it has to look for better ones.
    positive = "anchor_id long, id long, score long"
    home = work.keep(compare(asking.select("id", "label", "vector", F.array("cell").alias("cells")), closest_positives, positive), "near_positives")
    bounds = home.groupBy(F.col("anchor_id").alias("id")).agg(F.when(F.count("id") == POSITIVES, F.min("score")).alias("bound"))
    asking = asking.drop("cell").join(bounds, "id", "left")
    furthest = F.lit(2 * tree.longest)
    found = compare(asking.select("id", "label", "vector", cells_met("vector", F.coalesce(F.col("bound").cast("double"), -furthest), furthest)
                                  .alias("cells")), closest_positives, positive)
    positives = work.keep(_first(found, ["anchor_id"], POSITIVES), "positives")

    # All windows of an anchor lie in one that spans them.
    wanted = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"), (F.min("score") * LOWEST / 100).alias("low"), (F.max("score") * HIGHEST / 100).alias("high"))
    asking = asking.drop("bound").join(wanted, "id").select("id", "label", "vector", "positives", cells_met("vector", "low", "high").alias("cells"))
    found = compare(asking, highest_in_windows, "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _first(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
