"""Hard negatives against comparing everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def expected(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [20, 4096])
def test_negatives_equal_all_scores(spark, monkeypatch, block):
    """Clusters of different sizes, one vector many times, and ties; small blocks make a deep tree."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(1, 8)) + rng.normal(size=(40, 8)) * s for s in np.linspace(0.05, 1, 15)] + [np.full((80, 8), 0.25)])
    rows = [(2**60 + i, [float(v) for v in row], int(rng.integers(4)), "x") for i, row in enumerate(x)]
    # Rows that take no part.
    odd = [(1, None, 1, None), (2, [1.0] * 8, None, None), (3, [None] * 8, 1, None), (4, [float("nan")] * 8, 1, None), (None, [1.0] * 8, 1, None)]
    table = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(1, 4)) * 5000 + rng.normal(size=(500, 4)) for _ in range(12)])
    tree = hard_negatives.RangeTree(rng.permutation(x), 10**5, float((x * x).sum(1).max()))
    leaf, ranges = tree.place(x)
    for r in ranges.groupby(["node", "point", "subtree"]).agg({"low": "min", "high": "max"}).reset_index().itertuples():
        tree.nodes[r.node].low[r.point, r.subtree], tree.nodes[r.node].high[r.point, r.subtree] = r.low, r.high
    best = np.sort(x[:1] @ x.T)[0, -20:]
    found, = tree.search(x[:1], best[:1], best[-1:])
    assert set(leaf[np.argsort(x @ x[0])[-20:]]) <= set(found) and len(found) < tree.leaves / 2


def test_few_rows(spark):
    anchors = F.col("vec_id") % 10 == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), anchors).count() == 0
    alone = spark.createDataFrame([(10, [1.0, 0.0], 1, None), (11, [1.0], 2, None), (12, [], 1, None)], SCHEMA)
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(alone, anchors).collect()] == []
