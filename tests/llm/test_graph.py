"""Connected components against a plain search, on chains, stars, rings and random links."""

import random

from paddock.llm.graph import connected_components
from paddock.llm.tables import Work


def plain_components(links):
    root = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)] + [(105, 100), (105, 100)]
    high_hub = [(299, i) for i in range(200, 299)]
    ring = [(300 + i, 300 + (i + 1) % 7) for i in range(7)]
    scattered = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    links = chain + star + high_hub + ring + [(a, b) for a, b in scattered if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Work(spark, "graph"), "all")
    rows = [tuple(r) for r in found.select("id", "component").collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == plain_components(links)


def test_only_stars_and_no_links(spark):
    stars = spark.createDataFrame([(1, 5), (1, 6), (2, 9)], "a long, b long")
    rows = connected_components(stars, Work(spark, "graph"), "stars").collect()
    assert {r["id"]: r["component"] for r in rows} == {1: 1, 5: 1, 6: 1, 2: 2, 9: 2}
    assert connected_components(stars.limit(0), Work(spark, "graph"), "none").isEmpty()
