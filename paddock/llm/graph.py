"""Connected components, for links of any number."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.tables import Work


def connected_components(links: DataFrame, work: Work, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Alternating large-star and small-star steps turn every component into a
    star around its smallest id.  A step only groups links by one end and joins
    the minima back, so an id with very many links is never one task's work,
    and the number of links never grows.  Every step is written out.  The first
    grouping of a step also tells whether stars are all that is left: then
    every id has either no smaller neighbour, or one and no greater.
    """
    stars = work.keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .where("u != v").distinct(), f"{name}_0")
    step = 0
    while True:
        step += 1
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = work.keep(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count_if(F.expr("v < u")).alias("below"),
                                                F.count_if(F.expr("v > u")).alias("above")), f"{name}_{step}_least")
        if least.where("below > 1 or (below = 1 and above > 0)").isEmpty():
            break
        least = least.select("u", "m")
        large = work.keep(both.where("v > u").join(broadcast_if_small(least), "u")
                          .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), f"{name}_{step}_large")
        lower = work.keep(large.groupBy("u").agg(F.min("v").alias("m")), f"{name}_{step}_lower")
        small = large.join(broadcast_if_small(lower), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = work.keep(small.unionByName(lower.withColumnRenamed("m", "v")).where("u != v").distinct(),
                          f"{name}_{step}")
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
