"""Approximate figures: distinct riders, lap percentiles and the most-booked bikes.

Each figure promises a bound on its error, and each is computed so that a
rider, bike or day holding a large share of all sessions never becomes one
huge group: partial state is built map-side and merged after the shuffle.

Distinct riders are estimated with HyperLogLog sketches of ``SKETCH_BITS`` bits,
in one pass over the sessions.  A sketch keeps its first values one by one, so
small counts are as good as exact; large ones are off by about 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from paddock.db import Db
from paddock.functions.keys import stored_key

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TOP_BIKES = 20
SKETCH_BITS = 14


def _riders_estimate() -> Column:
    """Distinct non-null rider ids of a group; 0 where there are none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("rider_id", SKETCH_BITS)).alias("riders_estimate")


def distinct_riders_per_bike(db: Db) -> DataFrame:
    """Per stored bike, the estimated number of distinct riders; 0 when never ridden."""
    stored = db.bikes.where(F.col("bike_id").isNotNull()).select(stored_key("bike_id").alias("bike_id")).distinct()
    ridden = (db.sessions.where(F.col("bike_id").isNotNull())
              .groupBy(stored_key("bike_id").alias("bike_id")).agg(_riders_estimate()))
    return stored.join(ridden, "bike_id", "left").select(
        "bike_id", F.coalesce("riders_estimate", F.lit(0)).cast("long").alias("riders_estimate"))


def distinct_riders_per_day(sessions: DataFrame) -> DataFrame:
    """Per calendar day: session count (repeats counted) and estimated distinct riders."""
    return (sessions.groupBy(F.to_date("session_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), _riders_estimate()))


def laps_percentiles_per_class(db: Db) -> DataFrame:
    """Median, 90th and 99th percentile of reported laps per class.

    Laps are small integers, so the sessions are first reduced to a lap-count
    histogram per rider (combined map-side), which then meets the rider to
    class mapping and is summed per class.  A running total over each class's
    histogram gives the value at rank ceil(q * n) exactly; the per-class
    histogram has one row per distinct lap count, however many sessions the
    class holds.
    """
    classes = db.classes.where(F.col("class_id").isNotNull()).select(
        stored_key("class_id").alias("class_id")).distinct()
    membership = db.riders.where(F.col("class_id").isNotNull()).select(
        "rider_id", stored_key("class_id").alias("class_id")).distinct().join(classes, "class_id", "left_semi")
    per_rider = (db.sessions.where(F.col("laps").isNotNull() & F.col("rider_id").isNotNull())
                 .groupBy("rider_id", "laps").agg(F.count(F.lit(1)).alias("c")))
    hist = per_rider.join(membership, "rider_id").groupBy("class_id", "laps").agg(F.sum("c").alias("c"))
    running = Window.partitionBy("class_id").orderBy("laps").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select("class_id", "laps", "c",
                         F.sum("c").over(running).alias("upto"),
                         F.sum("c").over(Window.partitionBy("class_id")).alias("n"))
    picks = [F.min(F.when(F.col("upto") >= F.ceil(F.col("n") * F.lit(q)), F.col("laps"))).alias(name)
             for name, q in PERCENTILES.items()]
    return ranked.groupBy("class_id").agg(F.first("n").cast("long").alias("n"), *picks).select(
        "class_id", "n", *[F.col(name).cast("int").alias(name) for name in PERCENTILES])


def class_lap_limits(db: Db, q: float = 0.99) -> DataFrame:
    """Per class, a suggested lap limit (the q-th percentile) and who rides over it.

    Columns: class_id, n (sessions with laps), lap_limit, sessions_over and
    riders_over (sessions, and distinct riders, with more laps than the
    limit).  Built on the same per-rider lap histogram as the percentiles.
    """
    classes = db.classes.where(F.col("class_id").isNotNull()).select(
        stored_key("class_id").alias("class_id")).distinct()
    membership = db.riders.where(F.col("class_id").isNotNull()).select(
        "rider_id", stored_key("class_id").alias("class_id")).distinct().join(classes, "class_id", "left_semi")
    per_rider = (db.sessions.where(F.col("laps").isNotNull() & F.col("rider_id").isNotNull())
                 .groupBy("rider_id", "laps").agg(F.count(F.lit(1)).alias("c"))).join(membership, "rider_id")
    hist = per_rider.groupBy("class_id", "laps").agg(F.sum("c").alias("c"))
    running = Window.partitionBy("class_id").orderBy("laps").rowsBetween(Window.unboundedPreceding, 0)
    limits = (hist.select("class_id", "laps", F.sum("c").over(running).alias("upto"),
                          F.sum("c").over(Window.partitionBy("class_id")).alias("n"))
              .groupBy("class_id").agg(F.first("n").alias("n"), F.min(
                  F.when(F.col("upto") >= F.ceil(F.col("n") * F.lit(q)), F.col("laps"))).alias("lap_limit")))
    over = (per_rider.join(limits.select("class_id", "lap_limit"), "class_id")
            .where(F.col("laps") > F.col("lap_limit"))
            .groupBy("class_id").agg(F.sum("c").alias("sessions_over"),
                                     F.countDistinct("rider_id").alias("riders_over")))
    return limits.join(over, "class_id", "left").select(
        "class_id", F.col("n").cast("long").alias("n"), F.col("lap_limit").cast("int").alias("lap_limit"),
        F.coalesce("sessions_over", F.lit(0)).cast("long").alias("sessions_over"),
        F.coalesce("riders_over", F.lit(0)).cast("long").alias("riders_over"))


def top_bikes(sessions: DataFrame, k: int = TOP_BIKES) -> DataFrame:
    """The k most-booked bikes with their session counts.

    The fleet is a small domain, so the per-bike counts are exact: one
    aggregation with map-side partial counts, then a per-partition top-k that
    is merged on the driver (no global sort).  Ties are broken by bike id.
    """
    counts = (sessions.where(F.col("bike_id").isNotNull())
              .groupBy(stored_key("bike_id").alias("bike_id"))
              .agg(F.count(F.lit(1)).alias("sessions_estimate")))
    return counts.orderBy(F.desc("sessions_estimate"), "bike_id").limit(k)


# Reference queries (DuckDB, over views named after the stored tables) stating
# the exact figures.  Distinct-rider estimates equal them up to about 1,500 riders.
DISTINCT_RIDERS_PER_BIKE_SQL = """
with b as (select distinct rtrim(bike_id) as bike_id from bikes where bike_id is not null),
     s as (select rtrim(bike_id) as bike_id, count(distinct rider_id) as n
           from sessions where bike_id is not null group by 1)
select b.bike_id, coalesce(s.n, 0)::bigint as riders_estimate from b left join s using (bike_id)
"""

DISTINCT_RIDERS_PER_DAY_SQL = """
select cast(session_date as date) as day, count(*)::bigint as sessions,
       count(distinct rider_id)::bigint as riders_estimate
from sessions group by 1
"""

LAPS_PERCENTILES_PER_CLASS_SQL = """
with c as (select distinct rtrim(class_id) as class_id from classes where class_id is not null),
     m as (select distinct rider_id, rtrim(class_id) as class_id from riders
           where class_id is not null and rtrim(class_id) in (select class_id from c)),
     v as (select m.class_id, s.laps from sessions s join m using (rider_id) where s.laps is not null),
     r as (select class_id, laps, row_number() over (partition by class_id order by laps) as rk,
                  count(*) over (partition by class_id) as n from v)
select class_id, max(n)::bigint as n,
       min(laps) filter (where rk >= ceil(0.5 * n))::int as p50,
       min(laps) filter (where rk >= ceil(0.9 * n))::int as p90,
       min(laps) filter (where rk >= ceil(0.99 * n))::int as p99
from r group by class_id
"""

TOP_BIKES_SQL = """
select rtrim(bike_id) as bike_id, count(*)::bigint as sessions_estimate
from sessions where bike_id is not null group by 1
order by sessions_estimate desc, bike_id limit 20
"""

CLASS_LAP_LIMITS_SQL = """
with c as (select distinct rtrim(class_id) as class_id from classes where class_id is not null),
     m as (select distinct rider_id, rtrim(class_id) as class_id from riders
           where class_id is not null and rtrim(class_id) in (select class_id from c)),
     v as (select m.class_id, s.rider_id, s.laps from sessions s join m using (rider_id) where s.laps is not null),
     r as (select class_id, laps, row_number() over (partition by class_id order by laps) as rk,
                  count(*) over (partition by class_id) as n from v),
     l as (select class_id, max(n) as n, min(laps) filter (where rk >= ceil(0.99 * n)) as lap_limit
           from r group by class_id)
select l.class_id, l.n::bigint as n, l.lap_limit::int as lap_limit,
       (select count(*) from v where v.class_id = l.class_id and v.laps > l.lap_limit)::bigint as sessions_over,
       (select count(distinct rider_id) from v where v.class_id = l.class_id and v.laps > l.lap_limit)::bigint
           as riders_over
from l
"""
