"""Rider lap summaries and the class and rider drill-downs.

The summary gives one row per stored rider: session count and the smallest,
largest and truncated-integer mean laps, 0 where there is nothing to
aggregate.  Sessions whose rider is not stored are gathered in one extra row
with a null rider id, so the session counts always add up to the table.

Sessions are aggregated per rider *before* meeting the riders table: the map
side collapses each rider (including a very busy one) to one partial row per
task, so the shuffle carries riders, not sessions, and no task receives a hot
rider's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from paddock.db import Db
from paddock.errors import JobRefused
from paddock.functions.joins import join_ids
from paddock.functions.keys import class_argument, stored_key

SUMMARY_COLUMNS = ["rider_id", "sessions", "min_laps", "max_laps", "avg_laps"]


def session_stats(sessions: DataFrame) -> DataFrame:
    """Per rider_id: rows, min and max laps, and the sum and count of non-null laps."""
    return sessions.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("laps").alias("min_laps"),
        F.max("laps").alias("max_laps"),
        F.sum("laps").alias("lap_sum"),
        F.count("laps").alias("lap_count"),
    )


def rider_figures(riders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per rider_id of either table: whether it is stored, and its session figures.

    Riders and sessions are unioned and aggregated together, so one shuffle of
    map-side partial rows serves both tables; repeated rider rows collapse and
    never multiply sessions.
    """
    r = riders.select("rider_id", F.lit(True).alias("_stored"),
                      F.lit(None).cast("int").alias("laps"), F.lit(0).alias("_row"))
    s = sessions.select("rider_id", F.lit(False).alias("_stored"), "laps", F.lit(1).alias("_row"))
    return r.unionByName(s).groupBy("rider_id").agg(
        F.max("_stored").alias("stored"),
        F.sum("_row").cast("long").alias("sessions"),
        F.min("laps").alias("min_laps"),
        F.max("laps").alias("max_laps"),
        F.sum("laps").alias("lap_sum"),
        F.count("laps").alias("lap_count"),
    )


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean truncated toward zero (10, 11, 11 give 10); null when count is 0."""
    return F.when(F.col(count) > 0, F.expr(f"`{total}` div `{count}`"))


def finish_summary(stats: DataFrame) -> DataFrame:
    """Turn per-rider partial figures into the five summary columns."""
    return stats.select(
        F.col("rider_id").cast("long").alias("rider_id"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("min_laps"), F.lit(0)).cast("int").alias("min_laps"),
        F.coalesce(F.col("max_laps"), F.lit(0)).cast("int").alias("max_laps"),
        F.coalesce(truncated_mean("lap_sum", "lap_count"), F.lit(0)).cast("int").alias("avg_laps"),
    )


def summary_from_figures(figures: DataFrame) -> DataFrame:
    """Summary rows of every stored rider plus the one unknown-rider row.

    Stored ids are already one row each.  Ids that only sessions carry (null
    included) fold into a single row with a null rider id; both branches read
    the same shuffle.
    """
    cols = ["rider_id", "sessions", "min_laps", "max_laps", "lap_sum", "lap_count"]
    known = figures.where(F.col("stored")).select(*cols)
    unknown = (figures.where(~F.col("stored"))
               .groupBy(F.lit(None).cast("long").alias("rider_id"))
               .agg(F.sum("sessions").alias("sessions"),
                    F.min("min_laps").alias("min_laps"),
                    F.max("max_laps").alias("max_laps"),
                    F.sum("lap_sum").alias("lap_sum"),
                    F.sum("lap_count").alias("lap_count")))
    return finish_summary(known.unionByName(unknown))


def summary_of(riders: DataFrame, sessions: DataFrame) -> DataFrame:
    return summary_from_figures(rider_figures(riders, sessions))


def summary_all(db: Db) -> DataFrame:
    """Lap summary of every stored rider, idle riders with zeros."""
    return summary_of(db.riders, db.sessions)


def _require_class(db: Db, class_id: str) -> None:
    if db.classes.where(stored_key("class_id") == F.lit(class_id)).isEmpty():
        raise JobRefused(-1, "unknown_class", f"class_summary: class {class_id!r} not found")


def _require_rider(db: Db, rider_id: int) -> None:
    if db.riders.where(F.col("rider_id") == F.lit(rider_id)).isEmpty():
        raise JobRefused(-2, "unknown_rider", f"class_summary: rider {rider_id} not found")


def class_summary(db: Db, class_id: str | None = None, rider_id: int | None = None) -> DataFrame:
    """Summary rows, optionally for one class and/or one rider.

    A given class must exist (status -1 otherwise), then a given rider
    (status -2).  Without arguments this is :func:`summary_all`.  With a rider
    the session filter is pushed into the Parquet scan.
    """
    c = class_argument(class_id)
    if c is None and rider_id is None:
        return summary_all(db)
    if c is not None:
        _require_class(db, c)
    if rider_id is not None:
        _require_rider(db, rider_id)
    riders = db.riders
    sessions = db.sessions
    if c is not None:
        riders = riders.where(stored_key("class_id") == F.lit(c))
    if rider_id is not None:
        riders = riders.where(F.col("rider_id") == F.lit(rider_id))
        sessions = sessions.where(F.col("rider_id") == F.lit(rider_id))
    figures = rider_figures(riders, sessions)
    return finish_summary(figures.where(F.col("stored")))


def summary_by_class(db: Db, class_id: str) -> DataFrame:
    return class_summary(db, class_id=class_id)


def summary_by_rider(db: Db, rider_id: int) -> DataFrame:
    return class_summary(db, rider_id=rider_id)


def summary_by_class_and_rider(db: Db, class_id: str, rider_id: int) -> DataFrame:
    return class_summary(db, class_id=class_id, rider_id=rider_id)


def _bikes_of(bikes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stored bike rows used by ``sessions``, each stored row at most once."""
    used = sessions.select(stored_key("bike_id").alias("_bike")).where(F.col("_bike").isNotNull()).distinct()
    return bikes.join(used, stored_key(bikes["bike_id"]) == used["_bike"], "left_semi")


def class_info(db: Db, class_id: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A class's riders, their sessions and the bikes those sessions used.

    A null class is refused (status -1); an unknown class gives three empty
    results.  Rows are returned exactly as stored; semi-joins never multiply
    a session by repeated rider rows.
    """
    if class_id is None:
        raise JobRefused(-1, "null_class", "class_info: class id is null")
    c = class_argument(class_id)
    riders = db.riders.where(stored_key("class_id") == F.lit(c))
    sessions = join_ids(db.sessions, riders.select("rider_id").distinct(), "rider_id", "left_semi") \
        .select(*db.sessions.columns)
    return riders, sessions, _bikes_of(db.bikes, sessions)


def rider_info(db: Db, class_id: str | None, rider_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One rider's rows, sessions and bikes, only when the rider is in the class."""
    if class_id is None:
        raise JobRefused(-1, "null_class", "class_info: class id is null")
    c = class_argument(class_id)
    riders = db.riders.where((F.col("rider_id") == F.lit(rider_id)) & (stored_key("class_id") == F.lit(c)))
    # One id at most, so the sessions stay in the tasks that read them.
    sessions = (db.sessions.where(F.col("rider_id") == F.lit(rider_id))
                .join(F.broadcast(riders.select("rider_id").distinct()), "rider_id", "left_semi")
                .select(*db.sessions.columns))
    return riders, sessions, _bikes_of(db.bikes, sessions)


# Reference queries (DuckDB, over views named after the stored tables) stating
# what each report returns; the tests compare the DataFrame results with them.
_SUMMARY_FIGURES_SQL = """
with per_rider as (select rider_id, count(*) as n, min(laps) as mn, max(laps) as mx,
                          sum(laps) as sm, count(laps) as c
                   from {sessions} group by rider_id),
     stored_ids as (select distinct rider_id from riders),
     j as (select i.rider_id as rid, p.n, p.mn, p.mx, p.sm, p.c
           from stored_ids i full outer join per_rider p on i.rider_id = p.rider_id)
"""

_SUMMARY_COLUMNS_SQL = """
select cast({rid} as bigint) as rider_id, cast(coalesce({n}, 0) as bigint) as sessions,
       cast(coalesce({mn}, 0) as integer) as min_laps, cast(coalesce({mx}, 0) as integer) as max_laps,
       cast(coalesce(case when {c} > 0 then {sm} // {c} end, 0) as integer) as avg_laps
"""

SUMMARY_ALL_SQL = (
    _SUMMARY_FIGURES_SQL.format(sessions="sessions")
    + _SUMMARY_COLUMNS_SQL.format(rid="rid", n="n", mn="mn", mx="mx", sm="sm", c="c")
    + " from j where rid is not null union all "
    + _SUMMARY_COLUMNS_SQL.format(rid="null", n="sum(n)", mn="min(mn)", mx="max(mx)",
                                  sm="sum(sm)", c="sum(c)")
    + " from j where rid is null having count(*) > 0"
)

# Parameterised by {class_id} (normalised) and/or {rider_id}.
SUMMARY_BY_CLASS_SQL = (
    _SUMMARY_FIGURES_SQL.format(sessions="sessions")
    + _SUMMARY_COLUMNS_SQL.format(rid="rid", n="n", mn="mn", mx="mx", sm="sm", c="c")
    + " from j where rid in (select rider_id from riders where rtrim(class_id) = '{class_id}')"
)

SUMMARY_BY_RIDER_SQL = (
    _SUMMARY_FIGURES_SQL.format(sessions="sessions")
    + _SUMMARY_COLUMNS_SQL.format(rid="rid", n="n", mn="mn", mx="mx", sm="sm", c="c")
    + " from j where rid = {rider_id}"
)

SUMMARY_BY_CLASS_AND_RIDER_SQL = (
    _SUMMARY_FIGURES_SQL.format(sessions="sessions")
    + _SUMMARY_COLUMNS_SQL.format(rid="rid", n="n", mn="mn", mx="mx", sm="sm", c="c")
    + " from j where rid = {rider_id} and rid in"
      " (select rider_id from riders where rtrim(class_id) = '{class_id}')"
)

CLASS_INFO_RIDERS_SQL = "select * from riders where rtrim(class_id) = '{class_id}'"

CLASS_INFO_SESSIONS_SQL = (
    "select * from sessions where rider_id in"
    " (select rider_id from riders where rtrim(class_id) = '{class_id}')")

CLASS_INFO_BIKES_SQL = (
    "select * from bikes where rtrim(bike_id) in (select rtrim(bike_id) from sessions"
    " where rider_id in (select rider_id from riders where rtrim(class_id) = '{class_id}'))")

RIDER_INFO_RIDER_SQL = (
    "select * from riders where rider_id = {rider_id} and rtrim(class_id) = '{class_id}'")

RIDER_INFO_SESSIONS_SQL = (
    "select * from sessions where rider_id = {rider_id} and exists"
    " (select 1 from riders where rider_id = {rider_id} and rtrim(class_id) = '{class_id}')")

RIDER_INFO_BIKES_SQL = (
    "select * from bikes where rtrim(bike_id) in (select rtrim(bike_id) from sessions"
    " where rider_id = {rider_id} and exists (select 1 from riders"
    " where rider_id = {rider_id} and rtrim(class_id) = '{class_id}'))")


def summary_over_sql(prefix_ctes: str, sessions_view: str) -> str:
    """The summary reference query over another sessions relation defined in ``prefix_ctes``."""
    body = SUMMARY_ALL_SQL.replace("from sessions group by rider_id", f"from {sessions_view} group by rider_id")
    return prefix_ctes.rstrip() + ",\n" + body.strip().removeprefix("with ")
