"""Track analytics over the stored tables: roll-ups, utilisation, activity.

All are grouped aggregations with map-side partial aggregation.  Where a
figure needs the parent table (a class's riders, a stored bike), the child is
aggregated to one row per key first and only then meets the parent, so the
raw sessions are never shuffled by a possibly hot rider or bike key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.db import Db
from paddock.functions.joins import in_even_tasks
from paddock.functions.keys import is_bike_code, stored_key
from paddock.operators.reports import rider_figures, session_stats


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0))


def class_totals(db: Db) -> DataFrame:
    """Per stored class: riders, active riders, sessions, total and max laps."""
    classes = db.classes.select(stored_key("class_id").alias("class_id")).where(
        F.col("class_id").isNotNull()).distinct()
    membership = db.riders.select("rider_id", stored_key("class_id").alias("class_id")) \
        .where(F.col("class_id").isNotNull()).distinct()
    per_rider = session_stats(db.sessions).select("rider_id", "sessions", "lap_sum", "max_laps")
    per_class = (membership.join(per_rider, "rider_id", "left")
                 .groupBy("class_id").agg(
                     F.count(F.lit(1)).alias("riders"),
                     F.count(F.when(F.col("sessions") > 0, 1)).alias("active_riders"),
                     F.sum("sessions").alias("sessions"),
                     F.sum("lap_sum").alias("total_laps"),
                     F.max("max_laps").alias("max_laps")))
    return classes.join(per_class, "class_id", "left").select(
        "class_id", _zero("riders").cast("long").alias("riders"),
        _zero("active_riders").cast("long").alias("active_riders"),
        _zero("sessions").cast("long").alias("sessions"),
        _zero("total_laps").cast("long").alias("total_laps"),
        _zero("max_laps").cast("int").alias("max_laps"))


def _bike_keys(db: Db) -> DataFrame:
    return db.bikes.select(stored_key("bike_id").alias("bike_id")).where(F.col("bike_id").isNotNull()).distinct()


def bike_utilisation(db: Db) -> DataFrame:
    """Per stored bike: sessions, distinct riders, total laps, first and last ride."""
    per_bike = db.sessions.groupBy(stored_key("bike_id").alias("bike_id")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("rider_id").alias("riders"),
        F.sum("laps").alias("total_laps"),
        F.min("session_date").alias("first_session"),
        F.max("session_date").alias("last_session"))
    return _bike_keys(db).join(per_bike, "bike_id", "left").select(
        "bike_id", _zero("sessions").cast("long").alias("sessions"),
        _zero("riders").cast("long").alias("riders"),
        _zero("total_laps").cast("long").alias("total_laps"), "first_session", "last_session")


def idle_riders(db: Db) -> DataFrame:
    """Stored rider ids with no session."""
    figures = rider_figures(db.riders, db.sessions)
    return figures.where(F.col("stored") & (F.col("sessions") == 0)).select("rider_id")


def blocked_rider_removals(db: Db) -> DataFrame:
    """Stored riders with sessions: they cannot be removed without force."""
    figures = rider_figures(db.riders, db.sessions)
    return figures.where(F.col("stored") & (F.col("sessions") > 0)).select("rider_id", "sessions")


def unused_bikes(db: Db) -> DataFrame:
    """Stored bikes no session has used, with their earliest stable date."""
    stored = db.bikes.where(F.col("bike_id").isNotNull()).groupBy(stored_key("bike_id").alias("bike_id")) \
        .agg(F.min("stable_date").alias("stable_date"))
    used = db.sessions.select(stored_key("bike_id").alias("bike_id")).where(F.col("bike_id").isNotNull()).distinct()
    return stored.join(used, "bike_id", "left_anti")


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Track load per calendar day: sessions, riders, bikes, total laps, unreported laps."""
    return sessions.groupBy(F.to_date("session_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("rider_id").alias("riders"),
        F.countDistinct(stored_key("bike_id")).alias("bikes"),
        F.coalesce(F.sum("laps"), F.lit(0)).cast("long").alias("total_laps"),
        F.count(F.when(F.col("laps").isNull(), 1)).alias("null_laps"))


def rider_monthly_activity(sessions: DataFrame) -> DataFrame:
    """Per rider and calendar month: sessions, laps and distinct bikes."""
    return sessions.groupBy("rider_id", F.trunc(F.to_date("session_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("laps"), F.lit(0)).cast("long").alias("total_laps"),
        F.countDistinct(stored_key("bike_id")).alias("bikes"))


def rider_bike_usage(sessions: DataFrame) -> DataFrame:
    """Per rider and bike: sessions, total and max laps, first and last ride."""
    return in_even_tasks(sessions).groupBy("rider_id", stored_key("bike_id").alias("bike_id")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("laps"), F.lit(0)).cast("long").alias("total_laps"),
        F.max("laps").alias("max_laps"),
        F.min("session_date").alias("first_session"),
        F.max("session_date").alias("last_session"))


def brand_slot_usage(sessions: DataFrame) -> DataFrame:
    """Sessions, bikes and riders per brand and time-slot letter of well-formed codes."""
    coded = sessions.where(is_bike_code("bike_id"))
    return coded.groupBy(F.substring("bike_id", 4, 1).alias("brand"),
                         F.substring("bike_id", 6, 1).alias("slot")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("bike_id").alias("bikes"),
        F.countDistinct("rider_id").alias("riders"),
        F.coalesce(F.sum("laps"), F.lit(0)).cast("long").alias("total_laps"))


def normalised_name(col: str = "name") -> F.Column:
    """Outer white space dropped, inner runs made one space, then lower case."""
    inner = F.regexp_replace(F.col(col), r"\s+", " ")
    return F.lower(F.regexp_replace(inner, r"^ | $", ""))


def duplicate_rider_names(riders: DataFrame) -> DataFrame:
    """Normalised names held by two or more rider ids, with those ids sorted.

    Ids are made distinct per name first, so each name's id list is built from
    one row per id, not from repeated rider rows.
    """
    pairs = riders.select(normalised_name().alias("name"), "rider_id") \
        .where(F.col("name").isNotNull() & (F.col("name") != "") & F.col("rider_id").isNotNull()).distinct()
    return pairs.groupBy("name").agg(F.count(F.lit(1)).alias("riders"),
                                     F.array_sort(F.collect_list("rider_id")).alias("rider_ids")) \
        .where(F.col("riders") >= 2)


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """Each distinct stored sessions row once; nulls compare equal."""
    return in_even_tasks(sessions).distinct()


def session_key_conflicts(sessions: DataFrame) -> DataFrame:
    """Session keys stored more than once, with how their laps disagree."""
    keyed = sessions.where(F.col("session_date").isNotNull() & F.col("rider_id").isNotNull()
                           & F.col("bike_id").isNotNull())
    return keyed.groupBy("session_date", "rider_id", stored_key("bike_id").alias("bike_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct("laps") + F.max(F.when(F.col("laps").isNull(), 1).otherwise(0))).cast("long")
        .alias("distinct_laps"),
        F.min("laps").alias("min_laps"),
        F.max("laps").alias("max_laps"),
        F.count(F.when(F.col("laps").isNull(), 1)).alias("null_laps")).where(F.col("rows") > 1)


def double_booked_slots(sessions: DataFrame) -> DataFrame:
    """Bike-and-instant slots held by more than one stored session, with their riders."""
    slots = sessions.where(F.col("bike_id").isNotNull() & F.col("session_date").isNotNull()) \
        .groupBy(stored_key("bike_id").alias("bike_id"), "session_date", "rider_id") \
        .agg(F.count(F.lit(1)).alias("_rows"))
    return slots.groupBy("bike_id", "session_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("rider_id").alias("riders"),
        F.array_sort(F.collect_list("rider_id")).alias("rider_ids")).where(F.col("rows") > 1)


def orphan_sessions(db: Db) -> DataFrame:
    """Sessions whose rider or bike is not stored, flagging which reference dangles.

    The dangling ids are found by aggregation (one row per id) and only those
    small sets are joined back to the sessions.
    """
    from paddock.operators.quality import dangling_keys
    lost_riders = dangling_keys(db.sessions, F.col("rider_id"), db.riders, F.col("rider_id")) \
        .select(F.col("_key").alias("rider_id"), F.lit(True).alias("missing_rider"))
    lost_bikes = dangling_keys(db.sessions, stored_key("bike_id"), db.bikes, stored_key("bike_id")) \
        .select(F.col("_key").alias("_bike_key"), F.lit(True).alias("missing_bike"))
    t = (db.sessions.withColumn("_bike_key", stored_key("bike_id"))
         .join(lost_riders, "rider_id", "left").join(lost_bikes, "_bike_key", "left"))
    return t.select(*db.sessions.columns,
                    F.coalesce("missing_rider", F.lit(False)).alias("missing_rider"),
                    F.coalesce("missing_bike", F.lit(False)).alias("missing_bike")) \
        .where(F.col("missing_rider") | F.col("missing_bike"))


# Reference queries (DuckDB, over views named after the stored tables) stating
# what each report returns; the tests compare the DataFrame results with them.
CLASS_TOTALS_SQL = """
with c as (select distinct rtrim(class_id) as class_id from classes where class_id is not null),
m as (select distinct rider_id, rtrim(class_id) as class_id from riders where class_id is not null),
s as (select rider_id, count(*) as n, sum(laps) as sm, max(laps) as mx from sessions group by rider_id),
p as (select m.class_id, count(*) as riders, count(*) filter (where s.n > 0) as active,
             sum(s.n) as n, sum(s.sm) as sm, max(s.mx) as mx
      from m left join s on m.rider_id = s.rider_id group by m.class_id)
select c.class_id, cast(coalesce(riders, 0) as bigint) as riders,
       cast(coalesce(active, 0) as bigint) as active_riders, cast(coalesce(n, 0) as bigint) as sessions,
       cast(coalesce(sm, 0) as bigint) as total_laps, cast(coalesce(mx, 0) as integer) as max_laps
from c left join p on c.class_id = p.class_id
"""

BIKE_UTILISATION_SQL = """
with b as (select distinct rtrim(bike_id) as bike_id from bikes where bike_id is not null),
s as (select rtrim(bike_id) as bike_id, count(*) as n, count(distinct rider_id) as r, sum(laps) as sm,
             min(session_date) as f, max(session_date) as l
      from sessions where bike_id is not null group by 1)
select b.bike_id, cast(coalesce(n, 0) as bigint) as sessions, cast(coalesce(r, 0) as bigint) as riders,
       cast(coalesce(sm, 0) as bigint) as total_laps, f as first_session, l as last_session
from b left join s on b.bike_id = s.bike_id
"""

IDLE_RIDERS_SQL = """
select distinct rider_id from riders
where rider_id not in (select rider_id from sessions where rider_id is not null)
"""

BLOCKED_RIDER_REMOVALS_SQL = """
select r.rider_id, cast(count(*) as bigint) as sessions
from (select distinct rider_id from riders) r join sessions s on s.rider_id = r.rider_id group by r.rider_id
"""

UNUSED_BIKES_SQL = """
select rtrim(bike_id) as bike_id, min(stable_date) as stable_date from bikes where bike_id is not null
group by 1 having rtrim(bike_id) not in (select rtrim(bike_id) from sessions where bike_id is not null)
"""

DAILY_SESSIONS_SQL = """
select cast(session_date as date) as day, cast(count(*) as bigint) as sessions,
       cast(count(distinct rider_id) as bigint) as riders, cast(count(distinct rtrim(bike_id)) as bigint) as bikes,
       cast(coalesce(sum(laps), 0) as bigint) as total_laps,
       cast(count(*) filter (where laps is null) as bigint) as null_laps
from sessions group by 1
"""

RIDER_MONTHLY_ACTIVITY_SQL = """
select rider_id, cast(date_trunc('month', session_date) as date) as month, cast(count(*) as bigint) as sessions,
       cast(coalesce(sum(laps), 0) as bigint) as total_laps, cast(count(distinct rtrim(bike_id)) as bigint) as bikes
from sessions group by 1, 2
"""

RIDER_BIKE_USAGE_SQL = """
select rider_id, rtrim(bike_id) as bike_id, cast(count(*) as bigint) as sessions,
       cast(coalesce(sum(laps), 0) as bigint) as total_laps, max(laps) as max_laps,
       min(session_date) as first_session, max(session_date) as last_session
from sessions group by 1, 2
"""

BRAND_SLOT_USAGE_SQL = """
select substr(bike_id, 4, 1) as brand, substr(bike_id, 6, 1) as slot, cast(count(*) as bigint) as sessions,
       cast(count(distinct bike_id) as bigint) as bikes, cast(count(distinct rider_id) as bigint) as riders,
       cast(coalesce(sum(laps), 0) as bigint) as total_laps
from sessions where regexp_full_match(bike_id, '[0-9]{3}[HYS]-[AP]') group by 1, 2
"""

DUPLICATE_RIDER_NAMES_SQL = r"""
with p as (select distinct lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) as name, rider_id
           from riders where rider_id is not null)
select name, cast(count(*) as bigint) as riders, list_sort(list(rider_id)) as rider_ids
from p where name is not null and name <> '' group by name having count(*) >= 2
"""

DEDUPE_SESSIONS_SQL = "select distinct * from sessions"

SESSION_KEY_CONFLICTS_SQL = """
select session_date, rider_id, rtrim(bike_id) as bike_id, cast(count(*) as bigint) as rows,
       cast(count(distinct laps) + max(case when laps is null then 1 else 0 end) as bigint) as distinct_laps,
       min(laps) as min_laps, max(laps) as max_laps,
       cast(count(*) filter (where laps is null) as bigint) as null_laps
from sessions where session_date is not null and rider_id is not null and bike_id is not null
group by 1, 2, 3 having count(*) > 1
"""

DOUBLE_BOOKED_SLOTS_SQL = """
select rtrim(bike_id) as bike_id, session_date, cast(count(*) as bigint) as rows,
       cast(count(distinct rider_id) as bigint) as riders,
       coalesce(list_sort(list(distinct rider_id) filter (where rider_id is not null)), []) as rider_ids
from sessions where bike_id is not null and session_date is not null group by 1, 2 having count(*) > 1
"""

ORPHAN_SESSIONS_SQL = """
select * from (
  select s.*,
    coalesce(rider_id is not null and rider_id not in (select rider_id from riders where rider_id is not null),
             false) as missing_rider,
    coalesce(bike_id is not null and rtrim(bike_id) not in
             (select rtrim(bike_id) from bikes where bike_id is not null), false) as missing_bike
  from sessions s) where missing_rider or missing_bike
"""
