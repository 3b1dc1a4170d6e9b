"""Bulk delete jobs: riders (with forced cascade to sessions) and classes.

Each request is judged against the stored tables; in seq order, the first
acceptable request for an id is accepted and every later one finds the id
gone.  Deletes are anti-joins against the small set of accepted ids, so rows
with a null key (a rider without class) are never dropped by accident.
Outcomes are checkpointed, so every table derives from one judgement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.db import Db
from paddock.functions.joins import broadcast_if_small, join_ids, only_asked
from paddock.functions.keys import code_points, request_class_id, stored_key
from paddock.operators.outcomes import first_seq, outcome_columns
from paddock.operators.reports import rider_figures
from paddock.schema import CLASS_ID_WIDTH, RULE_BROKEN

REMOVE_RIDERS_CODES = {"null_rider": -1, "unknown_rider": -2, "has_sessions": -3,
                       "fk_session_rider": RULE_BROKEN}


def judge_rider_removals(db: Db, requests: DataFrame) -> DataFrame:
    """Outcome reasons of rider removals, with the rider id kept."""
    force = F.col("force") if "force" in requests.columns else F.lit(False)
    r = requests.select("seq", "rider_id", force.cast("boolean").alias("force"))
    wanted = r.select("rider_id").where(F.col("rider_id").isNotNull()).distinct()
    # Rows of riders that nobody asked for are left out before anything is shuffled.
    figures = rider_figures(*[only_asked(df, wanted, ["rider_id"]) for df in (db.riders, db.sessions)]) \
        .select("rider_id", F.col("stored").alias("_stored"), (F.col("sessions") > 0).alias("_busy"))
    t = r.join(figures, "rider_id", "left")
    base = (F.when(F.col("rider_id").isNull(), "null_rider")
            .when(F.col("_stored").isNull() | ~F.col("_stored"), "unknown_rider")
            .when(F.col("_busy") & (F.col("force") == F.lit(False)), "has_sessions")
            .when(F.col("_busy") & F.col("force").isNull(), "fk_session_rider"))
    t = t.withColumn("_base", base)
    t = t.join(first_seq(t, ["rider_id"], F.col("_base").isNull()), "rider_id", "left")
    return t.withColumn("_reason", F.when(F.col("_base") == "null_rider", F.col("_base"))
                        .when(F.col("seq") > F.col("_first"), F.lit("unknown_rider"))
                        .otherwise(F.col("_base")))


def remove_riders(db: Db, requests: DataFrame) -> tuple[Db, DataFrame]:
    """Delete riders; a rider with sessions needs force, which deletes the sessions too."""
    judged = judge_rider_removals(db, requests)
    outcomes = judged.select(*outcome_columns("remove_riders", REMOVE_RIDERS_CODES), "rider_id").checkpoint(eager=True)
    gone = outcomes.where(F.col("status") == 0).select("rider_id").distinct()
    new_db = db.with_(riders=db.riders.join(gone, "rider_id", "left_anti").select(*db.riders.columns),
                      sessions=join_ids(db.sessions, gone, "rider_id", "left_anti").select(*db.sessions.columns))
    return new_db, outcomes.drop("rider_id")


REMOVE_CLASSES_CODES = {"null_class": -1, "unknown_class": -2}


def judge_class_removals(db: Db, requests: DataFrame) -> DataFrame:
    """Outcomes of class removals, with the class key ``_cid``."""
    r = requests.select("seq", "class_id").withColumn("_cid", request_class_id("class_id"))
    stored = broadcast_if_small(db.classes.select(stored_key("class_id").alias("_cid"))
                                .where(F.col("_cid").isNotNull()).distinct()
                                .withColumn("_stored", F.lit(True)))
    t = r.join(stored, "_cid", "left")
    base = (F.when(F.col("_cid").isNull(), "null_class")
            .when((code_points("_cid") > CLASS_ID_WIDTH) | F.col("_stored").isNull(), "unknown_class"))
    t = t.withColumn("_base", base)
    t = t.join(first_seq(t, ["_cid"], F.col("_base").isNull()), "_cid", "left")
    t = t.withColumn("_reason", F.when(F.col("_base").isNull() & (F.col("seq") > F.col("_first")),
                                       F.lit("unknown_class")).otherwise(F.col("_base")))
    return t.select(*outcome_columns("remove_classes", REMOVE_CLASSES_CODES), "_cid")


def remove_classes(db: Db, requests: DataFrame) -> tuple[Db, DataFrame]:
    """Delete classes, cascading to their riders and those riders' sessions; bikes stay."""
    outcomes = judge_class_removals(db, requests).checkpoint(eager=True)
    gone = broadcast_if_small(outcomes.where(F.col("status") == 0).select("_cid").distinct())
    classes = db.classes.join(gone, stored_key(db.classes["class_id"]) == gone["_cid"], "left_anti")
    riders = db.riders.join(gone, stored_key(db.riders["class_id"]) == gone["_cid"], "left_anti")
    removed_ids = db.riders.join(gone, stored_key(db.riders["class_id"]) == gone["_cid"], "left_semi") \
        .select("rider_id").distinct()
    sessions = join_ids(db.sessions, removed_ids, "rider_id", "left_anti").select(*db.sessions.columns)
    return db.with_(classes=classes, riders=riders, sessions=sessions), outcomes.drop("_cid")


# Reference queries (DuckDB, over views named after the stored tables and
# request logs) stating what each job returns; the tests compare with them.
def _msg(job: str) -> str:
    from paddock.functions.messages import outcome_message_sql
    return outcome_message_sql(job)


_REMOVE_RIDERS_CTE = """
with g as (
  select seq, rider_id, force,
    case when rider_id is null then 'null_rider'
         when rider_id not in (select rider_id from riders where rider_id is not null) then 'unknown_rider'
         when force = false and rider_id in (select rider_id from sessions where rider_id is not null)
           then 'has_sessions'
         when force is null and rider_id in (select rider_id from sessions where rider_id is not null)
           then 'fk_session_rider' end as base
  from rider_removals),
f as (select rider_id, min(seq) as first from g where base is null group by rider_id),
o as (select g.seq, g.rider_id,
        case when base = 'null_rider' then base when g.seq > f.first then 'unknown_rider' else base end as reason
      from g left join f on g.rider_id = f.rider_id),
gone as (select distinct rider_id from o where reason is null)
"""

REMOVE_RIDERS_SQL = _REMOVE_RIDERS_CTE + f"""
select seq, cast(case reason when 'null_rider' then -1 when 'unknown_rider' then -2 when 'has_sessions' then -3
                             when 'fk_session_rider' then -100 else 0 end as integer) as status, reason,
       {_msg('remove_riders')} as message from o
"""

REMOVE_RIDERS_RIDERS_SQL = _REMOVE_RIDERS_CTE + """
select * from riders r where not exists (select 1 from gone where gone.rider_id = r.rider_id)
"""

REMOVE_RIDERS_SESSIONS_SQL = _REMOVE_RIDERS_CTE + """
select * from sessions s where not exists (select 1 from gone where gone.rider_id = s.rider_id)
"""

_REMOVE_CLASSES_CTE = """
with g as (
  select seq, lower(rtrim(class_id)) as cid,
    case when class_id is null then 'null_class'
         when length(lower(rtrim(class_id))) > 6
              or lower(rtrim(class_id)) not in (select rtrim(class_id) from classes where class_id is not null)
           then 'unknown_class' end as base
  from class_removals),
f as (select cid, min(seq) as first from g where base is null group by cid),
o as (select g.seq, g.cid, case when base is null and g.seq > f.first then 'unknown_class' else base end as reason
      from g left join f on g.cid = f.cid),
gone as (select distinct cid from o where reason is null),
removed as (select distinct rider_id from riders where rtrim(class_id) in (select cid from gone))
"""

REMOVE_CLASSES_SQL = _REMOVE_CLASSES_CTE + f"""
select seq, cast(case reason when 'null_class' then -1 when 'unknown_class' then -2 else 0 end as integer)
         as status, reason, {_msg('remove_classes')} as message from o
"""

REMOVE_CLASSES_CLASSES_SQL = _REMOVE_CLASSES_CTE + """
select * from classes c where class_id is null or rtrim(class_id) not in (select cid from gone)
"""

REMOVE_CLASSES_RIDERS_SQL = _REMOVE_CLASSES_CTE + """
select * from riders r where class_id is null or rtrim(class_id) not in (select cid from gone)
"""

REMOVE_CLASSES_SESSIONS_SQL = _REMOVE_CLASSES_CTE + """
select * from sessions s where not exists (select 1 from removed where removed.rider_id = s.rider_id)
"""
