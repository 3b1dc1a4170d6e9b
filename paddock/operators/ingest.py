"""Bulk insert jobs: classes, the bike fleet, riders, bookings and lap reports.

Each job takes a batch of requests (each with a unique ``seq``) and returns
``(new db, outcomes)``, where outcomes hold one ``(seq, status, reason,
message)`` row per request.  The result equals applying the requests one at a
time in ascending ``seq``: guards are evaluated against the stored tables in
bulk, and the effect of earlier requests in the batch is reproduced with keyed
aggregates (the lowest surviving seq per key wins) or keyed windows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from paddock.db import Db
from paddock.functions.joins import broadcast_if_small, only_asked
from paddock.functions.keys import code_points, request_bike_id, request_class_id, stored_key
from paddock.functions.scans import HOT_KEY_ROWS, Running, largest_group, running
from paddock.operators.outcomes import dense_positions, first_seq, outcome_columns
from paddock.schema import (BIKE_BRANDS, BIKE_ID_WIDTH, BIKE_SLOTS, BOOKING_FLOOR, CLASS_DESCRIPTION_WIDTH,
                            CLASS_ID_WIDTH, INITIAL_LAPS, MIN_LAPS, NAME_MIN_LENGTH, NAME_WIDTH, RULE_BROKEN)


def _class_keys(classes: DataFrame) -> DataFrame:
    keys = classes.select(stored_key("class_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    return broadcast_if_small(keys.withColumn("_class_stored", F.lit(True)))


# Classes ----------------------------------------------------------------------

LOAD_CLASSES_CODES = {"not_null_class_id": RULE_BROKEN, "width_class_id": RULE_BROKEN,
                      "not_null_class_description": RULE_BROKEN, "width_class_description": RULE_BROKEN,
                      "pk_classes": RULE_BROKEN}


def judge_class_requests(db: Db, requests: DataFrame) -> DataFrame:
    """Outcomes of class registrations, with the class key ``_cid`` and ``class_description``."""
    r = requests.select("seq", "class_id", "class_description") \
        .withColumn("_cid", request_class_id("class_id"))
    rule = (F.when(F.col("_cid").isNull(), "not_null_class_id")
            .when(code_points("_cid") > CLASS_ID_WIDTH, "width_class_id")
            .when(F.col("class_description").isNull(), "not_null_class_description")
            .when(code_points("class_description") > CLASS_DESCRIPTION_WIDTH, "width_class_description"))
    t = r.join(_class_keys(db.classes), "_cid", "left").withColumn("_rule", rule)
    free = F.col("_rule").isNull() & F.col("_class_stored").isNull()
    t = t.join(first_seq(t, ["_cid"], free), "_cid", "left")
    t = t.withColumn("_reason", F.coalesce(
        F.col("_rule"),
        F.when(F.col("_class_stored") | (F.col("seq") != F.col("_first")), F.lit("pk_classes"))))
    return t.select(*outcome_columns("load_classes", LOAD_CLASSES_CODES), "_cid", "class_description")


def registered_classes(judged: DataFrame) -> DataFrame:
    """The classes rows that accepted registrations add."""
    return judged.where(F.col("status") == 0).select(F.col("_cid").alias("class_id"), "class_description")


def load_classes(db: Db, requests: DataFrame) -> tuple[Db, DataFrame]:
    """Register classes; a repeated or already stored id breaks the key rule (-100)."""
    judged = judge_class_requests(db, requests)
    return db.with_(classes=db.classes.unionByName(registered_classes(judged))), judged.drop("_cid", "class_description")


# Fleet ------------------------------------------------------------------------

def fleet_codes(spark, n: int) -> DataFrame:
    """The 6n codes for numbers 0..n-1 x brands H, Y, S x slots A, P, with seq = number*6 + brand*2 + slot."""
    if not 1 <= n <= 1000:
        raise ValueError("fleet size n must be between 1 and 1000")
    ids = spark.range(6 * n).select(F.col("id").alias("seq"))
    number = F.floor(F.col("seq") / 6).cast("int")
    brand = F.element_at(F.array(*[F.lit(b) for b in BIKE_BRANDS]), (F.floor(F.col("seq") / 2) % 3 + 1).cast("int"))
    slot = F.element_at(F.array(*[F.lit(s) for s in BIKE_SLOTS]), (F.col("seq") % 2 + 1).cast("int"))
    return ids.select("seq", F.concat(F.lpad(number.cast("string"), 3, "0"), brand, F.lit("-"), slot)
                      .alias("bike_id"))


def generate_fleet(db: Db, n: int = 20, as_of: _dt.date | None = None) -> tuple[Db, DataFrame]:
    """Generate the fleet codes, rejecting (-1) codes already stored; stable the rest on ``as_of``."""
    spark = db.bikes.sparkSession
    stored = broadcast_if_small(db.bikes.select(stored_key("bike_id").alias("bike_id"))
                                .where(F.col("bike_id").isNotNull()).distinct()
                                .withColumn("_exists", F.lit(True)))
    t = fleet_codes(spark, n).join(stored, "bike_id", "left") \
        .withColumn("_reason", F.when(F.col("_exists"), F.lit("bike_exists")))
    cols = outcome_columns("generate_fleet", {"bike_exists": -1})
    outcomes = t.select(cols[0], "bike_id", *cols[1:])
    day = F.current_date() if as_of is None else F.lit(as_of)
    added = outcomes.where(F.col("status") == 0).select("bike_id", day.alias("stable_date"))
    return db.with_(bikes=db.bikes.unionByName(added)), outcomes


# Riders -----------------------------------------------------------------------

ADD_RIDERS_CODES = {"null_name": -1, "unknown_class": -2, "width_name": RULE_BROKEN, "name_length": RULE_BROKEN}


def judge_rider_requests(db: Db, requests: DataFrame) -> DataFrame:
    """Outcomes of registrations, row by row, with ``name`` and the class key ``_cid``."""
    r = requests.select("seq", "name", "class_id").withColumn("_cid", request_class_id("class_id"))
    t = r.join(_class_keys(db.classes), "_cid", "left")
    reason = (F.when(F.col("name").isNull(), "null_name")
              .when(F.col("_cid").isNull() | (code_points("_cid") > CLASS_ID_WIDTH)
                    | F.col("_class_stored").isNull(), "unknown_class")
              .when(code_points("name") > NAME_WIDTH, "width_name")
              .when(code_points(stored_key("name")) <= NAME_MIN_LENGTH, "name_length"))
    return t.withColumn("_reason", reason).select(
        *outcome_columns("add_riders", ADD_RIDERS_CODES), "name", "_cid")


def number_rider_requests(db: Db, requests: DataFrame, start: int) -> DataFrame:
    """Judged registrations with the ``rider_id`` issued to each accepted one, from ``start`` on in seq order.

    The refusals are decided row by row; only the numbering needs order, which
    :func:`dense_positions` provides without a single-task window.  The
    judged requests are checkpointed first so the numbering reads fixed data.
    """
    judged = judge_rider_requests(db, requests).checkpoint(eager=True)
    parts = int(db.riders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = dense_positions(judged.where(F.col("status") == 0).select("seq"), "seq", "_pos", parts)
    return judged.join(numbered, "seq", "left").withColumn(
        "rider_id", (F.lit(start) + F.col("_pos")).cast("long")).drop("_pos")


def registered_riders(judged: DataFrame) -> DataFrame:
    """The riders rows that accepted registrations add."""
    return judged.where(F.col("status") == 0).select("rider_id", "name", F.col("_cid").alias("class_id"))


def add_riders(db: Db, requests: DataFrame, next_id: int | None = None) -> tuple[Db, DataFrame]:
    """Register riders; accepted requests get dense rising ids in seq order.

    Outcomes carry a ``rider_id`` column (null when refused).
    """
    start = db.resolved_next_rider_id() if next_id is None else int(next_id)
    outcomes = number_rider_requests(db, requests, start)
    accepted = outcomes.where(F.col("status") == 0).count()
    new_db = db.with_(riders=db.riders.unionByName(registered_riders(outcomes)), next_rider_id=start + accepted)
    return new_db, outcomes.select("seq", "status", "reason", "message", "rider_id")


# Bookings ---------------------------------------------------------------------

ADD_SESSIONS_CODES = {"null_rider": -1, "null_bike": -2, "too_early": -3, "unknown_rider": -4,
                      "unknown_bike": -5, "not_null_session_date": RULE_BROKEN, "bike_booked": -6}


def judge_bookings(db: Db, requests: DataFrame) -> DataFrame:
    """Outcomes of bookings, with ``session_date``, ``rider_id`` and the bike key ``_bike``.

    Guards run against the stored tables.  Among the requests that pass them,
    the lowest seq per (bike, instant) wins unless a stored session already
    holds the slot; a refused request never takes a slot.
    """
    r = requests.select("seq", "rider_id", "bike_id", "session_date") \
        .withColumn("_bike", request_bike_id("bike_id"))
    riders = db.riders.select("rider_id").distinct().withColumn("_rider_stored", F.lit(True))
    bikes = broadcast_if_small(db.bikes.select(stored_key("bike_id").alias("_bike"))
                               .where(F.col("_bike").isNotNull()).distinct()
                               .withColumn("_bike_stored", F.lit(True)))
    t = r.join(riders, "rider_id", "left").join(bikes, "_bike", "left")
    guard = (F.when(F.col("rider_id").isNull(), "null_rider")
             .when(F.col("bike_id").isNull(), "null_bike")
             .when(F.col("session_date") < F.lit(BOOKING_FLOOR).cast("timestamp_ntz"), "too_early")
             .when(F.col("_rider_stored").isNull(), "unknown_rider")
             .when(F.col("_bike_stored").isNull() | (code_points("_bike") > BIKE_ID_WIDTH), "unknown_bike")
             .when(F.col("session_date").isNull(), "not_null_session_date"))
    t = t.withColumn("_guard", guard)
    slot = ["_bike", "session_date"]
    held = db.sessions.select(stored_key("bike_id").alias("_bike"), "session_date")
    taken = only_asked(held, r, slot) \
        .where(F.col("_bike").isNotNull() & F.col("session_date").isNotNull()).distinct() \
        .withColumn("_taken", F.lit(True))
    t = (t.join(taken, slot, "left")
         .join(first_seq(t, slot, F.col("_guard").isNull()), slot, "left"))
    t = t.withColumn("_reason", F.coalesce(
        F.col("_guard"), F.when(F.col("_taken") | (F.col("seq") != F.col("_first")), F.lit("bike_booked"))))
    return t.select(*outcome_columns("add_sessions", ADD_SESSIONS_CODES), "session_date", "rider_id", "_bike")


def booked_sessions(judged: DataFrame) -> DataFrame:
    """The sessions rows that accepted bookings add."""
    return judged.where(F.col("status") == 0).select(
        "session_date", "rider_id", F.col("_bike").alias("bike_id"), F.lit(INITIAL_LAPS).alias("laps"))


def add_sessions(db: Db, requests: DataFrame) -> tuple[Db, DataFrame]:
    """Book a bike for a rider at an instant; a bike is held once per instant.

    The outcomes are checkpointed, so the table and the report derive from one
    judgement.
    """
    judged = judge_bookings(db, requests).checkpoint(eager=True)
    return (db.with_(sessions=db.sessions.unionByName(booked_sessions(judged))),
            judged.select("seq", "status", "reason", "message"))


# Lap reports ------------------------------------------------------------------

UPDATE_LAPS_CODES = {"null_rider": -1, "null_bike": -2, "null_date": -3, "unknown_session": -4,
                     "laps_decrease": -5, "min_laps": RULE_BROKEN}
SESSION_KEY = ["rider_id", "session_date", "_bike"]


def judge_lap_reports(requests: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Reasons for lap reports, applied per session key in seq order.

    ``stored_keys`` holds one row per session key with ``_stored_laps``, the
    greatest stored laps of that key (null if all null).

    The sequential rule "refuse a value below the current one; a null report
    clears the value" has a closed form per key: a null report opens a new
    epoch; within an epoch the current value is the greatest of the stored
    value (first epoch only) and the earlier reports of at least 10 laps.
    Accepted non-null values never decrease inside an epoch, so refused
    reports cannot raise that maximum.
    """
    r = requests.select("seq", "rider_id", "bike_id", "session_date", "laps") \
        .withColumn("_bike", request_bike_id("bike_id"))
    t = r.join(stored_keys.withColumn("_exists", F.lit(True)), SESSION_KEY, "left")
    guard = (F.when(F.col("rider_id").isNull(), "null_rider")
             .when(F.col("bike_id").isNull(), "null_bike")
             .when(F.col("session_date").isNull(), "null_date")
             .when(F.col("_exists").isNull(), "unknown_session"))
    spread = largest_group(r, SESSION_KEY) > HOT_KEY_ROWS
    return judge_in_key_order(t.withColumn("_guard", guard), SESSION_KEY, spread)


def judge_in_key_order(t: DataFrame, keys: list[str], spread: bool | None = None) -> DataFrame:
    """The laps rule per key in seq order, for rows whose ``_guard`` is null.

    ``t`` holds ``seq``, ``laps``, ``_guard``, ``_stored_laps`` and the key
    columns; guarded rows keep their guard as reason.  The running count of
    null reports and the running maximum are computed with
    :func:`paddock.functions.scans.running`, so a session key reported
    millions of times is still spread over many tasks.
    """
    live = t.where(F.col("_guard").isNull())
    spread = largest_group(live, keys) > HOT_KEY_ROWS if spread is None else spread
    live = running(live, keys, ["seq"], [Running("_epoch", "sum", F.when(F.col("laps").isNull(), 1).otherwise(0))],
                   spread=spread)
    live = running(live, [*keys, "_epoch"], ["seq"],
                   [Running("_earlier", "max", F.when(F.col("laps") >= MIN_LAPS, F.col("laps")), exclusive=True)],
                   spread=spread)
    earlier = F.col("_earlier")
    current = F.when(F.col("_epoch") == 0, F.greatest(F.col("_stored_laps"), earlier)).otherwise(earlier)
    live = live.withColumn("_reason", F.when(F.col("laps").isNull(), F.lit(None).cast("string"))
                           .when(current.isNotNull() & (F.col("laps") < current), "laps_decrease")
                           .when(F.col("laps") < MIN_LAPS, "min_laps"))
    dead = t.where(F.col("_guard").isNotNull()).withColumn("_reason", F.col("_guard"))
    cols = ["seq", *keys, "laps", "_reason"]
    return live.select(*cols).unionByName(dead.select(*cols))


def stored_session_keys(sessions: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Each stored session key with its greatest laps; given ``requests``, other keys may be left out."""
    s = sessions.withColumn("_bike", stored_key("bike_id"))
    if requests is not None:
        s = only_asked(s, requests.withColumn("_bike", request_bike_id("bike_id")), SESSION_KEY)
    return s.groupBy(*SESSION_KEY) \
        .agg(F.max("laps").alias("_stored_laps"))


def merge_laps(sessions: DataFrame, judged: DataFrame) -> DataFrame:
    """Give every stored row of a key the laps of that key's last accepted report; other columns stay."""
    last = judged.where(F.col("_reason").isNull()).groupBy(*SESSION_KEY) \
        .agg(F.max(F.struct("seq", "laps")).alias("_last")) \
        .select(*SESSION_KEY, F.col("_last.laps").alias("_new_laps"), F.lit(True).alias("_hit"))
    s = sessions.withColumn("_bike", stored_key("bike_id")).join(last, SESSION_KEY, "left")
    laps = F.when(F.col("_hit"), F.col("_new_laps")).otherwise(F.col("laps")).cast("int").alias("laps")
    return s.select(*[laps if c == "laps" else c for c in sessions.columns])


def update_laps(db: Db, requests: DataFrame) -> tuple[Db, DataFrame]:
    """Apply lap reports; laps may never go down and a null report clears them."""
    judged = judge_lap_reports(requests, stored_session_keys(db.sessions, requests)).checkpoint(eager=True)
    outcomes = judged.select(*outcome_columns("update_laps", UPDATE_LAPS_CODES))
    return db.with_(sessions=merge_laps(db.sessions, judged)), outcomes


# Reference queries (DuckDB, over views named after the stored tables and
# request logs) stating what each job returns; the tests compare with them.
def _msg(job: str) -> str:
    from paddock.functions.messages import outcome_message_sql
    return outcome_message_sql(job)


_LOAD_CLASSES_CTE = """
with g as (
  select seq, class_id, class_description, lower(rtrim(class_id)) as cid,
    case when class_id is null then 'not_null_class_id'
         when length(lower(rtrim(class_id))) > 6 then 'width_class_id'
         when class_description is null then 'not_null_class_description'
         when length(class_description) > 51 then 'width_class_description' end as rule,
    coalesce(lower(rtrim(class_id)) in (select rtrim(class_id) from classes where class_id is not null), false)
      as stored
  from class_requests),
f as (select cid, min(seq) as first from g where rule is null and not stored group by cid),
o as (select g.*, coalesce(rule, case when stored or g.seq <> f.first then 'pk_classes' end) as reason
      from g left join f on g.cid = f.cid)
"""

LOAD_CLASSES_SQL = _LOAD_CLASSES_CTE + f"""
select seq, cast(case when reason is null then 0 else -100 end as integer) as status, reason,
       {_msg('load_classes')} as message from o
"""

LOAD_CLASSES_TABLE_SQL = _LOAD_CLASSES_CTE + """
select class_id, class_description from classes
union all select cid, class_description from o where reason is null
"""

# The fleet job's reference queries use {n} codes per brand and slot and the stable date {as_of}.
_FLEET_CTE = """
with c as (
  select cast(i as bigint) as seq,
         lpad(cast(i // 6 as varchar), 3, '0') || (['H', 'Y', 'S'])[((i // 2) % 3) + 1] || '-'
           || (['A', 'P'])[(i % 2) + 1] as bike_id
  from range(6 * {n}) t(i)),
o as (select seq, bike_id,
        case when bike_id in (select rtrim(bike_id) from bikes where bike_id is not null)
             then 'bike_exists' end as reason from c)
"""

GENERATE_FLEET_SQL = _FLEET_CTE + f"""
select seq, bike_id, cast(case when reason is null then 0 else -1 end as integer) as status, reason,
       {_msg('generate_fleet')} as message from o
"""

GENERATE_FLEET_TABLE_SQL = _FLEET_CTE + """
select bike_id, stable_date from bikes
union all select bike_id, date '{as_of}' from o where reason is null
"""

_ADD_RIDERS_CTE = """
with g as (
  select seq, name, lower(rtrim(class_id)) as cid,
    case when name is null then 'null_name'
         when class_id is null or length(lower(rtrim(class_id))) > 6
              or lower(rtrim(class_id)) not in (select rtrim(class_id) from classes where class_id is not null)
           then 'unknown_class'
         when length(name) > 50 then 'width_name'
         when length(rtrim(name)) <= 4 then 'name_length' end as reason
  from rider_requests),
n as (select seq, row_number() over (order by seq) - 1
                  + (select coalesce(max(rider_id) + 1, 10) from riders) as rider_id
      from g where reason is null),
o as (select g.*, n.rider_id from g left join n on g.seq = n.seq)
"""

ADD_RIDERS_SQL = _ADD_RIDERS_CTE + f"""
select seq, cast(case reason when 'null_name' then -1 when 'unknown_class' then -2
                             when 'width_name' then -100 when 'name_length' then -100 else 0 end as integer)
         as status, reason, {_msg('add_riders')} as message, cast(rider_id as bigint) as rider_id from o
"""

ADD_RIDERS_TABLE_SQL = _ADD_RIDERS_CTE + """
select rider_id, name, class_id from riders
union all select cast(rider_id as bigint), name, cid from o where reason is null
"""

_ADD_SESSIONS_CTE = """
with r as (select seq, rider_id, bike_id, session_date, upper(rtrim(bike_id)) as b from session_requests),
g as (
  select r.*,
    case when rider_id is null then 'null_rider'
         when bike_id is null then 'null_bike'
         when session_date < timestamp '2017-09-02 00:00:00' then 'too_early'
         when rider_id not in (select rider_id from riders where rider_id is not null) then 'unknown_rider'
         when length(b) > 6 or b not in (select rtrim(bike_id) from bikes where bike_id is not null)
           then 'unknown_bike'
         when session_date is null then 'not_null_session_date' end as guard
  from r),
t as (select distinct rtrim(bike_id) as b, session_date from sessions
      where bike_id is not null and session_date is not null),
f as (select b, session_date, min(seq) as first from g where guard is null group by b, session_date),
o as (select g.*, coalesce(guard, case when t.b is not null or g.seq <> f.first then 'bike_booked' end) as reason
      from g left join t on g.b = t.b and g.session_date = t.session_date
             left join f on g.b = f.b and g.session_date = f.session_date)
"""

ADD_SESSIONS_SQL = _ADD_SESSIONS_CTE + f"""
select seq, cast(case reason when 'null_rider' then -1 when 'null_bike' then -2 when 'too_early' then -3
                             when 'unknown_rider' then -4 when 'unknown_bike' then -5
                             when 'not_null_session_date' then -100 when 'bike_booked' then -6 else 0 end
                 as integer) as status, reason, {_msg('add_sessions')} as message from o
"""

ADD_SESSIONS_TABLE_SQL = _ADD_SESSIONS_CTE + """
select session_date, rider_id, bike_id, laps from sessions
union all select session_date, rider_id, b, 10 from o where reason is null
"""

_UPDATE_LAPS_CTE = """
with r as (select seq, rider_id, bike_id, session_date, laps, upper(rtrim(bike_id)) as b from lap_requests),
k as (select rider_id, session_date, rtrim(bike_id) as b, max(laps) as stored_laps
      from sessions group by rider_id, session_date, rtrim(bike_id)),
g as (select r.*, k.stored_laps, k.b is not null as found,
        case when r.rider_id is null then 'null_rider' when r.bike_id is null then 'null_bike'
             when r.session_date is null then 'null_date' when k.b is null then 'unknown_session' end as g0
      from r left join k on r.rider_id = k.rider_id and r.session_date = k.session_date and r.b = k.b),
l as (select *, sum(case when laps is null then 1 else 0 end) over
        (partition by rider_id, session_date, b order by seq rows between unbounded preceding and current row)
        as epoch from g where g0 is null),
m as (select *, max(case when laps >= 10 then laps end) over
        (partition by rider_id, session_date, b, epoch order by seq rows between unbounded preceding and 1 preceding)
        as earlier from l),
c as (select *, case when epoch = 0 then greatest(stored_laps, earlier) else earlier end as cur from m),
o as (select seq, rider_id, session_date, b, laps,
        case when laps is null then null when cur is not null and laps < cur then 'laps_decrease'
             when laps < 10 then 'min_laps' end as reason from c
      union all select seq, rider_id, session_date, b, laps, g0 from g where g0 is not null),
last as (select rider_id, session_date, b, arg_max_null(laps, seq) as new_laps from o where reason is null
         group by rider_id, session_date, b),
upd as (select s.session_date, s.rider_id, s.bike_id,
          case when last.b is not null then last.new_laps else s.laps end as laps
        from sessions s left join last on s.rider_id = last.rider_id and s.session_date = last.session_date
                                      and rtrim(s.bike_id) = last.b)
"""

UPDATE_LAPS_SQL = _UPDATE_LAPS_CTE + f"""
select seq, cast(case reason when 'null_rider' then -1 when 'null_bike' then -2 when 'null_date' then -3
                             when 'unknown_session' then -4 when 'laps_decrease' then -5
                             when 'min_laps' then -100 else 0 end as integer) as status, reason,
       {_msg('update_laps')} as message from o
"""

UPDATE_LAPS_TABLE_SQL = _UPDATE_LAPS_CTE + "select * from upd"
