"""Write jobs fed by request logs read as streams: bookings, lap reports, riders, removals, classes.

Rows may arrive in any order.  A request's outcome depends only on the stored
tables and on the requests that share its key (the bike and instant of a
booking, the session key of a lap report, the rider of a removal, the class
id of a class registration or removal), so each
micro-batch re-judges just the keys it touches, over every request of those
keys that has arrived so far, with the batch job's own rules.  The newest
judgement of each seq wins on read, so a late row with a lower seq revises
outcomes published before it.  Once the whole log has arrived the outcomes
equal the batch job over the whole log.

Rider registrations are judged row by row; their ids follow the seq order of
all accepted registrations, so ids are assigned on read from the id counter
fixed when the stream first started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.db import Db
from paddock.functions.joins import broadcast_if_small, join_ids
from paddock.functions.keys import request_bike_id, request_class_id, stored_key
from paddock.operators import ingest, removal
from paddock.operators.outcomes import dense_positions
from paddock.schema import INITIAL_LAPS, LOGS
from paddock.streaming.landing import BatchState, latest, null_safe_semi, read_stream, run

OUTCOME_COLUMNS = ["seq", "status", "reason", "message"]


def _arrive(state: BatchState, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Record the batch's rows and return every row of the log that has arrived."""
    cols = [f.name for f in LOGS[log].fields]
    state.write("arrived", batch.select(*cols), batch_id)
    return state.read("arrived", LOGS[log]).drop("batch")


# Bookings ---------------------------------------------------------------------

BOOKING_SCHEMA = "seq bigint, status int, reason string, message string, " \
                 "rider_id bigint, _bike string, session_date timestamp_ntz"


def stream_add_sessions(spark: SparkSession, db: Db, source: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = _arrive(state, "session_requests", batch, batch_id).withColumn("_bike", request_bike_id("bike_id"))
        slots = batch.select(request_bike_id("bike_id").alias("_bike"), "session_date")
        touched = null_safe_semi(arrived, slots, ["_bike", "session_date"])
        _, outcomes = ingest.add_sessions(db, touched.drop("_bike"))
        judged = outcomes.join(touched.select("seq", "rider_id", "_bike", "session_date"), "seq")
        state.write("outcomes", judged, batch_id)

    run(read_stream(spark, source, LOGS["session_requests"], max_files_per_trigger), state_dir, handle)


def booking_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    state = BatchState(spark, state_dir)
    return latest(state.read("outcomes", _schema(spark, BOOKING_SCHEMA)), ["seq"])


def booked_sessions(spark: SparkSession, db: Db, state_dir: str) -> DataFrame:
    """The stored sessions plus every booking accepted so far, with 10 laps."""
    accepted = booking_outcomes(spark, state_dir).where(F.col("status") == 0)
    return db.sessions.unionByName(accepted.select(
        "session_date", "rider_id", F.col("_bike").alias("bike_id"), F.lit(INITIAL_LAPS).cast("int").alias("laps")))


# Lap reports ------------------------------------------------------------------

JUDGED_LAPS_SCHEMA = "seq bigint, rider_id bigint, session_date timestamp_ntz, _bike string, " \
                     "laps int, _reason string"


def stream_update_laps(spark: SparkSession, db: Db, source: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = _arrive(state, "lap_requests", batch, batch_id).withColumn("_bike", request_bike_id("bike_id"))
        keys = batch.select("rider_id", "session_date", request_bike_id("bike_id").alias("_bike"))
        touched = null_safe_semi(arrived, keys, ingest.SESSION_KEY).drop("_bike")
        judged = ingest.judge_lap_reports(touched, ingest.stored_session_keys(db.sessions, batch))
        state.write("judged", judged.select("seq", "rider_id", "session_date", "_bike", "laps", "_reason"),
                    batch_id)

    run(read_stream(spark, source, LOGS["lap_requests"], max_files_per_trigger), state_dir, handle)


def _judged_laps(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest(BatchState(spark, state_dir).read("judged", _schema(spark, JUDGED_LAPS_SCHEMA)), ["seq"])


def lap_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    return _judged_laps(spark, state_dir).select(
        *ingest.outcome_columns("update_laps", ingest.UPDATE_LAPS_CODES))


def lapped_sessions(spark: SparkSession, db: Db, state_dir: str) -> DataFrame:
    """The stored sessions with the laps of each key's last accepted report so far."""
    return ingest.merge_laps(db.sessions, _judged_laps(spark, state_dir))


# Rider registrations ----------------------------------------------------------

RIDER_OUTCOME_SCHEMA = "seq bigint, status int, reason string, message string, name string, _cid string"


def stream_add_riders(spark: SparkSession, db: Db, source: str, state_dir: str,
                      next_id: int | None = None, max_files_per_trigger: int | None = None) -> None:
    state = BatchState(spark, state_dir)
    start = db.resolved_next_rider_id() if next_id is None else int(next_id)
    state.put_once("first_rider_id", spark.createDataFrame([(start,)], "first_rider_id bigint").coalesce(1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[f.name for f in LOGS["rider_requests"].fields])
        judged = ingest.judge_rider_requests(db, rows)
        state.write("outcomes", judged.select("seq", "status", "reason", "message", "name", "_cid"), batch_id)

    run(read_stream(spark, source, LOGS["rider_requests"], max_files_per_trigger), state_dir, handle)


def rider_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Outcomes so far, accepted ones numbered densely in seq order from the first id."""
    state = BatchState(spark, state_dir)
    start = state.put_once("first_rider_id", None).first()[0]
    judged = latest(state.read("outcomes", _schema(spark, RIDER_OUTCOME_SCHEMA)), ["seq"])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = dense_positions(judged.where(F.col("status") == 0).select("seq"), "seq", "_pos", parts)
    return judged.join(numbered, "seq", "left").withColumn(
        "rider_id", (F.lit(start) + F.col("_pos")).cast("long")).drop("_pos")


def registered_riders(spark: SparkSession, db: Db, state_dir: str) -> DataFrame:
    accepted = rider_outcomes(spark, state_dir).where(F.col("status") == 0)
    return db.riders.unionByName(accepted.select("rider_id", "name", F.col("_cid").alias("class_id")))


# Rider removals ---------------------------------------------------------------

def stream_remove_riders(spark: SparkSession, db: Db, source: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = _arrive(state, "rider_removals", batch, batch_id)
        touched = null_safe_semi(arrived, batch.select("rider_id"), ["rider_id"])
        judged = removal.judge_rider_removals(db, touched)
        out = judged.select(*ingest.outcome_columns("remove_riders", removal.REMOVE_RIDERS_CODES), "rider_id")
        state.write("outcomes", out, batch_id)

    run(read_stream(spark, source, LOGS["rider_removals"], max_files_per_trigger), state_dir, handle)


def removal_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = "seq bigint, status int, reason string, message string, rider_id bigint"
    return latest(BatchState(spark, state_dir).read("outcomes", _schema(spark, schema)), ["seq"])


def after_removals(spark: SparkSession, db: Db, state_dir: str) -> Db:
    """The riders and sessions left by the removals accepted so far."""
    gone = removal_outcomes(spark, state_dir).where(F.col("status") == 0).select("rider_id").distinct()
    return db.with_(riders=db.riders.join(gone, "rider_id", "left_anti").select(*db.riders.columns),
                    sessions=join_ids(db.sessions, gone, "rider_id", "left_anti").select(*db.sessions.columns))


def _schema(spark: SparkSession, ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


# Class registrations and removals -----------------------------------------------

CLASS_OUTCOME_SCHEMA = "seq bigint, status int, reason string, message string, _cid string, " \
                       "class_description string"


def _class_touched(state: BatchState, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
    arrived = _arrive(state, log, batch, batch_id).withColumn("_cid", request_class_id("class_id"))
    return null_safe_semi(arrived, batch.select(request_class_id("class_id").alias("_cid")), ["_cid"])


def stream_load_classes(spark: SparkSession, db: Db, source: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Class registrations, re-judged per class id as requests arrive."""
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _class_touched(state, "class_requests", batch, batch_id)
        _, outcomes = ingest.load_classes(db, touched.drop("_cid"))
        state.write("outcomes", outcomes.join(touched.select("seq", "_cid", "class_description"), "seq"),
                    batch_id)

    run(read_stream(spark, source, LOGS["class_requests"], max_files_per_trigger), state_dir, handle)


def class_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest(BatchState(spark, state_dir).read("outcomes", _schema(spark, CLASS_OUTCOME_SCHEMA)), ["seq"])


def loaded_classes(spark: SparkSession, db: Db, state_dir: str) -> DataFrame:
    """The stored classes plus every registration accepted so far."""
    accepted = class_outcomes(spark, state_dir).where(F.col("status") == 0)
    return db.classes.unionByName(accepted.select(F.col("_cid").alias("class_id"), "class_description"))


def stream_remove_classes(spark: SparkSession, db: Db, source: str, state_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Class removals, re-judged per class id as requests arrive."""
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _class_touched(state, "class_removals", batch, batch_id)
        _, outcomes = removal.remove_classes(db, touched.drop("_cid"))
        state.write("outcomes", outcomes.join(touched.select("seq", "_cid"), "seq")
                    .withColumn("class_description", F.lit(None).cast("string")), batch_id)

    run(read_stream(spark, source, LOGS["class_removals"], max_files_per_trigger), state_dir, handle)


def after_class_removals(spark: SparkSession, db: Db, state_dir: str) -> Db:
    """Classes, riders and sessions left by the class removals accepted so far (cascading)."""
    gone = broadcast_if_small(class_outcomes(spark, state_dir).where(F.col("status") == 0)
                              .select(F.col("_cid").alias("_gone")).distinct())
    classes = db.classes.join(gone, stored_key(db.classes["class_id"]) == F.col("_gone"), "left_anti")
    riders = db.riders.join(gone, stored_key(db.riders["class_id"]) == F.col("_gone"), "left_anti")
    removed = db.riders.join(gone, stored_key(db.riders["class_id"]) == F.col("_gone"), "left_semi") \
        .select("rider_id").distinct()
    sessions = join_ids(db.sessions, removed, "rider_id", "left_anti").select(*db.sessions.columns)
    return db.with_(classes=classes, riders=riders, sessions=sessions)
