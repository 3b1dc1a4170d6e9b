"""Jobs over a folder of stored tables and request logs.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
write (tables, outcome tables, reports) write to a fresh folder under the
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from paddock.operators import reports
from paddock.schema import SESSIONS, TABLES
from paddock.sources.tables import load_db, load_table, scan_table, table_path

# Default arguments of the drill-down reports: the track office's pool account
# (rider 10, the first id ever issued) and the class it is registered in.
REPORT_CLASS = "sb_1k"
REPORT_RIDER = 10


def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sessions, read with the declared schema; every part file must have all columns."""
    return scan_table(spark, table_path(tables_dir, "sessions"), SESSIONS)


def summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_all(load_db(spark, tables_dir))


def summary_by_class(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS) -> DataFrame:
    return reports.summary_by_class(load_db(spark, tables_dir), class_id)


def summary_by_rider(spark: SparkSession, tables_dir: str, rider_id: int = REPORT_RIDER) -> DataFrame:
    return reports.summary_by_rider(load_db(spark, tables_dir), rider_id)


def summary_by_class_and_rider(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS,
                               rider_id: int = REPORT_RIDER) -> DataFrame:
    return reports.summary_by_class_and_rider(load_db(spark, tables_dir), class_id, rider_id)


def class_info_riders(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS) -> DataFrame:
    return reports.class_info(load_db(spark, tables_dir), class_id)[0]


def class_info_sessions(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS) -> DataFrame:
    return reports.class_info(load_db(spark, tables_dir), class_id)[1]


def class_info_bikes(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS) -> DataFrame:
    return reports.class_info(load_db(spark, tables_dir), class_id)[2]


def rider_info_rider(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS,
                     rider_id: int = REPORT_RIDER) -> DataFrame:
    return reports.rider_info(load_db(spark, tables_dir), class_id, rider_id)[0]


def rider_info_sessions(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS,
                        rider_id: int = REPORT_RIDER) -> DataFrame:
    return reports.rider_info(load_db(spark, tables_dir), class_id, rider_id)[1]


def rider_info_bikes(spark: SparkSession, tables_dir: str, class_id: str = REPORT_CLASS,
                     rider_id: int = REPORT_RIDER) -> DataFrame:
    return reports.rider_info(load_db(spark, tables_dir), class_id, rider_id)[2]


# Audits and quarantines -------------------------------------------------------

def _quality():
    from paddock.operators import quality
    return quality


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full audit of the four tables, written to a fresh folder and read back."""
    from paddock.sources.store import fresh_dir, write_table
    report = _quality().audit(load_db(spark, tables_dir)).coalesce(1)
    return write_table(report, fresh_dir(spark, "audit_report"))


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_not_null(load_db(spark, tables_dir))


def audit_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_width(load_db(spark, tables_dir))


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_primary_keys(load_db(spark, tables_dir))


def audit_session_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_session_key(load_db(spark, tables_dir))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_foreign_keys(load_db(spark, tables_dir))


def audit_name_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_name_length(load_db(spark, tables_dir))


def audit_bike_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_bike_code(load_db(spark, tables_dir))


def audit_session_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_session_date(load_db(spark, tables_dir))


def audit_min_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_min_laps(load_db(spark, tables_dir))


def audit_double_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality().audit_double_booking(load_db(spark, tables_dir))


def _split_and_write(spark: SparkSession, tagged: DataFrame, job: str) -> DataFrame:
    """Write rows that break no rule under ``clean=true``, the others under ``clean=false``; return the latter."""
    from paddock.sources.store import fresh_dir
    out = fresh_dir(spark, job)
    tagged.withColumn("clean", F.size("rules") == 0).write.partitionBy("clean").parquet(out)
    return spark.read.schema(T.StructType([*tagged.schema.fields, T.StructField("clean", T.BooleanType())])).parquet(out).where("not clean").drop("clean")


def quarantine_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined sessions; return the quarantined rows with their rules."""
    return _split_and_write(spark, _quality().tag_sessions(load_db(spark, tables_dir)), "quarantine_sessions")


def quarantine_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined riders; return the quarantined rows with their rules."""
    return _split_and_write(spark, _quality().tag_riders(load_db(spark, tables_dir)), "quarantine_riders")


# Analytics --------------------------------------------------------------------

def _analytics():
    from paddock.operators import analytics
    return analytics


def class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().class_totals(load_db(spark, tables_dir))


def bike_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().bike_utilisation(load_db(spark, tables_dir))


def idle_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().idle_riders(load_db(spark, tables_dir))


def blocked_rider_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().blocked_rider_removals(load_db(spark, tables_dir))


def unused_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().unused_bikes(load_db(spark, tables_dir))


def daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().daily_sessions(load_table(spark, tables_dir, "sessions"))


def rider_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().rider_monthly_activity(load_table(spark, tables_dir, "sessions"))


def rider_bike_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().rider_bike_usage(load_table(spark, tables_dir, "sessions"))


def brand_slot_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().brand_slot_usage(load_table(spark, tables_dir, "sessions"))


def duplicate_rider_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().duplicate_rider_names(load_table(spark, tables_dir, "riders"))


def dedupe_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated sessions to a fresh folder and read them back."""
    from paddock.sources.store import cluster_sessions, fresh_dir, write_table
    deduped = _analytics().dedupe_sessions(load_table(spark, tables_dir, "sessions"))
    return write_table(cluster_sessions(deduped), fresh_dir(spark, "dedupe_sessions"))


def session_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().session_key_conflicts(load_table(spark, tables_dir, "sessions"))


def double_booked_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().double_booked_slots(load_table(spark, tables_dir, "sessions"))


def orphan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics().orphan_sessions(load_db(spark, tables_dir))


# Bulk writes ------------------------------------------------------------------

# Code numbers that the fleet job generates by default.
FLEET_SIZE = 20


def _ops():
    from paddock.operators import ingest, removal
    return ingest, removal


def _commit(spark: SparkSession, job: str, outcomes: DataFrame, tables: dict[str, DataFrame],
            next_rider_id: int | None = None) -> dict[str, DataFrame]:
    """Write changed tables and the outcome table to a fresh folder; return them read back."""
    from paddock.sources.store import NEXT_RIDER_ID, cluster_sessions, fresh_dir, write_table
    out = fresh_dir(spark, job)
    written = {"outcomes": write_table(outcomes, f"{out}/outcomes")}
    for name, df in tables.items():
        written[name] = write_table(cluster_sessions(df) if name == "sessions" else df, f"{out}/{name}")
    if next_rider_id is not None:
        spark.createDataFrame([(next_rider_id,)], NEXT_RIDER_ID).coalesce(1).write.parquet(f"{out}/next_rider_id")
    return written


def run_load_classes(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from paddock.sources.tables import load_log
    ingest, _ = _ops()
    db, outcomes = ingest.load_classes(load_db(spark, tables_dir), load_log(spark, tables_dir, "class_requests"))
    return _commit(spark, "load_classes", outcomes, {"classes": db.classes})


def load_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_load_classes(spark, tables_dir)["outcomes"]


def load_classes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_load_classes(spark, tables_dir)["classes"]


def run_generate_fleet(spark: SparkSession, tables_dir: str, n: int = FLEET_SIZE,
                       as_of: str | None = None) -> dict[str, DataFrame]:
    import datetime as dt
    ingest, _ = _ops()
    day = None if as_of is None else dt.date.fromisoformat(as_of)
    db, outcomes = ingest.generate_fleet(load_db(spark, tables_dir), n=n, as_of=day)
    return _commit(spark, "generate_fleet", outcomes, {"bikes": db.bikes})


def generate_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_generate_fleet(spark, tables_dir)["outcomes"]


def generate_fleet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_generate_fleet(spark, tables_dir)["bikes"]


def run_add_riders(spark: SparkSession, tables_dir: str, next_id: int | None = None) -> dict[str, DataFrame]:
    from paddock.sources.tables import load_log
    ingest, _ = _ops()
    db, outcomes = ingest.add_riders(load_db(spark, tables_dir), load_log(spark, tables_dir, "rider_requests"),
                                     next_id=next_id)
    return _commit(spark, "add_riders", outcomes, {"riders": db.riders}, next_rider_id=db.next_rider_id)


def add_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_add_riders(spark, tables_dir)["outcomes"]


def add_riders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_add_riders(spark, tables_dir)["riders"]


def run_add_sessions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from paddock.sources.tables import load_log
    ingest, _ = _ops()
    db, outcomes = ingest.add_sessions(load_db(spark, tables_dir), load_log(spark, tables_dir, "session_requests"))
    return _commit(spark, "add_sessions", outcomes, {"sessions": db.sessions})


def add_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_add_sessions(spark, tables_dir)["outcomes"]


def add_sessions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_add_sessions(spark, tables_dir)["sessions"]


def run_update_laps(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from paddock.sources.store import fresh_dir, write_table
    from paddock.sources.tables import load_log
    ingest, _ = _ops()
    db = load_db(spark, tables_dir)
    out = fresh_dir(spark, "update_laps_judged")
    reports_log = load_log(spark, tables_dir, "lap_requests")
    judged = write_table(ingest.judge_lap_reports(reports_log, ingest.stored_session_keys(db.sessions, reports_log)), out)
    outcomes = judged.select(*ingest.outcome_columns("update_laps", ingest.UPDATE_LAPS_CODES))
    return _commit(spark, "update_laps", outcomes, {"sessions": ingest.merge_laps(db.sessions, judged)})


def update_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_update_laps(spark, tables_dir)["outcomes"]


def update_laps_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_update_laps(spark, tables_dir)["sessions"]


def summary_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lap summary recomputed on the sessions that the lap reports leave."""
    sessions = run_update_laps(spark, tables_dir)["sessions"]
    return reports.summary_of(load_table(spark, tables_dir, "riders"), sessions)


def run_remove_riders(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from paddock.sources.tables import load_log
    _, removal = _ops()
    db, outcomes = removal.remove_riders(load_db(spark, tables_dir), load_log(spark, tables_dir, "rider_removals"))
    return _commit(spark, "remove_riders", outcomes, {"riders": db.riders, "sessions": db.sessions})


def remove_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_riders(spark, tables_dir)["outcomes"]


def remove_riders_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_riders(spark, tables_dir)["riders"]


def remove_riders_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_riders(spark, tables_dir)["sessions"]


def run_remove_classes(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from paddock.sources.tables import load_log
    _, removal = _ops()
    db, outcomes = removal.remove_classes(load_db(spark, tables_dir),
                                          load_log(spark, tables_dir, "class_removals"))
    return _commit(spark, "remove_classes", outcomes,
                   {"classes": db.classes, "riders": db.riders, "sessions": db.sessions})


def remove_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_classes(spark, tables_dir)["outcomes"]


def remove_classes_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_classes(spark, tables_dir)["classes"]


def remove_classes_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_classes(spark, tables_dir)["riders"]


def remove_classes_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_remove_classes(spark, tables_dir)["sessions"]


def save_load_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the four tables (sessions clustered by rider) to a fresh folder and read sessions back."""
    from paddock.sources.store import fresh_dir, load_saved_db, save_db
    out = fresh_dir(spark, "save_load_roundtrip")
    save_db(load_db(spark, tables_dir), out)
    return load_saved_db(spark, out).sessions


def reset_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new, empty database beside the stored one: per table the rows stored, the rows there now, and its columns."""
    from paddock.sources.store import empty_db, fresh_dir, load_saved_db, save_db
    out, stored = fresh_dir(spark, "reset_tables"), load_db(spark, tables_dir)
    save_db(empty_db(spark), out)
    fresh = load_saved_db(spark, out)
    rows = None
    for name in TABLES:
        before, after = getattr(stored, name), getattr(fresh, name)
        columns = F.array(*map(F.lit, after.columns)).alias("columns")
        row = before.agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(after.agg(F.count(F.lit(1)).alias("rows_after"))) \
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_after", columns)
        rows = row if rows is None else rows.unionByName(row)
    return rows


def enforce_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tables cut to rows that keep every rule, and what was removed; return the sessions that stay."""
    from paddock.operators.constraints import enforce
    from paddock.sources.store import fresh_dir, write_table
    out = fresh_dir(spark, "enforce_constraints")
    judged = enforce(load_db(spark, tables_dir), lambda df, name: write_table(df, f"{out}/judged/{name}"))
    kept = {name: write_table(df.where("rule is null").select(TABLES[name].names), f"{out}/{name}") for name, df in judged.items()}
    for name, df in judged.items():
        removed = df.where("rule is not null")
        if name == "riders":
            removed = removed.unionByName(df.where("cleared_class is not null").withColumns({"rule": F.lit("fk_rider_class"), "class_id": F.col("cleared_class")}))
        write_table(removed, f"{out}/removed/{name}")
    return kept["sessions"]


def maintained_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the database kept in place, after each request log went through as one batch; returns its sessions."""
    from paddock.plans.maintained import MaintainedDb
    from paddock.sources.store import fresh_dir
    from paddock.sources.tables import load_log
    kept = MaintainedDb(spark, fresh_dir(spark, "maintained"))
    kept.create(load_db(spark, tables_dir))
    for batch, kind in enumerate(LOG_NAMES, 1):
        kept.apply(batch, kind, load_log(spark, tables_dir, kind))
    return kept.load().sessions


# Approximate figures ----------------------------------------------------------

def _sketches():
    from paddock.operators import sketches
    return sketches


def approx_distinct_riders_per_bike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches().distinct_riders_per_bike(load_db(spark, tables_dir))


def approx_distinct_riders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches().distinct_riders_per_day(load_table(spark, tables_dir, "sessions"))


def approx_laps_percentiles_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches().laps_percentiles_per_class(load_db(spark, tables_dir))


def class_lap_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches().class_lap_limits(load_db(spark, tables_dir))


def approx_top_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches().top_bikes(load_table(spark, tables_dir, "sessions"))


# The six logs together ----------------------------------------------------------

LOG_NAMES = ["class_requests", "rider_requests", "session_requests", "lap_requests",
             "rider_removals", "class_removals"]


def run_command_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    next_id: int | None = None) -> dict[str, DataFrame]:
    """Apply every request of the six logs in seq order; return outcomes and final tables.

    ``work_dir`` keeps every intermediate result; running again with the same
    folder after a stop resumes after the last finished step.  By default it
    is a folder under the shared checkpoint folder named after the input
    files (paths, sizes, modification times) and ``next_id``, so a stopped run
    resumes, and the outcome, table and count queries share one run.
    """
    from paddock.operators import command_log
    from paddock.sources.store import fresh_dir
    from paddock.sources.tables import load_log
    from paddock.sources.store import shared_root
    from paddock.sources.tables import table_path
    logs = {name: load_log(spark, tables_dir, name) for name in LOG_NAMES}
    if work_dir is None:
        inputs = [table_path(tables_dir, n) for n in ["classes", "riders", "bikes", "sessions", *LOG_NAMES]]
        tag = command_log.fingerprint(spark, inputs, next_id)
        work_dir = os.path.join(shared_root(spark), "paddock", f"command_log-{tag}")
    steps = command_log.Steps(spark, work_dir)
    return command_log.apply_command_log(load_db(spark, tables_dir), logs, steps, next_id=next_id)


def apply_command_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_command_log(spark, tables_dir)["outcomes"]


def command_log_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_command_log(spark, tables_dir)["sessions"]


def command_log_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_command_log(spark, tables_dir)["riders"]


def command_log_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_command_log(spark, tables_dir)["classes"]


def refused_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused request of the six logs with the column and value at fault."""
    from paddock.operators.corrections import corrections
    from paddock.sources.tables import load_log
    outcomes = run_command_log(spark, tables_dir)["outcomes"]
    return corrections(outcomes, {name: load_log(spark, tables_dir, name) for name in LOG_NAMES})


def request_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.operators import command_log
    return command_log.outcome_counts(run_command_log(spark, tables_dir)["outcomes"])


# Streams ------------------------------------------------------------------------
# Each job streams its log (or the sessions table) from the tables folder into
# a fresh state folder, takes every row available now, writes the changed tables
# and returns the figures or outcomes as they stand once the stream has caught up.  Running a
# stream again with the same state folder resumes from its checkpoint.

def _stream_state(spark: SparkSession, job: str) -> str:
    from paddock.sources.store import fresh_dir
    return fresh_dir(spark, job)


def stream_add_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import requests
    db, state = load_db(spark, tables_dir), _stream_state(spark, "stream_add_sessions")
    requests.stream_add_sessions(spark, db, table_path(tables_dir, "session_requests"), state)
    outcomes = requests.booking_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS)
    return _commit(spark, "stream_add_sessions", outcomes, {"sessions": requests.booked_sessions(spark, db, state)})["outcomes"]


def stream_update_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import requests
    db, state = load_db(spark, tables_dir), _stream_state(spark, "stream_update_laps")
    requests.stream_update_laps(spark, db, table_path(tables_dir, "lap_requests"), state)
    outcomes = requests.lap_outcomes(spark, state)
    return _commit(spark, "stream_update_laps", outcomes, {"sessions": requests.lapped_sessions(spark, db, state)})["outcomes"]


def stream_add_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import requests
    db, state = load_db(spark, tables_dir), _stream_state(spark, "stream_add_riders")
    requests.stream_add_riders(spark, db, table_path(tables_dir, "rider_requests"), state)
    outcomes = requests.rider_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS, "rider_id")
    return _commit(spark, "stream_add_riders", outcomes, {"riders": requests.registered_riders(spark, db, state)})["outcomes"]


def stream_remove_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import requests
    db, state = load_db(spark, tables_dir), _stream_state(spark, "stream_remove_riders")
    requests.stream_remove_riders(spark, db, table_path(tables_dir, "rider_removals"), state)
    outcomes, left = requests.removal_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS), requests.after_removals(spark, db, state)
    return _commit(spark, "stream_remove_riders", outcomes, {"riders": left.riders, "sessions": left.sessions})["outcomes"]


def stream_load_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import requests
    db, state = load_db(spark, tables_dir), _stream_state(spark, "stream_load_classes")
    requests.stream_load_classes(spark, db, table_path(tables_dir, "class_requests"), state)
    outcomes = requests.class_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS)
    return _commit(spark, "stream_load_classes", outcomes, {"classes": requests.loaded_classes(spark, db, state)})["outcomes"]


def stream_remove_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import requests
    db, state = load_db(spark, tables_dir), _stream_state(spark, "stream_remove_classes")
    requests.stream_remove_classes(spark, db, table_path(tables_dir, "class_removals"), state)
    outcomes, left = requests.class_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS), requests.after_class_removals(spark, db, state)
    return _commit(spark, "stream_remove_classes", outcomes, {"classes": left.classes, "riders": left.riders, "sessions": left.sessions})["outcomes"]


def stream_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import figures
    state = _stream_state(spark, "stream_request_counts")
    figures.stream_request_counts(spark, {n: table_path(tables_dir, n) for n in LOG_NAMES}, state)
    return figures.current_request_counts(spark, state)


def stream_session_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import figures
    state = _stream_state(spark, "stream_session_audit")
    figures.stream_session_audit(spark, table_path(tables_dir, "sessions"), state)
    return figures.current_session_audit(spark, load_db(spark, tables_dir), state)


def stream_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import figures
    state = _stream_state(spark, "stream_summary")
    figures.stream_summary(spark, table_path(tables_dir, "sessions"), state)
    return figures.current_summary(spark, load_table(spark, tables_dir, "riders"), state)


def stream_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paddock.sources.tables import table_path
    from paddock.streaming import figures
    state = _stream_state(spark, "stream_daily_sessions")
    figures.stream_daily_sessions(spark, table_path(tables_dir, "sessions"), state)
    return figures.current_daily_sessions(spark, state)


# Learned lap behaviour ------------------------------------------------------------

MODEL_SEED = 17


def predict_missing_laps(spark: SparkSession, tables_dir: str, seed: int = MODEL_SEED) -> DataFrame:
    from paddock.operators import models
    return models.predict_missing_laps(load_table(spark, tables_dir, "sessions"), seed)


def flag_implausible_laps(spark: SparkSession, tables_dir: str, seed: int = MODEL_SEED) -> DataFrame:
    from paddock.operators import models
    from paddock.sources.tables import load_log
    return models.flag_implausible_laps(load_table(spark, tables_dir, "sessions"),
                                        load_log(spark, tables_dir, "lap_requests"), seed)
