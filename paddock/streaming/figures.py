"""Figures kept current while sessions or requests arrive as streams.

Each micro-batch reduces its rows to mergeable partial figures (counts, sums,
minima, maxima, and the distinct keys that distinct counts and repeat rules
need) and writes them under its batch number.  Reading merges the partials, so
the result does not depend on arrival order, however late a row is, and a
replayed batch overwrites its own partials instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from paddock.db import Db
from paddock.functions.keys import stored_key
from paddock.operators import quality
from paddock.operators.reports import session_stats, summary_from_figures
from paddock.schema import LOGS, SESSIONS
from paddock.streaming.landing import BatchState, read_stream, run


def _ddl(ddl: str) -> T.StructType:
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


# Per-rider lap summary ----------------------------------------------------------

STATS_SCHEMA = "rider_id bigint, sessions bigint, min_laps int, max_laps int, lap_sum bigint, lap_count bigint"


def stream_summary(spark: SparkSession, source: str, state_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write("stats", session_stats(batch).select(*_ddl(STATS_SCHEMA).names), batch_id)

    run(read_stream(spark, source, SESSIONS, max_files_per_trigger), state_dir, handle)


def current_summary(spark: SparkSession, riders: DataFrame, state_dir: str) -> DataFrame:
    """summary_all over every session that has arrived: merged per-rider partials."""
    parts = BatchState(spark, state_dir).read("stats", _ddl(STATS_SCHEMA))
    s = parts.select("rider_id", F.lit(False).alias("_stored"), "sessions", "min_laps", "max_laps",
                     "lap_sum", "lap_count")
    r = riders.select("rider_id", F.lit(True).alias("_stored"), F.lit(0).cast("long").alias("sessions"),
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        [("min_laps", "int"), ("max_laps", "int"), ("lap_sum", "long"), ("lap_count", "long")]])
    figures = s.unionByName(r).groupBy("rider_id").agg(
        F.max("_stored").alias("stored"), F.sum("sessions").cast("long").alias("sessions"),
        F.min("min_laps").alias("min_laps"), F.max("max_laps").alias("max_laps"),
        F.sum("lap_sum").alias("lap_sum"), F.sum("lap_count").alias("lap_count"))
    return summary_from_figures(figures)


# Daily track load ---------------------------------------------------------------

DAY_SUMS_SCHEMA = "day date, sessions bigint, total_laps bigint, null_laps bigint"
DAY_KEYS_SCHEMA = "day date, rider_id bigint, bike_key string"


def stream_daily_sessions(spark: SparkSession, source: str, state_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn("day", F.to_date("session_date"))
        state.write("sums", days.groupBy("day").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("laps"), F.lit(0)).cast("long").alias("total_laps"),
            F.count(F.when(F.col("laps").isNull(), 1)).alias("null_laps")), batch_id)
        riders = days.select("day", "rider_id", F.lit(None).cast("string").alias("bike_key")) \
            .where(F.col("rider_id").isNotNull())
        bikes = days.select("day", F.lit(None).cast("long").alias("rider_id"), stored_key("bike_id").alias("bike_key")) \
            .where(F.col("bike_key").isNotNull())
        state.write("keys", riders.unionByName(bikes).distinct(), batch_id)

    run(read_stream(spark, source, SESSIONS, max_files_per_trigger), state_dir, handle)


def current_daily_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """daily_sessions over every session that has arrived."""
    state = BatchState(spark, state_dir)
    sums = state.read("sums", _ddl(DAY_SUMS_SCHEMA)).groupBy("day").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("total_laps").cast("long").alias("total_laps"),
        F.sum("null_laps").cast("long").alias("null_laps"))
    keys = state.read("keys", _ddl(DAY_KEYS_SCHEMA)).drop("batch").distinct().groupBy("day").agg(
        F.count("rider_id").alias("riders"), F.count("bike_key").alias("bikes"))
    return sums.join(keys, "day", "left").select(
        "day", "sessions", F.coalesce("riders", F.lit(0)).cast("long").alias("riders"),
        F.coalesce("bikes", F.lit(0)).cast("long").alias("bikes"), "total_laps", "null_laps")


# Sessions audit -----------------------------------------------------------------

SESSION_RULES = ["not_null_session_date", "not_null_rider_id", "not_null_bike_id", "width_bike_id",
                 "session_date_floor", "min_laps"]


def _key_schema() -> T.StructType:
    rules = ", ".join(f"{r} bigint" for r in SESSION_RULES)
    return _ddl(f"bike_key string, session_date timestamp_ntz, rider_id bigint, _rows bigint, {rules}")


def stream_session_audit(spark: SparkSession, source: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Per batch: rows and row-rule breaks per (bike key, instant, rider)."""
    state = BatchState(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rules = quality.row_rules()["sessions"]
        per_key = batch.groupBy(stored_key("bike_id").alias("bike_key"), "session_date", "rider_id").agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(F.when(rules[r], 1).otherwise(0)).cast("long").alias(r) for r in SESSION_RULES])
        state.write("keys", per_key, batch_id)

    run(read_stream(spark, source, SESSIONS, max_files_per_trigger), state_dir, handle)


def current_session_audit(spark: SparkSession, db: Db, state_dir: str) -> DataFrame:
    """The ten sessions rows of the full audit over every session that has arrived."""
    keys = ["bike_key", "session_date", "rider_id"]
    merged = (BatchState(spark, state_dir).read("keys", _key_schema())
              .groupBy(*keys).agg(F.sum("_rows").alias("_rows"), *[F.sum(r).alias(r) for r in SESSION_RULES]))
    riders = db.riders.select("rider_id").distinct().withColumn("_rider_stored", F.lit(True))
    bikes = db.bikes.select(stored_key("bike_id").alias("bike_key")).where(F.col("bike_key").isNotNull()) \
        .distinct().withColumn("_bike_stored", F.lit(True))
    m = merged.join(riders, "rider_id", "left").join(bikes, "bike_key", "left")
    full_key = F.col("bike_key").isNotNull() & F.col("session_date").isNotNull() & F.col("rider_id").isNotNull()
    totals = m.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in SESSION_RULES],
        F.coalesce(F.sum(F.when(full_key & (F.col("_rows") > 1), 1)), F.lit(0)).alias("pk_sessions"),
        F.coalesce(F.sum(F.when(F.col("rider_id").isNotNull() & F.col("_rider_stored").isNull(),
                                F.col("_rows"))), F.lit(0)).alias("fk_session_rider"),
        F.coalesce(F.sum(F.when(F.col("bike_key").isNotNull() & F.col("_bike_stored").isNull(),
                                F.col("_rows"))), F.lit(0)).alias("fk_session_bike"))
    slots = (merged.where(F.col("bike_key").isNotNull() & F.col("session_date").isNotNull())
             .groupBy("bike_key", "session_date").agg(F.sum("_rows").alias("_rows"))
             .agg(F.coalesce(F.sum(F.when(F.col("_rows") > 1, 1)), F.lit(0)).alias("bike_booked")))
    names = [*SESSION_RULES, "pk_sessions", "fk_session_rider", "fk_session_bike"]
    rows = totals.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("v"))
                                             for n in names])).alias("_r"))
    booked = slots.select(F.struct(F.lit("bike_booked").alias("rule"), F.col("bike_booked").cast("long")
                                   .alias("v")).alias("_r"))
    return rows.unionByName(booked).select(F.lit("sessions").alias("table_name"), F.col("_r.rule").alias("rule"),
                                           F.col("_r.v").alias("violations"))


# Hourly request counts ------------------------------------------------------------

COUNT_SCHEMA = "kind string, window_start timestamp_ntz, requests bigint"


def _hour_of(at: str):
    """The start of the zone-free hour that holds ``at``."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    micros = f"timestampdiff(MICROSECOND, {epoch}, `{at}`)"
    return F.expr(f"timestampadd(MICROSECOND, {micros} - pmod({micros}, 3600000000), {epoch})")


def stream_request_counts(spark: SparkSession, sources: dict[str, str], state_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """``sources`` maps each log name to its landing path.

    Each batch writes its own hourly counts, so a request counts however late
    it arrives and no stream state is held.
    """
    state = BatchState(spark, state_dir)
    streams = [read_stream(spark, path, LOGS[kind], max_files_per_trigger)
               .select(F.lit(kind).alias("kind"), _hour_of("requested_at").alias("window_start"))
               for kind, path in sources.items()]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write("counts", batch.groupBy("kind", "window_start").agg(F.count(F.lit(1)).alias("requests")), batch_id)

    run(union, state_dir, handle)


def current_request_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Requests per log and hour over every request that has arrived."""
    return (BatchState(spark, state_dir).read("counts", _ddl(COUNT_SCHEMA))
            .groupBy("kind", "window_start").agg(F.sum("requests").alias("requests")))


# Reference query (DuckDB, over views named after the request logs) stating the
# hourly counts once every request has arrived; the tests compare with it.
REQUEST_COUNTS_SQL = """
with r as (
    select 'class_requests' as kind, requested_at from class_requests
    union all select 'rider_requests', requested_at from rider_requests
    union all select 'session_requests', requested_at from session_requests
    union all select 'lap_requests', requested_at from lap_requests
    union all select 'rider_removals', requested_at from rider_removals
    union all select 'class_removals', requested_at from class_removals)
select kind, date_trunc('hour', requested_at) as window_start, count(*)::bigint as requests
from r group by 1, 2
"""
