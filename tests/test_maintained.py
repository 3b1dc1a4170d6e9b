"""A database changed in place: equal to whole-table jobs, cheap, and safe to restart."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.functions import joins
from paddock.plans.maintained import BatchOrder, MaintainedDb
from paddock.sources.partitioned import PartitionedTable
from paddock.sources.tables import load_db, load_log, load_table
from tests import sequential

COLUMNS = {"class_requests": ["seq", "class_id", "class_description"], "rider_requests": ["seq", "name", "class_id"],
           "session_requests": ["seq", "rider_id", "bike_id", "session_date"],
           "lap_requests": ["seq", "rider_id", "bike_id", "session_date", "laps"], "rider_removals": ["seq", "rider_id", "force"],
           "class_removals": ["seq", "class_id"]}


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def database(spark, odd_dir, tmp_path):
    kept = MaintainedDb(spark, str(tmp_path / "database"))
    kept.create(load_db(spark, odd_dir))
    return kept


def files(kept, table):
    paths = kept.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true") \
        .load(kept.tables[table].path).select("path")
    return {r.path for r in paths.collect()}


def test_batches_equal_requests_one_at_a_time(spark, odd_dir, database):
    tables = {n: rows(load_table(spark, odd_dir, n)) for n in ("classes", "riders", "bikes", "sessions")}
    next_id = max(r[0] for r in tables["riders"]) + 1
    for batch, (kind, columns) in enumerate(COLUMNS.items(), 1):
        log = load_log(spark, odd_dir, kind)
        found = {r.seq: (r.status, r.reason) for r in database.apply(batch, kind, log).collect()}
        c, r, b, s, requests = *tables.values(), rows(log.select(*columns))
        if kind == "class_requests":
            want, tables["classes"] = sequential.load_classes(c, requests)
        elif kind == "rider_requests":
            want, tables["riders"] = sequential.add_riders(r, c, requests, next_id)
            want = {seq: x[:2] for seq, x in want.items()}
        elif kind == "session_requests":
            want, tables["sessions"] = sequential.add_sessions(s, r, b, requests)
        elif kind == "lap_requests":
            want, tables["sessions"] = sequential.update_laps(s, requests)
        elif kind == "rider_removals":
            want, tables["riders"], tables["sessions"] = sequential.remove_riders(r, s, requests)
        else:
            want, tables["classes"], tables["riders"], tables["sessions"] = sequential.remove_classes(c, r, s, requests)
        assert found == want, kind
        now = database.load()
        for name in tables:
            assert Counter(rows(getattr(now, name))) == Counter(tables[name]), (kind, name)


def test_a_batch_writes_only_what_it_touches(spark, odd_dir, database):
    sessions = load_table(spark, odd_dir, "sessions")
    one = sessions.where("rider_id is not null and bike_id is not null and year(session_date) = 2024 and month(session_date) = 5").limit(1)
    report = one.select(F.lit(1).cast("long").alias("seq"), "rider_id", "bike_id", "session_date", F.lit(900).alias("laps"))
    before = files(database, "sessions")
    assert rows(database.apply(1, "lap_requests", report).select("status")) == [(0,)]
    assert [tuple(r)[:3] for r in database.written(1).collect()] == [("sessions", "2024-05", 0)]
    after = files(database, "sessions")
    assert all("month=2024-05" in f for f in before ^ after) and len(before & after) > 50

    # A booking adds files and leaves all others alone.
    booking = report.select("seq", "rider_id", "bike_id", F.lit("2031-02-03 09:00:00").cast("timestamp_ntz").alias("session_date"))
    status, = rows(database.apply(2, "session_requests", booking).select("status"))
    added = files(database, "sessions") - after
    assert after <= files(database, "sessions") and (len(added) == 1) == (status == (0,))


def test_a_stopped_batch_takes_effect_once(spark, odd_dir, database, monkeypatch):
    bookings = load_log(spark, odd_dir, "session_requests")
    before = database.load().sessions.count()

    def stop(self, partitions):
        replace(self, partitions)
        raise RuntimeError("stopped")

    replace = PartitionedTable.replace
    monkeypatch.setattr(PartitionedTable, "replace", stop)
    with pytest.raises(RuntimeError):
        database.apply(1, "session_requests", bookings)
    with pytest.raises(BatchOrder):
        database.apply(2, "session_requests", bookings)
    monkeypatch.setattr(PartitionedTable, "replace", replace)
    accepted = database.apply(1, "session_requests", bookings).where("status = 0").count()
    assert accepted and database.load().sessions.count() == before + accepted
    assert database.apply(1, "session_requests", bookings).where("status = 0").count() == accepted
    assert database.load().sessions.count() == before + accepted


def test_more_ids_than_fit_every_task(spark, odd_dir, database, monkeypatch):
    for helper, limits in ((joins.broadcast_if_small, (0,)), (joins.mark_asked, (0,)), (joins.only_asked, (0,)), (joins.join_ids, (None, 0, 20))):
        monkeypatch.setattr(helper, "__defaults__", limits)
    test_batches_equal_requests_one_at_a_time(spark, odd_dir, database)


def test_changed_partitions_are_written_once_and_shown_when_the_batch_is_applied(spark, odd_dir, database, monkeypatch):
    removals, before = load_log(spark, odd_dir, "class_removals"), Counter(rows(database.load().sessions))

    def stop(self, steps):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(MaintainedDb, "_finish", stop)
        with pytest.raises(RuntimeError):
            database.apply(1, "class_removals", removals)
    assert Counter(rows(database.load().sessions)) == before
    database.apply(1, "class_removals", removals)
    left = database.load().sessions.count()
    assert left < sum(before.values())
    stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(database.path)
    rewritten = sum(r.rows for r in database.written(1).where("table_name = 'sessions'").collect())
    assert stored.where("live and session_date is not null").count() == sum(before.values()) + rewritten
