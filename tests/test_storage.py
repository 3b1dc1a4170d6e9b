"""Reading, saving, resetting and importing tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions.joins import only_asked
from paddock.plans import jobs
from paddock.schema import FIRST_RIDER_ID, SESSIONS, TABLES
from paddock.sources.bookings import escaped, read_bookings
from paddock.sources.store import empty_db, load_saved_db, save_db
from paddock.sources.tables import SchemaMismatch, load_db, scan_table


def test_scan_fails_where_one_part_lacks_a_column(spark, small_dir, tmp_path):
    sessions, path = jobs.scan_sessions(spark, small_dir), str(tmp_path / "sessions")
    sessions.where("laps is null").limit(5).write.parquet(path)
    assert scan_table(spark, path, SESSIONS).count() == 5
    sessions.limit(5).drop("laps").write.mode("append").parquet(path)
    with pytest.raises(Exception, match="laps is missing"):
        scan_table(spark, path, SESSIONS).collect()


def test_scan_fails_on_another_type(spark, tmp_path):
    path = str(tmp_path / "sessions")
    spark.createDataFrame([], SESSIONS).withColumn("laps", F.lit("10")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="laps is string"):
        scan_table(spark, path, SESSIONS)


def test_saved_sessions_are_ordered_and_the_id_counter_stays(spark, small_dir, tmp_path):
    db = load_db(spark, small_dir, next_rider_id=5_000_000)
    save_db(db, str(tmp_path / "db"))
    saved = load_saved_db(spark, str(tmp_path / "db"))
    assert saved.next_rider_id == 5_000_000
    rows = saved.sessions.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("place"), "rider_id", "bike_id").collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: r.place):
        by_file.setdefault(r.file, []).append((r.rider_id is not None, r.rider_id or 0, r.bike_id is not None, r.bike_id or ""))
    assert all(keys == sorted(keys) for keys in by_file.values())


def test_reset_gives_typed_empty_tables(spark, small_dir, tmp_path):
    save_db(empty_db(spark), str(tmp_path / "db"))
    fresh = load_saved_db(spark, str(tmp_path / "db"))
    assert fresh.next_rider_id == FIRST_RIDER_ID
    assert all(getattr(fresh, n).schema.simpleString() == s.simpleString() and getattr(fresh, n).isEmpty() for n, s in TABLES.items())
    stored = load_db(spark, small_dir)
    found = {r.table_name: (r.rows_before, r.rows_after, r["columns"]) for r in jobs.reset_tables(spark, small_dir).collect()}
    assert found == {n: (getattr(stored, n).count(), 0, s.names) for n, s in TABLES.items()}


def test_bookings_come_back_from_text(spark, tmp_path):
    # Made-up bike ids for the test, with everything that separates or escapes fields.
    ids = ["001H-A", "", " a\tb\\n\n\\", "\\N", '"x", y', "\r\\\\t", None]
    rows = [(i, None if i % 3 == 0 else 2**60 + i, b, dt.datetime(2018, 10, 1, 9, 5)) for i, b in enumerate(ids)]
    table = spark.createDataFrame(rows, "seq long, rider_id long, bike_id string, session_date timestamp_ntz")
    table.select(F.concat_ws("\t", *[escaped(F.col(c).cast("string")) for c in table.columns])).write.text(str(tmp_path / "a"))
    found, unreadable = read_bookings(spark, str(tmp_path / "a"))
    assert sorted(tuple(r) for r in found.collect()) == rows and unreadable.isEmpty()


def test_dates_as_people_type_them(spark, tmp_path):
    # Made-up records for the test.
    dates = ["2018-10-1", "2018-10-1 9:05:00", "2018-1-01 09:05:00.25", "\\N", "2018-2-30", "soon", ""]
    lines = [f"{i}\t7\t001H-A\t{d}" for i, d in enumerate(dates)] + ["8\t7\t001H-A", "x\t7\t001H-A\t2018-10-1", "\\N\t7\ta\t2018-10-1", "9\t7\ta\t2018-10-1\tmore", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / "b"))
    found, unreadable = read_bookings(spark, str(tmp_path / "b"))
    assert {r.seq: r.session_date for r in found.collect()} == {
        0: dt.datetime(2018, 10, 1), 1: dt.datetime(2018, 10, 1, 9, 5), 2: dt.datetime(2018, 1, 1, 9, 5, 0, 250_000), 3: None}
    assert sorted(r.record for r in unreadable.collect()) == sorted(lines[4:])


def test_rows_are_cut_to_about_the_keys_asked_for(spark):
    rows = spark.range(200_000).select((F.col("id") % 50_000).alias("a"), F.col("id").cast("string").alias("b"))
    asked = rows.where("a % 5 = 0")
    exact, hashed = only_asked(rows, asked, ["a", "b"]), only_asked(rows, asked, ["a", "b"], max_rows=100)
    assert exact.count() == 40_000 and hashed.join(asked, ["a", "b"], "left_semi").count() == 40_000
    assert 40_000 <= hashed.count() < 40_500 and hashed.columns == rows.columns
