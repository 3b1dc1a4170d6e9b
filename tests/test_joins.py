"""Joins and groupings that keep busy keys and large files out of single tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.db import Db
from paddock.functions.joins import join_ids, mark_asked
from paddock.operators import analytics, quality, reports


@pytest.fixture
def shuffled(spark):
    """Joins are shuffled unless asked for otherwise, and small partitions stay apart."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def db(spark):
    """A made-up database for the test: 20 riders of one class and their sessions."""
    ids = spark.range(100)
    return Db(classes=ids.limit(1).select(F.lit("sb_1k").alias("class_id"), F.lit("made up").alias("class_description")),
              riders=spark.range(20).select(F.col("id").alias("rider_id"), F.lit("Made Up").alias("name"), F.lit("sb_1k").alias("class_id")),
              bikes=ids.limit(1).select(F.lit("001H-A").alias("bike_id"), F.lit("2020-01-01").cast("date").alias("stable_date")),
              sessions=ids.select(F.timestamp_seconds("id").cast("timestamp_ntz").alias("session_date"), (F.col("id") % 20).alias("rider_id"),
                                  F.lit("001H-A").alias("bike_id"), F.lit(12).alias("laps")))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_a_busy_key_is_dealt_over_tasks(spark, shuffled, how):
    busy = F.when(F.col("id") % 10 < 6, 7).when(F.col("id") % 10 < 8, None).otherwise(F.col("id"))
    rows = spark.range(5_000).select(busy.alias("rider_id"), F.col("id").alias("n"))
    ids = spark.range(0, 5_000, 3).select((F.col("id") + 1).alias("rider_id"), F.lit(True).alias("found"))
    got, want = join_ids(rows, ids, "rider_id", how, max_rows=10, busy_rows=100), rows.join(ids, "rider_id", how)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    largest = lambda df: df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest(got) < largest(want) * 0.6


def test_one_riders_sessions_stay_where_they_are_read(shuffled, db):
    plan = reports.rider_info(db, "sb_1k", 10)[1]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_are_dealt_out_before_they_are_counted(shuffled, db):
    """The grouping inside each task comes after an exchange of rows, not right after the scan."""
    for df in (analytics.rider_bike_usage(db.sessions), quality.marks(db, [("sessions", "pk_sessions")])):
        assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("max_rows", [1_000, 10])
def test_marked_rows_hold_every_key_asked_for(spark, max_rows):
    rows = spark.range(20_000).select((F.col("id") - 10_000).alias("n"))
    marked = mark_asked(rows, rows.where("n % 100 = 0"), ["n"], "asked", max_rows)
    found = {r.n for r in marked.where("asked").collect()}
    assert marked.count() == 20_000 and found >= set(range(-10_000, 10_000, 100)) and len(found) < 210
