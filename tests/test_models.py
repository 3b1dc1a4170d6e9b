import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from paddock.operators import models
from paddock.plans import jobs
from paddock.sources.tables import load_table
from tests.compare import duck

DIRS = ["sf_dir", "odd_dir"]


@pytest.mark.parametrize("where", DIRS)
def test_predictions_cover_unreported_keys(spark, request, where):
    d = request.getfixturevalue(where)
    got = jobs.predict_missing_laps(spark, d)
    want = duck(d, """select session_date, rider_id, rtrim(bike_id) from sessions
                      group by all having count(laps) = 0""")
    keys = [(r[0], r[1], r[2]) for r in got.collect()]
    assert sorted(keys, key=str) == sorted([tuple(w) for w in want], key=str)
    assert got.where(F.col("predicted_laps") < 10).count() == 0
    assert got.where(F.col("predicted_laps").isNull()).count() == 0


def test_predictions_are_deterministic(spark, sf_dir):
    a = {tuple(r) for r in jobs.predict_missing_laps(spark, sf_dir, seed=5).collect()}
    b = {tuple(r) for r in jobs.predict_missing_laps(spark, sf_dir, seed=5).collect()}
    assert a == b


@pytest.mark.parametrize("where", DIRS)
@pytest.mark.parametrize("seed", [1, 2])
def test_holdout_error_no_worse_than_rider_median(spark, request, where, seed):
    d = request.getfixturevalue(where)
    rows = models.labelled(load_table(spark, d, "sessions"))
    keyed = rows.withColumn("_hide", F.pmod(F.xxhash64(F.lit(1000 + seed), *[F.col(c) for c in models.KEY]),
                                            F.lit(10)) == 0)
    visible = keyed.where(~F.col("_hide")).drop("_hide")
    hidden = keyed.where(F.col("_hide")).drop("_hide")
    model = models.fit(visible, seed)
    hidden_keys = hidden.groupBy(*models.KEY).agg(F.collect_list("laps").alias("truth"))
    predicted = model.predict(hidden_keys).collect()
    per_rider = {}
    for r in visible.select("rider_id", "laps").collect():
        per_rider.setdefault(r[0], []).append(r[1])
    overall = statistics.median([r[1] for r in visible.select("rider_id", "laps").collect()])
    ours = base = count = 0
    for row in predicted:
        guess = statistics.median(per_rider[row["rider_id"]]) if row["rider_id"] in per_rider else overall
        for truth in row["truth"]:
            ours += abs(truth - row["predicted_laps"])
            base += abs(truth - guess)
            count += 1
    assert count > 0
    assert ours / count <= base / count, (ours / count, base / count)


@pytest.mark.parametrize("where", DIRS)
def test_flags_made_up_outliers(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    sessions = load_table(spark, d, "sessions")
    # Made-up lap reports for the test: one ordinary, one absurdly high, one reported
    # before its session took place.
    normal = sessions.where(F.col("laps") >= 10).agg(F.percentile_approx("laps", 0.5)).first()[0]
    some = sessions.where(F.col("rider_id").isNotNull() & F.col("bike_id").isNotNull()
                          & F.col("session_date").isNotNull()).first()
    reports = spark.createDataFrame([
        (1, some["rider_id"], some["bike_id"], some["session_date"], int(normal), some["session_date"] + dt.timedelta(hours=2)),
        (2, some["rider_id"], some["bike_id"], some["session_date"], 100000, some["session_date"] + dt.timedelta(hours=2)),
        (3, some["rider_id"], some["bike_id"], some["session_date"], int(normal), some["session_date"] - dt.timedelta(days=1)),
        (4, some["rider_id"], some["bike_id"], some["session_date"], None, some["session_date"] + dt.timedelta(hours=2)),
    ], "seq bigint, rider_id bigint, bike_id string, session_date timestamp_ntz, laps int, requested_at timestamp_ntz")
    got = {r["seq"]: r for r in models.flag_implausible_laps(sessions, reports).collect()}
    assert not got[1]["implausible"]
    assert got[2]["implausible"] and "far_from_rider_normal" in got[2]["reasons"]
    assert got[3]["reasons"] == ["reported_before_session"]
    assert not got[4]["implausible"]


def test_laps_are_judged_by_season_and_hour(spark):
    """Made-up sessions for the test: long rides on July mornings, short ones on December evenings."""
    july, december = dt.datetime(2024, 7, 1, 9), dt.datetime(2024, 12, 1, 19)
    day = dt.timedelta(days=1)
    rows = [(start + day * (i % 28), i, f"b{i}", laps + i % 3) for start, laps in ((july, 80), (december, 20)) for i in range(300)]
    sessions = spark.createDataFrame(rows, "session_date timestamp_ntz, rider_id bigint, bike_id string, laps int")
    reports = spark.createDataFrame([(1, july, 80), (2, december, 80), (3, december, 21)], "seq bigint, session_date timestamp_ntz, laps int") \
        .selectExpr("*", "5L as rider_id", "'b5' as bike_id", "session_date + interval 2 hours as requested_at")
    got = {r["seq"]: r["reasons"] for r in models.flag_implausible_laps(sessions, reports).collect()}
    assert got == {1: [], 2: ["far_from_time_normal"], 3: []}


def test_flag_job_scores_every_report(spark, sf_dir):
    got = jobs.flag_implausible_laps(spark, sf_dir)
    assert got.count() == duck(sf_dir, "select count(*) from lap_requests")[0][0]
