import math

import pytest

from paddock.plans import jobs
from tests.compare import duck

DIRS = ["sf_dir", "odd_dir"]


@pytest.mark.parametrize("where", DIRS)
def test_distinct_riders_per_bike_within_ten_percent(spark, request, where):
    d = request.getfixturevalue(where)
    got = {r["bike_id"]: r["riders_estimate"] for r in jobs.approx_distinct_riders_per_bike(spark, d).collect()}
    want = dict(duck(d, """
        with b as (select distinct rtrim(bike_id) bike_id from bikes where bike_id is not null),
             s as (select rtrim(bike_id) bike_id, count(distinct rider_id) n from sessions group by 1)
        select b.bike_id, coalesce(s.n, 0) from b left join s using (bike_id)"""))
    assert got.keys() == want.keys()
    for bike, exact in want.items():
        if exact == 0:
            assert got[bike] == 0, bike
        else:
            assert abs(got[bike] - exact) <= 0.1 * exact, (bike, got[bike], exact)


@pytest.mark.parametrize("where", DIRS)
def test_distinct_riders_per_day_within_ten_percent(spark, request, where):
    d = request.getfixturevalue(where)
    got = {r["day"]: (r["sessions"], r["riders_estimate"])
           for r in jobs.approx_distinct_riders_per_day(spark, d).collect()}
    want = {day: (n, r) for day, n, r in duck(d, """
        select cast(session_date as date), count(*), count(distinct rider_id) from sessions group by 1""")}
    assert got.keys() == want.keys()
    for day, (n, riders) in want.items():
        assert got[day][0] == n
        assert abs(got[day][1] - riders) <= 0.1 * riders, (day, got[day], riders)


@pytest.mark.parametrize("where", DIRS)
def test_laps_percentiles_rank_within_one_percent(spark, request, where):
    d = request.getfixturevalue(where)
    got = {r["class_id"]: r for r in jobs.approx_laps_percentiles_per_class(spark, d).collect()}
    values = {}
    for cls, laps in duck(d, """
            with c as (select distinct rtrim(class_id) class_id from classes where class_id is not null),
                 m as (select distinct rider_id, rtrim(class_id) class_id from riders
                       where rtrim(class_id) in (select class_id from c))
            select m.class_id, s.laps from sessions s join m using (rider_id) where s.laps is not null"""):
        values.setdefault(cls, []).append(laps)
    assert got.keys() == values.keys()
    for cls, laps in values.items():
        laps.sort()
        n = len(laps)
        row = got[cls]
        assert row["n"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        slack = max(1, math.floor(0.01 * n))
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(laps) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (cls, name)


@pytest.mark.parametrize("where", DIRS)
def test_top_bikes_bounds(spark, request, where):
    d = request.getfixturevalue(where)
    got = {r["bike_id"]: r["sessions_estimate"] for r in jobs.approx_top_bikes(spark, d).collect()}
    exact = dict(duck(d, "select rtrim(bike_id), count(*) from sessions where bike_id is not null group by 1"))
    total = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    kth = ordered[min(19, len(ordered) - 1)]
    assert len(got) == min(20, len(exact))
    for bike, est in got.items():
        assert abs(est - exact[bike]) <= 0.001 * total
        assert exact[bike] >= kth - 0.002 * total
    for bike, n in exact.items():
        if n > kth + 0.002 * total:
            assert bike in got


@pytest.mark.parametrize("where", DIRS)
@pytest.mark.parametrize("job,sql", [
    ("approx_distinct_riders_per_bike", "DISTINCT_RIDERS_PER_BIKE_SQL"),
    ("approx_distinct_riders_per_day", "DISTINCT_RIDERS_PER_DAY_SQL"),
    ("approx_laps_percentiles_per_class", "LAPS_PERCENTILES_PER_CLASS_SQL"),
    ("approx_top_bikes", "TOP_BIKES_SQL"),
    ("class_lap_limits", "CLASS_LAP_LIMITS_SQL"),
])
def test_matches_reference_sql(spark, request, where, job, sql):
    from paddock.operators import sketches
    from tests.compare import same_rows
    d = request.getfixturevalue(where)
    ok, why = same_rows(getattr(jobs, job)(spark, d), d, getattr(sketches, sql))
    assert ok, why
