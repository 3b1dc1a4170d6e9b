import pytest

from paddock.errors import JobRefused
from paddock.operators import reports
from paddock.plans import jobs
from paddock.sources.tables import load_db
from tests.compare import same_rows

PARAMS = {"class_id": jobs.REPORT_CLASS, "rider_id": jobs.REPORT_RIDER}

CASES = [
    ("summary_all", reports.SUMMARY_ALL_SQL),
    ("summary_by_class", reports.SUMMARY_BY_CLASS_SQL),
    ("summary_by_rider", reports.SUMMARY_BY_RIDER_SQL),
    ("summary_by_class_and_rider", reports.SUMMARY_BY_CLASS_AND_RIDER_SQL),
    ("class_info_riders", reports.CLASS_INFO_RIDERS_SQL),
    ("class_info_sessions", reports.CLASS_INFO_SESSIONS_SQL),
    ("class_info_bikes", reports.CLASS_INFO_BIKES_SQL),
    ("rider_info_rider", reports.RIDER_INFO_RIDER_SQL),
    ("rider_info_sessions", reports.RIDER_INFO_SESSIONS_SQL),
    ("rider_info_bikes", reports.RIDER_INFO_BIKES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_reference_query(spark, sf_dir, name, sql):
    ok, why = same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, sql.format(**PARAMS))
    assert ok, why


@pytest.mark.parametrize("name,sql", CASES[:4])
def test_report_on_odd_tables(spark, odd_dir, name, sql):
    ok, why = same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql.format(**PARAMS))
    assert ok, why


def _db(spark, sessions, riders, classes=(("moto_3", "125cc"),), bikes=()):
    from paddock.db import Db
    from paddock.schema import BIKES, CLASSES, RIDERS, SESSIONS
    return Db(classes=spark.createDataFrame(list(classes), CLASSES),
              riders=spark.createDataFrame(list(riders), RIDERS),
              bikes=spark.createDataFrame(list(bikes), BIKES),
              sessions=spark.createDataFrame(list(sessions), SESSIONS))


def test_summary_edge_cases(spark):
    import datetime as dt
    d = dt.datetime(2018, 10, 1)
    sessions = [(d, 1, "001H-A", 10), (d, 1, "001H-P", 11), (d, 1, "001Y-A", 11),
                (d, 2, "001H-A", 20), (d, 2, "001H-P", None),
                (d, 3, "001H-A", None),
                (d, 8, "001H-A", 30), (d, 9, "001H-A", 40), (d, None, "001H-A", 50)]
    riders = [(1, "Rider One", "moto_3"), (2, "Rider Two", None), (3, "Rider Six", "moto_3"),
              (3, "Rider Six", "moto_3"), (4, "Idle Rider", "moto_3")]
    got = {r.rider_id: tuple(r)[1:] for r in reports.summary_all(_db(spark, sessions, riders)).collect()}
    assert got == {1: (3, 10, 11, 10), 2: (2, 20, 20, 20), 3: (1, 0, 0, 0), 4: (0, 0, 0, 0),
                   None: (3, 30, 50, 40)}


def test_summary_guards(spark):
    import datetime as dt
    db = _db(spark, [(dt.datetime(2018, 10, 1), 1, "001H-A", 10)],
             [(1, "Rider One", "moto_3"), (2, "Rider Two", "moto_2 ")],
             classes=[("moto_3", "a"), ("moto_2", "b")])
    with pytest.raises(JobRefused) as e:
        reports.summary_by_class(db, "nosuch")
    assert (e.value.status, e.value.reason) == (-1, "unknown_class")
    with pytest.raises(JobRefused) as e:
        reports.summary_by_rider(db, 99)
    assert (e.value.status, e.value.reason) == (-2, "unknown_rider")
    assert reports.summary_by_class_and_rider(db, "MOTO_2  ", 1).count() == 0
    assert [tuple(r) for r in reports.summary_by_class(db, "moto_2").collect()] == [(2, 0, 0, 0, 0)]
    with pytest.raises(JobRefused) as e:
        reports.class_info(db, None)
    assert (e.value.status, e.value.reason) == (-1, "null_class")
    assert all(df.count() == 0 for df in reports.class_info(db, "nosuch"))
