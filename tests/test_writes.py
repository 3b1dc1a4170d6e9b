from collections import Counter

import pytest

from paddock.plans import jobs
from paddock.sources.tables import load_log, load_table
from tests import sequential


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _outcomes(df):
    return {r.seq: (r.status, r.reason) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def _log(spark, d, name, cols):
    return [tuple(r) for r in load_log(spark, d, name).select(*cols).collect()]


def test_load_classes_matches_model(spark, tables):
    run = jobs.run_load_classes(spark, tables)
    want, table = sequential.load_classes(_rows(load_table(spark, tables, "classes")),
                                          _log(spark, tables, "class_requests", ["seq", "class_id", "class_description"]))
    assert _outcomes(run["outcomes"]) == want
    assert Counter(_rows(run["classes"])) == Counter(table)
    assert run["outcomes"].where("message is null").count() == 0


def test_add_riders_matches_model(spark, tables):
    riders = _rows(load_table(spark, tables, "riders"))
    next_id = max(r[0] for r in riders) + 1
    run = jobs.run_add_riders(spark, tables)
    want, table = sequential.add_riders(riders, _rows(load_table(spark, tables, "classes")),
                                        _log(spark, tables, "rider_requests", ["seq", "name", "class_id"]), next_id)
    got = {r.seq: (r.status, r.reason, r.rider_id) for r in run["outcomes"].collect()}
    assert got == want
    assert Counter(_rows(run["riders"])) == Counter(table)


def test_add_sessions_matches_model(spark, tables):
    run = jobs.run_add_sessions(spark, tables)
    want, table = sequential.add_sessions(
        _rows(load_table(spark, tables, "sessions")), _rows(load_table(spark, tables, "riders")),
        _rows(load_table(spark, tables, "bikes")),
        _log(spark, tables, "session_requests", ["seq", "rider_id", "bike_id", "session_date"]))
    assert _outcomes(run["outcomes"]) == want
    assert Counter(_rows(run["sessions"])) == Counter(table)


def test_update_laps_matches_model(spark, tables):
    run = jobs.run_update_laps(spark, tables)
    want, table = sequential.update_laps(
        _rows(load_table(spark, tables, "sessions")),
        _log(spark, tables, "lap_requests", ["seq", "rider_id", "bike_id", "session_date", "laps"]))
    assert _outcomes(run["outcomes"]) == want
    assert Counter(_rows(run["sessions"])) == Counter(table)


def test_remove_riders_matches_model(spark, tables):
    run = jobs.run_remove_riders(spark, tables)
    want, riders, sessions = sequential.remove_riders(
        _rows(load_table(spark, tables, "riders")), _rows(load_table(spark, tables, "sessions")),
        _log(spark, tables, "rider_removals", ["seq", "rider_id", "force"]))
    assert _outcomes(run["outcomes"]) == want
    assert Counter(_rows(run["riders"])) == Counter(riders)
    assert Counter(_rows(run["sessions"])) == Counter(sessions)


def test_remove_classes_matches_model(spark, tables):
    run = jobs.run_remove_classes(spark, tables)
    want, classes, riders, sessions = sequential.remove_classes(
        _rows(load_table(spark, tables, "classes")), _rows(load_table(spark, tables, "riders")),
        _rows(load_table(spark, tables, "sessions")), _log(spark, tables, "class_removals", ["seq", "class_id"]))
    assert _outcomes(run["outcomes"]) == want
    assert Counter(_rows(run["classes"])) == Counter(classes)
    assert Counter(_rows(run["riders"])) == Counter(riders)
    assert Counter(_rows(run["sessions"])) == Counter(sessions)


def test_generate_fleet(spark, tables):
    run = jobs.run_generate_fleet(spark, tables, n=1000)
    stored = {b[0].rstrip(" ") for b in _rows(load_table(spark, tables, "bikes")) if b[0] is not None}
    out = {r.seq: (r.bike_id, r.status) for r in run["outcomes"].collect()}
    assert len(out) == 6000
    assert out[0][0] == "000H-A" and out[1][0] == "000H-P" and out[2][0] == "000Y-A" and out[5999][0] == "999S-P"
    assert all(st == (-1 if code in stored else 0) for code, st in out.values())
    added = run["bikes"].count() - load_table(spark, tables, "bikes").count()
    assert added == sum(1 for _, st in out.values() if st == 0)
