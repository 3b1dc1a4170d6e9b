import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from paddock.plans import jobs
from tests import sequential

LOGS = ["class_requests", "rider_requests", "session_requests", "lap_requests", "rider_removals", "class_removals"]


def _rows(d, name):
    t = pq.read_table(os.path.join(d, f"{name}.parquet"))
    cols = [c.to_pylist() for c in t.columns]
    return [tuple(r) for r in zip(*cols)]


def _model(d, next_id):
    logs = {n: _rows(d, n) for n in LOGS}
    return sequential.command_log(_rows(d, "classes"), [r[:3] for r in _rows(d, "riders")],
                                  _rows(d, "bikes"), [r[:4] for r in _rows(d, "sessions")], logs, next_id)


def _norm_ts(rows):
    return Counter(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None else v for v in r)
                   for r in rows)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def solved(request, spark, tmp_path_factory):
    d = request.getfixturevalue(request.param)
    work = str(tmp_path_factory.mktemp("command_log"))
    result = jobs.run_command_log(spark, d, work_dir=work)
    next_id = result["next_rider_id"].first()[0] - result["outcomes"].where(
        "kind = 'rider_requests' and status = 0").count()
    return d, work, result, _model(d, next_id)


def test_outcomes_equal_one_at_a_time(solved):
    _, _, result, (want, *_rest) = solved
    got = {r["seq"]: (r["kind"], r["status"], r["reason"], r["rider_id"]) for r in result["outcomes"].collect()}
    assert len(got) == len(want)
    wrong = [(s, got.get(s), w) for s, w in want.items() if got.get(s) != w]
    assert not wrong, wrong[:10]


def test_tables_equal_one_at_a_time(solved):
    _, _, result, (_, classes, riders, sessions, next_id) = solved
    assert Counter(tuple(r) for r in result["riders"].collect()) == Counter(riders)
    assert Counter(tuple(r) for r in result["classes"].collect()) == Counter(classes)
    assert _norm_ts(tuple(r) for r in result["sessions"].collect()) == _norm_ts(sessions)
    assert result["next_rider_id"].first()[0] == next_id


def test_restart_reuses_finished_steps(spark, solved):
    d, work, result, _ = solved
    again = jobs.run_command_log(spark, d, work_dir=work)
    assert Counter(tuple(r) for r in again["outcomes"].collect()) == \
        Counter(tuple(r) for r in result["outcomes"].collect())
