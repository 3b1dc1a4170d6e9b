"""Streams fed in shuffled pieces, stopped halfway and restarted, equal the batch jobs."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from paddock.plans import jobs
from paddock.sources.tables import load_db
from paddock.streaming import figures, requests
from tests.compare import duck, rows

PIECES = 4


def land(src: str, folder: str, first: int, last: int) -> None:
    """Write pieces [first, last) of ``src`` into ``folder``, rows shuffled so that late rows arrive."""
    t = pq.read_table(src)
    scrambled = pa.table({"k": [(i * 7919) % 10007 for i in range(t.num_rows)]})
    order = pc.sort_indices(scrambled, sort_keys=[("k", "ascending")])
    t = t.take(order)
    size = -(-t.num_rows // PIECES)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def feed(tmp_path, src, start):
    """Run a stream over half the pieces, then restart it with every piece landed."""
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(src, landing, 0, PIECES // 2)
    start(landing, state)
    land(src, landing, PIECES // 2, PIECES)
    start(landing, state)
    return state


DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("where", DIRS)
def test_add_sessions(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    db = load_db(spark, d)
    state = feed(tmp_path, f"{d}/session_requests.parquet",
                 lambda src, st: requests.stream_add_sessions(spark, db, src, st, max_files_per_trigger=1))
    run = jobs.run_add_sessions(spark, d)
    assert rows(requests.booking_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS)) == rows(run["outcomes"])
    assert rows(requests.booked_sessions(spark, db, state)) == rows(run["sessions"])


@pytest.mark.parametrize("where", DIRS)
def test_update_laps(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    db = load_db(spark, d)
    state = feed(tmp_path, f"{d}/lap_requests.parquet",
                 lambda src, st: requests.stream_update_laps(spark, db, src, st, max_files_per_trigger=1))
    run = jobs.run_update_laps(spark, d)
    assert rows(requests.lap_outcomes(spark, state)) == rows(run["outcomes"])
    assert rows(requests.lapped_sessions(spark, db, state)) == rows(run["sessions"])


@pytest.mark.parametrize("where", DIRS)
def test_add_riders(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    db = load_db(spark, d)
    state = feed(tmp_path, f"{d}/rider_requests.parquet",
                 lambda src, st: requests.stream_add_riders(spark, db, src, st, max_files_per_trigger=1))
    run = jobs.run_add_riders(spark, d)
    got = requests.rider_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS, "rider_id")
    assert rows(got) == rows(run["outcomes"])
    assert rows(requests.registered_riders(spark, db, state)) == rows(run["riders"])


@pytest.mark.parametrize("where", DIRS)
def test_remove_riders(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    db = load_db(spark, d)
    state = feed(tmp_path, f"{d}/rider_removals.parquet",
                 lambda src, st: requests.stream_remove_riders(spark, db, src, st, max_files_per_trigger=1))
    run = jobs.run_remove_riders(spark, d)
    assert rows(requests.removal_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS)) == rows(run["outcomes"])
    left = requests.after_removals(spark, db, state)
    assert rows(left.riders) == rows(run["riders"])
    assert rows(left.sessions) == rows(run["sessions"])


@pytest.mark.parametrize("where", DIRS)
def test_load_classes(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    db = load_db(spark, d)
    state = feed(tmp_path, f"{d}/class_requests.parquet",
                 lambda src, st: requests.stream_load_classes(spark, db, src, st, max_files_per_trigger=1))
    run = jobs.run_load_classes(spark, d)
    assert rows(requests.class_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS)) == rows(run["outcomes"])
    assert rows(requests.loaded_classes(spark, db, state)) == rows(run["classes"])


@pytest.mark.parametrize("where", DIRS)
def test_remove_classes(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    db = load_db(spark, d)
    state = feed(tmp_path, f"{d}/class_removals.parquet",
                 lambda src, st: requests.stream_remove_classes(spark, db, src, st, max_files_per_trigger=1))
    run = jobs.run_remove_classes(spark, d)
    assert rows(requests.class_outcomes(spark, state).select(*requests.OUTCOME_COLUMNS)) == rows(run["outcomes"])
    left = requests.after_class_removals(spark, db, state)
    assert rows(left.classes) == rows(run["classes"])
    assert rows(left.riders) == rows(run["riders"])
    assert rows(left.sessions) == rows(run["sessions"])


@pytest.mark.parametrize("where", DIRS)
def test_summary(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    state = feed(tmp_path, f"{d}/sessions.parquet",
                 lambda src, st: figures.stream_summary(spark, src, st, max_files_per_trigger=1))
    riders = load_db(spark, d).riders
    assert rows(figures.current_summary(spark, riders, state)) == rows(jobs.summary_all(spark, d))


@pytest.mark.parametrize("where", DIRS)
def test_daily_sessions(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    state = feed(tmp_path, f"{d}/sessions.parquet",
                 lambda src, st: figures.stream_daily_sessions(spark, src, st, max_files_per_trigger=1))
    assert rows(figures.current_daily_sessions(spark, state)) == rows(jobs.daily_sessions(spark, d))


@pytest.mark.parametrize("where", DIRS)
def test_session_audit(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    state = feed(tmp_path, f"{d}/sessions.parquet",
                 lambda src, st: figures.stream_session_audit(spark, src, st, max_files_per_trigger=1))
    want = jobs.audit_report(spark, d).where("table_name = 'sessions'")
    got = figures.current_session_audit(spark, load_db(spark, d), state)
    assert got.count() == 10
    assert rows(got) == rows(want.select("table_name", "rule", "violations"))


@pytest.mark.parametrize("where", DIRS)
def test_request_counts(spark, request, tmp_path, where):
    d = request.getfixturevalue(where)
    logs = ["class_requests", "rider_requests", "session_requests", "lap_requests", "rider_removals",
            "class_removals"]
    landing = {n: str(tmp_path / "landing" / n) for n in logs}
    state = str(tmp_path / "state")
    for n in logs:
        land(f"{d}/{n}.parquet", landing[n], 0, PIECES // 2)
    figures.stream_request_counts(spark, landing, state, max_files_per_trigger=1)
    for n in logs:
        land(f"{d}/{n}.parquet", landing[n], PIECES // 2, PIECES)
    figures.stream_request_counts(spark, landing, state, max_files_per_trigger=1)
    sql = " union all ".join(
        f"select '{n}' as kind, date_trunc('hour', requested_at) as window_start from {n}" for n in logs)
    want = Counter(duck(d, f"select kind, window_start, count(*) from ({sql}) group by 1, 2"))
    assert rows(figures.current_request_counts(spark, state)) == Counter(
        {tuple(k): v for k, v in want.items()})


@pytest.mark.parametrize("job,sql", [
    ("stream_add_sessions", "ADD_SESSIONS_SQL"), ("stream_update_laps", "UPDATE_LAPS_SQL"),
    ("stream_add_riders", "ADD_RIDERS_SQL"), ("stream_remove_riders", "REMOVE_RIDERS_SQL"),
    ("stream_request_counts", "REQUEST_COUNTS_SQL"), ("stream_summary", "SUMMARY_ALL_SQL"),
    ("stream_daily_sessions", "DAILY_SESSIONS_SQL"),
    ("stream_load_classes", "LOAD_CLASSES_SQL"), ("stream_remove_classes", "REMOVE_CLASSES_SQL"),
])
def test_whole_log_matches_reference_sql(spark, small_dir, job, sql):
    from paddock.operators import analytics, ingest, removal, reports
    from tests.compare import same_rows
    source = {"ADD_SESSIONS_SQL": ingest, "UPDATE_LAPS_SQL": ingest, "ADD_RIDERS_SQL": ingest,
              "REMOVE_RIDERS_SQL": removal, "REQUEST_COUNTS_SQL": figures, "SUMMARY_ALL_SQL": reports,
              "DAILY_SESSIONS_SQL": analytics, "LOAD_CLASSES_SQL": ingest, "REMOVE_CLASSES_SQL": removal}[sql]
    ok, why = same_rows(getattr(jobs, job)(spark, small_dir), small_dir, getattr(source, sql))
    assert ok, why


def test_a_table_in_part_files_streams_like_one_file(spark, small_dir, tmp_path):
    """A folder named like a table, with its rows in several part files."""
    for name in ["classes", "riders", "bikes", "sessions", "rider_requests"]:
        land(f"{small_dir}/{name}.parquet", str(tmp_path / f"{name}.parquet"), 0, PIECES)
    folder = str(tmp_path)
    assert rows(jobs.stream_summary(spark, folder)) == rows(jobs.stream_summary(spark, small_dir))
    assert rows(jobs.stream_add_riders(spark, folder)) == rows(jobs.stream_add_riders(spark, small_dir))


def test_requests_count_however_late(spark, odd_dir, tmp_path):
    """Logs landed in file order over several batches: every row is counted once."""
    name, landing, state = "lap_requests", str(tmp_path / "landing"), str(tmp_path / "state")
    t = pq.read_table(f"{odd_dir}/{name}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("requested_at", "descending")]))
    os.makedirs(landing)
    for i in range(PIECES):
        size = -(-t.num_rows // PIECES)
        pq.write_table(t.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))
        figures.stream_request_counts(spark, {name: landing}, state)
    assert sum(r.requests for r in figures.current_request_counts(spark, state).collect()) == t.num_rows
