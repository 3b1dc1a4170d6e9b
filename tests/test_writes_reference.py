import datetime as dt

import pytest

from paddock.operators import ingest, removal, reports
from paddock.plans import jobs
from tests.compare import same_rows

FLEET = {"n": jobs.FLEET_SIZE, "as_of": dt.date.today()}

CASES = [
    ("load_classes", ingest.LOAD_CLASSES_SQL),
    ("load_classes_table", ingest.LOAD_CLASSES_TABLE_SQL),
    ("generate_fleet", ingest.GENERATE_FLEET_SQL.format(**FLEET)),
    ("generate_fleet_table", ingest.GENERATE_FLEET_TABLE_SQL.format(**FLEET)),
    ("add_riders", ingest.ADD_RIDERS_SQL),
    ("add_riders_table", ingest.ADD_RIDERS_TABLE_SQL),
    ("add_sessions", ingest.ADD_SESSIONS_SQL),
    ("add_sessions_table", ingest.ADD_SESSIONS_TABLE_SQL),
    ("update_laps", ingest.UPDATE_LAPS_SQL),
    ("update_laps_table", ingest.UPDATE_LAPS_TABLE_SQL),
    ("summary_after_updates", reports.summary_over_sql(ingest._UPDATE_LAPS_CTE, "upd")),
    ("remove_riders", removal.REMOVE_RIDERS_SQL),
    ("remove_riders_riders", removal.REMOVE_RIDERS_RIDERS_SQL),
    ("remove_riders_sessions", removal.REMOVE_RIDERS_SESSIONS_SQL),
    ("remove_classes", removal.REMOVE_CLASSES_SQL),
    ("remove_classes_classes", removal.REMOVE_CLASSES_CLASSES_SQL),
    ("remove_classes_riders", removal.REMOVE_CLASSES_RIDERS_SQL),
    ("remove_classes_sessions", removal.REMOVE_CLASSES_SESSIONS_SQL),
    ("save_load_roundtrip", "select * from sessions"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_write_job_matches_reference_query(spark, sf_dir, name, sql):
    ok, why = same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)
    assert ok, why
