from collections import Counter

import pytest

from paddock.db import Db
from paddock.operators import analytics, quality
from paddock.plans import jobs
from paddock.schema import CLASSES
from tests.compare import same_rows

CASES = [
    ("audit_report", quality.AUDIT_REPORT_SQL),
    ("audit_not_null", quality.AUDIT_NOT_NULL_SQL),
    ("audit_width", quality.AUDIT_WIDTH_SQL),
    ("audit_primary_keys", quality.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_session_key", quality.AUDIT_SESSION_KEY_SQL),
    ("audit_foreign_keys", quality.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_name_length", quality.AUDIT_NAME_LENGTH_SQL),
    ("audit_bike_code", quality.AUDIT_BIKE_CODE_SQL),
    ("audit_session_date", quality.AUDIT_SESSION_DATE_SQL),
    ("audit_min_laps", quality.AUDIT_MIN_LAPS_SQL),
    ("audit_double_booking", quality.AUDIT_DOUBLE_BOOKING_SQL),
    ("quarantine_sessions", quality.QUARANTINE_SESSIONS_SQL),
    ("quarantine_riders", quality.QUARANTINE_RIDERS_SQL),
    ("class_totals", analytics.CLASS_TOTALS_SQL),
    ("bike_utilisation", analytics.BIKE_UTILISATION_SQL),
    ("idle_riders", analytics.IDLE_RIDERS_SQL),
    ("blocked_rider_removals", analytics.BLOCKED_RIDER_REMOVALS_SQL),
    ("unused_bikes", analytics.UNUSED_BIKES_SQL),
    ("daily_sessions", analytics.DAILY_SESSIONS_SQL),
    ("rider_monthly_activity", analytics.RIDER_MONTHLY_ACTIVITY_SQL),
    ("rider_bike_usage", analytics.RIDER_BIKE_USAGE_SQL),
    ("brand_slot_usage", analytics.BRAND_SLOT_USAGE_SQL),
    ("duplicate_rider_names", analytics.DUPLICATE_RIDER_NAMES_SQL),
    ("dedupe_sessions", analytics.DEDUPE_SESSIONS_SQL),
    ("session_key_conflicts", analytics.SESSION_KEY_CONFLICTS_SQL),
    ("double_booked_slots", analytics.DOUBLE_BOOKED_SLOTS_SQL),
    ("orphan_sessions", analytics.ORPHAN_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_query(spark, sf_dir, name, sql):
    ok, why = same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)
    assert ok, why


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_query_on_odd_tables(spark, odd_dir, name, sql):
    ok, why = same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)
    assert ok, why


def test_audit_report_has_every_rule(spark, small_dir):
    rows = jobs.audit_report(spark, small_dir).collect()
    assert len(rows) == 27 and len({(r.table_name, r.rule) for r in rows}) == 27


def test_row_rule_edges(spark):
    import datetime as dt
    from paddock.db import Db
    from paddock.schema import BIKES, CLASSES, RIDERS, SESSIONS
    bikes = [("999S-P", None), ("001X-A", None), ("01H-A", None), ("001H_A", None), ("001H-A\n", None),
             ("001h-A", None)]
    riders = [(1, "Abcd", None), (2, "Abcd  ", None), (3, "Abcde", None), (4, "n" * 51, None)]
    sessions = [(dt.datetime(2017, 9, 1), 1, "999S-P", 10), (dt.datetime(2017, 9, 1, 12), 1, "999S-P", 9),
                (dt.datetime(2017, 9, 2), 1, "999S-P", None)]
    db = Db(classes=spark.createDataFrame([], CLASSES), riders=spark.createDataFrame(riders, RIDERS),
            bikes=spark.createDataFrame(bikes, BIKES), sessions=spark.createDataFrame(sessions, SESSIONS))
    got = {(r.table_name, r.rule): r.violations for r in quality.audit(db).collect()}
    assert got[("bikes", "bike_code")] == 5
    assert got[("riders", "name_length")] == 2
    assert got[("riders", "width_name")] == 1
    assert got[("sessions", "session_date_floor")] == 1
    assert got[("sessions", "min_laps")] == 1
    assert got[("bikes", "not_null_stable_date")] == 6


def test_slots_are_compared_without_joining_them_back(spark):
    # Made-up rows: a slot held by two riders, one held twice by the same rider, and rows without a bike or a rider.
    at, later = "timestamp_ntz'2020-05-01 09:00:00'", "timestamp_ntz'2020-05-01 10:00:00'"
    sessions = spark.sql(f"""select * from values ({at}, 11L, '001H-A', 12), ({at}, 12L, '001H-A ', 12), ({later}, 11L, '001H-A', 12), ({later}, 11L, '001H-A', 30),
        ({at}, null, '002H-A', 12), ({at}, null, '002H-A', 12), ({at}, 11L, null, 12), ({at}, 11L, null, 12), ({at}, 11L, '003H-A', 12) as t(session_date, rider_id, bike_id, laps)""")
    bikes = spark.sql("select bike_id, date'2020-01-01' as stable_date from values ('001H-A'), ('002H-A'), ('003H-A') as t(bike_id)")
    riders = spark.sql("select rider_id, 'Ann Other' as name, 'sb_1k' as class_id from values (11L), (12L) as t(rider_id)")
    tagged = quality.tag_sessions(Db(classes=spark.createDataFrame([], CLASSES), riders=riders, bikes=bikes, sessions=sessions))
    shared = Counter((r.bike_id, r.rider_id, tuple(x for x in r.rules if x in ("pk_sessions", "bike_booked"))) for r in tagged.collect())
    assert shared == {("001H-A", 11, ("bike_booked",)): 1, ("001H-A ", 12, ("bike_booked",)): 1, ("001H-A", 11, ("bike_booked", "pk_sessions")): 2,
                      ("002H-A", None, ("bike_booked",)): 2, (None, 11, ()): 2, ("003H-A", 11, ()): 1}
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and ("session_date" in line or "instant" in line)]
