"""Enforced constraints and correction lists."""

import os

import pytest
from paddock.plans import jobs
from paddock.sources.tables import load_log


def test_corrections_name_the_value_at_fault(spark, small_dir):
    found = {r.seq: r for r in jobs.refused_requests(spark, small_dir).collect()}
    outcomes = {r.seq: r for r in jobs.apply_command_log(spark, small_dir).where("status != 0").collect()}
    assert found.keys() == outcomes.keys()
    assert all((found[s].kind, found[s].status, found[s].reason) == (o.kind, o.status, o.reason) for s, o in outcomes.items())
    bookings = {r.seq: r for r in load_log(spark, small_dir, "session_requests").collect()}
    early = [r for r in found.values() if r.reason == "too_early"]
    assert early and all(r.value == f"{bookings[r.seq].session_date:%b} {bookings[r.seq].session_date.day:>2} {bookings[r.seq].session_date.year}" for r in early)
    assert all(r.value == bookings[r.seq].bike_id for r in found.values() if r.reason == "bike_booked")
    assert all((r.field is None) == (r.reason == "unknown_session") for r in found.values())
