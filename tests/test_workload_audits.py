"""Shifts against calls, and audits of headline figures, on small made-up rows."""

import datetime as dt
import random

from builders import call, calls_frame
from callguard import reports

START = dt.datetime(2026, 1, 5)
CHANGES = (
    "update_id long, interaction_id string, updated_at timestamp, change_type string, callback_flag string, "
    "cleanup_flag string, port_out_flag string, dacc30_flag string, CRT_seconds string, changed_by string"
)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def made_up_day(spark):
    """Calls and shifts of three agents on whole minutes over two days, some of them odd."""
    rng = random.Random(1)
    reps = ["A", "B", "UNKNOWN"]
    calls = [(rng.choice(reps), rng.randrange(2800), rng.choice([0, 1, 5, 90])) for _ in range(150)]
    shifts = [(rng.choice(reps), s, s + rng.choice([30, 400, 700])) for s in rng.sample(range(0, 2200, 15), 6)]
    odd = [("A", 100, None), ("A", 100, 40), ("B", 0, 1441)]
    scored = spark.createDataFrame(
        [(r, at(s), 60.0 * n) for r, s, n in calls] + [("A", at(3), None)], "rep_id string, ts timestamp_ntz, crt_value double"
    )
    table = spark.createDataFrame(
        [(f" {r}", at(a), None if b is None else at(b)) for r, a, b in shifts + odd],
        "rep_id string, starts_at timestamp_ntz, ends_at timestamp_ntz",
    )
    return calls, shifts, scored, table


def test_resolved_calls_are_followed_up(spark, scratch):
    def on(day, hour=10):
        return f"2026-01-{day:02} {hour}:00:00"

    calls_frame(spark, [
        call(1, timestamp=on(1), customer="1"), call(2, timestamp=on(4), customer=" 1"),  # exactly 72 hours later
        call(3, timestamp=on(1), customer="2"),  # corrected
        call(4, timestamp=on(1), customer="3"), call(5, timestamp=on(2), customer="3"),  # the later one is deleted
        call(6, timestamp=on(1), customer="4", callback="1"),  # not resolved
        call(7, timestamp=on(20), customer="5", rep=" none"),  # too early
        call(8, timestamp=on(1, 11), customer="6"), call(9, timestamp=on(1, 11), customer="6"),  # at one instant
    ]).write.parquet(f"{scratch}/interactions.parquet")
    later = dt.datetime(2026, 2, 1)
    spark.createDataFrame([
        (1, "INT-3", later, "upsert", None, "Y", None, None, None, "system"),
        (2, "INT-5", later, "delete", None, None, None, None, None, "system"),
    ], CHANGES).write.parquet(f"{scratch}/interaction_updates.parquet")
    got = {r.rep_id: tuple(r)[1:] for r in reports.resolution_audit_report(spark, scratch).collect()}
    # Held: calls 2, 4 and 9.
    assert got == {"REP101": (6, 0, 2, 1, 3, 0.5), "UNKNOWN": (1, 1, 0, 0, 0, None)}


def test_late_rows_restate_a_month(spark, scratch):
    january, february = dt.datetime(2026, 1, 20), dt.datetime(2026, 2, 3)
    calls_frame(spark, [
        call(1, customer="1", crt="480", received=january), call(2, customer="2", crt="480", received=january),
        call(3, customer="3", crt="480", rep="REP102", received=february),
    ]).write.parquet(f"{scratch}/interactions.parquet")
    spark.createDataFrame(
        [(1, "INT-1", february, "upsert", None, None, "1", None, None, "system")], CHANGES
    ).write.parquet(f"{scratch}/interaction_updates.parquet")
    got = sorted(tuple(r)[1:] for r in reports.restated_trust_report(spark, scratch).collect())
    # A port-out on one of two calls costs half of its weight of 0.25.
    assert got == [("REP101", 2, 2, 1.0, 0.875, -0.125), ("REP102", 0, 1, None, 1.0, None)]
