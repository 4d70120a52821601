"""Exports without a sequence column, written here as made-up CSV files."""

import csv
import datetime as dt
import os

import pytest

from builders import CALL_COLUMNS, call, calls_frame
from callguard.config import GateConfig
from callguard.plans.run import run_job
from callguard.plans.scoring import scored_calls
from callguard.sources.csv_export import read_call_export


def write_files(folder, sizes):
    """Calls 1, 2, ... over files whose names follow their order; the first of each file has a long note."""
    os.makedirs(folder)
    left_out = {"row_seq", "received_at"}
    number = 0
    for at, size in enumerate(sizes):
        with open(f"{folder}/part-{at:02}.csv", "w", newline="") as file:
            out = csv.writer(file)
            out.writerow([c for c in CALL_COLUMNS if c not in left_out])
            for place in range(size):
                number += 1
                row = call(number, customer=f"200-{number}", rep_memo='two\n"lines"' if place == 0 else "memo")
                out.writerow([v for c, v in zip(CALL_COLUMNS, row) if c not in left_out])
    return number


def test_records_are_numbered_by_file_and_place(spark, scratch):
    # The large file is read first, and small ones share a task.
    total = write_files(f"{scratch}/export", [3, 1, 0, 400, 2])
    rows = read_call_export(spark, f"{scratch}/export", number_as="row_seq").select("row_seq", "interaction_id").collect()
    assert sorted(tuple(r) for r in rows) == [(i, f"INT-{i}") for i in range(1, total + 1)]


def test_a_plain_export_runs_end_to_end(spark, scratch):
    total = write_files(f"{scratch}/export", [4, 5])
    raw = read_call_export(spark, f"{scratch}/export", number_as="row_seq")
    out = run_job(spark, raw, f"{scratch}/run", "s")
    assert out.read(spark, "calls_scored_cleaned").count() == total


def test_an_existing_sequence_is_not_overwritten(spark, scratch):
    write_files(f"{scratch}/export", [1])
    with pytest.raises(ValueError, match="interaction_id"):
        read_call_export(spark, f"{scratch}/export", number_as="interaction_id")


def test_further_time_layouts_are_read_as_wall_clock_times(spark):
    texts = ["02/03/2026 10:00", "13/02/2026 10:00", "02/30/2026 10:00", " 03/08/2026 02:30 ", "2026-02-03 10:00:00", "", None]
    raw = calls_frame(spark, [call(i, timestamp=t, customer=f"200-{i}") for i, t in enumerate(texts)])
    gate = GateConfig(time_layouts=("MM/dd/yyyy HH:mm",))
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Clocks there skip the hour after two on 8 March.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.row_seq: r.ts for r in scored_calls(raw, "s", gate).calls.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {0: dt.datetime(2026, 2, 3, 10), 3: dt.datetime(2026, 3, 8, 2, 30), 4: dt.datetime(2026, 2, 3, 10)}
    assert {r.row_seq for r in scored_calls(raw, "s").calls.collect()} == {4}
