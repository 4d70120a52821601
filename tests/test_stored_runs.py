"""Stored outputs of runs: how they are written, corrected, resumed and freed of customers."""

import datetime as dt
import random

import pytest

from builders import call, calls_frame
from callguard.config import GateConfig
from callguard.operators.gate import ANY_FLAG, flag_rows, rule_columns
from callguard.plans import run
from callguard.plans.run import run_gate, run_job


def some_calls(n=60):
    """Made-up calls: a hot id, pairs of ids, junk times and durations, unusable ids."""
    rows = []
    for i in range(n):
        key = "INT-HOT" if i % 3 == 0 else f"INT-{i // 2}" if i % 5 == 0 else "UNKNOWN" if i % 11 == 0 else f"INT-own{i}"
        rows.append(call(i, key, timestamp="junk" if i % 13 == 0 else f"2026-0{1 + i % 3}-{10 + i % 9} 10:00:00",
                         crt="abc" if i % 17 == 0 else "600", callback=" Yes " if i % 2 else "maybe",
                         customer=None if i % 19 == 0 else f" 200-{i % 10}\t"))
    return rows


@pytest.mark.parametrize("policy", ["quarantine_all", "keep_first", "keep_latest"])
def test_written_verdicts_equal_those_of_a_window(spark, scratch, policy):
    raw, gate = calls_frame(spark, some_calls()), GateConfig(dupe_policy=policy)
    names = ["row_seq", *rule_columns(raw.columns, gate), ANY_FLAG]
    out = run_gate(spark, raw, scratch, gate)
    want = flag_rows(raw, gate, dup_strategy="window")
    assert sorted(out.read_flagged(spark).select(names).collect()) == sorted(want.select(names).collect())
    assert {r.callback_flag_text for r in out.read(spark, "calls_quarantine").collect()} == {" Yes ", "maybe"}
    assert "callback_flag_text" not in out.read(spark, "calls_clean").columns
    record = spark.read.json(out.tables["integrity_summary"]).first()
    assert record.crt_column == "CRT_seconds" and f"{scratch}/calls_clean" in record.outputs
    assert record.duplicate_rows_involved == 20


def test_gate_of_no_rows_and_of_no_ids(spark, scratch):
    raw = calls_frame(spark, some_calls(5))
    out = run_gate(spark, raw.limit(0), f"{scratch}/none")
    assert out.read(spark, "calls_clean").count() == out.read(spark, "integrity_flags").count() == 0
    out = run_gate(spark, raw.drop("interaction_id"), f"{scratch}/ids")
    assert out.read_flagged(spark).count() == 5


def test_a_failed_run_goes_on_after_its_last_stage(spark, scratch, monkeypatch):
    raw = calls_frame(spark, some_calls())
    with monkeypatch.context() as broken:
        broken.setattr(run, "score_clean", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_job(spark, raw, scratch, "s")
    monkeypatch.setattr(run, "run_gate", lambda *a, **k: 1 / 0)
    out = run_job(spark, raw, scratch, "s", resume=True)
    assert out.read(spark, "calls_scored_cleaned").count() == out.read(spark, "calls_clean").count() > 0
    assert spark.read.json(f"{scratch}/dropped_columns").first()[0] == [
        "account_number", "first_name", "full_transcript", "last_name", "rep_memo"]
    with pytest.raises(ZeroDivisionError):
        run_job(spark, raw, scratch, "s")


def plain_merge(rows, updates):
    """Values of each call after its changes in order; None once it is deleted."""
    state = {r[0]: {"id": r[1], "callback_flag": 0, "crt": 600.0, "last": None} for r in rows}
    for update_id, key, _at, kind, callback, crt in sorted(updates, key=lambda u: (u[2], u[0])):
        for seq, values in list(state.items()):
            if values and values["id"] == key:
                values["last"] = update_id
                if kind == "delete":
                    values["gone"] = True
                else:
                    if callback is not None:
                        values["callback_flag"] = int(callback == "Y")
                    if crt is not None:
                        values["crt"] = float(crt)
    return {s: (v["callback_flag"], v["crt"], v["last"]) for s, v in state.items() if not v.get("gone")}
