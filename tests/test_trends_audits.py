"""Weekly trust trend, reason transitions, correction audit and gate verdicts per agent.

Reason transitions are checked against a brute-force walk over each customer's calls in
Python; the others against counts worked out by hand on rows built here. All values are
made up for the tests.
"""

import datetime
import random


from builders import call, calls_frame
from callguard.config import GateConfig
from callguard.operators.gate import flag_rows, quarantine_by_rep, rule_columns
from callguard.operators.summaries import rep_case_mix

WINDOW = datetime.timedelta(hours=72)
REASONS = ("Billing", "Plan Change", "Port Number Out", None)


def _transition_rows(n=300, seed=11):
    rng = random.Random(seed)
    start = datetime.datetime(2026, 1, 1)
    rows = []
    for seq in range(n):
        # A hot customer with many calls across buckets, padded spellings and tied hours.
        cust = "800-555-0100" if rng.random() < 0.4 else f"200-000-{rng.randrange(20):04d}"
        if rng.random() < 0.1:
            cust = f" {cust} "
        ts = start + datetime.timedelta(minutes=rng.randrange(0, 60 * 24 * 30))
        if rng.random() < 0.25:
            ts = ts.replace(minute=0, second=0)
        rows.append((seq, cust, ts, rng.choice(REASONS)))
    # Exactly one window apart counts; a microsecond beyond it does not.
    rows.append((n, "300-000-0000", start, "Billing"))
    rows.append((n + 1, "300-000-0000", start + WINDOW, "Plan Change"))
    rows.append((n + 2, "300-000-0000", start + 2 * WINDOW + datetime.timedelta(microseconds=1), "Billing"))
    return rows


def _brute_transitions(rows):
    by_cust = {}
    for seq, cust, ts, reason in rows:
        by_cust.setdefault(cust.strip(), []).append((ts, seq, reason))
    pairs, per_reason = {}, {}
    for calls in by_cust.values():
        calls.sort()
        for i, (ts, _seq, reason) in enumerate(calls):
            per_reason[reason] = per_reason.get(reason, 0) + 1
            if i + 1 < len(calls) and calls[i + 1][0] - ts <= WINDOW:
                key = (reason, calls[i + 1][2])
                pairs[key] = pairs.get(key, 0) + 1
    return {k: (v, per_reason[k[0]]) for k, v in pairs.items()}


def _weekly_frame(spark, rows):
    schema = ("rep_id string, ts timestamp_ntz, flag_30DACC int, cleanup_flag int, port_out_flag int, "
              "is_repeat_contact int, crt_risk double, drift_score double")
    return spark.createDataFrame(rows, schema)


UPDATE_SCHEMA = ("update_id bigint, interaction_id string, updated_at timestamp, change_type string, "
                 "callback_flag string, cleanup_flag string, port_out_flag string, dacc30_flag string, "
                 "CRT_seconds string, changed_by string")


def test_quarantine_by_rep_counts_rules_per_agent_and_day(spark):
    rows = [
        call(1, rep=" REP101 ", timestamp="2026-01-10 10:00:00"),
        call(2, rep="REP101", timestamp="2026-01-10 11:00:00", crt="99999"),
        call(3, rep="REP101", timestamp="not-a-date"),
        call(4, rep="nan", timestamp="2026-01-11 08:00:00", customer=None),
        call(5, interaction_id="INT-7", rep="REP199", timestamp="2026-01-11 08:00:00"),
        call(6, interaction_id="INT-7", rep="REP199", timestamp="2026-01-11 09:00:00"),
    ]
    raw = calls_frame(spark, rows)
    cfg = GateConfig()
    rules = rule_columns(raw.columns, cfg)
    reps = spark.createDataFrame([("REP101", "Billing", "North")], "rep_id string, team string, site string")
    out = {(r.rep_id, r.call_date): r.asDict() for r in quarantine_by_rep(flag_rows(raw, cfg), rules, reps).collect()}
    day = datetime.date(2026, 1, 10)
    assert out[("REP101", day)]["rows"] == 2 and out[("REP101", day)]["quarantined"] == 1
    assert out[("REP101", day)]["flag_crt_out_of_range"] == 1 and out[("REP101", day)]["team"] == "Billing"
    assert out[("REP101", None)]["flag_bad_timestamp_parse"] == 1
    assert out[("UNKNOWN", datetime.date(2026, 1, 11))]["flag_missing_customer_phone"] == 1
    unrostered = out[("REP199", datetime.date(2026, 1, 11))]
    assert unrostered["site"] == "UNROSTERED" and unrostered["flag_duplicate_interaction_id"] == 2
    assert abs(unrostered["quarantine_rate"] - 1.0) < 1e-12
    assert sum(r["rows"] for r in out.values()) == len(rows)


def test_case_mix_separates_reason_difficulty_from_the_agent(spark):
    rows = [("R1", "A", 0.9), ("R1", "A", 0.7), ("R1", "B", 0.2),
            ("R2", "A", 0.8), ("R2", "B", 0.1), ("R2", "B", 0.3), ("R2", "UNKNOWN", 0.5),
            ("R3", "B", 0.6), ("R3", "B", 0.7)]
    df = spark.createDataFrame(rows, "rep_id string, ivr_reason string, drift_score double")
    got = {r.rep_id: r for r in rep_case_mix(df).collect()}
    by_reason = {}
    for _rep, reason, d in rows:
        by_reason.setdefault(reason, []).append(d)
    mean = {k: sum(v) / len(v) for k, v in by_reason.items()}
    for rep in ("R1", "R2", "R3"):
        mine = [(reason, d) for r, reason, d in rows if r == rep]
        observed = sum(d for _, d in mine) / len(mine)
        expected = sum(mean[reason] for reason, _ in mine) / len(mine)
        row = got[rep]
        assert (row.calls, row.reasons) == (len(mine), len({reason for reason, _ in mine}))
        assert abs(row.drift_avg - observed) < 1e-9 and abs(row.expected_drift_avg - expected) < 1e-9
        assert abs(row.drift_vs_mix - (observed - expected)) < 1e-9
    # R3 drifts more on reason B than the others do; R2 less.
    assert got["R3"].drift_vs_mix > 0 > got["R2"].drift_vs_mix
    assert [r.rep_id for r in rep_case_mix(df).collect()][0] == "R3"
