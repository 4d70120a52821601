"""Summaries, rankings and distributions against plain Python on made-up scored calls."""

import random
from collections import defaultdict

import numpy as np
import pytest

from builders import call, calls_frame
from callguard.operators import gate, legacy, summaries
from callguard.operators.features import CallSchema, normalize_outcomes
from callguard.plans.report import report_table

SCORED = ("interaction_id string, rep_id string, ivr_reason string, customer_phone string, callback_flag int, cleanup_flag int, "
          "port_out_flag int, flag_30DACC int, is_repeat_contact int, crt_value double, crt_risk double, drift_score double, ts timestamp_ntz")
RATES = ("callback_flag", "cleanup_flag", "flag_30DACC", "port_out_flag", "is_repeat_contact", "drift_score")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    names = [f.split()[0] for f in SCORED.split(", ")]
    out = []
    for i in range(400):
        flags = [int(rng.random() < 0.3) for _ in range(5)]
        crt = None if i % 50 == 0 else rng.choice([100.0, 480.0, 901.0, 950.5, 1300.0])
        risk = 0.0 if crt is None else min(max((crt - 480) / 420, 0.0), 1.0)
        drift = rng.choice([0.0, 0.15, 0.3, 0.35, 0.65, 1.0, rng.random()])
        out.append(dict(zip(names, (f"i{i}", f"R{int(rng.paretovariate(0.7)) % 9}", f"why{i % 7}", f"c{int(rng.paretovariate(0.6)) % 40}",
                                    *flags, crt, risk, drift, None))))
    return out


@pytest.fixture(scope="module")
def scored(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCORED).cache()


def measures(rows):
    """Calls, the six mean rates and the four duration statistics of some calls."""
    crt = [r["crt_value"] for r in rows if r["crt_value"] is not None]
    return (len(rows), *[np.mean([r[c] for r in rows]) for c in RATES], np.mean(crt), np.percentile(crt, 90),
            sum(c > 900 for c in crt) / len(rows), np.mean([r["crt_risk"] for r in rows]))


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    return {k: measures(g) for k, g in groups.items()}


def trust(m):
    return 1 - (0.25 * m[3] + 0.2 * m[2] + 0.25 * m[4] + 0.15 * m[5] + 0.15 * m[10])


def test_group_statistics(scored, rows):
    got = {(r.group_type, r.group_value): tuple(r)[2:] for r in summaries.crt_stats(scored).collect()}
    want = {(t, k): m[7:] for t, c in (("rep", "rep_id"), ("ivr", "ivr_reason")) for k, m in grouped(rows, c).items()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert tuple(summaries.overall_kpis(scored).first()) == pytest.approx(measures(rows))


def test_report_table_holds_the_same_numbers(scored, rows):
    got = {(r.section, r.position, r.entity, r.metric): r.value for r in report_table(scored, True).collect()}
    reps = grouped(rows, "rep_id")
    best = max((k for k in reps if reps[k][0] >= 20), key=lambda k: trust(reps[k])) if sum(
        m[0] >= 20 for m in reps.values()) >= 5 else max(reps, key=lambda k: trust(reps[k]))
    everything = measures(rows)
    assert got["kpis", 0, None, "rows"] == 400 and got["kpis", 0, None, "crt_p90"] == pytest.approx(everything[8])
    assert got["top_reps", 1, best, "trust_score"] == pytest.approx(trust(reps[best]))
    assert got["coverage", 0, None, "reps_total"] == len(reps)


def test_outcomes_and_rule_rates(spark):
    calls = calls_frame(spark, [call(1, callback=" Yes ", dacc="t", port_out="1e3"), call(2, cleanup="2.5", callback="-1"),
                                call(3, crt="abc"), call(4, timestamp="NaT", crt="-5")])
    out = normalize_outcomes(calls.drop("port_out_flag"), CallSchema.of(calls.columns)).orderBy("row_seq").collect()
    assert [(r.callback_flag, r.cleanup_flag, r.port_out_flag, r.flag_30DACC) for r in out] == [
        (1, 0, 0, 1), (0, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    flagged = gate.flag_rows(calls)
    rules = gate.flagged_rules(flagged, gate.GateConfig())
    top = gate.top_flag_rates(gate.integrity_summary(flagged, calls), rules, 3).collect()
    assert [tuple(r) for r in top] == [(1, "flag_missing_timestamp", 0.25), (2, "flag_bad_timestamp_parse", 0.25), (3, "flag_missing_crt", 0.25)]


def test_strict_gate_reads_the_text_of_flags(spark):
    calls = calls_frame(spark, [call(1, callback="yes"), call(2, callback=" 1 "), call(3, callback=None), call(4, port_out="1.0")])
    flagged = gate.flag_rows(calls, gate.GateConfig(strict_binary=True))
    assert {r.row_seq for r in flagged.where("flag_nonbinary_callback_flag").collect()} == {1, 3}
    assert {r.row_seq for r in flagged.where("any_flag").collect()} == {1, 3, 4}


def test_legacy_names_are_resolved(spark):
    old = spark.createDataFrame([(1, "LEG-1", "Y", "yes", 700.0), (2, "LEG-2", "N", None, float("nan"))],
                                "row_seq long, interaction_id string, acc30_indicator string, callback_flag string, Avg_Crt_Sec double")
    got = [(r.flag_30DACC, r.callback_flag, r.cleanup_flag, r.crt_value, r.rep_id) for r in legacy.harmonize(old).collect()]
    assert got == [(1, 1, 0, 700.0, None), (0, 0, 0, None, None)]
