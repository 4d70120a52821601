"""Gate rules and duplicate policies on hand-built rows."""

import pytest

from pyspark.sql import functions as F

from builders import call, calls_frame
from callguard.config import GateConfig
from callguard.operators.gate import duplicate_flag_name, duplicate_stats, flag_rows, integrity_summary


def _flags(df, cols):
    return {r.row_seq: tuple(r[c] for c in cols) for r in df.collect()}


def test_row_rules(spark):
    rows = [
        call(1),
        call(2, timestamp="not-a-date"),
        call(3, timestamp=None),
        call(4, customer=None),
        call(5, crt="abc"),
        call(6, crt="21601"),
        call(7, crt="21600"),
        call(8, crt="-5"),
        call(9, callback="maybe"),
        call(10, crt="0"),
    ]
    flagged = flag_rows(calls_frame(spark, rows))
    got = _flags(flagged, ["flag_bad_timestamp_parse", "flag_missing_timestamp", "flag_missing_customer_phone",
                           "flag_missing_crt", "flag_crt_out_of_range", "any_flag"])
    assert got[1] == (False, False, False, False, False, False)
    assert got[2][0] and got[2][-1]
    assert got[3][1] and got[3][-1]
    assert got[4][2] and got[4][-1]
    assert got[5][3] and got[5][-1]
    assert got[6][4] and got[6][-1]
    assert got[7] == (False, False, False, False, False, False)
    assert got[8][4] and got[8][-1]
    # A non-binary word coerces to 0, so the default (lenient) gate keeps the row.
    assert not got[9][-1]
    assert not got[10][-1]


def test_missing_required_column_flags_every_row(spark):
    df = calls_frame(spark, [call(1), call(2)]).drop("customer_phone")
    flagged = flag_rows(df)
    assert flagged.filter(~F.col("flag_missing_required_column")).count() == 0
    assert flagged.filter(~F.col("any_flag")).count() == 0


def test_duplicate_policies(spark):
    rows = [
        call(1, "INT-A", timestamp="2026-01-10 10:00:00"),
        call(2, "INT-A", timestamp="2026-01-09 10:00:00"),
        call(3, "INT-A", timestamp="2026-01-11 10:00:00"),
        call(4, "UNKNOWN"), call(5, "UNKNOWN"), call(6, ""), call(7, " none"),
        call(8, " INT-B"), call(9, "INT-B"),
        call(10, "INT-C", timestamp="junk"), call(11, "INT-C", timestamp="2026-01-01 00:00:00"),
    ]
    df = calls_frame(spark, rows)
    name = "flag_duplicate_interaction_id"

    def dup(policy):
        flagged = flag_rows(df, GateConfig(dupe_policy=policy))
        return sorted(r.row_seq for r in flagged.filter(F.col(name)).collect())

    assert dup("quarantine_all") == [1, 2, 3, 10, 11]
    # keep_first keeps the earliest time; an unparseable time sorts last.
    assert dup("keep_first") == [1, 3, 10]
    assert dup("keep_latest") == [1, 2, 10]
    stats = duplicate_stats(df).first()
    assert (stats.duplicate_ids_count, stats.duplicate_rows_involved) == (2, 5)
    extras = duplicate_stats(df, GateConfig(dupe_policy="keep_first")).first()
    assert extras.duplicate_rows_removed_extras == 3


def test_gate_without_rows(spark):
    df = calls_frame(spark, [])
    flagged = flag_rows(df)
    assert flagged.count() == 0
    summary = integrity_summary(flagged, df).first()
    assert summary.rows_total == 0 and summary.quarantine_rate == 0.0


def _dup_rows():
    """A hot id with many copies, ties on time, missing times and unusable ids; made up."""
    rows = []
    seq = 0
    for i in range(40):
        seq += 1
        ts = "2026-01-10 10:00:00" if i % 3 else f"2026-01-{10 + i % 5:02d} 09:00:00"
        rows.append(call(seq, interaction_id="INT-HOT", timestamp=ts if i % 7 else "not-a-date"))
    for i in range(10):
        seq += 1
        rows.append(call(seq, interaction_id=f"INT-{i % 4}", timestamp=None if i == 5 else f"2026-02-0{1 + i % 3} 08:00:00"))
    for bad in ("UNKNOWN", "", " n/a", None, "UNKNOWN"):
        seq += 1
        rows.append(call(seq, interaction_id=bad))
    seq += 1
    rows.append(call(seq, interaction_id=" INT-1"))
    return rows


@pytest.mark.parametrize("policy", ["quarantine_all", "keep_first", "keep_latest"])
@pytest.mark.parametrize("has_time", [True, False])
def test_duplicate_marks_by_aggregate_match_the_window(spark, policy, has_time):
    raw = calls_frame(spark, _dup_rows())
    if not has_time:
        raw = raw.drop("timestamp")
    cfg = GateConfig(dupe_policy=policy, required_columns=("customer_phone",))
    name = duplicate_flag_name(cfg)

    def marks(strategy):
        flagged = flag_rows(raw, cfg, dup_strategy=strategy)
        return {r.row_seq: r[name] for r in flagged.select("row_seq", name).collect()}

    by_window = marks("window")
    assert marks("join") == by_window
    assert sum(by_window.values()) > 0
