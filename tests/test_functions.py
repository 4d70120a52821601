"""Column functions on hand-written raw values, including malformed ones."""

import datetime

from pyspark.sql import functions as F

from callguard.functions import (
    clean_label, coerce_flag, coerce_numeric, coerce_timestamp, crt_risk, final_disposition,
    pseudonym, salted_hash, valid_key,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_coerce_flag_spellings(spark):
    values = ["1", "0", "Y", "N", "true", "false", " Yes ", "no", "1.0", "0.0", "maybe", "2.5",
              "NA", "-1", "nan", "None", "t", "1e3", "", None, "\t1\t", "TRUE"]
    expected = [1, 0, 1, 0, 1, 0, 1, 0, 1, 0, 0, 1, 0, 0, 0, 0, 1, 1, 0, 0, 1, 1]
    assert _one_col(spark, values, coerce_flag) == expected


def test_coerce_numeric(spark):
    values = ["600", "829.8", "abc", "-5", "21601", "NaN", "1,200", "", None, " 42 ", "1e3", "1d"]
    expected = [600.0, 829.8, None, -5.0, 21601.0, None, None, None, None, 42.0, 1000.0, None]
    assert _one_col(spark, values, coerce_numeric) == expected


def test_coerce_timestamp(spark):
    values = ["2026-01-05 10:00:00", "2026-01-05T10:00:00.123456", "2026-01-05 10:00:00+00:00",
              "01/05/2026 10:00", "not-a-date", "2026-02-30 10:00:00", "NaT", "", None]
    got = _one_col(spark, values, coerce_timestamp)
    assert got[0] == datetime.datetime(2026, 1, 5, 10, 0)
    assert got[1] == datetime.datetime(2026, 1, 5, 10, 0, 0, 123456)
    assert got[2] == datetime.datetime(2026, 1, 5, 10, 0)
    assert got[3:] == [None] * 6


def test_valid_key_and_labels(spark):
    keys = ["INT-1", " INT-2", "UNKNOWN", "", "n/a", " none", "NULL", None, "nan"]
    assert _one_col(spark, keys, valid_key) == [True, True, False, False, False, False, False, False, False]
    labels = [" REP101\t", "none", "nan", "None", "", None, "NONE", "REP199"]
    assert _one_col(spark, labels, clean_label) == ["REP101", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN",
                                                     "UNKNOWN", "NONE", "REP199"]


def test_salted_hash_matches_python(spark):
    import hashlib

    got = _one_col(spark, [" 800-555-0100 ", None], lambda c: salted_hash(c, "pepper"))
    assert got[0] == hashlib.sha256(b"pepper|800-555-0100").hexdigest()
    assert got[1] == hashlib.sha256(b"pepper|").hexdigest()
    token = _one_col(spark, ["800-555-0100"], lambda c: pseudonym(c, "pepper", "cust_"))[0]
    assert token == "cust_" + hashlib.sha256(b"pepper|800-555-0100").hexdigest()[:16]


def test_crt_risk_and_disposition(spark):
    df = spark.createDataFrame([(None,), (100.0,), (480.0,), (690.0,), (900.0,), (5000.0,)], "x double")
    assert [r[0] for r in df.select(crt_risk("x", 480, 900)).collect()] == [0.0, 0.0, 0.0, 0.5, 1.0, 1.0]
    flags = spark.createDataFrame([(1, 1, 1, 1), (0, 1, 1, 1), (0, 0, 1, 1), (0, 0, 0, 1), (0, 0, 0, 0)],
                                  "p int, d int, c int, b int")
    got = [r[0] for r in flags.select(final_disposition("p", "d", "c", "b")).collect()]
    assert got == ["Port-Out", "Delayed Deactivation (30DACC)", "Cleanup / Correction",
                   "Callback / Follow-up", "Resolved / No Follow-up Observed"]
