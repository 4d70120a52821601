"""Repeat contacts and episodes against a brute-force count over all pairs in Python."""

import datetime
import random

from pyspark.sql import functions as F

from callguard.operators.features import repeat_contacts

WINDOW = datetime.timedelta(hours=72)


def _brute(rows):
    out = {}
    for seq, cust, ts in rows:
        if cust is None or ts is None:
            out[seq] = 0
            continue
        key = cust.strip()
        out[seq] = sum(
            1 for s2, c2, t2 in rows
            if c2 is not None and t2 is not None and c2.strip() == key
            and (t2 < ts or (t2 == ts and s2 < seq)) and ts - t2 <= WINDOW
        )
    return out


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    start = datetime.datetime(2026, 1, 1)
    rows = []
    for seq in range(n):
        # One hot customer with a large share of rows, padded spellings, ties on the hour.
        cust = "800-555-0100" if rng.random() < 0.35 else f"200-000-{rng.randrange(30):04d}"
        if rng.random() < 0.1:
            cust = f" {cust}\t"
        ts = start + datetime.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))
        if rng.random() < 0.2:
            ts = ts.replace(minute=0, second=0)
        if rng.random() < 0.02:
            ts = None
        if rng.random() < 0.02:
            cust = None
        rows.append((seq, cust, ts))
    # Exactly one window apart, and one microsecond beyond it.
    rows.append((n, "300-000-0000", start))
    rows.append((n + 1, "300-000-0000", start + WINDOW))
    rows.append((n + 2, "300-000-0000", start + WINDOW + WINDOW + datetime.timedelta(microseconds=1)))
    return rows


def test_repeat_counts_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "row_seq bigint, customer_phone string, ts timestamp_ntz")
    # Without busy customers, with one, and with all customers split.
    for bucket, busy in ((1.0, 1_000_000), (1.0, 100), (0.25, 0), (500.0, 0)):
        got = {r.row_seq: (r.repeat_count_in_window, r.is_repeat_contact)
               for r in repeat_contacts(df, bucket_hours=bucket, busy_calls=busy).collect()}
        expected = _brute(rows)
        assert got == {k: (v, int(v > 0)) for k, v in expected.items()}
