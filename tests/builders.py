"""Small call exports built inside the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime

CALL_COLUMNS = (
    "row_seq", "interaction_id", "timestamp", "rep_id", "customer_phone", "account_number",
    "first_name", "last_name", "ivr_reason", "callback_flag", "cleanup_flag", "port_out_flag",
    "dacc30_flag", "CRT_seconds", "ai_call_summary", "rep_memo", "full_transcript",
    "interaction_id_original", "received_at",
)
CALL_SCHEMA = ", ".join(
    f"{c} bigint" if c == "row_seq" else f"{c} timestamp" if c == "received_at" else f"`{c}` string"
    for c in CALL_COLUMNS
)


def call(row_seq, interaction_id=None, timestamp="2026-01-10 10:00:00", customer="200-000-0001",
         rep="REP101", ivr="Billing", callback="0", cleanup="0", port_out="0", dacc="0", crt="600",
         received=None, **extra):
    """One raw call row; ``interaction_id`` defaults to ``INT-<row_seq>``."""
    values = {
        "row_seq": row_seq,
        "interaction_id": f"INT-{row_seq}" if interaction_id is None else interaction_id,
        "timestamp": timestamp, "rep_id": rep, "customer_phone": customer,
        "account_number": "ACC-0", "first_name": "Ann", "last_name": "Example",
        "ivr_reason": ivr, "callback_flag": callback, "cleanup_flag": cleanup,
        "port_out_flag": port_out, "dacc30_flag": dacc, "CRT_seconds": crt,
        "ai_call_summary": "summary", "rep_memo": "memo", "full_transcript": "Agent: hi\nCustomer: hi",
        "interaction_id_original": None,
        "received_at": received or datetime.datetime(2026, 1, 10, 12, 0),
    }
    values.update(extra)
    return tuple(values[c] for c in CALL_COLUMNS)


def calls_frame(spark, rows):
    return spark.createDataFrame(rows, CALL_SCHEMA)
