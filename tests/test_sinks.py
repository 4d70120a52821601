"""CSV and JSON outputs read back to what was written."""
from callguard.config import GateConfig
from callguard.operators.gate import flag_rows, integrity_summary
from callguard.sources.csv_export import read_call_export


def test_export_reader_maps_missing_tokens(spark, scratch):
    path = f"{scratch}/export.csv"
    # A made-up export with a padded header, a multi-line quoted field and missing tokens.
    text = (
        ' row_seq , interaction_id ,timestamp, note \n'
        '1,INT-1,2026-01-01 10:00:00,"two\nlines"\n'
        '2,NA,#N/A,  kept  \n'
        '3,,NULL,-1.#QNAN\n'
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_call_export(spark, path, {"row_seq": "bigint"})
    assert df.columns == ["row_seq", "interaction_id", "timestamp", "note"]
    got = {r.row_seq: (r.interaction_id, r.timestamp, r.note) for r in df.collect()}
    assert got == {1: ("INT-1", "2026-01-01 10:00:00", "two\nlines"), 2: (None, None, "  kept  "),
                   3: (None, None, None)}
