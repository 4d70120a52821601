"""Reports against independent DuckDB statements over the same tables."""

import duckdb
import pytest

from callguard import duckdb_sql, reports
from compare import diff_rows

TABLES = ("interactions", "interaction_updates", "legacy_interactions", "reps", "ivr_reasons")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.ALL))
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in getattr(reports, f"{name}_report")(spark, data_dir).collect()]
    expected = _duck(data_dir).execute(duckdb_sql.ALL[name]).fetchall()
    problems = diff_rows(got, expected, 1)
    assert not problems, problems[:5]
