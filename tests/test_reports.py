"""Every report runs on the smallest tables and keeps its promised shape."""

import inspect

import pytest
from pyspark.sql import functions as F

from callguard import reports

NAMES = sorted(n[: -len("_report")] for n, f in inspect.getmembers(reports, inspect.isfunction)
               if n.endswith("_report"))


@pytest.mark.parametrize("name", NAMES)
def test_report_runs(spark, data_root, name):
    df = getattr(reports, f"{name}_report")(spark, f"{data_root}/sf0.001")
    assert df.columns
    df.count()


def test_scores_follow_the_weights(spark, data_root):
    calls = reports._scored(spark, f"{data_root}/sf0.01").calls
    expected = (0.30 * F.col("flag_30DACC") + 0.20 * F.col("cleanup_flag") + 0.20 * F.col("port_out_flag")
                + 0.15 * F.col("is_repeat_contact") + 0.15 * F.col("crt_risk"))
    assert calls.filter(F.abs(F.col("drift_score") - expected) > 1e-9).count() == 0
    assert calls.filter((F.col("crt_risk") < 0) | (F.col("crt_risk") > 1)).count() == 0


def test_no_duration_variant(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/interactions.parquet").drop("CRT_seconds")
    scores = reports.drift_score_of(spark, raw)
    expected = (0.35 * F.col("flag_30DACC") + 0.25 * F.col("cleanup_flag") + 0.20 * F.col("port_out_flag")
                + 0.20 * F.col("is_repeat_contact"))
    calls = reports._scored(spark, "", raw).calls
    assert calls.filter(F.abs(F.col("drift_score") - expected) > 1e-9).count() == 0
    assert scores.filter(F.col("crt_value").isNotNull() | (F.col("crt_risk") != 0)).count() == 0
    reps = reports.rep_summary_of(spark, raw)
    assert "crt_avg" not in reps.columns
    trust = 1 - (0.30 * F.col("dacc30") + 0.25 * F.col("cds") + 0.25 * F.col("por") + 0.20 * F.col("repeat_rate"))
    assert reps.filter(F.abs(F.col("trust_score") - trust) > 1e-5).count() == 0
