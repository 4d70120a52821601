"""Corrections that reach the scores, aliased flags, and positions in a total order."""

import datetime

from pyspark.sql import functions as F

from builders import calls_frame, call
from callguard import reports
from callguard.operators.ordering import global_positions
from callguard.plans.run import run_gate
from callguard.plans.scoring import scored_calls


def scored(calls):
    return [tuple(r) for r in calls.select("row_seq", "flag_30DACC", "drift_score").orderBy("row_seq").collect()]


def test_a_flag_column_may_have_the_name_of_the_result(spark):
    raw = calls_frame(spark, [call(1, dacc="1", crt="900"), call(2, customer="200-000-0002", crt="480")])
    expected = scored(scored_calls(raw, "s").calls)
    # 0.30 for the deactivation and 0.15 for the longest duration.
    assert [(a, b, round(c, 9)) for a, b, c in expected] == [(1, 1, 0.45), (2, 0, 0.0)]
    assert scored(scored_calls(raw.withColumnRenamed("dacc30_flag", "flag_30DACC"), "s").calls) == expected


def test_agent_summary_follows_corrected_deactivations(spark, scratch):
    calls_frame(spark, [call(i, customer=f"200-000-000{i}", dacc="0") for i in range(1, 5)]).write.parquet(
        f"{scratch}/interactions.parquet"
    )
    at = datetime.datetime(2026, 2, 1)
    changes = [(1, "INT-1", at, "upsert", None, None, None, "Y", None, "system")]
    spark.createDataFrame(
        changes, "update_id long, interaction_id string, updated_at timestamp, change_type string, callback_flag string, "
        "cleanup_flag string, port_out_flag string, dacc30_flag string, CRT_seconds string, changed_by string"
    ).write.parquet(f"{scratch}/interaction_updates.parquet")
    assert reports.rep_summary_report(spark, scratch).first().dacc30 == 0
    assert reports.rep_summary_after_updates_report(spark, scratch).first().dacc30 == 0.25


def test_positions_count_up_whatever_the_plan_reuses(spark):
    df = spark.range(5000).select(F.hash("id").alias("v"), "id", F.lit(1).alias("one"), F.lit("x").alias("extra"))
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = global_positions(df, [F.col("v"), F.col("id")], {"total": "one"}).orderBy("v", "id").collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [(r.position, r.total) for r in rows] == [(i, i) for i in range(1, 5001)]


def test_gate_writes_its_tables_and_a_second_run_changes_nothing(spark, scratch):
    raw = calls_frame(spark, [call(1), call(2, interaction_id="INT-1"), call(3), call(4, timestamp="junk")])
    for _ in range(2):
        out = run_gate(spark, raw, scratch)
        assert {r.row_seq for r in out.read(spark, "calls_clean").collect()} == {3}
        assert {r.row_seq for r in out.read(spark, "calls_quarantine").collect()} == {1, 2, 4}
        assert out.read(spark, "integrity_flags").where("flag_duplicate_interaction_id").count() == 2
        assert spark.read.json(out.tables["integrity_summary"], multiLine=True).count() == 1
