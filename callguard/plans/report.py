"""The summary report's numbers as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callguard.config import ScoreConfig
from callguard.operators import distributions, rankings, summaries

REPORT_SCHEMA = "section string, position int, entity string, metric string, value double"


def _rows(df: DataFrame, section: str, position, entity, metrics: list[str]) -> DataFrame:
    pos = position if not isinstance(position, int) else F.lit(position)
    ent = entity if entity is not None else F.lit(None).cast("string")
    return df.select(
        F.lit(section).alias("section"),
        pos.cast("int").alias("position"),
        ent.cast("string").alias("entity"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
    )


def report_table(scored: DataFrame, has_crt: bool, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Overall KPIs, drift concentration, agent coverage, top reasons and top agents.

    ``(section, position, entity, metric, value)``; position 0 and a null entity for
    whole-table numbers. Sections whose source column is absent are left out, as are
    duration KPIs without a duration column.
    """
    kpis = summaries.overall_kpis(scored, cfg)
    kpi_metrics = [c for c in kpis.columns if has_crt or c not in summaries.CRT_COLUMNS]
    parts = [_rows(kpis, "kpis", 0, None, kpi_metrics)]
    calls_share = distributions.drift_concentration_calls(scored, cfg.top_frac).select(
        F.col("share").alias("drift_share_top_calls"))
    customers = summaries.customer_summary(scored)
    cust_share = distributions.drift_concentration_customers(customers, cfg.top_frac).select(
        F.col("share").alias("drift_share_top_customers"))
    # Both sides are one-row aggregates.
    parts.append(_rows(calls_share.crossJoin(cust_share), "concentration", 0, None,
                       ["drift_share_top_calls", "drift_share_top_customers"]))
    if "rep_id" in scored.columns:
        reps = summaries.rep_summary(scored, has_crt, cfg)
        parts.append(_rows(rankings.rep_coverage(reps, cfg.min_calls_for_rank), "coverage", 0, None,
                           ["reps_total", "reps_eligible"]))
        top = rankings.top_reps_by_trust(reps, cfg.min_calls_for_rank)
        parts.append(_rows(top, "top_reps", F.col("position"), F.col("rep_id"), ["calls", "trust_score"]))
    if "ivr_reason" in scored.columns:
        ivrs = summaries.ivr_summary(scored, has_crt, cfg)
        top = rankings.top_ivr_by_drift(ivrs)
        parts.append(_rows(top, "top_ivr", F.col("position"), F.col("ivr_reason"), ["calls", "drift_score_avg"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
