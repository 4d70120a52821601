"""Group summaries of scored calls: agents, IVR reasons, customers and the whole table.

Every summary is one ``groupBy().agg()``; Spark combines partial aggregates map-side,
so a hot agent or customer adds one row per input partition to the exchange. The exact
90th percentile keeps one counter per distinct duration in a group; durations pass the
gate only inside [0, 21600] s, which bounds that state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callguard.config import TRUST_WEIGHTS_NO_CRT, TRUST_WEIGHTS_WITH_CRT, ScoreConfig
from callguard.functions.scoring import weighted_signal

RATE_COLUMNS = ("cbr", "cds", "dacc30", "por", "repeat_rate", "drift_score_avg")
CRT_COLUMNS = ("crt_avg", "crt_p90", "crt_over_rate", "crt_risk_avg")


def calls_count(df: DataFrame) -> Column:
    """Calls are non-null call ids, or non-null times when there is no id column."""
    return F.count("interaction_id" if "interaction_id" in df.columns else "ts")


def crt_aggregate_exprs(crt_over: float) -> dict[str, Column]:
    """Mean, 90th percentile (linear interpolation), over-threshold rate, mean risk."""
    return {
        "crt_avg": F.avg("crt_value"),
        "crt_p90": F.percentile("crt_value", F.lit(0.9)),
        "crt_over_rate": F.avg(F.when(F.col("crt_value") > F.lit(float(crt_over)), 1.0).otherwise(0.0)),
        "crt_risk_avg": F.avg("crt_risk"),
    }


def crt_aggregates(crt_over: float) -> list[Column]:
    return [expr.alias(name) for name, expr in crt_aggregate_exprs(crt_over).items()]


def rate_aggregates() -> list[Column]:
    return [
        F.avg("callback_flag").alias("cbr"),
        F.avg("cleanup_flag").alias("cds"),
        F.avg("flag_30DACC").alias("dacc30"),
        F.avg("port_out_flag").alias("por"),
        F.avg("is_repeat_contact").alias("repeat_rate"),
        F.avg("drift_score").alias("drift_score_avg"),
    ]


def group_measures(df: DataFrame, keys: list[str], has_crt: bool, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Calls, outcome rates, mean drift and (with durations) the duration statistics."""
    aggs = [calls_count(df).alias("calls")] + rate_aggregates()
    if has_crt:
        aggs += crt_aggregates(cfg.crt_over)
    return df.groupBy(*keys).agg(*aggs)


def trust_score(has_crt: bool) -> Column:
    """1 minus the weighted mean signals of a group."""
    w = TRUST_WEIGHTS_WITH_CRT if has_crt else TRUST_WEIGHTS_NO_CRT
    return F.lit(1.0) - weighted_signal(w, "dacc30", "cds", "por", "repeat_rate",
                                        "crt_risk_avg" if has_crt else None)


def _empty_like(df: DataFrame, key: str, has_crt: bool, with_trust: bool) -> DataFrame:
    cols = [f"{key} string", "calls bigint"] + [f"{c} double" for c in RATE_COLUMNS]
    if has_crt:
        cols += [f"{c} double" for c in CRT_COLUMNS]
    if with_trust:
        cols.append("trust_score double")
    return df.sparkSession.createDataFrame([], ", ".join(cols))


def rep_summary(scored: DataFrame, has_crt: bool, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Per-agent measures and trust score, best trust first."""
    if "rep_id" not in scored.columns:
        return _empty_like(scored, "rep_id", has_crt, True)
    out = group_measures(scored, ["rep_id"], has_crt, cfg).withColumn("trust_score", trust_score(has_crt))
    return out.orderBy(F.col("trust_score").desc(), F.col("calls").desc(), F.col("rep_id").asc())


def ivr_summary(scored: DataFrame, has_crt: bool, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Per-IVR-reason measures, highest mean drift first."""
    if "ivr_reason" not in scored.columns:
        return _empty_like(scored, "ivr_reason", has_crt, False)
    out = group_measures(scored, ["ivr_reason"], has_crt, cfg)
    return out.orderBy(F.col("drift_score_avg").desc(), F.col("calls").desc(), F.col("ivr_reason").asc())


def customer_summary(scored: DataFrame) -> DataFrame:
    """Per-customer calls, any-outcome flags, mean drift and first and last call."""
    out = scored.groupBy("customer_phone").agg(
        calls_count(scored).alias("calls"),
        F.max("port_out_flag").cast("int").alias("any_port_out"),
        F.max("flag_30DACC").cast("int").alias("any_30dacc"),
        F.max("cleanup_flag").cast("int").alias("any_cleanup"),
        F.max("callback_flag").cast("int").alias("any_callback"),
        F.avg("drift_score").alias("avg_drift"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return out.orderBy(F.col("calls").desc(), F.col("avg_drift").desc(), F.col("customer_phone").asc())


def crt_stats(scored: DataFrame, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Duration statistics per agent and per IVR reason, in one long table."""
    parts = []
    for group_type, key in (("rep", "rep_id"), ("ivr", "ivr_reason")):
        if key in scored.columns:
            parts.append(
                scored.groupBy(F.col(key).alias("group_value"))
                .agg(*crt_aggregates(cfg.crt_over))
                .select(F.lit(group_type).alias("group_type"), "group_value", *CRT_COLUMNS)
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overall_kpis(scored: DataFrame, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Headline rates and duration statistics over all scored calls; one row.

    The duration columns are null when no call has a duration.
    """
    has_values = F.count("crt_value") > 0
    crt = [F.when(has_values, agg) for agg in crt_aggregate_exprs(cfg.crt_over).values()]
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("callback_flag").alias("callback_rate"),
        F.avg("cleanup_flag").alias("cleanup_rate"),
        F.avg("flag_30DACC").alias("dacc30_rate"),
        F.avg("port_out_flag").alias("port_out_rate"),
        F.avg("is_repeat_contact").alias("repeat_rate"),
        F.avg("drift_score").alias("drift_avg"),
        *[c.alias(name) for c, name in zip(crt, CRT_COLUMNS)],
    )


def rep_case_mix(scored: DataFrame) -> DataFrame:
    """Per agent: mean drift, the mean drift its mix of IVR reasons would predict, and
    the gap between them.

    A call's expected drift is the mean drift of all calls with its reason, so an agent
    who takes mostly hard reasons is expected to drift more. ``drift_vs_mix`` is the
    observed minus the expected mean: positive when the agent drifts more than the case
    mix explains. Calls are aggregated per agent and reason first; the reason means
    come from that table, and the join is between the two aggregates, never per call.
    """
    cells = scored.groupBy("rep_id", "ivr_reason").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("drift_score").alias("_s"))
    reasons = cells.groupBy("ivr_reason").agg((F.sum("_s") / F.sum("_n")).alias("_mean"))
    joined = cells.join(reasons, cells["ivr_reason"].eqNullSafe(reasons["ivr_reason"]))
    out = joined.groupBy("rep_id").agg(
        F.sum("_n").alias("calls"),
        F.count(F.lit(1)).alias("reasons"),
        (F.sum("_s") / F.sum("_n")).alias("drift_avg"),
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("expected_drift_avg"),
    )
    out = out.withColumn("drift_vs_mix", F.col("drift_avg") - F.col("expected_drift_avg"))
    return out.orderBy(F.col("drift_vs_mix").desc(), F.col("calls").desc(), F.col("rep_id").asc())
