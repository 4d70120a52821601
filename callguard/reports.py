"""The registered reports: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder with one Parquet file per table (``interactions.parquet``,
``reps.parquet``, ...). Reports build lazy plans over the whole tables; nothing is
collected. Doubles are rounded to six decimals at this layer only, so results compare
stably across engines; the operators themselves never round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from callguard.config import GateConfig, ScoreConfig, ScrubConfig
from callguard.functions.coerce import (
    clean_label,
    coerce_flag,
    coerce_numeric,
    coerce_timestamp,
    valid_key,
)
from callguard.functions.hashing import salted_hash
from callguard.operators import (
    audits, distributions, evidence, legacy, models, planning, rankings, roster, summaries, timeline, updates, workload,
)
from callguard.operators.port_out_risk import customer_port_out_risk
from callguard.operators.features import CallSchema, add_call_scores, normalize_outcomes
from callguard.operators.gate import (
    ANY_FLAG,
    duplicate_marks,
    duplicate_stats,
    flag_rows,
    flagged_rules,
    quarantine_by_rep,
    integrity_summary as gate_integrity_summary,
    rule_columns,
    top_flag_rates as gate_top_flag_rates,
)
from callguard.operators.privacy import clean_ids as clean_id_columns, scrub_pii as scrub_frame
from callguard.plans.combined import combined_scored
from callguard.plans.corrections import corrected_calls, merge_corrections
from callguard.plans.erasure import erase_customers
from callguard.plans.report import report_table
from callguard.plans.scoring import Scored, score_clean, scored_calls
from callguard.sources.columns import resolve_crt_column, resolve_dacc_column
from callguard.plans.run import run_gate, run_job
from callguard.sources.csv_export import read_call_export
from callguard.sources.sinks import (
    read_csv, read_json_summary, summary_record, write_dropped_columns, write_json_summary,
)
from callguard.sources.tables import materialize, read_table, run_dir

# Salt of the registered reports; their customer and call tokens are keyed to it.
REPORT_SALT = "s"

DEFAULT_GATE = GateConfig()
DEFAULT_SCORE = ScoreConfig()


def round_doubles(df: DataFrame, places: int = 6) -> DataFrame:
    """Round double columns, map values and struct fields of arrays to ``places``."""
    cols = []
    for field in df.schema.fields:
        c, t = F.col(field.name), field.dataType
        if isinstance(t, DoubleType):
            c = F.round(c, places)
        elif isinstance(t, MapType) and isinstance(t.valueType, DoubleType):
            c = F.transform_values(c, lambda _k, v: F.round(v, places))
        elif isinstance(t, ArrayType) and isinstance(t.elementType, StructType):
            fields = t.elementType.fields
            c = F.transform(c, lambda e: F.struct(*[
                (F.round(e[f.name], places) if isinstance(f.dataType, DoubleType) else e[f.name]).alias(f.name)
                for f in fields
            ]))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


# Columns that no summary reads; left out before calls are written for scoring.
UNSCORED_COLUMNS = (
    "ai_call_summary", "rep_memo", "full_transcript", "account_number", "first_name", "last_name",
    "interaction_id_original",
)


def _scored(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> Scored:
    raw = _interactions(spark, data_dir) if raw is None else raw
    return scored_calls(raw.drop(*UNSCORED_COLUMNS), REPORT_SALT, DEFAULT_GATE, DEFAULT_SCORE)


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A frame that several outputs read, written once; each of them reads only its columns."""
    return materialize(df, "shared_input")


def _row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with the rules that need no other row; duplicates are not looked for."""
    return flag_rows(_interactions(spark, data_dir), DEFAULT_GATE, dup_strategy="none")


def _gated(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Every call with its verdicts, after the gate has written its tables to a new run folder."""
    return run_gate(spark, raw, run_dir(spark, "gate"), DEFAULT_GATE).read_flagged(spark)


# --- coercion and cleaning ---------------------------------------------------------

def coerce_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome flag text of every call as 0 or 1."""
    raw = _interactions(spark, data_dir)
    dacc = resolve_dacc_column(raw.columns)
    return raw.select(
        "row_seq",
        *[coerce_flag(c).alias(c) for c in ("callback_flag", "cleanup_flag", "port_out_flag")],
        (coerce_flag(dacc) if dacc else F.lit(0)).alias("flag_30DACC"),
    )


def coerce_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call start text of every call parsed as a wall-clock timestamp."""
    return _interactions(spark, data_dir).select("row_seq", coerce_timestamp("timestamp").alias("ts"))


def coerce_numeric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handling-duration text of every call parsed as a double."""
    raw = _interactions(spark, data_dir)
    return round_doubles(raw.select("row_seq", coerce_numeric(resolve_crt_column(raw.columns)).alias("crt_value")))


def valid_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each call id can serve as a duplicate key."""
    return _interactions(spark, data_dir).select(
        "row_seq", "interaction_id", valid_key("interaction_id").alias("key_valid")
    )


def clean_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent and IVR reason labels, trimmed, missing spellings as UNKNOWN."""
    return _interactions(spark, data_dir).select(
        "row_seq", clean_label("rep_id").alias("rep_id"), clean_label("ivr_reason").alias("ivr_reason")
    )


def _resolved(spark: SparkSession, data_dir: str, resolver, column: str) -> DataFrame:
    rows = []
    for name in ("interactions", "legacy_interactions"):
        rows.append((name, resolver(read_table(spark, data_dir, name).columns)))
    return spark.createDataFrame(rows, f"table_name string, {column} string")


def resolve_dacc_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of each call table holds the 30DACC flag."""
    return _resolved(spark, data_dir, resolve_dacc_column, "dacc_column")


def resolve_crt_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of each call table holds the handling duration."""
    return _resolved(spark, data_dir, resolve_crt_column, "crt_column")


def salted_hash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salted SHA-256 digests of every call's phone and id."""
    return _interactions(spark, data_dir).select(
        "row_seq",
        salted_hash("customer_phone", REPORT_SALT).alias("phone_digest"),
        salted_hash("interaction_id", REPORT_SALT).alias("id_digest"),
    )


def scrub_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with phone and id pseudonymized and identifiers and free text dropped.

    The names of the dropped columns are written to a new run folder.
    """
    scrubbed, dropped = scrub_frame(_interactions(spark, data_dir), ScrubConfig(salt=REPORT_SALT))
    write_dropped_columns(spark, dropped, run_dir(spark, "dropped_columns"))
    return scrubbed


def normalize_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with its parsed time and the four outcome flags as 0/1."""
    raw = _interactions(spark, data_dir)
    out = normalize_outcomes(raw, CallSchema.of(raw.columns))
    return out.select("row_seq", "ts", "callback_flag", "cleanup_flag", "port_out_flag", "flag_30DACC")


# --- the integrity gate ------------------------------------------------------------

def integrity_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with each gate rule's verdict and ``any_flag``."""
    raw = _interactions(spark, data_dir)
    flagged = _gated(spark, raw)
    return flagged.select("row_seq", "interaction_id", *rule_columns(raw.columns, DEFAULT_GATE), ANY_FLAG)


def flag_missing_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a required column is absent from the input schema, on every row."""
    return _row_rules(spark, data_dir).select("row_seq", "flag_missing_required_column")


def flag_missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each required field is null after coercion."""
    flagged = _row_rules(spark, data_dir)
    cols = [f"flag_missing_{c}" for c in DEFAULT_GATE.required_columns if f"flag_missing_{c}" in flagged.columns]
    return flagged.select("row_seq", *cols)


def flag_bad_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each call time fails to parse."""
    return _row_rules(spark, data_dir).select("row_seq", "flag_bad_timestamp_parse")


def flag_nonbinary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each coerced outcome flag is outside 0 and 1."""
    flagged = _row_rules(spark, data_dir)
    return flagged.select("row_seq", *[f"flag_nonbinary_{c}" for c in DEFAULT_GATE.binary_columns])


def flag_crt_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each duration is missing, or outside the allowed range."""
    return _row_rules(spark, data_dir).select("row_seq", "flag_missing_crt", "flag_crt_out_of_range")


def quarantine_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call marked clean or quarantined, with its coerced values."""
    flagged = _gated(spark, _interactions(spark, data_dir))
    return round_doubles(flagged.select(
        "row_seq",
        F.when(F.col(ANY_FLAG), F.lit("quarantined")).otherwise(F.lit("clean")).alias("status"),
        "ts", "callback_flag", "cleanup_flag", "port_out_flag", "crt_value",
    ))


def integrity_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate totals, rates per rule and duplicate statistics; one row."""
    raw = _interactions(spark, data_dir)
    return round_doubles(gate_integrity_summary(_gated(spark, raw), raw, DEFAULT_GATE))


def top_flag_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten gate rules with the highest rates."""
    raw = _interactions(spark, data_dir)
    flagged = flag_rows(raw, DEFAULT_GATE)
    summary = gate_integrity_summary(flagged, raw, DEFAULT_GATE)
    return round_doubles(gate_top_flag_rates(summary, flagged_rules(flagged, DEFAULT_GATE)))


def _dedupe(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    cfg = GateConfig(dupe_policy=policy)
    raw = _interactions(spark, data_dir)
    marks = materialize(duplicate_marks(raw, cfg), "duplicate_marks").withColumn("_dup", F.lit(True))
    flag = F.coalesce("_dup", F.lit(False)).alias("flag_duplicate_interaction_id")
    return raw.select("row_seq").join(marks, "row_seq", "left").select("row_seq", flag)


def dedupe_quarantine_all_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose usable id occurs more than once."""
    return _dedupe(spark, data_dir, "quarantine_all")


def dedupe_keep_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of a repeated id other than the earliest call."""
    return _dedupe(spark, data_dir, "keep_first")


def dedupe_keep_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of a repeated id other than the latest call."""
    return _dedupe(spark, data_dir, "keep_latest")


def duplicate_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated ids and the rows they involve."""
    return duplicate_stats(_interactions(spark, data_dir), DEFAULT_GATE)


# Tables the CSV run writes, as the CSV sink lists them.
CSV_SINK_TABLES = (
    "calls_clean", "calls_quarantine", "integrity_flags", "calls_scrubbed", "calls_scored_cleaned",
    "rep_summary", "ivr_summary", "customer_repeat_summary",
)


# --- scoring -----------------------------------------------------------------------

SCORED_REPORT_COLUMNS = (
    "row_seq", "interaction_id", "customer_phone", "rep_id", "ivr_reason", "ts",
    "callback_flag", "cleanup_flag", "port_out_flag", "flag_30DACC",
    "repeat_count_in_window", "is_repeat_contact", "final_disposition",
    "crt_value", "crt_risk", "drift_score", "ai_call_summary", "interaction_id_original",
)


def trust_signal_run(spark: SparkSession, raw: DataFrame, salt: str = REPORT_SALT) -> DataFrame:
    """Run the whole job on ``raw`` into a new run folder; the scored calls it wrote."""
    out = run_job(spark, raw, run_dir(spark, "run"), salt, DEFAULT_GATE, DEFAULT_SCORE)
    scored = out.read(spark, "calls_scored_cleaned")
    return round_doubles(scored.select(*[c for c in SCORED_REPORT_COLUMNS if c in scored.columns]))


def trust_signal_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean call, pseudonymized, with features and scores, after the whole job
    has written its gate outputs, scrubbed and scored calls, summaries and report."""
    return trust_signal_run(spark, _interactions(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls with the scores that need no other call; repeat contacts are not counted."""
    clean = flag_rows(_interactions(spark, data_dir).drop(*UNSCORED_COLUMNS), DEFAULT_GATE).where(~F.col(ANY_FLAG))
    return add_call_scores(clean, True, DEFAULT_SCORE)


def final_disposition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean call's highest-priority outcome label."""
    return _labelled(spark, data_dir).select("row_seq", "final_disposition")


def crt_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean call's duration scaled to a 0-1 risk."""
    return round_doubles(_labelled(spark, data_dir).select("row_seq", "crt_value", "crt_risk"))


def drift_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean call's weighted risk score."""
    return round_doubles(_scored(spark, data_dir).calls.select("row_seq", "drift_score"))


def drift_score_of(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Each clean call's duration, its risk and drift score for any call export; a
    source without a duration column gets the four-signal weights."""
    return round_doubles(_scored(spark, "", raw).calls.select("row_seq", "crt_value", "crt_risk", "drift_score"))


def repeat_contacts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean call's count of the customer's earlier calls within 72 hours."""
    return _scored(spark, data_dir).calls.select("row_seq", "repeat_count_in_window", "is_repeat_contact")


# --- summaries ---------------------------------------------------------------------

def rep_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent outcome rates, drift and trust score."""
    s = _scored(spark, data_dir)
    return round_doubles(summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE))


def rep_summary_of(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Per-agent summary of any call export; without a duration column the CRT
    statistics are left out and trust uses the four-signal weights."""
    s = _scored(spark, "", raw)
    return round_doubles(summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE))


def ivr_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-IVR-reason outcome rates, drift and duration statistics."""
    s = _scored(spark, data_dir)
    return round_doubles(summaries.ivr_summary(s.calls, s.has_crt, DEFAULT_SCORE))


def customer_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer calls, outcomes and time span."""
    return round_doubles(summaries.customer_summary(_scored(spark, data_dir).calls))


def crt_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per agent and per IVR reason."""
    return round_doubles(summaries.crt_stats(_scored(spark, data_dir).calls, DEFAULT_SCORE))


def overall_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline rates, mean drift and duration statistics over all clean calls."""
    return round_doubles(summaries.overall_kpis(_scored(spark, data_dir).calls, DEFAULT_SCORE))


def drift_concentration_calls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total drift in the riskiest tenth of calls."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(distributions.drift_concentration_calls(calls, DEFAULT_SCORE.top_frac))


def drift_concentration_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total drift in the riskiest tenth of customers."""
    customers = summaries.customer_summary(_scored(spark, data_dir).calls)
    return round_doubles(distributions.drift_concentration_customers(customers, DEFAULT_SCORE.top_frac))


def customer_pareto_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of calls held by the busiest customers."""
    customers = summaries.customer_summary(_scored(spark, data_dir).calls)
    return round_doubles(distributions.customer_pareto(customers))


def score_histograms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of drift scores and durations."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(distributions.score_histograms(calls, DEFAULT_SCORE.drift_bins, DEFAULT_SCORE.crt_bins))


def _rep_metrics(has_crt: bool, with_trust: bool) -> list[str]:
    metrics = ["calls", "cbr", "cds", "dacc30", "por", "repeat_rate", "drift_score_avg"]
    if has_crt:
        metrics += list(summaries.CRT_COLUMNS)
    if with_trust:
        metrics.append("trust_score")
    return metrics


def rep_corr_signals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between agent-level signals, without trust."""
    s = _scored(spark, data_dir)
    reps = summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE)
    return round_doubles(distributions.correlation_matrix(reps, _rep_metrics(s.has_crt, False)))


def rep_corr_with_trust_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between agent-level signals, with trust."""
    s = _scored(spark, data_dir)
    reps = summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE)
    return round_doubles(distributions.correlation_matrix(reps, _rep_metrics(s.has_crt, True)))


def rep_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many agents there are and how many can be ranked."""
    s = _scored(spark, data_dir)
    reps = summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE)
    return rankings.rep_coverage(reps, DEFAULT_SCORE.min_calls_for_rank)


def top_ivr_by_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five IVR reasons with the highest mean drift."""
    s = _scored(spark, data_dir)
    return round_doubles(rankings.top_ivr_by_drift(summaries.ivr_summary(s.calls, s.has_crt, DEFAULT_SCORE)))


def top_reps_by_trust_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most trusted agents among those with enough calls."""
    s = _scored(spark, data_dir)
    reps = _materialized(spark, summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE))
    return round_doubles(rankings.top_reps_by_trust(reps, DEFAULT_SCORE.min_calls_for_rank))


def leaderboards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 agents by trust and top 15 reasons by drift."""
    s = _scored(spark, data_dir)
    reps = _materialized(spark, summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE))
    ivrs = _materialized(spark, summaries.ivr_summary(s.calls, s.has_crt, DEFAULT_SCORE))
    return round_doubles(rankings.leaderboards(reps, ivrs))


def volume_vs_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call volume against score for every agent and IVR reason."""
    s = _scored(spark, data_dir)
    reps = _materialized(spark, summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE))
    ivrs = _materialized(spark, summaries.ivr_summary(s.calls, s.has_crt, DEFAULT_SCORE))
    return round_doubles(rankings.volume_vs_score(reps, ivrs))


# --- roster, timeline and approximate views ----------------------------------------

def _reps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reps")


def team_site_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent outcomes rolled up to team and site."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(roster.team_site_summary(calls, _reps(spark, data_dir)))


def supervisor_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent trust inputs aggregated under each supervisor."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(roster.supervisor_rollup(calls, _reps(spark, data_dir)))


def ivr_category_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """IVR reason outcomes rolled up to reason category."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(roster.ivr_category_summary(calls, read_table(spark, data_dir, "ivr_reasons")))


def unrostered_reps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent ids on clean calls that the roster does not know."""
    return roster.unrostered_reps(_scored(spark, data_dir).calls, _reps(spark, data_dir))


def rep_occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and day: how much scheduled time goes into calls, and handling outside shifts."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(workload.rep_occupancy(calls, read_table(spark, data_dir, "rep_shifts")))


def site_staffing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hour: scheduled agents against calls in progress."""
    calls = _scored(spark, data_dir).calls
    shifts = read_table(spark, data_dir, "rep_shifts")
    return round_doubles(workload.site_staffing(calls, shifts, _reps(spark, data_dir)))


def masked_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites and weeks whose callback rate looks stable while drift rises."""
    return round_doubles(audits.masked_drift(_scored(spark, data_dir).calls, _reps(spark, data_dir)))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that landed more than a day after they happened."""
    return round_doubles(timeline.late_arrivals(_interactions(spark, data_dir)))


def daily_rep_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rates and mean drift per agent and call day."""
    return round_doubles(timeline.daily_rep_kpis(_scored(spark, data_dir).calls))


def contact_episodes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's calls grouped into episodes split by gaps over 72 hours."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(timeline.contact_episodes(
        calls, DEFAULT_SCORE.repeat_window_hours, DEFAULT_SCORE.repeat_bucket_hours))


def duplicate_conflicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated call ids: exact resends versus conflicting records."""
    return timeline.duplicate_conflicts(_interactions(spark, data_dir))


def rep_crt_p90_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th-percentile duration per agent from mergeable sketches."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(calls.groupBy("rep_id").agg(
        summaries.calls_count(calls).alias("calls"),
        F.percentile_approx("crt_value", 0.9, 10000).cast("double").alias("crt_p90_approx"),
    ))


def distinct_customers_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per agent and per IVR reason (HyperLogLog++)."""
    calls = _scored(spark, data_dir).calls
    parts = [
        calls.groupBy(F.col(key).alias("group_value")).agg(
            F.approx_count_distinct("customer_phone", 0.01).alias("customers_approx")
        ).select(F.lit(kind).alias("group_type"), "group_value", "customers_approx")
        for kind, key in (("rep", "rep_id"), ("ivr", "ivr_reason"))
    ]
    return parts[0].unionByName(parts[1])


def drift_quantiles_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of drift and duration over all clean calls."""
    calls = _scored(spark, data_dir).calls
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return round_doubles(distributions.approx_quantiles(
        calls, {"drift": "drift_score", "crt": "crt_value"}, probs))


def port_out_propensity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls scored with a port-out model learned from the other calls."""
    scores, _quality = models.port_out_propensity(_scored(spark, data_dir).calls)
    return round_doubles(scores)


def customer_port_out_risk_report(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-01") -> DataFrame:
    """Every customer's chance of porting out in the 30 days from the cut-off.

    Later calls are left out before the gate, so that their copies can't reject earlier ones.
    """
    raw = _interactions(spark, data_dir).drop(*UNSCORED_COLUMNS)
    known = raw.where(coerce_timestamp("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    clean = flag_rows(known, DEFAULT_GATE).filter(~F.col(ANY_FLAG))
    return round_doubles(customer_port_out_risk(clean, read_table(spark, data_dir, "account_history"), cutoff, REPORT_SALT))


def rep_peer_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents clustered into peer groups by outcome profile, with trust inside each group."""
    s = _scored(spark, data_dir)
    reps = _materialized(spark, summaries.rep_summary(s.calls, s.has_crt, DEFAULT_SCORE))
    return round_doubles(models.rep_peer_groups(reps))


# --- corrections and legacy exports ------------------------------------------------

def _clean_coerced(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = _interactions(spark, data_dir)
    flagged = flag_rows(raw, DEFAULT_GATE)
    clean = flagged.filter(~F.col(ANY_FLAG)).withColumn("flag_30DACC", coerce_flag("dacc30_flag"))
    return raw, clean


def apply_interaction_updates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls after late corrections are merged into the stored table of a new gate run."""
    out = run_gate(spark, _interactions(spark, data_dir), run_dir(spark, "corrected"), DEFAULT_GATE)
    merge_corrections(out, read_table(spark, data_dir, "interaction_updates"))
    return round_doubles(corrected_calls(out).select(
        "row_seq", "interaction_id", "callback_flag", "cleanup_flag", "port_out_flag", "flag_30DACC",
        "crt_value", "last_update_id",
    ))


def customer_erasure(spark: SparkSession, raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Run the whole job on ``raw``, then erase the customers in ``requests``: rows per table before and after."""
    out = run_job(spark, raw, run_dir(spark, "erasure"), REPORT_SALT, DEFAULT_GATE, DEFAULT_SCORE)
    return erase_customers(out, requests, REPORT_SALT, DEFAULT_SCORE)


def orphan_updates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that match no clean call, with the reason."""
    raw, clean = _clean_coerced(spark, data_dir)
    return updates.orphan_updates(read_table(spark, data_dir, "interaction_updates"), clean, raw)


def _scored_after_updates(raw: DataFrame, changes: DataFrame) -> Scored:
    """Calls gated, corrected and then scored, from these calls and corrections alone."""
    flagged = flag_rows(raw.drop(*UNSCORED_COLUMNS), DEFAULT_GATE)
    clean = flagged.filter(~F.col(ANY_FLAG)).withColumn("flag_30DACC", coerce_flag("dacc30_flag"))
    return score_clean(updates.apply_updates(clean, changes), CallSchema.of(raw.columns),
                       ScrubConfig(salt=REPORT_SALT), DEFAULT_SCORE, DEFAULT_GATE)


def rep_summary_after_updates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent summary recomputed after corrections are merged into the clean calls."""
    scored = _scored_after_updates(_interactions(spark, data_dir), read_table(spark, data_dir, "interaction_updates"))
    return round_doubles(summaries.rep_summary(scored.calls, scored.has_crt, DEFAULT_SCORE))


def restated_trust_report(spark: SparkSession, data_dir: str,
                          months: tuple[str, ...] = ("2026-01-01", "2026-02-01", "2026-03-01")) -> DataFrame:
    """Agents' trust per month as known at month end, against the figure with all later rows."""
    raw, changes = _interactions(spark, data_dir), read_table(spark, data_dir, "interaction_updates")
    first_days = F.array(*[F.lit(m).cast("date") for m in months])
    restated = audits.monthly_trust(_scored_after_updates(raw, changes).calls)
    published = []
    for month in months:
        closed = F.add_months(F.lit(month).cast("date"), 1).cast("timestamp_ntz")
        known = _scored_after_updates(
            raw.where(F.col("received_at").cast("timestamp_ntz") < closed),
            changes.where(F.col("updated_at").cast("timestamp_ntz") < closed),
        )
        published.append(audits.monthly_trust(known.calls).where(F.col("month") == F.lit(month).cast("date")))
    return round_doubles(audits.restated_trust(
        reduce(DataFrame.unionByName, published), restated.where(F.array_contains(first_days, F.col("month")))))


def resolution_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: calls logged as resolved, and how many were contradicted later."""
    _raw, clean = _clean_coerced(spark, data_dir)
    return round_doubles(audits.resolution_audit(clean, read_table(spark, data_dir, "interaction_updates")))


def legacy_harmonize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy export in the standard call schema."""
    return round_doubles(legacy.harmonize(read_table(spark, data_dir, "legacy_interactions")))


def combined_sources_rep_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent summary over current and legacy exports, gated and scored together."""
    scored = combined_scored(_interactions(spark, data_dir), read_table(spark, data_dir, "legacy_interactions"),
                             REPORT_SALT, DEFAULT_GATE, DEFAULT_SCORE)
    return round_doubles(summaries.rep_summary(scored, True, DEFAULT_SCORE))


def csv_source(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a raw CSV export: trimmed header names, missing-value tokens as null."""
    return read_call_export(spark, path, {"row_seq": "bigint"})


def csv_ingest_gate(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV export (one file or a folder of files) and gate it."""
    raw = read_call_export(spark, path, {"row_seq": "bigint"})
    return flag_rows(raw, DEFAULT_GATE).select("row_seq", "interaction_id", ANY_FLAG)


def plain_export_run(spark: SparkSession, path: str,
                     layouts: tuple[str, ...] = ("MM/dd/yyyy HH:mm",)) -> DataFrame:
    """Run the whole job on a CSV export that has no sequence column and mixes time layouts.

    One row per record: its position in the export, the texts as read, the parsed time, the
    gate's verdict, and the drift score of clean records.
    """
    gate = GateConfig(dupe_policy="keep_first", order_col="row_seq", time_layouts=layouts)
    raw = read_call_export(spark, path, number_as="row_seq")
    out = run_job(spark, raw, run_dir(spark, "plain_export"), REPORT_SALT, gate, DEFAULT_SCORE, input_files=[path])
    scores = out.read(spark, "calls_scored_cleaned").select(F.col("row_seq").alias("position"), "drift_score")
    records = out.read_flagged(spark).select(
        F.col("row_seq").alias("position"), "interaction_id", F.col("timestamp").alias("raw_timestamp"), "ts", ANY_FLAG)
    return round_doubles(records.join(scores, "position", "left"))


def csv_sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with CSV outputs; rows and header of every table read back."""
    out = run_job(spark, _interactions(spark, data_dir), run_dir(spark, "csv"), REPORT_SALT,
                  DEFAULT_GATE, DEFAULT_SCORE, fmt="csv")
    parts = []
    for name in CSV_SINK_TABLES:
        back = read_csv(spark, out.tables[name])
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(",".join(back.columns)).alias("columns")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def json_summary_sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gate summary as one JSON record and read it back, without run time."""
    raw = _interactions(spark, data_dir)
    record = summary_record(gate_integrity_summary(flag_rows(raw, DEFAULT_GATE), raw, DEFAULT_GATE), DEFAULT_GATE)
    path = run_dir(spark, "summary")
    write_json_summary(record, path)
    back = read_json_summary(spark, path, record)
    return round_doubles(back.select(
        "rows_total", "rows_flagged", "rows_clean", "quarantine_rate", "top_flag_rates", "all_flag_rates",
        "dupe_policy"))


def report_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report's numbers as one long table."""
    s = _scored(spark, data_dir)
    return round_doubles(report_table(_materialized(spark, s.calls), s.has_crt, DEFAULT_SCORE))


# --- trends and audits -------------------------------------------------------------

def rep_weekly_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and ISO week: trust inputs, trust, and the change on the week before."""
    s = _scored(spark, data_dir)
    return round_doubles(timeline.rep_weekly_trend(s.calls, s.has_crt))


def reason_transition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of IVR reasons of consecutive calls within one contact episode, with counts."""
    calls = _scored(spark, data_dir).calls
    return round_doubles(timeline.reason_transitions(
        calls, DEFAULT_SCORE.repeat_window_hours, DEFAULT_SCORE.repeat_bucket_hours))


def update_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction source: changes applied, resent, orphaned and the values they changed."""
    _raw, clean = _clean_coerced(spark, data_dir)
    return updates.update_audit(read_table(spark, data_dir, "interaction_updates"), clean)


def quarantine_by_rep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate verdicts per agent and call day, with the agent's team and site."""
    raw = _interactions(spark, data_dir)
    flagged = flag_rows(raw, DEFAULT_GATE)
    rules = rule_columns(raw.columns, DEFAULT_GATE)
    return round_doubles(quarantine_by_rep(flagged, rules, _reps(spark, data_dir)))


def rep_case_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: mean drift against the drift its IVR reason mix predicts."""
    return round_doubles(summaries.rep_case_mix(_scored(spark, data_dir).calls))


def trust_certainty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents' trust scores with the ranks that chance leaves open."""
    return round_doubles(evidence.trust_certainty(_scored(spark, data_dir).calls, DEFAULT_SCORE.min_calls_for_rank), 9)


def signal_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each outcome signal, and the drift score, foretells a port-out within 30 days."""
    return round_doubles(evidence.signal_validity(_scored(spark, data_dir).calls), 9)


def reidentification_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers a few known details of one call would single out."""
    return round_doubles(evidence.reidentification_risk(_scored(spark, data_dir).calls), 9)


def plan_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers gained and lost by plan in each month of the first quarter, and the fees lost."""
    _raw, clean = _clean_coerced(spark, data_dir)
    return round_doubles(planning.plan_churn(
        clean, read_table(spark, data_dir, "account_history"), ["2026-01-01", "2026-02-01", "2026-03-01"]))


def call_volume_forecast_report(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-18") -> DataFrame:
    """Calls that each site can expect per hour in the two weeks from the cut-off, from what had arrived by then."""
    known = _interactions(spark, data_dir).where(F.col("received_at").cast("timestamp_ntz") < F.lit(cutoff).cast("timestamp_ntz"))
    return planning.call_volume_forecast(_scored(spark, data_dir, known).calls, _reps(spark, data_dir), cutoff)
