"""The scoring chain from gated clean rows to scored calls, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from callguard.config import GateConfig, ScoreConfig, ScrubConfig
from callguard.operators.features import (
    CallSchema,
    add_crt_value,
    add_scores,
    normalize_outcomes,
    repeat_contacts,
)
from callguard.operators.gate import flag_rows, split_rows
from callguard.operators.privacy import clean_ids, scrub_pii
from callguard.sources.tables import materialize

# Columns of a scored call, in order; surviving input columns follow them.
SCORED_COLUMNS = (
    "row_seq", "interaction_id", "customer_phone", "rep_id", "ivr_reason", "ts",
    "callback_flag", "cleanup_flag", "port_out_flag", "flag_30DACC",
    "repeat_count_in_window", "is_repeat_contact", "final_disposition",
    "crt_value", "crt_risk", "drift_score",
)


@dataclass
class Scored:
    """Scored calls with what later steps need to know about the input."""

    calls: DataFrame
    schema: CallSchema
    dropped: list[str]

    @property
    def has_crt(self) -> bool:
        return self.schema.has_crt


def prepare_clean(clean: DataFrame, schema: CallSchema, scrub: ScrubConfig,
                  gate: GateConfig = GateConfig()) -> tuple[DataFrame, list[str]]:
    """Pseudonymize, clean labels and add ``ts``, outcome flags and ``crt_value``.

    Raw inputs replaced by typed columns (time text, 30DACC and duration columns) are
    dropped. Returns the frame and the names the scrub dropped.
    """
    scrubbed, dropped = scrub_pii(clean, scrub)
    labelled = clean_ids(scrubbed)
    featured = add_crt_value(normalize_outcomes(labelled, schema, gate.timestamp_col), schema)
    typed = ("crt_value", "flag_30DACC", "ts")
    raw_inputs = [c for c in {gate.timestamp_col, schema.dacc_col, schema.crt_col} if c and c not in typed]
    return featured.drop(*raw_inputs), dropped


def score_featured(featured: DataFrame, has_crt: bool, cfg: ScoreConfig = ScoreConfig(),
                   order_col: str = "row_seq") -> DataFrame:
    """Add repeat contacts and scores to prepared calls; columns in scored order."""
    repeats = repeat_contacts(
        featured, "customer_phone", "ts", order_col, cfg.repeat_window_hours, cfg.repeat_bucket_hours
    )
    scored = add_scores(repeats, has_crt, cfg)
    head = [c for c in SCORED_COLUMNS if c in scored.columns]
    tail = [c for c in scored.columns if c not in head]
    return scored.select(*head, *tail)


def score_clean(clean: DataFrame, schema: CallSchema, scrub: ScrubConfig,
                cfg: ScoreConfig = ScoreConfig(), gate: GateConfig = GateConfig(),
                written: bool = True) -> Scored:
    """Pseudonymize, clean labels, add features and scores to gated clean rows.

    ``schema`` is resolved on the raw input, so derived columns such as ``crt_value``
    never change which weights apply. With ``written`` the featured calls are written
    once before repeat contacts are counted: the count joins per-bucket totals back to
    the calls, and without a written input both sides of that join would rerun the
    gate's duplicate shuffle. Pass ``written=False`` when ``clean`` is itself read from
    a written table.
    """
    featured, dropped = prepare_clean(clean, schema, scrub, gate)
    if written:
        featured = materialize(featured, "featured")
    return Scored(score_featured(featured, schema.has_crt, cfg, gate.order_col), schema, dropped)


def scored_calls(raw: DataFrame, salt: str, gate: GateConfig = GateConfig(),
                 cfg: ScoreConfig = ScoreConfig(), dup_strategy: str = "join") -> Scored:
    """Gate raw calls and score the clean ones, lazily."""
    schema = CallSchema.of(raw.columns)
    flagged = flag_rows(raw, gate, dup_strategy=dup_strategy)
    clean = split_rows(flagged, gate).clean
    return score_clean(clean, schema, ScrubConfig(salt=salt), cfg, gate)
