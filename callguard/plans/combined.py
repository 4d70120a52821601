"""Scoring current and legacy exports together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callguard.config import GateConfig, ScoreConfig, ScrubConfig
from callguard.operators.features import CallSchema
from callguard.operators.gate import flag_rows, split_rows
from callguard.plans.scoring import prepare_clean, score_featured
from callguard.sources.tables import materialize

COMMON_COLUMNS = (
    "row_seq", "interaction_id", "customer_phone", "rep_id", "ivr_reason", "ts",
    "callback_flag", "cleanup_flag", "port_out_flag", "flag_30DACC", "crt_value",
)


def _prepared(raw: DataFrame, scrub: ScrubConfig, gate: GateConfig, source: int) -> DataFrame:
    schema = CallSchema.of(raw.columns)
    clean = split_rows(flag_rows(raw, gate), gate).clean
    featured, _dropped = prepare_clean(clean, schema, scrub, gate)
    return featured.select(*COMMON_COLUMNS).withColumn("source", F.lit(source))


def combined_scored(current: DataFrame, legacy: DataFrame, salt: str,
                    gate: GateConfig = GateConfig(), cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Gate each export on its own (duplicates judged within the export), then score the
    union, so repeat contacts see a customer's calls from both systems.

    Both exports need a duration column. Within one instant, calls are ordered by
    ``row_seq`` and then by source (current first).
    """
    scrub = ScrubConfig(salt=salt)
    union = _prepared(current, scrub, gate, 0).unionByName(_prepared(legacy, scrub, gate, 1))
    ordered = materialize(union.withColumn("_order", F.col("row_seq") * 2 + F.col("source")), "combined")
    return score_featured(ordered, True, cfg, "_order").drop("_order")
