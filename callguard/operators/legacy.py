"""Bringing a legacy call export into the standard call schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callguard.operators.features import CallSchema, add_crt_value, normalize_outcomes

HARMONIZED_COLUMNS = (
    "row_seq", "interaction_id", "ts", "rep_id", "customer_phone", "ivr_reason",
    "callback_flag", "cleanup_flag", "port_out_flag", "flag_30DACC", "crt_value",
)


def harmonize(legacy: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Resolve the 30DACC and duration columns by alias and coerce the outcome flags.

    Identifiers and labels are kept as they are; an absent flag column gives 0.
    """
    schema = CallSchema.of(legacy.columns)
    out = add_crt_value(normalize_outcomes(legacy, schema, time_col), schema)
    for c in ("interaction_id", "rep_id", "customer_phone", "ivr_reason"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(*HARMONIZED_COLUMNS)
