"""Pseudonymization of customer and call identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callguard.config import ScrubConfig
from callguard.functions.coerce import clean_label
from callguard.functions.hashing import pseudonym


def scrub_pii(df: DataFrame, cfg: ScrubConfig) -> tuple[DataFrame, list[str]]:
    """Replace phone and call id with salted tokens and drop direct identifiers.

    ``customer_phone`` becomes ``cust_`` + 16 hex digits and ``interaction_id`` (when
    ``hash_interaction_id``) ``int_`` + 16 hex digits. Identifier columns, and the free
    text columns unless ``keep_text``, are dropped. Returns the frame and the sorted
    names of the dropped columns.
    """
    if "customer_phone" not in df.columns:
        raise ValueError("customer_phone is required to pseudonymize calls")
    tokens = {"customer_phone": pseudonym("customer_phone", cfg.salt, "cust_")}
    if cfg.hash_interaction_id and "interaction_id" in df.columns:
        tokens["interaction_id"] = pseudonym("interaction_id", cfg.salt, "int_")
    drop = list(cfg.identifier_columns) + list(cfg.extra_drop)
    if not cfg.keep_text:
        drop += list(cfg.text_columns)
    dropped = sorted({c for c in drop if c in df.columns})
    return df.withColumns(tokens).drop(*dropped), dropped


def clean_ids(df: DataFrame, columns: tuple[str, ...] = ("rep_id", "ivr_reason")) -> DataFrame:
    """Trim the label columns and map missing spellings to ``UNKNOWN``."""
    present = {c: clean_label(c) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df
