"""Column -> Column helpers built only from Spark built-in expressions."""

from callguard.functions.coerce import (
    clean_label,
    coerce_flag,
    coerce_numeric,
    coerce_timestamp,
    strip_ws,
    valid_key,
)
from callguard.functions.hashing import pseudonym, salted_hash
from callguard.functions.scoring import crt_risk, final_disposition, weighted_signal

__all__ = [
    "clean_label",
    "coerce_flag",
    "coerce_numeric",
    "coerce_timestamp",
    "crt_risk",
    "final_disposition",
    "pseudonym",
    "salted_hash",
    "strip_ws",
    "valid_key",
    "weighted_signal",
]
