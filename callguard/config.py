"""Frozen configuration objects: gate rules, scoring parameters and score weights."""

from __future__ import annotations

from dataclasses import dataclass, field

DUPE_POLICIES = (
    "quarantine_all",
    "quarantine_extras_keep_first",
    "quarantine_extras_keep_latest",
)

# Short names accepted for the duplicate policies.
POLICY_ALIASES = {
    "quarantine_all": "quarantine_all",
    "keep_first": "quarantine_extras_keep_first",
    "keep_latest": "quarantine_extras_keep_latest",
    "quarantine_extras_keep_first": "quarantine_extras_keep_first",
    "quarantine_extras_keep_latest": "quarantine_extras_keep_latest",
}


def normalize_policy(policy: str) -> str:
    """Return the canonical duplicate policy name, raising on an unknown one."""
    try:
        return POLICY_ALIASES[policy]
    except KeyError:
        raise ValueError(
            f"unknown dupe_policy {policy!r}; expected one of {sorted(POLICY_ALIASES)}"
        ) from None


@dataclass(frozen=True)
class GateConfig:
    """Rules of the integrity gate.

    ``order_col`` is the column that stands for file order; it breaks every tie.
    ``time_layouts`` are further patterns of call times, such as ``MM/dd/yyyy HH:mm``.
    """

    required_columns: tuple[str, ...] = ("timestamp", "customer_phone")
    binary_columns: tuple[str, ...] = ("callback_flag", "cleanup_flag", "port_out_flag")
    unique_key: str = "interaction_id"
    timestamp_col: str = "timestamp"
    crt_min: float = 0.0
    crt_max: float = 21600.0
    dupe_policy: str = "quarantine_all"
    strict_binary: bool = False
    order_col: str = "row_seq"
    time_layouts: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "dupe_policy", normalize_policy(self.dupe_policy))
        if self.crt_min > self.crt_max:
            raise ValueError("crt_min must not exceed crt_max")

    def echo(self) -> dict:
        """The configuration as plain values, for the JSON summary."""
        return {
            "required_columns": list(self.required_columns),
            "binary_columns": list(self.binary_columns),
            "unique_key": self.unique_key,
            "timestamp_col": self.timestamp_col,
            "crt_min": float(self.crt_min),
            "crt_max": float(self.crt_max),
        }


@dataclass(frozen=True)
class Weights:
    """Weights of the risk signals. ``crt_risk`` is None for the four-signal variant."""

    dacc30: float
    cleanup: float
    port_out: float
    repeat: float
    crt_risk: float | None = None


# Per-call drift weights, with and without a handling-duration column.
DRIFT_WEIGHTS_WITH_CRT = Weights(dacc30=0.30, cleanup=0.20, port_out=0.20, repeat=0.15, crt_risk=0.15)
DRIFT_WEIGHTS_NO_CRT = Weights(dacc30=0.35, cleanup=0.25, port_out=0.20, repeat=0.20)
# Per-agent trust weights (trust = 1 - weighted mean signals), with and without duration.
TRUST_WEIGHTS_WITH_CRT = Weights(dacc30=0.25, cleanup=0.20, port_out=0.25, repeat=0.15, crt_risk=0.15)
TRUST_WEIGHTS_NO_CRT = Weights(dacc30=0.30, cleanup=0.25, port_out=0.25, repeat=0.20)


@dataclass(frozen=True)
class ScoreConfig:
    """Parameters of feature engineering, scoring and reporting."""

    repeat_window_hours: float = 72.0
    crt_low: float = 480.0
    crt_high: float = 900.0
    crt_over: float = 900.0
    min_calls_for_rank: int = 20
    top_frac: float = 0.10
    # Width of the time buckets that split one customer's calls across tasks when
    # counting repeat contacts; smaller buckets spread a hot customer wider.
    repeat_bucket_hours: float = 1.0
    drift_bins: int = 20
    crt_bins: int = 25


@dataclass(frozen=True)
class ScrubConfig:
    """Pseudonymization settings. The salt has no default on purpose."""

    salt: str
    hash_interaction_id: bool = True
    keep_text: bool = False
    identifier_columns: tuple[str, ...] = ("account_number", "first_name", "last_name", "email", "address")
    text_columns: tuple[str, ...] = ("rep_memo", "full_transcript")
    extra_drop: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if not isinstance(self.salt, str) or self.salt == "":
            raise ValueError("a non-empty salt is required to pseudonymize identifiers")
