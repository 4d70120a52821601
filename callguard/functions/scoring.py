"""Scoring expressions: duration risk, disposition label and weighted signal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callguard.config import Weights

# Disposition labels, highest priority first.
DISPOSITION_PORT_OUT = "Port-Out"
DISPOSITION_DACC30 = "Delayed Deactivation (30DACC)"
DISPOSITION_CLEANUP = "Cleanup / Correction"
DISPOSITION_CALLBACK = "Callback / Follow-up"
DISPOSITION_RESOLVED = "Resolved / No Follow-up Observed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def crt_risk(c: Column | str, low: float, high: float) -> Column:
    """Scale a duration into [0, 1], longer is worse; null gives 0.

    With ``high == low`` the scale is a step: 1 above ``low``, else 0.
    """
    x = _col(c)
    if high == low:
        return F.when(x > F.lit(float(low)), F.lit(1.0)).otherwise(F.lit(0.0))
    ratio = (x - F.lit(float(low))) / F.lit(float(high - low))
    # greatest/least skip nulls: inner greatest turns null into 0, NaN is not produced
    # because durations are parsed without NaN.
    return F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))


def final_disposition(port_out: Column | str, dacc30: Column | str,
                      cleanup: Column | str, callback: Column | str) -> Column:
    """Label a call by its highest-priority outcome."""
    return (
        F.when(_col(port_out) == 1, F.lit(DISPOSITION_PORT_OUT))
        .when(_col(dacc30) == 1, F.lit(DISPOSITION_DACC30))
        .when(_col(cleanup) == 1, F.lit(DISPOSITION_CLEANUP))
        .when(_col(callback) == 1, F.lit(DISPOSITION_CALLBACK))
        .otherwise(F.lit(DISPOSITION_RESOLVED))
    )


def weighted_signal(w: Weights, dacc30: Column | str, cleanup: Column | str,
                    port_out: Column | str, repeat: Column | str,
                    risk: Column | str | None = None) -> Column:
    """Sum of weight x signal, in the fixed order 30DACC, cleanup, port-out, repeat, CRT."""
    total = (
        F.lit(w.dacc30) * _col(dacc30)
        + F.lit(w.cleanup) * _col(cleanup)
        + F.lit(w.port_out) * _col(port_out)
        + F.lit(w.repeat) * _col(repeat)
    )
    if w.crt_risk is not None:
        if risk is None:
            raise ValueError("these weights need a CRT risk signal")
        total = total + F.lit(w.crt_risk) * _col(risk)
    return total
