"""Coercion of raw export text into typed values.

Every function takes and returns a Column and uses JVM built-ins only, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind.
_EDGE_WS = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent; or an infinity. Applied to lower-cased text.
NUMBER_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$"

# ISO date, optionally a space or T and HH:MM[:SS[.ffffff]], optionally Z or an offset.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?$"
)
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

# Text values that make an outcome flag true.
TRUE_WORDS = ("1", "true", "t", "yes", "y")

# Lower-cased key values that cannot identify a call.
INVALID_KEYS = ("", "nan", "none", "null", "unknown", "n/a")

# Label values that clean_label maps to UNKNOWN (case-sensitive).
MISSING_LABELS = ("", "nan", "none", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_WS, "")


def _norm(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def coerce_numeric(c: Column | str) -> Column:
    """Parse number text into a double; anything that is not a plain number is null.

    NaN, thousands separators and Java-only spellings such as ``1d`` are rejected.
    """
    s = _norm(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def coerce_flag(c: Column | str) -> Column:
    """Any value -> 0 or 1, never null.

    True words give 1, a plain number gives 1 when it is greater than 0, all else 0.
    """
    s = _norm(c)
    number = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return (
        F.when(s.isin(*TRUE_WORDS), F.lit(1))
        .when(number > 0, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def coerce_timestamp(c: Column | str) -> Column:
    """Parse call-start text into a wall-clock ``timestamp_ntz``; failures give null.

    A trailing ``Z`` or UTC offset is dropped without shifting the digits. Values that
    are already timestamps pass through as ``timestamp_ntz``.
    """
    s = strip_ws(c)
    bare = F.regexp_replace(s, _OFFSET_SUFFIX, "")
    return F.when(s.rlike(TIMESTAMP_PATTERN), bare.try_cast("timestamp_ntz"))


def coerce_timestamp_any(df_type: str, c: Column | str, layouts: tuple[str, ...] = ()) -> Column:
    """Coerce a column whose Spark type is ``df_type``: timestamps are kept, text parsed.

    Text that ``coerce_timestamp`` can't read is tried with each of ``layouts``, patterns such as
    ``MM/dd/yyyy HH:mm``, in their order.
    """
    if df_type in ("timestamp", "timestamp_ntz", "date"):
        return _col(c).cast("timestamp_ntz")
    return F.coalesce(coerce_timestamp(c), *[_by_layout(strip_ws(c), layout) for layout in layouts])


def _by_layout(text: Column, layout: str) -> Column:
    """Wall-clock time by a pattern. Read as UTC, so that no hour is missing when clocks change."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{layout} XXX")).cast("timestamp")
    start = F.lit("1970-01-01 00:00:00")
    return start.cast("timestamp_ntz") + (instant - F.concat(start, F.lit("+00:00")).cast("timestamp"))


def valid_key(c: Column | str) -> Column:
    """True when the key can identify a call; never null."""
    return F.coalesce(~_norm(c).isin(*INVALID_KEYS), F.lit(False))


def clean_label(c: Column | str) -> Column:
    """Trim a label; null, empty, ``nan``, ``none`` and ``None`` become ``UNKNOWN``.

    The test is case-sensitive, so ``NONE`` and ``NaN`` stay as they are.
    """
    s = strip_ws(c)
    return F.when(s.isNull() | s.isin(*MISSING_LABELS), F.lit("UNKNOWN")).otherwise(s)


def strict_nonbinary(c: Column | str) -> Column:
    """True when raw flag text, stripped, is null or not exactly ``0`` or ``1``."""
    return F.coalesce(~strip_ws(c).isin("0", "1"), F.lit(True))
