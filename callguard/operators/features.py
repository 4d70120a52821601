"""Feature engineering and per-call scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callguard.config import DRIFT_WEIGHTS_NO_CRT, DRIFT_WEIGHTS_WITH_CRT, ScoreConfig
from callguard.functions.coerce import coerce_flag, coerce_numeric, coerce_timestamp_any, strip_ws
from callguard.functions.scoring import crt_risk, final_disposition, weighted_signal
from callguard.operators.ordering import bucketed_running_sum, epoch_micros, time_bucket
from callguard.sources.columns import resolve_crt_column, resolve_dacc_column
from callguard.sources.tables import materialize

# Calls of one customer that one task can put in order.
BUSY_CALLS = 1_000_000
OUTCOME_FLAGS = ("callback_flag", "cleanup_flag", "port_out_flag")


@dataclass(frozen=True)
class CallSchema:
    """Roles of aliased input columns, resolved once on the input schema."""

    dacc_col: str | None
    crt_col: str | None

    @classmethod
    def of(cls, columns: list[str]) -> "CallSchema":
        return cls(dacc_col=resolve_dacc_column(columns), crt_col=resolve_crt_column(columns))

    @property
    def has_crt(self) -> bool:
        return self.crt_col is not None


def normalize_outcomes(df: DataFrame, schema: CallSchema, time_col: str = "timestamp") -> DataFrame:
    """Add ``ts`` and the four outcome flags as 0/1 ints; an absent flag column gives 0.

    ``ts`` is kept when the frame already has it (a gated frame), else parsed from
    ``time_col``. A frame that has ``flag_30DACC`` keeps its values, corrections included;
    else they come from the resolved alias.
    """
    types = dict(df.dtypes)
    cols: dict = {}
    if "ts" in types:
        cols["ts"] = F.col("ts").cast("timestamp_ntz")
    elif time_col in types:
        cols["ts"] = coerce_timestamp_any(types[time_col], time_col)
    else:
        cols["ts"] = F.lit(None).cast("timestamp_ntz")
    for c in OUTCOME_FLAGS:
        cols[c] = coerce_flag(c) if c in types else F.lit(0)
    dacc = "flag_30DACC" if "flag_30DACC" in types else schema.dacc_col
    cols["flag_30DACC"] = coerce_flag(dacc) if dacc else F.lit(0)
    return df.withColumns(cols)


def add_crt_value(df: DataFrame, schema: CallSchema) -> DataFrame:
    """``crt_value`` as double from the resolved duration column; kept if present."""
    if "crt_value" in df.columns:
        return df
    if schema.crt_col is None:
        return df.withColumn("crt_value", F.lit(None).cast("double"))
    source = F.col(schema.crt_col)
    if dict(df.dtypes)[schema.crt_col] == "string":
        return df.withColumn("crt_value", coerce_numeric(source))
    value = source.cast("double")
    return df.withColumn("crt_value", F.when(~F.isnan(value), value))


def repeat_contacts(df: DataFrame, customer_col: str = "customer_phone", ts_col: str = "ts",
                    order_col: str = "row_seq", window_hours: float = 72.0,
                    bucket_hours: float = 1.0, busy_calls: int = BUSY_CALLS) -> DataFrame:
    """Count each customer's earlier calls within the trailing window.

    ``repeat_count_in_window`` is the number of the customer's calls that come earlier
    in ``(ts, order_col)`` order and are at most ``window_hours`` older; a gap of exactly
    the window counts, and calls at one instant count only the earlier rows.
    ``is_repeat_contact`` is 1 when that count is positive. A row without a customer or
    time gets 0 and counts for no one. Customers are compared after white space is
    stripped.

    Each call emits +1 at its time and -1 one microsecond after its window closes. The
    running sum of these events per customer, taken at the call's own +1, minus one is
    the count. Other columns ride along on the +1 rows, so no join back is needed and one
    shuffle does it. Only customers with more than ``busy_calls`` calls, found by counting them first, have their
    running sum split into ``bucket_hours`` time buckets (see ``bucketed_running_sum``), which spreads
    each of them over many tasks. ``df`` is read for both steps, so it should be a written table.
    """
    window_us = int(round(window_hours * 3_600_000_000))
    bucket_us = max(1, int(round(bucket_hours * 3_600_000_000)))
    payload = df.columns
    cust = strip_ws(customer_col)
    t = epoch_micros(ts_col)
    usable = cust.isNotNull() & t.isNotNull()
    # A row without customer or time gets a key of its own: it counts 0 and for no one.
    keyed = df.withColumns({
        "_cust": F.when(usable, cust).otherwise(F.concat(F.lit("\u0000"), F.col(order_col).cast("string"))),
        "_t": F.when(usable, t).otherwise(F.lit(0)),
    })
    events = keyed.select(
        *payload, "_cust",
        F.inline(F.array(
            F.struct(F.col("_t").alias("_et"), F.lit(1).alias("_prio"), F.lit(1).alias("_d")),
            F.struct((F.col("_t") + F.lit(window_us + 1)).alias("_et"), F.lit(0).alias("_prio"),
                     F.lit(-1).alias("_d")),
        )),
    )
    # Expiry rows carry no payload through the exchange.
    arrival = F.col("_d") == 1
    events = events.select(
        *[F.when(arrival, F.col(c)).alias(c) if c != order_col else F.col(c) for c in payload],
        "_cust", "_et", "_prio", "_d", time_bucket(F.col("_et"), bucket_us).alias("_b"),
    )
    order = [F.col("_et"), F.col("_prio"), F.col(order_col)]
    # At most one row for every ``busy_calls`` calls.
    busy = materialize(
        keyed.where(usable).groupBy("_cust").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_calls).select("_cust"),
        "busy_customers")
    own = Window.partitionBy("_cust").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if busy.isEmpty():
        counted = events.withColumn("_alive", F.sum("_d").over(own))
    else:
        others = events.join(busy, "_cust", "left_anti").withColumn("_alive", F.sum("_d").over(own))
        split = bucketed_running_sum(events.join(busy, "_cust", "left_semi"), "_cust", "_b", order, "_d", "_alive")
        counted = others.unionByName(split)
    counted = counted.filter(arrival).withColumn(
        "repeat_count_in_window", (F.col("_alive") - 1).cast("bigint")
    )
    return counted.select(
        *payload,
        "repeat_count_in_window",
        (F.col("repeat_count_in_window") > 0).cast("int").alias("is_repeat_contact"),
    )


def add_call_scores(df: DataFrame, has_crt: bool, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Add ``final_disposition`` and ``crt_risk``, which depend on the call alone.

    Without a duration column ``crt_risk`` is 0.
    """
    return df.withColumns({
        "final_disposition": final_disposition("port_out_flag", "flag_30DACC", "cleanup_flag", "callback_flag"),
        "crt_risk": crt_risk("crt_value", cfg.crt_low, cfg.crt_high) if has_crt else F.lit(0.0),
    })


def add_scores(df: DataFrame, has_crt: bool, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Add the scores of :func:`add_call_scores` and ``drift_score``.

    With a duration column the five-signal weights apply, else the four-signal ones.
    """
    drift = weighted_signal(
        DRIFT_WEIGHTS_WITH_CRT if has_crt else DRIFT_WEIGHTS_NO_CRT,
        "flag_30DACC", "cleanup_flag", "port_out_flag", "is_repeat_contact", "crt_risk" if has_crt else None,
    )
    return add_call_scores(df, has_crt, cfg).withColumn("drift_score", drift.cast("double"))
