"""Each customer's chance of porting out soon, from the account and earlier calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callguard.functions.coerce import strip_ws
from callguard.functions.hashing import pseudonym
from callguard.operators.models import add_signal_odds
from callguard.sources.tables import materialize

SIGNALS = ("plan", "tenure", "device_age", "fee", "calls", "port_outs", "troubles")


def _doubling(c: Column) -> Column:
    """Steps that double in width, as text: 0, 1, 2-3, 4-7 and so on."""
    return F.floor(F.log2(F.greatest(c, F.lit(0)) + 1)).cast("string")


def customers_at(calls: DataFrame, accounts: DataFrame, day: Column, days: int) -> DataFrame:
    """Customers with an account version before ``day``, with what was known of them then.

    ``plan`` comes from the latest version, ties to the highest ``version_id``. Calls count when
    they lie in the ``days`` before, so that two dates compare alike. A customer's calls and
    versions are combined before they are shuffled.
    """
    versions = accounts.where(F.col("valid_from").cast("timestamp_ntz") < day)
    latest = F.max(F.struct("valid_from", "version_id", "plan", "customer_since", "device_age_months", "monthly_fee"))
    customers = versions.groupBy(strip_ws("customer_phone").alias("customer")).agg(latest.alias("v")).where("customer is not null")
    recent = calls.where((F.col("ts") < day) & (F.col("ts") >= day - F.make_dt_interval(F.lit(days))))
    past = recent.groupBy(strip_ws("customer_phone").alias("_customer")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("port_out_flag").alias("port_outs"),
        F.sum(F.greatest("callback_flag", "cleanup_flag")).alias("troubles"),
    )
    known = customers.join(past, F.col("customer") == F.col("_customer"), "left").fillna(0, ["n", "port_outs", "troubles"])
    since = F.months_between(day, F.col("v.valid_from").cast("timestamp_ntz"))
    return known.select(
        "customer", "v.plan", _doubling(F.months_between(day, "v.customer_since")).alias("tenure"),
        F.floor((F.col("v.device_age_months") + since) / 6).cast("string").alias("device_age"),
        F.round("v.monthly_fee", -1).cast("string").alias("fee"), _doubling(F.col("n")).alias("calls"),
        _doubling(F.col("port_outs")).alias("port_outs"), _doubling(F.col("troubles")).alias("troubles"),
    )


def customer_port_out_risk(calls: DataFrame, accounts: DataFrame, cutoff: str, salt: str, days: int = 30) -> DataFrame:
    """``customer_phone`` (its token), ``plan`` and ``p_port_out`` within ``days`` after ``cutoff``.

    ``calls`` are clean calls with ``ts`` and coerced flags. The model is learned from the same
    customers ``days`` earlier, when what came next is already known at the cut-off; nothing
    dated later is used. Null phones belong to no customer.
    """
    now = F.lit(cutoff).cast("timestamp_ntz")
    earlier = now - F.make_dt_interval(F.lit(days))
    known = materialize(calls.where(F.col("ts") < now).select(
        "customer_phone", "ts", "port_out_flag", "callback_flag", "cleanup_flag"
    ), "known_calls")
    left = known.where((F.col("ts") >= earlier) & (F.col("port_out_flag") == 1))
    left = left.select(strip_ws("customer_phone").alias("_left")).distinct()
    train = customers_at(known, accounts, earlier, days).join(left, F.col("customer") == F.col("_left"), "left")
    train = train.withColumn("label", F.col("_left").isNotNull().cast("double"))
    current = customers_at(known, accounts, now, days).withColumn("label", F.lit(None).cast("double"))
    both = train.select(current.columns).unionByName(current)
    scored = materialize(add_signal_odds(both, train, SIGNALS), "customer_odds")

    # Signals that tell the same, such as calls and troubles, count double when added up. The
    # odds are scaled back by how far this overshoots the share that left; a single row.
    p = F.col("probability")
    overshoot = scored.where("label is not null").agg(
        (F.sum("label") + 0.5).alias("_left"), (F.count("label") + 1).alias("_all"), F.sum(p).alias("_expected")
    ).select(F.coalesce(
        F.col("_left") / (F.col("_all") - F.col("_left")) * (F.col("_all") - F.col("_expected")) / F.col("_expected"),
        F.lit(1.0),
    ).alias("scale"))
    odds = F.col("scale") * p / (1 - p)
    return scored.where("label is null").crossJoin(F.broadcast(overshoot)).select(
        pseudonym("customer", salt, "cust_").alias("customer_phone"), "plan", (odds / (1 + odds)).alias("p_port_out")
    )
