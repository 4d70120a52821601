"""Figures for planning: customers gained and lost by plan, and the calls that each site can expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callguard.functions.coerce import strip_ws
from callguard.operators.ordering import epoch_micros
from callguard.operators.roster import UNROSTERED

HOUR = 3_600_000_000
WEEK_HOURS = 168
CHANGES = ("joined", "moved_in", "moved_out", "ported_out")


def plan_churn(calls: DataFrame, accounts: DataFrame, months: list[str]) -> DataFrame:
    """Per month and plan: customers at its start and end, those who came or went, and monthly fees lost.

    ``calls`` are clean calls with ``ts`` and coerced flags. A customer holds the plan of the latest account
    version, ties to the highest ``version_id``, until the first port-out ends it for good. ``months`` are
    first days. Changes are summed by month before they are set against the months asked for.
    """
    left = calls.where("port_out_flag = 1").groupBy(strip_ws("customer_phone").alias("customer")).agg(F.min("ts").alias("left_at"))
    plan = strip_ws("plan")
    plan = F.when(plan == "", None).otherwise(plan)
    versions = accounts.groupBy(strip_ws("customer_phone").alias("customer"), F.col("valid_from").cast("timestamp_ntz").alias("at")).agg(
        F.max(F.struct("version_id", F.coalesce(plan, F.lit("UNKNOWN")).alias("plan"), "monthly_fee")).alias("v"))
    held = versions.join(left, "customer", "left").where("left_at is null or at < left_at")
    order = Window.partitionBy("customer").orderBy("at")
    held = held.select("at", "left_at", "v.plan", "v.monthly_fee", F.lag("v.plan").over(order).alias("before"),
                       F.lead("at").over(order).isNull().alias("latest"))

    def change(kind: str, when, at: str = "at", of: str = "plan", fee=F.lit(0.0)):
        return F.when(when, F.struct(F.lit(kind).alias("kind"), F.trunc(at, "month").alias("month"), F.col(of).alias("plan"),
                                     fee.cast("double").alias("fee")))

    moved = F.col("before") != F.col("plan")
    changes = held.select(F.explode(F.array_compact(F.array(
        change("joined", F.col("before").isNull()), change("moved_in", moved), change("moved_out", moved, of="before"),
        change("ported_out", F.col("latest") & F.col("left_at").isNotNull(), at="left_at", fee=F.col("monthly_fee")),
    ))).alias("c")).groupBy("c.month", "c.plan").agg(
        F.sum("c.fee").alias("fee"), *[F.count_if(F.col("c.kind") == kind).alias(kind) for kind in CHANGES])
    asked = F.explode(F.array(*[F.lit(m).cast("date") for m in months])).alias("asked")
    net = F.col("joined") + F.col("moved_in") - F.col("moved_out") - F.col("ported_out")
    now = F.col("month") == F.col("asked")
    rows = changes.select("*", asked).where("month <= asked").groupBy(F.col("asked").alias("month"), "plan").agg(
        F.sum(F.when(now, 0).otherwise(net)).alias("customers_start"),
        *[F.sum(F.when(now, F.col(kind)).otherwise(0)).alias(kind) for kind in CHANGES],
        F.sum(net).alias("customers_end"), F.sum(F.when(now, F.col("fee")).otherwise(0.0)).alias("fee_lost"))
    return rows.where(F.greatest("customers_start", *CHANGES, "customers_end") > 0)


def call_volume_forecast(scored: DataFrame, reps: DataFrame, cutoff: str, days: int = 14, weeks: int = 8,
                         steadying: float = 4.0) -> DataFrame:
    """Expected calls of each site in every hour of the ``days`` from ``cutoff``.

    ``scored`` holds the calls known at the cut-off. An hour's figure is its mean over the last ``weeks`` weeks, fewer
    where the calls begin later, joined with ``steadying`` weeks of the site's mean at that time of day, since a single
    hour of the week has few calls. Agents who are not on the roster form a site.
    """
    start = epoch_micros(F.lit(cutoff).cast("timestamp_ntz"))
    hours = F.floor((epoch_micros("ts") - start) / HOUR)
    recent = scored.select("rep_id", hours.alias("hours")).where((F.col("hours") < 0) & (F.col("hours") >= -weeks * WEEK_HOURS))
    site = F.coalesce("site", F.lit(UNROSTERED)).alias("site")
    counted = recent.join(reps.select("rep_id", "site"), "rep_id", "left").groupBy(
        site, F.pmod("hours", F.lit(WEEK_HOURS)).alias("slot")).agg(F.count(F.lit(1)).alias("n"), F.min("hours").alias("first"))
    # At most one row for each site and hour of the week from here on.
    sites = reps.select("site").union(reps.sparkSession.createDataFrame([(UNROSTERED,)], "site string")).distinct()
    grid = sites.select("site", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WEEK_HOURS - 1).cast("bigint"))).alias("slot"))
    known = grid.join(counted, ["site", "slot"], "left").fillna(0, ["n"])
    same_time = Window.partitionBy("site", F.col("slot") % 24)
    span = known.agg(F.coalesce(F.ceil(-F.min("first") / WEEK_HOURS), F.lit(1)).alias("span"))
    rate = (F.col("n") + steadying * F.avg("n").over(same_time) / F.col("span")) / (F.col("span") + steadying)
    weekly = known.crossJoin(F.broadcast(span)).select("site", "slot", rate.alias("calls_expected"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))).alias("ahead")
    horizon = sites.select("site", ahead).withColumn("slot", F.col("ahead").cast("bigint") % WEEK_HOURS)
    hour = F.lit(cutoff).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("ahead"))
    return horizon.join(weekly, ["site", "slot"]).select("site", hour.alias("hour_start"), "calls_expected")
