"""What scores can bear: how sure trust is, which signals foretell port-outs, whom published calls would expose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callguard.config import TRUST_WEIGHTS_WITH_CRT
from callguard.functions.scoring import weighted_signal
from callguard.operators.ordering import global_positions
from callguard.sources.tables import materialize

SIGNALS = ("callback_flag", "cleanup_flag", "flag_30DACC", "is_repeat_contact", "crt_risk", "drift_score")
# What an outsider may know of one call; each line holds what the one before it tells.
KNOWN_DETAILS = ("day", "day,ivr_reason", "hour,ivr_reason", "hour,ivr_reason,rep_id")


def trust_certainty(scored: DataFrame, min_calls: int = 20) -> DataFrame:
    """Each agent's trust with its standard error, 95 % bounds and the ranks it may hold.

    Calls of one customer resemble each other, so the error is taken over customers and not over calls.
    Agents with at least ``min_calls`` calls and two customers are ranked: ``rank_best`` counts those
    surely ahead, ``rank_worst`` those not surely behind. Bounds are ranked in one distributed order, so no
    two agents are compared with each other.
    """
    signals = ("flag_30DACC", "cleanup_flag", "port_out_flag", "is_repeat_contact", "crt_risk")
    value = 1 - weighted_signal(TRUST_WEIGHTS_WITH_CRT, *signals)
    pairs = materialize(scored.groupBy("rep_id", "customer_phone").agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("n")), "customers_of_agents")
    agents = pairs.groupBy("rep_id").agg(
        F.sum("n").alias("calls"), (F.sum("total") / F.sum("n")).alias("trust_score"), F.count(F.lit(1)).alias("customers"))
    strays = pairs.join(agents.select("rep_id", "trust_score"), "rep_id").groupBy("rep_id").agg(
        F.sum(F.pow(F.col("total") - F.col("n") * F.col("trust_score"), 2)).alias("squares"))
    g = F.col("customers")
    error = F.when(g > 1, F.round(F.sqrt(F.col("squares") * g / F.nullif(g - 1, F.lit(0))) / F.col("calls"), 9))
    bounded = materialize(agents.join(strays, "rep_id").select("rep_id", "calls", "trust_score", error.alias("std_error")).select(
        "*", (F.col("trust_score") - 1.96 * F.col("std_error")).alias("low"),
        (F.col("trust_score") + 1.96 * F.col("std_error")).alias("high")), "trust_bounds")

    ranked = bounded.where((F.col("calls") >= min_calls) & F.col("std_error").isNotNull())
    ends = ranked.select("rep_id", F.explode(F.array(
        F.struct(F.col("low").alias("at"), F.lit(0).alias("upper")), F.struct(F.col("high").alias("at"), F.lit(1).alias("upper")),
    )).alias("end")).select("rep_id", "end.*", (1 - F.col("end.upper")).alias("lower"))
    # At equal values lower bounds come first: agents whose bounds touch are not surely apart.
    placed = global_positions(ends, [F.col("at"), F.col("upper"), F.col("rep_id")], {"lows": "lower", "highs": "upper"})
    ranks = placed.groupBy("rep_id").agg(F.max(F.when(F.col("upper") == 1, F.col("lows"))).alias("lows"),
                                         F.max(F.when(F.col("upper") == 0, F.col("highs"))).alias("highs"))
    # One row with the number of ranked agents joins every agent.
    ranks = ranks.crossJoin(F.broadcast(ranked.agg(F.count(F.lit(1)).alias("ranked")))).select(
        "rep_id", (1 + F.col("ranked") - F.col("lows")).alias("rank_best"), (F.col("ranked") - F.col("highs")).alias("rank_worst"))
    return bounded.join(ranks, "rep_id", "left")


def signal_validity(scored: DataFrame, days: int = 30) -> DataFrame:
    """Per signal, how well it tells calls after which the customer ported out from the others.

    Calls count when they are no port-out themselves and ``days`` more of calls are known. ``separation`` is
    the chance that a call of a customer who left within ``days`` has the higher value, ties counting half.
    The next port-out is looked for in the customer's day and then among the days, so that no customer's
    calls come into one task.
    """
    calls = materialize(scored.select("customer_phone", "ts", "row_seq", "port_out_flag", *SIGNALS).withColumn(
        "day", F.col("ts").cast("date")).withColumn("left_at", F.when(F.col("port_out_flag") == 1, F.col("ts"))), "signals")
    rest = Window.partitionBy("customer_phone", "day").orderBy(F.desc("ts"), F.desc("row_seq")).rowsBetween(
        Window.unboundedPreceding, -1)
    later = Window.partitionBy("customer_phone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    by_day = calls.where("customer_phone is not null").groupBy("customer_phone", "day").agg(F.min("left_at").alias("first"))
    by_day = by_day.select("customer_phone", "day", F.last("first", ignorenulls=True).over(later).alias("next_day_left"))
    known = calls.withColumn("same_day_left", F.last("left_at", ignorenulls=True).over(rest)).join(
        by_day, ["customer_phone", "day"], "left")
    span = F.make_dt_interval(F.lit(days))
    end = calls.agg(F.max("ts").alias("end"))
    left = F.coalesce(F.coalesce("same_day_left", "next_day_left") <= F.col("ts") + span, F.lit(False)).cast("int")
    judged = known.crossJoin(F.broadcast(end)).where((F.col("port_out_flag") == 0) & (F.col("ts") <= F.col("end") - span))

    values = judged.select(left.alias("left"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in SIGNALS])).alias("s"))
    counted = values.groupBy("s.signal", F.round("s.value", 6).alias("value")).agg(
        F.sum("left").alias("left"), F.sum(1 - F.col("left")).alias("stayed"),
        F.sum(F.col("left") * F.col("s.value")).alias("left_sum"), F.sum((1 - F.col("left")) * F.col("s.value")).alias("stayed_sum"))
    # Signals lie between 0 and 1, so a signal has at most a million and one values of six decimals.
    lower = Window.partitionBy("signal").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("stayed").over(lower), F.lit(0))
    summed = counted.withColumn("wins", F.col("left") * (below + F.col("stayed") / 2)).groupBy("signal").agg(
        *[F.sum(c).alias(c) for c in ("left", "stayed", "left_sum", "stayed_sum", "wins")])
    every = scored.sparkSession.createDataFrame([(s,) for s in SIGNALS], "signal string")
    n_left, n_stayed = (F.nullif(F.col(c), F.lit(0)) for c in ("left", "stayed"))
    return every.join(summed, "signal", "left").select(
        "signal", F.coalesce("left", F.lit(0)).cast("bigint").alias("calls_left"),
        F.coalesce("stayed", F.lit(0)).cast("bigint").alias("calls_stayed"),
        (F.col("left_sum") / n_left).alias("mean_left"), (F.col("stayed_sum") / n_stayed).alias("mean_stayed"),
        (F.col("wins") / n_left / n_stayed).alias("separation"))


def reidentification_risk(scored: DataFrame) -> DataFrame:
    """Customers whom a few known details of one call would single out, per set of details.

    A call is exposed when all calls with the same details belong to one customer. That shows in the least and the
    greatest token of each combination, so no list of customers is kept.
    """
    column = {"day": F.date_trunc("day", "ts"), "hour": F.date_trunc("hour", "ts"), "ivr_reason": F.col("ivr_reason"),
              "rep_id": F.col("rep_id")}
    sets = [F.struct(F.lit(known).alias("known"), *[
        F.coalesce(*[column[name] for name in names if name in known.split(",")], F.lit(None)).alias(names[0])
        for names in (("day", "hour"), ("ivr_reason",), ("rep_id",))
    ]) for known in KNOWN_DETAILS]
    calls = materialize(scored.select("customer_phone", "ts", "ivr_reason", "rep_id"), "published_details")
    combined = calls.select("customer_phone", F.explode(F.array(*sets)).alias("details")).groupBy("details").agg(
        F.min("customer_phone").alias("customer"), F.max("customer_phone").alias("other"), F.count(F.lit(1)).alias("n"))
    exposed = combined.where("customer = other").groupBy("details.known", "customer").agg(F.sum("n").alias("n"))
    exposed = exposed.groupBy("known").agg(F.sum("n").alias("calls"), F.count(F.lit(1)).alias("people"))
    everyone = calls.select("customer_phone").distinct().agg(F.count("customer_phone").alias("customers"))
    every = scored.sparkSession.createDataFrame([(k,) for k in KNOWN_DETAILS], "known string")
    people = F.coalesce("people", F.lit(0))
    return every.join(exposed, "known", "left").crossJoin(F.broadcast(everyone)).select(
        "known", F.coalesce("calls", F.lit(0)).alias("calls_exposed"), people.alias("customers_exposed"), "customers",
        (people / F.nullif("customers", F.lit(0))).alias("share"))
