"""Learned views of scored calls with Spark ML: port-out propensity and agent peer groups."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callguard.functions.coerce import strip_ws
from callguard.operators.ordering import global_positions
from callguard.sources.tables import materialize

PROPENSITY_NUMERIC = ("callback_flag", "cleanup_flag", "flag_30DACC", "is_repeat_contact", "crt_value", "call_hour")
PROPENSITY_CATEGORICAL = ("ivr_reason", "rep_id")
PROPENSITY_SIGNALS = PROPENSITY_CATEGORICAL + PROPENSITY_NUMERIC
# Durations this close together share one rate.
CRT_STEP_SECONDS = 300


def _propensity_features(scored: DataFrame) -> DataFrame:
    return scored.select(
        "row_seq",
        F.col("port_out_flag").cast("double").alias("label"),
        # Case variants of one menu reason are pooled so rare spellings borrow strength.
        *[F.lower(F.coalesce(strip_ws(c), F.lit("UNKNOWN"))).alias(c) for c in PROPENSITY_CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in PROPENSITY_NUMERIC if c != "call_hour"],
        F.hour("ts").cast("double").alias("call_hour"),
    ).fillna(0.0, subset=list(PROPENSITY_NUMERIC))


def port_out_propensity(scored: DataFrame, holdout_mod: int = 5, method: str = "signal_rates",
                        reg_param: float = 0.05,
                        categorical: tuple[str, ...] = PROPENSITY_CATEGORICAL) -> tuple[DataFrame, DataFrame]:
    """Learn the chance of a port-out from the other call signals; score held-out calls.

    Rows with ``row_seq % holdout_mod == 0`` are held out; the rest train the model. The
    signals are IVR reason, agent, callback, cleanup, 30DACC and repeat flags, duration and
    call hour.

    * ``signal_rates`` (default) -- adds up, for each signal, how far the port-out rate of
      calls with the same value lies from the overall rate, in log-odds. Rates are pulled
      toward the overall rate as far as chance explains their spread, so a signal that
      tells nothing about port-outs adds nothing, however few calls there are.
    * ``logistic`` -- a Spark ML logistic regression on the same signals.

    Returns ``(row_seq, p_port_out)`` of the held-out calls and a one-row frame with
    the held-out ROC AUC, the mean predicted probability and the training rate.
    """
    data = _propensity_features(scored)
    train = data.filter(F.col("row_seq") % holdout_mod != 0)
    held = data.filter(F.col("row_seq") % holdout_mod == 0)
    if method == "signal_rates":
        predicted = _by_signal_rates(train, held)
    elif method == "logistic":
        predicted = _logistic(train, held, reg_param, categorical)
    else:
        raise ValueError(f"unknown method {method!r}")
    return predicted.select("row_seq", "p_port_out"), _held_out_quality(predicted, train)


def _levels(data: DataFrame) -> DataFrame:
    """Each signal's value as text; durations in steps."""
    step = F.floor(F.col("crt_value") / CRT_STEP_SECONDS)
    return data.withColumn("crt_value", step).select(
        "row_seq", "label", *[F.col(c).cast("string").alias(c) for c in PROPENSITY_SIGNALS]
    )


def signal_weights(levels: DataFrame, signals: tuple[str, ...] = PROPENSITY_SIGNALS) -> DataFrame:
    """``signal``, ``level``, ``weight`` (log-odds against the overall rate) and ``base`` (its log-odds).

    Calls are counted by value before they are shuffled, so the result and all work after the
    counts have one row for each value of a signal.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("signal"), F.col(c).alias("level")) for c in signals]))
    counts = levels.select("label", each.alias("value")).groupBy("value.signal", "value.level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")
    )
    whole = Window.partitionBy("signal")
    n, pos = F.sum("n").over(whole), F.sum("pos").over(whole)
    rate = (pos + 0.5) / (n + 1)
    chance = rate * (1 - rate)
    # Spread of the rates beyond what chance gives, by the method of moments.
    seen = F.sum(F.col("n") * F.pow(F.col("pos") / F.col("n") - rate, 2)).over(whole)
    values = F.count(F.lit(1)).over(whole)
    room = n - F.sum(F.col("n") * F.col("n")).over(whole) / n
    spread = F.when(room > 0, (seen - (values - 1) * chance) / room)
    measured = counts.select("signal", "level", "n", "pos", rate.alias("rate"), chance.alias("chance"), spread.alias("spread"))
    prior = F.col("chance") / F.col("spread")
    pulled = (F.col("pos") + prior * F.col("rate")) / (F.col("n") + prior)
    base = F.ln(F.col("rate") / (1 - F.col("rate")))
    weight = F.when(F.col("spread") > 0, F.ln(pulled / (1 - pulled)) - base).otherwise(0.0)
    return measured.select("signal", "level", weight.alias("weight"), base.alias("base"))


def add_signal_odds(levels: DataFrame, train: DataFrame, signals: tuple[str, ...] = PROPENSITY_SIGNALS) -> DataFrame:
    """Add ``probability`` to rows of signal values, learned from rows that also have a ``label``.

    A value that the training rows lack adds nothing; without training rows all get one half.
    """
    weights = materialize(signal_weights(train, signals), "signal_weights")
    # The overall log-odds are a single row.
    scored = levels.crossJoin(F.broadcast(weights.agg(F.coalesce(F.max("base"), F.lit(0.0)).alias("_odds"))))
    for signal in signals:
        own = weights.where(F.col("signal") == signal).select(F.col("level").alias("_level"), F.col("weight").alias("_weight"))
        scored = scored.join(own, F.col(signal) == F.col("_level"), "left").withColumn(
            "_odds", F.col("_odds") + F.coalesce("_weight", F.lit(0.0))
        ).drop("_level", "_weight")
    return scored.withColumn("probability", 1 / (1 + F.exp(-F.col("_odds")))).drop("_odds")


def _by_signal_rates(train: DataFrame, held: DataFrame) -> DataFrame:
    scored = add_signal_odds(_levels(held), _levels(train))
    return scored.select("row_seq", "label", F.col("probability").alias("p_port_out"))


def _logistic(train: DataFrame, held: DataFrame, reg_param: float, categorical: tuple[str, ...]) -> DataFrame:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + list(PROPENSITY_NUMERIC), outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    model = Pipeline(stages=[*indexers, encoder, assembler, scaler, lr]).fit(train)
    return model.transform(held).select(
        "row_seq", "label", vector_to_array("probability")[1].alias("p_port_out")
    )


def _held_out_quality(predicted: DataFrame, train: DataFrame) -> DataFrame:
    """ROC AUC by the rank-sum formula (ties share ranks), mean probability, train rate."""
    by_score = predicted.groupBy("p_port_out").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")
    )
    ranked = global_positions(by_score, [F.col("p_port_out").asc()], {"_cum": "n"})
    ranked = ranked.withColumn("_before", F.col("_cum") - F.col("n"))
    ranked = ranked.withColumn("_avg_rank", F.col("_before") + (F.col("n") + 1) / 2.0)
    agg = ranked.agg(
        F.sum(F.col("_avg_rank") * F.col("pos")).alias("_rank_sum"),
        F.sum("pos").alias("_p"),
        F.sum("n").alias("_n"),
    )
    auc = (F.col("_rank_sum") - F.col("_p") * (F.col("_p") + 1) / 2.0) / (F.col("_p") * (F.col("_n") - F.col("_p")))
    mean_p = predicted.agg(F.avg("p_port_out").alias("mean_p"))
    rate = train.agg(F.avg("label").alias("train_rate"))
    return agg.select(auc.alias("auc")).crossJoin(mean_p).crossJoin(rate)


PEER_FEATURES = ("cbr", "cds", "dacc30", "por", "repeat_rate", "crt_risk_avg")


def rep_peer_groups(rep_summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster agents by standardized outcome profile and rank trust inside each group.

    One row per agent: ``rep_id, peer_group, calls, trust_score, group_reps,
    group_trust_avg, trust_vs_group, rank_in_group``.
    """
    features = [c for c in PEER_FEATURES if c in rep_summary.columns]
    base = rep_summary.fillna(0.0, subset=features)
    assembler = VectorAssembler(inputCols=features, outputCol="raw_profile")
    scaler = StandardScaler(inputCol="raw_profile", outputCol="profile", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="profile", predictionCol="peer_group", k=k, seed=seed)
    clustered = Pipeline(stages=[assembler, scaler, kmeans]).fit(base).transform(base)
    group = Window.partitionBy("peer_group")
    ranked = Window.partitionBy("peer_group").orderBy(F.col("trust_score").desc(), F.col("calls").desc(), "rep_id")
    return clustered.select(
        "rep_id",
        F.col("peer_group").cast("int").alias("peer_group"),
        "calls",
        "trust_score",
        F.count(F.lit(1)).over(group).alias("group_reps"),
        F.avg("trust_score").over(group).alias("group_trust_avg"),
        (F.col("trust_score") - F.avg("trust_score").over(group)).alias("trust_vs_group"),
        F.row_number().over(ranked).cast("int").alias("rank_in_group"),
    )
