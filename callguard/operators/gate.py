"""The integrity gate: typed values, rule verdicts, duplicate policies, split and summary.

Every rule is stated once, in ``gate_rules``: its name, the input column it judges and the
condition that breaks it. All but the duplicate rule look at one row only. Repeated ids come from
an aggregate over a narrow projection; unusable ids such as ``UNKNOWN`` are never duplicates.

``flag_rows`` is a lazy plan that joins the repeated ids with the rows. Text columns that
nobody reads are pruned from it; those that are read move with their rows once repeated ids
are too many for a broadcast. ``write_gated`` writes all columns and never moves rows that have no repeated id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from callguard.config import GateConfig
from callguard.functions.coerce import (
    coerce_flag,
    coerce_numeric,
    clean_label,
    coerce_timestamp_any,
    strict_nonbinary,
    valid_key,
)
from callguard.operators.membership import add_suspects
from callguard.operators.roster import UNROSTERED
from callguard.operators.ordering import epoch_micros
from callguard.sources.columns import resolve_crt_column, resolve_dacc_column
from callguard.sources.stored import PART
from callguard.sources.tables import materialize

MISSING_REQUIRED = "flag_missing_required_column"
BAD_TIMESTAMP = "flag_bad_timestamp_parse"
MISSING_CRT = "flag_missing_crt"
CRT_OUT_OF_RANGE = "flag_crt_out_of_range"
ANY_FLAG = "any_flag"


def duplicate_flag_name(cfg: GateConfig) -> str:
    return f"flag_duplicate_{cfg.unique_key}"


@dataclass(frozen=True)
class Rule:
    """A gate rule. ``broken`` is a condition over the typed columns, None for the duplicate rule."""

    name: str
    broken: Column | None


def flag_text(column: str) -> str:
    """Name of the column that keeps the text of an outcome flag beside its typed value."""
    return f"{column}_text"


def gate_rules(columns: list[str], cfg: GateConfig) -> list[Rule]:
    """The rules for an input with these columns, in the order in which reasons are reported."""
    time, seconds = F.col("ts"), F.col("crt_value")
    timed = resolve_crt_column(columns) is not None

    def unlike_a_flag(c: str) -> Column:
        return strict_nonbinary(flag_text(c)) if cfg.strict_binary else ~F.col(c).isin(0, 1)

    stated = {
        MISSING_REQUIRED: (None, F.lit(not set(cfg.required_columns) <= set(columns))),
        **{f"flag_missing_{c}": (c, (time if c == cfg.timestamp_col else F.col(c)).isNull()) for c in cfg.required_columns},
        BAD_TIMESTAMP: (cfg.timestamp_col, time.isNull()),
        **{f"flag_nonbinary_{c}": (c, unlike_a_flag(c)) for c in cfg.binary_columns},
        MISSING_CRT: (None, seconds.isNull() if timed else F.lit(False)),
        CRT_OUT_OF_RANGE: (None, (seconds < float(cfg.crt_min)) | (seconds > float(cfg.crt_max))),
    }
    local = [Rule(name, F.coalesce(broken, F.lit(False)))
             for name, (judged, broken) in stated.items() if judged is None or judged in columns]
    return [*local, Rule(duplicate_flag_name(cfg), None)]


def rule_columns(columns: list[str], cfg: GateConfig) -> list[str]:
    """Names of the rule columns for an input schema, in rule order."""
    return [rule.name for rule in gate_rules(columns, cfg)]


def coerced_columns(df: DataFrame, cfg: GateConfig) -> dict[str, Column]:
    """``ts``, the binary flags and ``flag_30DACC`` as 0/1 ints, and ``crt_value`` for an input frame."""
    types = dict(df.dtypes)
    out: dict[str, Column] = {}
    if cfg.timestamp_col in types:
        out["ts"] = coerce_timestamp_any(types[cfg.timestamp_col], cfg.timestamp_col, cfg.time_layouts)
    else:
        out["ts"] = F.lit(None).cast("timestamp_ntz")
    for c in cfg.binary_columns:
        if c in types:
            out[c] = coerce_flag(c)
    dacc = resolve_dacc_column(df.columns)
    if dacc is not None:
        out["flag_30DACC"] = coerce_flag(dacc)
    crt = resolve_crt_column(df.columns)
    if crt is None:
        out["crt_value"] = F.lit(None).cast("double")
    elif types[crt] in ("double", "float", "int", "bigint", "smallint", "tinyint") or types[crt].startswith("decimal"):
        value = F.col(crt).cast("double")
        out["crt_value"] = F.when(~F.isnan(value), value)
    else:
        out["crt_value"] = coerce_numeric(crt)
    return out


def judge_rows(df: DataFrame, cfg: GateConfig) -> DataFrame:
    """Add the typed values and the verdict of each rule that looks at one row only.

    Outcome flags are replaced by 0 or 1, and their text is kept under :func:`flag_text`.
    """
    if cfg.order_col not in df.columns:
        raise ValueError(f"order column {cfg.order_col!r} is missing; add one at the scan")
    texts = {flag_text(c): F.col(c).cast("string") for c in cfg.binary_columns if c in df.columns}
    typed = df.withColumns(texts | coerced_columns(df, cfg))
    return typed.withColumns({r.name: r.broken for r in gate_rules(df.columns, cfg) if r.broken is not None})


def _key_window(cfg: GateConfig) -> Window:
    key = F.col(cfg.unique_key)
    # An unusable id is its own partition: it is never a duplicate and must not gather
    # all placeholder rows into one task.
    return Window.partitionBy(key, F.when(~valid_key(key), F.col(cfg.order_col)))


def duplicate_flag(cfg: GateConfig, has_time: bool) -> Column:
    """Window expression that is true for rows the duplicate policy quarantines.

    Needs ``cfg.unique_key``, ``cfg.order_col`` and, if ``has_time``, ``ts``.
    """
    key = F.col(cfg.unique_key)
    order = F.col(cfg.order_col)
    w = _key_window(cfg)
    if cfg.dupe_policy == "quarantine_all":
        marked = F.count(F.lit(1)).over(w) > 1
    else:
        if cfg.dupe_policy == "quarantine_extras_keep_first":
            ordering = [F.col("ts").asc_nulls_last(), order.asc()] if has_time else [order.asc()]
        else:
            ordering = [F.col("ts").desc_nulls_last(), order.asc()] if has_time else [order.desc()]
        marked = F.row_number().over(w.orderBy(*ordering)) > 1
    return valid_key(key) & marked


def _keeper(cfg: GateConfig, has_time: bool) -> Column:
    """A struct whose minimum over an id's rows is the row the policy keeps; field ``o``
    is its order value."""
    order = F.col(cfg.order_col)
    if not has_time:
        first = order if cfg.dupe_policy == "quarantine_extras_keep_first" else -order
        return F.struct(first.alias("_k"), order.alias("o"))
    ts = epoch_micros("ts")
    # Rows with a time come first; ties fall to the earlier row in file order.
    when = ts if cfg.dupe_policy == "quarantine_extras_keep_first" else -ts
    return F.struct(F.col("ts").isNull().alias("_null"), when.alias("_k"), order.alias("o"))


def _ids(df: DataFrame, cfg: GateConfig) -> DataFrame:
    """The usable ids of all rows with what tells the kept row of each: order and time."""
    timed = cfg.timestamp_col in df.columns
    ts = coerced_columns(df, cfg)["ts"] if timed else F.lit(None)
    return df.select(cfg.order_col, cfg.unique_key, ts.alias("ts")).filter(valid_key(cfg.unique_key))


def repeated_ids(df: DataFrame, cfg: GateConfig) -> DataFrame:
    """Usable ids on several rows: the id, ``copies``, and ``kept``, the order value of the row
    that the policy keeps (null if it keeps none).

    Partial aggregates combine map-side, so no id's rows meet in one task. The result is
    written: adaptive execution splits a join with a written table when one id holds a large share
    of all rows, and doesn't split one with an aggregate.
    """
    kept = F.lit(None) if cfg.dupe_policy == "quarantine_all" else F.min(
        _keeper(cfg, cfg.timestamp_col in df.columns)).getField("o")
    counts = _ids(df, cfg).groupBy(cfg.unique_key).agg(
        F.count(F.lit(1)).alias("copies"), kept.cast(df.schema[cfg.order_col].dataType).alias("kept"))
    return materialize(counts.filter(F.col("copies") > 1), "repeated_ids")


def mark_copies(df: DataFrame, repeated: DataFrame, cfg: GateConfig) -> DataFrame:
    """Add the verdict of the duplicate rule, given the :func:`repeated_ids`."""
    copies = repeated.select(F.col(cfg.unique_key).alias("_repeated"), "kept")
    joined = df.join(copies, F.col(cfg.unique_key) == F.col("_repeated"), "left")
    extra = F.col("kept").isNull() | (F.col(cfg.order_col) != F.col("kept"))
    return joined.withColumn(duplicate_flag_name(cfg), F.col("_repeated").isNotNull() & extra).drop("_repeated", "kept")


def duplicate_marks(df: DataFrame, cfg: GateConfig) -> DataFrame:
    """``(order_col)`` of every row the policy quarantines, from a narrow projection."""
    order = F.col(cfg.order_col)
    return (
        _ids(df, cfg).join(repeated_ids(df, cfg), cfg.unique_key)
        .filter(F.col("kept").isNull() | (order != F.col("kept")))
        .select(cfg.order_col)
    )


def flag_rows(df: DataFrame, cfg: GateConfig = GateConfig(), *, dup_strategy: str = "join") -> DataFrame:
    """Coerce and evaluate every gate rule; adds the rule columns and ``any_flag``.

    The result keeps every input column; the binary flags are replaced by their 0/1
    values and ``ts`` and ``crt_value`` are added. ``dup_strategy``:

    * ``join`` (default) -- repeated ids come from a narrow projection and an aggregate per id and are
      joined with the rows; Spark broadcasts them while they are few. A hot id is never sorted in one task.
    * ``window`` -- one window over the rows, partitioned by the call id: a single
      pass, for inputs without a hot id whose text columns are pruned anyway.
    * ``none`` -- the duplicate rule is left false; incremental gates judge
      duplicates against all rows landed so far instead.
    """
    dup_name = duplicate_flag_name(cfg)
    out = judge_rows(df, cfg)
    if cfg.unique_key not in df.columns or dup_strategy == "none":
        out = out.withColumn(dup_name, F.lit(False))
    elif dup_strategy == "window":
        out = out.withColumn(dup_name, duplicate_flag(cfg, cfg.timestamp_col in df.columns))
    elif dup_strategy == "join":
        out = mark_copies(out, repeated_ids(df, cfg), cfg)
    else:
        raise ValueError(f"unknown dup_strategy {dup_strategy!r}")
    return out.withColumn(ANY_FLAG, _any_of(rule_columns(df.columns, cfg)))


def _any_of(rules: list[str]) -> Column:
    return reduce(Column.__or__, map(F.col, rules))


CLEAN, QUARANTINED = "clean", "quarantined"


def write_gated(df: DataFrame, cfg: GateConfig, path: str, period: str = "month") -> DataFrame | None:
    """Judge every row of ``df`` and write it with its verdicts below the new folder ``path``.

    Clean rows lie in ``gate_state=clean`` and the others in ``gate_state=quarantined``, each with one
    folder ``stored_part=<first day>`` for every ``period`` of call times. Rows are read and written once.
    Only those whose id may be a repeated one are first written as ``gate_state=open``, then joined with the
    repeated ids and written again. Texts of outcome flags are kept for quarantined rows.
    Returns the repeated ids, or None if there is no id column.
    """
    dup, key = duplicate_flag_name(cfg), cfg.unique_key
    rules = rule_columns(df.columns, cfg)
    texts = [flag_text(c) for c in cfg.binary_columns if c in df.columns]
    outcome = F.when(F.col("_open"), "open").when(F.col(ANY_FLAG), QUARANTINED).otherwise(CLEAN)

    def write(rows: DataFrame, gate_pass: int) -> None:
        placed = rows.withColumn(ANY_FLAG, _any_of(rules)).withColumns({
            "gate_state": outcome, PART: F.to_date(F.date_trunc(period, "ts")).cast("string"),
            "gate_pass": F.lit(gate_pass)})
        kept = {c: F.when(F.col("gate_state") != CLEAN, F.col(c)) for c in texts}
        (placed.withColumns(kept).drop("_open").write.mode("append")
         .partitionBy("gate_state", PART, "gate_pass").parquet(path))

    judged = judge_rows(df, cfg).withColumn(dup, F.lit(False))
    if key not in df.columns:
        write(judged.withColumn("_open", F.lit(False)), 1)
        return None
    repeated = repeated_ids(df, cfg)
    usable = F.when(valid_key(key), F.col(key))
    write(add_suspects(judged, usable, repeated.select(key), "_open"), 1)
    places = [StructField("gate_state", StringType()), StructField(PART, StringType()),
              StructField("gate_pass", IntegerType())]
    written = df.sparkSession.read.schema(StructType([*judged.schema.fields, *places])).parquet(path)
    still_open = written.where("gate_state = 'open'").select(judged.columns)
    write(mark_copies(still_open.drop(dup), repeated, cfg).withColumn("_open", F.lit(False)), 2)
    return repeated


@dataclass
class GateSplit:
    """Clean rows, quarantined rows and the reasons of the quarantined rows."""

    clean: DataFrame
    quarantined: DataFrame
    reasons: DataFrame


def split_rows(flagged: DataFrame, cfg: GateConfig = GateConfig()) -> GateSplit:
    """Split a flagged frame into clean and quarantined rows, with reasons."""
    rules = flagged_rules(flagged, cfg)
    data_cols = [c for c in flagged.columns if c not in rules and c != ANY_FLAG]
    texts = [flag_text(c) for c in cfg.binary_columns]
    keep = [cfg.order_col] + ([cfg.unique_key] if cfg.unique_key in flagged.columns else [])
    return GateSplit(
        clean=flagged.filter(~F.col(ANY_FLAG)).select(*data_cols).drop(*texts),
        quarantined=flagged.filter(F.col(ANY_FLAG)).select(*data_cols),
        reasons=flagged.filter(F.col(ANY_FLAG)).select(*keep, *rules, ANY_FLAG),
    )


def flagged_rules(flagged: DataFrame, cfg: GateConfig) -> list[str]:
    """Rule column names present on a flagged frame, in rule order."""
    every = {*cfg.required_columns, *cfg.binary_columns, cfg.timestamp_col}
    return [name for name in rule_columns(sorted(every), cfg) if name in flagged.columns]


def duplicate_stats(df: DataFrame, cfg: GateConfig = GateConfig(), repeated: DataFrame | None = None) -> DataFrame:
    """One row of duplicate counts under the policy.

    ``repeated`` are the :func:`repeated_ids` of ``df`` where they are known already. Else the ids
    alone are counted; partial aggregation keeps the exchange small.
    """
    policy, key = cfg.dupe_policy, cfg.unique_key
    present = key in df.columns
    if not present:
        repeated = df.sparkSession.createDataFrame([], "copies bigint")
    elif repeated is None:
        repeated = df.filter(valid_key(key)).groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    kept = F.lit(0) if policy == "quarantine_all" else F.col("duplicate_ids_count")
    return repeated.agg(
        F.count(F.lit(1)).alias("duplicate_ids_count"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("duplicate_rows_involved"),
    ).select(
        "duplicate_ids_count", "duplicate_rows_involved",
        (F.col("duplicate_rows_involved") - kept).cast("bigint").alias("duplicate_rows_removed_extras"),
        F.lit(present).alias("unique_key_present"), F.lit(policy).alias("dupe_policy"),
    )


def flag_summary(flagged: DataFrame, rules: list[str]) -> DataFrame:
    """One row: totals, quarantine rate and a map of every rule's rate over all rows."""
    aggs = [
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col(ANY_FLAG)).alias("rows_flagged"),
    ] + [F.avg(F.col(r).cast("double")).alias(f"_rate_{i}") for i, r in enumerate(rules)]
    row = flagged.agg(*aggs)
    rates = F.map_from_arrays(
        F.array(*[F.lit(r) for r in rules]),
        F.array(*[F.coalesce(F.col(f"_rate_{i}"), F.lit(0.0)) for i in range(len(rules))]),
    )
    return row.select(
        "rows_total",
        "rows_flagged",
        (F.col("rows_total") - F.col("rows_flagged")).alias("rows_clean"),
        F.coalesce(F.try_divide(F.col("rows_flagged").cast("double"), F.col("rows_total")), F.lit(0.0))
        .alias("quarantine_rate"),
        rates.alias("all_flag_rates"),
    )


def integrity_summary(flagged: DataFrame, raw: DataFrame, cfg: GateConfig = GateConfig(),
                      repeated: DataFrame | None = None) -> DataFrame:
    """Gate totals and rates joined with the duplicate stats; one row.

    Both sides are single-row aggregates, so the cross join is of two rows.
    """
    rules = rule_columns(raw.columns, cfg)
    return flag_summary(flagged, rules).crossJoin(duplicate_stats(raw, cfg, repeated))


def top_flag_rates(summary: DataFrame, rules: list[str], top_n: int = 10) -> DataFrame:
    """The ``top_n`` highest rule rates; ties keep rule order. One row per rule."""
    entries = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.lit(r).alias("flag"),
                   F.col("all_flag_rates")[r].alias("rate")) for i, r in enumerate(rules)]
    )
    exploded = summary.select(F.inline(entries))
    # At most one row per rule: the ordering window runs over a handful of rows.
    w = Window.orderBy(F.col("rate").desc(), F.col("pos").asc())
    return (
        exploded.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= top_n)
        .select("position", "flag", "rate")
        .orderBy("position")
    )


def quarantine_by_rep(flagged: DataFrame, rules: list[str], reps: DataFrame | None = None) -> DataFrame:
    """Gate verdicts per agent and call day, to find agents and sites whose exports break rules.

    Agents are the trimmed ``rep_id`` with missing spellings as ``UNKNOWN``; the day is
    the parsed call time's date, null for rows whose time does not parse. Per group:
    ``rows``, ``quarantined``, ``quarantine_rate`` and, under each rule's name, the rows
    that rule flags. With ``reps`` the agent's ``team`` and ``site`` are added
    (``UNROSTERED`` when the agent is not on the roster); the roster is joined to the
    aggregated rows, not to the calls.
    """
    rep = clean_label("rep_id") if "rep_id" in flagged.columns else F.lit("UNKNOWN")
    grouped = flagged.groupBy(rep.alias("rep_id"), F.to_date("ts").alias("call_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ANY_FLAG)).alias("quarantined"),
        *[F.count_if(F.col(r)).alias(r) for r in rules],
    )
    rate = (F.col("quarantined") / F.col("rows")).alias("quarantine_rate")
    out = grouped.select("rep_id", "call_date", "rows", "quarantined", rate, *rules)
    if reps is None:
        return out
    roster = reps.select("rep_id", "team", "site")
    joined = out.join(roster, "rep_id", "left")
    return joined.select(
        "rep_id", "call_date",
        F.coalesce(F.col("team"), F.lit(UNROSTERED)).alias("team"),
        F.coalesce(F.col("site"), F.lit(UNROSTERED)).alias("site"),
        "rows", "quarantined", "quarantine_rate", *rules,
    )
