"""Merging late corrections into the stored clean calls of a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callguard.functions.coerce import coerce_flag, coerce_numeric
from callguard.operators.membership import add_suspects
from callguard.operators.updates import CHANGE_FIELDS, is_delete
from callguard.plans.run import RunOutputs
from callguard.sources.stored import PART
from callguard.sources.tables import materialize

# For each field and for the call as a whole, the time and id of the last correction that reached it.
CORRECTED = "corrected_by"
REMOVED, ORPHANS = "calls_removed", "orphan_updates"
_WHOLE = "call"


def latest_changes(updates: DataFrame) -> DataFrame:
    """One row for each call id: whether a change deletes it, and for each field the latest change that
    sets it, as a struct of its time, id and text. ``call`` is the latest change of any kind."""
    at = [F.col("updated_at"), F.col("update_id")]
    sets = {f: ~is_delete(F.col("change_type")) & F.col(f).isNotNull() for f in CHANGE_FIELDS if f in updates.columns}
    return updates.groupBy("interaction_id").agg(
        F.max(is_delete(F.col("change_type"))).alias("deleted"), F.max(F.struct(*at)).alias(_WHOLE),
        *[F.max(F.when(given, F.struct(*at, F.col(f).alias("text")))).alias(f) for f, given in sets.items()])


def merge_corrections(out: RunOutputs, updates: DataFrame) -> bool:
    """Merge ``updates`` into the table ``calls_clean`` of a run. Returns whether anything changed.

    Each field takes the value of the latest upsert that sets it, and a delete removes the call for good.
    Every call remembers which change set which field, so changes may come late, again, or in
    several batches. Only parts of the table with calls that change are written anew, and of these only calls
    that may have a change enter a join. Removed calls are noted in ``calls_removed``; changes whose id
    is on no clean call are set aside in ``orphan_updates``. All of this counts at once or not at all.
    """
    store = out.store
    changes = materialize(latest_changes(updates.where("interaction_id is not null")), "corrections")
    fields = {f: target for f, target in CHANGE_FIELDS.items() if f in changes.columns}
    calls = store.read("calls_clean", part_as=PART)
    merged = _merged(calls, changes, fields)
    touched = {row[PART] for row in merged.where("_moves").select(PART).distinct().collect()}
    made = []
    if touched:
        ids = changes.select("interaction_id")
        marked = add_suspects(store.read("calls_clean", touched, PART), F.col("interaction_id"), ids, "_suspect")
        same = marked.where("not _suspect").drop("_suspect")
        if CORRECTED not in same.columns:
            same = same.withColumn(CORRECTED, F.lit(None).cast(merged.schema[CORRECTED].dataType))
        moved = _merged(marked.where("_suspect").drop("_suspect"), changes, fields).where("not _gone").drop("_moves", "_gone")
        order = out.gate.order_col
        gone = merged.where("_gone").select(order, "interaction_id", F.col(f"{CORRECTED}.{_WHOLE}.update_id").alias("update_id"))
        made = [store.add(REMOVED, gone), store.rewrite("calls_clean", same.unionByName(moved), touched)]
    orphans = updates.join(calls.select("interaction_id"), "interaction_id", "left_anti")
    if REMOVED in store:
        orphans = orphans.join(store.read(REMOVED).select("interaction_id"), "interaction_id", "left_anti")
    if ORPHANS in store:
        orphans = orphans.join(store.read(ORPHANS).select("update_id"), "update_id", "left_anti")
    orphans = materialize(orphans.select(updates.columns), "orphans")
    if not orphans.isEmpty():
        made.append(store.add(ORPHANS, orphans))
    if made:
        store.commit(*made)
    return bool(made)


def corrected_calls(out: RunOutputs) -> DataFrame:
    """The clean calls as merged so far, with ``last_update_id``, the last change that reached each."""
    calls = out.read(out.store.spark, "calls_clean")
    if CORRECTED not in calls.columns:
        return calls.withColumn("last_update_id", F.lit(None).cast("long"))
    return calls.withColumn("last_update_id", F.col(f"{CORRECTED}.{_WHOLE}.update_id")).drop(CORRECTED)


def _merged(calls: DataFrame, changes: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Calls with the values that the changes leave; ``_moves`` marks those that change, ``_gone`` those deleted."""
    known = CORRECTED in calls.columns
    new = changes.select(*[F.col(c).alias(f"_{c}") for c in changes.columns])
    joined = calls.join(new, F.col("interaction_id") == F.col("_interaction_id"), "left")

    def seen(field: str) -> Column:
        """The last change known so far."""
        return F.col(f"{CORRECTED}.{field}") if known else F.lit(None).cast("struct<updated_at:timestamp_ntz,update_id:bigint>")

    def change(field: str) -> Column:
        at = F.col(f"_{field}")
        return F.when(at.isNotNull(), F.struct(at.updated_at.cast("timestamp_ntz").alias("updated_at"), at.update_id.alias("update_id")))

    later = {f: F.coalesce(change(f) > seen(f), change(f).isNotNull()) for f in [_WHOLE, *fields]}
    values = {}
    for field, target in fields.items():
        text = F.col(f"_{field}").text
        parsed = coerce_numeric(text) if target == "crt_value" else coerce_flag(text)
        values[target] = F.when(later[field], parsed).otherwise(F.col(target))
    gone = F.coalesce("_deleted", F.lit(False))
    moves = later[_WHOLE] | gone
    for field in fields:
        moves = moves | later[field]
    last = F.struct(*[F.when(later[f], change(f)).otherwise(seen(f)).alias(f) for f in later])
    return joined.withColumns(values | {CORRECTED: last, "_moves": moves, "_gone": gone}).drop(*new.columns)
