"""Mixing the sources of a corpus to target weights by repeating and dropping documents.

Each source has a number of words that the mix should take from it. Entropy balancing finds
the rates at which its documents are taken: among all rates that meet the target, those that
stray least from taking every document once. Their form is known, ``exp(dual * length)``
with one dual variable for each source and at most ``most`` copies, so only the dual variables
are searched for, by Newton's method on a convex problem. Rates then become whole copies.

Documents of one source and size have one rate. So the search, the rounding and its
corrections run on counts of documents by source and size, and documents are only read to count
them and to deal the copies out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callguard.llm.batches import saved

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# How strongly a document's rate follows its length: 0 takes all documents of a source at one
# rate, 1 leaves lengths out of the measure of straying and so drops long documents first.
LENGTH_TILT = 0.25
# Relative distance from the target at which the search ends, and a bound on its steps that
# halving the range alone would meet.
CLOSE, STEPS = 1e-7, 60
# Buckets by a hash of the ids, within which documents of one source and size are ranked.
BUCKETS = 4096
# Corrections of rounded copies; each leaves less than half of the words still missing.
CORRECTIONS = 8


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``number`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, get the weights in turn and share the sum of all
    sizes by them. No target is above ``most`` times its source's size; what is left over
    goes to the other sources by weight. The table has one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(ordered)
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(number - 1, F.lit(len(weights)))]
    room = F.col("source_size") * most
    # Sources in the order in which a rising share per weight fills them.
    filling = Window.orderBy(F.col("_room") / F.col("_weight"), "number")
    filled = F.coalesce(F.sum("_room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - filled) / open_weight
    shares = sources.select("*", number.alias("number"), weight.alias("_weight"), room.alias("_room")).withColumn(
        "_share", share)
    # The share per weight is highest for the first source that doesn't fill up, and holds for the rest.
    return shares.withColumn(
        "target", F.least(F.col("_room").cast("double"), F.col("_weight") * F.max("_share").over(everything))
    ).drop("_weight", "_room", "_share")


def rates(groups: DataFrame, sources: DataFrame, most: int = MOST_COPIES, tilt: float = LENGTH_TILT) -> DataFrame:
    """Add to ``groups`` (``number``, ``size``, ``docs``) the ``rate`` at which documents are taken.

    ``sources`` has ``number``, ``source_size`` and ``target``. Each step sums the words taken and
    their slope over all groups and moves every dual variable; a step that leaves the range
    in which the solution must lie halves that range instead. Sums are decimal, so that
    equal tables give equal rates in any order of their rows.
    """
    typical = groups.groupBy("number").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("_typical"))
    shaped = saved(groups.join(typical, "number").select(
        "number", "size", "docs", F.pow(F.col("size") / F.col("_typical"), F.lit(tilt)).alias("length")), "mix_groups")
    shortest = shaped.groupBy("number").agg(F.min("length").alias("_least"))
    up = F.col("target") / F.col("source_size")
    duals = saved(sources.join(shortest, "number").select(
        "number", "target",
        F.least(F.log(up) / F.col("_least"), F.lit(0.0)).alias("low"),
        (F.lit(math.log(most)) / F.col("_least")).alias("high"),
        F.log(up).alias("dual"),
    ), "mix_duals")

    rate = F.least(F.exp(F.col("dual") * F.col("length")), F.lit(float(most)))
    words = F.col("docs") * F.col("size") * rate
    slope = F.when(rate < most, words * F.col("length")).otherwise(0.0)
    for _ in range(STEPS):
        sums = shaped.join(duals, "number").groupBy("number").agg(
            F.sum(words.cast("decimal(30,6)")).cast("double").alias("_words"),
            F.sum(slope.cast("decimal(30,6)")).cast("double").alias("_slope"))
        excess = F.col("_words") - F.col("target")
        close = F.abs(excess) <= F.col("target") * CLOSE
        low, high = F.when(excess < 0, F.col("dual")).otherwise(F.col("low")), F.when(excess > 0, F.col("dual")).otherwise(F.col("high"))
        newton = F.col("dual") - F.try_divide(excess, F.col("_slope"))
        inside = F.coalesce((newton > F.col("_low")) & (newton < F.col("_high")), F.lit(False))
        moved = duals.drop("close").join(sums, "number").select("*", close.alias("close"), low.alias("_low"), high.alias("_high"))
        duals = saved(moved.select(
            "number", "target", F.col("_low").alias("low"), F.col("_high").alias("high"), "close",
            F.when(F.col("close"), F.col("dual")).when(inside, newton)
            .otherwise((F.col("_low") + F.col("_high")) / 2).alias("dual")), "mix_duals")
        if duals.where(~F.col("close")).isEmpty():
            break
    return shaped.join(duals, "number").select("number", "size", "docs", "target", rate.alias("rate"))


def whole_copies(rated: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Turn the rates of groups into ``copies``, the number of copies that each group gives.

    Running sums of the wanted copies are rounded from the longest documents to the shortest,
    so errors don't add up. What a source then lacks or has too much is made up by
    single copies, longest first, that fit into the difference.
    """
    by_size = Window.partitionBy("number").orderBy(F.col("size").desc())
    source = Window.partitionBy("number")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.col("docs") * F.col("rate")
    up_to = F.round(F.sum(wanted).over(by_size.rowsBetween(Window.unboundedPreceding, 0)))
    above = F.round(F.coalesce(F.sum(wanted).over(before), F.lit(0.0)))
    room = F.col("docs") * most
    out = rated.withColumn("copies", F.least((up_to - above).cast("long"), room))
    for _ in range(CORRECTIONS):
        out = out.withColumn("_lack", F.round("target").cast("long") - F.sum(F.col("copies") * F.col("size")).over(source))
        free = F.when(F.col("_lack") > 0, room - F.col("copies")).otherwise(F.col("copies"))
        out = out.withColumn("_free", F.when(F.col("size") <= F.abs("_lack"), free).otherwise(0))
        left = F.abs("_lack") - F.coalesce(F.sum(F.col("_free") * F.col("size")).over(before), F.lit(0))
        step = F.least(F.col("_free"), F.greatest(F.floor(left / F.col("size")), F.lit(0)))
        out = out.withColumn("copies", F.col("copies") + F.signum("_lack").cast("long") * step).drop("_lack", "_free")
    return out


def mix_sources(df: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, tilt: float = LENGTH_TILT) -> DataFrame:
    """How often the mix takes each document of ``df``.

    ``size`` gives a document's length as a whole number. Returns one row for each row of ``df``:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (see :func:`targets`), ``rate`` and
    ``copies``, at most ``most``. A source's copies add up to its target but for less than
    its shortest documents.

    Null sources form one source. Documents without words get no copies, and a source without
    any has the target 0. Repeated rows count like others; among documents of one source and
    size, hashed ids say which get one copy more, so the same rows always give the same mix.
    Other columns of ``df`` are not used. No rows give no rows.
    """
    docs = saved(df.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
                           F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS)).alias("bucket")), "mix_documents")
    counted = saved(docs.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("held")), "mix_counts")
    sizes = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("held")).alias("source_size"))
    sources = saved(targets(sizes, weights, most), "mix_sources")
    numbered = counted.join(sources, counted.source.eqNullSafe(sources.source)).select(
        "number", "size", "bucket", "held", counted.source, "source_size", "target")
    groups = numbered.where("size > 0").groupBy("number", "size").agg(F.sum("held").alias("docs"))
    copies = saved(whole_copies(rates(groups, sources, most, tilt), most).select(
        "number", "size", "docs", "rate", "copies"), "mix_copies")

    # Every document of a group gets its even share; the first ones by bucket and hash get one more.
    earlier = Window.partitionBy("number", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    further = F.col("copies") % F.col("docs") - F.coalesce(F.sum("held").over(earlier), F.lit(0))
    dealt = saved(numbered.join(copies, ["number", "size"], "left").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("bucket").alias("_bucket"),
        "source_size", "target", "rate", F.floor(F.col("copies") / F.col("docs")).alias("_each"), further.alias("_more")),
        "mix_shares")
    ranked = Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    same = docs.source.eqNullSafe(dealt._source) & (docs.size == dealt._size) & (docs.bucket == dealt._bucket)
    taken = F.col("_each") + (F.row_number().over(ranked) <= F.col("_more")).cast("long")
    return docs.join(dealt, same).select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"),
        F.coalesce(taken, F.lit(0)).cast("int").alias("copies"))
