"""Dealing rows out to shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank says
how far into its source it stands, so sorting all rows by it interleaves the sources in
proportion, and any stretch of that order holds each source at its overall share. Equal
stretches become the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callguard.llm.batches import saved

# Ranks are counted within buckets of about this many rows, at least LEAST_BUCKETS of them.
BUCKET_ROWS = 100_000
LEAST_BUCKETS = 1024


def interleave(df: DataFrame, shards: int, row_id: str = "doc_id", source: str = "source",
               seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0.

    Shard sizes differ by one row at most, and every shard holds each source close to its
    share of all rows: sources with few rows shift the cuts between shards by a few rows. The
    same ids, sources and seed give the same shards.

    Ranks come from bucket counts and from windows inside single buckets, so neither a source
    with a third of all rows nor the order over all rows ever passes through one task. A null
    source is a source of its own. Repeated ids are dealt out like other rows, and rows with
    a null id in the order they are read. Columns named ``shard`` or ``slot`` are replaced,
    others pass through. No rows give no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")])
    place = F.coalesce(F.col(row_id).cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    dealt = saved(
        df.select(row.alias("row"), F.col(source).alias("source"), _uniform(seed, place).alias("key")), "dealt"
    )
    total = dealt.count()
    buckets = max(LEAST_BUCKETS, -(-total // BUCKET_ROWS))

    in_source = _positions(dealt, ["source"], "key", buckets)
    start = _uniform(seed, F.coalesce(F.col("source").cast("string"), F.lit("no source")))
    fraction = (F.col("position") + start) / F.col("rows")
    # A source's start within its first step keeps small sources from all meeting in the middle.
    mixed = in_source.select("row", "key", "source", fraction.alias("fraction"))
    placed = _positions(mixed, [], "fraction", buckets, ["source", "key"])
    shard = F.expr(f"position * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")
    )


def _uniform(seed: int, value: Column) -> Column:
    """A number from 0 up to 1 that the seed and the value decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 11) / F.lit(float(1 << 53))


def _positions(df: DataFrame, groups: list[str], key: str, buckets: int, ties: list[str] = ()) -> DataFrame:
    """Add ``position``, from 0 by ``key`` within each group, and ``rows``, the group's size.

    ``key`` lies evenly between 0 and 1. The window over a group's buckets has one row for
    each bucket, and the window over rows covers one bucket.
    """
    bucketed = df.withColumn("bucket", F.floor(F.col(key) * buckets))
    counts = bucketed.groupBy(*groups, "bucket").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(g).alias(f"of_{g}") for g in groups], F.col("bucket").alias("of_bucket"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("rows"),
    )
    inside = Window.partitionBy(*groups, "bucket").orderBy(key, *ties)
    same = F.col("bucket") == F.col("of_bucket")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    numbered = bucketed.withColumn("number", F.row_number().over(inside))
    joined = numbered.join(starts, same)
    return joined.select(*df.columns, (F.col("start") + F.col("number") - 1).alias("position"), "rows")
