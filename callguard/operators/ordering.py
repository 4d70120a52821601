"""Order-dependent computations that never gather one key or the whole table in a task.

Two patterns recur:

* Per-key running sums in time order (repeat contacts, episodes). Rows are split into
  ``(key, time bucket)`` partitions; a small table of per-bucket totals gives every
  bucket the sum of all earlier buckets of its key. A key holding a third of all rows
  is spread over as many tasks as it has buckets.
* Global positions and running sums in a total order (Pareto curve, top fractions).
  Rows are range-partitioned, numbered inside each range, and shifted by the totals of
  the earlier ranges. The table of range totals has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callguard.sources.tables import materialize

_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, as bigint."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col)


def time_bucket(micros: Column, bucket_micros: int) -> Column:
    """Floor division of a microsecond time by the bucket width."""
    return F.floor(micros / F.lit(bucket_micros)).cast("bigint")


def bucketed_running_sum(df: DataFrame, key: str, bucket: str, order: list[Column],
                         value: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``(bucket, *order)`` order.

    The running sum inside a bucket comes from a window over ``(key, bucket)``; the sum
    of the key's earlier buckets comes from a per-bucket total table, itself ordered by
    a window over ``key`` that holds one row per bucket. The totals are aggregated from
    the windowed rows, which are already clustered by ``(key, bucket)``, so the input
    is shuffled once.
    """
    local_w = (
        Window.partitionBy(key, bucket).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local_sum", F.sum(value).over(local_w))
    totals = local.groupBy(key, bucket).agg(F.sum(value).alias("_bucket_sum"))
    before_w = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        key, bucket, F.coalesce(F.sum("_bucket_sum").over(before_w), F.lit(0)).alias("_carry")
    )
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(out, F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local_sum")).drop(
        "_local_sum", "_carry"
    )


def global_positions(df: DataFrame, order: list[Column], sums: dict[str, str],
                     partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based) and inclusive running sums in one total order.

    ``sums`` maps an output column to the column it accumulates. ``order`` must be a
    total order (end it with a unique column). The frame is range-partitioned on the
    order; each range is numbered by a window over its partition id, and shifted by the
    totals of the ranges before it, a table with one row per range. The ranges are written
    once: computed twice, they could be cut at different rows.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()), "ranges"
    )
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_pos", F.count(F.lit(1)).over(w))
    for name, source in sums.items():
        local = local.withColumn(f"_s_{name}", F.sum(source).over(w))
    totals = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(source).alias(f"_t_{name}") for name, source in sums.items()]
    )
    # One row per range partition: a bounded table, ordered in a single task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_off"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    out = local.join(offsets, "_part")
    out = out.withColumn("position", (F.col("_pos_off") + F.col("_pos")).cast("bigint"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_s_{name}"))
    helpers = ["_part", "_pos", "_pos_off"] + [f"_s_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return out.drop(*helpers)


def top_k_share(values: DataFrame, value_col: str, top_frac: float) -> DataFrame:
    """One row ``n, k, share``: the sum of the k largest values over the total.

    ``k = max(1, ceil(top_frac * n))`` in double arithmetic; null values count as 0.
    Values are first counted per distinct value, so ties collapse before the ordering,
    and the running counts come from ``global_positions``.
    """
    v = F.coalesce(F.col(value_col).cast("double"), F.lit(0.0))
    counted = values.select(v.alias("_v")).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    stats = values.select(v.alias("_v")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_v"), F.lit(0.0)).alias("_total")
    )
    k = F.greatest(F.lit(1), F.ceil(F.lit(float(top_frac)) * F.col("n").cast("double"))).cast("bigint")
    stats = stats.withColumn("k", k)
    ranked = global_positions(counted, [F.col("_v").desc()], {"_cum": "_c"})
    # A single-row frame of totals joins every ranked row.
    contrib = ranked.crossJoin(F.broadcast(stats.select("k"))).select(
        (F.col("_v") * F.least(F.col("_c"), F.greatest(F.col("k") - (F.col("_cum") - F.col("_c")), F.lit(0))))
        .alias("_part_sum")
    )
    top = contrib.agg(F.coalesce(F.sum("_part_sum"), F.lit(0.0)).alias("_top"))
    share = F.when((F.col("n") == 0) | (F.col("_total") == 0), F.lit(0.0)).otherwise(
        F.col("_top") / F.col("_total")
    )
    return stats.crossJoin(top).select(
        F.col("n").cast("bigint").alias("n"), F.col("k").cast("bigint").alias("k"), share.alias("share")
    )
