"""Repeat contacts of a landing stream, from state that Spark keeps for each call id and customer.

Two streams run one after the other. The first counts the rows of each call id. A clean call whose
id is new enters; once the id comes again, the call is withdrawn, as in the batch gate. These
changes are the input of the second stream, which keeps the calls of each customer and time span and
counts anew only where a change belongs. A micro-batch therefore costs as much as its own calls and those
within the window of them, however long the history is.

A call counts if it entered and was never withdrawn. Changes that arrive twice or out of order, as
after a failure, give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callguard.config import GateConfig, ScoreConfig
from callguard.functions.coerce import strip_ws, valid_key
from callguard.operators.gate import ANY_FLAG, flag_rows
from callguard.operators.ordering import epoch_micros, time_bucket
from callguard.sources.stored import StoredTables

CHANGES = "customer string, at bigint, row_seq bigint, withdrawn boolean"
COUNTS, APPLIED = "repeat_counts", "applied_batches"
HOUR = 3_600_000_000


def _own_key(row: Column) -> Column:
    """A key that only this row has."""
    return F.concat(F.lit("\u0000"), row.cast("string"))


def call_changes(stream: DataFrame, cfg: GateConfig = GateConfig()) -> DataFrame:
    """Calls that enter or are withdrawn, from a stream of landed rows; use output mode ``update``."""
    if cfg.dupe_policy != "quarantine_all":
        raise ValueError("a stream of repeat contacts supports the quarantine_all policy")
    row, key, customer = F.col(cfg.order_col), F.col(cfg.unique_key), strip_ws("customer_phone")
    judged = flag_rows(stream, cfg, dup_strategy="none")
    # Placeholder ids are never duplicates, and calls without a customer count for no one.
    calls = judged.select(
        F.when(valid_key(key), key).otherwise(_own_key(row)).alias("id"),
        F.struct(
            # Rows of earlier micro-batches come first, so the call that may have entered is kept.
            F.current_timestamp().alias("landed"), row.cast("bigint").alias("row_seq"),
            F.coalesce(customer, _own_key(row)).alias("customer"), epoch_micros("ts").alias("at"),
            (~F.col(ANY_FLAG)).alias("clean"),
        ).alias("call"),
    )
    seen = calls.groupBy("id").agg(F.min("call").alias("call"), F.count(F.lit(1)).alias("n"))
    return seen.where("call.clean").select("call.customer", "call.at", "call.row_seq", (F.col("n") > 1).alias("withdrawn"))


def changed_spans(changes: DataFrame, window_hours: float = 72.0, span_hours: float = 24.0) -> DataFrame:
    """All calls that matter to the spans of time that a change belongs to; use output mode ``update``.

    A span needs its own calls and those up to a window before it. Each call is kept once for every
    span that needs it: shorter spans spread a busy customer over more tasks and keep more copies.
    """
    width = int(round(span_hours * HOUR))
    later = -(-int(round(window_hours * HOUR)) // width)
    first = time_bucket(F.col("at"), width)
    spread = changes.select("customer", F.explode(F.sequence(first, first + later)).alias("span"),
                            F.struct("row_seq", "at", "withdrawn", first.alias("home")).alias("change"))
    return spread.groupBy("customer", "span").agg(F.collect_set("change").alias("changes"))


def count_spans(spans: DataFrame, window_hours: float = 72.0) -> DataFrame:
    """``row_seq`` and ``repeat_count_in_window`` of the calls in these spans; null for withdrawn calls."""
    calls = spans.select("customer", "span", F.inline("changes")).groupBy("customer", "span", "row_seq").agg(
        F.max("withdrawn").alias("withdrawn"), F.first("at").alias("at"), F.first("home").alias("home"))
    span = Window.partitionBy("customer", "span", "withdrawn")
    earlier = F.row_number().over(span.orderBy("at", "row_seq")) - 1
    too_old = F.count(F.lit(1)).over(
        span.orderBy("at").rangeBetween(Window.unboundedPreceding, -int(round(window_hours * HOUR)) - 1))
    counted = calls.withColumn("repeat_count_in_window", F.when(~F.col("withdrawn"), earlier - too_old))
    return counted.where("span = home").select("row_seq", "repeat_count_in_window")


def _latest(counts: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("batch", "repeat_count_in_window"), "batch").alias("newest")
    return counts.groupBy("row_seq").agg(newest).select("row_seq", "newest.*")


def store_counts(store: StoredTables, counts: DataFrame, batch: int, fold_parts: int = 100) -> None:
    """Add the counts of a micro-batch to the stored ones; a batch that is stored already changes nothing.

    Once ``fold_parts`` batches have been added, outdated counts are left out of the table.
    """
    if APPLIED in store and store.read(APPLIED).first().batch >= batch:
        return
    counts = counts.withColumn("batch", F.lit(batch).cast("bigint"))
    if len(store.parts.get(COUNTS, {})) >= fold_parts:
        change = store.write(COUNTS, _latest(store.read(COUNTS).unionByName(counts)))
    else:
        change = store.add(COUNTS, counts)
    store.commit(change, store.write(APPLIED, store.spark.range(1).select(F.lit(batch).cast("bigint").alias("batch"))))


def start_repeat_streams(stream: DataFrame, state_dir: str, cfg: GateConfig = GateConfig(), score: ScoreConfig = ScoreConfig(),
                         span_hours: float = 24.0, processing_time: str | None = None,
                         fold_parts: int = 100) -> list[StreamingQuery]:
    """Keep the repeat counts below ``state_dir`` current with a stream of landed rows.

    Everything that has landed is processed before this returns, unless ``processing_time`` is given:
    then both streams go on until they are stopped. Call it again with the same folder to resume; the
    checkpoints lie there too. Read the result with :func:`repeat_counts`. For a long history, let
    ``spark.sql.streaming.stateStore.providerClass`` name Spark's RocksDB store, which keeps state on disk.
    """
    spark, root = stream.sparkSession, state_dir.rstrip("/")
    changes = f"{root}/changes"
    # The second stream needs the folder to exist.
    spark.createDataFrame([], CHANGES).write.mode("append").parquet(changes)

    def keep_changes(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(changes)

    def keep_counts(batch: DataFrame, number: int) -> None:
        store_counts(StoredTables(spark, f"{root}/tables"), count_spans(batch, score.repeat_window_hours), number, fold_parts)

    def start(df: DataFrame, keep, name: str) -> StreamingQuery:
        writer = df.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{root}/checkpoints/{name}")
        trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
        query = writer.trigger(**trigger).start()
        if not processing_time:
            query.awaitTermination()
        return query

    entered = start(call_changes(stream, cfg), keep_changes, "ids")
    landed = spark.readStream.schema(CHANGES).parquet(changes)
    return [entered, start(changed_spans(landed, score.repeat_window_hours, span_hours), keep_counts, "customers")]


def repeat_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``row_seq``, ``repeat_count_in_window`` and ``is_repeat_contact`` of every clean call so far."""
    counts = _latest(StoredTables(spark, f"{state_dir.rstrip('/')}/tables").read(COUNTS))
    count = F.col("repeat_count_in_window").cast("bigint")
    return counts.where(count.isNotNull()).select(
        "row_seq", count.alias("repeat_count_in_window"), (count > 0).cast("int").alias("is_repeat_contact"))
