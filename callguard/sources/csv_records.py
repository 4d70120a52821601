"""Reading CSV files with a header whose quoted fields may span lines.

Spark reads such a file in one task, since a line does not tell whether it lies inside a quoted field.
Files up to ``WHOLE_FILE`` bytes are read like that. If an export has a larger one, its lines are read
in splits instead and joined into blocks of some thousand lines. For each block it is noted whether the
text stands inside quotes after it, both if it began outside and if it began inside. Following the blocks
of a file then tells how each of them really began, and so where every record starts. The text stays in
its block: only numbers about blocks, and records that go on in the next block, are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callguard.sources.tables import materialize

WHOLE_FILE = 256 << 20
FORMAT = {"quote": '"', "escape": '"', "multiLine": True, "mode": "PERMISSIVE",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# The file of a record, and numbers without a gap that follow the order of the records in each file.
FILE, PLACE = "_file", "_place"

# The start of a quoted field, and whole fields. Quotes within an unquoted field are text.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}"[^,\n]*+|[^",\n][^,\n]*+)?+'
# Matches text that starts outside quotes and ends inside.
_ENDS_INSIDE = rf"\A(?:{_FIELD}[,\n])*+{_QUOTED}\z"
# The next record, after any blank lines. The last one may break off inside a quoted field.
_FIELD_OR_START = rf'(?:{_QUOTED}(?:"[^,\n]*+|\z)|[^",\n][^,\n]*+)?+'
_RECORD = rf"(?:\r?\n)*+(?!\r?\z)({_FIELD_OR_START}(?:,{_FIELD_OR_START})*+)(?:\n|\z)"


def read_records(spark: SparkSession, path: str, null_value: str = "", whole_file: int = WHOLE_FILE) -> DataFrame:
    """All records below ``path`` as string columns named by the header, with ``FILE`` and ``PLACE``.

    Unquoted fields equal to ``null_value`` are null. Lines of files above ``whole_file`` bytes end with
    a line feed, or with a carriage return and a line feed; fields then have line feeds alone.
    """
    options = FORMAT | {"nullValue": null_value}
    whole = spark.read.options(header=True, **options).csv(path)
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if largest is None or largest <= whole_file:
        return whole.select("*", F.col("_metadata.file_path").alias(FILE), F.monotonically_increasing_id().alias(PLACE))
    fields = ", ".join(f"_c{i} string" for i in range(len(whole.columns)))
    parsed = _record_texts(spark, path).select(
        F.from_csv("_text", fields, {k: str(v) for k, v in options.items()} | {"lineSep": "\n"}).alias("_fields"), FILE, PLACE)
    return parsed.select("_fields.*", FILE, PLACE).toDF(*whole.columns, FILE, PLACE)


def _record_texts(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but the headers, with ``FILE`` and ``PLACE``."""
    blocks = materialize(_blocks(spark, path), "csv_blocks")
    began = materialize(_began(blocks), "csv_block_starts")
    inside = F.col("_inside") == 1
    # Going on inside a quoted field is like opening one.
    text = F.when(inside, F.concat(F.lit('"'), "_text")).otherwise(F.col("_text"))
    pieces = blocks.select(FILE, "_split", "_block", "_text").join(F.broadcast(began), "_block").select(
        "*", F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD), 1)).alias("_at", "_piece")).withColumn(
        PLACE, F.col("_earlier") + F.col("_at") + F.when(inside, 0).otherwise(1)).where(F.col(PLACE) > 1)
    goes_on = inside & (F.col("_at") == 0)
    breaks_off = (F.col("_ends_inside") == 1) & (F.col(PLACE) == F.col("_earlier") + F.col("_records"))
    cut = pieces.where(goes_on | breaks_off).withColumn(
        "_piece", F.when(goes_on, F.expr("substring(_piece, 2)")).otherwise(F.col("_piece")))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("_split", "_block", "_piece"))), lambda piece: piece["_piece"])
    glued = materialize(cut.groupBy(FILE, PLACE).agg(
        F.array_join(in_order, "\n").alias("_piece"), F.first("_return").alias("_return")), "csv_cut_records")
    records = pieces.where(~(goes_on | breaks_off)).select(glued.columns).unionByName(glued)
    return records.select(FILE, PLACE, F.when(
        F.col("_return"), F.regexp_replace("_piece", r"\r(?=\n|\z)", "")).otherwise(F.col("_piece")).alias("_text"))


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Consecutive lines as one text, and for a start outside or inside quotes, where the text stands after them
    and how many records start in them."""
    def join_lines(batches):
        for batch in batches:
            of_split = pa.Table.from_batches([batch]).group_by([FILE, "_split"], use_threads=False).aggregate([("value", "list")])
            texts = pc.binary_join(of_split["value_list"], pa.scalar("\n", batch["value"].type))
            yield from pa.table({FILE: of_split[FILE], "_split": of_split["_split"], "_text": texts}).to_batches()

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias("_split"), "value")
    joined = lines.mapInArrow(join_lines, f"{FILE} string, _split bigint, _text string")
    opened = F.concat(F.lit('"'), "_text")
    return joined.select(
        "*", F.monotonically_increasing_id().alias("_block"),
        F.col("_text").rlike(_ENDS_INSIDE).cast("int").alias("_if_out"), opened.rlike(_ENDS_INSIDE).cast("int").alias("_if_in"),
        F.regexp_count("_text", F.lit(_RECORD)).alias("_starts_out"),
        (F.regexp_count(opened, F.lit(_RECORD)) - 1).alias("_starts_in"),
        F.col("_text").rlike(r"\A[^\n]*+(?<=\r)").alias("_return"))


def _began(blocks: DataFrame) -> DataFrame:
    """One row of numbers for each block: whether it begins and ends inside quotes, the records that start before it
    in its file and in it, and whether the file's lines end with a carriage return, as its first line tells.

    A block that ends alike from both sides settles where the text stands; later ones keep or flip it.
    """
    in_file = Window.partitionBy(FILE).orderBy("_split", "_block")
    flips = F.sum((F.col("_if_out") > F.col("_if_in")).cast("int")).over(in_file)
    settled = F.last(F.when(F.col("_if_out") == F.col("_if_in"), F.col("_if_out") + F.col("_flips")), ignorenulls=True)
    ends = blocks.drop("_text").withColumn("_flips", flips).withColumn(
        "_ends_inside", (F.coalesce(settled.over(in_file), F.lit(0)) + F.col("_flips")) % 2)
    known = ends.withColumn("_inside", F.lag("_ends_inside", 1, 0).over(in_file)).withColumn(
        "_records", F.when(F.col("_inside") == 1, F.col("_starts_in")).otherwise(F.col("_starts_out")))
    earlier = F.sum("_records").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return known.select("_block", "_inside", "_ends_inside", "_records", F.coalesce(earlier, F.lit(0)).alias("_earlier"),
                        F.first("_return").over(in_file).alias("_return"))
