"""Reading raw call exports delivered as CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callguard.sources.csv_records import FILE, PLACE, read_records
from callguard.sources.tables import materialize

# Cell values that a CSV export uses for a missing value; they are read as null.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def read_call_export(spark: SparkSession, path: str, types: dict[str, str] | None = None,
                     number_as: str | None = None) -> DataFrame:
    """Read a CSV export with a header into string columns.

    Quoted fields may span lines and double their quotes. Header names are trimmed;
    cell text is kept as it is, except that the exact missing-value tokens become null.
    ``types`` casts named columns after that mapping (``{"row_seq": "bigint"}``).

    ``number_as`` names a column to add for exports without a sequence of their own: records
    count from 1, by file path and then by their place in the file. The rows are then
    written once, so that every later step sees the same numbers.

    Large files are read by several tasks (see ``sources.csv_records``).
    """
    raw = read_records(spark, path)
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    if number_as in trimmed.columns:
        raise ValueError(f"the export already has a column {number_as}")
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    types = types or {}
    cols = []
    for c in trimmed.drop(FILE, PLACE).columns:
        v = F.when(F.array_contains(tokens, F.col(c)), F.lit(None)).otherwise(F.col(c))
        if c in types:
            v = v.cast(types[c])
        cols.append(v.alias(c))
    if number_as is None:
        return trimmed.select(*cols)
    return _numbered(materialize(trimmed.select(*cols, FILE, PLACE), "call_export"), number_as)


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Turn ``_file`` and ``_place`` into one sequence.

    The places of a file's records follow each other without a gap.
    Only one row for each file is put in order.
    """
    files = rows.groupBy(F.col("_file").alias("_of")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_of", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = rows.join(materialize(starts, "export_files"), F.col("_file") == F.col("_of"))
    return numbered.withColumn(name, F.col("_place") + F.col("_shift")).drop("_file", "_place", "_of", "_shift")
