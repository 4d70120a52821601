"""Helpers the operators share: columns computed from texts in Arrow batches, and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from callguard.sources.tables import run_dir

# Rows handed to Python code at once. Texts can be long, so a batch is cut into slices.
SLICE_ROWS = 512


def with_text_columns(df: DataFrame, text: str, fields: list[StructField],
                      start: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """Add ``fields``, computed from the column ``text``; a null text counts as empty.

    ``start`` runs once per task and returns a function from a list of texts to one Arrow
    array per field. Columns of ``df`` named like a field are replaced, all others pass
    through unchanged. Work is per row, so nothing is shuffled.
    """
    new = {f.name.lower() for f in fields}
    if text.lower() in new:
        raise ValueError(f"{text} can't be both the text and a result")
    kept = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in new])
    schema = StructType(kept.schema.fields + fields)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                texts = [t or "" for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(texts)], schema.names)

    return kept.mapInArrow(run, schema)


def saved(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new folder of the shared work folder, and read again.

    Cuts the lineage, so that a lost executor costs a read and not the steps before it,
    and gives the planner the real size of the table.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
