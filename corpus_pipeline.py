"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a written table, and returns
those it keeps with the same columns; the last one returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callguard.llm import near_copies, personal_data, quality, reports, toxicity
from callguard.llm.batches import saved
from callguard.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts."""
    return _where(docs, quality.ledger(_wrapped(docs)), quality.passes())


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = reports.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return _where(docs, toxicity.score(_wrapped(docs), model), F.col("toxicity") < reports.TOXIC)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_copies.group_near_copies(docs)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and their lengths adjusted."""
    masked = personal_data.mask(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return masked


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the remaining documents in training sequences, with their token ids."""
    return reports.packed_pieces(docs)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near_copies", one_of_each_group),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs


def _wrapped(docs: DataFrame) -> DataFrame:
    """Whole rows beside their texts, so that no column of the documents can clash with a result."""
    return docs.select(F.struct("*").alias("document"), "text")


def _where(docs: DataFrame, judged: DataFrame, keep) -> DataFrame:
    return judged.where(keep).select("document.*").select(docs.columns)
