"""Ready-made corpus reports, each a function of ``(spark, data_dir)`` over a folder of Parquet tables.

They apply the operators of this package to whole tables and reduce what these return to the
digests, counts and places that a report can hold. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callguard.llm import (
    byte_pairs, dialogues, licenses, near_copies, packing, periodic_runs, personal_data, quality, sharding, source_mix,
    spelling_variants, toxicity, vector_graph,
)
from callguard.sources.tables import read_table

SHARDS = 8
TOXIC = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from fitting; its id alone decides, for about a third."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each piece of each document with its ids, their checksum and its place in the packed sequences."""
    pieces = packing.pack(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all documents lie in training sequences of at most 2048 tokens, with checksums for the ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how its wording differs."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document; shards have equal row counts and the same mix of sources."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleave(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for each document."""
    rows = quality.ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE_RULES)).alias("base_failed"), quality.passes().alias("kept"), "failed_rules",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    groups = near_copies.group_near_copies(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def speaker_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return dialogues.render(dialogues.perspectives(read_table(spark, data_dir, "conversations")))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model fitted on documents that are labelled and not held out.

    The labels used are chosen by a hash of their ids and bounded in number, so that they can
    be broadcast and only the texts they need are read into the fit.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.FIT_ROWS)
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "clause_weight")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and scores of personal data in each document."""
    found = personal_data.find_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    base = F.sha2(F.expr(personal_data.span_list(personal_data.BASE_KINDS)), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), F.expr(personal_data.span_list()).alias("spans"),
                        F.col("spans.score").alias("scores"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near duplicates each embedding has, and the group it belongs to."""
    return vector_graph.link_near_vectors(read_table(spark, data_dir, "embeddings"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded with the many-language vocabulary and decoded again, as digests."""
    ranks = byte_pairs.parse_ranks(byte_pairs.read_bytes(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.round_trip_digests(docs, ranks).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, its longest one, and digests of all
    runs and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as shrinking, r.start as start, r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select("doc_id", "collapsed", longest.alias("longest"), F.size("runs").cast("long").alias("n_runs"),
                        lines.alias("lines")).select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), (-F.col("longest.shrinking")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.shrinking) div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"), source_mix.word_count())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies", "rate")


def word_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the documents with the more frequent spelling it belongs to."""
    return spelling_variants.group_variants(spelling_variants.count_words(docs))
