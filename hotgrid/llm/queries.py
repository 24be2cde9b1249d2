"""The operators of this package applied to the document tables.

Each function takes a session and the folder of the tables and returns the
operator's result for every document, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.alignment import alignment_report
from hotgrid.llm.fingerprints import edited_fingerprints
from hotgrid.llm.licenses import license_report
from hotgrid.llm.mixing import mixing_report
from hotgrid.llm.near_duplicates import Similarity, near_duplicate_groups
from hotgrid.llm.packing import pack_documents
from hotgrid.llm.passages import repeated_passages
from hotgrid.llm.quality import measures, ordered_rules, rejecting_rule
from hotgrid.llm.repeated_lines import without_repeated_lines
from hotgrid.llm.secrets import KNOWN_KINDS, find_secrets
from hotgrid.llm.sharding import sharded
from hotgrid.llm.tables import documents, labels
from hotgrid.llm.toxicity import toxicity_score, train_classifier


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group over four-word shingles, and whether it is kept."""
    groups = near_duplicate_groups(documents(spark, tables_dir), Similarity(width=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into windows of 2,048 with little padding."""
    return pack_documents(documents(spark, tables_dir), word_vocabulary())


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mixture of sources takes each document, and its source's target."""
    return mixing_report(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    return sharded(documents(spark, tables_dir), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by known format, and all spans as one string."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = documents(spark, tables_dir).select("doc_id", find_secrets("text").alias("spans"))
    known = joined(F.filter("spans", lambda s: s["kind"].isin(*KNOWN_KINDS)))
    return found.select("doc_id", *map(count, KNOWN_KINDS), F.sha2(known, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules."""
    docs = documents(spark, tables_dir)
    rules = ordered_rules(docs)
    m = docs.select("doc_id", measures("text").alias("m"), rejecting_rule("text", rules).isNull().alias("passed"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return m.select("doc_id", "m.*", "passed").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edited_fingerprints(documents(spark, tables_dir))


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the rest."""
    return repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def is_held_out() -> Column:
    """A quarter of the documents, picked by a checksum of the id, never trains a classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a classifier learnt from labels outside the held-out quarter."""
    docs = documents(spark, tables_dir)
    classifier = train_classifier(docs.where(~is_held_out()), labels(spark, tables_dir).where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score("text", classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    return license_report(documents(spark, tables_dir))


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier documents, and a digest of the rest."""
    return without_repeated_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece-based vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
