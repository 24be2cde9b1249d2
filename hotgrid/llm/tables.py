"""Reading the document tables, and keys that tell their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def row_key() -> Column:
    """A 64-bit key of a row's id and text; only repeated rows share it."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit("")))
