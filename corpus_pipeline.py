"""Preparing a text corpus for training, from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before has kept, and
the folder of the tables. Between stages the documents are written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.llm.mixing import mixed
from hotgrid.llm.near_duplicates import without_near_duplicates
from hotgrid.llm.packing import pack_documents
from hotgrid.llm.queries import is_held_out, word_vocabulary
from hotgrid.llm.secrets import without_secrets
from hotgrid.llm.tables import documents, labels
from hotgrid.llm.toxicity import train_classifier, without_toxic
from hotgrid.work_tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that a classifier learnt from the labels calls toxic."""
    known = labels(spark, tables_dir).where(~is_held_out())
    return without_toxic(docs, train_classifier(docs.where(~is_held_out()), known))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group that shares at least 0.8 of its five-word shingles."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks passwords, keys and other secrets inside the texts."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents so that each source meets its target weight."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and places their pieces, with the token ids, in training sequences."""
    return pack_documents(docs, word_vocabulary(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
