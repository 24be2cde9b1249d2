"""Every query and the pipeline run as users call them, on small tables and on empty ones."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hotgrid.llm import queries
from hotgrid.work_tables import work_tables
from tests.llm.conftest import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [queries.mixed_sources, queries.document_fingerprints, queries.near_duplicates, queries.secrets_found,
           queries.license_notices, queries.document_shards, queries.quality_verdicts, queries.toxicity_scores,
           queries.repeated_text_removed, queries.packed_documents, queries.aligned_tokenizers,
           queries.repeated_lines_removed]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders with made-up documents and labels: some, and none."""
    draw, rows = random.Random(1), []
    for i in range(150):
        text = prose(i // 2 if i < 40 else i, draw.randrange(12, 300))
        rows.append((i, text if i % 29 else None, "en", f"s{i % 3}", len(text)))
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 9 == 0).cast("int").alias("toxic"))
    root = tmp_path_factory.mktemp("tables")
    for name, condition in (("some", "true"), ("none", "false")):
        docs.where(condition).write.parquet(f"{root}/{name}/documents.parquet")
        labels.where(condition).write.parquet(f"{root}/{name}/labels.parquet")
    return str(root)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_every_document_has_a_row(spark, tables, query):
    with work_tables(spark):
        got = query(spark, f"{tables}/some")
        assert got.select("doc_id").distinct().count() == 150
    with work_tables(spark):
        assert query(spark, f"{tables}/none").count() == 0


def test_pipeline_gives_back_whole_documents(spark, tables):
    from tokenizers import Tokenizer

    with work_tables(spark):
        pieces = corpus_pipeline.run(spark, f"{tables}/some").toPandas()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/some/documents.parquet").collect()}
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert 50 < pieces.doc_id.nunique() < 150
    for doc_id, of_document in pieces.groupby("doc_id"):
        # A document that the mixture repeats has each of its pieces as often.
        once = of_document.drop_duplicates("start").sort_values("start")
        ids = [i for piece in once.ids for i in piece]
        assert ids == whole.encode(texts[doc_id], add_special_tokens=False).ids + [1]
    with work_tables(spark):
        assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
