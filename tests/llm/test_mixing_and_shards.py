import numpy as np
import pytest

from hotgrid.llm.mixing import Mixture, mixed, mixing_report, targets
from hotgrid.llm.sharding import combine_partitions, sharded, shard_of_groups
from tests.llm.conftest import prose


def test_targets_stop_at_the_cap_and_reshare():
    got = targets([("b", 100), ("a", 10), (None, 100)], Mixture())
    # a weighs 3 and stops at 20; the other 295 words go to b (1) and null (2).
    assert got == {"a": 20.0, None: pytest.approx(590 / 3), "b": pytest.approx(295 / 3)}


def test_sources_meet_their_targets(spark):
    rows = [(i, prose(i, 5 + i % 60), "big" if i % 3 else f"s{i % 7}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing_report(docs)
    got = report.toPandas()
    per = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), own=("source_size", "first"), size=("size", "sum"))
    assert (per["own"] == per["size"]).all() and abs(per.taken - per.target).max() <= 65
    assert (got.taken <= 2 * got["size"]).all()
    assert sorted(report.collect()) == sorted(mixing_report(docs).collect())


def test_mixture_of_odd_rows(odd_documents, no_documents):
    out = mixed(odd_documents)
    assert out.columns == odd_documents.columns
    assert out.count() == mixing_report(odd_documents).agg({"copies": "sum"}).first()[0]
    assert mixed(no_documents).count() == 0


def test_heavier_documents_are_taken_more_often(spark):
    rows = [(i, ("word " if i % 2 else "12345 ") * 10, "s") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing_report(docs, Mixture(weights=(1.0,), total=0.3)).where("copies > 0").toPandas()
    assert (taken.doc_id % 2).mean() > 0.75


def test_differencing_is_tight_and_keeps_every_byte():
    sizes = np.random.default_rng(2).integers(1, 10_000, 500)
    sums = np.zeros((500, 7), np.int64)
    sums[:, 0] = sizes
    total, goes = combine_partitions(sums)
    assert (np.bincount(goes[:, 0], sizes, 7) == total).all()
    assert total.max() - total.min() <= 5


def test_levels_of_blocks_stay_balanced(spark, monkeypatch):
    monkeypatch.setattr("hotgrid.llm.sharding.UNITS_PER_BLOCK", 40)
    groups = spark.createDataFrame([(i, 100 + i % 37) for i in range(1000)], "unit long, size long")
    got = shard_of_groups(groups, 6).join(groups, "unit").toPandas()
    bytes_ = got.groupby("shard")["size"].sum()
    assert len(got) == 1000 and len(bytes_) == 6 and bytes_.max() - bytes_.min() < 100  # less than any group


def test_shards_number_their_rows_and_keep_copies_together(odd_documents, no_documents):
    got = sharded(odd_documents, shards=3).toPandas()
    assert len(got) == odd_documents.count()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert got.groupby("text_crc32").shard.nunique().max() == 1
    assert sharded(no_documents).count() == 0
