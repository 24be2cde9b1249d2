import hashlib

from pyspark.sql import functions as F

from hotgrid.llm.fingerprints import VECTOR, edited_fingerprints, elements, fingerprint, summed
from tests.llm.conftest import prose


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "id long, text string, sign long")
    parts = df.select("id", "sign", F.explode(elements(F.col("text"))).alias("element"))
    return {r.id: r.fingerprint for r in
            summed(parts, ["id"], sign=F.col("sign")).select("id", fingerprint().alias("fingerprint")).collect()}


def test_order_is_free_and_paragraphs_come_and_go(spark):
    a, b, c = "one fine day", "two of a kind", "three words here"
    got = vectors(spark, [(1, f"{a}\n{b}\n{c}", 1), (2, f"{c}\n{a}\n{b}", 1), (3, f"{a}\n{b}", 1),
                          (4, f"{a}\n{b}", 1), (4, c, 1), (5, f"{a}\n{b}\n{c}", 1), (5, c, -1), (6, f"{a}\n{b}\n{b}", 1)])
    assert got[1] == got[2] == got[4]
    assert got[3] == got[5] != got[1]
    assert len({got[1], got[3], got[6]}) == 3
    assert len(VECTOR) == 33


def test_edited_texts_and_likeness(odd_documents, no_documents):
    rows = edited_fingerprints(odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect() if r.doc_id is not None}
    ids = sorted(texts)
    follows = dict(zip(ids, ids[1:] + ids[:1]))
    assert sorted(r.doc_id for r in rows) == ids
    for r in rows:
        text, cut = texts[r.doc_id], len(texts[r.doc_id]) // 4
        edited = text[: len(text) - cut] + texts[follows[r.doc_id]][:cut]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint == by_id[1].fingerprint and by_id[0].near_next == 1
    assert by_id[8].near_edited > 0.6 > by_id[8].near_next
    assert edited_fingerprints(odd_documents).count() == odd_documents.count()
    assert edited_fingerprints(no_documents).count() == 0


def test_very_long_texts(spark):
    # Made-up texts of 150,000 words; the second has the first one's lines in another order.
    lines = [prose(i, 100).replace("\n", " ") for i in range(1_500)]
    texts = ["\n".join(lines), "\n".join(lines[::-1]), prose(9_999, 150_000), "la " * 150_000]
    rows = edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    a, b, other, same_word = sorted(rows, key=lambda r: r.doc_id)
    assert a.fingerprint == b.fingerprint != other.fingerprint and a.near_next == 1
    assert min(a.near_edited, b.near_edited, same_word.near_edited) > 0.6
    assert b.near_next < 0.5 and other.near_next < 0.5
