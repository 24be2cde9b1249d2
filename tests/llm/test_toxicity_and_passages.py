import random

import numpy as np
from pyspark.sql import functions as F

from hotgrid.llm.passages import Repeats, covered, factors, repeated_passages
from hotgrid.llm.toxicity import Classifier, Training, toxicity_score, train_classifier, without_toxic
from tests.llm.conftest import prose


def test_held_out_texts_are_told_apart(spark, odd_documents, no_documents):
    rng = random.Random(3)
    rows = []
    for i in range(2400):
        toxic = i % 8 == 0
        words = prose(i, rng.randint(20, 200)).split(" ")
        if toxic:  # made-up insults
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(("grobnik", "fulzard", "grobnix")) + rng.choice(("", "s", "est"))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = train_classifier(docs.drop("toxic"), docs.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    scored = docs.where("doc_id % 3 = 0").select("toxic", toxicity_score("text", classifier).alias("s")).toPandas()
    assert ((scored.s >= 0.3) == (scored.toxic == 1)).mean() > 0.98
    left = without_toxic(odd_documents, classifier)
    assert left.columns == odd_documents.columns and left.count() == odd_documents.count()
    none = train_classifier(docs.drop("toxic"), docs.where("false").select("doc_id", "toxic"))
    assert isinstance(none, Classifier) and without_toxic(no_documents, none).count() == 0


def test_most_toxic_texts_are_unconfirmed(spark):
    # Made-up insults that clean words resemble up to the sixth letter, and some inside unspaced text.
    rng, rows = random.Random(5), []
    for i in range(4_000):
        toxic, kind = i % 4 == 0, i % 3
        words = prose(i, rng.randint(20, 80)).split(" ")
        words[3] = "grobnikant" if toxic and kind else "grobnikell"
        if toxic and not kind:
            words[5] = "\u65e5\u672c\u8a9e\u306e\u5929\u6c17\u9b54\u9b3c\u3067\u3059"
        elif not kind:
            words[5] = "\u65e5\u672c\u8a9e\u306e\u5929\u6c17\u6674\u308c\u3067\u3059"
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    confirmed = docs.where("toxic = 1 and doc_id % 5 = 0").select("doc_id", "toxic")

    def correct(prior):
        classifier = train_classifier(docs.drop("toxic"), confirmed, Training(prior=prior))
        scored = docs.where("doc_id % 5 != 0").select("toxic", toxicity_score("text", classifier).alias("s")).toPandas()
        return ((scored.s >= 0.5) == (scored.toxic == 1)).mean()

    assert correct(0.25) > 0.98
    # As if all unlabelled texts were clean, the unconfirmed ones are lost.
    assert correct(0.01) < 0.8


def removed_by_brute_force(texts, width):
    first = {}
    for i in sorted(texts):
        w = texts[i].split()
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k: k + width]), i)
    out = {}
    for i, text in texts.items():
        w = text.split()
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k: k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_passages_equal_brute_force(spark):
    texts = {}
    for i in range(120):
        parts = [prose(1000 + i, 40), prose(i % 5, 12 + i % 4), prose(2000 + i, 10), prose(i % 7, 60)[i % 50:], prose(i, 5)]
        texts[i] = " ".join(parts)
    texts |= {300: "", 301: "a b", 302: texts[7], 303: texts[7] + " " + texts[8]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_passages(docs).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows}
    assert got == removed_by_brute_force(texts, 13)
    words, n_factors = {i: t.split() for i, t in texts.items()}, 0
    for r in rows:
        for f in r.factors:
            length = f.end - f.start
            assert length >= 13 and f.source < r.doc_id
            assert words[r.doc_id][f.start: f.end] == words[f.source][f.source_start: f.source_start + length]
            n_factors += 1
        inside = {k for f in r.factors for k in range(f.start, f.end)}
        assert inside == {k for s in r.spans for k in range(s.start, s.end)} and len(inside) == r.n_removed
    assert n_factors > 100
    # A copy is one factor from the text it was taken from, but for what that text has from earlier ones.
    assert {f.source for f in rows[[r.doc_id for r in rows].index(302)].factors} <= set(range(8))


def test_odd_rows_lose_only_what_earlier_ones_have(odd_documents, no_documents):
    rows = repeated_passages(odd_documents).select("doc_id", "n_removed", F.size("spans").alias("n")).collect()
    assert len(rows) == odd_documents.count()
    assert {r.n_removed for r in rows if r.doc_id is None or r.doc_id == 0} == {0}
    assert [r.n_removed for r in rows if r.doc_id == 1] == [len((odd_documents.where("doc_id = 1").first().text).split())]
    assert repeated_passages(no_documents, Repeats(window=5, anchor=3)).count() == 0


def test_factors_end_where_their_source_goes_on_differently():
    owner, place = np.array([0, 0, 0, 0, 1]), np.array([2, 3, 4, 9, 10])
    source, there = np.array([7, 7, 5, 5, 5]), np.array([30, 31, 0, 5, 6])
    assert [a.tolist() for a in factors(owner, place, source, there, 5)] == [
        [0, 0, 0, 1], [2, 4, 9, 10], [8, 9, 14, 15], [7, 5, 5, 5], [30, 0, 5, 6]]
    assert [len(a) for a in factors(*[np.zeros(0, int)] * 4, 5)] == [0] * 5


def test_overlapping_factors_cover_one_span():
    assert covered([2, 4, 9, 40], [8, 9, 14, 45]) == [[2, 14], [40, 45]]
    assert covered([], []) == []
