import hashlib
import random

import numpy as np
import pyarrow as pa

from hotgrid.llm.grammar import Grammar
from hotgrid.llm.periodic_runs import periodic_runs, run_report, runs_of_texts
from hotgrid.llm.words import text_buffers


def plain_runs(words):
    """Every period's maximal stretches of agreeing words; the smallest period of a stretch counts."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                length = i + p - start
                if length >= max(12, 2 * p):
                    found.setdefault((start, length), p)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts(n):
    draw = random.Random(n)
    for _ in range(n):
        words = []
        while len(words) < draw.choice((5, 30, 90, 300)):
            piece = [draw.choice("abcdefgh"[: draw.choice((2, 3, 8))]) for _ in range(draw.choice((1, 2, 3, 7, 12, 20)))]
            words += piece * draw.choice((1, 1, 2, 3, 9)) + piece[: draw.randrange(len(piece))]
        yield words


def test_runs_equal_brute_force():
    texts = list(made_up_texts(600))
    runs = runs_of_texts(*text_buffers(pa.array([" \n".join(t) for t in texts])))
    for text, found in zip(texts, runs):
        assert [tuple(r) for r in found.tolist()] == plain_runs(text), " ".join(text)


def test_agreement_of_any_two_positions():
    draw = np.random.default_rng(2)
    text = np.concatenate([np.tile(draw.integers(0, 3, n), k) for n, k in ((40, 5), (1, 70), (300, 2), (7, 30))])
    a, b = np.sort(draw.integers(0, len(text) + 1, (2, 4_000)), axis=0)
    a, b = a[a < b], b[a < b]
    grammar = Grammar(text)
    for step, ends in ((1, len(text) - b), (-1, a)):
        want = []
        for x, y, end in zip(a.tolist(), b.tolist(), ends.tolist()):
            k = 0
            while k < end and text[x + k if step > 0 else x - 1 - k] == text[y + k if step > 0 else y - 1 - k]:
                k += 1
            want.append(k)
        assert grammar.agreement(a, b, step).tolist() == want


def test_odd_documents_and_report(spark, odd_documents, no_documents):
    extra = spark.createDataFrame([(90, "go on " * 9 + "and on"), (91, "la " * 40)], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionByName(extra)
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert (rows[90].start, rows[90].length, rows[90].period, rows[90].exponent_milli) == (0, 18, 2, 9000)
    assert rows[91].collapsed_sha256 == hashlib.sha256(b"la").hexdigest()
    assert rows[91].runs_sha256 == hashlib.sha256(b"0,40,1\n").hexdigest()
    assert (rows[3].n_runs, rows[3].start, rows[3].runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())
    assert run_report(docs).count() == docs.count()
    assert periodic_runs(no_documents).count() == 0
