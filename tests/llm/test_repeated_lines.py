import random

from hotgrid.llm.queries import repeated_lines_removed
from hotgrid.llm.repeated_lines import WHITE_SPACE, keep_bitmaps, without_repeated_lines

LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}


def plain(rows, min_chars=10):
    """The same by a dictionary of first documents; ``rows`` are ``(doc_id, text)``."""
    keys = [[line.strip(WHITE_SPACE).translate(LOWER) for line in (text or "").split("\n")] for _, text in rows]
    first, order = {}, sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0]))
    for i in order:
        for key in keys[i]:
            first.setdefault(key, rows[i][0])
    out = []
    for (doc_id, text), found in zip(rows, keys):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, found) if len(key) < min_chars or first[key] == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(docs):
    return sorted((tuple(r) for r in without_repeated_lines(docs).collect()), key=str)


def test_odd_documents(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found(odd_documents) == plain(rows)
    assert without_repeated_lines(no_documents).count() == 0


def test_common_lines_fill_many_ranges(spark):
    # Made-up pages that share a menu, a notice and now and then a whole text.
    draw = random.Random(3)
    shared = ["  All Rights Reserved \r", "all rights reserved", "\x0bÄRGER über alles", "Ärger über alles", "short", ""]
    rows = []
    for i in range(400):
        lines = [draw.choice(shared) for _ in range(draw.choice((1, 5, 150)))]
        lines += [f"a line of page {draw.randrange(300)}" for _ in range(draw.randrange(4))]
        rows.append((i * 37 % 401, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs) == plain(rows)
    assert all(word < 3 for r in keep_bitmaps(docs).collect() for word in r.keep)


def test_query_over_the_table(spark, sf0001):
    got = repeated_lines_removed(spark, sf0001)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert got.where("n_dropped > 0").count() > 0
