import re

from hotgrid.llm.near_duplicates import Similarity, near_duplicate_groups, without_near_duplicates
from tests.llm.conftest import prose


def shingles(text, width):
    lower = {i: i + 32 for i in range(65, 91)}
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(w[i: i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else ({tuple(w)} if w else set())


def groups_by_brute_force(texts, width):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def test_groups_equal_brute_force_over_all_pairs(spark):
    texts = {}
    for i in range(150):
        words = prose(i // 15, 90).split(" ")
        for at in range(i % 15):  # later copies of a text differ in more places
            words[(at * 7 + i) % len(words)] = f"edit{i}x{at}"
        texts[i] = " ".join(words).upper() if i % 4 == 0 else " ".join(words)
    texts |= {200: "", 201: None, 202: "a b", 203: "A b", 204: "a b c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicate_groups(docs, Similarity(width=4)).collect()}
    assert got == groups_by_brute_force(texts, 4)
    assert any(not kept for _, _, kept in got.values())


def test_one_row_of_each_group_stays(odd_documents, no_documents):
    left = without_near_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    rows = left.collect()
    assert [r.doc_id for r in rows if r.doc_id in (0, 1, 2)] == [0]
    # Null, empty and blank texts stay; the repeated row 4 does so once.
    assert sorted(r.doc_id for r in rows if r.doc_id is not None and not (r.text or "").strip()) == [3, 4, 5]
    assert without_near_duplicates(no_documents).count() == 0
