import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from hotgrid.llm.alignment import TokenizerPair, alignment_report

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(PATHS[0]), reason="no tokenizer files")


def plain(rows):
    """The same one whole text and one byte at a time."""
    pair, spans, whole = TokenizerPair(*PATHS), [], Tokenizer.from_file(PATHS[0])
    whole.encode_special_tokens = True
    for _, text in rows:
        raw, sides = (" " + (text or "")).encode(), []
        for ids, names in ((whole.encode(" " + (text or ""), add_special_tokens=False).ids, pair.bytes_a),
                           (pair.b.encode(text or ""), pair.bytes_b)):
            at, side = 0, []
            for i in ids:
                side.append((i, at, at + len(names[i])))
                at += len(names[i])
            sides.append(side if text and b"".join(names[i] for i in ids) == raw else None)
        spans.append(sides if None not in sides else [[], []])
    linked = [[(a, b) for a, s, e in A for b, t, u in B if s < u and t < e] for A, B in spans]
    held = Counter(p for found in linked for p in set(found))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    out = []
    for (doc_id, _), (A, B), found in zip(rows, spans, linked):
        cuts = sorted({e for *_, e in A} & {e for *_, e in B})
        groups = [[",".join(str(i) for i, _, e in side if lo < e <= hi) for side in (A, B)] for lo, hi in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        out.append((doc_id, len(A), len(B), len(groups), len(found), sum(held[p] == best[p[0]] for p in found),
                    sum(held[p] for p in found), digest))
    return sorted(out, key=str)


def report(docs):
    return sorted((tuple(r) for r in alignment_report(docs, *PATHS).collect()), key=str)


def test_texts_that_tokenizers_split_differently(spark):
    texts = ["don't  stop,  it's   9.99€ ", " leading", "trailing  ", "a\n b\t c\r\n d", "né à Köln über  Ärger", "日本語 の テキスト and more",
             "<|endoftext|> <s> </s> <unk> <0x0A>", "mark ▁ mark▁ x", "no\u00a0break \u00a0 space\u3000 wide\u2003 x", "\x00nul ok", " ",
             "  ", "x", "x ", "emoji 👩‍👩‍👧 family", "Привет мир שלום עולם", "é combining", None, "", "don't  stop,  it's   9.99€ ",
             "HTTPRequest2Handler__init__ == != {\r\n}", "a" * 3_000, " line   sep \x85 next"]
    rows = list(enumerate(texts))
    assert report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == plain(rows)


def test_odd_documents(odd_documents, no_documents):
    short = odd_documents.where("text is null or length(text) < 50000")
    assert report(short) == plain([(r.doc_id, r.text) for r in short.collect()])
    assert alignment_report(no_documents, *PATHS).count() == 0
