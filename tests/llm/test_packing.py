import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hotgrid.llm.packing import Packing, nonnegative_least_squares, pack_documents, packed, packing_plan
from hotgrid.llm.token_ids import WordTokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    texts = ["", None, "Don't stop, it's fine.", "a,'s b.'s ÉTÉ, x12,3", "<|endoftext|> <|ENDOFTEXT|>a|b", "日本語,ok!!'re", "x\n,y"]
    whole = Tokenizer.from_file(vocabulary)
    for text, ids in zip(texts, WordTokenizer(vocabulary).encode(pa.array(texts))):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_ids_of_random_texts(vocabulary):
    from tokenizers import Tokenizer

    # Made-up texts of signs that tokenizers treat specially, capitals among them.
    draw, signs = random.Random(7), [*"aBcXYz'',.;<|>|19 \n", "<|", "|>", "'S", "'Re", "\u0130", "\u00c9", "\u00df", "I\u0307"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(1, 25))) for _ in range(20_000)]
    whole = Tokenizer.from_file(vocabulary)
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    wrong = [t for t, a, b in zip(texts, WordTokenizer(vocabulary).encode(pa.array(texts)), want) if a.tolist() != b]
    assert not wrong, wrong[:5]


def test_every_token_lies_in_one_piece_without_gaps(odd_documents, no_documents, vocabulary):
    how = Packing(window=256, step=8)
    rows = pack_documents(odd_documents, vocabulary, how, with_ids=True).toPandas()
    for row in rows.itertuples():
        assert zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 and len(row.ids) == row.length
    for _, seq in rows.groupby("sequence_id"):
        seq = seq.sort_values("offset")
        assert (seq["offset"] == seq["length"].cumsum() - seq["length"]).all() and seq["length"].sum() <= how.window
    # Document 0 is there twice, as a repeated row.
    assert rows[rows.doc_id == 0]["length"].sum() == 2 * rows[rows.doc_id == 0]["doc_tokens"].iloc[0]
    assert rows[rows.doc_id == 3]["length"].tolist() == [1]
    assert pack_documents(no_documents, vocabulary, how).count() == 0


def test_little_padding(spark):
    rng = np.random.default_rng(5)
    lengths = [int(x) for x in np.clip(rng.exponential(500, 20_000), 1, 2048)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
    sequences = packed(pieces).select("sequence_id").distinct().count()
    assert sum(lengths) / (2048 * sequences) > 0.97


def test_plan_uses_up_the_histogram():
    histogram = np.random.default_rng(1).integers(0, 50, 32)
    used = np.zeros(32, int)
    for lengths, times in packing_plan(histogram, 3):
        assert sum(lengths) <= 32
        for size in lengths:
            used[size - 1] += times
    assert (used == histogram).all()


def test_least_squares_finds_the_constrained_minimum():
    a = np.array([[1.0, 0.0], [1.0, 1.0], [0.0, 1.0]])
    assert np.allclose(nonnegative_least_squares(a, np.array([2.0, 1.0, -1.0])), [1.5, 0.0])
