import random

import pytest

WORDS = [a + b for a in ("lo", "mi", "ka", "tu", "re", "so", "ve") for b in ("n", "ra", "st", "lim", "dor", "pe")]


def prose(seed: int, n: int) -> str:
    """Made-up words for the tests, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "", ",", ".", "\n")) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, copies, repeated rows, and
    extra columns whose names operators might use themselves. All texts are made up."""
    base = prose(1, 120)
    texts = [base, base, base + " more words here", None, "", "   \n ", "one", "two words", prose(2, 30_000),
             "É ß naïve\x0b\x0cwords 日本語 " + prose(3, 40), prose(4, 60), prose(4, 60)[:-9]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], rows[4], (None, base, None, None, None), (None, None, None, None, None)]
    extra = [(*r, 7, "x", 1.5, "y") for r in rows]
    return spark.createDataFrame(
        extra, "doc_id long, text string, lang string, source string, n_chars long, "
               "size long, key string, label double, row_key string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
