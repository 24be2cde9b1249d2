"""Quality rules as a short-circuit cascade.

Each rule measures a text and rejects it outside a range. Whether a text passes
all rules doesn't depend on their order, but the work does: a cheap rule that
rejects much should come first. The cascade times the rules on a sample, counts
what they reject, and sorts them by rejections per second. A rule then only
measures the texts that all rules before it let pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.words import chunks, gram_hashes, mixed, text_buffers, word_bounds, word_hashes

# Rows whose measuring time and rejections decide the order of the rules.
SAMPLE_ROWS = 500
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_COUNTED = np.ones(256, bool)  # bytes that start a code point of a word
_COUNTED[0x80:0xC0] = False
_COUNTED[[0x20, *range(0x09, 0x0E)]] = False


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _by_chunk(measure: Callable) -> Callable:
    """Lets a measure of raw bytes and offsets take an Arrow string array."""

    def measured(texts) -> np.ndarray:
        data, offsets = text_buffers(texts)
        parts = [measure(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]) for a, b in chunks(offsets)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    return measured


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another, and which equal an earlier one, of the same owner."""
    own = keys ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    _, first, inverse, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(own), bool)
    later[first] = False
    return count[inverse] > 1, later


@_by_chunk
def n_words(data, offsets):
    """Words of each text."""
    return np.diff(word_bounds(data, offsets)[2])


@_by_chunk
def word_chars(data, offsets):
    """Code points inside words."""
    return _per_text(_COUNTED[data], offsets)


@_by_chunk
def n_symbols(data, offsets):
    """Characters that are markup or currency signs."""
    return _per_text(_IS_SYMBOL[data], offsets)


@_by_chunk
def n_dup_lines(data, offsets):
    """Lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[owner + 1])
    words, _, _ = word_bounds(data, offsets)
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    _, later = _repeats(word_hashes(data, starts, ends), owner)
    return np.bincount(owner[later], minlength=len(offsets) - 1)


@_by_chunk
def n_repeat_words(data, offsets):
    """Words in windows of five words that occur at least twice in the text."""
    starts, ends, word_at = word_bounds(data, offsets)
    grams = gram_hashes(word_hashes(data, starts, ends), REPEAT_WINDOW)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(word_at))
    at = np.flatnonzero(owner[: len(grams)] == owner[REPEAT_WINDOW - 1:]) if len(grams) else np.zeros(0, np.int64)
    again, _ = _repeats(grams[at], owner[at])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WINDOW, -1)
    return _per_text(np.cumsum(cover)[:-1] > 0, word_at)


MEASURES = {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words}


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose measure per word, or whole measure, lies outside ``least`` to ``most``."""

    name: str
    measure: Callable
    least: float = float("-inf")
    most: float = float("inf")
    per_word: bool = False

    def passes(self, texts) -> np.ndarray:
        value = self.measure(texts).astype(float)
        if self.per_word:
            value = value / np.maximum(n_words(texts), 1)
        return (value >= self.least) & (value <= self.most)


RULES = (
    Rule("few words", n_words, least=10),
    Rule("repeated passages", n_repeat_words, most=0.2, per_word=True),
    Rule("markup signs", n_symbols, most=0.5, per_word=True),
    Rule("word length", word_chars, least=2, most=25, per_word=True),
    Rule("repeated lines", n_dup_lines, most=0.05, per_word=True),
)


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second on at most ``SAMPLE_ROWS`` rows, best first."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).limit(SAMPLE_ROWS).toArrow().column("text")
    if not len(texts):
        return rules
    texts, gain = texts.combine_chunks(), {}
    for rule in rules:
        began = time.process_time()
        rejected = 1 - rule.passes(texts).mean()
        gain[rule.name] = rejected / max(time.process_time() - began, 1e-6)
    return tuple(sorted(rules, key=lambda r: -gain[r.name]))


def rejecting_rule(text: Column | str, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule, in the given order, that rejects the text; null if none does.

    A null text is measured as an empty one.
    """

    @F.arrow_udf("string")
    def cascade(texts):
        import pyarrow as pa

        by = np.full(len(texts), None, object)
        left = np.arange(len(texts))
        for rule in rules:
            if not len(left):
                break
            passed = rule.passes(texts.take(pa.array(left)))
            by[left[~passed]] = rule.name
            left = left[passed]
        return pa.array(by, pa.string())

    return cascade(text)


def measures(text: Column | str) -> Column:
    """A struct of all measures of the text; zeros for null."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts):
        import pyarrow as pa

        return pa.StructArray.from_arrays([pa.array(m(texts), pa.int64()) for m in MEASURES.values()], list(MEASURES))

    return measure(text)


def of_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all columns."""
    return docs.where(rejecting_rule("text", ordered_rules(docs, rules)).isNull())
