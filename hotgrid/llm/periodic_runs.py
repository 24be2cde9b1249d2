"""Periodic runs of words: stretches that repeat the same few words over and over.

A run of period ``p`` is at least two periods long, so it holds two neighbours
on the grid 0, p, 2p, ... These agree, and so do the words around them. All
grids together have about n log n points, which one strided comparison per
period goes through; the exact ends of a candidate come from a run-length
grammar (see ``grammar``).

Texts are handled many at a time, longest first, so that the texts that are
long enough for a period stand together at the front.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.grammar import Grammar
from hotgrid.llm.words import chunks, freeing_memory, gram_hashes, text_buffers, word_bounds, word_hashes

MIN_LENGTH = 12
# Words around a grid point that must agree; true of every run of MIN_LENGTH words.
_AROUND = 3
RUN = "struct<start:long,length:long,period:long>"


def candidates(keys: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points ``at`` and periods where the words around ``at`` and ``at + period`` agree.

    ``keys`` has the hash of every ``_AROUND`` words; texts with falling
    ``lengths`` end at ``ends``.
    """
    found_at, found_period = [], []
    for period in range(1, int(lengths[0]) // 2 + 1 if len(lengths) else 0):
        long_enough = int(np.searchsorted(-lengths, -max(MIN_LENGTH, 2 * period), "right"))
        stop = int(ends[long_enough - 1]) if long_enough else 0
        if stop <= period:
            break
        ahead = keys[: stop - period: period] == keys[period: stop: period]
        # The same two words earlier: the run may end right after the grid point.
        back = _AROUND - 1
        first = -(-back // period) * period
        behind = keys[first - back: stop - period - back: period] == keys[first - back + period: stop - back: period]
        ahead[first // period:] |= behind
        at = np.flatnonzero(ahead) * period
        if len(at):
            found_at.append(at)
            found_period.append(np.full(len(at), period))
    if not found_at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_at), np.concatenate(found_period)


def runs_in(words: list[list[bytes]], text: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows ``text, start, length, period`` of the runs around candidates; all positions within their text."""
    import pandas as pd

    sizes = np.array([len(w) + 1 for w in words])
    offsets = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()), object)
    for i, of_text in enumerate(words):
        flat[offsets[i]: offsets[i] + len(of_text)] = of_text
        flat[offsets[i] + len(of_text)] = i  # ends the text, and is found nowhere else
    grammar = Grammar(pd.factorize(flat)[0])
    here = offsets[text] + at
    back = grammar.agreement(here, here + period, -1)
    length = back + grammar.agreement(here, here + period, 1) + period
    runs = np.stack([text, at - back, length, period], axis=1)[length >= np.maximum(MIN_LENGTH, 2 * period)]
    # A run is found again with every multiple of its period.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def runs_of_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The runs of each text, as rows ``start, length, period``; ``data`` has the texts' bytes one after the other."""
    runs = [np.zeros((0, 3), np.int64)] * (len(offsets) - 1)
    starts, ends, word_at = word_bounds(data, offsets)
    lengths = np.diff(word_at)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= MIN_LENGTH]
    if not len(order):
        return runs
    hashes, sizes = word_hashes(data, starts, ends), lengths[order]
    ends = np.cumsum(sizes)
    source = np.repeat(word_at[:-1][order] - (ends - sizes), sizes) + np.arange(ends[-1])
    at, period = candidates(_padded(gram_hashes(hashes[source], _AROUND)), ends, sizes)
    owner = np.searchsorted(ends, at, "right")
    inside = at + period < ends[owner]
    at, period, owner = at[inside], period[inside], owner[inside]
    if not len(at):
        return runs
    chosen, text = np.unique(owner, return_inverse=True)
    words = [data[offsets[i]: offsets[i + 1]].tobytes().split() for i in order[chosen].tolist()]
    found = runs_in(words, text, at - (ends - sizes)[owner], period)
    bounds = np.searchsorted(found[:, 0], np.arange(len(chosen) + 1))
    for i, a, b in zip(order[chosen].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        runs[i] = found[a:b, 1:]
    return runs


def _padded(keys: np.ndarray) -> np.ndarray:
    """The last words start no full group of their own; their keys agree with nothing."""
    return np.concatenate([keys, np.arange(_AROUND - 1, dtype=np.uint64)])


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed_text``: every document's runs and what is left with each run cut to one period.

    A run is a stretch of words with smallest period ``period`` (words that far
    apart are identical) that is at least 12 words and two periods long and
    can't be extended. ``start`` counts words from 0; runs are in order of
    start, then period. ``collapsed_text`` has the words joined by one space.

    A null or empty text has no runs and collapses to an empty text. Every row
    is handled by itself, so repeated rows and null ids change nothing. An
    empty table gives an empty result.
    """

    def find(batches):
        import pyarrow as pa

        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for first, last in chunks(offsets):
                part, bounds = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
                runs = runs_of_texts(part, bounds)
                at = pa.array(np.concatenate([[0], np.cumsum([len(r) for r in runs])]), pa.int32())
                fields = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T.copy()], fields=list(run))
                kept = pa.array([b" ".join(collapsed(part[a:b].tobytes().split(), r)) for a, b, r in
                                 zip(bounds[:-1].tolist(), bounds[1:].tolist(), runs)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.ListArray.from_arrays(at, fields),
                     kept.cast(pa.string())], ["doc_id", "runs", "collapsed_text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        freeing_memory(find), f"doc_id long, runs array<{RUN}>, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first of the longest ones; its columns are null
    where there is none. ``exponent_milli`` is how often it repeats its
    period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("frequency"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
        (-F.col("longest.frequency")).alias("period"),
        F.expr("1000 * longest.length div -longest.frequency").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
