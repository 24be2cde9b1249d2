"""Passages that repeat text of earlier documents, found by relative Lempel-Ziv parsing.

A document is parsed against a reference: all documents with smaller ids. The
reference index holds, in blocks by hash, the first place of every window of
``window`` words: the smallest id that has it and the word where it starts there.
A factor starts where the next window of the document is in the index, and
grows word by word as long as the text goes on alike at its source. Where
it ends, the windows that begin inside its last words are looked up before parsing
goes on, so factors may overlap at their boundaries and no repeated window is
missed. Factors have at least ``window`` words; together they are the duplicate spans.

Windows are told apart by 128 bits. Most occur once, so a first pass sorts those
out: every window has an anchor, the run of ``anchor`` words in it with the
smallest hash. Equal windows have equal anchors, neighbouring windows mostly share
theirs, and only windows whose anchor occurs in two documents enter the index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.words import chunks, gram_hashes, mixed, text_buffers, word_bounds, word_hashes
from hotgrid.work_tables import materialize, work_tables


@dataclass(frozen=True)
class Repeats:
    """Words in a window, and in the anchor inside it."""

    window: int = 13
    anchor: int = 6


@dataclass
class Windows:
    """The windows of a chunk of texts, ``first`` to ``last``, as parallel arrays.

    ``owner`` is a window's text, counted from ``first``, and ``place`` its first
    word there. ``key`` and ``more`` are two hashes of its words.
    """

    first: int
    last: int
    key: object
    more: object
    anchor: object
    owner: object
    place: object


def windows_of(texts, how: Repeats, second: bool = False):
    """The ``Windows`` of each chunk of an Arrow string array; ``more`` only with ``second``."""
    import numpy as np

    data, offsets = text_buffers(texts)
    for first, last in chunks(offsets):
        part = data[offsets[first]: offsets[last]]
        starts, ends, word_at = word_bounds(part, offsets[first: last + 1] - offsets[first])
        hashes = word_hashes(part, starts, ends)
        window = gram_hashes(hashes, how.window)
        runs = gram_hashes(hashes, how.anchor)
        anchor = runs[: len(window)].copy()
        for j in range(1, how.window - how.anchor + 1):
            np.minimum(anchor, runs[j: j + len(window)], out=anchor)
        owner = np.repeat(np.arange(last - first), np.diff(word_at))
        at = np.flatnonzero(owner[: len(window)] == owner[how.window - 1:]) if len(window) else np.zeros(0, np.int64)
        more = gram_hashes(word_hashes(part, starts, ends, second=True), how.window)[at] if second else None
        yield Windows(first, last, window[at], more, anchor[at], owner[at], at - word_at[owner[at]])


def _members(lists, first: int, last: int):
    """The entries of some rows of an Arrow list array, and the row of each, counted from ``first``."""
    import numpy as np

    lists = lists.slice(first, last - first)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.repeat(np.arange(last - first), lengths)


def _looked_up(values, owner, members, of):
    """For each value the index of the equal member of its own text, or -1."""
    import numpy as np

    if not len(members):
        return np.full(len(values), -1)
    marked = members ^ mixed(of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(marked)
    wanted = values ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    at = order[np.minimum(np.searchsorted(marked, wanted, sorter=order), len(order) - 1)]
    return np.where((members[at] == values) & (of[at] == owner), at, -1)


def _shared_anchors(docs: DataFrame, how: Repeats) -> DataFrame:
    """``doc_id, anchors``: each document's anchors that another document has too."""

    def emit(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for w in windows_of(batch.column("text"), how):
                # Neighbouring windows mostly share their anchor.
                fresh = np.ones(len(w.anchor), bool)
                fresh[1:] = (w.anchor[1:] != w.anchor[:-1]) | (w.owner[1:] != w.owner[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.anchor[fresh].view(np.int64)), pa.array(ids[w.first: w.last][w.owner[fresh]])],
                    ["anchor", "doc_id"])

    with work_tables(docs.sparkSession, keep_last=True):
        anchors = materialize(docs.mapInArrow(emit, "anchor long, doc_id long"), "anchors")
        shared = materialize(anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                             .where("low < high").select("anchor"), "shared")
        return materialize(anchors.join(shared, "anchor").groupBy("doc_id")
                           .agg(F.collect_list("anchor").alias("anchors")), "lists")


def _candidate_windows(docs: DataFrame, how: Repeats) -> DataFrame:
    """``key, more, doc_id, place``: the windows of each document whose anchor another document has too."""

    def emit(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for w in windows_of(batch.column("text"), how, second=True):
                anchors, of = _members(batch.column("anchors"), w.first, w.last)
                anchors = anchors.to_numpy(zero_copy_only=False).view(np.uint64)
                chosen = np.flatnonzero(_looked_up(w.anchor, w.owner, anchors, of) >= 0)
                # A window that recurs in its text counts where it stands first.
                marked = w.key[chosen] ^ mixed(w.owner[chosen].astype(np.uint64) + np.uint64(1))
                chosen = chosen[np.sort(np.unique(marked, return_index=True)[1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.key[chosen].view(np.int64)), pa.array(w.more[chosen].view(np.int64)),
                     pa.array(ids[w.first: w.last][w.owner[chosen]]), pa.array(w.place[chosen])],
                    ["key", "more", "doc_id", "place"])

    with work_tables(docs.sparkSession, keep_last=True):
        listed = docs.join(_shared_anchors(docs, how), "doc_id")
        return materialize(listed.mapInArrow(emit, "key long, more long, doc_id long, place long"), "windows")


def _repeated_windows(docs: DataFrame, how: Repeats) -> DataFrame:
    """``doc_id, key, source, source_start``: windows that an earlier document has, and where they stand first.

    A window of very many documents is one row on one side of the join; Spark splits the other.
    """
    with work_tables(docs.sparkSession, keep_last=True):
        windows = _candidate_windows(docs, how)
        index = materialize(
            windows.groupBy("key", "more")
            .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("high"), F.min_by("place", "doc_id").alias("source_start"))
            .where("source < high").drop("high"), "index")
        repeated = windows.drop("place").join(index, ["key", "more"]).where("doc_id > source")
        return materialize(repeated.select("doc_id", "key", "source", "source_start"), "repeated")


def _sources(docs: DataFrame, how: Repeats) -> DataFrame:
    """``doc_id, sources``: the repeated windows of each document as one list.

    Every step removes the tables of the one before, so that few are on disk at once.
    """
    with work_tables(docs.sparkSession, keep_last=True):
        return materialize(_repeated_windows(docs, how).groupBy("doc_id").agg(
            F.collect_list(F.struct("key", "source", "source_start")).alias("sources")), "sources")


def factors(owner, place, source, source_start, width: int):
    """Greedy factors of repeated windows, given in text order with the first place of each.

    Returns five arrays: text, start, end, source and start there. A factor ends
    where the next window isn't repeated or doesn't stand next at the same source.
    """
    import numpy as np

    if not len(place):
        return (np.zeros(0, np.int64),) * 5
    goes_on = ((np.diff(owner) == 0) & (np.diff(place) == 1) & (np.diff(source) == 0) & (np.diff(source_start) == 1))
    head = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    tail = np.append(head[1:], len(place)) - 1
    return owner[head], place[head], place[tail] + width, source[head], source_start[head]


def covered(start, end):
    """The spans that factors of one text cover together, as ``(start, end)`` pairs; ``start`` rises."""
    spans = []
    for a, b in zip(start, end):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return spans


def repeated_passages(docs: DataFrame, how: Repeats = Repeats()) -> DataFrame:
    """Every document with its repeated passages and what is left without them.

    Returns ``doc_id, n_words, spans, factors, n_removed, kept_text``. ``spans``
    are ``start, end`` in words, end exclusive; ``kept_text`` has the other words
    joined by single spaces. ``factors`` tell where the spans come from: the words
    from ``start`` to ``end`` also stand in document ``source`` from word
    ``source_start`` on. Windows are judged on the texts as given.

    A null text counts as empty. A text shorter than a window repeats nothing.
    A row without a doc_id neither is reference nor loses words. Rows that
    share a doc_id aren't earlier than each other and keep what only they
    share; as a source, ``source_start`` may count in any of them. An empty
    table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where("doc_id is not null")
    sources = _sources(known, how)

    def parse(batches):
        import numpy as np
        import pyarrow as pa

        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        factor = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "end", "source", "source_start")]))
        for batch in batches:
            texts, n_words, spans, parsed, removed, kept = batch.column("text"), [], [], [], [], []
            for w in windows_of(texts, how):
                known, of = _members(batch.column("sources"), w.first, w.last)
                key, source, source_start = (known.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                at = _looked_up(w.key, w.owner, key.view(np.uint64), of)
                hit = np.flatnonzero(at >= 0)
                at = at[hit]
                owner, *found = factors(w.owner[hit], w.place[hit], source[at], source_start[at], how.window)
                bounds = np.searchsorted(owner, np.arange(w.last - w.first + 1))
                for i in range(w.last - w.first):
                    of_text = [column[bounds[i]: bounds[i + 1]].tolist() for column in found]
                    words = texts[w.first + i].as_py().encode().split()
                    cut = covered(*of_text[:2])
                    left, done = [], 0
                    for a, b in cut:
                        left += words[done:a]
                        done = b
                    left += words[done:]
                    n_words.append(len(words))
                    removed.append(len(words) - len(left))
                    spans.append([{"start": a, "end": b} for a, b in cut])
                    parsed.append([dict(zip(("start", "end", "source", "source_start"), f)) for f in zip(*of_text)])
                    kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(spans, span), pa.array(parsed, factor),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "spans", "factors", "n_removed", "kept_text"])

    return rows.join(sources, "doc_id", "left").mapInArrow(
        parse, "doc_id long, n_words long, spans array<struct<start:long,end:long>>, "
               "factors array<struct<start:long,end:long,source:long,source_start:long>>, n_removed long, kept_text string")
