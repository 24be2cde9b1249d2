"""Licence notices inside documents, found by MinHash and confirmed by containment.

Words are compared without the punctuation around them. Notices are cut into
pieces of at most ``STEP`` words. A text is covered by windows of twice as many
words that overlap by half, so each piece that occurs in it lies wholly in one
window. A window retrieves the notices with a piece that it shares a MinHash
sample with. There are 128 bands of one sample each: a piece that makes up a
tenth of its window is missed with a probability of one in 700,000.

A retrieved notice is then looked for as a whole: enough of its word shingles
must stand together in the text, and with them the words that tell its licence
and version from others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.words import (
    chunks,
    gram_hashes,
    lower_ascii,
    mixed,
    text_buffers,
    word_bounds,
    word_hashes,
)

WIDTH = 3
STEP = 16
BANDS = 128

class Notice(NamedTuple):
    """A notice, and the phrases in it that must stand in the text word by word."""

    license: str
    text: str
    required: tuple[str, ...]


def _gnu(license: str, name: str, version: str) -> list[Notice]:
    """The short and the long notice of a GNU licence."""
    phrases = (f"GNU {name}General Public License", f"version {version}")
    return [Notice(license, f"licensed under the GNU {name}General Public License, version {version}.", phrases),
            Notice(license, "is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   f"{name}General Public License as published by the Free Software Foundation, either version "
                   f"{version} of the License", phrases)]


# Public licence notices.
NOTICES = (
    Notice("MIT", "Released under the MIT License.", ("MIT License",)),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
           ("free of charge",)),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("Apache License, Version 2.0",)),
    *_gnu("GPL-2.0", "", "2"), *_gnu("GPL-3.0", "", "3"), *_gnu("LGPL-2.1", "Lesser ", "2.1"),
    *_gnu("LGPL-3.0", "Lesser ", "3"), *_gnu("AGPL-3.0", "Affero ", "3"),
    Notice("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:", ("source and binary forms",)),
    Notice("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0.", ("Mozilla Public License, v. 2.0",)),
    Notice("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.", ("Mozilla Public License, version 2.0",)),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted", ("with or without fee",)),
    Notice("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
           "rights to this work", ("waived all copyright",)),
    Notice("CC0-1.0", "Licensed under CC0 1.0.", ("CC0 1.0",)),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ("CC BY-NC 4.0",)),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0.", ("CC BY 4.0",)),
    Notice("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
           ("Attribution-ShareAlike 4.0",)),
)

MATCHES = "array<struct<license:string,start:long,end:long,containment:double>>"
_FACTORS = (mixed(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) >> np.uint64(32)).astype(
    np.uint32) | np.uint32(1)


_IS_PUNCTUATION = np.zeros(256, bool)
_IS_PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


def bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without the punctuation around them, and each text's first word.

    Up to four signs go on each side, but never the whole word.
    """
    data = lower_ascii(data)
    starts, ends, word_at = word_bounds(data, offsets)
    for _ in range(4 if len(starts) else 0):
        starts = starts + (_IS_PUNCTUATION[data[starts]] & (ends - starts > 1))
        ends = ends - (_IS_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
    return word_hashes(data, starts, ends), word_at


def words_of(text: str) -> np.ndarray:
    """Hashes of a text's bare words."""
    data = np.frombuffer(text.encode(), np.uint8)
    return bare_words(data, np.array([0, len(data)]))[0]


def _folded(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def pieces_of(notice: Notice) -> list[np.ndarray]:
    """The shingles of each piece; the last one reaches back to full length."""
    shingles, size = gram_hashes(words_of(notice.text), WIDTH), STEP - WIDTH + 1
    ends = [min(at + size, len(shingles)) for at in range(0, len(shingles), size)]
    return [shingles[max(0, end - size): end] for end in ends]


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the phrase stands in the words, word by word."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    return any((words[i: i + len(phrase)] == phrase).all() for i in at.tolist())


def _found(words: np.ndarray, shingles: np.ndarray, notice: np.ndarray, phrases: list[np.ndarray],
           least: float) -> tuple[int, int, float] | None:
    """Where a notice stands in a stretch of words: first word, end, and share of its shingles."""
    here = np.isin(shingles, notice)
    # The stretch, a fifth longer than the notice, that holds most of it.
    room = len(notice) + len(notice) // 5 + 1
    total = np.concatenate([[0], np.cumsum(here)])
    begin = int((total[np.minimum(np.arange(len(here)) + room, len(here))] - total[:-1]).argmax())
    places = begin + np.flatnonzero(here[begin: begin + room])
    share = len(np.unique(shingles[places])) / len(np.unique(notice))
    start, end = int(places[0]), int(places[-1]) + WIDTH
    # A differing word may stand at either end of what agrees.
    if share < least or not all(_holds(words[max(0, start - 1): end + 1], p) for p in phrases):
        return None
    return start, end, share


def _retrieving_windows(shingles: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """First shingles of the windows that share a MinHash sample with any piece."""
    blocks = -(-len(shingles) // STEP)
    filled = np.resize(shingles, blocks * STEP) if len(shingles) else shingles
    hit = np.zeros(max(blocks, 1), bool)
    known = np.zeros(1 << 16, bool)
    for band in range(BANDS):
        least = (filled * _FACTORS[band]).reshape(-1, STEP).min(axis=1)
        least = np.minimum(least, np.append(least[1:], np.uint32(0xFFFFFFFF)))
        known[:] = False
        known[keys[:, band] & 0xFFFF] = True
        maybe = np.flatnonzero(known[least & 0xFFFF])
        hit[maybe[np.isin(least[maybe], keys[:, band])]] = True
    return np.flatnonzero(hit) * STEP


def licenses_in(text: Column | str, notices: tuple[Notice, ...] = NOTICES, least: float = 0.8) -> Column:
    """``array<struct<license, start, end, containment>>``: the notices in a text.

    Positions count words, ends are exclusive. A match holds at least ``least``
    of a notice's shingles and all of its required phrases; matches of one
    licence that touch are joined and keep the highest containment. Null and
    empty texts have none.
    """
    keys = np.stack([(_folded(p)[None, :] * _FACTORS[:, None]).min(axis=1) for n in notices for p in pieces_of(n)])
    wanted = [(n.license, gram_hashes(words_of(n.text), WIDTH), [words_of(p) for p in n.required]) for n in notices]

    @F.arrow_udf(MATCHES)
    def find(texts):
        import pyarrow as pa

        kind = pa.list_(pa.struct(
            [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        data, offsets = text_buffers(texts)
        for first, last in chunks(offsets):
            words, word_at = bare_words(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
            shingles = gram_hashes(words, WIDTH)
            for at in _retrieving_windows(_folded(shingles), keys).tolist():
                for owner in range(np.searchsorted(word_at, at, "right") - 1, last - first):
                    if word_at[owner] >= at + 2 * STEP:
                        break
                    start, end = int(word_at[owner]), int(word_at[owner + 1])
                    near = shingles[max(at, start): max(0, min(at + 2 * STEP, end - WIDTH + 1))]
                    for name, notice, phrases in wanted:
                        if not np.isin(near, notice).any():
                            continue
                        low, high = max(start, at - len(notice)), min(end, at + 2 * STEP + len(notice) + WIDTH)
                        match = _found(words[low:high], shingles[low: high - WIDTH + 1], notice, phrases, least)
                        if match:
                            _add(found[first + owner], name, low - start + match[0], low - start + match[1], match[2])
        return pa.array(found, kind)

    return find(text)


def _add(matches: list[dict], name: str, start: int, end: int, share: float) -> None:
    """Adds a match, joined with one of the same licence that it touches."""
    for m in matches:
        if m["license"] == name and start <= m["end"] and m["start"] <= end:
            m.update(start=min(start, m["start"]), end=max(end, m["end"]), containment=max(share, m["containment"]))
            return
    matches.append({"license": name, "start": start, "end": end, "containment": share})


def license_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_licenses, licenses, matches`` of every row."""
    found = docs.select("doc_id", licenses_in("text").alias("matches"))
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["license"])))
    return found.select("doc_id", F.size(names).alias("n_licenses"), names.alias("licenses"), "matches")
