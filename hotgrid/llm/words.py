"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space characters (space
and ``\\x09`` to ``\\x0D``). The functions take the texts as Arrow keeps them:
one block of UTF-8 bytes and the offsets where each text starts. They touch
every byte a fixed number of times and need no loop over words.

The module uses numpy alone, so that Python workers can run it wherever
numpy and pyarrow are installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A"): ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_buffers(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string array; a null counts as an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    width = np.int64 if str(texts.type).startswith("large") else np.int32
    at = np.frombuffer(offsets, width)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold at most ``limit`` bytes, or one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def freeing_memory(task):
    """A ``mapInArrow`` function that hands unused memory back to the system when its task ends.

    Python workers are reused and would otherwise hold it while other work runs beside them.
    """

    def run(batches):
        import ctypes
        import gc

        import pyarrow as pa

        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return run


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    return _ASCII_LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word.

    The last array has one entry more than there are texts.
    """
    n = len(data)
    space = np.ones(n + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    fresh = np.zeros(n + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | fresh[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | fresh[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(32))
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    return v


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


# Numbers that stand for the 256 bytes in the second hash of a word.
_SECOND_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, second: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, from one running polynomial over all bytes.

    ``second`` gives another hash, independent of the first: both make 128 bits.
    """
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    values = _SECOND_VALUES[data] if second else data.astype(np.uint64) + np.uint64(1)
    np.cumsum(values * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


_GRAM_FACTORS = mixed(np.arange(1, 65, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _GRAM_FACTORS[0]
    for j in range(1, size):
        total += hashes[j: n + j] * _GRAM_FACTORS[j]
    return mixed(total)


def grams_within(first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the range of first words of its runs of ``size`` words."""
    return first_word[:-1], np.maximum(first_word[1:] - size + 1, first_word[:-1])
