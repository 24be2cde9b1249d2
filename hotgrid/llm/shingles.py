"""Shingle sets, MinHash samples and odd sketches of many texts at once.

A text's set holds the hashes of its distinct runs of ``width`` words, after
A-Z are lowered. A text of fewer words has its whole word sequence as the one
member; a text without words has an empty set.

The odd sketch (Mitzenmacher, Pagh, Pham: "Efficient Estimation for High
Similarities using Odd Sketches", WWW 2014) folds the MinHash samples of a set
into a bitmap: each sample flips one bit. Samples that two sets share cancel
out in the XOR of their bitmaps, so its population count tells how many differ.

Numpy and pyarrow only, for use inside Python workers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from hotgrid.llm.words import (
    chunks,
    gram_hashes,
    lower_ascii,
    mixed,
    text_buffers,
    word_bounds,
    word_hashes,
)

# Members of a set that are multiplied at once, so that a block stays in the CPU's cache.
_BLOCK = 2048


def shingle_sets(texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow string array."""
    data, offsets = text_buffers(texts)
    for first, last in chunks(offsets):
        part = lower_ascii(data[offsets[first]: offsets[last]])
        starts, ends, word_at = word_bounds(part, offsets[first: last + 1] - offsets[first])
        hashes = word_hashes(part, starts, ends)
        grams = gram_hashes(hashes, width)
        for a, b in zip(word_at[:-1].tolist(), word_at[1:].tolist()):
            if b - a >= width:
                yield np.unique(grams[a: b - width + 1])
            else:
                yield gram_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def set_key(members: np.ndarray) -> int:
    """One signed 64-bit number for a set; equal sets have equal numbers."""
    total = mixed(np.array([members.sum(dtype=np.uint64) + np.uint64(len(members))], np.uint64))
    return int(total.view(np.int64)[0])


class MinHash:
    """``bands * rows`` MinHash samples, the keys of their bands, and the odd sketch."""

    def __init__(self, bands: int, rows: int, sketch_bits: int):
        self.bands, self.rows, self.sketch_bits = bands, rows, sketch_bits
        seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
        self._factors = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self._salts = seeds | np.uint64(1)

    def samples(self, members: np.ndarray) -> np.ndarray:
        """The smallest hash of the set under each hash function."""
        folded = (members >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(folded), _BLOCK):
            np.minimum(least, (self._factors[:, None] * folded[None, at: at + _BLOCK]).min(axis=1), out=least)
        return least

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """A signed 64-bit key for each band of each row of ``samples``."""
        salted = (samples.astype(np.uint64) + np.uint64(1)) * self._salts
        total = salted.reshape(len(samples), self.bands, self.rows).sum(axis=2, dtype=np.uint64)
        return mixed(total).view(np.int64)

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """The parity bitmap of each row of ``samples``, as signed 64-bit words."""
        n = len(samples)
        bit = mixed(samples.astype(np.uint64) ^ self._salts) % np.uint64(self.sketch_bits)
        at = bit.astype(np.int64) + (np.arange(n) * self.sketch_bits)[:, None]
        odd = (np.bincount(at.ravel(), minlength=n * self.sketch_bits) & 1).astype(np.uint8)
        return np.packbits(odd.reshape(n, self.sketch_bits), axis=1).view(np.int64)

    def fold(self, members: np.ndarray) -> np.ndarray:
        """The parity bitmap of a whole set, each member being its own sample."""
        odd = (np.bincount((members % np.uint64(self.sketch_bits)).astype(np.int64), minlength=self.sketch_bits) & 1)
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def most_flips(self, similarity: float, deviations: float = 6.0) -> int:
        """The population count of a XOR that sets of this similarity stay within.

        Differing samples number ``k * (1 - similarity)`` with a binomial spread;
        each flips one bit in both sketches. The allowance covers ``deviations``
        standard deviations of both, so practically no such pair is lost.
        """
        k = len(self._factors)
        differing = k * (1 - similarity) + deviations * math.sqrt(k * similarity * (1 - similarity))
        bits = self.sketch_bits
        mean = bits / 2 * (1 - (1 - 2 / bits) ** (2 * min(k, differing)))
        return min(bits, math.ceil(mean + deviations * math.sqrt(mean / 4)))
