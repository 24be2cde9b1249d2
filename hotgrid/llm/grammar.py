"""A run-length grammar of a sequence, built by recompression, and its extension queries.

The sequence shrinks round by round. A block round replaces every maximal block
of one symbol by a new symbol; a pair round deals the symbols into left and
right ones and replaces every left symbol with the right one after it. Whether
two neighbours stay apart depends on these two alone, so equal stretches shrink
alike but for their ends (Jez, "Recompression", J. ACM 2016).

How far two stretches agree is found by climbing the rounds while they do, and
by going down again where they part: a few comparisons per round, for many
pairs of positions at once.
"""

from __future__ import annotations

import numpy as np

from hotgrid.llm.words import mixed

# Rounds end when this few symbols are left, or when only pairs that never merge remain.
_SHORT = 8


class Round:
    """One round: its symbols, and where the symbols of the next round start among them."""

    def __init__(self, symbols: np.ndarray, is_start: np.ndarray, blocks: bool):
        self.symbols = np.append(symbols, -1)  # also what index -1 finds before the first symbol
        self.is_start = np.append(is_start, True)
        self.starts = np.flatnonzero(self.is_start)
        self.n_starts = np.cumsum(self.is_start)
        self.blocks = blocks

    def left_in_block(self, at: np.ndarray, step: int) -> np.ndarray:
        """Symbols from a position to the end of its block, or back to its beginning."""
        if not self.blocks:
            return np.ones(len(at), np.int64)
        if step > 0:
            return self.starts[self.n_starts[at]] - at
        return at - self.starts[self.n_starts[at - 1] - 1]


class Grammar:
    """Rounds of recompression over ``symbols``, whole numbers from 0."""

    def __init__(self, symbols: np.ndarray):
        import pandas as pd

        self.rounds: list[Round] = []
        symbols, idle = symbols.astype(np.int64), 0
        for number in range(1_000):
            if len(symbols) <= _SHORT or idle > 8:
                break
            blocks = number % 2 == 0
            if blocks:
                is_start = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            else:
                right = mixed(symbols.astype(np.uint64) + np.uint64(number << 32)) & np.uint64(1) == 1
                is_start = np.concatenate([[True], right[:-1] | ~right[1:]])
            if is_start.all():
                idle += 1
                continue
            idle = 0
            self.rounds.append(Round(symbols, is_start, blocks))
            starts = self.rounds[-1].starts
            first, length = symbols[starts[:-1]], np.diff(starts)
            rest = length if blocks else np.where(length == 2, symbols[starts[1:] - 1] + 1, 0)
            symbols = pd.factorize(first << 32 | rest)[0]
        self.rounds.append(Round(symbols, np.ones(len(symbols), bool), False))

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from positions ``a`` and ``b`` on (``step`` 1) or before them (-1).

        ``a`` must be smaller than ``b`` everywhere.
        """
        a, b, origin = a.copy(), b.copy(), a
        near = 0 if step > 0 else -1
        parted = np.full(len(a), len(self.rounds) - 1)
        going = np.arange(len(a))
        for level, here in enumerate(self.rounds[:-1]):
            x, y = a[going], b[going]
            same = here.symbols[x + near] == here.symbols[y + near]
            # A position inside a symbol of the next round first moves to its end.
            inside = same & ~(here.is_start[x] & here.is_start[y])
            moved_x, moved_y = here.left_in_block(x[inside], step), here.left_in_block(y[inside], step)
            by = step * np.minimum(moved_x, moved_y)
            x[inside] += by
            y[inside] += by
            same[inside] = moved_x == moved_y
            a[going], b[going] = x, y
            parted[going[~same]] = level
            going = going[same]
            a[going], b[going] = here.n_starts[a[going]] - 1, here.n_starts[b[going]] - 1
        top = self.rounds[-1].symbols
        while len(going):
            going = going[top[a[going] + near] == top[b[going] + near]]
            a[going] += step
            b[going] += step
        for level in range(len(self.rounds) - 2, -1, -1):
            here, down = self.rounds[level], np.flatnonzero(parted > level)
            x, y = here.starts[a[down]], here.starts[b[down]]
            same = here.symbols[x + near] == here.symbols[y + near]
            by = step * np.minimum(here.left_in_block(x[same], step), here.left_in_block(y[same], step))
            x[same] += by
            y[same] += by
            a[down], b[down] = x, y
        return np.abs(a - origin)
