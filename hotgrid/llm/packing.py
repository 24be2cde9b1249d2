"""Packing token sequences: window fillings chosen by non-negative least squares.

Documents are cut at the window size; what is left over has a length below it.
Leftovers are counted by length in steps of ``step`` tokens. From this
histogram alone, the plan is made on the driver:

1. list all combinations of up to ``depth`` lengths that fill a window exactly,
2. solve how often to repeat each one so that together they use up the
   histogram (non-negative least squares), and round down,
3. pack the rest greedily, longest first.

The histogram has ``window / step`` entries however many documents there are,
and Spark gives each piece its place in the plan by its rank among the pieces of
its length. The approach follows Krell, Kosec, Perez and Fitzgibbon, "Efficient
Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.positions import numbered_within
from hotgrid.llm.token_ids import worker_tokenizer
from hotgrid.llm.words import freeing_memory
from hotgrid.work_tables import materialize


@dataclass(frozen=True)
class Packing:
    """Window size in tokens, the histogram's step, and the most lengths in a listed filling."""

    window: int = 2048
    step: int = 16
    depth: int = 3
    end_id: int = 1

    @property
    def bins(self) -> int:
        return -(-self.window // self.step)


# Pieces that a worker gathers before it hands them on.
_PIECES_AT_ONCE = 1_000
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer_path: str, how: Packing = Packing(), with_ids: bool = False) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, in pieces of at most a window.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and, with
    ``with_ids``, the ``ids`` themselves. The checksum is of the ids as
    little-endian unsigned 32-bit numbers. A null text counts as empty: it
    gives one piece with the closing id. Repeated rows give repeated pieces.
    """

    def cut(batches):
        import zlib

        import pyarrow as pa

        tokenizer = worker_tokenizer(tokenizer_path)
        end = np.array([how.end_id], np.uint32)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

        def written(rows, pieces):
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if not with_ids:
                return pa.RecordBatch.from_arrays(columns, names)
            ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).view(np.int32)))
            return pa.RecordBatch.from_arrays([*columns, ids], [*names, "ids"])

        for batch in batches:
            rows, pieces = [], []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), how.window):
                    piece = ids[start: start + how.window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids)))
                    pieces.append(piece)
                if len(rows) >= _PIECES_AT_ONCE:
                    yield written(rows, pieces)
                    rows, pieces = [], []
            if rows:
                yield written(rows, pieces)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        freeing_memory(cut), _PIECES + (", ids array<int>" if with_ids else ""))


def fillings(bins: int, depth: int) -> list[tuple[int, ...]]:
    """All falling tuples of up to ``depth`` lengths from 1 to ``bins`` that add up to ``bins``."""

    def grow(left: int, largest: int, places: int):
        if left == 0:
            yield ()
        elif places and largest * places >= left:
            for first in range(min(left, largest), 0, -1):
                for rest in grow(left - first, first, places - 1):
                    yield (first, *rest)

    return list(grow(bins, bins, depth))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, b.max()):
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            wanted = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (wanted > 0).all():
                x[:] = 0
                x[at] = wanted
                break
            low = wanted <= 0
            move = (x[at][low] / np.maximum(x[at][low] - wanted[low], 1e-300)).min()
            x[at] += move * (wanted - x[at])
            x[at[low & (x[at] <= 1e-12)]] = 0
            used[at] = x[at] > 0
    return x


def packing_plan(histogram: np.ndarray, depth: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and their repeats that use up a histogram exactly.

    ``histogram[i]`` is the number of pieces of ``i + 1`` steps. Each entry of
    the result is a falling tuple of lengths in steps and how often it occurs.
    """
    left, bins, plan = histogram.astype(np.int64).copy(), len(histogram), []

    def take(lengths: tuple[int, ...], most: int) -> None:
        sizes, counts = np.unique(lengths, return_counts=True)
        times = int(min(most, (left[sizes - 1] // counts).min()))
        if times > 0:
            left[sizes - 1] -= times * counts
            plan.append((lengths, times))

    if left.sum():
        listed = fillings(bins, depth)
        uses = np.zeros((bins, len(listed)))
        for i, lengths in enumerate(listed):
            np.add.at(uses[:, i], np.array(lengths) - 1, 1)
        repeats = nonnegative_least_squares(uses, left / left.sum()) * left.sum()
        for i in np.argsort(-repeats, kind="stable"):
            take(listed[i], int(repeats[i] + 1e-6))
    while left.any():
        room, lengths, rest = bins, [], left.copy()
        while room and (fits := np.flatnonzero(rest[:room])).size:
            lengths.append(int(fits[-1]) + 1)
            rest[fits[-1]] -= 1
            room -= lengths[-1]
        take(tuple(lengths), int(left.max()))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]], bins: int) -> dict[int, np.ndarray]:
    """For each length, its runs of slots: first rank, first sequence, slots per sequence, first slot."""
    taken, first_sequence, runs = np.zeros(bins + 1, np.int64), 0, {}
    for lengths, times in plan:
        for size in dict.fromkeys(lengths):
            count = lengths.count(size)
            runs.setdefault(size, []).append((taken[size], first_sequence, count, lengths.index(size)))
            taken[size] += times * count
        first_sequence += times
    return {size: np.array(rows, np.int64) for size, rows in runs.items()}


def packed(pieces: DataFrame, how: Packing = Packing()) -> DataFrame:
    """Pieces with the sequence each one lies in and its offset there.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` of 1 to the window
    size; all columns are kept, and ``sequence_id`` and ``offset`` are added.
    The pieces of a sequence follow each other without gaps and never exceed
    the window. An empty table stays empty.
    """
    pieces = materialize(pieces.withColumns({
        "_piece": F.monotonically_increasing_id(), "_size": F.ceil(F.col("length") / how.step).cast("long")}), "pieces")
    counts = {r["_size"]: r["count"] for r in pieces.groupBy("_size").count().collect()}
    histogram = np.array([counts.get(i + 1, 0) for i in range(how.bins)], np.int64)
    runs = _slots(packing_plan(histogram, how.depth), how.bins)

    def place(batches):
        import pyarrow as pa

        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("_size", "_rank"))
            sequence, slot = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for value in np.unique(size):
                mine = size == value
                run = runs[int(value)]
                first, first_sequence, count, first_slot = run[np.searchsorted(run[:, 0], rank[mine], "right") - 1].T
                sequence[mine] = first_sequence + (rank[mine] - first) // count
                slot[mine] = first_slot + (rank[mine] - first) % count
            yield pa.RecordBatch.from_arrays(
                [batch.column("_piece"), batch.column("length"), pa.array(sequence), pa.array(slot)],
                ["_piece", "length", "sequence_id", "_slot"])

    # Places are worked out on a few numbers; token ids and other columns join them at the end.
    narrow = pieces.select("_piece", "_size", "doc_id", "start", F.col("length").cast("long"))
    ranked = numbered_within(narrow, "_size", F.struct("doc_id", "start"), ["doc_id", "start"], "_rank",
                             int(histogram.sum()))
    placed = ranked.select("_piece", "length", "_size", "_rank").mapInArrow(
        place, "_piece long, length long, sequence_id long, _slot long")
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset")
    return pieces.drop("_size").join(placed.select("_piece", "sequence_id", offset), "_piece").drop("_piece")


def pack_documents(docs: DataFrame, tokenizer_path: str, how: Packing = Packing(), with_ids: bool = False) -> DataFrame:
    """Tokenises and packs documents; see ``token_pieces`` and ``packed``."""
    return packed(token_pieces(docs, tokenizer_path, how, with_ids), how)
