"""Dealing documents into shards of nearly equal bytes by differencing.

Equal texts are one indivisible group. Karmarkar and Karp's differencing method
starts with a partial partition per group, all of its bytes in one part, and
repeatedly combines the two partial partitions with the largest spread so that
the fullest parts of one meet the emptiest of the other.

The method combines partial partitions of any origin, so it works in levels:
blocks of groups are differenced in parallel, then the blocks' partitions with
each other, until one is left. Each task holds at most a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.positions import numbered_within
from hotgrid.work_tables import materialize

# Partial partitions that one task combines, on average.
UNITS_PER_BLOCK = 10_000


def combine_partitions(sums):
    """Combines partial partitions, one per row of ``sums``, into one.

    Returns the summed parts and, for each row, which part of the result each
    of its parts went to.
    """
    import heapq

    import numpy as np

    n, parts = sums.shape
    held = {i: sums[i] for i in range(n)}
    heap = [(-int(row.max() - row.min()), i) for i, row in held.items()]
    heapq.heapify(heap)
    steps, new = [], n
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        one, other = held.pop(a), held.pop(b)
        meets = np.empty(parts, np.int64)
        meets[np.argsort(other, kind="stable")] = np.argsort(-one, kind="stable")
        total = one.copy()
        total[meets] += other
        held[new] = total
        heapq.heappush(heap, (-int(total.max() - total.min()), new))
        steps.append((new, a, b, meets))
        new += 1
    goes = {new - 1: np.arange(parts)}
    for node, a, b, meets in reversed(steps):
        own = goes.pop(node)
        goes[a], goes[b] = own, own[meets]
    return held[new - 1], np.stack([goes[i] for i in range(n)])


def _difference(units: DataFrame, shards: int, blocks: int) -> DataFrame:
    """``unit, goes, block, sums``: one level. ``sums`` stands in the first row of each block."""

    def combine(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("unit")
        sums = np.zeros((len(pdf), shards), np.int64)
        for i, row in enumerate(pdf["sums"]):
            sums[i, : len(row)] = row
        total, goes = combine_partitions(sums)
        return pd.DataFrame({"unit": pdf["unit"].to_numpy(), "goes": list(goes), "block": pdf["block"].to_numpy(),
                             "sums": [total, *[None] * (len(pdf) - 1)]})

    block = F.pmod(F.xxhash64("unit", F.lit(7)), F.lit(blocks))
    return units.withColumn("block", block).groupBy("block").applyInPandas(
        combine, "unit long, goes array<long>, block long, sums array<long>")


def shard_of_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``unit, shard`` for groups given as ``unit, size``."""
    units = groups.select("unit", F.array("size").alias("sums"))
    count, levels = groups.count(), []
    while count:
        blocks = 1 + count // UNITS_PER_BLOCK
        level = materialize(_difference(units, shards, blocks), "differenced")
        levels.append(level.select("unit", "goes", "block"))
        if blocks == 1:
            break
        units = level.where("sums is not null").select(F.col("block").alias("unit"), "sums")
        count = units.count()
    if not levels:
        return groups.select("unit", F.lit(0).alias("shard"))
    out = levels[0].select("unit", "block", F.col("goes")[0].alias("shard"))
    for level in levels[1:]:
        higher = level.select(F.col("unit").alias("block"), "goes", F.col("block").alias("above"))
        out = out.join(higher, "block").select(
            "unit", F.col("above").alias("block"), F.col("goes")[F.col("shard").cast("int")].alias("shard"))
    return out.select("unit", F.col("shard").cast("int").alias("shard"))


def sharded(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row.

    A row's size is its text's UTF-8 bytes plus ``overhead``; a null text has
    no bytes and shares a group with empty texts. ``slot`` numbers the rows of
    a shard from 0 without gaps. A group larger than an even share makes its
    shard larger by as much, since it is never split. An empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("unit")), "sizes")
    groups = materialize(rows.groupBy("unit").agg(F.sum("size").alias("size")), "text_groups")
    placed = materialize(rows.join(shard_of_groups(groups, shards), "unit"), "placed")
    return numbered_within(placed, "shard", F.struct("doc_id", "unit"), ["doc_id", "unit"], "slot", placed.count()).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
