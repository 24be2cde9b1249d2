"""Connected regions of touching cells.

Two cells touch when they differ by at most one on every axis. Regions are
the connected components of the touching graph, found with the alternating
large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi,
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014).
Components are first labelled inside fixed-size blocks of the grid with a
small union-find per block (a block holds a bounded number of cells, however
the data is skewed); the iterative algorithm then only merges local
components across block borders. Each round is a grouped minimum and a join
over the edge table, so no component ever has to fit in one task, and the
number of rounds grows with the logarithm of the component size rather than
its diameter. The edge table is written every round to keep the lineage short.

Nodes are ``struct(ix, iy, it)`` values; struct order is lexicographic, so a
component's smallest node is its smallest cell by (ix, iy, it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import cell_id
from hotgrid.operators.neighbors import NEIGHBOUR_OFFSETS, to_neighbours
from hotgrid.work_tables import materialize


def _node(x: str = "ix", y: str = "iy", t: str = "it") -> Column:
    return F.struct(F.col(x).alias("ix"), F.col(y).alias("iy"), F.col(t).alias("it"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each link once per direction; ``changed`` if any of its copies is."""
    back = edges.select(F.col("v").alias("u"), F.col("u").alias("v"), "changed")
    return edges.select("u", "v", "changed").unionByName(back).where(F.col("u") != F.col("v")).groupBy("u", "v").agg(
        F.max("changed").alias("changed"))


def _large_star(adj: DataFrame) -> DataFrame:
    """Links every neighbour larger than ``u`` to the smallest node around ``u``, ``u`` included.

    Every link of the result leads from a node to a smaller one.
    """
    least = adj.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    return adj.join(least, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v"), (F.col("m") != F.col("u")).alias("changed"))


def _small_star(down: DataFrame) -> DataFrame:
    """Links ``u`` and its smaller neighbours to the smallest of them."""
    least = down.groupBy("u").agg(F.min("v").alias("m"), F.max("changed").alias("changed"))
    moved = down.join(least.select("u", "m"), "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"), F.lit(True).alias("changed"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"), "changed"))


# Edge of the blocks inside which components are first labelled, in cells.
LOCAL_BLOCK = 64
LABEL_SCHEMA = "ix long, iy long, it long, lx long, ly long, lt long"
_HALF_OFFSETS = [o for o in NEIGHBOUR_OFFSETS if o > (0, 0, 0)]


def _label_block(pdf):
    """Union-find over the cells of one block (at most LOCAL_BLOCK**3 rows)."""
    import pandas as pd

    cells = list(zip(pdf["ix"].tolist(), pdf["iy"].tolist(), pdf["it"].tolist()))
    index = {c: i for i, c in enumerate(cells)}
    parent = list(range(len(cells)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, (x, y, t) in enumerate(cells):
        for dx, dy, dt in _HALF_OFFSETS:
            j = index.get((x + dx, y + dy, t + dt))
            if j is not None:
                a, b = find(i), find(j)
                if a != b:
                    if cells[a] < cells[b]:
                        parent[b] = a
                    else:
                        parent[a] = b
    roots = [cells[find(i)] for i in range(len(cells))]
    return pd.DataFrame({
        "ix": pdf["ix"].values, "iy": pdf["iy"].values, "it": pdf["it"].values,
        "lx": [r[0] for r in roots], "ly": [r[1] for r in roots], "lt": [r[2] for r in roots],
    })


def _ship_with_tasks() -> None:
    """Sends this module's code to the Python workers by value, so the per-block
    labelling runs where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_labels(cells: DataFrame, block: int = LOCAL_BLOCK) -> DataFrame:
    """Each cell with the smallest cell of its component inside its block."""
    _ship_with_tasks()
    keyed = cells.select("ix", "iy", "it").distinct().withColumns({
        "bx": F.floor(F.col("ix") / block), "by": F.floor(F.col("iy") / block), "bt": F.floor(F.col("it") / block),
    })
    return keyed.groupBy("bx", "by", "bt").applyInPandas(_label_block, LABEL_SCHEMA)


def star_components(edges: DataFrame) -> DataFrame:
    """``u, label`` of every node that isn't the smallest of its component: the node that is.

    ``edges`` has ``u, v`` in any direction; copies and self-loops do no harm.
    The rounds end with the first one that changes no link. Each component is
    then a star around its smallest node.
    """
    adj = materialize(_both_ways(edges.select("u", "v", F.lit(True).alias("changed"))), "links")
    while not adj.where("changed").isEmpty():
        adj = materialize(_both_ways(_small_star(_large_star(adj))), "links")
    return adj.where(F.col("v") < F.col("u")).select("u", F.col("v").alias("label"))


def component_labels(cells: DataFrame) -> DataFrame:
    """``ix, iy, it, label_ix, label_iy, label_it``: each cell with its region's smallest cell.

    Components are labelled inside blocks first; only links between local
    components of neighbouring blocks go through the iterative algorithm,
    whose graph is then much smaller and shallower than the cell graph.
    """
    local = materialize(local_labels(cells), "local_labels").select("ix", "iy", "it", _node("lx", "ly", "lt").alias("local"))
    block = F.struct(*[F.floor(F.col(c) / LOCAL_BLOCK) for c in ("ix", "iy", "it")])
    sent = to_neighbours(local.withColumnRenamed("local", "u").withColumn("_from", block)).where(block != F.col("_from"))
    links = sent.join(local.withColumnRenamed("local", "v"), ["ix", "iy", "it"])
    merged = star_components(links).withColumnRenamed("u", "local")
    label = F.coalesce("label", "local")
    return local.join(merged, "local", "left").select("ix", "iy", "it", *[
        label[c].alias(f"label_{c}") for c in ("ix", "iy", "it")])


def regions(cells: DataFrame) -> DataFrame:
    """``id, region``: every cell with the id of its region's smallest cell."""
    labels = component_labels(cells)
    return labels.select(cell_id().alias("id"), cell_id("label_ix", "label_iy", "label_it").alias("region"))


def region_summary(scored_cells: DataFrame) -> DataFrame:
    """Per region of ``ix, iy, it, gi`` cells: size, peak score and cell, extent."""
    labels = component_labels(scored_cells)
    joined = labels.join(scored_cells.select("ix", "iy", "it", "gi"), ["ix", "iy", "it"])
    peak = F.max(F.struct(F.col("gi"), (-F.col("ix")).alias("nix"), (-F.col("iy")).alias("niy"),
                          (-F.col("it")).alias("nit")))
    agg = joined.groupBy("label_ix", "label_iy", "label_it").agg(
        F.count(F.lit(1)).alias("n_cells"),
        peak.alias("peak"),
        F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"),
        F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"),
        F.min("it").alias("it_min"), F.max("it").alias("it_max"),
    )
    return agg.select(
        cell_id("label_ix", "label_iy", "label_it").alias("region"),
        "n_cells",
        F.col("peak.gi").alias("max_gi"),
        cell_id(-F.col("peak.nix"), -F.col("peak.niy"), -F.col("peak.nit")).alias("peak_id"),
        "ix_min", "ix_max", "iy_min", "iy_max", "it_min", "it_max",
    )
