"""The 3x3x3 neighbourhood of a cell.

Adjacency is never stored: each occupied cell sends its value to its up to
26 neighbours inside the box (a fixed-size ``inline`` of offsets), and a
grouped sum collects the spatial-temporal lag. Only occupied cells are
expanded, so the work is at most 26 rows per occupied cell however dense or
sparse the grid is, and map-side partial aggregation merges values meeting
in the same task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import neighbour_count

# Offsets (dx, dy, dt) of the 26 neighbours, the cell itself excluded.
NEIGHBOUR_OFFSETS = tuple(
    (dx, dy, dt)
    for dx in (-1, 0, 1)
    for dy in (-1, 0, 1)
    for dt in (-1, 0, 1)
    if (dx, dy, dt) != (0, 0, 0)
)


def to_neighbours(cells: DataFrame, include_self: bool = False) -> DataFrame:
    """Every row of ``cells`` once per neighbour, ``ix, iy, it`` being the neighbour's.

    All other columns are carried along.
    """
    offsets = F.inline(F.array(*[
        F.struct(F.lit(dx).cast("long").alias("_dx"), F.lit(dy).cast("long").alias("_dy"),
                 F.lit(dt).cast("long").alias("_dt"))
        for dx, dy, dt in NEIGHBOUR_OFFSETS + (((0, 0, 0),) if include_self else ())
    ]))
    return cells.select("*", offsets).withColumns({
        "ix": F.col("ix") + F.col("_dx"), "iy": F.col("iy") + F.col("_dy"), "it": F.col("it") + F.col("_dt"),
    }).drop("_dx", "_dy", "_dt")


def inside(bounds: Column) -> Column:
    """Whether a cell lies in the box that the struct ``bounds`` gives."""
    return (
        F.col("ix").between(bounds["ix_min"], bounds["ix_max"])
        & F.col("iy").between(bounds["iy_min"], bounds["iy_max"])
        & F.col("it").between(bounds["it_min"], bounds["it_max"])
    )


def neighbour_pairs(cells: DataFrame, bounds: Column, value: str = "xi", include_self: bool = False) -> DataFrame:
    """One row per occupied cell and each neighbour inside the box.

    Output: the neighbour's ``ix, iy, it``, the sender's ``from_ix, from_iy,
    from_it`` and the sender's ``value``. ``bounds`` is a struct with the six
    box bounds (see ``grid_statistics``).
    """
    sent = cells.select(
        "ix", "iy", "it", F.col("ix").alias("from_ix"), F.col("iy").alias("from_iy"), F.col("it").alias("from_it"), value)
    return to_neighbours(sent, include_self).where(inside(bounds))


def neighbour_sums(cells: DataFrame, bounds: Column, value: str = "xi", include_self: bool = False,
                   out: str = "sumxi") -> DataFrame:
    """Sum of the neighbours' values for every cell with an occupied neighbour.

    The cell's own value is left out unless ``include_self``. Cells whose
    neighbourhood holds no occupied cell get no row.
    """
    moved = to_neighbours(cells.select("ix", "iy", "it", value), include_self).where(inside(bounds))
    return moved.groupBy("ix", "iy", "it").agg(F.sum(value).cast("double").alias(out))


def with_neighbour_count(df: DataFrame, bounds: Column, include_self: bool = False) -> DataFrame:
    """Adds ``k``, the number of box cells in the neighbourhood, empty ones included."""
    k = neighbour_count(
        "ix", "iy", "it",
        bounds["ix_min"], bounds["ix_max"], bounds["iy_min"], bounds["iy_max"],
        bounds["it_min"], bounds["it_max"], include_self=include_self,
    )
    return df.withColumn("k", k)
