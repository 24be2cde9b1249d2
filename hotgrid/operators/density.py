"""Traffic density at every zoom level of a map, from one pass over the points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec, snap


def _spread_bits(value: Column) -> Column:
    """The low 16 bits of a number, each followed by a zero bit."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return value


def density_by_zoom(points: DataFrame, levels: int = 16, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``level, ix, iy, n_points, n_vessels`` for every cell that holds a point.

    Level 0 is the grid's places; each level doubles the width and height of
    the cells. Distinct vessels don't add up from level to level. So a vessel's
    places are put in an order that keeps the places of every larger cell
    together, and each place counts the vessel only for the levels at which it
    opens a new cell. These counts do add up, and vessels need no second look.
    """
    per_vessel = points.groupBy(
        (snap("lon", grid.step_x) - 1).alias("x"), (snap("lat", grid.step_y) - 1).alias("y"), "object_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    top = levels - 1
    low = F.lit((1 << top) - 1).cast("long")
    curve = F.shiftleft(_spread_bits(F.col("x").bitwiseAND(low)), 1) + _spread_bits(F.col("y").bitwiseAND(low))
    tour = Window.partitionBy("object_id").orderBy(F.shiftright("x", top), F.shiftright("y", top), curve)
    differs = F.col("x").bitwiseXOR(F.lag("x").over(tour)).bitwiseOR(F.col("y").bitwiseXOR(F.lag("y").over(tour)))
    # Number of levels at which this place lies in another cell than the one before it.
    opens = F.when(differs.between(0, (1 << top) - 1), F.length(F.bin(differs))).otherwise(levels)
    places = per_vessel.withColumn("opens", opens).groupBy("x", "y", "opens").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("vessels"))
    return places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top)))).groupBy(
        "level", F.expr("shiftright(x, level) + 1").alias("ix"), F.expr("shiftright(y, level) + 1").alias("iy")
    ).agg(F.sum("n").alias("n_points"),
          F.sum(F.when(F.col("level") < F.col("opens"), F.col("vessels")).otherwise(0)).alias("n_vessels"))
