"""Positions on the globe: distances, and cells of nearly equal size that serve as join keys.

A cell is a ``row`` of latitude and a ``column`` of longitude. A row has fewer
columns the nearer it lies to a pole, so no cell is wider or higher than the
size asked for. Searches go round the date line and over the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import col

EARTH_RADIUS_M = 6_371_000.0
_METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
# Searches reach a little further than asked, so that rounding can't hide a neighbour on the rim.
_MARGIN = 1.0001


def distance_m(lon1: str | Column, lat1: str | Column, lon2: str | Column, lat2: str | Column) -> Column:
    """Great-circle distance in metres between two positions in degrees (haversine)."""
    lon1, lat1, lon2, lat2 = (F.radians(col(c)) for c in (lon1, lat1, lon2, lat2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def least_distance_m(a: Column, b: Column) -> Column:
    """No position in box ``a`` lies nearer than this to one in box ``b``.

    Boxes have ``lon_min, lon_max, lat_min, lat_max``.
    """
    gap_lat = F.greatest(a["lat_min"] - b["lat_max"], b["lat_min"] - a["lat_max"], F.lit(0.0))
    east = F.greatest(a["lon_min"] - b["lon_max"], b["lon_min"] - a["lon_max"], F.lit(0.0))
    round_the_back = F.least(a["lon_min"], b["lon_min"]) + 360 - F.greatest(a["lon_max"], b["lon_max"])
    gap_lon = F.least(east, F.greatest(round_the_back, F.lit(0.0)))
    highest = F.greatest(*(F.abs(box[edge]) for box in (a, b) for edge in ("lat_min", "lat_max")))
    half = (F.pow(F.sin(F.radians(gap_lat) / 2), 2)
            + F.pow(F.cos(F.radians(highest)) * F.sin(F.radians(gap_lon) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_M / _MARGIN) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _row_height(size_m: float) -> float:
    return size_m / _METRES_PER_DEGREE


def _columns_in(row: Column, size_m: float) -> Column:
    """How many cells go round the globe in a row, by its edge nearest to the equator."""
    height = _row_height(size_m)
    nearest = F.least(F.abs(row), F.abs(row + 1)) * height
    around = F.cos(F.radians(F.least(nearest, F.lit(90.0)))) * (360 * _METRES_PER_DEGREE / size_m)
    return F.greatest(F.ceil(around), F.lit(1)).cast("long")


def with_cell(df: DataFrame, size_m: float) -> DataFrame:
    """Adds ``cell_row, cell_col``, the cell that holds ``lon, lat``."""
    row = F.floor(F.col("lat") / _row_height(size_m)).cast("long")
    n = _columns_in(F.col("cell_row"), size_m)
    return df.withColumn("cell_row", row).withColumn(
        "cell_col", F.pmod(F.floor((F.col("lon") + 180) / 360 * n).cast("long"), n))


def to_cells_within(df: DataFrame, radius_m: float, size_m: float) -> DataFrame:
    """Each row once for every cell that ``radius_m`` around its ``lon, lat`` can touch."""
    height, reach = _row_height(size_m), min(radius_m * _MARGIN / _METRES_PER_DEGREE, 180.0)
    rows = F.sequence(F.floor(F.greatest(F.col("lat") - reach, F.lit(-90.0)) / height).cast("long"),
                      F.floor(F.least(F.col("lat") + reach, F.lit(90.0)) / height).cast("long"))
    over_pole = F.abs(F.col("lat")) + reach >= 90
    width = F.degrees(F.asin(F.least(
        F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians("lat")), F.lit(1.0)))) * _MARGIN
    half = F.when(over_pole, 180.0).otherwise(width)
    n = _columns_in(F.col("cell_row"), size_m)
    first = F.floor((F.col("lon") + 180 - half) / 360 * n).cast("long")
    last = F.floor((F.col("lon") + 180 + half) / 360 * n).cast("long")
    return df.withColumn("cell_row", F.explode(rows)).withColumn("_n", n).withColumn(
        "cell_col", F.explode(F.sequence(first, F.least(last, first + F.col("_n") - 1)))
    ).withColumn("cell_col", F.pmod("cell_col", "_n")).drop("_n")
