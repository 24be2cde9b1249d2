"""Cell aggregates and the global statistics of the grid.

Cells are sparse: only occupied cells have a row. An absent cell has value 0
but still counts in the population ``n`` of the box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import cell_id

CELL_KEY = ("ix", "iy", "it")
BOUND_COLUMNS = ("ix_min", "ix_max", "iy_min", "iy_max", "it_min", "it_max")


def cell_values(gridded: DataFrame) -> DataFrame:
    """One row per occupied cell: ``n_points`` and ``xi`` = sum of weights.

    A plain grouped sum, so Spark combines map-side before the shuffle and a
    busy cell never concentrates raw rows in one task.
    """
    return gridded.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("weight").alias("xi"),
    )


def with_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Adds the text cell id ``<ix>_<iy>_<it>`` as the first column."""
    return df.select(cell_id().alias(name), *df.columns)


def population(ix_min: Column, ix_max: Column, iy_min: Column, iy_max: Column, it_min: Column, it_max: Column,
               inclusive: bool = False) -> Column:
    """Number of cells the score divides by, as a double.

    By default the axis ranges are multiplied without ``+ 1`` (a 3x3x3 box
    gives 8), which is the scoring convention of this project; the inclusive
    form counts every cell of the box.
    """
    extra = 1 if inclusive else 0

    def rng(lo: Column, hi: Column) -> Column:
        return (hi - lo + F.lit(extra)).cast("double")

    return rng(ix_min, ix_max) * rng(iy_min, iy_max) * rng(it_min, it_max)


def mean_and_deviation(sum_x: Column, sum_x2: Column, n: Column) -> tuple[Column, Column]:
    """Mean and population deviation over all ``n`` cells, empty ones as 0.

    NULL where undefined: the mean when ``n`` is 0, the deviation when the
    mean is NULL or the variance is negative.
    """
    mean = F.when(n != 0, F.try_divide(sum_x, n))
    var = F.try_divide(sum_x2, n) - mean * mean
    stddev = F.when(mean.isNotNull() & (var >= 0), F.sqrt(var))
    return mean, stddev


def grid_statistics(cells: DataFrame, inclusive: bool = False, value: str = "xi") -> DataFrame:
    """One row with the box, the population and the moments of the cells.

    Columns: the six bounds, ``n``, ``n_cells``, ``n_points``, ``sum_x``,
    ``sum_x2``, ``mean``, ``stddev``. A global aggregate, so it always has
    exactly one row and is safe to use as a scalar.
    """
    agg = cells.agg(
        F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"),
        F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"),
        F.min("it").alias("it_min"), F.max("it").alias("it_max"),
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.sum("n_points"), F.lit(0)).cast("long").alias("n_points"),
        F.sum(value).cast("double").alias("sum_x"),
        F.sum(F.col(value).cast("double") * F.col(value).cast("double")).alias("sum_x2"),
    )
    n = population(*[F.col(c) for c in BOUND_COLUMNS], inclusive=inclusive)
    withn = agg.withColumn("n", n)
    mean, stddev = mean_and_deviation(F.col("sum_x"), F.col("sum_x2"), F.col("n"))
    return withn.withColumn("mean", mean).withColumn("stddev", stddev)
