"""The hot-spot scoring as one composable plan.

points -> gridded points -> cells -> box statistics -> neighbour sums ->
scores -> ranked list.

Two values are global: the time origin ``t0`` and the one-row box
statistics. Each is a global aggregate (exactly one row by construction),
computed once and fed to the later stages as literals, so the scoring
pipeline itself is one chain of two shuffles with no join. The cell table
is materialised once (reliable checkpoint under the shared checkpoint
folder) so the large input is read exactly twice: once for ``t0`` and once
for the cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec, cell_id, neighbour_count
from hotgrid.operators.cells import (
    BOUND_COLUMNS,
    cell_values,
    grid_statistics,
    mean_and_deviation,
    population,
)
from hotgrid.operators.grid import grid_points
from hotgrid.operators.neighbors import inside, to_neighbours
from hotgrid.operators.scores import getis_ord, score_cells, top_ranked
from hotgrid.work_tables import materialize

DEFAULT_TOP_K = 15000


@dataclass(frozen=True)
class Scoring:
    """All intermediate tables of one scoring run."""

    gridded: DataFrame
    cells: DataFrame
    stats: dict
    scores: DataFrame

    @property
    def stats_value(self) -> Column:
        return literal_struct(self.stats)

    def top(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Ranked best ``k`` cells: ``rank``, ``id``, the indices, ``k``, ``sumxi``, ``gi``.

        With a population above one and a positive deviation, a scored cell
        (which has ``k >= 1``) has a score exactly when ``k < n``; that integer
        test selects the rows without evaluating the score twice. Otherwise
        no cell has a score.
        """
        n, sd = self.stats.get("n"), self.stats.get("stddev")
        if n is None or n <= 1 or sd is None or sd <= 0:
            return with_cell_id(top_ranked(self.scores, k, keep=F.lit(False)))
        keep = F.col("k").cast("double") < F.lit(float(n))
        return with_cell_id(top_ranked(self.scores, k, keep=keep))


def literal_struct(values: dict) -> Column:
    """A struct of literals, typed like the statistics row."""
    fields = []
    for name, v in values.items():
        if name.startswith(("ix_", "iy_", "it_")) or name in ("n_cells", "n_points", "t0"):
            fields.append(F.lit(v).cast("long").alias(name))
        else:
            fields.append(F.lit(v).cast("double").alias(name))
    return F.struct(*fields)


def with_cell_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", cell_id())


def time_origin_of(points: DataFrame) -> int | None:
    """Earliest point time; a global aggregate, so one row reaches the driver."""
    return points.agg(F.min("epoch_s")).first()[0]


def statistics_of(cells: DataFrame, inclusive: bool = False, value: str = "xi") -> dict:
    """The one-row box statistics as a dictionary."""
    return grid_statistics(cells, inclusive=inclusive, value=value).first().asDict()


# Edge of the spatial-temporal blocks the cell table is clustered by, in cells.
BLOCK_CELLS = 16


def cluster_by_block(cells: DataFrame, group: list[str] | None = None, block: int = BLOCK_CELLS) -> DataFrame:
    """Hash-partitions cells by ``block``-wide blocks of the grid (within each group).

    Neighbours then mostly share a task, so map-side partial aggregation
    merges most of the 26 copies each cell sends before they reach the
    shuffle. A block holds at most ``block**3`` cells, so no partition key
    can grow with the data.
    """
    keys = [F.floor(F.col(c) / F.lit(block)) for c in ("ix", "iy", "it")]
    return cells.repartition(*(group or []), *keys)


def materialize_with_statistics(cells: DataFrame) -> tuple[DataFrame, dict]:
    """Writes the cell table and gathers its box statistics in the same job.

    The global aggregates are observed while the table is written (no second
    pass over the cells); ``n``, the mean and the deviation follow from them
    with the same double arithmetic as ``grid_statistics``.
    """
    from pyspark.sql import Observation

    obs = Observation("cell_statistics")
    observed = cells.observe(
        obs,
        F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"),
        F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"),
        F.min("it").alias("it_min"), F.max("it").alias("it_max"),
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.sum("n_points"), F.lit(0)).cast("long").alias("n_points"),
        F.sum("xi").cast("double").alias("sum_x"),
        F.sum(F.col("xi") * F.col("xi")).alias("sum_x2"),
    )
    table = materialize(observed, "cells")
    return table, finish_statistics(dict(obs.get))


def finish_statistics(v: dict, inclusive: bool = False) -> dict:
    """Population, mean and deviation from the observed aggregates."""
    import math

    out = {k: v.get(k) for k in ("ix_min", "ix_max", "iy_min", "iy_max", "it_min", "it_max",
                                 "n_cells", "n_points", "sum_x", "sum_x2")}
    if out["ix_min"] is None:
        out.update(n=None, mean=None, stddev=None)
        return out
    extra = 1 if inclusive else 0
    n = (float(out["ix_max"] - out["ix_min"] + extra) * float(out["iy_max"] - out["iy_min"] + extra)
         * float(out["it_max"] - out["it_min"] + extra))
    mean = out["sum_x"] / n if n != 0 else None
    stddev = None
    if mean is not None:
        var = out["sum_x2"] / n - mean * mean
        stddev = math.sqrt(var) if var >= 0 else None
    out.update(n=n, mean=mean, stddev=stddev)
    return out


def score_points(points: DataFrame, grid: GridSpec = DEFAULT_GRID, origin: int | None = None,
                 persist_cells: bool = True) -> Scoring:
    """Builds the scoring plan over ``points`` (``epoch_s, object_id, lon, lat``).

    ``origin`` fixes the time origin; by default it is the earliest point.
    With ``persist_cells`` the cell table is checkpointed once and both the
    statistics and the neighbour expansion read it.
    """
    t0 = origin if origin is not None else time_origin_of(points)
    gridded = grid_points(points, grid, origin=t0 if t0 is not None else 0)
    cells = cell_values(gridded)
    if persist_cells:
        cells, stats = materialize_with_statistics(cluster_by_block(cells))
    else:
        stats = statistics_of(cells)
    scores = score_cells(cells, literal_struct(stats))
    return Scoring(gridded=gridded, cells=cells, stats=stats, scores=scores)


def score_points_grouped(points: DataFrame, group: list[str], grid: GridSpec | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores every group of points on its own: own ``t0``, box, ``n``, mean, deviation.

    ``points`` has the group columns and ``epoch_s, lon, lat``; with
    ``grid=None`` it also carries ``step_x, step_y, bucket_s`` per row (for
    example after a join with grid settings). Returns ``(scores, stats)``:
    scores are ``group..., ix, iy, it, k, sumxi, gi`` and stats one row per
    group. Cells and stats are checkpointed once so that later stages read
    the small tables instead of the points, and Spark picks each join from
    their written sizes.
    """
    if grid is not None:
        points = points.select(
            *group, "epoch_s", "lon", "lat",
            F.lit(float(grid.step_x)).alias("step_x"), F.lit(float(grid.step_y)).alias("step_y"),
            F.lit(grid.bucket_seconds).cast("long").alias("bucket_s"),
        )
    params = ["step_x", "step_y", "bucket_s"]
    origins = materialize(points.groupBy(*group).agg(F.min("epoch_s").alias("t0")))
    p = points.join(origins, group)
    d = F.col("epoch_s") - F.col("t0")
    it = ((d - F.pmod(d, F.col("bucket_s"))) / F.col("bucket_s")).cast("long")
    u = F.col("lon") / F.col("step_x")
    v = F.col("lat") / F.col("step_y")
    gridded = p.select(
        *group, *params,
        F.ceil(u).cast("long").alias("ix"), F.ceil(v).cast("long").alias("iy"), it.alias("it"),
        F.sqrt(it.cast("double") * it.cast("double") + u * u + v * v).alias("weight"),
    )
    cells = materialize(cluster_by_block(
        gridded.groupBy(*group, "ix", "iy", "it").agg(
            F.count(F.lit(1)).alias("n_points"), F.sum("weight").alias("xi")
        ),
        group,
    ), "cells")
    stats = cells.groupBy(*group).agg(
        F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"),
        F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"),
        F.min("it").alias("it_min"), F.max("it").alias("it_max"),
        F.sum("xi").alias("sum_x"), F.sum(F.col("xi") * F.col("xi")).alias("sum_x2"),
    )
    n = population(*[F.col(c) for c in BOUND_COLUMNS])
    stats = stats.withColumn("n", n)
    mean, stddev = mean_and_deviation(F.col("sum_x"), F.col("sum_x2"), F.col("n"))
    stats = materialize(stats.withColumn("mean", mean).withColumn("stddev", stddev))

    # Bounds join the cells (one row per cell) before the 26-way expansion.
    bounded = cells.select(*group, "ix", "iy", "it", "xi").join(stats.select(*group, *BOUND_COLUMNS), group)
    moved = to_neighbours(bounded).where(inside(F.struct(*BOUND_COLUMNS)))
    sums = moved.groupBy(*group, "ix", "iy", "it").agg(F.sum("xi").alias("sumxi"))
    withstats = sums.join(stats.select(*group, *BOUND_COLUMNS, "n", "mean", "stddev"), group)
    k = neighbour_count(
        "ix", "iy", "it", *[F.col(c) for c in BOUND_COLUMNS]
    )
    scored = withstats.withColumn("k", k)
    gi = getis_ord(F.col("sumxi"), F.col("k"), F.col("n"), F.col("mean"), F.col("stddev"))
    return scored.select(*group, "ix", "iy", "it", "k", "sumxi", gi.alias("gi")), stats
