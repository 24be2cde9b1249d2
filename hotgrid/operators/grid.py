"""From typed reports to gridded points.

A *point* is a report with finite coordinates. Gridding gives it a time
bucket counted from the earliest point (or from a fixed origin for tables
that grow over time), two space indices and a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import (
    DEFAULT_GRID,
    GridSpec,
    is_finite,
    is_point,
    point_weight,
    scaled,
    time_index,
)

POINT_COLUMNS = ("epoch_s", "object_id", "lon", "lat")


def points_of(reports: DataFrame) -> DataFrame:
    """Reports that can be placed on the grid: finite lon and lat.

    Repeated rows stay (every copy counts) and finite but implausible
    positions such as (0, 0) stay too; only null, NaN and infinite
    coordinates are left out.
    """
    return reports.where(is_point("lon", "lat"))


def invalid_reports(reports: DataFrame) -> DataFrame:
    """The reports that ``points_of`` leaves out, each with the first reason.

    Reasons in order: ``lon_null``, ``lat_null``, ``lon_not_finite``,
    ``lat_not_finite``.
    """
    reason = (
        F.when(F.col("lon").isNull(), "lon_null")
        .when(F.col("lat").isNull(), "lat_null")
        .when(~is_finite("lon"), "lon_not_finite")
        .when(~is_finite("lat"), "lat_not_finite")
    )
    return (
        reports.where(~is_point("lon", "lat"))
        .select(*POINT_COLUMNS, reason.alias("reason"))
    )


def time_origin_value(points: DataFrame) -> Column:
    """The earliest report time as a scalar subquery (run once, used as a constant)."""
    return points.select(F.min("epoch_s")).scalar()


def time_origin(points: DataFrame) -> DataFrame:
    """One row: ``t0`` = earliest point time, ``n_points`` = number of points."""
    return points.agg(F.min("epoch_s").alias("t0"), F.count(F.lit(1)).alias("n_points"))


def with_time_bucket(points: DataFrame, grid: GridSpec = DEFAULT_GRID, origin: int | None = None) -> DataFrame:
    """Adds ``t0`` and the bucket index ``it`` to every point.

    With ``origin`` the buckets count from that fixed second instead of the
    data minimum, which keeps cell keys stable as data arrives.
    """
    t0 = F.lit(origin).cast("long") if origin is not None else time_origin_value(points)
    return points.withColumn("t0", t0).withColumn("it", time_index("epoch_s", F.col("t0"), grid.bucket_seconds))


def grid_points(points: DataFrame, grid: GridSpec = DEFAULT_GRID, origin: int | None = None) -> DataFrame:
    """Places every point in its cell and weighs it.

    ``ix = ceil(lon / step_x)``, ``iy = ceil(lat / step_y)`` (divided in
    doubles), ``it`` the time bucket and ``weight = sqrt(it² + u² + v²)`` with
    the unrounded scaled coordinates ``u``, ``v``. Extra input columns are
    kept.
    """
    bucketed = with_time_bucket(points, grid, origin)
    u = scaled("lon", grid.step_x)
    v = scaled("lat", grid.step_y)
    return bucketed.select(
        *[c for c in bucketed.columns if c not in ("t0", "it")],
        F.ceil(u).cast("long").alias("ix"),
        F.ceil(v).cast("long").alias("iy"),
        F.col("it"),
        point_weight("it", u, v).alias("weight"),
    )
