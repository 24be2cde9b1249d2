"""Vessel tracks: points in time order, each with the vessel's points around it.

One vessel may send a large share of all reports, so a track is never sorted
in one task: it is cut into chunks of time, each chunk has its own window, and
only the first and last point of every chunk are carried across the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec, floor_div, snap
from hotgrid.functions.sphere import distance_m

CHUNK_SECONDS = 4 * 3600
POINT_COLUMNS = ["epoch_s", "object_id", "lon", "lat"]


def in_chunks(points: DataFrame, seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Points with their time ``chunk``, partitioned by vessel and chunk; points without a vessel or time are left out.

    Grouping and windows over keys that include both need no further shuffle.
    Joins drop missing keys on their own, but only on some of their sides;
    dropped here, all sides read one and the same shuffle.
    """
    chunked = points.withColumn("chunk", floor_div("epoch_s", seconds))
    return chunked.where("object_id is not null and chunk is not null").repartition("object_id", "chunk")


def with_track_neighbours(points: DataFrame) -> DataFrame:
    """Adds ``before`` and ``after``, the vessel's previous and next point (null at the ends).

    Takes distinct points of ``in_chunks``, ordered by ``epoch_s``, ``lon``, ``lat``.
    """
    here = F.struct("epoch_s", "lon", "lat")
    within = Window.partitionBy("object_id", "chunk").orderBy("epoch_s", "lon", "lat")
    local = points.withColumns({"before": F.lag(here).over(within), "after": F.lead(here).over(within)})
    track = Window.partitionBy("object_id").orderBy("chunk")
    borders = points.groupBy("object_id", "chunk").agg(F.min(here).alias("first"), F.max(here).alias("last")).select(
        "object_id", "chunk",
        F.lag("last").over(track).alias("last_before"), F.lead("first").over(track).alias("first_after"),
    )
    return local.join(borders, ["object_id", "chunk"]).select(
        *points.columns,
        F.coalesce("before", "last_before").alias("before"), F.coalesce("after", "first_after").alias("after"),
    )


def _checked_track(points: DataFrame, far_m: float, max_speed: float) -> DataFrame:
    """Distinct points on the globe with their ``chunk`` and whether they are a ``jump``."""

    def unreachable(other: str) -> Column:
        distance = distance_m("lon", "lat", f"{other}.lon", f"{other}.lat")
        seconds = F.abs(F.col("epoch_s") - F.col(f"{other}.epoch_s"))
        return (distance > far_m) & (distance > max_speed * seconds)

    track = with_track_neighbours(in_chunks(points.where(_on_globe()).select(*POINT_COLUMNS)).distinct())
    jump = F.coalesce(unreachable("before") & unreachable("after"), F.lit(False))
    return track.select(*POINT_COLUMNS, "chunk", jump.alias("jump"))


def _on_globe() -> Column:
    return F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)


def implausible_points(points: DataFrame, far_m: float = 10_000.0, max_speed: float = 50.0) -> DataFrame:
    """Distinct points that no vessel can have sent, with the reason.

    ``range``: outside the degrees of the globe. ``jump``: more than ``far_m``
    away from both the point before and the point after it, and reachable from
    neither at ``max_speed`` (metres per second). A track's first and last
    point are never jumps.
    """
    off_globe = points.where(~_on_globe()).select(*POINT_COLUMNS).distinct()
    jumps = _checked_track(points, far_m, max_speed).where("jump")
    return off_globe.select(*POINT_COLUMNS, F.lit("range").alias("reason")).unionByName(
        jumps.select(*POINT_COLUMNS, F.lit("jump").alias("reason")))


def _one_per_second(points: DataFrame) -> DataFrame:
    """Of a vessel's points in one second, the one with the greatest position. Takes points in chunks."""
    return points.groupBy("object_id", "chunk", "epoch_s").agg(
        F.max(F.struct("lon", "lat")).alias("position")
    ).select("object_id", "chunk", "epoch_s", "position.lon", "position.lat")


def positions_at_fixed_times(points: DataFrame, step_s: int = 600, max_gap_s: int = 21_600) -> DataFrame:
    """``object_id, epoch_s, lon, lat``: where every vessel was at each multiple of ``step_s``.

    A time without a point of its own is interpolated on a straight line
    between the points around it, unless these lie more than ``max_gap_s``
    apart. Implausible points don't count (see ``implausible_points``).
    """
    plausible = _checked_track(points, 10_000.0, 50.0).where(~F.col("jump"))
    track = with_track_neighbours(_one_per_second(plausible))
    seconds = F.col("after.epoch_s") - F.col("epoch_s")
    until = F.when(seconds <= max_gap_s, F.col("after.epoch_s") - 1).otherwise(F.col("epoch_s"))
    first, last = -floor_div(-F.col("epoch_s"), step_s) * step_s, floor_div(until, step_s) * step_s
    times = track.withColumns({"first": first, "last": last}).where("first <= last").withColumn(
        "time", F.explode(F.sequence("first", "last", F.lit(step_s).cast("long"))))

    def at_time(axis: str) -> Column:
        moved = (F.col(f"after.{axis}") - F.col(axis)) * (F.col("time") - F.col("epoch_s")) / seconds
        return F.when(F.col("time") == F.col("epoch_s"), F.col(axis)).otherwise(F.col(axis) + moved).alias(axis)

    return times.select("object_id", F.col("time").alias("epoch_s"), at_time("lon"), at_time("lat"))


def hours_per_place(points: DataFrame, grid: GridSpec = DEFAULT_GRID, max_gap_s: int = 21_600) -> DataFrame:
    """Hours that vessels spent in each place, however often they reported.

    The time from a vessel's point to its next one belongs to the place of the
    earlier point. Longer gaps than ``max_gap_s`` count nowhere: the vessel was
    out of reach. Of several points in one second the greatest position counts.
    """
    stays = with_track_neighbours(_one_per_second(in_chunks(points))).select(
        "object_id", snap("lon", grid.step_x).alias("ix"), snap("lat", grid.step_y).alias("iy"),
        (F.col("after.epoch_s") - F.col("epoch_s")).alias("seconds"),
    ).where(F.col("seconds") <= max_gap_s)
    per_vessel = stays.groupBy("ix", "iy", "object_id").agg(F.sum("seconds").alias("seconds"))
    return per_vessel.groupBy("ix", "iy").agg(
        F.sum("seconds").alias("seconds"), F.count(F.lit(1)).alias("n_vessels")
    ).select(
        "ix", "iy", (F.col("ix") * F.lit(grid.step_x)).alias("lon"), (F.col("iy") * F.lit(grid.step_y)).alias("lat"),
        (F.col("seconds") / 3600).alias("vessel_hours"), "n_vessels",
    )
