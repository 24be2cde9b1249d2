"""Stops: where and how long vessels lay still.

Like tracks, positions are handled in chunks of time with an hour of overlap,
and only a chunk's few stops are carried across its borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import floor_div
from hotgrid.functions.sphere import distance_m

_CHUNK_S = 86_400


def in_days(positions: DataFrame, margin_s: int = 3_600) -> DataFrame:
    """Each position once for every day (``chunk``) that it lies in or at most ``margin_s`` away from.

    Stops and moves both start from this table, so one shuffle by vessel and day serves both.
    """
    days = F.sequence(floor_div(F.col("epoch_s") - margin_s, _CHUNK_S), floor_div(F.col("epoch_s") + margin_s, _CHUNK_S))
    known = positions.where("object_id is not null")
    return known.select("object_id", "epoch_s", "lon", "lat", F.explode(days).alias("chunk")).repartition(
        "object_id", "chunk")


def vessel_stops(positions: DataFrame, radius_m: float = 500.0, step_s: int = 600, steps: int = 6) -> DataFrame:
    """``object_id, start_s, end_s, lon, lat``: the stops in positions ``step_s`` apart.

    A vessel is still from a position on if its next ``steps`` positions follow
    without a gap and lie within ``radius_m`` of it. Still stretches that share
    a position make one stop. ``lon`` and ``lat`` are the mean position.
    """
    span = step_s * steps
    by_time = Window.partitionBy("object_id", "chunk").orderBy("epoch_s")

    still = F.lead("epoch_s", steps).over(by_time) == F.col("epoch_s") + span
    for k in range(1, steps + 1):
        ahead = [F.lead(c, k).over(by_time) for c in ("lon", "lat")]
        still = still & (distance_m("lon", "lat", *ahead) <= radius_m)
    flagged = in_days(positions, span).withColumn("still", F.coalesce(still, F.lit(False)))

    # A position belongs to a stop if a still stretch starts at most ``steps`` before it, and
    # opens a new one if no stretch that started earlier reaches it.
    own = flagged.withColumns({
        "covered": F.max("still").over(by_time.rangeBetween(-span, 0)),
        "reached": F.coalesce(F.max("still").over(by_time.rangeBetween(-span, -1)), F.lit(False)),
    }).where("covered").where(F.col("chunk") == floor_div("epoch_s", _CHUNK_S))
    opened = F.when(~F.col("reached"), F.col("epoch_s"))
    parts = own.withColumn("start_s", F.last(opened, ignorenulls=True).over(by_time)).groupBy(
        "object_id", "chunk", "start_s"
    ).agg(F.min("epoch_s").alias("from_s"), F.max("epoch_s").alias("end_s"), F.count(F.lit(1)).alias("n"),
          F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))

    # The part before a chunk's first new stop goes on from an earlier chunk.
    earlier = Window.partitionBy("object_id").orderBy("from_s")
    return parts.withColumn("start_s", F.last("start_s", ignorenulls=True).over(earlier)).groupBy(
        "object_id", "start_s"
    ).agg(F.max("end_s").alias("end_s"), (F.sum("lon") / F.sum("n")).alias("lon"),
          (F.sum("lat") / F.sum("n")).alias("lat"))
