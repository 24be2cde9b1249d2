"""Hub places: places ranked by the traffic that reaches them from other busy places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec, floor_div, snap
from hotgrid.operators.stops import in_days
from hotgrid.work_tables import materialize

_DAY_S = 86_400
# Steps of the iteration between two written tables.
_STEPS = 6


def moves_between_places(positions: DataFrame, stops: DataFrame, step_s: int = 600,
                         grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``p, q, n``: how often vessels went from place ``p`` to place ``q`` in one step.

    Places are ``struct(ix, iy)``. Shifting about within one stop is no move.
    """
    def place(lon: Column, lat: Column) -> Column:
        return F.struct(snap(lon, grid.step_x).alias("ix"), snap(lat, grid.step_y).alias("iy"))

    track = Window.partitionBy("object_id", "chunk").orderBy("epoch_s")
    after = {c: F.lead(c).over(track) for c in ("epoch_s", "lon", "lat")}
    moves = in_days(positions).select(
        "object_id", "epoch_s", "chunk", after["epoch_s"].alias("next_s"),
        place(F.col("lon"), F.col("lat")).alias("p"), place(after["lon"], after["lat"]).alias("q"),
    ).where((F.col("chunk") == floor_div("epoch_s", _DAY_S)) & (F.col("next_s") == F.col("epoch_s") + step_s)
            & (F.col("p") != F.col("q")))
    days = F.sequence(floor_div("start_s", _DAY_S), floor_div("end_s", _DAY_S))
    still = stops.select(F.col("object_id").alias("vessel"), "start_s", "end_s", F.explode(days).alias("on_day"))
    at_rest = ((F.col("object_id") == F.col("vessel")) & (F.col("chunk") == F.col("on_day"))
               & (F.col("epoch_s") >= F.col("start_s")) & (F.col("epoch_s") + step_s <= F.col("end_s")))
    return moves.join(still, at_rest, "left_anti").groupBy("p", "q").agg(F.count(F.lit(1)).alias("n"))


def hub_places(moves: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``ix, iy, moves_in, moves_out, score``: PageRank over the moves; scores add up to 1.

    Weight that ends in places without a way out spreads evenly over all
    places. That only scales the scores, so it is left out of the iteration and
    made good by the final division by their sum. The iteration ends when no
    score grows by more than ``tolerance`` of itself in a step.
    """
    moves = materialize(moves, "moves")
    ends = moves.select(F.col("p").alias("place"), F.lit(0).cast("long").alias("n_in"), F.col("n").alias("n_out")).unionByName(
        moves.select(F.col("q").alias("place"), F.col("n").alias("n_in"), F.lit(0).cast("long").alias("n_out")))
    places = materialize(ends.groupBy("place").agg(
        F.sum("n_in").alias("moves_in"), F.sum("n_out").alias("moves_out")), "places")
    shares = materialize(moves.join(places.select(F.col("place").alias("p"), "moves_out"), "p").select(
        "p", "q", (damping * F.col("n") / F.col("moves_out")).alias("share")), "shares")
    scores = places.select("place", F.lit(1.0).alias("score"))
    while True:
        for step in range(_STEPS):
            before = scores
            sent = shares.join(before.select(F.col("place").alias("p"), "score"), "p").groupBy(
                F.col("q").alias("place")).agg(F.sum(F.col("share") * F.col("score")).alias("reached"))
            scores = before.select("place", F.col("score").alias("before")).join(sent, "place", "left").select(
                "place", (1 + F.coalesce("reached", F.lit(0.0))).alias("score"), "before")
        scores = materialize(scores, "scores")
        if scores.where(F.col("score") - F.col("before") > tolerance * F.col("score")).isEmpty():
            break
    total = scores.agg(F.sum("score").alias("total"))
    return places.join(scores, "place").crossJoin(F.broadcast(total)).select(
        "place.ix", "place.iy", "moves_in", "moves_out", (F.col("score") / F.col("total")).alias("score"))
