"""Voyages between harbours, and the routes that several vessels sail.

A vessel makes at most one stop an hour, so the stops of one vessel are a
short list however much it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.work_tables import materialize


def voyages(stops: DataFrame) -> DataFrame:
    """One row per trip from a stop in one harbour to the vessel's next stop in another.

    ``stops`` has ``object_id, start_s, end_s, harbour``; those without a harbour don't count.
    """
    track = Window.partitionBy("object_id").orderBy("start_s")
    return stops.where("harbour is not null").select(
        "object_id", F.lag("harbour").over(track).alias("from_harbour"), F.col("harbour").alias("to_harbour"),
        F.lag("end_s").over(track).alias("departure_s"), F.col("start_s").alias("arrival_s"),
    ).where("from_harbour != to_harbour")


def traffic_between(trips: DataFrame) -> DataFrame:
    """Voyages, vessels and mean duration in hours for every pair of harbours and direction."""
    pair = ["from_harbour", "to_harbour"]
    per_vessel = trips.groupBy(*pair, "object_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("arrival_s") - F.col("departure_s")).alias("seconds"))
    return per_vessel.groupBy(*pair).agg(
        F.sum("n").alias("n_voyages"), F.count(F.lit(1)).alias("n_vessels"),
        (F.sum("seconds") / F.sum("n") / 3600).alias("mean_hours"))


def itineraries(stops: DataFrame) -> DataFrame:
    """``object_id, harbours``: each vessel's harbours in order, repeated stops in one harbour taken as one."""
    track = Window.partitionBy("object_id").orderBy("start_s")
    calls = stops.where("harbour is not null").withColumn("previous", F.lag("harbour").over(track))
    return calls.where("previous is null or previous != harbour").groupBy("object_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("start_s", "harbour"))), lambda s: s["harbour"]).alias("harbours"))


def common_routes(stops: DataFrame, min_vessels: int = 2) -> DataFrame:
    """``route, n_harbours, n_vessels, n_times``: stretches of two or more harbours in the
    itineraries of at least ``min_vessels`` vessels, of any length.

    Routes grow from their first harbour. Only places in an itinerary where the
    longest route so far is common are followed further, and every round
    doubles the length, so a few rounds find routes of any length.
    """
    trips = materialize(itineraries(stops), "itineraries")
    starts = trips.select("object_id", F.explode(F.sequence(F.lit(1), F.size("harbours"))).alias("at"))
    found, shortest = [], 2
    while True:
        longest = 2 * shortest - 1
        room = F.least(F.size("harbours") - F.col("at") + 1, F.lit(longest))
        lengths = F.filter(F.sequence(F.lit(shortest), F.lit(longest)), lambda n: n <= room)
        runs = materialize(starts.join(trips, "object_id").withColumn("n_harbours", F.explode(lengths)).select(
            "object_id", "at", "n_harbours",
            F.array_join(F.slice("harbours", F.col("at"), F.col("n_harbours")), ">").alias("route")), "runs")
        per_vessel = runs.groupBy("route", "n_harbours", "object_id").agg(F.count(F.lit(1)).alias("n"))
        common = materialize(per_vessel.groupBy("route", "n_harbours").agg(
            F.count(F.lit(1)).alias("n_vessels"), F.sum("n").alias("n_times")
        ).where(F.col("n_vessels") >= min_vessels), "common_routes")
        found.append(common)
        full = common.where(F.col("n_harbours") == longest).select("route")
        if full.isEmpty():
            break
        starts = runs.where(F.col("n_harbours") == longest).join(full, "route", "left_semi").select("object_id", "at")
        shortest = longest + 1
    routes = found[0]
    for more in found[1:]:
        routes = routes.unionByName(more)
    return routes.select("route", F.col("n_harbours").cast("long").alias("n_harbours"), "n_vessels", "n_times")
