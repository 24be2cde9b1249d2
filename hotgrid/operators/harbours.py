"""Harbours: dense clusters of stops, of any shape (DBSCAN).

Stops are gathered in cells so small that any two stops of a cell are
neighbours. A cell with enough stops then needs no counting, and each of the
few stops in other cells is compared with the stops around it. So the number
of comparisons grows with the number of stops, not with the square of a busy
harbour's stops.

Clusters join cells, not stops. Whether two cells hold stops within the radius
is decided from boxes around parts of their stops, which are split further
only where the answer is still open.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.sphere import distance_m, least_distance_m, to_cells_within, with_cell
from hotgrid.operators.regions import star_components
from hotgrid.work_tables import materialize

# Boxes are split in four on each axis; after this many times they are mere points.
_SPLIT, _DEEPEST = 4, 16
_STOP = ["object_id", "start_s"]
_CELL = ["cell_row", "cell_col"]


def _cell_size(radius_m: float) -> float:
    """The largest cell whose diagonal stays below the radius."""
    return 0.999 * radius_m / math.sqrt(2)


def _near(stops: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of a stop and one of ``others`` (with their cells) within the radius, with the distance."""
    around = to_cells_within(stops.select(*_STOP, "lon", "lat"), radius_m, _cell_size(radius_m))
    there = others.select(*_CELL, F.struct(*_STOP, "lon", "lat").alias("other"))
    distance = distance_m("lon", "lat", "other.lon", "other.lat")
    return around.join(there, _CELL).withColumn("distance", distance).where(F.col("distance") <= radius_m)


def core_stops(stops: DataFrame, radius_m: float, min_stops: int) -> DataFrame:
    """``stops`` (with their cells) and ``is_core``: at least ``min_stops`` within the radius, itself included."""
    sizes = stops.groupBy(*_CELL).agg((F.count(F.lit(1)) >= min_stops).alias("full"))
    placed = materialize(stops.join(sizes, _CELL), "stops")
    counted = _near(placed.where(~F.col("full")), placed, radius_m).groupBy(*_STOP).agg(
        (F.count(F.lit(1)) >= min_stops).alias("crowded"))
    return placed.join(counted, _STOP, "left").withColumn(
        "is_core", F.col("full") | F.coalesce("crowded", F.lit(False))).drop("full", "crowded")


def _boxes(core: DataFrame, depth: int, side: float) -> DataFrame:
    """The core stops of every cell in boxes: their edges, and one stop's position each."""
    part = side / _SPLIT ** depth
    keys = [F.floor(F.col("lon") / part).cast("long").alias("x"), F.floor(F.col("lat") / part).cast("long").alias("y")]
    return core.groupBy(F.struct(*_CELL).alias("cell"), *keys).agg(F.struct(
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"), F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"), F.min(F.struct("lon", "lat")).alias("stop")).alias("box"))


def linked_cells(core: DataFrame, radius_m: float) -> DataFrame:
    """``u, v``: pairs of cells that hold core stops within the radius of each other."""
    side = _cell_size(radius_m) / 111_000
    whole = core.groupBy(*_CELL).agg(F.min(F.struct("lon", "lat")).alias("stop")).select(*_CELL, "stop.*")
    cell = F.struct(*_CELL)
    # From any stop of a cell, the stops linked with the cell lie within twice the radius.
    pairs = to_cells_within(whole.withColumn("u", cell), 2 * radius_m, _cell_size(radius_m)).select(
        "u", *_CELL).join(whole.select(*_CELL), _CELL).select("u", cell.alias("v")).where("u < v").distinct()
    first = _boxes(core, 0, side)
    open_pairs = pairs.join(first.select(F.col("cell").alias("u"), F.col("box").alias("a"),
                                         F.struct("x", "y").alias("at_a")), "u").join(
        first.select(F.col("cell").alias("v"), F.col("box").alias("b"), F.struct("x", "y").alias("at_b")), "v")
    links = None
    for depth in range(_DEEPEST + 1):
        judged = materialize(open_pairs.select(
            "u", "v", "at_a", "at_b", _verdict(F.col("a"), F.col("b"), radius_m).alias("linked")
        ).where("linked is null or linked"), "cell_pairs")
        found = judged.where("linked").select("u", "v").distinct()
        links = found if links is None else links.unionByName(found)
        unsure = judged.where("linked is null").drop("linked").join(found, ["u", "v"], "left_anti")
        if depth == _DEEPEST or unsure.isEmpty():
            return links
        finer = _boxes(core, depth + 1, side).withColumn("parent", F.struct(
            *(F.floor(F.col(c) / _SPLIT).cast("long").alias(c) for c in ("x", "y"))))
        open_pairs = unsure.join(
            finer.select(F.col("cell").alias("u"), F.col("parent").alias("at_a"), F.col("box").alias("a"),
                         F.struct("x", "y").alias("_a")), ["u", "at_a"]).join(
            finer.select(F.col("cell").alias("v"), F.col("parent").alias("at_b"), F.col("box").alias("b"),
                         F.struct("x", "y").alias("_b")), ["v", "at_b"]
        ).select("u", "v", "a", "b", F.col("_a").alias("at_a"), F.col("_b").alias("at_b"))
    return links


def _verdict(a: Column, b: Column, radius_m: float) -> Column:
    """True if two boxes surely hold stops within the radius, false if surely not, else null."""
    one_place = F.lit(True)
    for box in (a, b):
        one_place &= (box["lon_min"] == box["lon_max"]) & (box["lat_min"] == box["lat_max"])
    reached = distance_m(a["stop"]["lon"], a["stop"]["lat"], b["stop"]["lon"], b["stop"]["lat"]) <= radius_m
    return F.when(reached, True).when(one_place | (least_distance_m(a, b) > radius_m), False)


def stop_harbours(stops: DataFrame, radius_m: float = 500.0, min_stops: int = 10) -> DataFrame:
    """``stops`` with ``is_core`` and ``harbour``, the name of the cluster they belong to (or null).

    A core stop has ``min_stops`` stops within ``radius_m``, itself included.
    Core stops within the radius of each other share a harbour. Other stops
    join the nearest core stop within the radius; on a tie the one smallest by
    ``object_id, start_s``. A harbour is named ``<object_id>_<start_s>`` after
    its smallest core stop.
    """
    placed = materialize(core_stops(with_cell(stops, _cell_size(radius_m)), radius_m, min_stops), "stops")
    core = placed.where("is_core")
    labels = star_components(linked_cells(core, radius_m)).withColumnRenamed("u", "cell")
    cells = core.groupBy(F.struct(*_CELL).alias("cell")).agg(F.min(F.struct(*_STOP)).alias("least")).join(
        labels, "cell", "left").withColumn("label", F.coalesce("label", "cell"))
    names = cells.groupBy("label").agg(F.min("least").alias("least")).select(
        "label", F.concat_ws("_", "least.object_id", "least.start_s").alias("harbour"))
    named = materialize(cells.join(names, "label").select("cell.*", "harbour"), "harbour_cells")

    nearest = _near(placed.where(~F.col("is_core")), core, radius_m).groupBy(*_STOP).agg(
        F.min(F.struct("distance", "other.object_id", "other.start_s", *_CELL)).alias("nearest"))
    home = placed.join(nearest.select(*_STOP, "nearest"), _STOP, "left").select(
        *stops.columns, "is_core",
        *(F.when(F.col("is_core"), F.col(c)).otherwise(F.col(f"nearest.{c}")).alias(c) for c in _CELL))
    return home.join(named, _CELL, "left").select(*stops.columns, "is_core", "harbour")
