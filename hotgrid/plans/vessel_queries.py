"""Queries over vessel tracks: positions, stops, harbours, routes and encounters.

Each function takes a session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.grid import cell_id
from hotgrid.operators import encounters, harbours, hubs, stops, voyages
from hotgrid.operators.density import density_by_zoom
from hotgrid.operators.grid import points_of
from hotgrid.operators.significance import significant_cells
from hotgrid.operators.tracks import positions_at_fixed_times
from hotgrid.plans.scoring import score_points
from hotgrid.session import new_work_path
from hotgrid.sources.tables import position_reports
from hotgrid.work_tables import materialize

# Lon and lat bounds without stray fixes, which would stretch the grid.
COASTAL_AREA = (3.5, 6.0, 51.5, 53.5)


def vessel_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every vessel was at each full ten minutes."""
    return positions_at_fixed_times(points_of(position_reports(spark, tables_dir)))


def vessel_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and how long each vessel lay still for an hour or more."""
    return stops.vessel_stops(vessel_positions(spark, tables_dir))


def stop_harbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop with the harbour or anchorage it belongs to."""
    return harbours.stop_harbours(materialize(vessel_stops(spark, tables_dir), "stops"))


def harbour_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic between harbours; the voyages stay as a table of their own (see ``harbour_traffic_job``)."""
    return harbour_traffic_job(stop_harbours(spark, tables_dir), new_work_path(spark, "voyages"))


def harbour_traffic_job(stops: DataFrame, voyages_path: str) -> DataFrame:
    """Writes every voyage to ``voyages_path`` (Parquet) and returns the traffic per pair of harbours."""
    voyages.voyages(stops).write.mode("errorifexists").parquet(voyages_path)
    return voyages.traffic_between(stops.sparkSession.read.parquet(voyages_path))


def common_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of harbours that at least two vessels sail."""
    return voyages.common_routes(stop_harbours(spark, tables_dir))


def nearest_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vessel for every vessel and full ten minutes."""
    return encounters.nearest_vessels(vessel_positions(spark, tables_dir))


def density_zoom_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and vessels per cell at 16 zoom levels."""
    return density_by_zoom(points_of(position_reports(spark, tables_dir)))


def hub_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places ranked by the traffic that flows through them."""
    positions = materialize(vessel_positions(spark, tables_dir), "positions")
    return hubs.hub_places(hubs.moves_between_places(positions, stops.vessel_stops(positions)))


def significant_hotspots(spark: SparkSession, tables_dir: str, area: tuple = COASTAL_AREA, q: float = 0.05) -> DataFrame:
    """Hot spots that are significant at false discovery rate ``q`` in ``area`` (lon and lat bounds)."""
    lon_min, lon_max, lat_min, lat_max = area
    inside = F.col("lon").between(lon_min, lon_max) & F.col("lat").between(lat_min, lat_max)
    scores = score_points(points_of(position_reports(spark, tables_dir)).where(inside)).scores
    return significant_cells(scores.select("ix", "iy", "it", "gi"), q).select(cell_id().alias("id"), "ix", "iy", "it", "gi")
