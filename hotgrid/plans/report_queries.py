"""Queries over the typed position-report table.

Each function takes a ``SparkSession`` and the folder holding the tables,
and returns a DataFrame. They share one definition of a point (finite
``lon`` and ``lat``; every repeated row counts) and the default grid of
0.01 x 0.01 degrees x 120 minutes with buckets counted from the earliest
point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, cell_id, snap, utc_day
from hotgrid.operators.cells import cell_values, grid_statistics, with_id
from hotgrid.operators.grid import grid_points, invalid_reports as invalid_rows, points_of, time_origin
from hotgrid.operators.neighbors import neighbour_pairs, neighbour_sums, with_neighbour_count
from hotgrid.operators.scores import score_cells, top_ranked, top_ranked_per_group
from hotgrid.operators.tracks import hours_per_place, implausible_points
from hotgrid.plans.scoring import (
    DEFAULT_TOP_K,
    literal_struct,
    score_points,
    score_points_grouped,
    time_origin_of,
)
from hotgrid.sources.tables import position_reports
from hotgrid.work_tables import materialize


def report_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_of(position_reports(spark, tables_dir))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_values(grid_points(report_points(spark, tables_dir)))


def _ranked(top: DataFrame) -> DataFrame:
    return top.select("rank", "id", "gi")


# --- gridding -------------------------------------------------------------

def time_origin_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest point time ``t0`` and the number of points."""
    return time_origin(report_points(spark, tables_dir))


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with ``t0`` and its 120-minute bucket counted from ``t0``."""
    pts = report_points(spark, tables_dir)
    t0 = pts.select(F.min("epoch_s")).scalar()
    from hotgrid.functions.grid import time_index

    return pts.select(
        "epoch_s", "object_id", "lon", "lat", t0.alias("t0"),
        time_index("epoch_s", t0, DEFAULT_GRID.bucket_seconds).alias("it"),
    )


def grid_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its cell indices and weight."""
    return grid_points(report_points(spark, tables_dir)).select(
        "epoch_s", "object_id", "lon", "lat", "ix", "iy", "it", "weight"
    )


def top_grid_points(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` greatest grid points compared field by field: the latest ones on the grid.

    The list is cut to ``n`` rows before they are ranked.
    """
    order = [F.col(c).desc() for c in ("it", "ix", "iy", "weight", "object_id")]
    points = grid_points(report_points(spark, tables_dir)).select(
        "it", "ix", "iy", F.round("weight", 6).alias("weight"), "object_id")
    return points.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "*")


# --- cells and global statistics -----------------------------------------

def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per occupied cell."""
    return with_id(_cells(spark, tables_dir).select("ix", "iy", "it", "n_points"))


def multi_point_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied cells with more than one point (a diagnostic; scoring never filters on it)."""
    return cell_counts(spark, tables_dir).where(F.col("n_points") > 1)


def cell_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of point weights per occupied cell, the value the score is built on."""
    return with_id(_cells(spark, tables_dir).select("ix", "iy", "it", "xi"))


def grid_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box (min and max of each index) and the population ``n``."""
    return grid_statistics(_cells(spark, tables_dir)).select(
        "ix_min", "ix_max", "iy_min", "iy_max", "it_min", "it_max", "n"
    )


def global_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and sum of squares of the cell values; mean and deviation over all ``n`` cells."""
    return grid_statistics(_cells(spark, tables_dir)).select("sum_x", "sum_x2", "mean", "stddev")


SUMMARY_COLUMNS = (
    "n_records", "n_points", "sum_x", "sum_x2", "mean", "stddev", "n",
    "ix_min", "ix_max", "iy_min", "iy_max", "it_min", "it_max",
)


def summary_row(records: DataFrame, cells: DataFrame) -> DataFrame:
    """The printed run summary as one row: record count, points, moments, population, box."""
    n_records = records.select(F.count(F.lit(1))).scalar()
    return grid_statistics(cells).select(n_records.alias("n_records"), *SUMMARY_COLUMNS[1:])


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary over every row of the report table."""
    reports = position_reports(spark, tables_dir)
    return summary_row(reports, cell_values(grid_points(points_of(reports))))


# --- neighbourhoods and scores -------------------------------------------

def _scoring(spark: SparkSession, tables_dir: str):
    return score_points(report_points(spark, tables_dir))


def _cells_and_statistics(spark: SparkSession, tables_dir: str):
    """The cell table written once, with its box statistics observed in the same pass."""
    from hotgrid.plans.scoring import cluster_by_block, materialize_with_statistics

    pts = report_points(spark, tables_dir)
    cells = cell_values(grid_points(pts, origin=time_origin_of(pts)))
    return materialize_with_statistics(cluster_by_block(cells))


def neighbor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each occupied cell's value sent to every neighbour inside the box."""
    cells, stats = _cells_and_statistics(spark, tables_dir)
    pairs = neighbour_pairs(cells, literal_struct(stats))
    return pairs.select(
        cell_id().alias("id"), cell_id("from_ix", "from_iy", "from_it").alias("from_id"), "xi"
    )


def neighbor_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of neighbour values for every cell with an occupied neighbour."""
    cells, stats = _cells_and_statistics(spark, tables_dir)
    return with_id(neighbour_sums(cells, literal_struct(stats)))


def neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of box cells around each scored cell, empty ones included."""
    cells, stats = _cells_and_statistics(spark, tables_dir)
    sv = literal_struct(stats)
    sums = neighbour_sums(cells, sv)
    return with_id(with_neighbour_count(sums, sv).select("ix", "iy", "it", "k"))


def gi_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every cell next to activity."""
    return with_id(_scoring(spark, tables_dir).scores)


def top_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15,000 cells with the highest score, ranked from 1."""
    return _ranked(_scoring(spark, tables_dir).top(DEFAULT_TOP_K))


def top_cells_by_weight(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The occupied cells with the largest total weight."""
    cells = _cells(spark, tables_dir)
    return with_id(top_ranked(cells, n, score="xi", decimals=None)).select("rank", "id", "xi")


def cold_spots(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The cells with the lowest score."""
    scores = _scoring(spark, tables_dir).scores
    return with_id(top_ranked(scores, n, descending=False)).select("rank", "id", "gi")


def hotspots_above_z(spark: SparkSession, tables_dir: str, z: float = 1.96) -> DataFrame:
    """Every cell whose score reaches ``z``; NULL scores never pass."""
    scores = _scoring(spark, tables_dir).scores
    return with_id(scores.where(F.col("gi") >= F.lit(float(z))).select("ix", "iy", "it", "gi"))


def isolated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied cells with no occupied neighbour, which therefore get no score."""
    sc = _scoring(spark, tables_dir)
    scored = sc.scores.select("ix", "iy", "it")
    lonely = sc.cells.join(scored, ["ix", "iy", "it"], "left_anti")
    return with_id(lonely.select("ix", "iy", "it", "n_points", "xi"))


def gi_star_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook Gi*: point counts as cell values, the box counted inclusively and
    each cell inside its own neighbourhood."""
    cells = materialize(_cells(spark, tables_dir).select("ix", "iy", "it", F.col("n_points").cast("double").alias("x")))
    stats = grid_statistics(cells.withColumn("n_points", F.lit(0)), inclusive=True, value="x").first().asDict()
    scored = score_cells(cells, literal_struct(stats), value="x", include_self=True, out="gi_star")
    return with_id(scored.select("ix", "iy", "it", "gi_star"))


# --- report quality ----------------------------------------------------------

def invalid_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that cannot be placed on the grid, with the reason."""
    return invalid_rows(position_reports(spark, tables_dir))


def repeated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that occur more than once (null equals null, NaN equals NaN), with their count."""
    return (
        position_reports(spark, tables_dir)
        .groupBy("epoch_s", "object_id", "lon", "lat")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def top_hotspots_distinct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hot spots over distinct reports, so resent copies do not inflate cells.

    Removing copies never changes the earliest time, so ``t0`` comes from a
    plain scan and the de-duplicating shuffle runs once, inside the cell
    aggregation.
    """
    from hotgrid.plans.scoring import time_origin_of

    raw = report_points(spark, tables_dir).select("epoch_s", "object_id", "lon", "lat")
    return _ranked(score_points(raw.distinct(), origin=time_origin_of(raw)).top(DEFAULT_TOP_K))


# --- ranked lists within groups and subsets ---------------------------------

def top_cells_per_bucket(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The best ``n`` scored cells of every time bucket."""
    scores = _scoring(spark, tables_dir).scores
    best = top_ranked_per_group(scores, ["it"], n, ties=("ix", "iy"))
    return with_id(best).select("it", "rank", "id", "gi")


def daily_top_hotspots(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Each UTC day scored on its own (own origin, box and moments); its best ``n`` cells."""
    return with_id(_daily_best(spark, tables_dir, n)).select("day", "rank", "id", "gi")


def _daily_best(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    pts = report_points(spark, tables_dir).withColumn(
        "day", utc_day("epoch_s")
    )
    scores, _ = score_points_grouped(pts, ["day"], DEFAULT_GRID)
    return top_ranked_per_group(scores, ["day"], n)


def hotspot_backtest(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """How well each day's hot spots foretell where the next day's traffic is.

    ``gain`` compares the share of the next day's points that fall on the hot
    places with the share of all used places that these are: 1 is no better
    than chance. The reports are counted per day and place once; the lists
    hold at most ``n`` places a day.
    """
    counts = materialize(
        report_points(spark, tables_dir).groupBy(
            utc_day("epoch_s").alias("day"),
            snap("lon", DEFAULT_GRID.step_x).alias("ix"), snap("lat", DEFAULT_GRID.step_y).alias("iy"),
        ).agg(F.count(F.lit(1)).alias("points")), "day-places")
    places = counts.select("ix", "iy").distinct().select(F.count(F.lit(1))).scalar()
    hot = materialize(_daily_best(spark, tables_dir, n).select(
        F.date_add("day", 1).alias("day"), "ix", "iy").distinct(), "hot-places").withColumn("hot", F.lit(True))
    listed = hot.groupBy("day").agg(F.count(F.lit(1)).alias("n_places"))
    tested = counts.join(hot, ["day", "ix", "iy"], "left").groupBy("day").agg(
        F.sum("points").alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("hot"), F.col("points"))), F.lit(0)).cast("long").alias("n_hits"),
    )
    hit_rate, area_share = F.col("n_hits") / F.col("n_points"), F.col("n_places") / places
    return tested.join(listed, "day").select(
        "day", "n_places", "n_points", "n_hits", hit_rate.alias("hit_rate"), area_share.alias("area_share"),
        (hit_rate / area_share).alias("gain"))


# Study area and week of the area query: lon, lat (degrees) and [start, end) seconds.
STUDY_AREA = (4.2, 4.9, 51.9, 52.5)
STUDY_WEEK = (1772928000, 1773532800)


def hotspots_in_area(spark: SparkSession, tables_dir: str, area: tuple = STUDY_AREA,
                     period: tuple = STUDY_WEEK, n: int = 1000) -> DataFrame:
    """Hot spots of a study area and period: filter first, then score what is left."""
    lon0, lon1, lat0, lat1 = area
    t_start, t_end = period
    reports = position_reports(spark, tables_dir).where(
        F.col("lon").between(lon0, lon1) & F.col("lat").between(lat0, lat1)
        & (F.col("epoch_s") >= t_start) & (F.col("epoch_s") < t_end)
    )
    return _ranked(score_points(points_of(reports)).top(n))


# --- vessel tracks ---------------------------------------------------------------

def implausible_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions that no vessel can have sent; a single one stretches the grid and changes every score."""
    return implausible_points(report_points(spark, tables_dir))


def vessel_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic density map: the hours that vessels spent in each place."""
    return hours_per_place(report_points(spark, tables_dir))


# --- activity profiles --------------------------------------------------------

def reports_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and distinct vessels per time bucket, with the bucket's start second."""
    pts = report_points(spark, tables_dir)
    t0 = pts.select(F.min("epoch_s")).scalar()
    from hotgrid.functions.grid import time_index

    b = DEFAULT_GRID.bucket_seconds
    return (
        pts.select(time_index("epoch_s", t0, b).alias("it"), "object_id", t0.alias("t0"))
        .groupBy("it", "t0")
        .agg(F.count(F.lit(1)).alias("n_points"), F.countDistinct("object_id").alias("n_objects"))
        .select("it", (F.col("t0") + F.col("it") * F.lit(b)).alias("bucket_start"), "n_points", "n_objects")
    )


def cell_object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell: points and distinct vessels."""
    g = grid_points(report_points(spark, tables_dir))
    cells = g.groupBy("ix", "iy", "it").agg(
        F.count(F.lit(1)).alias("n_points"), F.countDistinct("object_id").alias("n_objects")
    )
    return with_id(cells)


def busiest_objects(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The vessels with the most points and their share of all points."""
    pts = report_points(spark, tables_dir)
    total = pts.select(F.count(F.lit(1))).scalar()
    per_object = pts.groupBy("object_id").agg(F.count(F.lit(1)).alias("n_points"))
    best = top_ranked(per_object, n, score="n_points", ties=("object_id",), decimals=None)
    return best.select("rank", "object_id", "n_points", (F.col("n_points") / total).alias("share"))


def position_density_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 0.01-degree place over the whole period: points, active buckets, total weight."""
    g = grid_points(report_points(spark, tables_dir))
    per_place = g.groupBy("ix", "iy").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct("it").alias("n_buckets"),
        F.sum("weight").alias("xi_total"),
    )
    return per_place.select(
        "ix", "iy",
        (F.col("ix") * F.lit(DEFAULT_GRID.step_x)).alias("lon"),
        (F.col("iy") * F.lit(DEFAULT_GRID.step_y)).alias("lat"),
        "n_points", "n_buckets", "xi_total",
    )


def hotspot_visitors(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The vessels with the most points inside cells of the top hot-spot list.

    The list has at most 15,000 cells, a bound set by the list itself, so it
    is broadcast to the points.
    """
    sc = _scoring(spark, tables_dir)
    listed = sc.top(DEFAULT_TOP_K).select("ix", "iy", "it")
    inside = sc.gridded.join(F.broadcast(listed), ["ix", "iy", "it"])
    per_object = inside.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct("ix", "iy", "it").alias("n_cells"),
    )
    best = top_ranked(per_object, n, score="n_points", ties=("object_id",), decimals=None)
    return best.select("rank", "object_id", "n_points", "n_cells")


# --- approximate answers -------------------------------------------------------

def approx_cell_object_counts(spark: SparkSession, tables_dir: str, log_size: int = 13) -> DataFrame:
    """Estimated distinct vessels per occupied cell, with a relative error of about 1%.

    The sketches list their members while these are few, so the many quiet
    cells cost little; only busy cells grow to ``2**log_size`` registers.
    """
    g = grid_points(report_points(spark, tables_dir))
    return g.groupBy("ix", "iy", "it").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("object_id", log_size)).cast("double").alias("n_objects_est")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the cell values (rank error about 1/accuracy)."""
    cells = _cells(spark, tables_dir)
    q = cells.agg(F.percentile_approx("xi", list(QUANTILES), accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "xi_q")
    ).select(F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"), "xi_q")


def approx_top_hotspots_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                                seed: int = 7) -> DataFrame:
    """Top hot spots estimated from a random sample of the reports.

    Scaling every cell value by the same factor leaves the z-score unchanged,
    so the sample is scored as it is. The time origin is that of all reports,
    which keeps the cells those of the full answer; only sampling noise
    separates the two.
    """
    points = report_points(spark, tables_dir)
    sampled = points.sample(fraction=fraction, seed=seed)
    return _ranked(score_points(sampled, origin=time_origin_of(points)).top(DEFAULT_TOP_K))


# --- the map behind the top list ------------------------------------------------

def _top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scoring(spark, tables_dir).top(DEFAULT_TOP_K)


def heat_density_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many time buckets each place spends in the top list, with its upper-edge degrees."""
    top = _top_cells(spark, tables_dir)
    per_place = top.groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("intensity"))
    return per_place.select(
        "ix", "iy",
        (F.col("ix") * F.lit(DEFAULT_GRID.step_x)).alias("lon"),
        (F.col("iy") * F.lit(DEFAULT_GRID.step_y)).alias("lat"),
        "intensity",
    )


def place_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed place: listed buckets and its longest run of consecutive listed buckets."""
    top = _top_cells(spark, tables_dir).select("ix", "iy", "it")
    return longest_runs(top)


def longest_runs(cells: DataFrame) -> DataFrame:
    """Gaps and islands over ``it`` per place ``(ix, iy)``.

    ``it - row_number()`` is constant along a run of consecutive buckets, so
    runs are groups; the longest (earliest on ties) is kept per place.
    """
    w = Window.partitionBy("ix", "iy").orderBy("it")
    runs = (
        cells.withColumn("island", F.col("it") - F.row_number().over(w))
        .groupBy("ix", "iy", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min("it").alias("start"))
    )
    per_place = runs.groupBy("ix", "iy").agg(
        F.sum("length").alias("n_buckets"),
        F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("best"),
    )
    return per_place.select(
        "ix", "iy", F.col("n_buckets").cast("long"),
        F.col("best.length").cast("long").alias("longest_run"),
        (-F.col("best.neg_start")).cast("long").alias("run_start"),
    )


def emerging_hotspots(spark: SparkSession, tables_dir: str, z: float = 1.96, window: int = 3) -> DataFrame:
    """Places whose score rises over ``window`` consecutive buckets and ends at or above ``z``
    (see ``rising_scores``)."""
    from hotgrid.operators.scores import rising_scores

    return with_id(rising_scores(_scoring(spark, tables_dir).scores, z, window))


# --- connected hot-spot regions ---------------------------------------------------

def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touching cells of the top list joined into regions, labelled by their smallest cell."""
    from hotgrid.operators.regions import regions

    top = materialize(_top_cells(spark, tables_dir).select("ix", "iy", "it", "gi"))
    return regions(top)


def hotspot_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, peak and extent of every connected region of the top list."""
    from hotgrid.operators.regions import region_summary

    top = materialize(_top_cells(spark, tables_dir).select("ix", "iy", "it", "gi"))
    return region_summary(top)
