"""Queries over earlier result files and the grid settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import results as R
from hotgrid.sources.tables import cell_scores, rerun_scores, run_settings


def cell_id_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid indices of every result row whose id decodes."""
    return R.decode_ids(cell_scores(spark, tables_dir)).select(
        "run_name", "file_name", "row_no", "ix", "iy", "it"
    )


def heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable result row placed in degrees with its run's own steps."""
    decoded = R.decode_ids(cell_scores(spark, tables_dir))
    geo = R.georeference(decoded, run_settings(spark, tables_dir))
    return geo.select("run_name", "file_name", "row_no", "id", "lon", "lat", "gi")


def heat_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and place: how many listed cells fall on it (the heat map's weights)."""
    decoded = R.decode_ids(cell_scores(spark, tables_dir))
    return R.heat_density(R.georeference(decoded, run_settings(spark, tables_dir)))


def result_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows with a problem, the first that holds."""
    return R.row_problems(cell_scores(spark, tables_dir))


def result_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per earlier run: setting, files, rows, usable rows, score range."""
    return R.run_summaries(cell_scores(spark, tables_dir))


def run_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and dense rank of every scored row within its run."""
    return R.score_ranks(cell_scores(spark, tables_dir))


def cells_in_many_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that several runs on the same grid list: persistent hot spots."""
    rows = cell_scores(spark, tables_dir).unionByName(rerun_scores(spark, tables_dir))
    return R.cells_in_many_runs(R.decode_ids(rows))


def run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cells entered, left, rose or fell from each repeated run to the next on its grid."""
    return R.run_changes(R.decode_ids(rerun_scores(spark, tables_dir)))


def settings_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which grid settings can be used, and why the others cannot."""
    return R.settings_check(run_settings(spark, tables_dir))


def usable_settings(settings: DataFrame) -> list[dict]:
    """The usable grid settings as plain values; they are configuration, one row per grid."""
    valid = R.settings_check(settings).where("valid").select("setting_id")
    rows = settings.join(valid, "setting_id").collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["setting_id"])]


def multi_setting_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the same reports once per usable grid setting; each setting's best ``top_k``.

    Every point is paired with each usable setting through a literal array
    (a generator, no join), and the cells of all settings are built in one
    pass as separate groups. Each setting's cells are then ranked on their own.
    """
    from hotgrid.functions.grid import cell_id
    from hotgrid.operators.grid import points_of
    from hotgrid.operators.scores import top_ranked
    from hotgrid.plans.scoring import score_points_grouped
    from hotgrid.sources.tables import position_reports

    chosen = usable_settings(run_settings(spark, tables_dir))
    pts = points_of(position_reports(spark, tables_dir))
    if not chosen:
        return pts.select(
            F.lit(None).cast("long").alias("setting_id"), F.lit(None).cast("string").alias("id"),
            F.lit(None).cast("double").alias("gi"), F.lit(None).cast("long").alias("rank"),
        ).where(F.lit(False))
    grids = F.inline(F.array(*[
        F.struct(
            F.lit(s["setting_id"]).cast("long").alias("setting_id"),
            F.lit(float(s["step_x"])).alias("step_x"),
            F.lit(float(s["step_y"])).alias("step_y"),
            F.lit(int(s["step_minutes"]) * 60).cast("long").alias("bucket_s"),
        )
        for s in chosen
    ]))
    expanded = pts.select("epoch_s", "lon", "lat", grids)
    scores, _ = score_points_grouped(expanded, ["setting_id"])
    # Each task keeps its own best cells of a setting, so no task sorts all cells of one.
    best = [top_ranked(scores.where(F.col("setting_id") == int(s["setting_id"])), int(s["top_k"])) for s in chosen]
    return reduce(DataFrame.unionByName, best).select("setting_id", cell_id().alias("id"), "gi", "rank")
