"""File-to-file jobs: feed text or report tables in, ranked CSV and side tables out.

Every job reads with an explicit schema, writes each output once (an
existing path is an error, never overwritten) and fails with a stated
reason rather than writing a partial or meaningless result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec
from hotgrid.operators import lines as L
from hotgrid.operators.cells import cell_values
from hotgrid.operators.grid import grid_points, invalid_reports, points_of
from hotgrid.plans.report_queries import SUMMARY_COLUMNS
from hotgrid.plans.scoring import DEFAULT_TOP_K, Scoring, score_points
from hotgrid.session import folder_names_as_text
from hotgrid.sources.feed import read_feed_files
from hotgrid.work_tables import materialize, work_tables

RESULT_SCHEMA = "id string, gi double"


class NoScoreError(RuntimeError):
    """No cell has a defined score, so there is no hot-spot list to write."""


class BadLineError(ValueError):
    """A strict run met a feed line that is not a point."""


@dataclass(frozen=True)
class JobReport:
    """What a job wrote and counted."""

    result_path: str
    n_rows: int
    n_points: int | None = None
    n_set_aside: int | None = None
    side_path: str | None = None


def write_result_csv(top: DataFrame, path: str) -> None:
    """Writes a ranked list as one CSV part with header ``id,gi`` in rank order.

    The list is bounded by its ``top_k``, so one writer task is enough. The
    save mode refuses an existing path.
    """
    (
        top.select("rank", "id", "gi")
        .coalesce(1)
        .sortWithinPartitions("rank")
        .select("id", "gi")
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads every CSV part file of a result folder with the fixed schema.

    The header is skipped once per file, so the first data row of every file
    is kept.
    """
    return (
        spark.read.schema(RESULT_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )


def undefined_reason(stats: dict) -> str:
    n, sd = stats.get("n"), stats.get("stddev")
    if not stats.get("n_cells"):
        return "no points"
    if n is None or n <= 1:
        return f"the grid population n = {n} is too small (the box spans less than two cells on some axis)"
    if sd is None:
        return "the variance of the cell values over the box is negative (more occupied cells than n)"
    if sd == 0:
        return "the cell values have zero deviation"
    return "every scored cell has as many neighbours as the population n"


def rank_and_write(scoring: Scoring, result_path: str, top_k: int = DEFAULT_TOP_K) -> int:
    """Ranks the scored cells, fails when none has a score, writes the CSV."""
    top = materialize(scoring.top(top_k).select("rank", "id", "gi"))
    n_rows = top.count()
    if n_rows == 0:
        raise NoScoreError("no cell has a defined score: " + undefined_reason(scoring.stats))
    write_result_csv(top, result_path)
    return n_rows


def table_hotspot_job(reports: DataFrame, result_path: str, invalid_path: str,
                      grid: GridSpec = DEFAULT_GRID, top_k: int = DEFAULT_TOP_K) -> JobReport:
    """Typed reports to the ranked CSV; reports that are not points go to ``invalid_path``
    (Parquet) with the reason and are counted."""
    invalid = invalid_reports(reports)
    invalid.write.mode("errorifexists").parquet(invalid_path)
    n_invalid = reports.sparkSession.read.parquet(invalid_path).count()
    with work_tables(reports.sparkSession):
        scoring = score_points(points_of(reports), grid)
        n_rows = rank_and_write(scoring, result_path, top_k)
    return JobReport(result_path, n_rows, scoring.stats.get("n_points"), n_invalid, invalid_path)


def text_hotspot_job(spark: SparkSession, feed_paths: str | Sequence[str], result_path: str,
                     grid: GridSpec = DEFAULT_GRID, top_k: int = DEFAULT_TOP_K,
                     lines: DataFrame | None = None) -> JobReport:
    """Strict feed-to-CSV run: any bad line stops it, naming the first one.

    Nothing is written unless every chosen line is a point.
    """
    with work_tables(spark):
        lines = lines if lines is not None else read_feed_files(spark, feed_paths)
        check = L.first_bad_line(lines).first()
        if check["n_bad"]:
            first = check["first"]
            raise BadLineError(
                f"{check['n_bad']} feed lines are not points; first bad line: "
                f"{first['file_name']} line {first['line_no']} ({first['reason']})"
            )
        scoring = score_points(L.parse_points(lines).select("epoch_s", "object_id", "lon", "lat"), grid)
        n_rows = rank_and_write(scoring, result_path, top_k)
    return JobReport(result_path, n_rows, scoring.stats.get("n_points"), 0)


def text_hotspot_job_quarantine(spark: SparkSession, feed_paths: str | Sequence[str], result_path: str,
                                quarantine_path: str, grid: GridSpec = DEFAULT_GRID,
                                top_k: int = DEFAULT_TOP_K, lines: DataFrame | None = None) -> JobReport:
    """Feed-to-CSV run that sets bad lines aside (Parquet, with reason) and scores the rest.

    Every line is checked and parsed once.
    """
    with work_tables(spark):
        lines = lines if lines is not None else read_feed_files(spark, feed_paths)
        parsed = materialize(L.with_parsed_fields(lines), "parsed_lines")
        bad = parsed.where(F.col("reason") != L.GOOD).select("file_name", "line_no", "value", "reason")
        bad.write.mode("errorifexists").parquet(quarantine_path)
        n_bad = spark.read.parquet(quarantine_path).count()
        points = parsed.where(F.col("reason") == L.GOOD).select("epoch_s", "object_id", "lon", "lat")
        scoring = score_points(points, grid)
        n_rows = rank_and_write(scoring, result_path, top_k)
    return JobReport(result_path, n_rows, scoring.stats.get("n_points"), n_bad, quarantine_path)


def grid_statistics_job(spark: SparkSession, feed_paths: str | Sequence[str], out_path: str,
                        grid: GridSpec = DEFAULT_GRID, lines: DataFrame | None = None) -> DataFrame:
    """Feed lines to the one-row grid summary, published as a Parquet table.

    ``n_records`` counts every line read, good or bad; the rest is computed
    over the good lines.
    """
    lines = lines if lines is not None else read_feed_files(spark, feed_paths)
    points = L.parse_points(lines).select("epoch_s", "object_id", "lon", "lat")
    cells = cell_values(grid_points(points, grid))
    from hotgrid.plans.report_queries import summary_row

    summary_row(lines, cells).select(*SUMMARY_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def heat_map_job(rows: DataFrame, settings: DataFrame, out_path: str) -> DataFrame:
    """Earlier result rows to per-run heat tables (Parquet, one folder per run).

    ``rows`` holds ``run_name, setting_id, id`` for every row of every part
    file (see ``hotgrid.sources.results.read_result_dirs``). Rows whose id
    does not decode are skipped; score and time are ignored.
    """
    from hotgrid.operators import results as R

    heat = R.heat_density(R.georeference(R.decode_ids(rows), settings))
    heat.write.mode("errorifexists").partitionBy("run_name").parquet(out_path)
    with folder_names_as_text(rows.sparkSession):
        written = rows.sparkSession.read.parquet(out_path)
    return written.select(
        "run_name", "ix", "iy", "lon", "lat", "intensity"
    )


def result_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the top hot-spot list as the CSV result and reads every row back."""
    from hotgrid.plans.report_queries import report_points
    from hotgrid.session import new_work_path

    path = new_work_path(spark, "result-csv")
    top = materialize(score_points(report_points(spark, tables_dir)).top(DEFAULT_TOP_K).select("rank", "id", "gi"))
    write_result_csv(top, path)
    return read_result_csv(spark, path)


def run_table_hotspot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the table job on the report table into fresh paths; returns the CSV read back."""
    from hotgrid.session import new_work_path
    from hotgrid.sources.tables import position_reports

    result = new_work_path(spark, "hotspots")
    table_hotspot_job(position_reports(spark, tables_dir), result, new_work_path(spark, "invalid-reports"))
    return read_result_csv(spark, result)
