"""Queries over raw feed lines (``file_name, line_no, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.operators import lines as L
from hotgrid.sources.tables import checked_lines, report_lines


def points_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points of the good feed lines, in the feed's field order."""
    return L.parse_points(report_lines(spark, tables_dir))


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line that cannot become a point, unchanged, with the reason.

    The quarantine is written as a Parquet table under the shared work folder
    and read back, so bad input is kept, not only shown.
    """
    from hotgrid.session import new_work_path

    return write_quarantine(report_lines(spark, tables_dir), new_work_path(spark, "quarantine"))


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Writes the quarantine of ``lines`` to ``path`` (never over an existing one) and reads it back."""
    L.quarantine(lines).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def line_check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines per parse outcome and their share."""
    return L.line_check_summary(report_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines earlier in time than a good line before them in the same file."""
    return L.late_lines(L.parse_points(report_lines(spark, tables_dir)))


def relayed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed reports received in two or more files, over raw and checked feed lines."""
    lines = report_lines(spark, tables_dir).unionByName(checked_lines(spark, tables_dir))
    return L.relayed_reports(L.parse_points(lines))
