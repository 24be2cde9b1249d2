"""Readers for the project's Parquet tables, each with its explicit schema.

Every reader takes the folder holding the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITION_REPORTS_SCHEMA = "epoch_s long, object_id long, lon double, lat double"
REPORT_LINES_SCHEMA = "file_name string, line_no long, value string"
CELL_SCORES_SCHEMA = (
    "run_name string, file_name string, row_no long, setting_id long, id string, gi double"
)
RUN_SETTINGS_SCHEMA = (
    "setting_id long, label string, step_x double, step_y double, step_minutes long, top_k long"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed position reports: time, object id, longitude, latitude."""
    return read_table(spark, tables_dir, "position_reports", POSITION_REPORTS_SCHEMA)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines with the file they came from and their line number."""
    return read_table(spark, tables_dir, "report_lines", REPORT_LINES_SCHEMA)


def checked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that their sender has checked; same columns as ``report_lines``."""
    return read_table(spark, tables_dir, "checked_lines", REPORT_LINES_SCHEMA)


def cell_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of earlier result files (``id,gi``) with run, file and row number."""
    return read_table(spark, tables_dir, "cell_scores", CELL_SCORES_SCHEMA)


def rerun_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows of runs repeated on the same grids; same columns as ``cell_scores``."""
    return read_table(spark, tables_dir, "rerun_scores", CELL_SCORES_SCHEMA)


def run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid settings a run may use."""
    return read_table(spark, tables_dir, "run_settings", RUN_SETTINGS_SCHEMA)
