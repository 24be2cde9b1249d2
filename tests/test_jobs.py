"""File jobs: failure with a reason, refusal to overwrite, strict parsing."""

import os

import pytest

from hotgrid.plans.jobs import (
    BadLineError,
    NoScoreError,
    read_result_csv,
    table_hotspot_job,
    text_hotspot_job,
    text_hotspot_job_quarantine,
)

REPORTS = "epoch_s long, object_id long, lon double, lat double"
LINES = "file_name string, line_no long, value string"


def test_no_defined_score_fails_with_reason_and_writes_nothing(spark, tmp_path):
    # Two made-up reports in one time bucket: the box has no extent in time, so n = 0.
    reports = spark.createDataFrame([(0, 1, 1.0, 1.0), (59, 2, 5.0, 5.0)], REPORTS)
    result = str(tmp_path / "result")
    with pytest.raises(NoScoreError, match="population n = 0"):
        table_hotspot_job(reports, result, str(tmp_path / "invalid"))
    assert not os.path.exists(result)


def test_table_job_sets_invalid_rows_aside_and_refuses_an_existing_path(spark, tmp_path):
    rows = [(i * 600, i % 3, 4.0 + (i % 7) * 0.01, 52.0 + (i % 5) * 0.01) for i in range(80)]
    rows += [(100, 9, None, 52.0), (200, 9, float("nan"), 52.0)]
    reports = spark.createDataFrame(rows, REPORTS)
    result, invalid = str(tmp_path / "result"), str(tmp_path / "invalid")
    report = table_hotspot_job(reports, result, invalid)
    assert report.n_set_aside == 2
    assert read_result_csv(spark, result).count() == report.n_rows > 0
    with pytest.raises(Exception):
        table_hotspot_job(reports, result, str(tmp_path / "invalid2"))


def test_strict_text_job_names_the_first_bad_line(spark, tmp_path):
    # Made-up feed lines with one bad line in the second file.
    lines = spark.createDataFrame(
        [("a.txt", 1, "0 1 4.0 52.0"), ("b.txt", 1, "60 1 4.0 52.0"), ("b.txt", 2, "n/a"), ("b.txt", 3, "x")],
        LINES,
    )
    result = str(tmp_path / "result")
    with pytest.raises(BadLineError, match="b.txt line 2"):
        text_hotspot_job(spark, [], result, lines=lines)
    assert not os.path.exists(result)


def test_quarantine_job_keeps_bad_lines(spark, tmp_path):
    good = [("a.txt", i + 1, f"{i * 700} {i % 4} {4.0 + (i % 6) * 0.01:.3f} {52.0 + (i % 4) * 0.01:.3f}")
            for i in range(60)]
    lines = spark.createDataFrame(good + [("a.txt", 61, "time id lon lat"), ("a.txt", 62, "")], LINES)
    report = text_hotspot_job_quarantine(spark, [], str(tmp_path / "result"), str(tmp_path / "bad"), lines=lines)
    assert report.n_set_aside == 2
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {"epoch_s", "blank"}
