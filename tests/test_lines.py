"""Feed-line parsing: good lines, each kind of bad line, and reading text files."""

import os

import pytest

# Made-up feed lines for the test, one per parse outcome.
CASES = [
    ("1 2 3.5 4.5", "good"),
    ("1 2 3.5 4.5 x", "good"),
    ("1 2 3.5 4.5 ", "good"),
    ("1 2 3.5 4.5 12.5 270 junk", "good"),
    ("-5 2 -3.5e2 .5", "good"),
    ("1 2 3.5", "fields"),
    ("", "blank"),
    ("1  2 3.5 4.5", "empty_field"),
    (" 1 2 3.5 4.5", "empty_field"),
    ("1.5 2 3.5 4.5", "epoch_s"),
    ("time id lon lat", "epoch_s"),
    ("1 99999999999999999999 3.5 4.5", "object_id"),
    ("1 2 n/a 4.5", "lon"),
    ("1 2 3.5 4.5d", "lat"),
    ("1 2 NaN 4.5", "not_finite"),
    ("1 2 3.5 -Infinity", "not_finite"),
    ("1 2 inf 4.5", "not_finite"),
    ("1\t2\t3.5\t4.5", "fields"),
    ("1,2,3.5,4.5", "fields"),
    ("1\u00a02\u00a03.5\u00a04.5", "fields"),
]


def lines_df(spark, values, name="f.txt"):
    return spark.createDataFrame(
        [(name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string"
    )


def test_a_report_in_two_files_is_relayed(spark, tmp_path):
    from hotgrid.plans.feed_queries import relayed_lines

    # The copy in the other file lies in the other table.
    raw = [("a", 1, "1 2 3.5 4.5"), ("b", 8, "9 2 3.5 4.5"), ("b", 9, "9 2 3.5 4.5")]
    for table, rows in (("report_lines", raw), ("checked_lines", [("c", 7, "1 2 3.50 4.5 junk")])):
        spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(
            str(tmp_path / f"{table}.parquet"))
    assert relayed_lines(spark, str(tmp_path)).count() == 1
