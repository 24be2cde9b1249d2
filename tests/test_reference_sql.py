"""Every query with reference SQL agrees with DuckDB on the shared tables."""

import pytest

from hotgrid.plans import feed_queries as feed
from hotgrid.plans import jobs
from hotgrid.plans import reference_sql as sql
from hotgrid.plans import report_queries as reports
from hotgrid.plans import result_queries as results
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (reports.time_origin_query, sql.TIME_ORIGIN_SQL, False),
    (reports.time_buckets, sql.TIME_BUCKETS_SQL, False),
    (reports.grid_points_query, sql.GRID_POINTS_SQL, False),
    (reports.top_grid_points, sql.TOP_GRID_POINTS_SQL, True),
    (reports.cell_counts, sql.CELL_COUNTS_SQL, False),
    (reports.multi_point_cells, sql.MULTI_POINT_CELLS_SQL, False),
    (reports.cell_weights, sql.CELL_WEIGHTS_SQL, False),
    (reports.grid_extent, sql.GRID_EXTENT_SQL, False),
    (reports.global_moments, sql.GLOBAL_MOMENTS_SQL, False),
    (reports.run_summary, sql.RUN_SUMMARY_SQL, False),
    (reports.neighbor_pairs, sql.NEIGHBOR_PAIRS_SQL, False),
    (reports.neighbor_sums, sql.NEIGHBOR_SUMS_SQL, False),
    (reports.neighbor_counts, sql.NEIGHBOR_COUNTS_SQL, False),
    (reports.gi_scores, sql.GI_SCORES_SQL, False),
    (reports.top_hotspots, sql.TOP_HOTSPOTS_SQL, True),
    (reports.top_cells_by_weight, sql.TOP_CELLS_BY_WEIGHT_SQL, True),
    (reports.cold_spots, sql.COLD_SPOTS_SQL, True),
    (reports.hotspots_above_z, sql.HOTSPOTS_ABOVE_Z_SQL, False),
    (reports.isolated_cells, sql.ISOLATED_CELLS_SQL, False),
    (reports.invalid_reports, sql.INVALID_REPORTS_SQL, False),
    (reports.repeated_reports, sql.REPEATED_REPORTS_SQL, False),
    (reports.top_cells_per_bucket, sql.TOP_CELLS_PER_BUCKET_SQL, False),
    (reports.reports_per_bucket, sql.REPORTS_PER_BUCKET_SQL, False),
    (reports.cell_object_counts, sql.CELL_OBJECT_COUNTS_SQL, False),
    (reports.busiest_objects, sql.BUSIEST_OBJECTS_SQL, True),
    (reports.position_density_2d, sql.POSITION_DENSITY_2D_SQL, False),
    (feed.points_scan, sql.POINTS_SCAN_SQL, False),
    (feed.line_quarantine, sql.LINE_QUARANTINE_SQL, False),
    (feed.line_check_summary, sql.LINE_CHECK_SUMMARY_SQL, False),
    (feed.late_lines, sql.LATE_LINES_SQL, False),
    (feed.relayed_lines, sql.RELAYED_LINES_SQL, False),
    (results.cell_id_decode, sql.CELL_ID_DECODE_SQL, False),
    (results.heat_points, sql.HEAT_POINTS_SQL, False),
    (results.heat_density, sql.HEAT_DENSITY_SQL, False),
    (results.result_file_check, sql.RESULT_FILE_CHECK_SQL, False),
    (results.result_run_summary, sql.RESULT_RUN_SUMMARY_SQL, False),
    (results.run_score_ranks, sql.RUN_SCORE_RANKS_SQL, False),
    (results.cells_in_many_runs, sql.CELLS_IN_MANY_RUNS_SQL, False),
    (results.run_changes, sql.RUN_CHANGES_SQL, False),
    (results.settings_check, sql.SETTINGS_CHECK_SQL, False),
    (reports.gi_star_scores, sql.GI_STAR_SCORES_SQL, False),
    (reports.top_hotspots_distinct_reports, sql.TOP_HOTSPOTS_DISTINCT_REPORTS_SQL, True),
    (reports.hotspots_in_area, sql.HOTSPOTS_IN_AREA_SQL, True),
    (reports.daily_top_hotspots, sql.DAILY_TOP_HOTSPOTS_SQL, False),
    (reports.hotspot_backtest, sql.HOTSPOT_BACKTEST_SQL, False),
    (reports.implausible_reports, sql.IMPLAUSIBLE_REPORTS_SQL, False),
    (reports.vessel_hours, sql.VESSEL_HOURS_SQL, False),
    (results.multi_setting_hotspots, sql.MULTI_SETTING_HOTSPOTS_SQL, False),
    (reports.hotspot_visitors, sql.HOTSPOT_VISITORS_SQL, True),
    (reports.heat_density_from_reports, sql.HEAT_DENSITY_FROM_REPORTS_SQL, False),
    (reports.place_persistence, sql.PLACE_PERSISTENCE_SQL, False),
    (jobs.result_csv_roundtrip, sql.RESULT_CSV_ROUNDTRIP_SQL, True),
    (jobs.run_table_hotspot_job, sql.TABLE_HOTSPOT_JOB_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, scale, query, reference, ordered):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, tables)
    rows = df.collect()
    cols, expected = duckdb_rows(reference, tables)
    assert df.columns == cols
    assert_same_rows(rows, cols, expected, ordered=ordered)
