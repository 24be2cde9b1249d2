"""Hand-computed cases of the scoring, built as small DataFrames in the test."""

import math

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.grid import GridSpec, snap
from hotgrid.operators.cells import cell_values
from hotgrid.operators.grid import grid_points
from hotgrid.operators.results import decode_ids, georeference
from hotgrid.plans.scoring import score_points

SCHEMA = "epoch_s long, object_id long, lon double, lat double"


def points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def scores_by_id(scoring):
    rows = scoring.scores.withColumn("id", F.concat_ws("_", "ix", "iy", "it")).collect()
    return {r["id"]: r for r in rows}


# Four points around the origin: two in one cell, the others isolated.
ISOLATED = [(1000, 1, 0.03, 0.04), (8199, 2, 0.03, 0.04), (8200, 1, 0.04, 0.08), (87400, 3, 0.0, 0.05)]


def test_isolated_cells_statistics_and_scores(spark):
    sc = score_points(points(spark, ISOLATED), GridSpec(0.01, 0.01, 120))
    st = sc.stats
    assert (st["ix_min"], st["ix_max"], st["iy_min"], st["iy_max"], st["it_min"], st["it_max"]) == (0, 4, 4, 8, 0, 12)
    assert st["n"] == 192
    assert st["sum_x"] == pytest.approx(32)
    assert st["sum_x2"] == pytest.approx(350)
    assert st["mean"] == pytest.approx(0.166667, abs=1e-6)
    assert st["stddev"] == pytest.approx(1.339828, abs=1e-6)
    by_id = scores_by_id(sc)
    assert len(by_id) == 33
    assert sum(r["sumxi"] for r in by_id.values()) == pytest.approx(352)
    occupied = {"3_4_0", "4_8_1", "0_5_12"}
    assert not occupied & set(by_id)
    top = sc.top(33).orderBy("rank").collect()
    expected = [("0_4_12", 7, 13, 3.391875), ("0_4_11", 11, 13, 2.581402), ("0_6_12", 11, 13, 2.581402),
                ("1_4_12", 11, 13, 2.581402), ("4_4_0", 7, 10, 2.531963)]
    for row, (cid, k, sumxi, gi) in zip(top, expected):
        assert (row["id"], row["k"]) == (cid, k)
        assert row["sumxi"] == pytest.approx(sumxi)
        assert row["gi"] == pytest.approx(gi, abs=1e-6)
    assert (top[6]["id"], top[6]["gi"]) == ("0_5_11", pytest.approx(1.922661, abs=1e-6))
    assert (top[32]["id"], top[32]["k"]) == ("3_7_2", 26)
    assert top[32]["gi"] == pytest.approx(0.732713, abs=1e-6)


def test_multi_point_filter_keeps_only_the_shared_cell(spark):
    cells = cell_values(grid_points(points(spark, ISOLATED))).where("n_points > 1").collect()
    assert [(r.ix, r.iy, r.it) for r in cells] == [(3, 4, 0)]


def test_heat_density_of_top_five(spark):
    from hotgrid.operators.results import heat_density

    sc = score_points(points(spark, ISOLATED), GridSpec(0.01, 0.01, 120))
    top = sc.top(5).select("ix", "iy", "it", F.lit("r").alias("run_name"),
                           (F.col("ix") * 0.01).alias("lon"), (F.col("iy") * 0.01).alias("lat"))
    heat = {(round(r.lon, 6), round(r.lat, 6)): r.intensity for r in heat_density(top).collect()}
    assert heat[(0.0, 0.04)] == 2
    assert sorted(heat.values()) == [1, 1, 1, 2]


# Adjacent cells with negative indices and one report sent twice.
ADJACENT = [(0, 1, -3.0, -4.0), (59, 2, -0.6, -0.8), (60, 3, 2.0, 2.0), (120, 4, 1.0, 2.0),
            (120, 4, 1.0, 2.0), (360, 5, 2.0, 3.0)]


def test_adjacent_cells_negative_indices_duplicates(spark):
    sc = score_points(points(spark, ADJACENT), GridSpec(1.0, 1.0, 1))
    st = sc.stats
    assert st["n"] == 210
    assert st["sum_x"] == pytest.approx(22)
    assert st["sum_x2"] == pytest.approx(120)
    assert st["mean"] == pytest.approx(0.104762, abs=1e-6)
    assert st["stddev"] == pytest.approx(0.748634, abs=1e-6)
    by_id = scores_by_id(sc)
    assert len(by_id) == 61
    assert sum(r["sumxi"] for r in by_id.values()) == pytest.approx(308)
    for cid, k, sumxi, gi in [("2_3_1", 11, 9, 3.239055), ("1_1_1", 26, 10, 2.031477),
                              ("2_2_1", 17, 6, 1.422377), ("1_2_2", 26, 3, 0.077111),
                              ("1_0_1", 26, 1, -0.481279)]:
        r = by_id[cid]
        assert (r["k"], r["sumxi"]) == (k, pytest.approx(sumxi))
        assert r["gi"] == pytest.approx(gi, abs=1e-6)
    top = sc.top(100).orderBy("rank").collect()
    assert top[0]["id"] == "2_3_1" and top[1]["id"] == "2_3_2"
    assert top[-1]["id"] == "1_0_1"


@pytest.mark.parametrize("rows,n,n_rows,n_null,first", [
    ([(0, 1, 1.0, 1.0), (59, 1, 5.0, 5.0)], 0, None, None, None),
    ([(0, 1, 1.0, 1.0), (60, 1, 2.0, 2.0)], 1, 8, 8, None),
    ([(0, 1, 1.0, 1.0), (120, 1, 3.0, 3.0)], 8, 13, 13, None),
    ([(0, 1, 1.0, 1.0), (660, 1, 2.0, 2.0)], 11, 14, 8, ("1_1_11", 0.594010)),
])
def test_degenerate_grids_give_null_scores(spark, rows, n, n_rows, n_null, first):
    sc = score_points(points(spark, rows), GridSpec(1.0, 1.0, 1))
    assert sc.stats["n"] == n
    got = sc.scores.collect()
    if n_rows is not None:
        assert len(got) == n_rows
        assert sum(r["gi"] is None for r in got) == n_null
    else:
        assert all(r["gi"] is None for r in got)
    top = sc.top(100).orderBy("rank").collect()
    if first:
        assert top[0]["id"] == first[0]
        assert top[0]["gi"] == pytest.approx(first[1], abs=1e-6)
    else:
        assert top == []


def test_empty_input(spark):
    sc = score_points(points(spark, []), GridSpec(1.0, 1.0, 1))
    assert sc.scores.count() == 0
    assert sc.stats["n_points"] == 0


@pytest.mark.parametrize("coord,index", [(37.93, 3793), (37.95, 3795), (0.07, 8), (-0.005, 0), (-0.015, -1)])
def test_snapping_on_grid_lines(spark, coord, index):
    got = spark.createDataFrame([(coord,)], "c double").select(snap("c", 0.01).alias("i")).first()["i"]
    assert got == index


def test_decoding_with_unequal_steps(spark):
    rows = spark.createDataFrame([("r", "f", 1, 9, "-3_8_0", 1.0)],
                                 "run_name string, file_name string, row_no long, setting_id long, id string, gi double")
    settings = spark.createDataFrame([(9, 0.5, 0.25)], "setting_id long, step_x double, step_y double")
    r = georeference(decode_ids(rows), settings).first()
    assert (r["lon"], r["lat"]) == (-1.5, 2.0)


def test_weight_is_distance_from_grid_origin(spark):
    g = grid_points(points(spark, [(0, 1, 0.03, 0.04), (7200 * 12, 1, 0.0, 0.05)])).orderBy("epoch_s").collect()
    assert g[0]["weight"] == pytest.approx(5.0)
    assert g[1]["weight"] == pytest.approx(13.0)
    assert g[1]["it"] == 12


def test_scores_never_nan(spark):
    sc = score_points(points(spark, ADJACENT), GridSpec(1.0, 1.0, 1))
    assert all(r["gi"] is None or not math.isnan(r["gi"]) for r in sc.scores.collect())


def test_utc_day_ignores_the_session_time_zone(spark):
    import datetime

    from hotgrid.functions.grid import utc_day

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(1772323199,), (1772323200,), (-1,)], "epoch_s long").select(
            utc_day("epoch_s").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.d for r in rows] == [datetime.date(2026, 2, 28), datetime.date(2026, 3, 1), datetime.date(1969, 12, 31)]
