"""Result files: CSV round trip, id decoding, row checks, ranks and regions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hotgrid.operators import results as R
from hotgrid.operators.regions import regions
from hotgrid.plans.jobs import read_result_csv, write_result_csv
from hotgrid.plans.result_queries import multi_setting_hotspots

ROWS_SCHEMA = "run_name string, file_name string, row_no long, setting_id long, id string, gi double"


def test_csv_round_trip_keeps_every_row(spark, tmp_path):
    top = spark.createDataFrame([(1, "1_2_3", 9.5), (2, "-4_5_6", 9.5), (3, "7_8_9", -0.25)],
                                "rank long, id string, gi double")
    path = str(tmp_path / "result")
    write_result_csv(top, path)
    back = read_result_csv(spark, path).collect()
    assert [(r.id, r.gi) for r in back] == [("1_2_3", 9.5), ("-4_5_6", 9.5), ("7_8_9", -0.25)]
    with open([str(p) for p in (tmp_path / "result").glob("*.csv")][0]) as f:
        assert f.readline().strip() == "id,gi"
    with pytest.raises(Exception):
        write_result_csv(top, path)


def test_decoded_ids_rebuild_the_trimmed_id(spark, sf001):
    from hotgrid.sources.tables import cell_scores

    decoded = R.decode_ids(cell_scores(spark, sf001))
    bad = decoded.where(F.concat_ws("_", "ix", "iy", "it") != F.col("id")).count()
    assert bad == 0
    assert decoded.count() > 0


def test_row_problems_first_reason(spark):
    # Made-up result rows, one per kind of problem.
    rows = [
        ("a", "p1.csv", 1, 1, "1_2_3", 5.0),
        ("a", "p1.csv", 2, 1, None, 4.0),
        ("a", "p1.csv", 3, 1, "1_2", 4.0),
        ("a", "p1.csv", 4, 1, "x_y_z", None),
        ("a", "p1.csv", 5, 1, "4_5_6", None),
        ("a", "p1.csv", 6, 1, "7_8_9", float("nan")),
        ("a", "p2.csv", 1, 1, " 1_2_3", 3.0),
        ("a", "p2.csv", 2, 1, "99999999999999999999_1_1", 3.0),
        ("b", "p1.csv", 1, 1, "1_2_3", 3.0),
    ]
    got = {(r.file_name, r.row_no): r.problem
           for r in R.row_problems(spark.createDataFrame(rows, ROWS_SCHEMA)).where("run_name = 'a'").collect()}
    assert got == {("p1.csv", 2): "id_null", ("p1.csv", 3): "id_malformed", ("p1.csv", 4): "id_malformed",
                   ("p1.csv", 5): "gi_null", ("p1.csv", 6): "gi_nan", ("p2.csv", 1): "repeated",
                   ("p2.csv", 2): "id_malformed"}


def test_score_ranks_against_brute_force(spark):
    rnd = random.Random(3)
    rows = [("r%d" % (i % 2), "f.csv", i, 1, "1_1_1", rnd.choice([1.0, 2.0, 2.0, 3.5, None, float("nan")]))
            for i in range(60)]
    got = {(r.run_name, r.row_no): (r.rank, r.dense_rank)
           for r in R.score_ranks(spark.createDataFrame(rows, ROWS_SCHEMA)).collect()}
    expected = {}
    for run, _, row_no, _, _, gi in rows:
        if gi is None or gi != gi:
            continue
        same_run = [g for r2, _, _, _, _, g in rows if r2 == run and g is not None and g == g]
        expected[(run, row_no)] = (1 + sum(g > gi for g in same_run), 1 + len({g for g in same_run if g > gi}))
    assert got == expected


def union_find_regions(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c in cells:
        for d in cells:
            if c != d and all(abs(a - b) <= 1 for a, b in zip(c, d)):
                ra, rb = find(c), find(d)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: min(g) for g in groups.values() for c in g}


@pytest.mark.parametrize("seed", [11, 12])
def test_regions_match_union_find(spark, seed):
    rnd = random.Random(seed)
    cells = {(rnd.randrange(-3, 6), rnd.randrange(0, 6), rnd.randrange(0, 25)) for _ in range(70)}
    df = spark.createDataFrame(sorted(cells), "ix long, iy long, it long")
    got = {tuple(map(int, r.id.split("_"))): tuple(map(int, r.region.split("_"))) for r in regions(df).collect()}
    assert got == union_find_regions(cells)


def test_settings_check_reasons(spark):
    rows = [(1, "ok", 0.01, 0.01, 120, 15000), (2, "zero", 0.0, 0.01, 120, 1), (3, "neg", 0.01, 0.01, -5, 1),
            (4, "nan", 0.01, float("nan"), 5, 1), (5, "no k", 0.01, 0.01, 5, None)]
    df = spark.createDataFrame(rows, "setting_id long, label string, step_x double, step_y double, "
                                     "step_minutes long, top_k long")
    got = {r.setting_id: (r.valid, r.reason) for r in R.settings_check(df).collect()}
    assert got == {1: (True, None), 2: (False, "step_x"), 3: (False, "step_minutes"), 4: (False, "step_y"),
                   5: (False, "top_k")}


def test_long_chain_across_many_blocks_is_one_region(spark):
    chain = [(i, i // 2, 3 * i) for i in range(0, 60)] + [(i, i // 2, 3 * i + 1) for i in range(0, 60)]
    chain += [(100, 100, 100), (-40, 7, 2)]
    df = spark.createDataFrame(chain, "ix long, iy long, it long")
    got = {tuple(map(int, r.id.split("_"))): tuple(map(int, r.region.split("_"))) for r in regions(df).collect()}
    assert got == union_find_regions(set(chain))
    assert len(set(got.values())) == len(set(union_find_regions(set(chain)).values()))


def test_regions_and_summary_of_the_top_list(spark, sf001):
    from hotgrid.plans.report_queries import hotspot_region_summary, hotspot_regions, top_hotspots

    top = {tuple(map(int, r.id.split("_"))): r.gi for r in top_hotspots(spark, sf001).collect()}
    parent = {c: c for c in top}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c in top:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dt in (-1, 0, 1):
                    d = (c[0] + dx, c[1] + dy, c[2] + dt)
                    if d != c and d in top:
                        a, b = find(c), find(d)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    groups = {}
    for c in top:
        groups.setdefault(find(c), []).append(c)
    want = {c: min(g) for g in groups.values() for c in g}
    got = {tuple(map(int, r.id.split("_"))): tuple(map(int, r.region.split("_")))
           for r in hotspot_regions(spark, sf001).collect()}
    assert got == want
    summary = {tuple(map(int, r.region.split("_"))): r for r in hotspot_region_summary(spark, sf001).collect()}
    assert summary.keys() == {min(g) for g in groups.values()}
    for g in groups.values():
        s = summary[min(g)]
        peak = min(g, key=lambda c: (-top[c], c))
        assert s.n_cells == len(g)
        assert s.max_gi == pytest.approx(top[peak], rel=1e-12)
        assert s.peak_id == "_".join(map(str, peak))
        assert (s.ix_min, s.ix_max) == (min(c[0] for c in g), max(c[0] for c in g))
        assert (s.it_min, s.it_max) == (min(c[2] for c in g), max(c[2] for c in g))


def test_numeric_run_names_stay_text(spark, tmp_path):
    from hotgrid.plans.jobs import heat_map_job
    from hotgrid.sources.results import read_result_dirs, write_result_dirs

    rows = spark.createDataFrame(
        [("007", "p", 1, "1_2_3", 1.5), ("008", "p", 1, "1_2_4", 2.5)],
        "run_name string, file_name string, row_no long, id string, gi double")
    write_result_dirs(rows, str(tmp_path / "runs"))
    read = read_result_dirs(spark, str(tmp_path / "runs")).selectExpr("*", "1L as setting_id")
    settings = spark.createDataFrame(
        [(1, "default", 0.01, 0.01, 120, 10)],
        "setting_id long, label string, step_x double, step_y double, step_minutes long, top_k long")
    heat = heat_map_job(read, settings, str(tmp_path / "heat"))
    assert sorted((r.run_name, r.ix, r.iy) for r in heat.collect()) == [("007", 1, 2), ("008", 1, 2)]


def test_no_task_gets_all_cells_of_a_setting(spark, sf0001):
    plan = multi_setting_hotspots(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert not re.search(r"hashpartitioning\(setting_id#\w+, \d+\)", plan)
