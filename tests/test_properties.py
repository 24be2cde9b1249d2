"""Properties of the scoring and checks of the physical plans."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.grid import GridSpec
from hotgrid.plans.scoring import score_points

SCHEMA = "epoch_s long, object_id long, lon double, lat double"
GRID = GridSpec(1.0, 1.0, 1)


def random_points(seed, n=40):
    rnd = random.Random(seed)
    return [(rnd.randrange(0, 400), rnd.randrange(1, 5), rnd.uniform(-3, 4), rnd.uniform(-2, 5)) for _ in range(n)]


def scores(spark, rows, grid=GRID):
    sc = score_points(spark.createDataFrame(rows, SCHEMA), grid)
    return {(r.ix, r.iy, r.it): (r.k, r.sumxi, r.gi) for r in sc.scores.collect()}, sc


def brute_force(rows, grid=GRID):
    """Dense model: visit every cell of the box and gather its neighbours."""
    import math

    t0 = min(r[0] for r in rows)
    cells = {}
    for e, _, lon, lat in rows:
        it = (e - t0) // (60 * grid.step_minutes)
        u, v = lon / grid.step_x, lat / grid.step_y
        key = (math.ceil(u), math.ceil(v), it)
        cells[key] = cells.get(key, 0.0) + math.sqrt(it * it + u * u + v * v)
    lo = [min(c[i] for c in cells) for i in range(3)]
    hi = [max(c[i] for c in cells) for i in range(3)]
    n = float((hi[0] - lo[0]) * (hi[1] - lo[1]) * (hi[2] - lo[2]))
    sum_x = sum(cells.values())
    sum_x2 = sum(x * x for x in cells.values())
    mean = sum_x / n if n else None
    var = sum_x2 / n - mean * mean if mean is not None else None
    sd = math.sqrt(var) if var is not None and var >= 0 else None
    out = {}
    for c in itertools.product(*[range(lo[i], hi[i] + 1) for i in range(3)]):
        nbrs = [d for d in itertools.product(*[range(c[i] - 1, c[i] + 2) for i in range(3)])
                if d != c and all(lo[i] <= d[i] <= hi[i] for i in range(3))]
        if not any(d in cells for d in nbrs):
            continue
        k = len(nbrs)
        s = sum(cells.get(d, 0.0) for d in nbrs)
        gi = None
        if n > 1 and sd and k < n:
            gi = (s - mean * k) / (sd * math.sqrt((n * k - k * k) / (n - 1)))
        out[c] = (k, s, gi)
    return out


def same(a, b):
    assert a.keys() == b.keys()
    for key in a:
        ka, sa, ga = a[key]
        kb, sb, gb = b[key]
        assert ka == kb
        assert sa == pytest.approx(sb)
        assert (ga is None) == (gb is None)
        if ga is not None:
            assert ga == pytest.approx(gb, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_dense_brute_force(spark, seed):
    rows = random_points(seed)
    got, _ = scores(spark, rows)
    same(got, brute_force(rows))


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = random_points(4)
    a, _ = scores(spark, rows)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7)
    sc = score_points(shuffled, GRID)
    b = {(r.ix, r.iy, r.it): (r.k, r.sumxi, r.gi) for r in sc.scores.collect()}
    same(a, b)


def test_duplicating_every_point_leaves_scores_unchanged(spark):
    rows = random_points(5)
    a, _ = scores(spark, rows)
    b, _ = scores(spark, rows + rows)
    for key in a:
        assert (a[key][2] is None) == (b[key][2] is None)
        if a[key][2] is not None:
            assert a[key][2] == pytest.approx(b[key][2])


def test_constant_time_shift_leaves_scores_unchanged(spark):
    rows = random_points(6)
    a, _ = scores(spark, rows)
    b, _ = scores(spark, [(e + 86_400 * 3 + 17, o, x, y) for e, o, x, y in rows])
    same(a, b)


def test_neighbour_sums_law(spark):
    rows = random_points(7)
    got, sc = scores(spark, rows)
    from hotgrid.functions.grid import neighbour_count

    st = sc.stats
    b = [F.lit(st[c]) for c in ("ix_min", "ix_max", "iy_min", "iy_max", "it_min", "it_max")]
    occupied = sc.cells.withColumn("k", neighbour_count("ix", "iy", "it", *b))
    lhs = sum(v[1] for v in got.values())
    rhs = occupied.agg(F.sum(F.col("xi") * F.col("k"))).first()[0]
    assert lhs == pytest.approx(rhs)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf0001):
    from hotgrid.plans.report_queries import top_hotspots

    text = plan_text(top_hotspots(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SortMergeJoin"):
        assert bad not in text


def test_area_filter_reaches_the_scan(spark, sf0001):
    from hotgrid.operators.grid import points_of
    from hotgrid.sources.tables import position_reports

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = points_of(position_reports(spark, sf0001).where(
            F.col("lon").between(4.2, 4.9) & (F.col("epoch_s") >= 1772928000)
        ))
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text[text.index("PushedFilters: ["):].split("]")[0]
    for f in ("IsNotNull(lon)", "IsNotNull(lat)", "GreaterThanOrEqual(lon,4.2)", "LessThanOrEqual(lon,4.9)",
              "GreaterThanOrEqual(epoch_s,1772928000)"):
        assert f in pushed


def test_cell_scan_reads_only_needed_columns(spark, sf0001):
    from hotgrid.plans.report_queries import cell_weights

    text = plan_text(cell_weights(spark, sf0001))
    assert "ReadSchema: struct<epoch_s:bigint,lon:double,lat:double>" in text


def test_long_lists_are_numbered_by_a_distributed_sort(spark, monkeypatch):
    from hotgrid.operators import scores as S

    rows = random_points(8, n=60)
    sc = score_points(spark.createDataFrame(rows, SCHEMA), GRID)
    short = [(r["rank"], r["ix"], r["iy"], r["it"]) for r in S.top_ranked(sc.scores, 50).collect()]
    monkeypatch.setattr(S, "TAKE_ORDERED_MAX", 10)
    long = [(r["rank"], r["ix"], r["iy"], r["it"]) for r in S.top_ranked(sc.scores.repartition(5), 50).collect()]
    assert sorted(long) == sorted(short)
