"""Approximate queries stay within their stated error against exact answers."""

import bisect

from pyspark.sql import functions as F

from hotgrid.plans import report_queries as R


def test_estimated_distinct_vessels_per_cell(spark, sf001):
    est = R.approx_cell_object_counts(spark, sf001)
    exact = R.cell_object_counts(spark, sf001).select("ix", "iy", "it", "n_objects")
    joined = est.join(exact, ["ix", "iy", "it"], "full")
    allowed = F.greatest(F.col("n_objects") * 0.05, F.when(F.col("n_objects") < 20, F.lit(1.0)).otherwise(F.lit(0.0)))
    bad = joined.where(
        F.col("n_objects_est").isNull() | F.col("n_objects").isNull()
        | (F.abs(F.col("n_objects_est") - F.col("n_objects")) > allowed)
    )
    assert bad.count() == 0


def test_cell_value_quantiles_rank_error(spark, sf001):
    xs = sorted(r.xi for r in R.cell_weights(spark, sf001).collect())
    m = len(xs)
    got = R.approx_weight_quantiles(spark, sf001).collect()
    assert sorted(r.p for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        lo, hi = bisect.bisect_left(xs, r.xi_q), bisect.bisect_right(xs, r.xi_q)
        assert lo - 0.01 * m <= r.p * m <= hi + 0.01 * m


def test_sampled_top_is_a_ranked_list_of_scored_cells(spark, sf001):
    got = R.approx_top_hotspots_sampled(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(round(a.gi, 6) >= round(b.gi, 6) for a, b in zip(got, got[1:]))
    full = {r.id for r in R.top_hotspots(spark, sf001).collect()}
    overlap = len(full & {r.id for r in got}) / len(got)
    assert overlap > 0.5
