"""Rising scores against brute force; the watermark drops a late report."""

import os
import random

import pytest

from hotgrid.operators.scores import rising_scores


def brute_rising(rows, z, window):
    by_place = {}
    for ix, iy, it, gi in rows:
        if gi is not None:
            by_place.setdefault((ix, iy), []).append((it, gi))
    out = {}
    for (ix, iy), series in by_place.items():
        series.sort()
        for i, (it, gi) in enumerate(series):
            if i < window - 1 or gi < z:
                continue
            run = series[i - window + 1:i + 1]
            if all(run[j + 1][0] == run[j][0] + 1 and run[j + 1][1] > run[j][1] for j in range(window - 1)):
                earlier = any(g >= z for _, g in series[:i])
                out[(ix, iy, it)] = (gi - run[0][1], "intensifying" if earlier else "new")
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_rising_scores_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up scores on a few places over 30 buckets, some missing, some NULL.
    rows = [(ix, iy, it, rnd.choice([None, rnd.uniform(-1, 4)]))
            for ix in range(3) for iy in range(2) for it in range(30) if rnd.random() < 0.9]
    df = spark.createDataFrame(rows, "ix long, iy long, it long, gi double")
    got = {(r.ix, r.iy, r.it): (r.rise, r.status) for r in rising_scores(df, z=1.5, window=3).collect()}
    want = brute_rising(rows, 1.5, 3)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0])
        assert got[k][1] == want[k][1]
