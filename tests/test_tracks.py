"""Vessel tracks cut into chunks give the answers of whole tracks."""

import random

from hotgrid.operators.tracks import CHUNK_SECONDS, hours_per_place, implausible_points, in_chunks, with_track_neighbours

POINTS = "epoch_s long, object_id long, lon double, lat double"


def made_up_tracks():
    # Made-up vessels: one reports often, one seldom (with empty chunks between), one only once.
    draw = random.Random(5)
    rows = [(t, 1, 4.0 + t / 1e6, 52.0) for t in range(0, 3 * CHUNK_SECONDS, 300)]
    rows += [(t, 2, 4.5, 52.0 + draw.random() / 10) for t in range(100, 40 * CHUNK_SECONDS, 5 * CHUNK_SECONDS)]
    return rows + [(50, 3, 4.2, 52.2), rows[0], rows[0]]


def test_neighbours_across_chunks(spark):
    rows = made_up_tracks()
    got = with_track_neighbours(in_chunks(spark.createDataFrame(rows, POINTS)).distinct()).collect()
    want = {}
    for vessel in (1, 2, 3):
        track = sorted({(t, lon, lat) for t, v, lon, lat in rows if v == vessel})
        for before, here, after in zip([None, *track], track, [*track[1:], None]):
            want[vessel, here] = before, after
    assert {(r.object_id, (r.epoch_s, r.lon, r.lat)): (r.before and tuple(r.before), r.after and tuple(r.after))
            for r in got} == want


def test_only_lone_far_points_are_jumps(spark):
    border = CHUNK_SECONDS
    rows = [(border - 60, 1, 4.0, 52.0), (border, 1, 5.0, 52.0), (border + 60, 1, 4.0, 52.001),  # a stray fix
            (border + 120, 1, 4.9, 52.0),  # the last point of a track
            (0, 2, 4.0, 52.0), (0, 2, 4.5, 52.0), (0, 2, 5.0, 52.0),  # three places in one second
            (0, 3, 4.0, 52.0), (90_000, 3, 5.0, 52.0), (180_000, 3, 4.0, 52.0),  # far, but with time to get there
            (5, 3, 4.0, 91.0), (5, 3, 4.0, 91.0)]
    got = implausible_points(spark.createDataFrame(rows, POINTS)).collect()
    assert sorted(tuple(r) for r in got) == [
        (0, 2, 4.5, 52.0, "jump"), (5, 3, 4.0, 91.0, "range"), (border, 1, 5.0, 52.0, "jump"),
        (border + 60, 1, 4.0, 52.001, "jump")]


def test_hours_ignore_long_gaps_and_frequent_reports(spark):
    rows = [(0, 1, 4.005, 52.005), (0, 1, 4.001, 52.005), (1800, 1, 4.005, 52.005), (3600, 1, 4.015, 52.005),
            (3600 + 21_600, 1, 4.015, 52.005), (3600 + 21_600 + 21_601, 1, 4.005, 52.005), (9, 2, 4.005, 52.005)]
    got = hours_per_place(spark.createDataFrame(rows, POINTS)).collect()
    assert sorted((r.ix, r.iy, r.vessel_hours, r.n_vessels) for r in got) == [(401, 5201, 1.0, 1), (402, 5201, 6.0, 1)]
