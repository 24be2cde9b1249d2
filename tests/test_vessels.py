"""Positions, stops, harbours, routes and encounters equal a plain version, row by row."""

import math
import random

import pytest

from hotgrid.operators.density import density_by_zoom
from hotgrid.operators.encounters import nearest_vessels
from hotgrid.operators.harbours import stop_harbours
from hotgrid.operators.hubs import hub_places, moves_between_places
from hotgrid.operators.significance import significant_cells
from hotgrid.operators.stops import vessel_stops
from hotgrid.operators.tracks import positions_at_fixed_times
from hotgrid.operators.voyages import common_routes, traffic_between, voyages
from tests import plain_vessels as plain

POINTS = "epoch_s long, object_id long, lon double, lat double"
STOPS = "object_id long, start_s long, end_s long, lon double, lat double"


@pytest.fixture(scope="module")
def points():
    """Made-up vessels that sail between three ports, with gaps, stray fixes and repeated rows."""
    draw, rows = random.Random(3), []
    ports = [(4.001, 52.0), (4.06, 52.001), (4.03, 52.05)]
    for vessel in range(1, 8):
        t, at = draw.randrange(5_000), draw.choice(ports)
        while t < 6 * 86_400:
            for _ in range(draw.choice((3, 9, 15))):
                rows.append((t, vessel, at[0] + draw.gauss(0, 0.001), at[1] + draw.gauss(0, 0.001)))
                t += draw.choice((300, 600, 600, 1_111))
            t += draw.choice((0, 600, 4_000, 21_601))
            at = draw.choice(ports)
    rows += [(90_000, 1, 80.0, 10.0), (90_000, 2, 4.0, 95.0), (0, 8, 4.0, 52.0), *rows[:50]]
    return rows


@pytest.fixture(scope="module")
def positions(spark, points):
    return positions_at_fixed_times(spark.createDataFrame(points, POINTS)).cache()


def assert_close(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-6), key


def keyed(df, n):
    return {tuple(r)[:n]: tuple(r)[n:] for r in df.collect()}


def test_positions_and_stops(points, positions):
    where = plain.positions(points)
    assert_close(keyed(positions, 2), {(v, t): p for v, track in where.items() for t, p in track.items()})
    found = plain.stops(where)
    assert len(found) > 20
    assert_close(keyed(vessel_stops(positions), 2), {s[:2]: s[2:] for s in found})


@pytest.mark.parametrize("centre,width", [((4.0, 52.0), 1), ((180.0, 0.0), 1), ((10.0, 89.97), 900)])
def test_harbours_of_any_shape(spark, centre, width):
    # Made-up stops: dense quays in a row, thin ones between them; at the date line and near the pole, too.
    draw, found = random.Random(8), []
    for i in range(450):
        quay, spread = draw.choice(((0, 0.002), (0.012, 0.003), (0.04, 0.001), (0.02, 0.02)))
        lon, lat = centre[0] + width * (quay + draw.gauss(0, spread)), min(centre[1] + draw.gauss(0, spread), 90.0)
        found.append((i % 7, i * 3_600, i * 3_600 + 3_600, (lon + 180) % 360 - 180, lat))
    got = keyed(stop_harbours(spark.createDataFrame(found, STOPS)), 2)
    want = plain.harbours(found)
    assert len({home for _, home in want.values()}) > 2
    assert {key: row[3:] for key, row in got.items()} == want


def test_cells_just_within_and_beyond_the_radius(spark):
    # Two full quays 500 m apart at their nearest berths, give or take two centimetres.
    metre = 1 / (6_371_000 * math.pi / 180)
    for gap, harbours in ((499.98, 1), (500.02, 2)):
        south = [(1, i, i, 4.0 + i * 1e-5, 52.0 - i * 10 * metre) for i in range(12)]
        north = [(2, i, i, 4.0 - i * 1e-5, 52.0 + (gap + i * 10) * metre) for i in range(12)]
        found = south + north
        got = keyed(stop_harbours(spark.createDataFrame(found, STOPS)), 2)
        assert {key: row[3:] for key, row in got.items()} == plain.harbours(found)
        assert len({row[4] for row in got.values()}) == harbours


def test_voyages_and_routes(spark):
    # Made-up calls: two vessels on one long line, one on a part of it, one that never sails.
    line = [f"h{i * i % 7}" for i in range(30)]
    calls = {1: line, 2: ["x", *line[4:]], 3: line[10:14], 4: ["h0"]}
    rows = [(v, 7_200 * i, 7_200 * i + 3_600 + v, h) for v, way in calls.items() for i, h in enumerate(way)]
    stops = spark.createDataFrame([*rows, (1, 100, 200, None)], "object_id long, start_s long, end_s long, harbour string")
    stays = {v: [(h, start, end) for vessel, start, end, h in rows if vessel == v] for v in calls}
    assert_close(keyed(traffic_between(voyages(stops)), 2), plain.traffic(stays))
    assert keyed(common_routes(stops), 1) == {(r,): row for r, row in plain.routes(stays).items()}
    assert common_routes(stops.where("false")).count() == 0


def test_nearest_vessels_near_and_far(spark):
    draw = random.Random(4)
    places = {v: (4 + draw.gauss(0, 0.001 * 9 ** (v % 6)), min(52 + draw.gauss(0, 0.001 * 6 ** (v % 6)), 90.0)) for v in range(40)}
    places |= {50: places[3], 51: places[3], 52: (-179.99, 0.0), 53: (179.99, 0.0), 54: (0.0, 90.0), 55: (-120.0, -89.0)}
    where = {v: {600: p, 1_200: p} for v, p in places.items()} | {60: {1_800: (1.0, 2.0)}}
    rows = [(t, v, *p) for v, track in where.items() for t, p in track.items()]
    got = nearest_vessels(spark.createDataFrame(rows, POINTS))
    assert {(r.object_id, r.epoch_s): (r.distance_m, r.other_id) for r in got.collect()} == plain.nearest(where)


def test_nearest_vessels_in_a_crowded_harbour(spark):
    # Made-up berths: 160 rows 5 m apart, each of 250 vessels 2 m apart. Comparing all of them takes 1.6 billion pairs.
    metre = 1 / (6_371_000 * math.pi / 180)
    rows = [(600, 250 * y + x, 2 * x * metre, 5 * y * metre) for y in range(160) for x in range(250)]
    got = nearest_vessels(spark.createDataFrame(rows, POINTS)).collect()
    assert len(got) == len(rows)
    assert all((r.other_id, r.distance_m) == (r.object_id + (-1 if r.object_id % 250 else 1), 2) for r in got)


def test_density_at_every_zoom_level(spark):
    draw = random.Random(2)
    rows = [(0, draw.randrange(5), draw.choice((0.0, 4.0, -4.0, 180.0)) + draw.gauss(0, 0.05), draw.gauss(0, 0.4))
            for _ in range(400)] + [(0, 1, 0.0, 0.0), (0, 1, -900.0, 91.0)]
    assert keyed(density_by_zoom(spark.createDataFrame(rows, POINTS)), 3) == plain.zoom_levels(rows)


def test_hubs(points, positions):
    where = plain.positions(points)
    got = hub_places(moves_between_places(positions, vessel_stops(positions))).collect()
    want = plain.hubs(where, plain.stops(where))
    assert {(r.ix, r.iy): (r.moves_in, r.moves_out) for r in got} == {p: row[:2] for p, row in want.items()}
    assert all(r.score == pytest.approx(want[r.ix, r.iy][2], rel=1e-3) for r in got)


def test_stops_and_moves_share_a_shuffle(spark, positions, tmp_path):
    positions.write.parquet(str(tmp_path / "positions"))
    stored = spark.read.parquet(str(tmp_path / "positions"))
    moves = moves_between_places(stored, vessel_stops(stored))
    assert moves.collect()
    final = moves._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1 and "ReusedExchange" in final


def test_significant_cells(spark):
    draw = random.Random(6)
    scores = [round(draw.gauss(0, 1) + (3 if i % 9 == 0 else 0), 2) for i in range(3_000)] + [None] * 5
    table = spark.createDataFrame([(i, 0, 0, g) for i, g in enumerate(scores)], "ix long, iy long, it long, gi double")
    ranked = sorted((g for g in scores if g is not None), reverse=True)
    for q in (0.001, 0.05, 0.1):
        passing = [g for i, g in enumerate(ranked, 1) if math.erfc(g / math.sqrt(2)) / 2 <= q * i / len(ranked)]
        want = [i for i, g in enumerate(scores) if g is not None and g >= min(passing)]
        assert sorted(r.ix for r in significant_cells(table, q).collect()) == want
    assert significant_cells(table.where("gi < 1.7")).count() == 0
    assert significant_cells(table.where("false")).count() == 0
