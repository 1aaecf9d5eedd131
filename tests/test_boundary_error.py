import random

import pytest

from boundshift.plans import boundary_error

FEATURE = "file_name string, region string, layer string, vintage int, zone_id int, geom array<array<array<array<double>>>>"


def box(x0, y0, x1, y1):
    return [[[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]]


def inside(b, x, y):
    return b[0] <= x < b[2] and b[1] <= y < b[3]


def test_every_position_equals_a_plain_count(spark):
    old = {1: (0.0, 0.0, 3000.0, 4000.0), 2: (3000.0, 0.0, 6000.0, 4000.0)}
    new = {7: (0.0, 0.0, 6000.0, 1700.0), 8: (0.0, 1700.0, 6000.0, 4000.0)}
    features = [("r/hist_1965.geojson", "r", "hist", 1965, i, box(*b)) for i, b in old.items()]
    features += [("r/hist_1990.geojson", "r", "hist", 1990, i, box(*b)) for i, b in old.items()]
    features += [("r/current_west.geojson", "r", "current_west", None, i, box(*b)) for i, b in new.items()]
    dice = random.Random(1)
    points = [(i, dice.uniform(-600, 6600), dice.uniform(-600, 4600), dice.randrange(9)) for i in range(3000)]
    got = boundary_error.positioned_crosswalk(
        spark.createDataFrame(points, "point_id long, x double, y double, persons long"), spark.createDataFrame(features, FEATURE))
    rows = {(r.vintage, r.position, r.source_id, r.target_id): (r.population, r.fraction) for r in got.collect()}
    expected = {}
    for name, (dx, dy) in boundary_error.POSITIONS.items():
        for s, a in old.items():
            own = [(x, y, n) for _, x, y, n in points if inside(a, x - dx, y - dy)]
            for t, b in new.items():
                both = sum(n for x, y, n in own if inside(b, x, y))
                expected[1965, name, s, t] = (both, pytest.approx(both / sum(n for *_, n in own)))
    assert rows == expected


def test_ranges_over_positions(spark):
    rows = [
        (1, "a", "in place", 50.0), (1, "a", "east", 40.0), (1, "a", "west", 60.0), (1, "b", "east", 7.0), (1, "c", "in place", None), (1, "c", "west", 3.0), (1, "c", "east", 4.0),
        (2, "a", "north", 5.0), (2, "a", "south", 6.0), (3, "a", "in place", 9.0),
    ]
    shares = spark.createDataFrame([("r", 1965, *r) for r in rows], "region string, period int, target_id int, category string, position string, share double")
    got = {(r.target_id, r.category): (r.share, r.low, r.high) for r in boundary_error.share_ranges(shares).collect()}
    assert got == {(1, "a"): (50.0, 40.0, 60.0), (1, "b"): (0.0, 0.0, 7.0), (1, "c"): (None, 3.0, 4.0), (2, "a"): (None, 5.0, 6.0), (3, "a"): (9.0, 9.0, 9.0)}
