import pytest

from boundshift.plans import growth


def test_weights_follow_reported_voters(spark):
    # Made-up points: (people, zone of 1976, zone of 1980, current zone), the same in both current layers.
    points = [(10, 1, 1, 7), (30, 1, 2, 7), (20, 2, 2, 8), (5, 2, None, 8), (0, 3, 3, 7), (4, 1, 1, None)]
    rows = []
    for i, (n, old, new, target) in enumerate(points):
        layers = [("hist", 1976, old), ("hist", 1980, new), ("current", None, target), ("current_west", None, target)]
        rows += [(i, "r", n, layer, vintage, zone) for layer, vintage, zone in layers if zone]
    located = spark.createDataFrame(rows, "point_id long, region string, persons long, layer string, vintage int, zone_id int")
    totals = [(1980, 1, "second", 0), (1983, 1, "second", 28), (1987, 1, "second", 99), (1980, 2, "first", 9), (1980, 3, "second", 50), (1976, 1, "second", 1)]
    totals = spark.createDataFrame([("r", *t) for t in totals], "region string, period int, source_id int, ballot string, eligible long")
    got = {(r.vintage, r.source_id, r.target_id): (r.population, r.fraction) for r in growth.growth_crosswalk(located, totals).collect()}
    # Zone 1 of 1980 reports 28 voters in 1983 for 14 people, so its points count double in 1976.
    assert got == {
        (1980, 1, 7): (10, pytest.approx(10 / 14)), (1980, 2, 7): (30, pytest.approx(0.6)), (1980, 2, 8): (20, pytest.approx(0.4)),
        (1976, 1, 7): (40, pytest.approx(50 / 58)), (1976, 2, 8): (25, pytest.approx(1.0)),
    }


def test_zones_of_a_cell_move_as_one_row(spark):
    # Made-up points: two share all their zones, a third lies in another current zone, a fourth in no historical one.
    rows = [(n, [("r", "hist", v, n // 9 + 1) for v in (1980, 1976, 1990) if n < 20] + [("r", "current", None, 7), ("r", "current_west", None, n // 9 + 3)]) for n in (4, 5, 9, 20)]
    placed = spark.createDataFrame(rows, "persons long, zones array<struct<region string, layer string, vintage int, zone_id int>>")
    cells = growth.zone_cells(placed)
    assert cells._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.persons, r.vintage, r.source_id, r.target_id) for r in cells.collect()) == [
        (9, [1976, 1980, 1990], [1, 1, 1], [3, 3, 7]), (9, [1976, 1980, 1990], [2, 2, 2], [4, 4, 7])]
