from pyspark.sql import functions as F

from boundshift.functions import geo
from boundshift.operators import spatial


def test_projection_origin_and_known_point(spark):
    df = spark.createDataFrame([(9.0, 0.0), (-5.656706023, 42.871532328)], "lon double, lat double")
    rows = df.select(geo.utm32_xy(F.col("lon"), F.col("lat")).alias("xy")).collect()
    assert abs(rows[0]["xy"][0] - 500000.0) < 1e-6 and abs(rows[0]["xy"][1]) < 1e-6
    # a corner that the test regions store both as lon/lat and as UTM metres
    assert abs(rows[1]["xy"][0] + 698000.0) < 1e-3 and abs(rows[1]["xy"][1] - 4852000.0) < 1e-3


def _features(spark, rows):
    """Made-up square zones in UTM metres: (file, zone_id, geometry)."""
    return spark.createDataFrame(
        [(f, f.split("/")[0], "hist", 1990, z, g) for f, z, g in rows],
        "file_name string, region string, layer string, vintage int, zone_id int, "
        "geom array<array<array<array<double>>>>",
    )


def _square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


def test_area_with_hole(spark):
    geom = [[_square(0.0, 0.0, 100.0), _square(10.0, 10.0, 20.0)[::-1]], [_square(200.0, 0.0, 10.0)]]
    df = spark.createDataFrame([(geom,)], "g array<array<array<array<double>>>>")
    assert abs(df.select(geo.polygon_area(F.col("g"))).first()[0] - (10000 - 400 + 100)) < 1e-9


def test_locate_matches_brute_force(spark):
    ring = [[0.0, 0.0], [3000.0, 0.0], [3000.0, 3000.0], [1500.0, 1200.0], [0.0, 3000.0], [0.0, 0.0]]
    hole = _square(500.0, 500.0, 400.0)
    feats = _features(
        spark,
        [
            ("r/hist_1990.geojson", 1, [[ring, hole]]),
            ("r/hist_1990.geojson", 2, [[_square(3000.0, 0.0, 2500.0)], [_square(6000.0, 6000.0, 700.0)]]),
        ],
    )
    pts = [(i, 37.0 * i % 6900 + 0.3, 53.0 * i % 6900 + 0.7) for i in range(2000)]
    points = spark.createDataFrame(pts, "point_id long, x double, y double")
    got = {(r["point_id"], r["zone_id"]) for r in spatial.locate(points, feats, cell=700.0).collect()}

    def inside(px, py, rings):
        c = False
        for r in rings:
            for (x1, y1), (x2, y2) in zip(r, r[1:]):
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    c = not c
        return c

    want = set()
    for pid, x, y in pts:
        if inside(x, y, [ring, hole]):
            want.add((pid, 1))
        elif inside(x, y, [_square(3000.0, 0.0, 2500.0)]) or inside(x, y, [_square(6000.0, 6000.0, 700.0)]):
            want.add((pid, 2))
    assert got == want


def test_points_stay_one_row_with_all_their_zones(spark):
    # Made-up layers: two overlapping zones in one, the reverse order of ids in the other, and a zone far away.
    feats = _features(
        spark,
        [
            ("r/hist_1990.geojson", 2, [[_square(0.0, 0.0, 900.0)]]),
            ("r/hist_1990.geojson", 1, [[_square(300.0, 0.0, 2500.0)]]),
            ("r/hist_1994.geojson", 7, [[_square(-5000.0, -5000.0, 12000.0)]]),
            ("s/hist_1990.geojson", 9, [[_square(90000.0, 0.0, 100.0)]]),
        ],
    )
    points = spark.createDataFrame([(i, 7.0 * i + 0.5, 11.0) for i in range(200)], "point_id long, x double, y double")
    default = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # a cell's zones and points come in many batches
    try:
        rows = spatial.with_zones(points, feats).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", default)
    got = {r["point_id"]: [z["zone_id"] for z in r["zones"]] for r in rows}
    assert len(rows) == 200
    assert got == {i: ([2] if x < 300 else [1]) + [7] for i, x in ((i, 7.0 * i + 0.5) for i in range(200))}


def test_points_that_share_their_zones_are_summed(spark):
    # Made-up layers: two overlapping zones in one, another zone over all of them, and points outside every zone.
    feats = _features(
        spark,
        [
            ("r/hist_1990.geojson", 2, [[_square(0.0, 0.0, 900.0)]]),
            ("r/hist_1990.geojson", 1, [[_square(300.0, 0.0, 2500.0)]]),
            ("r/hist_1994.geojson", 7, [[_square(-5000.0, -5000.0, 6500.0)]]),
        ],
    )
    points = spark.createDataFrame([(7.0 * i - 6000.5, 11.0, i) for i in range(1400)], "x double, y double, persons long")
    rows = spatial.summed_by_zones(points, spatial.zone_cells(feats)).collect()
    got, want = {}, {}
    for r in rows:
        zones = tuple(z["zone_id"] for z in r["zones"])
        got[zones] = tuple(a + b for a, b in zip(got.get(zones, (0, 0)), (r["points"], r["persons"])))
    for r in spatial.with_zones(points, feats).where(F.size("zones") > 0).collect():
        zones = tuple(z["zone_id"] for z in r["zones"])
        want[zones] = tuple(a + b for a, b in zip(want.get(zones, (0, 0)), (1, r["persons"])))
    assert got == want and set(got) == {(7,), (2, 7), (1, 7), (1,)}
    assert len(rows) < 20
