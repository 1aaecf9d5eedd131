"""Written outputs of the jobs, and a crosswalk worked out in plain Python."""

import collections
import csv
import glob
import json
import math
import re
import tempfile

import pytest
from boundshift.plans import geometry, incremental, jobs
from boundshift.plans.restatement import PUBLISHED_COLUMNS
from boundshift.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.select(*PUBLISHED_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def published(spark, small_dir):
    return _rows(jobs.publish(spark, small_dir))


def test_published_files(spark, small_dir, published):
    run = jobs.run_publish(spark, small_dir, tempfile.mkdtemp(prefix="publish-"))
    lines = []
    for part in sorted(glob.glob(f"{run}/published_csv/part-*.csv")):
        with open(part, encoding="utf-8", newline="") as file:
            lines += list(csv.DictReader(file))
    order = [(r["region"], int(r["period"]), int(r["target_id"]), -int(r["votes"]), r["category"]) for r in lines]
    assert order == sorted(order) and len(lines) == len(published)
    assert {r["source_ids"] for r in lines if r["period"] == "2021"} >= {"NA"}
    assert glob.glob(f"{run}/published/period=1949/part-*.parquet")


@pytest.mark.parametrize("job", [jobs.restate_history, jobs.merge_official_period, incremental.incremental_publish])
def test_other_ways_to_the_published_table(spark, small_dir, published, job):
    assert _rows(job(spark, small_dir)) == published


def project(lon, lat):
    """UTM 32N by the third-order Krueger series."""
    n = 1 / (2 * 298.257223563 - 1)
    radius = 6378137 / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    series = (n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 13 * n**2 / 48 - 3 * n**3 / 5, 61 * n**3 / 240)
    phi, lam, c = math.radians(lat), math.radians(lon - 9), 2 * math.sqrt(n) / (1 + n)
    t = math.sinh(math.atanh(math.sin(phi)) - c * math.atanh(c * math.sin(phi)))
    xi, eta = math.atan2(t, math.cos(lam)), math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    x = eta + sum(a * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, a in enumerate(series, 1))
    y = xi + sum(a * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, a in enumerate(series, 1))
    return 500000 + 0.9996 * radius * x, 0.9996 * radius * y


def inside(edges, x, y):
    return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for x1, y1, x2, y2 in edges) % 2 == 1


def test_crosswalk_equals_plain_python(spark, small_dir):
    layers = collections.defaultdict(dict)
    for row in read_table(spark, small_dir, "boundary_features").distinct().collect():
        feature = json.loads(row.feature)
        if feature["geometry"] is None:
            continue
        polygons = feature["geometry"]["coordinates"]
        rings = [r for p in (polygons if feature["geometry"]["type"] == "MultiPolygon" else [polygons]) for r in p]
        rings = [[project(*v[:2]) if row.crs == "EPSG:4326" else tuple(v[:2]) for v in r] for r in rings]
        edges = [(*a, *b) for r in rings for a, b in zip(r, r[1:])]
        zone = int(feature["properties"].get("id", feature["properties"].get("wkr_id")))
        layers[row.file_name].setdefault(zone, []).extend(edges)
    boxes = {f: [(z, min(e[0] for e in es), max(e[0] for e in es), min(e[1] for e in es), max(e[1] for e in es), es) for z, es in sorted(zones.items())] for f, zones in layers.items()}
    pairs, sources = collections.Counter(), collections.Counter()
    for p in {r.point_id: r for r in read_table(spark, small_dir, "census_points").collect()}.values():
        at = {f: next((z for z, x0, x1, y0, y1, es in zones if x0 <= p.x <= x1 and y0 <= p.y <= y1 and inside(es, p.x, p.y)), None) for f, zones in boxes.items()}
        for file, zone in at.items():
            if zone is not None and (vintage := re.search(r"hist_(\d+)", file)):
                region, year = file.split("/")[0], int(vintage[1])
                target = at.get(f"{region}/{'current_west' if year <= 1989 else 'current'}.geojson")
                sources[region, year, zone] += p.population or 0
                if target is not None:
                    pairs[region, year, zone, target] += p.population or 0
    expected = {k: (v, round(v / sources[k[:3]], 9)) for k, v in pairs.items() if v}
    got = {tuple(r[:4]): (r.population, round(r.fraction, 9)) for r in jobs.build_crosswalk(spark, small_dir).collect()}
    assert got == expected
