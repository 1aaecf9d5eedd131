"""Geometry as column arithmetic: projection, areas and the crossing test.

Geometries are ``array<array<array<array<double>>>>``: parts, rings (ring 0
is the outer ring, the rest are holes), vertices, and ``[x, y]``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM zone 32N projection (EPSG:25832).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM32_CENTRAL_MERIDIAN = 9.0
UTM_FALSE_EASTING = 500000.0


def _kruger_coefficients(f: float) -> tuple[float, list[float], float]:
    """Rectifying radius A, the six alpha series coefficients and the
    eccentricity of the Krüger series for the forward projection (Karney 2011,
    eq. 14 and 35)."""
    n = f / (2 - f)
    a_rect = WGS84_A / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    alpha = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288 + 7891 * n**6 / 37800,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
        49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
        34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
        212378941 * n**6 / 319334400,
    ]
    ecc = math.sqrt(f * (2 - f))
    return a_rect, alpha, ecc


_A_RECT, _ALPHA, _ECC = _kruger_coefficients(WGS84_F)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside higher-order functions Spark does not share repeated
    subexpressions, so intermediate results are bound through a one-element
    ``transform`` instead of being rebuilt at every reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def utm32_xy(lon: Column, lat: Column) -> Column:
    """``[easting, northing]`` in UTM 32N for WGS84 longitude and latitude in degrees.

    Exact transverse Mercator through the conformal latitude and a sixth-order
    Krüger series (Karney 2011); accurate to well under a millimetre within
    thousands of kilometres of the central meridian.
    """
    start = F.struct(
        F.tan(F.radians(lat)).alias("tau"),
        F.radians(lon - F.lit(UTM32_CENTRAL_MERIDIAN)).alias("lam"),
    )

    def conformal(s: Column) -> Column:
        tau = s["tau"]
        sigma = F.sinh(F.lit(_ECC) * F.atanh(F.lit(_ECC) * tau / F.sqrt(1 + tau * tau)))
        return let(
            F.struct(tau.alias("tau"), sigma.alias("sigma"), s["lam"].alias("lam")),
            lambda t: let(
                F.struct(
                    (t["tau"] * F.sqrt(1 + t["sigma"] * t["sigma"]) - t["sigma"] * F.sqrt(1 + t["tau"] * t["tau"])).alias("tc"),
                    F.cos(t["lam"]).alias("cl"),
                    F.sin(t["lam"]).alias("sl"),
                ),
                lambda u: let(
                    F.struct(
                        F.atan2(u["tc"], u["cl"]).alias("xi"),
                        F.asinh(u["sl"] / F.sqrt(u["tc"] * u["tc"] + u["cl"] * u["cl"])).alias("eta"),
                    ),
                    series,
                ),
            ),
        )

    def series(w: Column) -> Column:
        xi, eta = w["xi"], w["eta"]
        for j, a in enumerate(_ALPHA, start=1):
            xi = xi + F.lit(a) * F.sin(2 * j * w["xi"]) * F.cosh(2 * j * w["eta"])
            eta = eta + F.lit(a) * F.cos(2 * j * w["xi"]) * F.sinh(2 * j * w["eta"])
        return F.array(F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _A_RECT) * eta, F.lit(UTM_K0 * _A_RECT) * xi)

    return let(start, conformal)


def project_geometry(geom: Column, is_lonlat: Column) -> Column:
    """Every vertex of a geometry in UTM 32N; lon/lat geometries are projected,
    projected ones are returned as they are."""

    projected = F.transform(
        geom, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: utm32_xy(v[0], v[1])))
    )
    return F.when(is_lonlat, projected).otherwise(geom)


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex repeated at the end if it is missing."""
    first, last = F.element_at(ring, 1), F.element_at(ring, -1)
    return F.when((F.size(ring) > 0) & ((first[0] != last[0]) | (first[1] != last[1])), F.concat(ring, F.array(first))).otherwise(
        ring
    )


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring, counter-clockwise positive.

    Coordinates are taken relative to the first vertex, which keeps the sums
    small and exact enough for large projected values.
    """

    def area(r: Column) -> Column:
        x0, y0 = F.element_at(r, 1)[0], F.element_at(r, 1)[1]
        n = F.size(r)

        def term(acc: Column, i: Column) -> Column:
            a, b = F.element_at(r, i), F.element_at(r, i + 1)
            return acc + ((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0))

        return F.when(n >= 4, F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0), term) / 2).otherwise(F.lit(0.0))

    return let(closed_ring(ring), area)


def polygon_area(geom: Column) -> Column:
    """Area of all outer rings minus their holes; 0 for a null geometry."""

    def part_area(part: Column) -> Column:
        areas = F.transform(part, lambda ring, i: F.abs(ring_signed_area(ring)) * F.when(i == 0, 1.0).otherwise(-1.0))
        return F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)

    return F.coalesce(F.aggregate(F.transform(geom, part_area), F.lit(0.0), lambda acc, a: acc + a), F.lit(0.0))


def segments(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as structs (x1, y1, x2, y2)."""

    def pairs(r: Column) -> Column:
        n = F.size(r)
        return F.transform(
            F.arrays_zip(F.slice(r, 1, n - 1).alias("a"), F.slice(r, 2, n - 1).alias("b")),
            lambda p: F.struct(
                p["a"][0].alias("x1"), p["a"][1].alias("y1"), p["b"][0].alias("x2"), p["b"][1].alias("y2")
            ),
        )

    return let(closed_ring(ring), pairs)


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Whether the edge crosses the ray from (px, py) towards +x.

    Half-open in y, so a vertex exactly at the ray's height counts once.
    """
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    return straddles & (px < x_at)


def inside_by_edges(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd test of a point against an array of edges (all rings of a zone)."""
    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != F.coalesce(crosses_ray(e, px, py), F.lit(False)))
