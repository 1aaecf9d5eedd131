"""Spatial joins of points and zone polygons on a regular grid.

The plane is cut into square cells. Each zone lists the cells of its bounding
box; a cell crossed by none of the zone's edges lies wholly inside or wholly
outside, which one test of the cell centre settles. Only cells on the border
keep the zone's edges of that grid row for an even-odd test per point. Points
and zones then meet in their cell, so the work grows with the points and the
border length, never with points times zones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boundshift.functions.geo import inside_by_edges, project_geometry, segments
from boundshift.sources.boundaries import LONLAT, parse_features

DEFAULT_CELL_M = 1000.0

# What a point learns of a zone that contains it.
ZONE_COLUMNS = ["file_name", "zone_id", "region", "layer", "vintage"]

# Points times edges that are tested in one step; bounds a task's memory.
TESTS_AT_ONCE = 500_000


def projected_features(boundary_features: DataFrame) -> DataFrame:
    """Distinct features with their geometry in UTM 32N metres (``geom``).

    Columns: file_name, region, layer, vintage, zone_id, name, state, crs,
    string_id, geom_type, geom (null for a null geometry).
    """
    feats = parse_features(boundary_features)
    return feats.withColumn("geom", project_geometry(F.col("geom"), F.col("crs") == LONLAT))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def zone_cells(features: DataFrame, cell: float = DEFAULT_CELL_M) -> DataFrame:
    """Grid cells that may hold points of each zone.

    Columns: file_name, region, layer, vintage, zone_id, cx, cy, interior
    (true: every point of the cell is inside), edges (the zone's edges in the
    cell's row that don't end left of the cell, null for interior cells).
    Every zone is cut up by itself, so nothing is shuffled.
    """
    attrs = ["file_name", "region", "layer", "vintage", "zone_id"]

    def span(a: str, b: str, pick, best) -> Column:
        return _cell(best(F.transform("edges", lambda e: pick(e[a], e[b]))), cell)

    def reaches(e: Column, a: str, b: str, at: Column) -> Column:
        return (_cell(F.least(e[a], e[b]), cell) <= at) & (_cell(F.greatest(e[a], e[b]), cell) >= at)

    rings = F.filter(F.flatten("geom"), lambda ring: F.size(ring) > 0)
    edges = F.filter(F.flatten(F.transform(rings, segments)), lambda e: e["y1"].isNotNull())
    zones = features.where(F.col("zone_id").isNotNull()).select(*attrs, edges.alias("edges"))
    rows = zones.select(
        *attrs, "edges", span("x1", "x2", F.least, F.array_min).alias("cx0"), span("x1", "x2", F.greatest, F.array_max).alias("cx1"),
        F.explode(F.sequence(span("y1", "y2", F.least, F.array_min), span("y1", "y2", F.greatest, F.array_max))).alias("cy"),
    ).withColumn("edges", F.filter("edges", lambda e: reaches(e, "y1", "y2", F.col("cy"))))
    centre_y = (F.col("cy") + F.lit(0.5)) * F.lit(cell)

    def cell_at(cx: Column) -> Column:
        right = F.filter("edges", lambda e: _cell(F.greatest(e["x1"], e["x2"]), cell) >= cx)
        on_border = F.exists("edges", lambda e: reaches(e, "x1", "x2", cx))
        inside = inside_by_edges(F.col("edges"), (cx + F.lit(0.5)) * F.lit(cell), centre_y)
        border = F.struct(cx.alias("cx"), F.lit(False).alias("interior"), right.alias("edges"))
        whole = F.struct(cx.alias("cx"), F.lit(True).alias("interior"), F.lit(None).alias("edges"))
        return F.when(on_border, border).when(inside, whole)

    cells = F.filter(F.transform(F.sequence("cx0", "cx1"), cell_at), lambda c: c.isNotNull())
    return rows.select(*attrs, "cy", F.inline(cells)).select(*attrs, "cx", "cy", "interior", "edges")


def with_persons(census_points: DataFrame) -> DataFrame:
    """Census points with ``persons``: their population, null as 0."""
    return census_points.select(
        "point_id", "municipality", "x", "y", "population", "received_at",
        F.coalesce(F.col("population"), F.lit(0)).cast("long").alias("persons"),
    )


def distinct_points(census_points: DataFrame) -> DataFrame:
    """Census points with copies of a point_id counted once; null population as 0.

    Copies of a point_id are identical rows, so any copy represents it.
    """
    return with_persons(census_points.dropDuplicates(["point_id"]))


def lowest_containing(px: np.ndarray, py: np.ndarray, edges: np.ndarray, owner: np.ndarray, whole: np.ndarray,
                      layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (point, zone) for the first zone of each layer that holds the point, by an even-odd test.

    ``edges`` (x1, y1, x2, y2) belong to the zones ``owner``, in order;
    zones in ``whole`` hold every point; ``layer`` numbers the zones' layers.
    """
    inside = np.tile(whole, (len(px), 1))
    if len(owner):
        x1, y1, x2, y2 = edges
        x, y = px[:, None], py[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            crossed = ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        inside[:, owner[starts]] = np.add.reduceat(crossed, starts, axis=1, dtype=np.int64) % 2 == 1
    point, zone = np.nonzero(inside)
    again = (np.diff(point, prepend=-1) == 0) & (np.diff(layer[zone], prepend=-1) == 0)
    return point[~again], zone[~again]


def _once(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The batches without rows whose ``key`` is that of the row before; rows without a key stay."""
    last = None
    for batch in batches:
        keys = batch.column(key)
        before = pa.concat_arrays([pa.nulls(1, keys.type) if last is None else last, keys])
        last = before.slice(len(keys))
        yield batch.filter(pc.fill_null(pc.not_equal(keys, before.slice(0, len(keys))), True))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array, list[tuple[int, int, np.ndarray, np.ndarray]]]]:
    """Pairs of points and zones, from rows sorted by cell in which a cell's zones come before its points.

    For each batch: the batch, which rows are points, the zones of its cells,
    and for each stretch of points its ends and the pairs (point, zone), the
    points counted from its start and the zones by their place in the list.
    """
    at, zones = None, None  # the cell of the last row, and its zones so far
    for batch in batches:
        cx, cy = (batch.column(c).to_numpy() for c in ("cx", "cy"))
        is_zone = batch.column("zone").is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, (np.diff(cx) != 0) | (np.diff(cy) != 0)]) if len(cx) else []
        px, py = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
        pool, pooled, found = [batch.column("zone").slice(0, 0)], 0, []
        for start, stop in zip(starts, [*starts[1:], len(cx)]):
            first = start + int(is_zone[start:stop].sum())
            if at != (at := (cx[start], cy[start])):
                zones = batch.column("zone").slice(start, 0)
            if first > start:
                zones = pa.concat_arrays([zones, batch.column("zone").slice(start, first - start)])
            if first == stop or not len(zones):
                continue
            lists = zones.field("edges")
            owner = np.repeat(np.arange(len(zones)), lists.value_lengths().fill_null(0).to_numpy())
            edges = np.array([lists.flatten().field(i).to_numpy() for i in range(4)])
            whole = zones.field("interior").to_numpy(zero_copy_only=False)
            layer = zones.field("file_name").dictionary_encode().indices.to_numpy()
            step = max(1, TESTS_AT_ONCE // max(1, len(owner)))
            for low in range(first, stop, step):
                high = min(stop, low + step)
                point, zone = lowest_containing(px[low:high], py[low:high], edges, owner, whole, layer)
                found.append((low, high, point, zone + pooled))
            pool.append(zones)
            pooled += len(zones)
        zone_list = pa.concat_arrays([pa.StructArray.from_arrays([z.field(c) for c in ZONE_COLUMNS], ZONE_COLUMNS) for z in pool])
        yield batch, ~is_zone, zone_list, found


def _zone_lists(zone_list: pa.Array, counts: np.ndarray, chosen: list[np.ndarray]) -> pa.ListArray:
    """Lists of zones, of the lengths ``counts``."""
    offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, zone_list.take(pa.array(np.concatenate([np.empty(0, np.int64), *chosen]))))


def _zones_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every point with the list of its zones."""
    for batch, is_point, zone_list, found in _located(batches):
        if found:
            counts = np.zeros(len(batch), np.int64)
            for low, high, point, _ in found:
                counts[low:high] = np.bincount(point, minlength=high - low)
            kept = batch.filter(pa.array(is_point))
            names = [c for c in kept.schema.names if c not in ("cx", "cy", "zone")]
            lists = _zone_lists(zone_list, counts[is_point], [zone for *_, zone in found])
            yield pa.RecordBatch.from_arrays([*[kept.column(c) for c in names], lists], [*names, "zones"])


def _sums_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and persons of the points of a stretch that share all their zones."""
    for batch, _, zone_list, found in _located(batches):
        persons = batch.column("persons").fill_null(0).to_numpy()
        points, sums, counts, chosen = [], [], [], []
        for low, high, point, zone in found:
            if not len(point):
                continue
            first = zone.min()
            member = np.zeros((high - low, zone.max() - first + 1), bool)
            member[point, zone - first] = True
            bits = np.packbits(member, axis=1)
            _, example, group = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_index=True, return_inverse=True)
            total = np.zeros(len(example), np.int64)
            np.add.at(total, group, persons[low:high])
            sets = member[example]
            inside = sets.any(axis=1)
            points.append(np.bincount(group)[inside])
            sums.append(total[inside])
            counts.append(sets.sum(axis=1)[inside])
            chosen.append(np.nonzero(sets)[1] + first)
        if points:
            lists = _zone_lists(zone_list, np.concatenate(counts), chosen)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(points)), pa.array(np.concatenate(sums)), lists], ["points", "persons", "zones"])


def with_zones(points: DataFrame, features: DataFrame, cell: float = DEFAULT_CELL_M) -> DataFrame:
    """``points`` with ``zones``, the zone of each layer that contains the point: (file_name, zone_id, region, layer, vintage).

    ``points`` needs x and y (UTM 32N) and may carry more columns, all of
    which are shuffled once; ``features`` are projected features. A point
    inside several zones of one layer takes the lowest zone_id. Points far
    from every zone may get no row.
    """
    return with_zones_of_cells(points, zone_cells(features, cell), cell)


def with_zones_of_cells(points: DataFrame, zones: DataFrame, cell: float = DEFAULT_CELL_M, key: str | None = None) -> DataFrame:
    """``with_zones`` for zones that are already cut into cells of size ``cell`` by ``zone_cells``.

    Points with the same ``key`` are copies, of which one is kept.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    return _by_cell(points, zones, cell, key).mapInArrow(_of_distinct(_zones_by_cell, key), f"{schema}, zones {_zones_type(zones)}")


def summed_by_zones(points: DataFrame, zones: DataFrame, cell: float = DEFAULT_CELL_M, key: str | None = None) -> DataFrame:
    """(points, persons, zones): number and population of the ``points`` that share all their ``zones``.

    Neighbours mostly do, so there are far fewer rows than points. Points of
    different cells, or far apart in a large cell, may share their zones and
    still be in several rows. Points outside every zone are left out.
    ``points`` needs x, y and persons; ``zones`` are cut by ``zone_cells``.
    Points with the same ``key`` are copies and count once.
    """
    rows = _by_cell(points.select("x", "y", "persons", *([key] if key else [])), zones, cell, key)
    return rows.mapInArrow(_of_distinct(_sums_by_cell, key), f"points long, persons long, zones {_zones_type(zones)}")


def _of_distinct(step, key: str | None):
    """``step`` for rows of which those with the same ``key``, if there is one, count once."""
    return (lambda batches: step(_once(batches, key))) if key else step


def _zones_type(zones: DataFrame) -> str:
    return "array<struct<" + ", ".join(f"{c}: {zones.schema[c].dataType.simpleString()}" for c in ZONE_COLUMNS) + ">>"


def _by_cell(points: DataFrame, zones: DataFrame, cell: float, key: str | None = None) -> DataFrame:
    """Points and zones sent to their cells and sorted, so that a task reads the
    few zones of a cell and then streams through its points, however many.

    Copies lie in one cell, so sorting by ``key`` brings them together and no
    shuffle of their own is needed. Zones travel as the centre of their cell.
    """
    cx, cy = (_cell(F.col(c), cell) for c in ("x", "y"))
    centre = [((F.col(c) + F.lit(0.5)) * F.lit(cell)).alias(v) for c, v in (("cx", "x"), ("cy", "y"))]
    cells = zones.select(*centre, F.struct(*ZONE_COLUMNS, "interior", "edges").alias("zone"))
    rows = points.where(cx.isNotNull() & cy.isNotNull()).unionByName(cells, allowMissingColumns=True).repartition(cx, cy)
    return rows.withColumn("cx", cx).withColumn("cy", cy).sortWithinPartitions(
        "cx", "cy", F.col("zone").isNull(), "zone.file_name", "zone.zone_id", *([key] if key else []))


def locate(points: DataFrame, features: DataFrame, cell: float = DEFAULT_CELL_M) -> DataFrame:
    """``with_zones`` as one row per point and layer: adds file_name, region, layer, vintage and zone_id.

    Points outside every zone of a layer get no row for it.
    """
    return with_zones(points, features, cell).select(*points.columns, F.inline("zones"))
