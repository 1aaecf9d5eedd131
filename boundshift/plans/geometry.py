"""Jobs over zone layers and census points: locating, counting and crosswalks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boundshift.functions.calendar import target_layer_for
from boundshift.functions.geo import polygon_area
from boundshift.operators import spatial
from boundshift.operators.weights import keyed_edges
from boundshift.session import written
from boundshift.sources.boundaries import parse_features
from boundshift.sources.tables import read_table

# Late deliveries: points received this long after the first delivery.
LATE_AFTER = dt.timedelta(days=4)

# Edge length of the cells of grid_population, in metres.
GRID_CELL_M = 1000.0

CROSSWALK_COLUMNS = ("region", "vintage", "source_id", "target_id", "population", "fraction")


class Layers:
    """Projected zone layers and deduplicated census points under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cell: float = spatial.DEFAULT_CELL_M):
        self.spark = spark
        self.data_dir = data_dir
        self.cell = cell
        self._features: DataFrame | None = None
        self._points: DataFrame | None = None
        self._cells: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def features(self) -> DataFrame:
        if self._features is None:
            self._features = spatial.projected_features(self.table("boundary_features"))
        return self._features

    def points(self) -> DataFrame:
        if self._points is None:
            self._points = spatial.distinct_points(self.table("census_points"))
        return self._points

    def census(self) -> DataFrame:
        """The census points with their copies, for steps that leave these out themselves."""
        return spatial.with_persons(self.table("census_points"))

    def cells(self) -> DataFrame:
        if self._cells is None:
            self._cells = spatial.zone_cells(self.features(), self.cell)
        return self._cells

    def write_cells(self) -> None:
        """Cut the zones into cells now, for callers that locate points many times."""
        self._cells = written(self.cells(), "zone-cells")

    def placed(self, points: DataFrame | None = None) -> DataFrame:
        """(points, persons, zones): neighbouring points that share their zone in each layer, as one row; copies count once."""
        return spatial.summed_by_zones(self.census() if points is None else points, self.cells(), self.cell, "point_id")

    def counted(self) -> DataFrame:
        """``placed`` with a row for each zone: (points, persons, file_name, zone_id, region, layer, vintage)."""
        return self.placed().select("points", "persons", F.inline("zones"))

    def located(self, points: DataFrame | None, *columns: str) -> DataFrame:
        """(persons, ``columns``, file_name, zone_id, region, layer, vintage): a row per distinct point and zone that contains it."""
        pts = (self.census() if points is None else points).select("x", "y", "persons", *dict.fromkeys(["point_id", *columns]))
        return spatial.with_zones_of_cells(pts, self.cells(), self.cell, "point_id").select("persons", *columns, F.inline("zones"))


def zone_sets(located: DataFrame, *versions: str) -> DataFrame:
    """Population (``persons``) of the points that share all their zones: their region, historical zones and current zones.

    ``located`` has ``persons`` with their ``zones``, or a row per point and
    zone. Neighbours mostly share their zones, so there are far fewer sets than
    points. A point has at most one zone per layer, so the lists stay short.
    Columns in ``versions`` tell several versions of a historical layer apart.
    """
    return zones_by_region(zone_lists(located, *versions).groupBy("zones").agg(F.sum("persons").alias("persons")), *versions)


def zone_lists(located: DataFrame, *versions: str) -> DataFrame:
    """``located`` as ``persons`` with their ``zones``."""
    if "zones" in located.columns:
        return located
    return located.groupBy("point_id").agg(
        F.first("persons").alias("persons"), F.collect_list(F.struct("region", "layer", "vintage", "zone_id", *versions)).alias("zones"))


def zones_by_region(sets: DataFrame, *versions: str) -> DataFrame:
    """Rows of ``persons`` with their ``zones``, once for each region that these are in, as historical and current zones."""
    regions = F.array_distinct(F.transform("zones", lambda z: z["region"]))
    sets = sets.select("persons", "zones", F.explode(regions).alias("region"))

    def hist(z: Column) -> Column:
        return F.struct(z["vintage"].alias("vintage"), z["zone_id"].alias("zone_id"), target_layer_for(z["vintage"]).alias("target_layer"),
                        *[z[v].alias(v) for v in versions])

    def own(is_hist: bool) -> Column:
        return F.filter("zones", lambda z: (z["region"] == F.col("region")) & ((z["layer"] == "hist") == F.lit(is_hist)))

    return sets.select(
        "region", "persons", F.transform(own(True), hist).alias("hist"),
        F.transform(own(False), lambda z: F.struct(z["layer"].alias("layer"), z["zone_id"].alias("zone_id"))).alias("current"),
    )


def crosswalk_sums(located: DataFrame, *versions: str) -> DataFrame:
    """Population per (region, vintage, source_id, target_id, ``versions``); target_id is null for what lies in no current zone.

    A vintage up to 1989 is paired with the west-only current layer, later
    ones with the full layer. The sums are additive over disjoint sets of
    points, which lets a stream add each batch to the previous totals. Each
    task sums up its own pairs of zones before any row is shuffled.
    """
    per_hist = zones_by_region(zone_lists(located, *versions), *versions).select("region", "persons", "current", F.explode("hist").alias("h"))
    target = F.filter("current", lambda c: c["layer"] == F.col("h")["target_layer"])
    return per_hist.groupBy(
        "region", F.col("h")["vintage"].alias("vintage"), F.col("h")["zone_id"].alias("source_id"),
        F.try_element_at(target, F.lit(1))["zone_id"].alias("target_id"), *[F.col("h")[v].alias(v) for v in versions],
    ).agg(F.sum("persons").alias("population"))


def shares_of_source(sums: DataFrame, source: list[str], target: str) -> DataFrame:
    """Add fraction, a row's share of the population of its ``source``, and keep populated rows with a ``target``.

    The totals come from the few summed rows, not from the points again.
    """
    total = F.sum("population").over(Window.partitionBy(*source))
    rows = sums.withColumn("total", total).where((F.col("population") > 0) & F.col(target).isNotNull())
    return rows.withColumn("fraction", F.col("population") / F.col("total")).drop("total")


def crosswalk_fractions(sums: DataFrame) -> DataFrame:
    """fraction = population in both zones over the population of the source zone."""
    return shares_of_source(sums, ["region", "vintage", "source_id"], "target_id").select(*CROSSWALK_COLUMNS)


def population_crosswalk(located: DataFrame) -> DataFrame:
    """Population-weighted overlap of each historical layer with its current layer."""
    return crosswalk_fractions(crosswalk_sums(located))


def as_overlap_edges(crosswalk: DataFrame) -> DataFrame:
    """A built crosswalk in the shape of the given overlap tables."""
    return crosswalk.select(
        F.concat(F.col("region"), F.lit("/overlap_"), F.col("vintage").cast("string"), F.lit("_to_current.tsv")).alias(
            "file_name"
        ),
        F.col("source_id").alias("from_id"),
        F.col("target_id").alias("to_id"),
        F.col("population").cast("double").alias("persons"),
        "fraction",
        F.lit(None).cast("double").alias("fraction_to"),
        F.lit("ok").alias("status"),
    )


# ---------------------------------------------------------------- boundaries


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feature with its attributes and shape counts."""
    f = parse_features(read_table(spark, data_dir, "boundary_features"))
    parts = F.coalesce(F.size("geom"), F.lit(0))
    holes = F.coalesce(F.aggregate(F.transform("geom", lambda p: F.size(p) - 1), F.lit(0), lambda a, b: a + b), F.lit(0))
    vertices = F.coalesce(
        F.aggregate(F.transform(F.flatten("geom"), lambda r: F.greatest(F.size(r) - 1, F.lit(0))), F.lit(0), lambda a, b: a + b),
        F.lit(0),
    )
    return f.select(
        "file_name", "region", "layer", "vintage", "zone_id", "name", "state", "crs",
        F.when(F.col("geom").isNull(), 0).otherwise(parts).cast("int").alias("parts"),
        F.when(F.col("geom").isNull(), 0).otherwise(holes).cast("int").alias("holes"),
        F.when(F.col("geom").isNull(), 0).otherwise(vertices).cast("int").alias("vertices"),
    )


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary vertex in UTM 32N metres."""
    f = Layers(spark, data_dir).features().where(F.col("geom").isNotNull())
    parts = f.select("file_name", "zone_id", F.posexplode("geom").alias("part", "rings"))
    rings = parts.select("file_name", "zone_id", "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select("file_name", "zone_id", "part", "ring", F.posexplode("verts").alias("vertex", "v"))
    return verts.select(
        "file_name", "zone_id", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("vertex").cast("int"),
        F.col("v")[0].alias("x"), F.col("v")[1].alias("y"),
    )


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area of every distinct feature in UTM 32N."""
    f = Layers(spark, data_dir).features()
    return f.select("file_name", "zone_id", polygon_area(F.col("geom")).alias("area_m2"))


def boundary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that need repair or care before overlaying, one row per reason."""
    return boundary_rejects_of(read_table(spark, data_dir, "boundary_features"))


def boundary_rejects_of(raw: DataFrame) -> DataFrame:
    """Reasons per feature: null_geometry, string_id, repeat (identical rows in
    the file), no_state and short_state (current layers); copies counts the
    identical rows."""
    copies = raw.groupBy("file_name", "feature").agg(F.count(F.lit(1)).alias("copies"), F.first("crs").alias("crs"))
    parsed = copies.select(
        "file_name", "copies",
        F.from_json("feature", "struct<properties:struct<id:string,wkr_id:string,bl:string>,geometry:string>").alias("j"),
        F.col("feature").rlike('"(id|wkr_id)"\\s*:\\s*"').alias("string_id"),
    )
    layer = F.when(F.substring_index("file_name", "/", -1).startswith("hist_"), "hist").otherwise("current")
    zone_id = F.coalesce(F.col("j.properties.id"), F.col("j.properties.wkr_id")).try_cast("double").try_cast("int")
    state = F.col("j.properties.bl")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("j.geometry").isNull(), F.lit("null_geometry")),
            F.when(F.col("string_id"), F.lit("string_id")),
            F.when(F.col("copies") > 1, F.lit("repeat")),
            F.when((layer == "current") & state.isNull(), F.lit("no_state")),
            F.when((layer == "current") & state.isNotNull() & (F.length(state) != 2), F.lit("short_state")),
        )
    )
    return parsed.select("file_name", zone_id.alias("zone_id"), "copies", F.explode(reasons).alias("reason")).select(
        "file_name", "zone_id", "reason", "copies"
    )


# ---------------------------------------------------------------- points


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The containing zone of every distinct census point in every layer."""
    return Layers(spark, data_dir).located(None, "point_id").select("point_id", "file_name", "zone_id")


def zone_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points and population inside every zone of every layer."""
    layers = Layers(spark, data_dir)
    return zone_population_of(layers.features(), layers.counted())


def zone_population_of(features: DataFrame, counted: DataFrame) -> DataFrame:
    counts = counted.groupBy("file_name", "zone_id").agg(
        F.sum("points").alias("points"), F.sum("persons").alias("population")
    )
    zones = features.select("file_name", "zone_id").distinct()
    return zones.join(counts, ["file_name", "zone_id"], "left").select(
        "file_name", "zone_id",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("population", F.lit(0)).cast("long").alias("population"),
    )


def build_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted overlap tables from census points, every region and vintage."""
    return population_crosswalk(Layers(spark, data_dir).placed())


def sampled_crosswalk(spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 17) -> DataFrame:
    """The population crosswalk estimated from a uniform sample of distinct points.

    Sampling hashes the point id, so the same points are drawn on every run
    and after a lost executor; sampled population is scaled by 1 / rate.
    """
    layers = Layers(spark, data_dir)
    bucket = F.pmod(F.xxhash64(F.col("point_id"), F.lit(seed)), F.lit(1_000_000))
    sample = layers.census().where(bucket < F.lit(int(rate * 1_000_000)))
    sample = sample.withColumn("persons", (F.col("persons") * F.lit(1.0 / rate)).cast("long"))
    return population_crosswalk(layers.placed(sample))


def municipality_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality population assigned to current zones."""
    layers = Layers(spark, data_dir)
    pts = layers.census().where(F.col("municipality").isNotNull())
    loc = layers.located(pts, "municipality").where(F.col("layer") == "current")
    agg = loc.groupBy("municipality", "region", F.col("zone_id").alias("target_id")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("persons").alias("population")
    )
    total = F.sum("population").over(Window.partitionBy("municipality"))
    return agg.select(
        "municipality", "region", "target_id", "points", "population",
        F.when(total != 0, F.col("population") / total).alias("fraction"),
    )


def grid_population(spark: SparkSession, data_dir: str, cell: float = GRID_CELL_M) -> DataFrame:
    """Distinct census points summed into square grid cells."""
    pts = Layers(spark, data_dir).points()
    return pts.groupBy(
        F.floor(F.col("x") / cell).cast("long").alias("cell_x"), F.floor(F.col("y") / cell).cast("long").alias("cell_y")
    ).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("persons").alias("population"),
        F.count(F.when(F.col("population").isNull(), 1)).alias("suppressed"),
    )


def municipality_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, population and share of the total per municipality key."""
    pts = Layers(spark, data_dir).points()
    agg = pts.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("persons").alias("population"),
        F.count(F.when(F.col("population").isNull(), 1)).alias("suppressed"),
    )
    total = agg.agg(F.sum("population").alias("total"))  # a single row
    return agg.join(F.broadcast(total)).select(
        "municipality", "points", "population", "suppressed",
        F.when(F.col("total") != 0, F.lit(100.0) * F.col("population") / F.col("total")).alias("share"),
    )


def approx_distinct_points(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct point ids per municipality from a HyperLogLog++ sketch.

    Municipalities whose estimate is small are counted exactly; their rows are
    few by definition, so the exact pass stays cheap.
    """
    raw = read_table(spark, data_dir, "census_points")
    est = raw.groupBy("municipality").agg(F.approx_count_distinct("point_id", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select("municipality")
    exact = (
        raw.join(small, raw["municipality"].eqNullSafe(small["municipality"]), "left_semi")
        .groupBy("municipality")
        .agg(F.count_distinct("point_id").alias("exact"))
    )
    joined = est.join(exact, est["municipality"].eqNullSafe(exact["municipality"]), "left").select(
        est["municipality"], F.coalesce(exact["exact"], est["estimate"]).alias("points")
    )
    return joined


def late_arrivals_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population of each current zone delivered on time and late."""
    layers = Layers(spark, data_dir)
    cutoff = layers.table("census_points").agg((F.min("received_at") + F.lit(LATE_AFTER)).alias("cutoff"))  # a single row
    loc = layers.located(None, "received_at").where(F.col("layer") == "current").join(F.broadcast(cutoff))
    late = F.col("received_at") >= F.col("cutoff")
    agg = loc.groupBy("region", F.col("zone_id").alias("target_id")).agg(
        F.coalesce(F.sum(F.when(~late, F.col("persons"))), F.lit(0)).alias("on_time"),
        F.coalesce(F.sum(F.when(late, F.col("persons"))), F.lit(0)).alias("late"),
        F.count(F.when(late, 1)).alias("late_points"),
    )
    total = F.col("on_time") + F.col("late")
    return agg.select(
        "region", "target_id", "on_time", "late", "late_points",
        F.when(total != 0, F.lit(100.0) * F.col("late") / total).alias("late_share"),
    )


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, area and persons per km² of every current zone."""
    layers = Layers(spark, data_dir)
    feats = layers.features().where(F.col("layer") == "current")
    pop = zone_population_of(feats, layers.counted().where(F.col("layer") == "current"))
    areas = feats.select("file_name", "region", F.col("zone_id"), polygon_area(F.col("geom")).alias("area_m2"))
    joined = areas.join(pop, ["file_name", "zone_id"])
    return joined.select(
        "region", F.col("zone_id").alias("target_id"), "points", "population", "area_m2",
        F.when(F.col("area_m2") > 0, F.col("population") / (F.col("area_m2") / 1e6)).alias("density"),
    )


def point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census points that are repeated, suppressed, zero or outside every current zone."""
    layers = Layers(spark, data_dir)
    raw = layers.table("census_points")
    per_id = raw.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("population", ignorenulls=False).alias("population"),
        F.first("x").alias("x"), F.first("y").alias("y"),
    )
    inside = layers.located(None, "point_id").where(F.col("layer") == "current").select("point_id").distinct().withColumn("inside", F.lit(True))
    flagged = per_id.join(inside, "point_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeat")),
            F.when(F.col("population").isNull(), F.lit("suppressed")),
            F.when(F.col("population") == 0, F.lit("zero")),
            F.when(F.col("inside").isNull(), F.lit("outside")),
        )
    )
    return flagged.select("point_id", "copies", F.explode(reasons).alias("reason")).select("point_id", "reason", "copies")


def crosswalk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given overlap fractions against fractions rebuilt from census points."""
    key = ["region", "vintage", "source_id", "target_id"]
    given = keyed_edges(read_table(spark, data_dir, "overlap_edges")).select(*key, F.col("fraction").alias("given_fraction"))
    built = build_crosswalk(spark, data_dir).select(*key, F.col("fraction").alias("built_fraction"))
    both = given.join(built, key, "full_outer")
    return both.select(
        *key, "given_fraction", "built_fraction",
        (F.coalesce("built_fraction", F.lit(0.0)) - F.coalesce("given_fraction", F.lit(0.0))).alias("diff"),
    )


def vintage_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population moving between the zones of consecutive historical vintages."""
    layers = Layers(spark, data_dir)
    present = layers.features().where(F.col("layer") == "hist").select("region", "vintage").distinct()
    nxt = present.withColumn(
        "next_vintage", F.lead("vintage").over(Window.partitionBy("region").orderBy("vintage"))
    ).where(F.col("next_vintage").isNotNull())
    per_hist = zone_sets(layers.placed()).select("region", "persons", "hist", F.explode("hist").alias("h"))
    rows = per_hist.select(
        "region", "persons", "hist", F.col("h")["vintage"].alias("vintage"), F.col("h")["zone_id"].alias("from_zone")
    ).join(nxt, ["region", "vintage"], "left")
    later = F.filter("hist", lambda e: e["vintage"] == F.col("next_vintage"))
    sums = rows.groupBy(
        "region", "vintage", "next_vintage", "from_zone", F.try_element_at(later, F.lit(1))["zone_id"].alias("to_zone")
    ).agg(F.sum("persons").alias("population"))
    return shares_of_source(sums, ["region", "vintage", "from_zone"], "to_zone").select(
        "region", "vintage", "next_vintage", "from_zone", "to_zone", "population", "fraction"
    )


def restatement_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-ballot shares restated with the given and with the point-built crosswalk."""
    from boundshift.functions.text import round_half_even
    from boundshift.plans.restatement import Inputs

    inputs = Inputs(spark, data_dir)
    key = ["region", "period", "target_id", "category"]
    given = inputs.restated().where(F.col("ballot") == "second").select(*key, F.col("share").alias("given_share"))
    # Restating reads the edges several times; the points are located once.
    built_edges = as_overlap_edges(written(build_crosswalk(spark, data_dir), "crosswalk"))
    built = inputs.restated(overlap_edges=built_edges).where(F.col("ballot") == "second").select(
        *key, F.col("share").alias("built_share")
    )
    both = given.join(built, key, "full_outer")
    return both.select(
        *key, "given_share", "built_share",
        round_half_even(F.col("built_share") - F.col("given_share")).alias("diff"),
    )


def area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted overlap of each historical layer with its current layer."""
    from boundshift.operators import overlay

    feats = Layers(spark, data_dir).features()
    outlines = written(overlay.zone_outlines(feats), "outlines")  # read several times below
    hist = outlines.where(F.col("layer") == "hist").withColumn(
        "t_file", F.concat(F.col("region"), F.lit("/"), target_layer_for("vintage"), F.lit(".geojson"))
    )
    a = overlay.box_cells(hist, "a").join(
        hist.select(F.col("file_name").alias("a_file"), F.col("zone_id").alias("a_zone"), "t_file"), ["a_file", "a_zone"]
    )
    b = overlay.box_cells(outlines.where(F.col("layer") != "hist"), "b")
    pairs = a.join(b, (a["t_file"] == b["b_file"]) & (a["cx"] == b["cx"]) & (a["cy"] == b["cy"])).select(
        "a_file", "a_zone", "b_file", "b_zone"
    ).distinct()
    areas = overlay.intersection_areas(pairs, outlines).where(F.col("area_m2") > overlay.MIN_AREA_M2)
    source_area = feats.select(F.col("file_name").alias("a_file"), F.col("zone_id").alias("a_zone"),
                               polygon_area(F.col("geom")).alias("source_area"), "region", "vintage")
    return areas.join(source_area, ["a_file", "a_zone"]).select(
        "region", "vintage", F.col("a_zone").alias("source_id"), F.col("b_zone").alias("target_id"), "area_m2",
        (F.col("area_m2") / F.col("source_area")).alias("fraction"),
    )


def layer_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of zones of one layer whose interiors overlap, with the overlap area."""
    from boundshift.operators import overlay

    outlines = written(overlay.zone_outlines(Layers(spark, data_dir).features()), "outlines")  # read several times below
    a = overlay.box_cells(outlines, "a")
    b = overlay.box_cells(outlines, "b")
    pairs = a.join(
        b, (a["a_file"] == b["b_file"]) & (a["cx"] == b["cx"]) & (a["cy"] == b["cy"]) & (a["a_zone"] < b["b_zone"])
    ).select("a_file", "a_zone", "b_file", "b_zone").distinct()
    areas = overlay.intersection_areas(pairs, outlines).where(F.col("area_m2") > overlay.MIN_AREA_M2)
    return areas.select(F.col("a_file").alias("file_name"), F.col("a_zone").alias("zone_a"),
                        F.col("b_zone").alias("zone_b"), "area_m2")
