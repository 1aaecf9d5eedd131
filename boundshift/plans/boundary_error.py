"""How far restated shares may be off because old boundaries were traced from images.

A traced layer can lie some hundred metres beside its true place. Moving the
whole layer each way and restating again shows how much that matters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.operators import spatial
from boundshift.operators.restate import restate
from boundshift.operators.weights import edges_of_periods
from boundshift.plans.geometry import Layers, crosswalk_sums, shares_of_source
from boundshift.plans.restatement import Inputs
from boundshift.session import written

# Vintages whose layers were traced from map images.
TRACED_VINTAGES = (1949, 1965, 1976, 1980)

IN_PLACE = "in place"

# Positions of a traced layer: metres to the east and to the north.
POSITIONS: Mapping[str, tuple[float, float]] = {
    IN_PLACE: (0.0, 0.0), "east": (500.0, 0.0), "west": (-500.0, 0.0), "north": (0.0, 500.0), "south": (0.0, -500.0),
}


def moved_layers(features: DataFrame, positions: Mapping[str, tuple[float, float]] = POSITIONS) -> DataFrame:
    """Projected ``features`` once for each position, named in ``position`` and behind the file name."""
    offsets = F.array(*[F.struct(F.lit(n).alias("position"), F.lit(x).alias("dx"), F.lit(y).alias("dy")) for n, (x, y) in positions.items()])
    copies = features.withColumn("offset", F.explode(offsets))
    x, y = F.col("offset.dx"), F.col("offset.dy")
    geom = F.transform("geom", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: F.array(v[0] + x, v[1] + y))))
    return copies.withColumn("geom", geom).withColumn("position", F.col("offset.position")).withColumn(
        "file_name", F.concat_ws("#", "file_name", "position")).drop("offset")


def positioned_crosswalk(points: DataFrame, features: DataFrame, vintages: Sequence[int] = TRACED_VINTAGES,
                         positions: Mapping[str, tuple[float, float]] = POSITIONS) -> DataFrame:
    """The population crosswalk of each traced layer in every position: (region, vintage, position, source_id, target_id, population, fraction).

    All positions are layers of one location join, so the points are read and
    located once.
    """
    traced = moved_layers(features.where((F.col("layer") == "hist") & F.col("vintage").isin(*vintages)), positions)
    layers = traced.unionByName(features.where(F.col("layer") != "hist"), allowMissingColumns=True)
    placed = spatial.summed_by_zones(points, spatial.zone_cells(layers), key="point_id")
    position = F.transform("zones", lambda z: z.withField("position", F.when(z["layer"] == "hist", F.substring_index(z["file_name"], "#", -1))))
    return shares_of_source(crosswalk_sums(placed.withColumn("zones", position), "position"), ["region", "vintage", "position", "source_id"], "target_id")


def share_ranges(shares: DataFrame) -> DataFrame:
    """Least and greatest share over all positions, from rows (region, period, target_id, category, position, share).

    A position that has the zone in that period but not the category counts
    as a share of 0; one without the zone doesn't count. ``share`` is that of
    the layer in place, and null if it lacks the zone. Null shares are skipped.
    """
    zone = ["region", "period", "target_id"]
    in_place = F.col("position") == IN_PLACE
    zones = shares.groupBy(*zone).agg(F.count_distinct("position").alias("positions"), F.bool_or(in_place).alias("zone_in_place"))
    found = shares.groupBy(*zone, "category").agg(
        F.count("*").alias("found"), F.min("share").alias("least"), F.max("share").alias("most"),
        F.bool_or(in_place).alias("found_in_place"), F.max(F.when(in_place, F.col("share"))).alias("own"),
    )
    absent = F.when(F.col("found") < F.col("positions"), F.lit(0.0))
    return found.join(zones, zone).select(
        *zone, "category", F.when(F.col("found_in_place"), F.col("own")).when(F.col("zone_in_place"), F.lit(0.0)).alias("share"),
        F.least("least", absent).alias("low"), F.greatest("most", absent).alias("high"),
    )


def boundary_error_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-ballot shares on current zones with the range that 500 m of tracing error give them."""
    layers, inputs = Layers(spark, data_dir), Inputs(spark, data_dir)
    crosswalk = written(positioned_crosswalk(layers.census(), layers.features()), "positioned-crosswalk")
    edges = edges_of_periods(crosswalk, inputs.zones(), within=["position"])
    results = inputs.long_results().where(F.col("ballot") == "second")
    return share_ranges(restate(results, edges, inputs.zones(), within=["position"]))
