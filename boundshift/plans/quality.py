"""Input checks, zone clusters and fitted crosswalk weights."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.functions.calendar import target_layer_for
from boundshift.operators.weights import keyed_edges
from boundshift.plans import geometry, inspection
from boundshift.session import spread
from boundshift.sources.boundaries import current_zone_attributes
from boundshift.sources.tables import INPUT_TABLES, read_table, require_rows

# Every (source, check) the health summary reports, in a fixed order.
HEALTH_CHECKS = (
    ("report_lines", "blank_row"), ("report_lines", "bad_count"), ("report_lines", "no_parent"),
    ("census_points", "repeat"), ("census_points", "suppressed"), ("census_points", "zero"),
    ("census_points", "outside"),
    ("boundary_features", "null_geometry"), ("boundary_features", "string_id"), ("boundary_features", "repeat"),
    ("boundary_features", "no_state"), ("boundary_features", "short_state"),
    ("overlap_edges", "zero_fraction"), ("overlap_edges", "unmatched_target"),
    ("party_labels", "duplicate_code"),
)

# Fitting stops once every row and column sum is this close to its target.
FIT_TOLERANCE = 1e-9
FIT_MAX_ROUNDS = 1000


def input_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per kind of defect in the raw inputs; fails when an input is empty."""
    for name in INPUT_TABLES:
        require_rows(read_table(spark, data_dir, name), name)
    reports = inspection.report_rejects(spark, data_dir).groupBy(F.lit("report_lines").alias("source"), F.col("reason").alias("check")).agg(
        F.count(F.lit(1)).alias("items")
    )
    points = geometry.point_rejects(spark, data_dir).groupBy(
        F.lit("census_points").alias("source"), F.col("reason").alias("check")
    ).agg(F.count_distinct("point_id").alias("items"))
    bounds = geometry.boundary_rejects(spark, data_dir).groupBy(
        F.lit("boundary_features").alias("source"), F.col("reason").alias("check")
    ).agg(F.count(F.lit(1)).alias("items"))
    edges = keyed_edges(read_table(spark, data_dir, "overlap_edges"))
    zones = current_zone_attributes(read_table(spark, data_dir, "boundary_features")).select("region", "target_id")
    zero = edges.where(F.col("fraction") == 0).groupBy(F.lit("overlap_edges").alias("source"), F.lit("zero_fraction").alias("check")).agg(
        F.count(F.lit(1)).alias("items")
    )
    unmatched = edges.join(zones, ["region", "target_id"], "left_anti").groupBy(
        F.lit("overlap_edges").alias("source"), F.lit("unmatched_target").alias("check")
    ).agg(F.count(F.lit(1)).alias("items"))
    dup = (
        read_table(spark, data_dir, "party_labels").groupBy("code").count().where(F.col("count") > 1)
        .groupBy(F.lit("party_labels").alias("source"), F.lit("duplicate_code").alias("check"))
        .agg(F.count(F.lit(1)).alias("items"))
    )
    counts = reports.unionByName(points).unionByName(bounds).unionByName(zero).unionByName(unmatched).unionByName(dup)
    catalogue = spark.createDataFrame(list(HEALTH_CHECKS), "source string, check string")
    return catalogue.join(counts, ["source", "check"], "left").select(
        "source", "check", F.coalesce("items", F.lit(0)).cast("long").alias("items")
    )


def boundary_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of historical and current zones linked by positive overlaps.

    Labels start as the current zone ids and spread along the edges as
    minima until nothing changes. Zones and links are prepared once, and each
    round's labels are written, so that a round costs one pass over the links.
    """
    edges = keyed_edges(read_table(spark, data_dir, "overlap_edges"))
    hist_key = F.concat_ws("|", F.lit("h"), F.col("vintage").cast("string"), F.col("source_id").cast("string"))
    cur_key = F.concat_ws("|", F.lit("c"), F.col("target_id").cast("string"))
    nodes = edges.select("region", hist_key.alias("node"), F.lit("hist").alias("layer"), "vintage",
                         F.col("source_id").alias("zone_id")).unionByName(
        edges.select("region", cur_key.alias("node"), F.lit("current").alias("layer"),
                     F.lit(None).cast("int").alias("vintage"), F.col("target_id").alias("zone_id"))
    ).distinct().checkpoint()
    links = edges.where(F.col("fraction") > 0).select("region", hist_key.alias("a"), cur_key.alias("b")).distinct()
    links = links.unionByName(links.select("region", F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()

    labels = nodes.select("region", "node", F.when(F.col("layer") == "current", F.col("zone_id")).alias("label"))
    labels = labels.checkpoint()
    changed = True
    while changed:
        spread = links.join(labels.withColumnRenamed("node", "b"), ["region", "b"]).groupBy(
            "region", F.col("a").alias("node")
        ).agg(F.min("label").alias("incoming"))
        lowest = F.least("label", "incoming")
        nxt = labels.join(spread, ["region", "node"], "left").select(
            "region", "node", lowest.alias("label"), (~lowest.eqNullSafe(F.col("label"))).alias("changed")
        ).checkpoint()
        changed = not nxt.where("changed").isEmpty()
        labels = nxt.drop("changed")
    sized = labels.join(nodes, ["region", "node"])
    sizes = sized.where(F.col("label").isNotNull()).groupBy("region", "label").agg(F.count(F.lit(1)).alias("size"))
    return sized.join(sizes, ["region", "label"], "left").select(
        "region", "layer", "vintage", "zone_id", F.col("label").alias("cluster"),
        F.coalesce("size", F.lit(1)).cast("long").alias("size"),
    )


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    """Iterative proportional fitting of one region and vintage."""
    sources = np.sort(group["source_id"].unique())
    targets = np.sort(group["target_id"].unique())
    si = np.searchsorted(sources, group["source_id"].to_numpy())
    ti = np.searchsorted(targets, group["target_id"].to_numpy())
    seed = np.zeros((len(sources), len(targets)))
    seed[si, ti] = group["fraction"].to_numpy()
    pop = group.groupby("target_id")["target_population"].first().reindex(targets).fillna(0).to_numpy(dtype=float)
    row_target = np.ones(len(sources))
    col_target = len(sources) * pop / pop.sum() if pop.sum() > 0 else np.zeros(len(targets))
    w = seed.copy()
    rows = w.sum(axis=1)
    converged = False
    for _ in range(FIT_MAX_ROUNDS):
        w *= np.divide(row_target, rows, out=np.zeros_like(rows), where=rows > 0)[:, None]
        cols = w.sum(axis=0)
        w *= np.divide(col_target, cols, out=np.zeros_like(cols), where=cols > 0)[None, :]
        rows = w.sum(axis=1)
        if (np.abs(rows - row_target).max() <= FIT_TOLERANCE
                and np.abs(w.sum(axis=0) - col_target).max() <= FIT_TOLERANCE):
            converged = True
            break
    return pd.DataFrame({
        "region": group["region"].iloc[0],
        "vintage": group["vintage"].iloc[0],
        "source_id": sources[si],
        "target_id": targets[ti],
        "weight": w[si, ti],
        "converged": converged,
    })


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk weights fitted to sum to one per historical zone and to match
    current-zone population shares, one small fit per region and vintage.

    Each (region, vintage) group holds only the edges of one boundary set, so
    the pandas fit works on a bounded matrix while Spark spreads the groups.
    """
    layers = geometry.Layers(spark, data_dir)
    pop = geometry.zone_population_of(layers.features(), layers.counted()).select(
        F.col("file_name").alias("layer_file"), F.col("zone_id").alias("target_id"), F.col("population").alias("target_population")
    )
    edges = keyed_edges(read_table(spark, data_dir, "overlap_edges")).where(F.col("fraction") > 0)
    edges = edges.withColumn(
        "layer_file", F.concat(F.col("region"), F.lit("/"), target_layer_for("vintage"), F.lit(".geojson"))
    ).join(pop, ["layer_file", "target_id"], "left")
    schema = "region string, vintage int, source_id int, target_id int, weight double, converged boolean"
    edges = edges.select("region", "vintage", "source_id", "target_id", "fraction", "target_population")
    return spread(edges, "region", "vintage").groupBy("region", "vintage").applyInPandas(_fit, schema)
