"""Crosswalks that follow how the population shifted since each election.

The census gives one day's distribution only. Going back from vintage to
vintage, the weights of the points in each zone are scaled to the eligible
voters that the zone reported, and the next older layer is overlaid with
these weights.

All points of the same historical and current zones scale alike. So they are
first summed up, in one pass, and the steps back through time need only these
sums of one region.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift import sinks
from boundshift.functions.calendar import target_layer_for, vintage_of_period
from boundshift.plans.geometry import CROSSWALK_COLUMNS, Layers, as_overlap_edges, zone_lists, zones_by_region
from boundshift.plans.jobs import read_crosswalk, read_published, run_publish, work_dir
from boundshift.plans.results import zone_totals_of

FRACTION_SCHEMA = "region string, vintage int, source_id int, target_id int, population long, fraction double"


def zone_cells(located: DataFrame) -> DataFrame:
    """Population for each combination of zones: (region, vintage, source_id, target_id, persons), the zones as lists with an item per vintage.

    A cell is the set of points that share all these zones. target_id is the
    current zone in the layer that the vintage is overlaid on. The lists are
    sent to their region once, and only there become a row for each vintage.
    """
    def target(h: Column) -> Column:
        return F.try_element_at(F.filter("current", lambda c: c["layer"] == h["target_layer"]), F.lit(1))["zone_id"]

    sets = zones_by_region(zone_lists(located)).where(F.size("hist") > 0).withColumn("hist", F.array_sort("hist"))
    zones = {"vintage": lambda h: h["vintage"], "source_id": lambda h: h["zone_id"], "target_id": target}
    rows = sets.select("region", "persons", *[F.transform("hist", of).alias(name) for name, of in zones.items()])
    return rows.repartition("region").groupBy("region", *zones).agg(F.sum("persons").alias("persons"))


def first_eligible(zone_totals: DataFrame) -> DataFrame:
    """(region, vintage, source_id, eligible): a zone's eligible voters in the first period of its vintage that has any."""
    rows = zone_totals.where((F.col("ballot") == "second") & (F.col("eligible") > 0)).withColumn("vintage", vintage_of_period("period"))
    return rows.groupBy("region", "vintage", "source_id").agg(F.min_by("eligible", "period").alias("eligible"))


def grown_fractions(cells: pd.DataFrame, eligible: pd.DataFrame) -> pd.DataFrame:
    """Fractions of every vintage of one region, from the latest to the earliest."""
    if cells.empty:
        return pd.DataFrame(columns=list(CROSSWALK_COLUMNS))
    weights = cells["persons"].to_numpy(float)
    rows = cells.assign(cell=np.arange(len(cells))).explode(["vintage", "source_id", "target_id"])
    rows = rows.astype({"vintage": int, "source_id": int, "target_id": float})
    rows = rows.merge(eligible[["vintage", "source_id", "eligible"]], "left", ["vintage", "source_id"])
    out = []
    for vintage, layer in sorted(rows.groupby("vintage"), key=lambda group: group[0], reverse=True):
        own = layer["cell"].to_numpy()
        zone = layer.assign(weight=weights[own])
        total = zone.groupby("source_id")["weight"].transform("sum").to_numpy()
        pairs = zone.assign(total=total).dropna(subset="target_id").groupby(["source_id", "target_id"], as_index=False).agg(
            weight=("weight", "sum"), total=("total", "first"), population=("persons", "sum"))
        pairs = pairs[pairs["weight"] > 0]
        out.append(pairs.assign(vintage=vintage, fraction=pairs["weight"] / pairs["total"]))
        known = layer["eligible"].notna().to_numpy() & (total > 0)
        weights[own[known]] *= layer["eligible"].to_numpy(float)[known] / total[known]
    return pd.concat(out).assign(region=cells["region"].iloc[0])[list(CROSSWALK_COLUMNS)]


def growth_crosswalk(located: DataFrame, zone_totals: DataFrame) -> DataFrame:
    """The crosswalk of every vintage with weights that follow the eligible voters; ``population`` stays today's.

    A task of the last step holds one region's combinations of zones, whose
    number depends on the layers and not on the points.
    """
    cells, eligible = zone_cells(located).groupBy("region"), first_eligible(zone_totals).groupBy("region")
    return cells.cogroup(eligible).applyInPandas(grown_fractions, FRACTION_SCHEMA)


def run_restate_with_growth(spark: SparkSession, data_dir: str, out_base: str) -> str:
    """Write the fractions, a table per region and vintage, and the output published with them; returns the folder of the latter."""
    layers = Layers(spark, data_dir)
    run = sinks.new_run(f"{out_base}/crosswalk")
    sinks.write_tsv_tables(growth_crosswalk(layers.placed(), zone_totals_of(layers.table("report_lines"))), f"{run}/crosswalk", "region", "vintage")
    sinks.commit_run(spark, run)
    run_publish(spark, data_dir, f"{out_base}/published", as_overlap_edges(read_crosswalk(spark, run)))
    return f"{out_base}/published"


def restate_with_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table with weights that follow how the population shifted since each election."""
    return read_published(spark, run_restate_with_growth(spark, data_dir, sinks.new_run(work_dir(spark, "restate_with_growth"))))
