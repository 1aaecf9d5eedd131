"""Zones of traced layers whose numbers may have been swapped.

A zone that bears another's number has results that don't fit its place. The
next election, restated onto the old layer, says what each place voted like.
If two zones fit better with their results exchanged, they are reported.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.functions.text import round_half_even
from boundshift.plans.boundary_error import TRACED_VINTAGES
from boundshift.plans.geometry import Layers
from boundshift.plans.notional import neighbouring_periods, second_ballot_results, shared_population
from boundshift.plans.restatement import Inputs
from boundshift.session import written

GAIN_SCHEMA = "region string, vintage int, zone_id int, other_id int, period int, later_period int, gain double"


def expected_and_actual(results: DataFrame, located: DataFrame) -> DataFrame:
    """(region, vintage, period, later_period, zone_id, category, actual, expected): shares in percent, null where a zone has none.

    ``period`` is the last one of a traced vintage with results and
    ``later_period`` the next one, whose zones give the expected shares.
    """
    steps = neighbouring_periods(results).where(F.col("previous_vintage").isin(*TRACED_VINTAGES) & (F.col("vintage") != F.col("previous_vintage")))
    steps = steps.select("region", F.col("previous_vintage").alias("to_vintage"), F.col("vintage").alias("from_vintage"),
                         F.col("previous_period").alias("period"), F.col("period").alias("later_period"))
    shared = shared_population(located, steps.select("region", "from_vintage", "to_vintage")).join(steps, ["region", "from_vintage", "to_vintage"])
    fraction = F.col("population") / F.col("from_population")
    edges = shared.select("region", "period", "later_period", F.col("from_zone").alias("source_id"), F.col("to_zone").alias("zone_id"), fraction.alias("fraction"))
    edges = written(edges, "zone-weights")  # votes and valid votes both need them; the points are located once
    later = results.withColumnRenamed("period", "later_period")
    place = ["region", "period", "later_period", "zone_id"]
    valid = edges.join(later.groupBy("region", "later_period", "source_id").agg(F.max("valid").alias("valid")), ["region", "later_period", "source_id"])
    valid = valid.groupBy(*place).agg(F.sum(F.col("fraction") * F.col("valid")).alias("valid"))
    votes = edges.join(later.drop("valid"), ["region", "later_period", "source_id"]).groupBy(*place, "category").agg(F.sum(F.col("fraction") * F.col("votes")).alias("votes"))
    expected = votes.join(valid, place).select(*place, "category", (100 * F.col("votes") / F.col("valid")).alias("expected"))
    actual = steps.join(results, ["region", "period"]).select(
        "region", "period", "later_period", F.col("source_id").alias("zone_id"), "category", (100 * F.col("votes") / F.col("valid")).alias("actual"))
    both = actual.join(expected, [*place, "category"], "full_outer")
    return both.join(steps.select("region", "period", F.col("to_vintage").alias("vintage")), ["region", "period"])


def exchange_gains(shares: pd.DataFrame) -> pd.DataFrame:
    """How much better the zones of one layer fit with the results of each pair exchanged."""
    table = shares.pivot(index="zone_id", columns="category", values=["actual", "expected"]).sort_index()
    table = table[table["actual"].notna().any(axis=1) & table["expected"].notna().any(axis=1)]
    actual, expected = (table[c].fillna(0.0).to_numpy() for c in ("actual", "expected"))
    gap = np.array([np.abs(row - expected).sum(axis=1) for row in actual]).reshape(len(table), len(table))
    gain = gap.diagonal()[:, None] + gap.diagonal() - gap - gap.T
    a, b = np.nonzero(np.triu(gain, 1) > 0)
    zones, first = table.index.to_numpy(), shares.iloc[0]
    return pd.DataFrame({"region": first["region"], "vintage": first["vintage"], "zone_id": zones[a], "other_id": zones[b],
                         "period": first["period"], "later_period": first["later_period"], "gain": gain[a, b]})


def swapped_zone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of zones in traced layers that fit the next election better with their numbers exchanged."""
    results = second_ballot_results(Inputs(spark, data_dir))
    shares = expected_and_actual(results, Layers(spark, data_dir).placed())
    # A group is one layer of one region: its zones times the categories.
    gains = shares.groupBy("region", "vintage").applyInPandas(exchange_gains, GAIN_SCHEMA)
    return gains.withColumn("gain", round_half_even("gain")).where("gain > 0")
