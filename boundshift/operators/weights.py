"""Overlap edges: keys, normalised weights, period expansion and coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boundshift.functions.calendar import VINTAGE_PERIODS, periods_of_vintage, state_voted
from boundshift.functions.text import first_four_digits, region_of


def keyed_edges(overlap_edges: DataFrame) -> DataFrame:
    """Overlap rows with region and vintage taken from the file name.

    Columns: region, vintage, source_id, target_id, fraction, persons,
    fraction_to, status.
    """
    return overlap_edges.select(
        region_of(F.col("file_name")).alias("region"),
        first_four_digits(F.col("file_name")).alias("vintage"),
        F.col("from_id").alias("source_id"),
        F.col("to_id").alias("target_id"),
        "fraction", "persons", "fraction_to", "status",
    )


def normalize_weights(edges: DataFrame, by: str = "target", within: Sequence[str] = ()) -> DataFrame:
    """Add ``weight``: the fraction over the sum of fractions per group.

    ``by='target'`` sums per region, vintage and target_id (weights of a
    target add up to 1, so restated counts are weighted averages of the
    sources); ``by='source'`` sums per region, vintage and source_id, which
    conserves totals. Edges that differ in a ``within`` column are weighted
    apart. The weight is null when the group's sum is 0.
    """
    key = {"target": "target_id", "source": "source_id"}[by]
    w = Window.partitionBy("region", "vintage", *within, key)
    total = F.sum("fraction").over(w)
    return edges.withColumn("weight", F.when(total != 0, F.col("fraction") / total))


def expand_periods(edges: DataFrame, calendar: Mapping[int, Sequence[int]] = VINTAGE_PERIODS) -> DataFrame:
    """Repeat each edge for every period its vintage serves (adds ``period``)."""
    return edges.withColumn("period", F.explode(periods_of_vintage("vintage", calendar)))


def with_target_state(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the current zone's ``state`` (text as given) from the zone dimension."""
    dim = zones.select("region", "target_id", "state")
    return edges.join(dim, ["region", "target_id"], "left")


def covered(edges: DataFrame) -> DataFrame:
    """Keep edges whose target's state voted in the edge's period."""
    return edges.where(state_voted("state", "period"))


def covered_flag(edges: DataFrame) -> DataFrame:
    """Add ``kept``: whether the coverage rule keeps the edge."""
    return edges.withColumn("kept", state_voted("state", "period"))


def period_edges(overlap_edges: DataFrame, zones: DataFrame, by: str = "target",
                 calendar: Mapping[int, Sequence[int]] = VINTAGE_PERIODS) -> DataFrame:
    """Normalised edges per period, after the coverage rule.

    Columns: region, period, vintage, source_id, target_id, weight, state.
    """
    return edges_of_periods(keyed_edges(overlap_edges), zones, by, calendar)


def edges_of_periods(edges: DataFrame, zones: DataFrame, by: str = "target", calendar: Mapping[int, Sequence[int]] = VINTAGE_PERIODS,
                     within: Sequence[str] = ()) -> DataFrame:
    """``period_edges`` from edges that have region, vintage, source_id, target_id and fraction; ``within`` columns are kept."""
    expanded = with_target_state(expand_periods(normalize_weights(edges, by, within), calendar), zones)
    return covered(expanded).select(
        "region", "period", "vintage", "source_id", "target_id", "weight", "state", *within
    )
