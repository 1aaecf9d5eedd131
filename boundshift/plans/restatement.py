"""Jobs that restate long results onto the current zones and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.operators import weights
from boundshift.operators.restate import RESTATED_COLUMNS, restate
from boundshift.plans.results import long_results, official_rows
from boundshift.session import written
from boundshift.sources.boundaries import current_zone_attributes
from boundshift.sources.reports import parsed_zone_rows
from boundshift.sources.reports import report_catalog as catalog_of
from boundshift.sources.tables import alias_rules, read_table

# The period whose restatement an official publication replaces.
OFFICIAL_PERIOD = 2021

# Shares of one zone group above this sum are reported by the audit.
SHARE_SUM_LIMIT = 100.1

PUBLISHED_COLUMNS = (
    "region", "period", "target_id", "zone_name", "category", "votes", "share",
    "eligible", "voters", "valid", "invalid", "source_ids", "source_weights",
)

PUBLISHED_SCHEMA = (
    "region string, period int, target_id int, zone_name string, category string, votes long, share double, "
    "eligible long, voters long, valid long, invalid long, source_ids string, source_weights string"
)


def published_order() -> list:
    """Order of the written published table: region, period, zone, votes descending, category."""
    return [F.col("region"), F.col("period"), F.col("target_id"), F.col("votes").desc(), F.col("category")]


class Inputs:
    """The raw tables under one folder, read lazily, plus the alias rules."""

    def __init__(self, spark: SparkSession, data_dir: str, report_lines: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {} if report_lines is None else {"report_lines": report_lines}
        self._rules: list[tuple[str, str]] | None = None
        self._parsed: DataFrame | None = None
        self._zones: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def parsed(self) -> DataFrame:
        """Report body rows read once, shared by yearly and official rows."""
        if self._parsed is None:
            self._parsed = written(parsed_zone_rows(self.table("report_lines"), self.rules).where("keep"), "zone-rows")
        return self._parsed

    @property
    def rules(self) -> list[tuple[str, str]]:
        if self._rules is None:
            self._rules = alias_rules(self.table("party_aliases"))
        return self._rules

    def long_results(self) -> DataFrame:
        return long_results(self.table("report_lines"), self.rules, self.parsed())

    def zones(self) -> DataFrame:
        if self._zones is None:
            self._zones = current_zone_attributes(self.table("boundary_features"))
        return self._zones

    def period_edges(self, by: str = "target", overlap_edges: DataFrame | None = None) -> DataFrame:
        edges = self.table("overlap_edges") if overlap_edges is None else overlap_edges
        return weights.period_edges(edges, self.zones(), by)

    def restated(self, by: str = "target", overlap_edges: DataFrame | None = None) -> DataFrame:
        return self.restated_from(self.long_results(), by, overlap_edges)

    def restated_from(self, long_results: DataFrame, by: str = "target",
                      overlap_edges: DataFrame | None = None) -> DataFrame:
        return restate(long_results, self.period_edges(by, overlap_edges), self.zones())

    def official(self) -> DataFrame:
        return official_rows(self.table("report_lines"), self.rules, self.parsed())

    def official_regions(self) -> DataFrame:
        cat = catalog_of(self.table("report_lines"))
        return cat.where(F.col("kind") == "official").select("region", F.col("period").alias("official_period")).distinct()


def share_audit(restated: DataFrame, limit: float = SHARE_SUM_LIMIT) -> DataFrame:
    """Zone groups (region, period, target, ballot) whose shares add up to more than ``limit``."""
    return (
        restated.groupBy("region", "period", "target_id", "ballot")
        # Shares have two decimal places; as such, sums are exact in any order.
        .agg(F.sum(F.col("share").cast("decimal(18,2)")).alias("share_sum"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("share_sum") > F.lit(str(limit)).cast("decimal(18,2)"))
        .withColumn("share_sum", F.col("share_sum").cast("double"))
    )


def override_with_official(restated_second: DataFrame, official_second: DataFrame, official_regions: DataFrame) -> DataFrame:
    """Replace whole periods of regions that have an official file by the official rows."""
    kept = restated_second.join(
        official_regions,
        (restated_second["region"] == official_regions["region"])
        & (restated_second["period"] == official_regions["official_period"]),
        "left_anti",
    )
    return kept.select(*PUBLISHED_COLUMNS).unionByName(official_second.select(*PUBLISHED_COLUMNS))


def published_from(inputs: Inputs, restated: DataFrame) -> DataFrame:
    """Second-ballot restated rows with the official periods swapped in."""
    second = restated.where(F.col("ballot") == "second")
    official = inputs.official().where(F.col("ballot") == "second")
    return override_with_official(second, official, inputs.official_regions())


def normalized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap fractions rescaled to sum to one per current zone and vintage."""
    edges = weights.normalize_weights(weights.keyed_edges(read_table(spark, data_dir, "overlap_edges")))
    return edges.select("region", "vintage", "source_id", "target_id", "fraction", "weight")


def period_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised edges per period served, kept where the target's state voted."""
    return Inputs(spark, data_dir).period_edges()


def restate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long results of every period restated onto current zones, with lineage."""
    return Inputs(spark, data_dir).restated().select(*RESTATED_COLUMNS)


def restate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mass-preserving restatement: weights normalised per historical zone."""
    return Inputs(spark, data_dir).restated(by="source").select(*RESTATED_COLUMNS)


def publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table: second ballot, official rows for their period."""
    inputs = Inputs(spark, data_dir)
    return published_from(inputs, inputs.restated())
