"""Documents for the results pages of current zones: one line chart each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift import sinks
from boundshift.functions.geo import let
from boundshift.plans.analysis import labels_by_code
from boundshift.plans.jobs import work_dir
from boundshift.plans.restatement import Inputs, published_from

DOCUMENT_SCHEMA = (
    "region string, target_id int, zone_name string, periods array<int>, "
    "series array<struct<category:string,label:string,shares:array<double>>>"
)


def zone_documents(published: DataFrame, zones: DataFrame, labels: DataFrame) -> DataFrame:
    """One document per zone: its periods, and the share of each of its categories in each of them.

    ``labels`` has one label per code. Periods and series are sorted. A
    category without a row in one of the periods has a share of 0 there; a
    published null stays null.
    """
    of_category = published.groupBy("region", "target_id", "category").agg(F.collect_list(F.struct("period", "share")).alias("points"))
    named = of_category.join(labels.withColumnRenamed("code", "category"), "category", "left")
    pages = named.groupBy("region", "target_id").agg(F.array_sort(F.collect_list(F.struct("category", "label", "points"))).alias("found"))
    periods = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda s: s["points"]["period"]))))
    pages = pages.withColumn("periods", periods)

    def shares(points):
        share_of = F.map_from_entries(points)
        return let(share_of, lambda known: F.transform("periods", lambda p: F.when(F.map_contains_key(known, p), F.try_element_at(known, p)).otherwise(0.0)))

    series = F.transform("found", lambda s: F.struct(s["category"].alias("category"), s["label"].alias("label"), shares(s["points"]).alias("shares")))
    names = zones.select("region", "target_id", F.col("name").alias("zone_name"))
    return pages.withColumn("series", series).join(names, ["region", "target_id"], "left").select("region", "target_id", "zone_name", "periods", "series")


def run_zone_pages(spark: SparkSession, data_dir: str, out_base: str) -> str:
    """Write the documents of all zones as JSON lines; returns the run folder."""
    inputs = Inputs(spark, data_dir)
    documents = zone_documents(published_from(inputs, inputs.restated()), inputs.zones(), labels_by_code(inputs.table("party_labels")))
    run = sinks.new_run(out_base)
    sinks.write_json(documents, f"{run}/zone_pages")
    sinks.commit_run(spark, run)
    return run


def zone_page_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line-chart documents of all current zones and read them back."""
    run = run_zone_pages(spark, data_dir, work_dir(spark, "zone_page_series"))
    return spark.read.schema(DOCUMENT_SCHEMA).json(f"{run}/zone_pages")
