"""Keeping the published table current as report files arrive.

The published table is stored as committed increments, each holding the
complete published rows of the (region, period) pairs it recomputed. The
current table takes, for every pair, the rows of its newest increment, so an
arrival rewrites only the pairs it touches and a rerun of an increment
replaces rather than duplicates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift import sinks
from boundshift.plans.jobs import audit, work_dir
from boundshift.plans.restatement import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, Inputs, published_from
from boundshift.session import written
from boundshift.sources.reports import file_attributes
from boundshift.sources.tables import read_table

# So many times do report files arrive in ``incremental_publish``.
ARRIVALS = 4


def affected_pairs(arrived_lines: DataFrame) -> DataFrame:
    """(region, period) pairs whose published rows depend on the arrived files."""
    attrs = file_attributes(F.col("file_name"))
    return arrived_lines.select(attrs["region"].alias("region"), attrs["period"].alias("period")).distinct()


def publish_increment(spark: SparkSession, data_dir: str, landed: DataFrame, arrived: Column, base: str) -> str:
    """Recompute and commit the published rows touched by one arrival.

    ``landed`` holds every report line received so far; ``arrived`` selects
    the lines of the files that just came in. Restated rows are written once
    and feed both the audit and the published rows.
    """
    pairs = affected_pairs(landed.where(arrived))
    attrs = file_attributes(F.col("file_name"))
    scoped = landed.withColumn("region", attrs["region"]).withColumn("period", attrs["period"]).join(
        pairs, ["region", "period"], "left_semi"
    ).drop("region", "period")
    inputs = Inputs(spark, data_dir, report_lines=scoped)
    restated = written(inputs.restated(), "restated")
    audit(restated)
    rows = published_from(inputs, restated).join(pairs, ["region", "period"], "left_semi")
    run = sinks.new_run(base)
    sinks.write_table(rows.select(*PUBLISHED_COLUMNS), f"{run}/rows")
    pairs.write.parquet(f"{run}/pairs")
    sinks.commit_run(spark, run)
    return run


def current_table(spark: SparkSession, base: str) -> DataFrame:
    """Published rows of every (region, period) from the newest increment that computed it.

    That is known from the computed pairs, not from the rows: a pair whose new
    result is empty has no rows left.
    """
    fs, commits = sinks._fs(spark, f"{base}/{sinks.COMMITS}")
    names = [s.getPath().getName() for s in fs.listStatus(commits)] if fs.exists(commits) else []
    runs = [f"{base}/{n}" for n in names if not n.startswith((".", "_"))]
    if not runs:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    # The base may lie in a run folder itself.
    increment = F.regexp_extract("_metadata.file_path", r"/(run-[^/]+)/(?:rows|pairs)/[^/]+$", 1).alias("increment")
    pairs = spark.read.schema("region string, period int").parquet(*[f"{r}/pairs" for r in runs]).select("region", "period", increment)
    newest = pairs.groupBy("region", "period").agg(F.max("increment").alias("increment"))
    rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(*[f"{r}/rows" for r in runs]).select(*PUBLISHED_COLUMNS, increment)
    return rows.join(newest, ["region", "period", "increment"], "left_semi").select(*PUBLISHED_COLUMNS)


def incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish report files as they arrive, one increment per arrival.

    Each arrival brings the files of some regions and periods, in no order of either.
    """
    base = sinks.new_run(work_dir(spark, "incremental_publish"))
    attrs = file_attributes(F.col("file_name"))
    lines = read_table(spark, data_dir, "report_lines").where(attrs["period"].isNotNull())
    arrival = F.pmod(F.xxhash64(attrs["region"], attrs["period"]), F.lit(ARRIVALS))
    for k in sorted(r["k"] for r in lines.select(arrival.alias("k")).distinct().collect()):
        publish_increment(spark, data_dir, lines.where(arrival <= k), arrival == k, base)
    return current_table(spark, base)
