"""Batch jobs that write their results, with restart-safe outputs.

Each job takes input and output locations. Outputs go to a fresh run folder
that is committed only when complete (see ``boundshift.sinks``), so a job
stopped half way leaves the last committed output visible and a rerun
replaces it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift import sinks
from boundshift.operators.restate import RESTATED_COLUMNS
from boundshift.plans import geometry, inspection
from boundshift.plans.geometry import Layers, as_overlap_edges, population_crosswalk
from boundshift.plans.restatement import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, Inputs, published_from, published_order, share_audit
from boundshift.session import shared_folder, written

log = logging.getLogger("boundshift")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the session's shared checkpoint folder."""
    return f"{shared_folder(spark)}/{name}"


def _write_published(published: DataFrame, run: str) -> None:
    sinks.write_csv(published.select(*PUBLISHED_COLUMNS), f"{run}/published_csv", published_order())
    sinks.write_table(published.select(*PUBLISHED_COLUMNS), f"{run}/published", "period")


def read_published(spark: SparkSession, out_base: str) -> DataFrame:
    """The typed published table of the newest committed run."""
    run = sinks.latest_run(spark, out_base)
    if run is None:
        raise FileNotFoundError(f"no committed run under {out_base}")
    return spark.read.parquet(f"{run}/published").select(*PUBLISHED_COLUMNS)


def audit(restated: DataFrame) -> int:
    """Count and log the zone groups whose shares add up to more than 100.1."""
    offenders = share_audit(restated).count()
    log.warning("share audit: %d zone groups sum to more than 100.1 percent", offenders)
    return offenders


def run_restate_history(spark: SparkSession, data_dir: str, out_base: str) -> str:
    """Raw reports, overlap tables, zones and official files to the published table.

    Writes the long results and restated rows (both partitioned by period)
    and the published output as CSV and typed table; returns the run folder.
    """
    inputs = Inputs(spark, data_dir)
    run = sinks.new_run(out_base)
    sinks.write_table(inputs.long_results(), f"{run}/long_results", "period")
    long_results = spark.read.parquet(f"{run}/long_results")
    restated = inputs.restated_from(long_results)
    sinks.write_table(restated.select(*RESTATED_COLUMNS), f"{run}/restated", "period")
    restated = spark.read.parquet(f"{run}/restated")
    audit(restated)
    _write_published(published_from(inputs, restated), run)
    sinks.commit_run(spark, run)
    return run


def run_publish(spark: SparkSession, data_dir: str, out_base: str, overlap_edges: DataFrame | None = None) -> str:
    """Audit, override with official rows and write the published table.

    The restated rows are written first, sorted by period, zone and ballot
    descending, and feed the audit and both outputs.
    """
    inputs = Inputs(spark, data_dir)
    run = sinks.new_run(out_base)
    restated = inputs.restated(overlap_edges=overlap_edges).select(*RESTATED_COLUMNS)
    sinks.write_table(restated.orderBy("period", "region", "target_id", F.desc("ballot")), f"{run}/restated")
    restated = spark.read.schema(restated.schema).parquet(f"{run}/restated")
    audit(restated)
    _write_published(published_from(inputs, restated), run)
    sinks.commit_run(spark, run)
    return run


def run_build_crosswalk(spark: SparkSession, data_dir: str, out_base: str) -> str:
    """Population crosswalk written as one tab-separated table per region and vintage."""
    run = sinks.new_run(out_base)
    crosswalk = population_crosswalk(Layers(spark, data_dir).placed())
    sinks.write_tsv_tables(crosswalk, f"{run}/crosswalk", "region", "vintage")
    sinks.commit_run(spark, run)
    return run


def read_crosswalk(spark: SparkSession, run: str) -> DataFrame:
    """A written crosswalk back as (region, vintage, source_id, target_id, population, fraction)."""
    df = (
        spark.read.option("header", True).option("sep", "\t")
        .schema("source_id int, target_id int, population long, fraction double, region string, vintage int")
        .csv(f"{run}/crosswalk")
    )
    return df.select("region", "vintage", "source_id", "target_id", "population", "fraction")


def run_restate_from_points(spark: SparkSession, data_dir: str, out_base: str) -> str:
    """Build the point crosswalk, then restate and publish with it.

    ``out_base`` belongs to one set of inputs: a rerun after a stop goes on
    from the crosswalk that was written there. Once the published table is
    committed, the next run builds the crosswalk anew.
    """
    cw_base, published = f"{out_base.rstrip('/')}/crosswalk", f"{out_base.rstrip('/')}/published"
    built, done = sinks.latest_run(spark, cw_base), sinks.latest_run(spark, published)
    if built is None or done is not None and done.rsplit("/", 1)[1] > built.rsplit("/", 1)[1]:
        built = run_build_crosswalk(spark, data_dir, cw_base)
    return run_publish(spark, data_dir, published, as_overlap_edges(read_crosswalk(spark, built)))


def publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published table, as CSV and typed, and read it back."""
    base = sinks.new_run(work_dir(spark, "publish"))
    run_publish(spark, data_dir, base)
    return read_published(spark, base)


def build_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the population crosswalk, a table per region and vintage, and read it back."""
    return read_crosswalk(spark, run_build_crosswalk(spark, data_dir, sinks.new_run(work_dir(spark, "build_crosswalk"))))


def restate_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table restated through the crosswalk built from census points."""
    base = sinks.new_run(work_dir(spark, "restate_from_points"))
    run_restate_from_points(spark, data_dir, base)
    return read_published(spark, f"{base}/published")


def audit_share_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated zone groups whose shares add up to more than 100.1; their number is logged."""
    offenders = written(share_audit(Inputs(spark, data_dir).restated()), "share-audit")
    log.warning("share audit: %d zone groups sum to more than 100.1 percent", offenders.count())
    return offenders


def tidy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long results, partitioned by period, and read them back."""
    rows = Inputs(spark, data_dir).long_results()
    run = sinks.new_run(work_dir(spark, "tidy_results"))
    sinks.write_table(rows, f"{run}/long_results", "period")
    sinks.commit_run(spark, run)
    return spark.read.schema(rows.schema).parquet(f"{run}/long_results").select(*rows.columns)


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long results and, beside them, the rows and cells the parse drops or can't read; returns these."""
    rejects = inspection.report_rejects(spark, data_dir)
    run = sinks.new_run(work_dir(spark, "report_rejects"))
    sinks.write_table(Inputs(spark, data_dir).long_results(), f"{run}/long_results", "period")
    sinks.write_table(rejects, f"{run}/rejects")
    sinks.commit_run(spark, run)
    return spark.read.schema(rejects.schema).parquet(f"{run}/rejects")


def point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined census points as a table of their own and read it back."""
    rejects = geometry.point_rejects(spark, data_dir)
    run = sinks.new_run(work_dir(spark, "point_rejects"))
    sinks.write_table(rejects, f"{run}/rejects")
    sinks.commit_run(spark, run)
    return spark.read.schema(rejects.schema).parquet(f"{run}/rejects")


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch into the session's work folder and read the result back."""
    base = work_dir(spark, "restate_history")
    run_restate_history(spark, data_dir, base)
    return read_published(spark, base)


def merge_official_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert official rows into a written table, replacing their period wholesale.

    The table to merge into holds the restated second-ballot rows of every
    period. Each merge writes a new version and commits it, so readers see
    the old table or the whole new one. It is applied twice here because a
    second application must change nothing.
    """
    inputs = Inputs(spark, data_dir)
    base = sinks.new_run(work_dir(spark, "merge_official_period"))
    commit_table(inputs.restated().where(F.col("ballot") == "second").select(*PUBLISHED_COLUMNS), base)
    for _ in range(2):
        merge_official(inputs, base)
    return read_table_version(spark, base)


def commit_table(table: DataFrame, base: str) -> None:
    """Write ``table`` as the newest version under ``base``."""
    run = sinks.new_run(base)
    sinks.write_table(table, f"{run}/table", "region", "period")
    sinks.commit_run(table.sparkSession, run)


def read_table_version(spark: SparkSession, base: str) -> DataFrame:
    """The newest committed version under ``base``."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{sinks.latest_run(spark, base)}/table").select(*PUBLISHED_COLUMNS)


def merge_official(inputs: Inputs, base: str) -> None:
    """Replace the periods that have an official file in the table under ``base``."""
    official = inputs.official().where(F.col("ballot") == "second")
    commit_table(merge_period(read_table_version(inputs.spark, base), official, inputs.official_regions()), base)


def merge_period(table: DataFrame, official: DataFrame, official_regions: DataFrame) -> DataFrame:
    """Rows of ``table`` outside the official (region, period) pairs, plus the official rows."""
    kept = table.join(
        official_regions.withColumnRenamed("official_period", "period"), ["region", "period"], "left_anti"
    )
    return kept.select(*PUBLISHED_COLUMNS).unionByName(official.select(*PUBLISHED_COLUMNS))
