"""Jobs that turn raw report files into long, typed result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.functions.text import percent
from boundshift.sources import reports
from boundshift.sources.tables import alias_rules, read_table

LONG_RESULT_COLUMNS = (
    "region", "period", "source_id", "zone_name", "category", "ballot",
    "votes", "eligible", "voters", "valid", "invalid", "share",
)


def long_results(report_lines: DataFrame, rules: list[tuple[str, str]], parsed: DataFrame | None = None) -> DataFrame:
    """Yearly report files as one long table: one row per region, period,
    historical zone, category and ballot with a positive vote count.

    Party columns whose headers map to the same category are summed; totals
    come from the ballot's own column, else the ballot-less one (eligible and
    voters); share is 100 * votes / valid, rounded half-even to 2 places.
    """
    return long_results_by_file(report_lines, rules, parsed).select(*LONG_RESULT_COLUMNS)


def long_results_by_file(report_lines: DataFrame, rules: list[tuple[str, str]], parsed: DataFrame | None = None) -> DataFrame:
    """``long_results`` with the ``file_name`` that each row comes from."""
    rows = reports.category_votes(reports.zone_ballot_rows(report_lines, rules, "results", parsed))
    return rows.select(
        "file_name", "region", "period", "source_id", "zone_name", "category", "ballot",
        "votes", "eligible", "voters", "valid", "invalid",
        percent("votes", "valid").alias("share"),
    )


def zone_totals_of(report_lines: DataFrame) -> DataFrame:
    """The four totals per historical zone row and ballot, also for zones
    without any positive vote."""
    rows = reports.zone_ballot_rows(report_lines, [], "results")
    return rows.select(
        "region", "period", "source_id", "ballot", "zone_name", "eligible", "voters", "valid", "invalid"
    )


def official_rows(report_lines: DataFrame, rules: list[tuple[str, str]], parsed: DataFrame | None = None) -> DataFrame:
    """Official restatements on current zones as long rows (no lineage).

    Eligible and voters come from the ballot-less columns; the name cell is
    kept as written.
    """
    rows = reports.category_votes(reports.zone_ballot_rows(report_lines, rules, "official", parsed))
    return rows.select(
        "region", "period", F.col("source_id").alias("target_id"), F.col("raw_name").alias("zone_name"),
        "category", "ballot", "votes",
        percent("votes", "valid").alias("share"),
        "eligible", "voters", "valid", "invalid",
        F.lit(None).cast("string").alias("source_ids"),
        F.lit(None).cast("string").alias("source_weights"),
    )


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    return read_table(spark, data_dir, "report_lines"), alias_rules(read_table(spark, data_dir, "party_aliases"))


def tidy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long results of every yearly report file under ``data_dir``."""
    lines, rules = _inputs(spark, data_dir)
    return long_results(lines, rules)


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per historical zone, period and ballot."""
    return zone_totals_of(read_table(spark, data_dir, "report_lines"))


def read_official_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official restatement rows of every region, on current zones."""
    lines, rules = _inputs(spark, data_dir)
    return official_rows(lines, rules)


def report_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report file with region, period, kind, encoding and layout."""
    return reports.report_catalog(read_table(spark, data_dir, "report_lines"))


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, party, ballot and previous-period flag of every report column."""
    cols = reports.report_columns(read_table(spark, data_dir, "report_lines"))
    return cols.select("file_name", "position", "role", "party", "ballot", "previous")
