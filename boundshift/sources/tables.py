"""Reading the input tables, and the few small rule tables the jobs need."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "report_lines",
    "boundary_features",
    "census_points",
    "overlap_edges",
    "party_labels",
    "party_aliases",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def alias_rules(party_aliases: DataFrame) -> list[tuple[str, str]]:
    """The ordered ``(pattern, code)`` spelling rules.

    The rules are configuration, not data: written by people, they don't grow
    with the reports, and become a constant of the plans that use them.
    """
    return [(r["pattern"], r["code"]) for r in party_aliases.select("ord", "pattern", "code").orderBy("ord").collect()]


def require_rows(df: DataFrame, name: str) -> None:
    """Fail when a required input has no rows."""
    if df.limit(1).count() == 0:
        raise ValueError(f"required input {name} is empty")
