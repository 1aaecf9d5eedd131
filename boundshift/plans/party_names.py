"""Small parties that may run under two names in different years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.plans.restatement import Inputs
from boundshift.session import written

# A short form of several letters is an abbreviation; one that begins words needs more of them.
INITIALS_LETTERS, PART_LETTERS = 2, 4


def short_forms(names: DataFrame) -> DataFrame:
    """(category, full_category, kind) for every category of ``names`` that is a short form of another.

    'initials': the first characters of all words. 'part': its words begin
    consecutive words of the full name. Both are found by equal keys, so
    names are never compared with all others.
    """
    words = names.select("category", F.filter(F.split("category", "_"), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    full = words.select(F.col("category").alias("full_category"), F.col("words").alias("full_words"))
    letters = F.array_join(F.transform("full_words", lambda w: F.substring(w, 1, 1)), "")
    single = words.where((F.size("words") == 1) & (F.length("category") >= INITIALS_LETTERS))
    initials = single.join(full.withColumn("category", letters), "category").select("category", "full_category", F.lit("initials").alias("kind"))

    places = full.select("full_category", "full_words", F.posexplode("full_words").alias("place", "word"))
    begins = places.select("full_category", "full_words", "place", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("size"), "word")
    begins = begins.withColumn("first", F.substring("word", F.lit(1), F.col("size")))
    long = words.where(F.length("category") >= PART_LETTERS).withColumn("first", F.col("words")[0])
    span = F.slice("full_words", F.col("place") + 1, F.size("words"))
    fits = (F.size(span) == F.size("words")) & F.forall(F.arrays_zip(span.alias("whole"), F.col("words").alias("part")), lambda p: p["whole"].startswith(p["part"]))
    parts = long.join(begins, "first").where(fits).select("category", "full_category", F.lit("part").alias("kind"))
    return initials.union(parts).where("category <> full_category").groupBy("category", "full_category").agg(F.min("kind").alias("kind"))


def name_links(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Short forms among the categories of ``rows`` (region, period, category) that never ran beside their full name.

    Categories that are in ``codes`` (code) have been merged already and are left out.
    """
    runs = rows.select("region", "period", "category").distinct().join(codes.select(F.col("code").alias("category")), "category", "left_anti")
    runs = written(runs, "category-runs")
    pairs = short_forms(runs.select("category").distinct())
    beside = pairs.join(runs, "category").join(runs.withColumnRenamed("category", "full_category"), ["region", "period", "full_category"])
    apart = pairs.join(beside.select("category", "full_category").distinct(), ["category", "full_category"], "left_anti")
    periods = runs.groupBy("category").agg(F.array_sort(F.collect_set("period")).alias("periods"))
    return apart.join(periods, "category").join(periods.toDF("full_category", "full_periods"), "full_category").select(
        "category", "full_category", "kind", "periods", "full_periods")


def party_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of party names of which one may be short for the other."""
    inputs = Inputs(spark, data_dir)
    return name_links(inputs.long_results(), inputs.table("party_aliases"))
