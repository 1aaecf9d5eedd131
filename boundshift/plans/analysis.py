"""Analyses of the long results, the crosswalk and the published table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boundshift.functions.calendar import vintage_of_period
from boundshift.functions.text import percent, round_half_even
from boundshift.operators import weights
from boundshift.plans.restatement import OFFICIAL_PERIOD, Inputs, published_from
from boundshift.plans.results import zone_totals_of
from boundshift.session import written
from boundshift.sources.reports import report_catalog as catalog_of
from boundshift.sources.tables import read_table

ZONE = ["region", "period", "target_id"]


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return published_from(inputs, inputs.restated())


def _ranked(published: DataFrame) -> DataFrame:
    """Published rows with their rank in the zone: votes descending, then category."""
    w = Window.partitionBy(*ZONE).orderBy(F.desc("votes"), F.asc("category"))
    return published.withColumn("rank", F.row_number().over(w))


def labels_by_code(party_labels: DataFrame) -> DataFrame:
    """One label per code: the smallest in UTF-8 byte order."""
    return party_labels.groupBy("code").agg(F.min("label").alias("label"))


# ---------------------------------------------------------------- published table


def vote_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each category's share since the zone's previous published period."""
    pub = _published(spark, data_dir).select("region", "target_id", "category", "period", "share")
    periods = pub.select("region", "target_id", "period").distinct()
    prev = periods.withColumn(
        "previous_period", F.lag("period").over(Window.partitionBy("region", "target_id").orderBy("period"))
    ).where(F.col("previous_period").isNotNull())
    before = pub.select(
        "region", "target_id", "category",
        F.col("period").alias("previous_period"), F.col("share").alias("previous_share"),
    )
    return (
        pub.join(prev, ["region", "target_id", "period"])
        .join(before, ["region", "target_id", "category", "previous_period"])
        .select(
            "region", "target_id", "category", "period", "previous_period", "share", "previous_share",
            round_half_even(F.col("share") - F.col("previous_share")).alias("swing"),
        )
    )


def turnout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnout and invalid-vote rate per current zone and period."""
    pub = _published(spark, data_dir)
    zone = pub.groupBy(*ZONE).agg(*[F.max(c).alias(c) for c in ("eligible", "voters", "valid", "invalid")])
    return zone.select(
        *ZONE, "eligible", "voters", "valid", "invalid",
        percent("voters", "eligible").alias("turnout"),
        percent("invalid", "voters").alias("invalid_rate"),
    )


def winners(published: DataFrame) -> DataFrame:
    """Leading category, runner-up and share margin per zone and period."""
    ranked = _ranked(published).where(F.col("rank") <= 2)
    agg = ranked.groupBy(*ZONE).agg(
        F.max(F.when(F.col("rank") == 1, F.col("category"))).alias("winner"),
        F.max(F.when(F.col("rank") == 1, F.col("votes"))).alias("winner_votes"),
        F.max(F.when(F.col("rank") == 1, F.col("share"))).alias("winner_share"),
        F.max(F.when(F.col("rank") == 2, F.col("category"))).alias("runner_up"),
        F.max(F.when(F.col("rank") == 2, F.col("share"))).alias("runner_up_share"),
    )
    return agg.select(
        *ZONE, "winner", "winner_votes", "runner_up",
        F.when(F.col("runner_up").isNotNull(), round_half_even(F.col("winner_share") - F.col("runner_up_share"))).alias(
            "margin"
        ),
    )


def zone_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner, runner-up and margin in every current zone and period."""
    return winners(_published(spark, data_dir))


def leading_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories by votes in every current zone and period."""
    ranked = _ranked(_published(spark, data_dir)).where(F.col("rank") <= 3)
    return ranked.select(*ZONE, F.col("rank").cast("int"), "category", "votes", "share")


def fragmentation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective number of categories, 1 / sum(p^2), per zone and period."""
    pub = _published(spark, data_dir)
    agg = pub.groupBy(*ZONE).agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum(F.col("votes").cast("double")).alias("total"),
        F.sum(F.col("votes").cast("double") * F.col("votes")).alias("squares"),
    )
    return agg.select(
        *ZONE, "categories",
        F.when(F.col("squares") > 0, F.col("total") * F.col("total") / F.col("squares")).alias("effective_number"),
    )


def winner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive published periods with the same winner in a zone."""
    win = winners(_published(spark, data_dir)).select("region", "target_id", "period", F.col("winner").alias("category"))
    by_zone = Window.partitionBy("region", "target_id").orderBy("period")
    by_cat = Window.partitionBy("region", "target_id", "category").orderBy("period")
    runs = win.withColumn("run", F.row_number().over(by_zone) - F.row_number().over(by_cat))
    return runs.groupBy("region", "target_id", "category", "run").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).cast("int").alias("periods"),
    ).select("region", "target_id", "first_period", "category", "last_period", "periods")


def compare_official_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed 2021 restatement against the official 2021 figures."""
    inputs = Inputs(spark, data_dir)
    key = ["region", "target_id", "category"]
    est = inputs.restated().where((F.col("ballot") == "second") & (F.col("period") == OFFICIAL_PERIOD)).select(
        *key, F.col("votes").alias("estimate_votes"), F.col("share").alias("estimate_share")
    )
    off = inputs.official().where((F.col("ballot") == "second") & (F.col("period") == OFFICIAL_PERIOD)).select(
        *key, F.col("votes").alias("official_votes"), F.col("share").alias("official_share")
    )
    both = est.join(off, key, "full_outer")
    return both.select(
        *key, "estimate_votes", "official_votes", "estimate_share", "official_share",
        (F.col("official_votes") - F.col("estimate_votes")).alias("diff_votes"),
        round_half_even(F.col("official_share") - F.col("estimate_share")).alias("diff_share"),
    )


def lower_median(c: str) -> Column:
    """The element at position ceil(n/2) in ascending order (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each category stood and how strong it was, per period."""
    pub = _published(spark, data_dir)
    return pub.groupBy("period", "category").agg(
        F.count_distinct("region", "target_id").alias("zones"),
        F.sum("votes").alias("votes"),
        F.max("share").alias("max_share"),
        lower_median("share").alias("median_share"),
    )


def share_trend(spark: SparkSession, data_dir: str, min_periods: int = 3) -> DataFrame:
    """Least-squares slope of a category's share over periods in each zone."""
    pub = _published(spark, data_dir)
    agg = pub.groupBy("region", "target_id", "category").agg(
        F.count(F.lit(1)).alias("periods"),
        F.regr_slope("share", F.col("period").cast("double")).alias("slope"),
        F.avg("share").alias("mean_share"),
    )
    return agg.where(F.col("periods") >= min_periods).select(
        "region", "target_id", "category", "periods", "slope", "mean_share",
    )


def wide_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published shares pivoted into one column per category, 0 where a category is absent.

    The published rows are written once, so that listing the categories
    doesn't compute them a second time.
    """
    pub = written(_published(spark, data_dir).select(*ZONE, "category", "share"), "shares")
    names = [r["category"] for r in pub.select("category").where("category is not null").distinct().orderBy("category").collect()]
    return pub.groupBy(*ZONE).pivot("category", names).agg(F.first("share")).fillna(0.0, subset=names)


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published lineage strings unpacked into one row per contributing source."""
    pub = _published(spark, data_dir).where(F.col("source_ids").isNotNull())
    lists = pub.select(*ZONE, "source_ids", "source_weights").dropDuplicates(ZONE)
    pairs = lists.select(
        *ZONE,
        F.posexplode(F.arrays_zip(F.split("source_ids", ", ").alias("s"), F.split("source_weights", ", ").alias("w"))).alias(
            "pos", "pair"
        ),
    )
    return pairs.select(
        *ZONE,
        F.col("pair")["s"].cast("int").alias("source_id"),
        F.col("pair")["w"].try_cast("double").alias("weight"),
        (F.col("pos") + 1).cast("int").alias("position"),
    )


def published_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows with each category's readable party label."""
    pub = _published(spark, data_dir)
    labels = labels_by_code(read_table(spark, data_dir, "party_labels"))
    return pub.join(labels, pub["category"] == labels["code"], "left").select(
        *ZONE, "category", "label", "votes", "share"
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of each category's share across zones per period.

    ``percentile_approx`` keeps a bounded sketch per group, so huge groups
    need no sort; ranks are within n / accuracy of the exact ones.
    """
    pub = _published(spark, data_dir)
    q = F.percentile_approx("share", [0.25, 0.5, 0.75], accuracy)
    agg = pub.groupBy("period", "category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("period", "category", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def conservation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid votes before and after restating per region, period and ballot."""
    inputs = Inputs(spark, data_dir)
    raw = zone_totals_of(inputs.table("report_lines")).groupBy("region", "period", "ballot").agg(
        F.sum("valid").alias("raw_valid")
    )
    per_target = inputs.restated().select("region", "period", "target_id", "ballot", "valid").dropDuplicates(
        ["region", "period", "target_id", "ballot"]
    )
    restated = per_target.groupBy("region", "period", "ballot").agg(F.sum("valid").alias("restated_valid"))
    both = raw.join(restated, ["region", "period", "ballot"], "full_outer")
    return both.select(
        "region", "period", "ballot", "raw_valid", "restated_valid",
        F.when(F.col("raw_valid") != 0, F.col("restated_valid") / F.col("raw_valid")).alias("ratio"),
    )


# ---------------------------------------------------------------- long results


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes and shares per category, period and ballot over all historical zones."""
    inputs = Inputs(spark, data_dir)
    votes = inputs.long_results().groupBy("period", "category", "ballot").agg(F.sum("votes").alias("votes"))
    valid = zone_totals_of(inputs.table("report_lines")).groupBy("period", "ballot").agg(F.sum("valid").alias("valid"))
    return votes.join(valid, ["period", "ballot"], "left").select(
        "period", "category", "ballot", "votes", "valid", percent("votes", "valid", digits=None).alias("share")
    )


def ballot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second- minus first-ballot share per historical zone and category."""
    tidy = Inputs(spark, data_dir).long_results()
    key = ["region", "period", "source_id", "category"]
    first = tidy.where(F.col("ballot") == "first").select(*key, F.col("share").alias("first_share"))
    second = tidy.where(F.col("ballot") == "second").select(*key, F.col("share").alias("second_share"))
    return first.join(second, key).select(
        *key, "first_share", "second_share",
        round_half_even(F.col("second_share") - F.col("first_share")).alias("split"),
    )


def dense_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone row and ballot with every category of its region and period."""
    inputs = Inputs(spark, data_dir)
    tidy = inputs.long_results()
    totals = zone_totals_of(inputs.table("report_lines")).select("region", "period", "source_id", "ballot")
    categories = tidy.select("region", "period", "category").distinct()
    facts = tidy.select("region", "period", "source_id", "ballot", "category", "votes")
    grid = totals.join(categories, ["region", "period"])
    return grid.join(facts, ["region", "period", "source_id", "ballot", "category"], "left").select(
        "region", "period", "source_id", "ballot", "category", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes")
    )


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category of the long results with its label and period span."""
    inputs = Inputs(spark, data_dir)
    cats = inputs.long_results().groupBy("category").agg(
        F.count_distinct("period").alias("periods"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    labels = labels_by_code(inputs.table("party_labels"))
    return cats.join(labels, cats["category"] == labels["code"], "left").select(
        "category", "label", "periods", "first_period", "last_period"
    )


# ---------------------------------------------------------------- crosswalk


def vintage_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boundary vintage of every period that has a yearly report."""
    cat = catalog_of(read_table(spark, data_dir, "report_lines")).where(F.col("kind") == "results")
    return cat.groupBy("period").agg(F.count_distinct("region").alias("regions")).select(
        "period", vintage_of_period("period").alias("vintage"), "regions"
    )


def crosswalk_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the given overlap fractions per historical zone."""
    edges = weights.keyed_edges(read_table(spark, data_dir, "overlap_edges"))
    return edges.groupBy("region", "vintage", "source_id").agg(
        F.count(F.lit(1)).alias("targets"),
        F.sum("fraction").alias("fraction_sum"),
        F.max("fraction").alias("max_fraction"),
        F.count(F.when(F.col("fraction") == 0, 1)).alias("zero_edges"),
        F.count(F.when(F.col("status") == "sliver", 1)).alias("slivers"),
    )


def lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which historical zones feed each current zone per period, and how strongly."""
    edges = Inputs(spark, data_dir).period_edges()
    return edges.groupBy("region", "period", "target_id").agg(
        F.count(F.lit(1)).alias("sources"),
        F.max_by("source_id", F.struct(F.col("weight"), -F.col("source_id"))).alias("top_source"),
        F.max("weight").alias("top_weight"),
        F.sum("weight").alias("weight_sum"),
    )


def coverage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and weight removed by the state coverage rule per region and period."""
    inputs = Inputs(spark, data_dir)
    edges = weights.normalize_weights(weights.keyed_edges(inputs.table("overlap_edges")))
    expanded = weights.with_target_state(weights.expand_periods(edges), inputs.zones())
    kept = weights.covered_flag(expanded)
    return kept.groupBy("region", "period").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("kept"), 1)).alias("kept"),
        F.count(F.when(~F.col("kept"), 1)).alias("dropped"),
        F.coalesce(F.sum(F.when(~F.col("kept"), F.coalesce(F.col("weight"), F.lit(0.0)))), F.lit(0.0)).alias(
            "dropped_weight"
        ),
    )


def unmatched_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical zones with results but no kept edge: their votes are lost."""
    inputs = Inputs(spark, data_dir)
    tidy = inputs.long_results()
    edges = inputs.period_edges().select("region", "period", "source_id").distinct()
    lost = tidy.join(edges, ["region", "period", "source_id"], "left_anti")
    return lost.groupBy("region", "period", "source_id", "ballot").agg(
        F.max("valid").alias("valid"),
        F.sum("votes").alias("votes"),
        F.count(F.lit(1)).alias("categories"),
    )
