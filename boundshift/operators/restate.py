"""Restating per-zone results onto other zones through weighted edges.

For one region, period and ballot, with weight ``w(s,t)`` on the edge from
source ``s`` to target ``t``::

    total(t)   = sum_s w(s,t) * total(s)     over sources with results there
    votes(t,c) = sum_s w(s,t) * votes(s,c)   absent votes count 0
    share(t,c) = round_half_even(100 * votes / valid, 2)

Totals and lineage are aggregated once per target and ballot, and joined to
the sparse vote sums, so no dense zone-by-category product is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundshift.functions.text import percent, plain_decimal, truncate_count

TOTALS = ("eligible", "voters", "valid", "invalid")

RESTATED_COLUMNS = (
    "region", "period", "target_id", "zone_name", "category", "ballot", "votes", "share",
    "eligible", "voters", "valid", "invalid", "source_ids", "source_weights",
)


def restate(facts: DataFrame, edges: DataFrame, zone_names: DataFrame, min_votes: float = 1.0,
            within: Sequence[str] = ()) -> DataFrame:
    """Restate long results onto targets.

    ``facts``: region, period, source_id, category, ballot, votes and the four
    totals. ``edges``: region, period, source_id, target_id, weight (already
    normalised, expanded and filtered). ``zone_names``: region, target_id, name.
    Rows whose weighted votes, rounded to 6 places, are below ``min_votes``
    are dropped. Counts are truncated after rounding to 6 places; shares are
    taken before truncation. Edges may come in several versions, told apart by
    ``within`` columns: each version restates the same facts by itself.

    Facts meet edges in one join and are hash-partitioned once by target
    group; the totals, the lineage and the vote sums are all aggregated on
    that partitioning and joined back without another shuffle, so the
    results are read and parsed a single time.
    """
    keys = ["region", "period", "source_id"]
    group = ["region", "period", "target_id", "ballot", *within]
    e = edges.select("region", "period", "source_id", "target_id", "weight", *within)
    joined = facts.select("region", "period", "source_id", "category", "ballot", "votes", *TOTALS).join(e, keys).repartition(
        *group
    )
    per_source = joined.groupBy(*group, "source_id").agg(
        F.first("weight").alias("weight"), *[F.max(c).alias(c) for c in TOTALS]
    )
    per_target = per_source.groupBy(*group).agg(
        *[F.coalesce(F.sum(F.col("weight") * F.col(c)), F.lit(0.0)).alias(f"{c}_w") for c in TOTALS],
        F.array_sort(F.collect_list(F.struct("source_id", "weight"))).alias("lineage"),
    )
    votes = (
        joined.groupBy(*group, "category")
        .agg(F.coalesce(F.sum(F.col("weight") * F.col("votes")), F.lit(0.0)).alias("votes_w"))
        .where(F.round("votes_w", 6) >= min_votes)
    )
    names = zone_names.select("region", "target_id", F.col("name").alias("zone_name"))
    joined_back = votes.join(per_target, group).join(names, ["region", "target_id"], "left")
    return joined_back.select(
        *within, "region", "period", "target_id", "zone_name", "category", "ballot",
        truncate_count("votes_w").alias("votes"),
        percent("votes_w", "valid_w").alias("share"),
        *[truncate_count(f"{c}_w").alias(c) for c in TOTALS],
        F.array_join(F.transform("lineage", lambda x: x["source_id"].cast("string")), ", ").alias("source_ids"),
        F.array_join(F.transform("lineage", lambda x: F.coalesce(plain_decimal(x["weight"]), F.lit("NA"))), ", ").alias(
            "source_weights"
        ),
    )
