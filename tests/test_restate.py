from boundshift.operators.restate import restate
from boundshift.operators.weights import normalize_weights

# Made-up results for one period and ballot: three historical zones, one of
# them without any overlap edge.
TOTALS = {1: (1000, 801, 781, 20), 2: (2000, 1500, 1480, 20), 3: (500, 400, 400, 0)}
VOTES = {1: {"union": 401, "spd": 380}, 2: {"union": 700, "spd": 677, "klein": 100, "mini": 3}, 3: {"spd": 400}}
EDGES = [(1, 10, 0.75), (1, 20, 0.25), (2, 10, 0.25), (2, 20, 0.25), (2, 30, 0.5)]

EXPECTED = {
    (10, "union"): (475, 49.78, 1250, 975, 955, 20, "1, 2", "0.75, 0.25"),
    (10, "spd"): (454, 47.53, 1250, 975, 955, 20, "1, 2", "0.75, 0.25"),
    (10, "klein"): (25, 2.62, 1250, 975, 955, 20, "1, 2", "0.75, 0.25"),
    (20, "union"): (550, 48.70, 1500, 1150, 1130, 20, "1, 2", "0.5, 0.5"),
    (20, "spd"): (528, 46.75, 1500, 1150, 1130, 20, "1, 2", "0.5, 0.5"),
    (20, "klein"): (50, 4.42, 1500, 1150, 1130, 20, "1, 2", "0.5, 0.5"),
    (20, "mini"): (1, 0.13, 1500, 1150, 1130, 20, "1, 2", "0.5, 0.5"),
    (30, "union"): (700, 47.30, 2000, 1500, 1480, 20, "2", "1"),
    (30, "spd"): (677, 45.74, 2000, 1500, 1480, 20, "2", "1"),
    (30, "klein"): (100, 6.76, 2000, 1500, 1480, 20, "2", "1"),
    (30, "mini"): (3, 0.20, 2000, 1500, 1480, 20, "2", "1"),
}


def _inputs(spark):
    facts = spark.createDataFrame(
        [("r", 1965, s, c, "second", v, *TOTALS[s]) for s, cats in VOTES.items() for c, v in cats.items()],
        "region string, period int, source_id int, category string, ballot string, votes long, "
        "eligible long, voters long, valid long, invalid long",
    )
    edges = spark.createDataFrame(
        [("r", 1965, 1965, s, t, f) for s, t, f in EDGES],
        "region string, vintage int, period int, source_id int, target_id int, fraction double",
    )
    names = spark.createDataFrame([("r", t, f"zone {t}") for t in (10, 20, 30)], "region string, target_id int, name string")
    return facts, edges, names


def test_golden_restatement(spark):
    facts, edges, names = _inputs(spark)
    rows = restate(facts, normalize_weights(edges), names).collect()
    got = {
        (r["target_id"], r["category"]): (
            r["votes"], r["share"], r["eligible"], r["voters"], r["valid"], r["invalid"], r["source_ids"], r["source_weights"]
        )
        for r in rows
    }
    assert got == EXPECTED
    assert {r["zone_name"] for r in rows} == {"zone 10", "zone 20", "zone 30"}


def test_weights_sum_to_one_per_target(spark):
    _, edges, _ = _inputs(spark)
    sums = normalize_weights(edges).groupBy("target_id").sum("weight").collect()
    assert all(abs(r[1] - 1.0) < 1e-12 for r in sums)


def test_source_weights_conserve_totals(spark):
    facts, edges, names = _inputs(spark)
    rows = restate(facts, normalize_weights(edges, by="source"), names, min_votes=0.0).collect()
    by_target = {r["target_id"]: r["valid"] for r in rows}
    # sources 1 and 2 keep their valid votes (781 + 1480) up to truncation
    assert abs(sum(by_target.values()) - (781 + 1480)) <= len(by_target)


def test_identity_crosswalk_changes_nothing(spark):
    facts, _, names = _inputs(spark)
    ident = spark.createDataFrame(
        [("r", 1965, 1965, s, s, 1.0) for s in (1, 2, 3)],
        "region string, vintage int, period int, source_id int, target_id int, fraction double",
    )
    names = spark.createDataFrame([("r", s, "z") for s in (1, 2, 3)], "region string, target_id int, name string")
    rows = restate(facts, normalize_weights(ident), names).collect()
    assert {(r["target_id"], r["category"], r["votes"]) for r in rows} == {
        (s, c, v) for s, cats in VOTES.items() for c, v in cats.items()
    }
