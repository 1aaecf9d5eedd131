from boundshift.operators import weights
from boundshift.plans.restatement import share_audit


def test_edges_serve_the_periods_in_which_their_state_voted(spark):
    zones = spark.createDataFrame([("r", 1, "05"), ("r", 2, "10"), ("r", 3, "12"), ("r", 4, None), ("r", 5, "7")], "region string, target_id int, state string")
    edges = [(f"r/overlap_{v}_to_current.tsv", 1, t, 1.0, 0.5, 1.0, "ok") for v in (1949, 1980, 1990) for t in (1, 2, 3, 4, 5)]
    edges.append(("r/overlap_1976_to_current.tsv", 2, 1, 1.0, 0.0, 1.0, "sliver"))
    rows = weights.period_edges(
        spark.createDataFrame(edges, "file_name string, from_id int, to_id int, persons double, fraction double, fraction_to double, status string"), zones).collect()
    served = {}
    for r in rows:
        served.setdefault(r.target_id, set()).add(r.period)
    old, late = {1949, 1953, 1957, 1961}, {1980, 1983, 1987}
    assert served == {1: old | late | {1976, 1990}, 2: {1957, 1961} | late | {1990}, 3: {1990}, 4: {1990}, 5: old | late | {1990}}
    assert {r.weight for r in rows if r.period != 1976} == {1.0} and {r.weight for r in rows if r.period == 1976} == {None}


def test_audit_reports_only_sums_above_the_limit(spark):
    # The shares of the first groups add up to 100.1 exactly; as doubles, some of these sums are larger.
    exact = [[33.37, 33.37, 33.36], [0.1] * 1001, [14.3] * 7, [50.03, 25.04, 25.03], [99.99, 0.04, 0.07]]
    groups = [*exact, [100.0, 0.11], [100.0, None], [None]]
    rows = [("r", 1990, i, "second", s) for i, shares in enumerate(groups) for s in shares]
    got = share_audit(spark.createDataFrame(rows, "region string, period int, target_id int, ballot string, share double")).collect()
    assert [(r.target_id, r.share_sum, r.rows) for r in got] == [(5, 100.11, 2)]
