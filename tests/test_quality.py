import os
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from boundshift.plans import quality


def _components(data_dir):
    """Brute-force connected components of the positive overlap graph."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT split_part(file_name, '/', 1), CAST(regexp_extract(file_name, '(\\d{{4}})', 1) AS INT), from_id, to_id, fraction "
        f"FROM read_parquet('{data_dir}/overlap_edges.parquet')"
    ).fetchall()
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for region, vintage, s, t, f in rows:
        h, c = (region, "hist", vintage, s), (region, "current", None, t)
        find(h), find(c)
        if f > 0:
            parent[find(h)] = find(c)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        cur = [n[3] for n in nodes if n[1] == "current"]
        for n in nodes:
            out[n] = (min(cur) if cur else None, len(nodes))
    return out


def test_boundary_clusters_match_union_find(spark, small_dir):
    got = {
        (r["region"], r["layer"], r["vintage"], r["zone_id"]): (r["cluster"], r["size"])
        for r in quality.boundary_clusters(spark, small_dir).collect()
    }
    assert got == _components(small_dir)


def test_fit_converges_on_a_feasible_table():
    # Made-up seed: two sources fully linked to three targets.
    group = pd.DataFrame({
        "region": "r", "vintage": 1990,
        "source_id": [1, 1, 1, 2, 2, 2], "target_id": [1, 2, 3, 1, 2, 3],
        "fraction": [0.5, 0.3, 0.2, 0.1, 0.6, 0.3], "target_population": [100, 300, 600, 100, 300, 600],
    })
    out = quality._fit(group)
    assert out["converged"].all()
    assert np.allclose(out.groupby("source_id")["weight"].sum(), 1.0, atol=1e-9)
    assert np.allclose(out.groupby("target_id")["weight"].sum().to_numpy(), [0.2, 0.6, 1.2], atol=1e-9)


def test_fit_reports_an_infeasible_table():
    # Made-up seed whose first source only reaches a target with no population.
    group = pd.DataFrame({
        "region": "r", "vintage": 1990, "source_id": [1, 2, 2], "target_id": [1, 2, 3],
        "fraction": [1.0, 0.5, 0.5], "target_population": [0, 10, 10],
    })
    assert not quality._fit(group)["converged"].any()


def test_balanced_weights_runs_on_every_group(spark, small_dir):
    w = quality.balanced_weights(spark, small_dir)
    groups = w.select("region", "vintage").distinct().count()
    edges = spark.read.parquet(os.path.join(small_dir, "overlap_edges.parquet")).where(F.col("fraction") > 0)
    assert w.count() == edges.count() and groups > 0


def test_input_health_lists_every_check(spark, small_dir):
    rows = quality.input_health(spark, small_dir).collect()
    assert len(rows) == len(quality.HEALTH_CHECKS)
    assert all(r["items"] >= 0 for r in rows)


def test_fits_are_spread_over_the_tasks(spark, small_dir):
    fitted = quality.balanced_weights(spark, small_dir)
    assert fitted.select(F.spark_partition_id().alias("task")).distinct().count() > 1


def test_fit_of_a_table_without_a_solution_scales_to_the_last_round():
    # Made-up seed: the first source has all of its weight in a target that needs more, the last target is empty.
    group = pd.DataFrame({
        "region": "r", "vintage": 1990, "source_id": [1, 2, 2, 3], "target_id": [1, 2, 3, 4],
        "fraction": [1.0, 0.5, 0.5, 1.0], "target_population": [300, 100, 100, 0],
    })
    out = quality._fit(group)
    assert not out["converged"].any()
    assert np.allclose(out["weight"], [1.8, 0.6, 0.6, 0.0])
