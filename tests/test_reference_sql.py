import math
import os

import duckdb
import pytest

from boundshift.plans import analysis, geometry, restatement
from boundshift.plans import reference_sql as ref

CASES = [
    ("normalized_weights", restatement.normalized_weights, ref.NORMALIZED_WEIGHTS_SQL),
    ("crosswalk_diagnostics", analysis.crosswalk_diagnostics, ref.CROSSWALK_DIAGNOSTICS_SQL),
    ("grid_population", geometry.grid_population, ref.GRID_POPULATION_SQL),
    ("municipality_population", geometry.municipality_population, ref.MUNICIPALITY_POPULATION_SQL),
    ("vintage_for_period", analysis.vintage_for_period, ref.VINTAGE_FOR_PERIOD_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, query, sql, sf):
    data_dir = os.path.join(data_root, sf)
    con = duckdb.connect()
    for table in ("overlap_edges", "census_points", "report_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = query(spark, data_dir).select(*cols).collect()
    assert _rows(got) == _rows(expected)
