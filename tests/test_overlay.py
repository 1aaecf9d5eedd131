from pyspark.sql import functions as F
from boundshift.plans import geometry


def _sq(x0, y0, s, ccw=True):
    ring = [[x0, y0], [x0 + s, y0], [x0 + s, y0 + s], [x0, y0 + s], [x0, y0]]
    return ring if ccw else ring[::-1]


def test_outlines_are_worked_out_once(spark, small_dir):
    plan = geometry.layer_overlaps(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "geom" not in plan and "feature" not in plan
