"""Jobs that restate through census points locate the points once."""

import pytest

from pyspark.sql import functions as F

from boundshift.operators import spatial
from boundshift.plans import boundary_error, geometry, swapped_zones


@pytest.mark.parametrize("job", [geometry.restatement_sensitivity, swapped_zones.swapped_zone_numbers, boundary_error.boundary_error_ranges])
def test_result_does_not_locate_points_again(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert spatial._sums_by_cell.__name__ not in plan and "MapInArrow" not in plan


def test_points_are_shuffled_once_and_copies_left_out(spark, small_dir):
    layers = geometry.Layers(spark, small_dir)
    placed = layers.placed()
    assert "Aggregate [point_id" not in placed._jdf.queryExecution().optimizedPlan().toString()
    apart = spatial.summed_by_zones(layers.points(), layers.cells())
    sums = [F.sum("points"), F.sum("persons")]
    doubled = layers.placed(layers.census().union(layers.census()))
    assert placed.agg(*sums).first() == apart.agg(*sums).first() == doubled.agg(*sums).first()


def test_pairs_of_zones_are_summed_before_they_are_shuffled(spark, small_dir):
    plan = geometry.crosswalk_sums(geometry.Layers(spark, small_dir).placed())._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [zones" not in plan
