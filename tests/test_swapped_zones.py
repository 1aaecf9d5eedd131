from boundshift.plans import swapped_zones


def test_exchanged_results_are_found(spark):
    # Made-up results: zones 1 and 2 of 1965 carry each other's number, zone 3 fits and zone 4 has no later people.
    old = {1: {"a": 20, "b": 80}, 2: {"a": 70, "b": 30}, 3: {"a": 50, "c": 50}, 4: {"a": 10, "b": 90}}
    new = {1: {"a": 72, "b": 28}, 2: {"a": 22, "b": 78}, 3: {"a": 50, "c": 50}}
    rows = [("r", p, z, c, v, 100) for p, zones in ((1965, {1: {"a": 1, "b": 99}}), (1972, old), (1976, new)) for z, shares in zones.items() for c, v in shares.items()]
    results = spark.createDataFrame(rows, "region string, period int, source_id int, category string, votes long, valid long")
    located = [(10 * z + k, "r", 5, "hist", v, z) for z in (1, 2, 3) for k in range(3) for v in (1965, 1976)]
    located = spark.createDataFrame(located, "point_id long, region string, persons long, layer string, vintage int, zone_id int")
    shares = swapped_zones.expected_and_actual(results, located)
    got = shares.groupBy("region", "vintage").applyInPandas(swapped_zones.exchange_gains, swapped_zones.GAIN_SCHEMA).collect()
    # Zones apart: |20 - 72| + |80 - 28| and |70 - 22| + |30 - 78|; exchanged: 4 and 4.
    assert [tuple(r) for r in got] == [("r", 1965, 1, 2, 1972, 1976, 104 + 96 - 4 - 4)]
