from pyspark.sql import functions as F

from boundshift.functions import text


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_slugify_examples(spark):
    assert _one(spark, text.slugify, "Bündnis  Übermorgen e.V.") == "buendnis_uebermorgen_ev"
    assert _one(spark, text.slugify, "A/B – Liste 5%") == "ab_liste_5"
    assert _one(spark, text.slugify, "Forum Gerechtigkeit €uro") == "forum_gerechtigkeit_uro"
    # only whitespace that follows an ASCII capital goes away
    assert _one(spark, text.slugify, "V d M") == "vd_m"
    assert _one(spark, text.slugify, "VdM Liste") == "vdmliste"


def test_title_case_and_trim(spark):
    assert _one(spark, text.clean_zone_name, "NORD-SÜDTAL (OST) II") == "Nord-Südtal (Ost) Ii"
    assert _one(spark, text.clean_zone_name, "  Mohauhaöen Stadt \t") == "Mohauhaöen Stadt"
    twice = _one(spark, lambda c: text.clean_zone_name(text.clean_zone_name(c)), "aB-cD  eF")
    assert twice == _one(spark, text.clean_zone_name, "aB-cD  eF")


def test_sequential_and_exact_rules(spark):
    rules = [("csu", "union"), ("csus", "union"), ("pds", "linke")]
    seq = [_one(spark, lambda c: text.apply_rules_sequentially(c, rules), v) for v in ("csu", "csus", "pdsll")]
    assert seq == ["union", "unions", "linkell"]


def test_digits_and_rounding(spark):
    df = spark.createDataFrame(
        [("123", 1, 800), ("-", 107, 4000), (" 5", 3, 0), ("x", 1, None)], "c string, v long, t long"
    )
    rows = df.select(
        text.digits_to_long("c").alias("n"), text.percent("v", "t").alias("s")
    ).collect()
    assert [r["n"] for r in rows] == [123, None, None, None]
    # 0.125 ties to even; 2.675 is a decimal tie, rounded to even as written
    assert [r["s"] for r in rows] == [0.12, 2.68, None, None]


def test_plain_decimal(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (0.004,), (0.125,), (0.3333,)], "w double")
    assert [r[0] for r in df.select(text.plain_decimal("w")).collect()] == ["1", "0.5", "0", "0.12", "0.33"]


def test_truncate_count(spark):
    df = spark.createDataFrame([(475.75,), (99.9999999,), (0.4,)], "x double")
    assert [r[0] for r in df.select(text.truncate_count("x")).collect()] == [475, 100, 0]


def test_many_ordered_rules(spark):
    rules = [(f"p{i}x", f"p{i + 1}x") for i in range(50_000)]
    assert _one(spark, lambda c: text.apply_rules_sequentially(c, rules), "ap0x") == "ap50000x"
    assert _one(spark, lambda c: text.apply_rules_sequentially(c, []), "a") == "a"
