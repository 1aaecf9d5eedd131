from boundshift.plans import party_names


def test_short_forms_that_never_ran_beside_the_full_name(spark):
    rows = [
        (1990, "bfg"), (1994, "bund_fuer_gerechtigkeit"), (2002, "bund_fuer_gerechtigkeit"), (1994, "rentner"), (1990, "rentnerpartei_nord"), (1998, "rentnerpartei_nord"),
        (1990, "fuer_ger"), (1990, "tier"), (1990, "tierschutz"), (1994, "bund_gerechtigkeit"), (1990, "abc"), (1994, "abcdef"), (1990, "code"), (1994, "codeliste"), (1990, "x"), (1994, "xeno"),
    ]
    runs = spark.createDataFrame([("r", *r) for r in rows], "region string, period int, category string")
    got = party_names.name_links(runs, spark.createDataFrame([("code",)], "code string")).collect()
    assert {(r.category, r.full_category, r.kind): (r.periods, r.full_periods) for r in got} == {
        ("bfg", "bund_fuer_gerechtigkeit", "initials"): ([1990], [1994, 2002]),
        ("fuer_ger", "bund_fuer_gerechtigkeit", "part"): ([1990], [1994, 2002]),
        ("rentner", "rentnerpartei_nord", "part"): ([1994], [1990, 1998]),
    }
