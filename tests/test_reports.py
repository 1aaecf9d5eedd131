from boundshift.plans.results import long_results, official_rows, zone_totals_of
from boundshift.sources import reports

PREAMBLE = ["Ergebnisse", "Gebiet: tst", "Stand", "", "Angaben ohne Gewähr"]

# Made-up report files, one per layout family.
FILE_1990 = PREAMBLE + [
    "Wahlkreis;;Land;Wahlberechtigte;Wähler;Ungültige;;Gültige;;CDU;;CSU;;SPD;;Übrige",
    ";Name;;;;Erststimmen;Zweitstimmen;Erststimmen;Zweitstimmen;Erststimmen;Zweitstimmen;"
    "Erststimmen;Zweitstimmen;Erststimmen;Zweitstimmen;Zweitstimmen",
    '1;"NORD; SÜDTAL ";XA;1000;801;21;20;780;781;400;401;;;380;x;5',
    ";;;;;;;;;;;;;;;",
    "901;TESTLAND;XA;1000;801;21;20;780;781;400;401;;;380;380;5",
    "999;Bundesgebiet;;1000;801;21;20;780;781;400;401;;;380;380;5",
]
FILE_2017 = ["﻿" + PREAMBLE[0]] + PREAMBLE[1:] + [
    "Nr;Gebiet;gehört zu;Wahlberechtigte;;;;Gültige;;;;SPD;;;",
    ";;;Erststimmen;;Zweitstimmen;;Erststimmen;;Zweitstimmen;;Erststimmen;;Zweitstimmen;",
    ";;;Endgültig;Vorperiode;Endgültig;Vorperiode;Endgültig;Vorperiode;Endgültig;Vorperiode;"
    "Endgültig;Vorperiode;Endgültig;Vorperiode",
    "1;Nordtal;1;1000;900;1000;900;780;700;790;710;380;350;390;360",
    "2;Südtal;;1000;900;1000;900;780;700;790;710;380;350;390;360",
    "1;Testland;99;2000;900;2000;900;780;700;790;710;380;350;390;360",
    "99;Bundesgebiet;;2000;900;2000;900;780;700;790;710;380;350;390;360",
]
FILE_1949 = PREAMBLE + [
    "Wahlkreis;;Land;Wahlberechtigte;Wähler;Ungültige;Gültige;CSU;SPD;Übrige",
    ";Name;;;;;;;;",
    "7;Westtal;XA;500;400;10;390;200;190;0",
    "999;Bundesgebiet;;500;400;10;390;200;190;0",
]
FILE_OFFICIAL = ["Umrechnung", "Gebiet: tst", "Fassung", ""] + [
    "Wkr-Nr.;Land;Wahlkreisname (neu);Wahlberechtigte;Wahlberechtigte;Wahlberechtigte;Wählende;Wählende;Wählende;"
    "Ungültig;Ungültig;Gültig;Gültig;SPD;SPD",
    ";;;;Erststimmen;Zweitstimmen;;Erststimmen;Zweitstimmen;Erststimmen;Zweitstimmen;Erststimmen;Zweitstimmen;"
    "Erststimmen;Zweitstimmen",
    "3;XA;Ost (Mitte) I;900;901;902;700;701;702;10;11;690;689;300;301",
    "905;;Land XA;900;900;900;700;700;700;10;11;690;689;300;301",
]
RULES = [("cdu", "union"), ("csu", "union")]


def _lines(spark):
    rows = []
    for name, lines, enc, eol in (
        ("tst/results_1990.csv", FILE_1990, "cp1252", ""),
        ("tst/results_2017.csv", FILE_2017, "utf-8", "\r"),
        ("tst/results_1949.csv", FILE_1949, "cp1252", ""),
        ("tst/restated_2021_current.csv", FILE_OFFICIAL, "utf-8", ""),
    ):
        rows += [(name, i + 1, bytearray((t + eol).encode(enc))) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_long_results(spark):
    got = {
        (r["period"], r["source_id"], r["category"], r["ballot"]): (r["votes"], r["share"], r["zone_name"], r["eligible"], r["voters"], r["valid"])
        for r in long_results(_lines(spark), RULES).collect()
    }
    assert got == {
        (1990, 1, "union", "first"): (400, 51.28, "Nord; Südtal", 1000, 801, 780),
        (1990, 1, "union", "second"): (401, 51.34, "Nord; Südtal", 1000, 801, 781),
        (1990, 1, "spd", "first"): (380, 48.72, "Nord; Südtal", 1000, 801, 780),
        (2017, 1, "spd", "first"): (380, 48.72, "Nordtal", 1000, None, 780),
        (2017, 1, "spd", "second"): (390, 49.37, "Nordtal", 1000, None, 790),
        (1949, 7, "union", "second"): (200, 51.28, "Westtal", 500, 400, 390),
        (1949, 7, "spd", "second"): (190, 48.72, "Westtal", 500, 400, 390),
    }


def test_zone_totals_keep_rows_without_votes(spark):
    got = {(r["period"], r["source_id"], r["ballot"]) for r in zone_totals_of(_lines(spark)).collect()}
    assert got == {(1990, 1, "first"), (1990, 1, "second"), (2017, 1, "first"), (2017, 1, "second"), (1949, 7, "second")}


def test_official_rows(spark):
    got = {(r["target_id"], r["category"], r["ballot"]): (r["votes"], r["eligible"], r["voters"], r["valid"], r["zone_name"])
           for r in official_rows(_lines(spark), RULES).collect()}
    assert got == {
        (3, "spd", "first"): (300, 900, 700, 690, "Ost (Mitte) I"),
        (3, "spd", "second"): (301, 900, 700, 689, "Ost (Mitte) I"),
    }


def test_catalog_flags(spark):
    cat = {r["file_name"]: r for r in reports.report_catalog(_lines(spark)).collect()}
    assert cat["tst/results_2017.csv"]["bom"] and cat["tst/results_2017.csv"]["crlf"]
    assert cat["tst/results_1990.csv"]["encoding"] == "windows-1252"
    assert cat["tst/results_1990.csv"]["body_rows"] == 3
    assert cat["tst/restated_2021_current.csv"]["kind"] == "official"


def test_header_labels_are_read_in_one_pass(spark):
    lines = spark.createDataFrame([("tst/results_1990.csv", 1, b"")], "file_name string, line_no int, line binary")
    spec = reports.column_spec(reports.report_columns(lines, RULES))
    plan = spec._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and plan.count("Relation") + plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
