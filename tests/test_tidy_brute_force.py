"""Long results from Spark against a plain-Python reading of the same report lines."""

import csv
import os
import re
import unicodedata
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from boundshift.plans.results import tidy_results

ROLE = {
    "wahlkreis": "zone_id", "nr": "zone_id", "gebiet": "zone_name", "land": "state", "gehoert_zu": "parent",
    "wahlberechtigte": "eligible", "waehler": "voters", "waehlende": "voters", "ungueltige": "invalid",
    "gueltige": "valid", "uebrige": "others",
}


def slug(text):
    s = re.sub(r"([A-Z])\s", r"\1", text).lower()
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        s = s.replace(a, b)
    s = re.sub(r"[^a-z0-9_]", "", s.replace(" ", "_"))
    return re.sub(r"_+", "_", s).strip("_")


def clean(name):
    out, start = [], True
    for ch in name.lower():
        out.append(ch.upper() if start else ch)
        start = not (unicodedata.category(ch)[0] in "LN")
    return "".join(out).strip()


def count(cell):
    return int(cell) if cell and cell.isascii() and cell.isdigit() else None


def share(votes, valid):
    if not valid:
        return None
    q = Decimal(100 * votes) / Decimal(valid)
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def parse(data_dir, rules):
    table = pq.read_table(os.path.join(data_dir, "report_lines.parquet")).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    rows = {}
    for name, lines in files.items():
        base = name.split("/")[1]
        if not base.startswith("results_"):
            continue
        region, period = name.split("/")[0], int(re.search(r"\d{4}", name).group())
        enc = "cp1252" if period <= 1990 else ("latin-1" if period <= 2013 else "utf-8")
        first, n_head, body = (6, 2, 8) if period <= 2002 else ((6, 3, 9) if period <= 2017 else (3, 3, 6))

        def cells(no):
            text = lines[no].decode(enc, errors="replace").lstrip("﻿").rstrip("\r")
            return next(csv.reader([text], delimiter=";", quotechar='"'))

        head = [cells(first + k) for k in range(n_head)]
        width = max(len(h) for h in head)
        head = [h + [""] * (width - len(h)) for h in head]
        keep = [p for p in range(width) if any(h[p].strip() for h in head)]
        filled = {0: {}, 1: {}}
        for lvl in (0, 1):
            last = None
            for p in keep:
                if head[lvl][p].strip():
                    last = head[lvl][p]
                filled[lvl][p] = last
        cols = {}
        for p in keep:
            l1, l2 = filled[0][p], filled[1][p]
            l3 = head[2][p] if n_head == 3 else ""
            s1, s2 = slug(l1 or ""), slug(l2 or "")
            role = "zone_name" if s1 == "wahlkreis" and s2 == "name" else ROLE.get(s1, "party" if l1 else None)
            ballot = {"erststimmen": "first", "zweitstimmen": "second"}.get(s2)
            if period == 1949 and role in ("eligible", "voters", "invalid", "valid", "party", "others"):
                ballot = "second"
            if slug(l3) == "vorperiode":
                continue
            cols[p] = (role, ballot, l1)
        pos = {r: min([p for p, c in cols.items() if c[0] == r] or [None]) for r in ("zone_id", "zone_name", "parent")}
        for no in sorted(lines):
            if no < body:
                continue
            c = cells(no)

            def get(p, c=c):
                return c[p] if p is not None and p < len(c) else None

            sid = count(get(pos["zone_id"]))
            if sid is None or sid >= 900:
                continue
            zname = clean(get(pos["zone_name"]) or "")
            if period >= 2017:
                parent = get(pos["parent"])
                if not (parent or "").strip() or count(parent) == 99 or zname == "Bundesgebiet":
                    continue
            for ballot in ("first", "second"):
                def total(role, fallback):
                    own = [p for p, x in cols.items() if x[0] == role and x[1] == ballot]
                    anyb = [p for p, x in cols.items() if x[0] == role and x[1] is None]
                    v = count(get(min(own))) if own else None
                    return v if v is not None or not fallback else (count(get(min(anyb))) if anyb else None)

                party = [(p, x[2]) for p, x in cols.items() if x[0] == "party" and x[1] == ballot]
                if not any(x[1] == ballot for x in cols.values()):
                    continue
                sums = {}
                for p, header in party:
                    v = count(get(p))
                    if v:
                        cat = slug(header)
                        for pattern, code in rules:
                            cat = cat.replace(pattern, code)
                        sums[cat] = sums.get(cat, 0) + v
                valid = total("valid", False)
                for cat, v in sums.items():
                    rows[(region, period, sid, cat, ballot)] = (
                        zname, v, total("eligible", True), total("voters", True), valid, total("invalid", False),
                        share(v, valid),
                    )
    return rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_tidy_results_match_plain_python(spark, data_root, sf):
    small_dir = os.path.join(data_root, sf)
    rules = [(r["pattern"], r["code"]) for r in sorted(
        pq.read_table(os.path.join(small_dir, "party_aliases.parquet")).to_pylist(), key=lambda r: r["ord"])]
    expected = parse(small_dir, rules)
    got = {
        (r["region"], r["period"], r["source_id"], r["category"], r["ballot"]): (
            r["zone_name"], r["votes"], r["eligible"], r["voters"], r["valid"], r["invalid"], r["share"]
        )
        for r in tidy_results(spark, small_dir).collect()
    }
    assert got.keys() == expected.keys()
    assert got == expected
