import re

from pyspark.sql import functions as F

from boundshift.llm.secret_ledger import RULES, Rule, redacted, scan_history

# All credentials here are made up for the tests.
KEY = "0123456789abcdef0123456789abcdef"
TEXTS = [
    f'é🙂 token = "{KEY}" and more', "secret: token: abcdefgh", "PASSWORD:hunter22 pwd", "AKIA" + "B7" * 9, "AKIAshort", None, "",
    "api_key=short", "apikey = 'longer.value' secret='x1' Token:\tno", KEY[:23], f"{KEY}{KEY} token=token=abcdef", "word " * 20000 + KEY,
]


def plain_scan(text):
    out = []
    for rank, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern.replace("(?i:password|passwd|secret|token|api_?key)", "[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]"), text or ""):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), rank, rule.kind, m.end()))
    return [(a, k, b) for a, _, k, b in sorted(out)]


def test_findings_equal_a_plain_scan(spark):
    history = spark.createDataFrame(list(enumerate(TEXTS)), "path int, content string")
    report, _ = scan_history(history, ["path"], "content")
    got = {r.path: [(f.start, f.kind, f.end) for f in r.findings] for r in report.collect()}
    assert got == {i: plain_scan(t) for i, t in enumerate(TEXTS)}


def test_only_unseen_blobs_and_rules_are_scanned(spark):
    first = spark.createDataFrame([("a", 1, TEXTS[0]), ("b", 1, TEXTS[0]), ("c", 1, "clean")], "path string, version int, content string")
    _, ledger = scan_history(first, ["path", "version"], "content")
    assert ledger.count() == 2
    second = first.union(spark.createDataFrame([("c", 2, f"token={KEY}"), ("d", None, TEXTS[0])], first.schema))
    report, entries = scan_history(second, ["path", "version"], "content", ledger)
    assert entries.count() == 1
    assert report.where(F.size("findings") > 0).count() == 4
    changed = (*RULES[:2], Rule("hex", "[0-9a-f]{30,}", version=2))
    _, entries = scan_history(second, ["path", "version"], "content", ledger.union(entries), changed)
    assert [r.rules for r in entries.collect()] == [["hex@2"]] * 3


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(i, t, len(t or ""), "x") for i, t in enumerate(TEXTS)] * 2 + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, findings string")
    got = redacted(docs, length_col="n_chars")
    assert got.columns == docs.columns and got.count() == len(rows)
    texts = {r.doc_id: r for r in got.collect()}
    assert texts[0].text == "é🙂 [secret]\" and more" and texts[0].n_chars == len(texts[0].text)
    assert texts[1].text == TEXTS[1] and texts[5].text is None
    assert scan_history(got, ["doc_id"], "text")[0].where(F.size("findings") > 0).count() == 0
    assert redacted(docs.limit(0)).count() == 0
