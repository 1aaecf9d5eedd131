"""Secret scans of versioned texts with an incremental blob ledger.

Every version of a text is addressed by the SHA-256 of its content. The
ledger remembers which rule versions have seen which blob and what they
found, so a scan reads only the blobs that some current rule hasn't seen, and
runs only the missing rules on them. Findings then join back to all paths
that hold, or once held, the blob.

Only built-in column functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boundshift.session import written

FINDINGS = "array<struct<start: int, kind: string, end: int, tag: string>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their capture group ``group`` has ``least`` characters or more.

    Give a changed rule a new ``version``: only then are known blobs scanned with it again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


# Assigned credentials, access key ids, and long hexadecimal strings.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def spans(text: Column, rule: Rule) -> Column:
    """All leftmost, non-overlapping matches of a rule, in code points, as FINDINGS.

    The pieces between the matches and the matches themselves give the
    offsets: a match starts after all pieces and matches before it.
    """
    pattern = F.lit(rule.pattern)
    hits, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern, -1)
    shown = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    steps = F.zip_with(F.slice(between, 1, F.size(hits)), F.zip_with(hits, shown, lambda h, s: F.struct(F.length(h).alias("all"), F.length(s).alias("own"))),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.all.alias("all"), hit.own.alias("own")))
    empty = F.array().cast(FINDINGS)
    walked = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, step: F.struct(
            (state.at + step.gap + step.all).alias("at"),
            F.when(step.own >= rule.least, F.concat(state.found, F.array(F.struct(
                (state.at + step.gap).alias("start"), F.lit(rule.kind).alias("kind"), (state.at + step.gap + step.all).alias("end"), F.lit(rule.tag).alias("tag")))))
            .otherwise(state.found).alias("found"),
        ),
        lambda state: state.found,
    )
    return F.when(text.rlike(rule.pattern), walked).otherwise(empty)


def missing_scans(versions: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, version, todo): each blob with rules it hasn't seen, and one version that holds it."""
    tags = F.array(*[F.lit(r.tag) for r in rules])
    blobs = versions.groupBy("blob").agg(F.min("version").alias("version"))
    if ledger is None:
        return blobs.withColumn("todo", tags)
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    todo = F.array_except(tags, F.coalesce("seen", F.array().cast("array<string>")))
    return blobs.join(seen, "blob", "left").select("blob", "version", todo.alias("todo")).where(F.size("todo") > 0)


def scan_history(history: DataFrame, path_cols: list[str], content_col: str, ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan what is new in ``history`` and report on every row of it.

    ``path_cols`` name a version (a path, or a path and a commit). Returns

    * the report: ``path_cols``, blob and findings (an array of start, kind,
      end and rule tag, by start and then in the order of ``rules``) for each
      row, repeated rows included;
    * the new ledger entries (blob, rules, findings), to be appended to the
      ledger that the next scan gets.

    A null content is an empty text. Null paths are versions like others.
    Copies of a text are scanned once, whatever their number. Columns that
    aren't named are ignored.
    """
    text = F.coalesce(F.col(content_col), F.lit(""))
    addressed = history.select(F.struct(*path_cols).alias("version"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    versions = written(addressed.select("version", "blob"), "versions")
    todo = missing_scans(versions, ledger, rules)

    # The texts come by a version's own name, which no hot blob can crowd; a
    # small increment is broadcast by the planner and moves no text at all.
    key = F.xxhash64("version").alias("key")
    fresh = addressed.select(key, "blob", "text").join(todo.select(key, "blob", "todo"), ["key", "blob"])
    nothing = F.array().cast(FINDINGS)
    found = [F.when(F.array_contains("todo", r.tag), spans(F.col("text"), r)).otherwise(nothing) for r in rules]
    entries = written(fresh.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("findings")), "ledger")

    known = entries if ledger is None else entries.unionByName(ledger.select("blob", "rules", "findings"))
    tags = F.array(*[F.lit(r.tag) for r in rules])
    valid = known.select("blob", F.filter("findings", lambda f: F.array_contains(tags, f.tag)).alias("findings")).where(F.size("findings") > 0)
    by_place = F.transform(F.array_distinct(F.flatten(F.collect_list("findings"))), lambda f: F.struct(f.start.alias("start"), F.array_position(tags, f.tag).alias("rank"), f.alias("f")))
    of_blob = valid.groupBy("blob").agg(F.transform(F.array_sort(by_place), lambda x: x.f).alias("findings"))
    report = versions.join(of_blob, "blob", "left")
    return report.select("version.*", "blob", F.coalesce("findings", nothing).alias("findings")), entries


def masked(text: Column, findings: Column, mask: str) -> Column:
    """``text`` with each of its ``findings``, sorted by their start, replaced by ``mask``; overlapping ones by a single one."""
    def step(state: Column, f: Column) -> Column:
        gap = F.when(f.start >= state.at, F.concat(F.substring(text, state.at + 1, f.start - state.at), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state.at, f.end).alias("at"), F.concat(state.out, gap).alias("out"))

    return F.aggregate(findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text))))


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs``, all rows and columns, with ``mask`` in place of every secret.

    Where a text changes and ``length_col`` is given, that column gets the new
    length. Only texts with secrets move between tasks, as long as their keys
    are few enough for the planner to broadcast.
    """
    _, entries = scan_history(docs, [id_col], text_col)
    key, findings = "key of the blob", "findings in the blob"
    found = entries.where(F.size("findings") > 0).groupBy(F.xxhash64("blob").alias(key)).agg(F.array_sort(F.first("findings")).alias(findings))
    found = written(found, "found")
    keys = written(found.select(key), "found-keys")
    keyed = docs.withColumn(key, F.xxhash64(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))
    changed = keyed.join(keys, key, "left_semi").join(found, key).withColumn(text_col, masked(F.col(text_col), F.col(findings), mask))
    if length_col in docs.columns:
        changed = changed.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return keyed.join(keys, key, "left_anti").select(columns).unionByName(changed.select(columns))
