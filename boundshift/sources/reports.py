"""Reading the raw yearly reports and official restatements.

Report files arrive as rows of ``(file_name, line_no, line)`` where ``line``
holds the raw bytes of one line. Each file has a preamble, two or three header
lines whose blank cells continue the label on their left, and body rows of
``;``-separated cells. Header cells are handled as rows, so any number of
differently shaped files goes through one plan with a static schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boundshift.functions.text import (
    apply_rules_sequentially,
    base_name,
    blank_to_null,
    clean_zone_name,
    digits_to_long,
    first_four_digits,
    is_blank,
    region_of,
    slugify,
)

OFFICIAL_FILE_PATTERN = "^restated_"


def _cp1252_tables() -> tuple[str, str]:
    """Characters U+0080..U+009F as Latin-1 decoding leaves them, and their
    Windows-1252 meaning, taken from Python's codec. Undefined bytes stay."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_FROM, _CP1252_TO = _cp1252_tables()

# Splits at ';' outside double quotes (an even number of quotes follows).
_QUOTE_AWARE_SPLIT = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'


@dataclass(frozen=True)
class Layout:
    """Where the header and the body of a report file start."""

    header_first: int
    header_lines: int
    first_body_line: int


# File layouts: yearly results up to 2002, 2005-2017, from 2021, and official files.
LAYOUT_RESULTS_OLD = Layout(header_first=6, header_lines=2, first_body_line=8)
LAYOUT_RESULTS_MID = Layout(header_first=6, header_lines=3, first_body_line=9)
LAYOUT_RESULTS_NEW = Layout(header_first=3, header_lines=3, first_body_line=6)
LAYOUT_OFFICIAL = Layout(header_first=5, header_lines=2, first_body_line=7)

# Slugged header labels of the non-party columns and the role of each.
HEADER_ROLES = {
    "wahlkreis": "zone_id",
    "nr": "zone_id",
    "wkrnr": "zone_id",
    "gebiet": "zone_name",
    "wahlkreisname": "zone_name",
    "land": "state",
    "gehoert_zu": "parent",
    "wahlberechtigte": "eligible",
    "waehler": "voters",
    "waehlende": "voters",
    "ungueltige": "invalid",
    "ungueltig": "invalid",
    "gueltige": "valid",
    "gueltig": "valid",
    "uebrige": "others",
}

# Second-level header labels (slugged) naming the ballot of a column.
BALLOT_LABELS = {"erststimmen": "first", "zweitstimmen": "second"}

# Third-level header label (slugged) marking previous-period columns.
PREVIOUS_LABEL = "vorperiode"

# Name of the total row at the end of every report body.
TOTAL_ROW_NAME = "Bundesgebiet"

# The only year whose reports have one ballot, all columns counting as the second.
SINGLE_BALLOT_PERIOD = 1949

# From this year state rows reuse small ids and carry parent 99.
PARENT_COLUMN_FROM = 2017
STATE_ROW_PARENT = 99

# Ids from here on are state and national subtotals.
FIRST_SUBTOTAL_ID = 900

COUNT_ROLES = ("eligible", "voters", "invalid", "valid", "party")
MEASURE_ROLES = ("eligible", "voters", "invalid", "valid")


def file_attributes(file_name: Column) -> dict[str, Column]:
    """Region, kind, period, encoding and layout of a report file from its name."""
    kind = F.when(base_name(file_name).rlike(OFFICIAL_FILE_PATTERN), F.lit("official")).otherwise(
        F.lit("results")
    )
    period = first_four_digits(file_name)
    official = kind == "official"
    encoding = (
        F.when(official | (period >= 2017), F.lit("utf-8"))
        .when(period <= 1990, F.lit("windows-1252"))
        .otherwise(F.lit("iso-8859-1"))
    )

    def pick(attr: str) -> Column:
        return (
            F.when(official, F.lit(getattr(LAYOUT_OFFICIAL, attr)))
            .when(period <= 2002, F.lit(getattr(LAYOUT_RESULTS_OLD, attr)))
            .when(period <= 2017, F.lit(getattr(LAYOUT_RESULTS_MID, attr)))
            .otherwise(F.lit(getattr(LAYOUT_RESULTS_NEW, attr)))
        )

    return {
        "region": region_of(file_name),
        "kind": kind,
        "period": period,
        "encoding": encoding,
        "header_first": pick("header_first"),
        "header_lines": pick("header_lines"),
        "first_body_line": pick("first_body_line"),
    }


def decode_text(line: Column, encoding: Column) -> Column:
    """Decode raw line bytes by the file's encoding.

    Spark's ``decode`` knows Latin-1 but not Windows-1252, so 1252 text is read
    as Latin-1 and its 0x80-0x9F characters are then mapped. Invalid UTF-8 is
    replaced, never fatal.
    """
    latin1 = F.decode(line, "ISO-8859-1")
    text = (
        F.when(encoding == "utf-8", F.make_valid_utf8(line.cast("string")))
        .when(encoding == "windows-1252", F.translate(latin1, _CP1252_FROM, _CP1252_TO))
        .otherwise(latin1)
    )
    text = F.regexp_replace(text, "^\\uFEFF", "")
    return F.regexp_replace(text, "\\r$", "")


def unquote(cell: Column) -> Column:
    """Remove enclosing double quotes and undo doubled quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_cells(text: Column) -> Column:
    """Cells of a ``;``-separated line, unquoted. Quoted cells may contain ``;``."""
    raw = F.when(text.contains('"'), F.split(text, _QUOTE_AWARE_SPLIT, -1)).otherwise(
        F.split(text, ";", -1)
    )
    return F.transform(raw, unquote)


def decoded_lines(report_lines: DataFrame) -> DataFrame:
    """One row per report line with file attributes, decoded text and flags.

    Columns: file_name, region, kind, period, encoding, header_first,
    header_lines, first_body_line, line_no, text, bom, crlf.
    """
    fn = F.col("file_name")
    attrs = file_attributes(fn)
    return report_lines.select(
        fn,
        *[c.alias(n) for n, c in attrs.items()],
        F.col("line_no"),
        decode_text(F.col("line"), attrs["encoding"]).alias("text"),
        ((F.col("line_no") == 1) & (F.hex(F.substring(F.col("line"), 1, 3)) == "EFBBBF")).alias("bom"),
        (F.hex(F.substring(F.col("line"), -1, 1)) == "0D").alias("crlf"),
    )


def report_catalog(report_lines: DataFrame) -> DataFrame:
    """One row per file: region, kind, period, encoding, layout, size and flags."""
    lines = decoded_lines(report_lines)
    first_cell = F.element_at(split_cells(F.col("text")), 1)
    body_row = (F.col("line_no") >= F.col("first_body_line")) & ~is_blank(first_cell)
    return lines.groupBy(
        "file_name", "region", "kind", "period", "encoding", "header_lines", "first_body_line"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(body_row, 1)).alias("body_rows"),
        F.bool_or("bom").alias("bom"),
        F.bool_or("crlf").alias("crlf"),
    ).select(
        "file_name", "region", "kind", "period", "encoding",
        F.col("header_lines").cast("int"), F.col("first_body_line").cast("int"),
        "lines", "body_rows", "bom", "crlf",
    )


def report_columns(report_lines: DataFrame, alias_rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every header column of every file with its role, party, ballot and flags.

    A blank header cell continues the label on its left in the first two
    header lines of yearly reports; official files are fully labelled and are
    not filled. Columns blank in every header line are left out. With
    ``alias_rules`` the party columns also get their category code.

    Columns: file_name, region, kind, period, position, role, party, ballot,
    previous, slug, category.
    """
    lines = decoded_lines(report_lines)
    level = F.col("line_no") - F.col("header_first") + 1
    # One row per file holding its (at most three) header lines; grouping by
    # file_name alone lets the fill window below reuse this partitioning.
    header = (
        lines.where((level >= 1) & (level <= F.col("header_lines")))
        .groupBy("file_name")
        .agg(*[F.max(F.when(level == k, split_cells(F.col("text")))).alias(f"c{k}") for k in (1, 2, 3)])
    )
    width = F.greatest(*[F.coalesce(F.size(f"c{k}"), F.lit(0)) for k in (1, 2, 3)])
    attrs = file_attributes(F.col("file_name"))
    grouped = header.select(
        "file_name",
        *[attrs[n].alias(n) for n in ("region", "kind", "period")],
        "c1", "c2", "c3",
        F.explode(F.sequence(F.lit(1), F.greatest(width, F.lit(1)))).alias("position"),
    ).select(
        "file_name", "region", "kind", "period", "position",
        *[blank_to_null(F.try_element_at(F.col(f"c{k}"), F.col("position"))).alias(f"l{k}") for k in (1, 2, 3)],
    ).where(F.col("l1").isNotNull() | F.col("l2").isNotNull() | F.col("l3").isNotNull())

    fill = Window.partitionBy("file_name").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    is_results = F.col("kind") == "results"
    filled = grouped.select(
        "file_name", "region", "kind", "period", "position",
        F.when(is_results, F.last("l1", ignorenulls=True).over(fill)).otherwise(F.col("l1")).alias("l1"),
        F.when(is_results, F.last("l2", ignorenulls=True).over(fill)).otherwise(F.col("l2")).alias("l2"),
        F.col("l3"),
    )

    # Slugs and roles are columns of their own, so that each label is read once
    # however often the rules below refer to it.
    label = F.when(F.col("kind") == "official", F.regexp_replace("l1", "\\s*\\(.*$", "")).otherwise(F.col("l1"))
    slugs = filled.select("*", slugify(label).alias("l1s"), slugify("l2").alias("l2s"), slugify("l3").alias("l3s"))
    role_map = F.create_map(*[x for k, v in HEADER_ROLES.items() for x in (F.lit(k), F.lit(v))])
    ballot_map = F.create_map(*[x for k, v in BALLOT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    role = (
        F.when(F.col("l1").isNull(), F.lit(None).cast("string"))
        .when((F.col("l1s") == "wahlkreis") & (F.col("l2s") == "name"), F.lit("zone_name"))
        .otherwise(F.coalesce(F.try_element_at(role_map, F.col("l1s")), F.lit("party")))
    )
    roles = slugs.withColumn("role", role)
    counted = F.col("role").isin("eligible", "voters", "invalid", "valid", "party", "others")
    ballot = F.when(
        is_results & (F.col("period") == SINGLE_BALLOT_PERIOD) & counted, F.lit("second")
    ).otherwise(F.when(counted, F.try_element_at(ballot_map, F.col("l2s"))))
    party_slug = F.when(F.col("kind") == "official", slugify("l1")).otherwise(F.col("l1s"))
    cols = roles.select(
        "file_name", "region", "kind", "period", "position", "role",
        F.when(F.col("role") == "party", F.col("l1")).alias("party"),
        ballot.alias("ballot"),
        F.coalesce(F.col("l3s") == PREVIOUS_LABEL, F.lit(False)).alias("previous"),
        F.when(F.col("role") == "party", party_slug).alias("slug"),
    )
    category = apply_rules_sequentially(F.col("slug"), alias_rules or [])
    return cols.withColumn("category", category)


def column_spec(columns: DataFrame) -> DataFrame:
    """Per file, the positions a body row is read from.

    Returns one row per file with the key positions, one struct per ballot
    with the positions of its totals, and one struct per (category, ballot)
    with the party columns summed into it. Previous-period columns are left out.

    Columns are gathered by label, then by ballot, then by file, in one pass.
    """
    keys = {"zone_id": "id_pos", "zone_name": "name_pos", "parent": "parent_pos"} | {r: f"{r}_pos" for r in MEASURE_ROLES}
    is_party = F.col("role") == "party"
    labels = columns.where(~F.col("previous")).groupBy("file_name", "ballot", "role", "category").agg(
        F.array_sort(F.collect_list("position")).alias("positions")
    )
    ballots = labels.groupBy("file_name", "ballot").agg(
        *[F.min(F.when(F.col("role") == r, F.col("positions")[0])).alias(name) for r, name in keys.items()],
        F.collect_list(F.when(is_party, F.struct("category", "positions"))).alias("parties"),
        F.coalesce(F.bool_or(F.col("role").isin(*COUNT_ROLES)), F.lit(False)).alias("counts"),
    ).withColumn("parties", F.when(F.size("parties") > 0, F.col("parties")))
    measures = [keys[r] for r in MEASURE_ROLES]
    per_ballot = F.when(F.col("ballot").isNotNull() & F.col("counts"), F.struct("ballot", *measures, "parties"))
    return ballots.groupBy("file_name").agg(
        *[F.min(p).alias(p) for p in ("id_pos", "name_pos", "parent_pos")],
        *[F.min(F.when(F.col("ballot").isNull(), F.col(keys[r]))).alias(f"{r}_any_pos") for r in MEASURE_ROLES],
        F.array_sort(F.collect_list(per_ballot)).alias("ballots"),
    )


def body_rows(report_lines: DataFrame) -> DataFrame:
    """Body lines with their cells: file attributes, line_no and ``cells``."""
    lines = decoded_lines(report_lines)
    body = lines.where(F.col("line_no") >= F.col("first_body_line")).select(
        "file_name", "region", "kind", "period", "line_no", split_cells(F.col("text")).alias("cells")
    )
    return body.withColumn("numbers", F.transform("cells", digits_to_long))


def _cell(pos: Column) -> Column:
    return F.try_element_at(F.col("cells"), pos)


def _count_at(pos: Column) -> Column:
    return F.try_element_at(F.col("numbers"), pos)


def parsed_zone_rows(report_lines: DataFrame, alias_rules: list[tuple[str, str]]) -> DataFrame:
    """Body rows joined to their file's column spec, with key fields read.

    Adds ``source_id`` (int or null), ``raw_name``, ``zone_name``, ``parent``
    and ``keep`` (the row is a zone row: a key below 900 and, from 2017, not a
    state or total row and with a parent).
    """
    spec = column_spec(report_columns(report_lines, alias_rules))
    # The body is the large side: never broadcast it; adaptive execution can
    # still broadcast the per-file spec once its real size is known.
    rows = body_rows(report_lines).hint("merge").join(spec, "file_name")
    source_id = digits_to_long(_cell(F.col("id_pos"))).try_cast("int")
    raw_name = _cell(F.col("name_pos"))
    parent_cell = _cell(F.col("parent_pos"))
    zone_name = clean_zone_name(raw_name)
    late_layout = (F.col("kind") == "results") & (F.col("period") >= PARENT_COLUMN_FROM)
    late_ok = (
        ~is_blank(parent_cell)
        & ~F.coalesce(digits_to_long(parent_cell) == STATE_ROW_PARENT, F.lit(False))
        & ~F.coalesce(zone_name == TOTAL_ROW_NAME, F.lit(False))
    )
    keep = source_id.isNotNull() & (source_id < FIRST_SUBTOTAL_ID) & (~late_layout | late_ok)
    return rows.select(
        "*",
        source_id.alias("source_id"),
        raw_name.alias("raw_name"),
        zone_name.alias("zone_name"),
        parent_cell.alias("parent"),
        F.coalesce(keep, F.lit(False)).alias("keep"),
    )


def _totals_for_ballot(b: Column, ballot_less_first: bool) -> list[Column]:
    """Eligible, voters, valid and invalid for the ballot struct ``b``."""
    def own_or_any(role: str) -> Column:
        anyb = _count_at(F.col(f"{role}_any_pos"))
        return anyb if ballot_less_first else F.coalesce(_count_at(b[f"{role}_pos"]), anyb)

    eligible, voters = own_or_any("eligible"), own_or_any("voters")
    return [
        eligible.alias("eligible"),
        voters.alias("voters"),
        _count_at(b["valid_pos"]).alias("valid"),
        _count_at(b["invalid_pos"]).alias("invalid"),
    ]


def zone_ballot_rows(report_lines: DataFrame, alias_rules: list[tuple[str, str]], kind: str,
                     parsed: DataFrame | None = None) -> DataFrame:
    """One row per kept zone row and ballot of files of ``kind`` ('results' or
    'official'), with the four totals of the ballot.

    ``parties`` lists the ballot's categories with the column positions summed
    into each; ``numbers`` holds the row's readable counts by position.
    """
    parsed = parsed_zone_rows(report_lines, alias_rules) if parsed is None else parsed
    rows = parsed.where((F.col("kind") == kind) & F.col("keep"))
    per_ballot = rows.select("*", F.explode("ballots").alias("b"))
    official = kind == "official"
    return per_ballot.select(
        "region", "period", "file_name", "line_no", "source_id", "raw_name", "zone_name", "numbers",
        F.col("b")["ballot"].alias("ballot"),
        *_totals_for_ballot(F.col("b"), ballot_less_first=official),
        F.col("b")["parties"].alias("parties"),
    )


def category_votes(zone_ballots: DataFrame) -> DataFrame:
    """Explode zone-ballot rows into one row per category with a positive vote sum.

    Columns whose headers reach the same category are summed; unreadable and
    blank cells add nothing.
    """
    def add(acc: Column, i: Column) -> Column:
        n = _count_at(i)
        return F.coalesce(acc + n, acc, n)

    exploded = zone_ballots.select("*", F.explode("parties").alias("p"))
    votes = F.aggregate(F.col("p")["positions"], F.lit(None).cast("bigint"), add)
    return exploded.select(
        *[c for c in zone_ballots.columns if c not in ("parties", "numbers")],
        F.col("p")["category"].alias("category"),
        votes.alias("votes"),
    ).where(F.col("votes") > 0)
