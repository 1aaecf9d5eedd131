"""Column expressions for the text rules of the reports.

Everything here returns a ``Column`` built from Spark's JVM functions, so the
rules run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when trimming names: the Unicode White_Space
# property plus the ASCII information separators that Python's str.isspace accepts.
_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# German letters spelt out with two ASCII letters in slugs.
UMLAUT_SPELLINGS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, _WHITESPACE_CLASS + "+", "") == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    c = _col(c)
    return F.when(~is_blank(c), c)


def trim_unicode(c: str | Column) -> Column:
    """Strip every kind of Unicode whitespace (tabs, no-break spaces ...) from both ends."""
    return F.regexp_replace(
        _col(c), f"^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$", ""
    )


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    A word starts at the beginning of the text or after any character that is
    not a letter or digit, so ``NORD-SÜDTAL (OST) II`` becomes
    ``Nord-Südtal (Ost) Ii``. Spark's ``initcap`` only splits at spaces.
    """
    pieces = F.split(F.lower(_col(c)), "(?<=[^\\p{L}\\p{N}])")
    return F.array_join(
        F.transform(
            pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
        ),
        "",
    )


def clean_zone_name(c: str | Column) -> Column:
    """Zone names of the reports: title case, then trimmed of Unicode whitespace."""
    return trim_unicode(title_case(c))


def slugify(c: str | Column) -> Column:
    """Turn a header label into an ASCII identifier.

    Steps, in order: drop one whitespace character after each ASCII capital;
    lower-case; spell out umlauts and ß; spaces to ``_``; keep only ``a-z``,
    ``0-9`` and ``_``; collapse runs of ``_`` and trim them from both ends.
    """
    s = F.regexp_replace(_col(c), "([A-Z])[\\s\\u00A0]", "$1")
    s = F.lower(s)
    for letter, spelling in UMLAUT_SPELLINGS.items():
        s = F.replace(s, F.lit(letter), F.lit(spelling))
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.regexp_replace(s, "[^a-z0-9_]", "")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_|_$", "")


def apply_rules_sequentially(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace every occurrence of each pattern by its code, one rule after another.

    ``rules`` is ordered. Patterns are literal substrings, not regexes, so an
    earlier rule can change what a later rule sees (``csu`` before ``csus``).
    They are one constant of the plan, which stays small however many they are.
    """
    if not rules:
        return _col(c)
    listed = F.from_json(F.lit(json.dumps([{"pattern": p, "code": code} for p, code in rules])), "array<struct<pattern string, code string>>")
    return F.aggregate(listed, _col(c), lambda s, rule: F.replace(s, rule["pattern"], rule["code"]))


def first_four_digits(c: str | Column) -> Column:
    """First run of four digits in a path, as an int; null when there is none."""
    digits = F.regexp_extract(_col(c), "(\\d{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def region_of(path: str | Column) -> Column:
    """The leading folder of ``<region>/<file>`` paths."""
    return F.substring_index(_col(path), "/", 1)


def base_name(path: str | Column) -> Column:
    return F.substring_index(_col(path), "/", -1)


def digits_to_long(c: str | Column) -> Column:
    """A count cell as a number, only when it is made of ASCII digits; else null."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round half to even on the decimal value of ``x`` (shown with 8 decimals).

    Going through ``decimal(18,8)`` makes ties such as 2.675 behave as written
    in decimal rather than as their nearest binary double.
    """
    return F.bround(_col(x).cast("decimal(18,8)"), digits).cast("double")


def percent(part: str | Column, total: str | Column, digits: int | None = 2) -> Column:
    """``100 * part / total``, rounded half-even; null when total is 0 or null."""
    total = _col(total)
    ratio = F.when(total != 0, F.lit(100.0) * _col(part).cast("double") / total.cast("double"))
    return ratio if digits is None else round_half_even(ratio, digits)


def truncate_count(x: str | Column) -> Column:
    """Round a weighted count to 6 places, then cut towards zero."""
    return F.round(_col(x), 6).cast("bigint")


def plain_decimal(x: str | Column, digits: int = 2) -> Column:
    """Half-even rounded number as text without trailing zeros: 1, 0.5, 0.25."""
    text = F.bround(_col(x).cast("decimal(18,8)"), digits).cast(f"decimal(18,{digits})").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
