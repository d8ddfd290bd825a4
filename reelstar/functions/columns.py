"""Column expressions shared by the load and the reports.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstar.schemas import (
    ERAS,
    NULL_TOKENS,
    PLACEHOLDER_PREFIX,
    PLACEHOLDER_SUFFIX,
    RATING_BINS,
    RATING_TYPE,
)

# A number as written in the feeds: optional minus, ASCII digits, optional fraction.
# ``\z`` is the very end: ``$`` would also match before a final line break.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# White space stripped around list tokens: every character for which Python's
# str.isspace() is true (Unicode white space plus the ASCII separators 0x1C-0x1F).
WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
]


def _java_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


WHITESPACE_CLASS = _java_class(WHITESPACE_RANGES)
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The null tokens as one SQL array literal; built once per process and shared by
# every expression, so a feed with many columns costs one constant, not one per token.
NULL_TOKEN_ARRAY_SQL = "array(" + ", ".join(_sql_string(t) for t in NULL_TOKENS) + ")"
_token_array: list[Column] = []


def null_token_array() -> Column:
    if not _token_array:
        _token_array.append(F.expr(NULL_TOKEN_ARRAY_SQL))
    return _token_array[0]


def is_missing(c: str | Column) -> Column:
    """True when a feed value is absent: SQL null or one of the null tokens."""
    c = col_of(c)
    return c.isNull() | F.array_contains(null_token_array(), c)


def present(c: str | Column) -> Column:
    """The value itself, or null when it is missing."""
    c = col_of(c)
    return F.when(~is_missing(c), c)


def is_number(c: str | Column) -> Column:
    return col_of(c).rlike(NUMBER_PATTERN)


def to_int(c: str | Column) -> Column:
    """Integer part of a numeric text ('95.0' gives 95); null for anything else."""
    c = present(c)
    return F.when(is_number(c), F.substring_index(c, ".", 1).try_cast("int"))


def to_rating(c: str | Column) -> Column:
    """A rating as decimal(3,1), rounded half up; null for missing or non-numeric text."""
    c = present(c)
    return F.when(is_number(c), c.try_cast(RATING_TYPE))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


# A list separator: a comma with any white space around it.
SEPARATOR_PATTERN = f"{WHITESPACE_CLASS}*,{WHITESPACE_CLASS}*"


def list_tokens(c: str | Column) -> Column:
    """Comma list to an array of distinct, stripped, non-empty tokens.

    Stripping the list's ends and splitting on a comma with its surrounding white
    space strips every token, with built-in functions only (no per-element lambda),
    so the whole expression is code-generated. A missing list gives null, so
    ``explode`` yields no rows for it.
    """
    c = present(c)
    # Most lists hold no white space at all; those take the single-character split,
    # which needs no regular expression. Only lists with white space are stripped.
    spaced = F.split(strip_ws(c), SEPARATOR_PATTERN, -1)
    tokens = F.when(c.rlike(WHITESPACE_CLASS), spaced).otherwise(F.split(c, ",", -1))
    return F.array_distinct(F.array_remove(tokens, ""))


def fill_truncate(c: str | Column, default: str, max_chars: int) -> Column:
    """Missing text becomes ``default``; other text is cut to ``max_chars`` code points."""
    return F.substring(F.coalesce(present(c), F.lit(default)), 1, max_chars)


def decade_label(year: str | Column) -> Column:
    y = col_of(year)
    return F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))


def era_label(year: str | Column) -> Column:
    y = col_of(year)
    expr = F.lit(ERAS[0][1])
    for start, label in ERAS[1:]:
        expr = F.when(y >= start, F.lit(label)).otherwise(expr)
    return F.when(y.isNotNull(), expr)


def rating_bin(rating: str | Column) -> Column:
    """Rating bin label; a null rating falls into the top bin."""
    r = col_of(rating)
    expr = None
    for bound, label in RATING_BINS:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(r < bound, F.lit(label))
        else:
            expr = expr.when(r < bound, F.lit(label))
    return expr


def placeholder_name(nconst: str | Column) -> Column:
    return F.concat(F.lit(PLACEHOLDER_PREFIX), col_of(nconst), F.lit(PLACEHOLDER_SUFFIX))


def ci_ai(c: str | Column) -> Column:
    """Text under a case- and accent-insensitive collation, for filters."""
    return F.collate(col_of(c), "UNICODE_CI_AI")


def text_in(c: str | Column, values: list[str]) -> Column:
    """Case- and accent-insensitive membership test; null stays null."""
    return ci_ai(c).isin(*values)


def text_eq(c: str | Column, value: str) -> Column:
    return ci_ai(c) == F.lit(value)


def has_wildcards(text: str) -> bool:
    return "%" in text or "_" in text


def text_contains(c: str | Column, text: str) -> Column:
    """Substring test ignoring case and accents.

    Text that holds SQL wildcards keeps them live as a pattern; Spark's LIKE does not
    accept an accent-insensitive collation, so that form ignores case only.
    """
    if has_wildcards(text):
        return col_of(c).ilike(f"%{text}%")
    return ci_ai(c).contains(text)


def two_digit_code(prefix: str, n: str | Column) -> Column:
    """'S' and a number padded to at least two digits (3 -> 'S03', 123 -> 'S123'); '' for null."""
    n = col_of(n)
    return F.when(n.isNotNull(), F.format_string(f"{prefix}%02d", n)).otherwise(F.lit(""))


def mean_rating(c: str | Column) -> Column:
    """Mean of decimal(3,1) ratings, rounded half up to 5 places, as a double.

    The average stays an exact decimal until the final cast, so ties round the way
    a decimal SQL average rounds them; nulls are ignored.
    """
    return F.avg(col_of(c).cast(RATING_TYPE)).cast("double")


def mean_of_sums(total: str, count: str) -> Column:
    """The same mean from partial sums and counts of ratings.

    The casts leave the quotient enough places to be rounded only once.
    """
    quotient = F.sum(total).cast("decimal(18,1)") / F.sum(count).cast("decimal(18,0)")
    return F.round(quotient, 5).cast("double")


def mean_whole(c: str | Column) -> Column:
    """Mean of integers, rounded half up to 4 places, as a double; nulls are ignored."""
    return F.avg(col_of(c).cast("decimal(20,0)")).cast("double")


def na_text(c: str | Column) -> Column:
    """Display text: null or empty becomes 'N/A'."""
    c = col_of(c)
    return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)


def fixed_decimals(c: str | Column, places: int) -> Column:
    """A number as text with exactly ``places`` digits after the point; null stays null."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{places}f", c))


def name_or_key(name: str | Column, key: str | Column) -> Column:
    """A display name, falling back to the key when the name is empty or null."""
    name = col_of(name)
    return F.when(name.isNull() | (name == ""), col_of(key)).otherwise(name)


def season_label(series_title: str | Column, season: str | Column) -> Column:
    """'<series> S01'; the title alone for a null season."""
    code = two_digit_code("S", season)
    return F.concat(F.coalesce(col_of(series_title), F.lit("")), F.when(code != "", F.lit(" ")).otherwise(F.lit("")), code)


def episode_label(series_title: str | Column, season: str | Column,
                  episode: str | Column) -> Column:
    """'<series> S01E02'; a null season or episode leaves out its letter and digits."""
    return F.concat(
        F.coalesce(col_of(series_title), F.lit("")), F.lit(" "),
        two_digit_code("S", season), two_digit_code("E", episode),
    )


def grouped_thousands(c: str | Column) -> Column:
    """A count as text with thousands separators (1234567 -> '1,234,567')."""
    return F.format_number(col_of(c).cast("double"), 0)


def display_value(c: str | Column, kind: str) -> Column:
    """Report values as display text: ratings to 2 places, runtimes to 1 place,
    votes and counts with thousands separators; null or empty shows 'N/A'."""
    formats = {
        "rating": lambda x: fixed_decimals(x, 2),
        "runtime": lambda x: fixed_decimals(x, 1),
        "count": grouped_thousands,
        "text": lambda x: col_of(x).cast("string"),
    }
    return na_text(formats[kind](c))
