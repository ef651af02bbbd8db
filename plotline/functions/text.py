"""Text cleaning and parsing expressions.

Every function here builds a `Column`; nothing runs Python per row. The
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a value: ASCII tab, line feed,
# vertical tab, form feed and carriage return, plus every Unicode space, line
# and paragraph separator (space, no-break space, ogham space, the U+2000 to
# U+200A spaces, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space).
EDGE_SPACE_CHARS = "\t\n\x0b\x0c\r" + "".join(
    chr(c) for c in (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

# Text tokens that the source exports write for a missing value.
MISSING_TOKENS = ("", "NaN", "NaT")

# Czech letters whose accent is ignored by the Czech case- and accent-
# insensitive comparison, and the plain letters they compare equal to.
# The hooked letters č, ř, š and ž are separate letters and are not folded.
CZECH_FOLD_FROM = "áďéěíňóťúůý"
CZECH_FOLD_TO = "adeeinotuuy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    A character-set trim: no regular expression runs per value."""
    return F.trim(_col(c), F.lit(EDGE_SPACE_CHARS))


def clean_text(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS, whitespace: str = "all") -> Column:
    """Strip white space, then turn the missing-value tokens into null.

    whitespace 'all' strips every kind of white space; 'spaces' strips only the
    ASCII space, as a plain SQL TRIM does.
    """
    if whitespace not in ("all", "spaces"):
        raise ValueError(f"unknown whitespace rule {whitespace!r}")
    s = strip_space(c) if whitespace == "all" else F.trim(_col(c))
    return F.when(~s.isin(*tokens), s)


def blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn an empty result into null."""
    return clean_text(c, ("",))


def parse_whole_number(c: Column | str) -> Column:
    """Base-10 whole number, optionally written with a trailing '.0', as a long.

    Anything else (letters, other decimals, overflow) gives null.
    """
    digits = F.regexp_extract(_col(c), r"^([0-9]+)(?:\.0)?$", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def parse_signed_integer(c: Column | str) -> Column:
    """Optionally signed base-10 integer as a long; anything else gives null."""
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def parse_day_month_year(c: Column | str) -> Column:
    """Day.month.year text with one- or two-digit day and month and a four-digit
    year, to a date. Impossible dates and any other form give null."""
    s = _col(c)
    return F.when(
        s.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
        F.try_to_date(s, "d.M.yyyy"),
    )


def czech_key(c: Column | str) -> Column:
    """Key under which two names are equal in Czech case- and accent-insensitive
    comparison: trailing spaces removed, lower case, the soft accents dropped."""
    return F.translate(F.lower(F.rtrim(_col(c))), CZECH_FOLD_FROM, CZECH_FOLD_TO)


def collapse_space(c: Column | str) -> Column:
    """Collapse runs of white space to one space and drop surrounding spaces."""
    return F.trim(F.regexp_replace(_col(c), r"[\s\p{Z}]+", " "))


def strip_last_suffix(c: Column | str) -> Column:
    """Cut the last ASCII-hyphen suffix off a name, then strip white space.

    Text without a hyphen is returned unchanged; null stays null.
    """
    s = _col(c)
    return F.when(s.contains("-"), strip_space(F.regexp_extract(s, r"(?s)^(.*)-", 1))).otherwise(s)


def join_present(sep: str, *cols: Column) -> Column:
    """Join the non-null values with a separator; null when all are null."""
    any_present = reduce(lambda a, b: a | b, [c.isNotNull() for c in cols])
    return F.when(any_present, F.concat_ws(sep, *cols))


# The same rules as portable SQL text (DuckDB dialect), used to check results
# against an independent engine.


def sql_strip_space(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def sql_clean_text(x: str) -> str:
    s = sql_strip_space(x)
    return f"(CASE WHEN {s} IN ('', 'NaN', 'NaT') THEN NULL ELSE {s} END)"


def sql_blank_to_null(x: str) -> str:
    return f"nullif({sql_strip_space(x)}, '')"


def sql_whole_number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+(\\.0)?') THEN TRY_CAST(regexp_extract({x}, '^([0-9]+)', 1) AS BIGINT) END)"


def sql_day_month_year(x: str) -> str:
    parts = f"regexp_extract({x}, '^([0-9]{{1,2}})\\.([0-9]{{1,2}})\\.([0-9]{{4}})$', ['d', 'm', 'y'])"
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', CAST({parts}.y AS INT), CAST({parts}.m AS INT), CAST({parts}.d AS INT)) AS DATE) END)"
    )


def sql_czech_key(x: str) -> str:
    return f"translate(lower(rtrim({x})), '{CZECH_FOLD_FROM}', '{CZECH_FOLD_TO}')"


def sql_strip_last_suffix(x: str) -> str:
    return f"(CASE WHEN contains({x}, '-') THEN {sql_strip_space(f'regexp_extract({x}, ' + chr(39) + '(?s)^(.*)-' + chr(39) + ', 1)')} ELSE {x} END)"


def sql_collapse_space(x: str) -> str:
    return f"trim(regexp_replace({x}, '[\\s\\p{{Z}}]+', ' ', 'g'))"
