"""Cleaning of spreadsheet and watch-export text cells.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, spaces and tabs around it.  "NaN", "1,618", "#REF!" and "#VALUE!" fail.
NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?[ \t]*\z"

# Pace written as minutes, optionally '.' and one or two digits of seconds.
PACE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"

# Sheet dates: ISO with dashes or with slashes.
DATE_PATTERNS = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z")

# An integer lap number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_TRIM_CHARS = " \t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_cell(c: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(_col(c), F.lit(_TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for null cells and cells that are empty after trimming."""
    c = _col(c)
    return c.isNull() | (trim_cell(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty text turned into null."""
    t = trim_cell(c)
    return F.when(t != F.lit(""), t)


def clean_numeric(c: Column | str) -> Column:
    """Lenient text → double: a trimmed plain decimal gives its value, anything else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_pace(c: Column | str) -> Column:
    """``min.ss`` text → whole seconds as int.

    The seconds part is right-padded with zeros to two digits, so ``8.4`` is
    8:40 (520 s) and ``8`` is 480 s.  Fractions above 59 are accepted as
    written (``8.75`` → 555).  Other text gives null.
    """
    t = trim_cell(c)
    minutes = F.split_part(t, F.lit("."), F.lit(1)).try_cast("bigint")
    seconds = F.rpad(F.split_part(t, F.lit("."), F.lit(2)), 2, "0").try_cast("bigint")
    return F.when(t.rlike(PACE_PATTERN), (minutes * 60 + seconds).try_cast("int"))


def parse_sheet_date(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD`` or ``YYYY/MM/DD`` text → date; invalid dates give null."""
    t = trim_cell(c)
    well_formed = t.rlike(DATE_PATTERNS[0]) | t.rlike(DATE_PATTERNS[1])
    return F.when(well_formed, F.try_to_date(F.translate(t, "/", "-"), "yyyy-MM-dd"))


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed ISO ``YYYY-MM-DD`` text → date, else null."""
    t = trim_cell(c)
    return F.when(t.rlike(DATE_PATTERNS[0]), F.try_to_date(t, "yyyy-MM-dd"))


def lap_number(c: Column | str) -> Column:
    """Trimmed lap text read as an integer; other text gives null."""
    t = trim_cell(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` places, half away from zero, on the scaled value.

    ``round(x * 10**d) / 10**d`` is used instead of ``F.round(x, d)`` because the
    latter rounds the shortest decimal text of the double, which differs from the
    usual floating-point rule for values such as 1.005.
    """
    c = _col(c).cast("double")
    if digits == 0:
        return F.round(c)
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale)
