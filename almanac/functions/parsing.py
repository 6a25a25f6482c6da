"""Parsing of the raw text fields and the derived calendar columns.

The API sends dates as day-first, zero-padded ``dd/MM/yyyy`` text and values as
dot-decimal text.  A *valid* date is exactly that shape and a real calendar day;
a *valid* value is a signed decimal or exponent number, ``NaN`` or ``Infinity``,
optionally followed by ``d`` or ``f`` and padded with white space.  Everything
else parses to NULL, or fails the job in strict mode, whatever the session's
ANSI setting is.  All expressions are built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text as the API sends it: two-digit day, two-digit month, four-digit year.
DATE_FORMAT = "dd/MM/yyyy"
DATE_TEXT_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Value text: optional sign, then NaN, Infinity, or a decimal with an optional
# exponent and an optional d/f suffix; white space may surround it.
NUMBER_TEXT_PATTERN = (
    r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\s*$"
)

SUPPORTED_GRAINS = ("daily", "monthly")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(text: Column | str) -> Column:
    """The date of a ``dd/MM/yyyy`` text, or NULL when the text is not exactly that."""
    text = _col(text)
    parsed = F.try_to_timestamp(text, F.lit(DATE_FORMAT)).cast("date")
    return F.when(text.rlike(DATE_TEXT_PATTERN), parsed)


def valid_value(text: Column | str) -> Column:
    """The double nearest a value text, or NULL when the text is not a number."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_TEXT_PATTERN), F.trim(text).try_cast("double"))


def is_bad_date(text: Column | str) -> Column:
    """True for non-NULL date text that does not parse."""
    text = _col(text)
    return text.isNotNull() & valid_date(text).isNull()


def is_bad_value(text: Column | str) -> Column:
    """True for non-NULL value text that does not parse."""
    text = _col(text)
    return text.isNotNull() & valid_value(text).isNull()


def parse_date(text: Column | str, strict: bool = True) -> Column:
    """Parse date text; in strict mode a non-NULL text that does not parse fails the job."""
    text = _col(text)
    parsed = valid_date(text)
    if not strict:
        return parsed
    message = F.concat(F.lit("invalid date text: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def cast_value(text: Column | str, strict: bool = True) -> Column:
    """Parse value text; in strict mode a non-NULL text that does not parse fails the job."""
    text = _col(text)
    parsed = valid_value(text)
    if not strict:
        return parsed
    message = F.concat(F.lit("invalid value text: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def calendar_year(date: Column | str) -> Column:
    return F.year(_col(date)).cast("int")


def calendar_month(date: Column | str) -> Column:
    return F.month(_col(date)).cast("int")


def normalize_grain(grain: Column | str) -> Column:
    """Catalog grain compared trimmed and lower-cased."""
    return F.lower(F.trim(_col(grain)))


def series_label(series: Column | str) -> Column:
    """The published label of a series: its name upper-cased."""
    return F.upper(_col(series))
