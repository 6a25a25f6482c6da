"""Column expressions shared by all operators: text parsing, labels, outcomes, paths."""

from almanac.functions.parsing import (
    DATE_FORMAT,
    DATE_TEXT_PATTERN,
    NUMBER_TEXT_PATTERN,
    calendar_year,
    calendar_month,
    cast_value,
    is_bad_date,
    is_bad_value,
    normalize_grain,
    parse_date,
    series_label,
    valid_date,
    valid_value,
)
from almanac.functions.responses import OUTCOMES, array_length, attempt_outcome
from almanac.functions.paths import data_file_parts, stray_kind

__all__ = [
    "DATE_FORMAT",
    "DATE_TEXT_PATTERN",
    "NUMBER_TEXT_PATTERN",
    "OUTCOMES",
    "array_length",
    "attempt_outcome",
    "calendar_month",
    "calendar_year",
    "cast_value",
    "data_file_parts",
    "is_bad_date",
    "is_bad_value",
    "normalize_grain",
    "parse_date",
    "series_label",
    "stray_kind",
    "valid_date",
    "valid_value",
]
