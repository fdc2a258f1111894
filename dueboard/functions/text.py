"""String helpers for label normalization, report names and markup escaping."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    lower,
    regexp_replace,
    replace,
    upper,
)

from dueboard.functions.columns import ColumnOrName, as_column
from dueboard.functions.times import to_calendar_date
from dueboard.layout import REPORT_NAME_PREFIX

# The lookbehind prevents a long inner run of whitespace from being rescanned at every offset.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_CASE_FUNCTIONS = {"upper": upper, "lower": lower}
_MARKUP_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def normalize_label(
    column: ColumnOrName, case: Literal["upper", "lower"] | None = None
) -> Column:
    """Strip leading and trailing Unicode whitespace and optionally convert the case.

    ``trim`` is not enough: it leaves tabs, line breaks and non-breaking spaces.
    """
    stripped = regexp_replace(
        as_column(column).cast("string"), _OUTER_WHITESPACE_PATTERN, ""
    )
    return _CASE_FUNCTIONS[case](stripped) if case else stripped


def report_name(
    as_of: ColumnOrName, prefix: str = REPORT_NAME_PREFIX, suffix: str = ""
) -> Column:
    """Build the dated report name, used as the email subject and, with a suffix, the file name."""
    return concat(
        lit(prefix), date_format(to_calendar_date(as_of), "dd-MM-yyyy"), lit(suffix)
    )


def escape_markup(column: ColumnOrName) -> Column:
    """Escape a value for use as HTML or XML element content."""
    text = as_column(column).cast("string")
    for character, entity in _MARKUP_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def wrap_text(prefix: str, content: Column, suffix: str) -> Column:
    """Wrap ``content`` in a literal prefix and suffix; return null if ``content`` is null."""
    return concat(lit(prefix), content, lit(suffix))
