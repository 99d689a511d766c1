"""Parsers for manually entered spreadsheet cells. Invalid input returns null instead of raising.

Dates are rewritten in ISO order and then cast. Unlike pattern-based parsing, casting does not
depend on the session time zone or time parser policy.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from forecourt.functions.logic import ColumnOrName, as_column
from forecourt.functions.numbers import MONEY, PLAIN_DECIMAL

# Placeholder that spreadsheet exports write for empty cells.
NULL_MARKER = "nan"

_YEAR = r"(?!0000)\d{4}"
_SLASH_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_SLASH_TIMESTAMP_PATTERN = rf"^{_SLASH_DATE_PATTERN}((?: \d\d?:\d\d:\d\d)?)\z"


def parse_slash_timestamp(cell: ColumnOrName, *, month_first: bool) -> Column:
    """Parse exactly ``N/N/YYYY`` or ``N/N/YYYY H:MM:SS``; ``month_first`` sets the field order."""
    iso_order = "$3-$1-$2$4" if month_first else "$3-$2-$1$4"
    iso = regexp_replace(cell, _SLASH_TIMESTAMP_PATTERN, iso_order)
    return when(
        as_column(cell).rlike(_SLASH_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz")
    )


def parse_leading_date(cell: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` or day-first ``D/M/YYYY`` date from the start of a cell."""
    day_first = rf"(?s)^{_SLASH_DATE_PATTERN}.*"
    return (
        when(
            as_column(cell).rlike(day_first),
            regexp_replace(cell, day_first, "$3-$2-$1"),
        )
        .otherwise(regexp_extract(cell, rf"^{_YEAR}-\d\d-\d\d", 0))
        .try_cast("date")
    )


def parse_amount(cell: ColumnOrName) -> Column:
    """Parse a decimal with no currency symbol or thousands separators, rounding to cents."""
    return regexp_extract(cell, rf"^ *({PLAIN_DECIMAL}) *\z", 1).try_cast(MONEY)


def replace_null_marker(cell: ColumnOrName) -> Column:
    """Replace ``NULL_MARKER`` with null, leaving other values unchanged."""
    return nullif(cell, lit(NULL_MARKER))


def count_parse_failures(raw_to_parsed: Mapping[str, str]) -> Column:
    """Count the cells in each row that parsed to null, ignoring null, blank and marker cells."""
    failure_flags = (
        when(
            isnull(parsed_col) & (trim(raw_col) != "") & (col(raw_col) != NULL_MARKER),
            1,
        )
        for raw_col, parsed_col in raw_to_parsed.items()
    )
    return sum((flag.otherwise(0) for flag in failure_flags), lit(0))
