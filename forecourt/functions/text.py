"""Normalization of identifiers that are formatted inconsistently across source systems."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lower, trim, upper, when

from forecourt.functions.logic import ColumnOrName, as_column

_BIGINT_LIMIT = float(2**63)


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))


def normalize_vin(vin: ColumnOrName) -> Column:
    """Trim and uppercase a VIN."""
    return upper(trim(vin))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of ``substrings``, ignoring case."""
    lowered = lower(text)
    return reduce(
        operator.or_, (lowered.contains(substring.lower()) for substring in substrings)
    )


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of ``prefixes``, ignoring case."""
    lowered = lower(text)
    return reduce(
        operator.or_, (lowered.startswith(prefix.lower()) for prefix in prefixes)
    )


def format_numeric_id(numeric_id: ColumnOrName) -> Column:
    """Format an id stored as a double as an integer string, without scientific notation.

    NaN and infinite values return null.
    """
    value = as_column(numeric_id)
    magnitude = F.abs(value)
    return when(
        magnitude < _BIGINT_LIMIT, value.try_cast("bigint").cast("string")
    ).when(magnitude < math.inf, format_string("%.0f", value))
