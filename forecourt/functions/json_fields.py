"""Field extraction from JSON strings. Malformed JSON, missing keys and JSON nulls return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    from_json,
    get,
    lit,
    regexp_extract,
    size,
    to_json,
    xxhash64,
)

from forecourt.functions.logic import ColumnOrName
from forecourt.functions.numbers import MONEY, PLAIN_DECIMAL

# Matches a JSON number, or the contents of a JSON string holding a plain decimal.
_AMOUNT_PATTERN = rf'^{PLAIN_DECIMAL}(?:E-?\d+)?$|(?<=^"){PLAIN_DECIMAL}(?="$)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_text(json_col: ColumnOrName, key: str) -> Column:
    """Extract a top-level field as an unmodified string."""
    return _extract_field(json_col, key).try_cast("string")


def extract_json_amount(json_col: ColumnOrName, key: str) -> Column:
    """Extract a top-level field as an amount rounded to cents, or null if it is not numeric."""
    return regexp_extract(
        to_json(_extract_field(json_col, key)), _AMOUNT_PATTERN, 0
    ).try_cast(MONEY)


def _extract_field(json_col: ColumnOrName, key: str) -> Column:
    # A variant preserves numeric precision, whereas get_json_object converts through a double.
    # The parser ignores trailing content, so wrap the input in an array and append a sentinel.
    # The sentinel is the second and last element only if the input is exactly one JSON value.
    sentinel = xxhash64(json_col)
    wrapped = concat(
        lit("["), json_col, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<`{key}`: variant, _seal: bigint>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        array(parsed),
        lambda items: (size(items) == 2) & (get(items, 1)["_seal"] == sentinel),
    )
    return get(flatten(validated), 0)[key]
