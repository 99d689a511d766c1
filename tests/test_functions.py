"""Unit tests for the column expressions. The malformed input strings are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, col, lit, make_date

from forecourt import Period
from forecourt.functions import cells, dates, json_fields, logic, numbers, text


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        expression: Column, values: Iterable, schema: str = "x string"
    ) -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        df = spark.createDataFrame(rows, schema).coalesce(1)
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_outputs(
        expression: Column, expected: dict, schema: str = "x string"
    ) -> None:
        assert (
            dict(zip(expected, evaluate(expression, expected, schema), strict=True))
            == expected
        )

    return assert_outputs


def test_extract_json_amount_accepts_numbers_and_plain_decimal_strings(check):
    check(
        json_fields.extract_json_amount("x", "km"),
        {
            '{"km": 1.005}': Decimal("1.01"),
            '{"km": "-1.005"}': Decimal("-1.01"),
            '{"km": 1.5e7}': Decimal(15_000_000),
            '{"km": 123456789012345678.125}': Decimal("123456789012345678.13"),
            '{"km": 1e18}': None,
            '{"km": "1e5"}': None,
            '{"km": "1,000"}': None,
            '{"km": true}': None,
            '{"km": [1]}': None,
            '{"km": {"a": "1"}}': None,
            '{"KM": 1}': None,
        },
    )


def test_extract_json_text_returns_null_for_malformed_json(check):
    check(
        json_fields.extract_json_text("x", "vin"),
        {
            '{"vin": " a\\u00f1o "}': " año ",
            '{"vin": "null"}': "null",
            '{"vin": "A", "note": 1, "note": 2}': "A",
            '{"vin": null}': None,
            '{"vin": "A", "km": ': None,
            '{"vin": "A"} rubbish': None,
            '{"vin":"A","km":5}]': None,
            '{"vin":"A","km":5}] junk': None,
            '{"vin":"A","km":5},{"vin":"B"}': None,
            '{"vin":"A"},{"_seal":0}]': None,
            "{'vin': 'A'}": None,
            "": None,
            None: None,
        },
    )


def test_parse_slash_timestamp_enforces_day_month_order(check):
    check(
        cells.parse_slash_timestamp("x", month_first=True),
        {"1/2/2026": datetime(2026, 1, 2), "13/2/2026": None},
    )
    check(
        cells.parse_slash_timestamp("x", month_first=False),
        {
            "1/2/2026": datetime(2026, 2, 1),
            "13/02/2026 7:05:09": datetime(2026, 2, 13, 7, 5, 9),
            "2/13/2026": None,
            "29/2/2026": None,
            "1/2/2026 24:00:00": None,
            "1/2/2026 7:05": None,
            "1/2/2026\n": None,
            "2026-02-01": None,
        },
    )


def test_parse_leading_date_accepts_both_formats_and_ignores_trailing_text(check):
    check(
        cells.parse_leading_date("x"),
        {
            "2026-02-01 10:00": date(2026, 2, 1),
            "1/2/2026\nlate": date(2026, 2, 1),
            "2026-02-30": None,
            "2026-2-1": None,
            " 1/2/2026": None,
            "nan": None,
        },
    )


def test_parse_amount_accepts_only_plain_decimals(check):
    check(
        cells.parse_amount("x"),
        {
            " -2.675 ": Decimal("-2.68"),
            "$5": None,
            "1,000": None,
            "5.": None,
            "9" * 19: None,
        },
    )


def test_format_numeric_id_avoids_scientific_notation(evaluate):
    values = [10_000_000_001.9, -0.5, 1e20, math.nan, -math.inf, None]
    expected = ["10000000001", "0", "1" + "0" * 20, None, None, None]
    assert evaluate(text.format_numeric_id("x"), values, "x double") == expected


def test_decode_falls_back_for_null_and_unknown_codes(check):
    check(
        logic.decode("x", {"a": 1, "b": 2}, otherwise=0),
        {"a": 1, "b": 2, "A": 0, None: 0},
    )


def test_to_local_date_rolls_over_at_6am_utc(check):
    check(
        dates.to_local_date("x"),
        {
            datetime(2026, 2, 1, 5, 59, 59): date(2026, 1, 31),
            datetime(2026, 2, 1, 6): date(2026, 2, 1),
        },
        "x timestamp_ntz",
    )


def test_fractional_days_counts_minute_boundaries(check):
    early = datetime(2026, 1, 1, 0, 0, 59)
    late = datetime(2026, 1, 1, 0, 1, 1)
    check(
        dates.fractional_days("a", "b"),
        {(early, late): 1 / 1440, (late, early): -1 / 1440, (early, None): None},
        "a timestamp_ntz, b timestamp_ntz",
    )


def test_day_bitmask_counts_all_31_days(spark):
    days_df = spark.range(100).select(make_date(lit(2026), lit(1), col("id") % 31 + 1))
    assert (
        days_df.toDF("day").agg(bit_count(bit_or(dates.day_bit("day")))).first()[0]
        == 31
    )


def test_bucket_number_assigns_boundary_values_to_upper_bucket(check):
    check(numbers.bucket_number("x", [10, 20]), {9: 1, 10: 2, 20: 3, None: 0}, "x int")


def test_rounded_percent_matches_exact_arithmetic(evaluate):
    def compute_expected_percent(
        numerator: Decimal, denominator: Decimal
    ) -> float | None:
        if not denominator:
            return None
        basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
        return (
            math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
            / 100
        )

    rng = random.Random(0)
    pairs = [
        (rng.randint(-(10**8), 10**8), rng.randint(-(10**8), 10**8)) for _ in range(300)
    ]
    just_below_midpoint = (20_601 * 10**14 - 1, 2 * 10**18)
    pairs += [(103_005, 100_000), (-103_005, 100_000), just_below_midpoint, (1, 0)]
    amounts = [(Decimal(num) / 100, Decimal(denom) / 100) for num, denom in pairs]
    schema = "a decimal(20,2), b decimal(20,2)"
    assert evaluate(numbers.rounded_percent("a", "b"), amounts, schema) == [
        compute_expected_percent(*pair) for pair in amounts
    ]


def test_period_includes_full_start_and_end_dates(check):
    check(
        Period(date(2026, 1, 1), date(2026, 1, 31)).covers("x"),
        {
            datetime(2025, 12, 31, 23, 59): False,
            datetime(2026, 1, 1): True,
            datetime(2026, 1, 31, 23, 59): True,
            datetime(2026, 2, 1): False,
        },
        "x timestamp_ntz",
    )


def test_period_calendar_helpers_handle_year_boundary():
    assert Period.quarter_before(date(2026, 3, 31)) == Period(
        date(2025, 10, 1), date(2025, 12, 31)
    )
    assert Period(date(2025, 12, 31), date(2026, 1, 1)).month_starts() == [
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2026, 2, 1), date(2026, 1, 1))
