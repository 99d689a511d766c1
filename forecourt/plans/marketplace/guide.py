"""Price guide lookups and mileage adjustments."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from forecourt.functions.logic import is_true
from forecourt.operators.lookup import lookup
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.sources.warehouse import Warehouse

# Prices at or below this threshold come from faulty loads of the price guide.
CORRUPT_PRICE_LIMIT = 10_000

# Discount the guide price by 5% per 20,000 km above the expected mileage, capped at 12%.
DISCOUNT_PER_EXCESS_KM = Decimal("0.05") / 20_000
MAX_DISCOUNT = Decimal("0.12")
EXPECTED_KM_PER_YEAR = 15_000


@dataclass(frozen=True)
class MileageNorm:
    """Expected mileage of a car as of ``year``: ``km_per_year`` times its age in years."""

    year: int
    km_per_year: int = EXPECTED_KM_PER_YEAR

    def km_factor(self) -> Column:
        """Return the exact guide price discount rate for a row's ``km`` and ``model_year``."""
        age = greatest(self.year - col("model_year").cast("bigint"), lit(0))
        discount = (col("km") - age * self.km_per_year) * lit(DISCOUNT_PER_EXCESS_KM)
        clamped = least(greatest(discount, lit(0)), lit(MAX_DISCOUNT))
        return when(
            isnotnull("km") & isnotnull("model_year"), clamped.cast("decimal(10,9)")
        )


def adjust_for_mileage(price_col: str) -> Column:
    """Discount a guide price by the row's ``km_factor``."""
    return col(price_col) * (1 - col("km_factor"))


def has_valid_price() -> Column:
    """Check whether the guide price is above ``CORRUPT_PRICE_LIMIT``. Never null."""
    return is_true(col("guide_price") > CORRUPT_PRICE_LIMIT)


def latest_guide_prices(src: Warehouse) -> DataFrame:
    """Return one row per SKU with its model attributes and latest valid prices, if any."""
    is_valid = has_valid_price()
    tie_breakers = [
        "guide_price",
        "guide_buy_price",
        "model_year",
        "make",
        "model",
        "trim_name",
    ]
    price_history = src["guide_prices"].filter(isnotnull("sku"))
    return get_max_row_per_key(
        price_history, ["sku"], by=[is_valid, "created_on", *tie_breakers]
    ).select(
        "sku",
        "make",
        "model",
        "model_year",
        "trim_name",
        when(is_valid, col("guide_price")).alias("guide_price"),
        when(is_valid, col("guide_buy_price")).alias("guide_buy_price"),
        when(is_valid, col("created_on")).alias("priced_on"),
    )


def with_guide_prices(cars: DataFrame, src: Warehouse) -> DataFrame:
    """Add the model attributes and latest valid guide prices for each row's ``sku``."""
    return lookup(cars, latest_guide_prices(src), "sku")
