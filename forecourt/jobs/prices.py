"""Jobs that track list prices and compare them with market and guide prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.marketplace import (
    guide,
    price_log,
    price_model,
    price_spells,
    pricing,
)
from forecourt.plans.marketplace.guide import EXPECTED_KM_PER_YEAR, MileageNorm
from forecourt.plans.marketplace.listings import (
    get_listings_on_sale,
    get_priced_listings,
)
from forecourt.plans.marketplace.price_model import InputLimits
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def latest_guide_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest guide prices for each SKU, ignoring invalid guide editions."""
    return guide.latest_guide_prices(Warehouse.of(spark, source))


def price_log_published(
    spark: SparkSession,
    source: Source,
    *,
    stocks: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the price history of cars on sale, to show how dealers adjust their prices.

    To select other cars, pass ``stocks``, a DataFrame of any size with a ``stock_id`` column.
    """
    warehouse = Warehouse.of(spark, source)
    price_history = price_log.build_price_log(
        warehouse, get_listings_on_sale(warehouse) if stocks is None else stocks
    )
    return write_result_table(
        price_history, warehouse, output_dir, "price_log_published"
    )


def price_log_reserved(
    spark: SparkSession,
    source: Source,
    *,
    stocks: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the price history of cars that were reserved and are no longer listed.

    To select other cars, pass ``stocks``, a DataFrame of any size with a ``stock_id`` column.
    """
    warehouse = Warehouse.of(spark, source)
    price_history = price_log.build_price_log(
        warehouse,
        price_log.get_reserved_stocks(warehouse) if stocks is None else stocks,
    )
    return write_result_table(
        price_history, warehouse, output_dir, "price_log_reserved"
    )


def price_at_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the list price at the time of each booking and the discount applied up to then."""
    return price_log.get_price_at_booking(Warehouse.of(spark, source))


def price_spell_demand(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count views, opportunities and bookings at each of a car's prices, to assess price changes.

    Opportunities are counted starting twelve months before ``as_of``.
    """
    return price_spells.compute_price_spell_demand(Warehouse.of(spark, source), as_of)


def price_index_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    km_per_year: int = EXPECTED_KM_PER_YEAR,
) -> DataFrame:
    """Flag overpriced cars with four price indexes and a traffic-light rating per active listing."""
    mileage_norm = MileageNorm(as_of.year, km_per_year)
    return pricing.price_index_snapshot(Warehouse.of(spark, source), mileage_norm)


def price_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of current listings by price and by price relative to the market."""
    return pricing.compute_price_distribution(
        get_priced_listings(Warehouse.of(spark, source))
    )


def monthly_pricing(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    km_per_year: int = EXPECTED_KM_PER_YEAR,
) -> DataFrame:
    """Compare dealer prices with market and guide prices by month."""
    mileage_norm = MileageNorm(as_of.year, km_per_year)
    return pricing.monthly_pricing(Warehouse.of(spark, source), mileage_norm)


def approx_price_index_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly quartiles of the market price index from a sketch of all days on sale."""
    return pricing.estimate_price_index_quartiles(Warehouse.of(spark, source))


def market_price_estimate(
    spark: SparkSession,
    source: Source,
    *,
    training_cutoff: date = price_model.DEFAULT_TRAINING_CUTOFF,
    greatest_km: int = InputLimits.greatest_km,
    greatest_age: int = InputLimits.greatest_age,
    outlier_fence: float = InputLimits.outlier_fence,
) -> DataFrame:
    """Predict a market price for each listing, so that every listing can have a price index.

    The last three options limit the effect of a mistyped mileage, model year or price on the model.
    """
    limits = InputLimits(greatest_km, greatest_age, outlier_fence)
    return price_model.estimate_market_prices(
        Warehouse.of(spark, source), training_cutoff, limits
    )
