"""Jobs about the cars: where they came from, who lists them and when they were on sale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF, Period
from forecourt.plans.marketplace import dealers, identity, inventory, listings, origin
from forecourt.sources.outputs import output_path, write_result_table
from forecourt.sources.sinks import overwrite_date_range
from forecourt.sources.warehouse import Source, Warehouse


def stock_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Gather what ledger, CRM and portal know of each stock's origin; categories rest on it."""
    return origin.stock_origin(Warehouse.of(spark, source))


def fleet_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """The marketplace's own monthly buying, split into rental, lease and other suppliers."""
    return origin.fleet_purchases(Warehouse.of(spark, source))


def stock_dealers(spark: SparkSession, source: Source) -> DataFrame:
    """Name one dealer for each dealer stock, and show how many listings and dealers claim it."""
    return dealers.stock_dealers(Warehouse.of(spark, source))


def car_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Give all stock ids of one physical car a common id, so that it is counted as one car."""
    return identity.resolve_car_identities(Warehouse.of(spark, source))


def current_listings(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Store what dealers offer right now, with all that is needed to judge each price."""
    src = Warehouse.of(spark, source)
    return write_result_table(
        listings.current_listings(src), src, output_dir, "current_listings"
    )


def historical_stock_meta(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Store the last known facts of dealer cars that have left the site, to study past sales."""
    src = Warehouse.of(spark, source)
    return write_result_table(
        listings.historical_stock_meta(src), src, output_dir, "historical_stock_meta"
    )


def daily_inventory(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store which cars were on sale on which day, the base of all per-car rates.

    With ``start`` or ``end``, only those dates are replaced and returned.
    """
    src = Warehouse.of(spark, source)
    period = Period(start, end)
    path = output_path(src, output_dir, "daily_inventory")
    days = inventory.daily_inventory_by_date(src, period)
    return overwrite_date_range(days, path, "inventory_date", period)


def average_daily_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """The size of the offer on a typical day of each month, for dealer stock and own stock."""
    return inventory.compute_avg_daily_inventory(Warehouse.of(spark, source))


def average_channel_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """The average number of dealer cars on sale per day, by month and channel."""
    return inventory.average_channel_inventory(Warehouse.of(spark, source))


def listing_states(spark: SparkSession, source: Source) -> DataFrame:
    """Count each dealer's listings by their step from approval to sale."""
    return listings.count_listings_by_state(Warehouse.of(spark, source))


def listing_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Where the dealer cars on sale are, by the same regions and channels as the bookings."""
    return listings.listing_regions(Warehouse.of(spark, source))


def listing_aging(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """The days that each dealer listing has spent on offer, with an alert for slow movers."""
    return inventory.listing_aging(Warehouse.of(spark, source), as_of)


def inventory_flow(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """How each dealer's stock turns over: what came in and what went out, month by month."""
    return inventory.compute_inventory_flow(listing_aging(spark, source, as_of=as_of))
