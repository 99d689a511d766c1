"""Jobs that build the booking tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.marketplace import bookings, classification, history, outcomes
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def booking_master(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write each marketplace reservation with its VIN, outcome and vehicle origin.

    This is the single source of truth for which reservations belong to the marketplace. It
    includes repeat attempts; use ``unique_bookings`` to count clients and cars.
    """
    src = Warehouse.of(spark, source)
    return write_result_table(
        bookings.booking_master(src), src, output_dir, "booking_master"
    )


def booking_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich marketplace reservations with make, model, year, origin and stage for lookups."""
    return bookings.build_enriched_bookings(Warehouse.of(spark, source))


def booking_detail(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write reservation-level detail for drilling down into booking metrics.

    Each row includes the car, sales stage, category and dealer. ``counted_as`` references the
    ``unique_bookings`` row that represents all of the client's attempts to book that car.
    """
    src = Warehouse.of(spark, source)
    return write_result_table(
        bookings.build_reservation_details(src), src, output_dir, "booking_detail"
    )


def unique_bookings(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write the base table for booking metrics, deduplicated by client and car.

    Each row has a category, dealer and final dates, including manual returns. The table is always
    rebuilt from the sources because a later purchase of the car can change a booking's category.
    """
    src = Warehouse.of(spark, source)
    return write_result_table(
        bookings.unique_bookings(src), src, output_dir, "unique_bookings"
    )


def effective_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate bookings by client and stock, and flag the effective bookings.

    Use this for ad hoc analysis, where a rebooking under a new stock id would otherwise look
    like a lost sale.
    """
    src = Warehouse.of(spark, source)
    return bookings.get_effective_bookings(bookings.get_reservation_outcomes(src))


def booking_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each reservation as a dealer sale, buyback or resale.

    The category determines whether it counts as the marketplace's own business.
    """
    return bookings.get_booking_categories(Warehouse.of(spark, source))


def booking_dealers(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each reservation to a dealer and region, even if its listing no longer exists."""
    return bookings.get_booking_dealers(Warehouse.of(spark, source))


def prior_client_pairs(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write the client-car pairs from dealer reservations, used to identify buybacks."""
    src = Warehouse.of(spark, source)
    return write_result_table(
        classification.get_prior_client_pairs(src),
        src,
        output_dir,
        "prior_client_pairs",
    )


def opportunity_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each opportunity's outcome and close date, filling gaps in the CRM records."""
    return outcomes.get_opportunity_outcomes(
        Warehouse.of(spark, source)["opportunities"]
    )


def deliveries_by_vin(spark: SparkSession, source: Source) -> DataFrame:
    """Match fleet dealer stock to sales by VIN, since a buy-in changes the stock id."""
    return outcomes.match_deliveries_by_vin(Warehouse.of(spark, source))


def booking_history_funnel(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write retail bookings from the history system as an alternative to the CRM view."""
    src = Warehouse.of(spark, source)
    return write_result_table(
        history.booking_history_funnel(src), src, output_dir, "booking_history_funnel"
    )


def booking_history_migration(
    spark: SparkSession,
    source: Source,
    *,
    renames: Mapping[str, str] = history.NEW_WAREHOUSE_COLUMN_MAP,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the booking history to the new warehouse schema, without plaintext emails.

    Raises ``RuntimeError`` if the written row count differs from the number of history entries.
    """
    src = Warehouse.of(spark, source)
    entries = history.migrated_history(src["opportunities"], renames)
    written_df = write_result_table(
        entries, src, output_dir, "booking_history_migration"
    )
    expected = history.count_history_entries(src["opportunities"])
    actual = written_df.count()
    if actual != expected:
        raise RuntimeError(
            f"the history has {expected} entries, but {actual} were written"
        )
    return written_df
