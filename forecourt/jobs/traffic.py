"""Jobs that measure page views of dealer cars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF, Period
from forecourt.plans.marketplace import inventory, traffic
from forecourt.sources.outputs import output_path, write_result_table
from forecourt.sources.sinks import write_json
from forecourt.sources.warehouse import Source, Warehouse


def daily_stock_traffic(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each dealer car's view counter by day for the six months up to ``as_of``."""
    warehouse = Warehouse.of(spark, source)
    return write_result_table(
        traffic.daily_stock_traffic(warehouse, as_of),
        warehouse,
        output_dir,
        "daily_stock_traffic",
    )


def stock_traffic_totals(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = traffic.DEFAULT_QUARTER.start,
    end: date | None = traffic.DEFAULT_QUARTER.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each car's listing duration and viewer count for a period."""
    warehouse = Warehouse.of(spark, source)
    totals = traffic.stock_traffic_totals(warehouse, Period(start, end))
    return write_result_table(totals, warehouse, output_dir, "stock_traffic_totals")


def dealer_daily_traffic(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = traffic.DEALER_SERIES_START,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each dealer's daily traffic as JSON for charts."""
    warehouse = Warehouse.of(spark, source)
    daily_traffic = traffic.dealer_daily_traffic(warehouse, Period(start, end))
    return write_json(
        daily_traffic, output_path(warehouse, output_dir, "dealer_daily_traffic")
    )


def daily_dealer_cars(spark: SparkSession, source: Source) -> DataFrame:
    """Count dealer cars on sale per day, with total views and views per car."""
    return inventory.daily_dealer_cars(
        inventory.get_dealer_inventory(Warehouse.of(spark, source))
    )


def stock_view_totals(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return total views and views per listed day for each dealer car, along with its dealer."""
    return traffic.stock_view_totals(Warehouse.of(spark, source), Period(start, end))


def period_viewers(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Count exact unique viewers per dealer for any period, as monthly counts are not additive."""
    return traffic.period_viewers(Warehouse.of(spark, source), Period(start, end))


def traffic_kpis(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute monthly views and unique viewers for dealer cars."""
    return traffic.traffic_kpis(Warehouse.of(spark, source), Period(start, end))


def traffic_share(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether dealer cars receive a proportional share of site views."""
    return traffic.traffic_share(Warehouse.of(spark, source))


def approx_unique_viewers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly and monthly unique viewers per dealer from cheaply mergeable sketches."""
    return traffic.approx_unique_viewers(Warehouse.of(spark, source))
