"""Demand metrics for each car at each of its prices.

Prices and demand are unioned into one timeline per stock to avoid a date range join. Every source
is pre-aggregated to one row per stock and day, so a timeline's size is bounded by the number of
days, regardless of how many offers, duplicates or bookings the stock has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    lag,
    last,
    lead,
    when,
)

from forecourt.functions.numbers import percent_change, ratio, total
from forecourt.operators.reshape import union_by_name
from forecourt.operators.screen import prefilter_by_keys
from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.marketplace.bookings import get_marketplace_reservations
from forecourt.plans.marketplace.demand import count_opportunities_per_stock_day
from forecourt.plans.marketplace.inventory import (
    get_domestic_snapshots,
    is_published,
    deduplicate_daily_snapshots,
)
from forecourt.plans.marketplace.listings import get_listings_on_sale
from forecourt.plans.marketplace.price_log import get_daily_closing_prices
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse


def compute_price_spell_demand(
    src: Warehouse, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate demand per price spell for each stock that is on sale or was ever booked.

    A spell is a run of consecutive days at one price. Each day takes the last price set on or
    before it; days before the first price are excluded. The last spell is open-ended.
    """
    spells = (
        _with_spell_start(_build_timeline(src, as_of))
        .filter(isnotnull("from_on"))
        .groupBy("stock_id", "from_on")
        .agg(
            F.max("price").alias("price"),
            total("view_count").alias("total_views"),
            count_if(is_published()).alias("published_days"),
            total("opportunity_count").alias("opportunity_count"),
            total("gross_bookings").alias("gross_bookings"),
        )
    )
    stock_window = Window.partitionBy("stock_id").orderBy("from_on")
    return spells.select(
        "stock_id",
        "from_on",
        date_sub(lead("from_on").over(stock_window), 1).alias("to_on"),
        "price",
        percent_change(lag("price").over(stock_window), "price").alias("change_pct"),
        "total_views",
        "published_days",
        ratio("total_views", "published_days").alias("views_per_published_day"),
        "opportunity_count",
        "gross_bookings",
    )


def _build_timeline(src: Warehouse, as_of: date) -> DataFrame:
    """Union prices, views, opportunities and bookings: up to four rows per stock and ``day``."""
    bookings = materialize(
        get_marketplace_reservations(src)
        .groupBy("stock_id", col("booked_on").alias("day"))
        .agg(count("*").alias("gross_bookings"))
    )
    stocks = union_by_name(
        get_listings_on_sale(src).select("stock_id"), bookings.select("stock_id")
    )
    snapshots = prefilter_by_keys(get_domestic_snapshots(src), stocks, "stock_id")
    views = deduplicate_daily_snapshots(snapshots, "view_count", "flag_published")
    return union_by_name(
        get_daily_closing_prices(src, stocks),
        views.withColumnRenamed("inventory_date", "day"),
        count_opportunities_per_stock_day(src, as_of).withColumnRenamed(
            "created_on", "day"
        ),
        bookings,
    )


def _with_spell_start(timeline: DataFrame) -> DataFrame:
    """Add ``from_on``, the date of the latest price change; null before the first price."""
    price = col("price")
    stock_window = Window.partitionBy("stock_id").orderBy("day", price.asc_nulls_last())
    prior_window = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = stock_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lagged = timeline.withColumn(
        "previous", last(price, ignorenulls=True).over(prior_window)
    )
    price_changed = price.isNotNull() & ~price.eqNullSafe(col("previous"))
    return lagged.withColumn(
        "from_on", F.max(when(price_changed, col("day"))).over(running_window)
    )
