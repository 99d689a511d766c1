"""Daily inventory of cars on sale, and aging of dealer listings."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    getbit,
    isnotnull,
    lit,
    pmod,
    sequence,
    to_date,
    upper,
    when,
    xxhash64,
)

from forecourt.functions.dates import day_bit, truncate_to_month
from forecourt.functions.logic import ColumnOrName, is_true, fill_unknown
from forecourt.functions.numbers import ratio, total
from forecourt.operators.lookup import flag_matches, lookup
from forecourt.operators.reshape import unpivot_event_dates, union_by_name
from forecourt.operators.screen import flag_candidates, split_candidates
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.period import ALL_DATES, DEFAULT_AS_OF, Period
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.dealers import (
    get_dealer_listings,
    is_active_dealer_listing,
    prefilter_dealer_stock,
    filter_dealer_stock,
    with_channel,
)
from forecourt.sources.warehouse import Warehouse

AGING_ALERT_DAYS = 120
RETAIL = "retail"

# No car is on sale for this many days, so a stock with more rows is mostly duplicates.
SKEWED_STOCK_ROW_THRESHOLD = 10_000

_CAR_COLUMNS = (
    "status",
    "hub",
    "region_name",
    "sku",
    "km",
    "market_price",
    "published_price",
    "view_count",
)


def get_domestic_snapshots(src: Warehouse) -> DataFrame:
    """Return snapshot rows with a stock id in the marketplace's country, including duplicates."""
    return src["inventory_days"].filter(is_domestic_stock())


def is_domestic_stock() -> Column:
    """Check whether a snapshot row has a stock id and is in the marketplace's country."""
    return (col("country") == rules.COUNTRY) & isnotnull("stock_id")


def is_published() -> Column:
    """Check whether the car was published on the site on the snapshot date."""
    return col("flag_published") == 1


def is_on_sale() -> Column:
    """Check whether the car was published and not yet sold on the snapshot date."""
    return is_published() & rules.has_on_sale_status()


def get_on_sale_snapshots(src: Warehouse) -> DataFrame:
    """Return domestic snapshot rows where the car was on sale, including duplicates."""
    return get_domestic_snapshots(src).filter(is_on_sale())


def deduplicate_daily_snapshots(
    snapshots: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate to one row per ``inventory_date`` and ``stock_id``, keeping ``columns``.

    Duplicates must agree on ``columns``. Rows are compressed with ``compress_to_spells``, so the
    days of a month on which a car did not change are shuffled as a single row.
    """
    snapshots = snapshots.select("inventory_date", "stock_id", *columns)
    value_cols = snapshots.drop("inventory_date", "stock_id").columns
    # A null date gives a null bitmask. Set one bit so that explode_spells does not drop the row.
    return explode_spells(
        compress_to_spells(snapshots, *value_cols).fillna({"days": 1})
    ).select(snapshots.columns)


def compress_to_spells(snapshots: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Compress snapshots into spells: one row per stock, month and combination of ``columns``.

    Cars rarely change from day to day, so the result is much smaller than the input. Monthly
    metrics weight its rows by ``day_count``. ``days`` is a bitmask with one bit per day of the
    month, so duplicates do not affect it.
    """
    day_mask = bit_or(day_bit("inventory_date"))
    return snapshots.groupBy(
        "stock_id", truncate_to_month("inventory_date").alias("month_start"), *columns
    ).agg(day_mask.alias("days"), bit_count(day_mask).alias("day_count"))


def explode_spells(stock_spells: DataFrame) -> DataFrame:
    """Explode each ``compress_to_spells`` row into one row per ``inventory_date`` in its bitmask."""
    return (
        stock_spells.withColumn("bit", explode(sequence(lit(0), lit(30))))
        .filter(getbit("days", "bit") == 1)
        .select(
            *stock_spells.columns,
            date_add("month_start", "bit").alias("inventory_date"),
        )
    )


def with_business_unit(stocks: DataFrame, src: Warehouse) -> DataFrame:
    """Add ``business_unit``: 'third_party' for dealer stock, otherwise 'retail'."""
    flagged = flag_matches(
        stocks, get_dealer_listings(src), "stock_id", flag="of_dealer"
    )
    return flagged.select(*stocks.columns, _business_unit("of_dealer"))


def daily_inventory(src: Warehouse, period: Period = ALL_DATES) -> DataFrame:
    """Return one row per stock and day on sale, tagged as dealer or retail stock.

    Deduplication takes a single shuffle. Only potential false positives of the dealer stock
    prefilter also go through a join.
    """
    snapshots = get_on_sale_snapshots(src).filter(period.covers("inventory_date"))
    false_positives = _flag_false_positives(
        snapshots.select("stock_id").distinct(), src
    ).filter("lookalike")
    candidates, remaining = split_candidates(snapshots, false_positives, "stock_id")
    return union_by_name(
        with_business_unit(deduplicate_daily_snapshots(candidates, *_CAR_COLUMNS), src),
        _with_approx_business_unit(
            deduplicate_daily_snapshots(remaining, *_CAR_COLUMNS), src
        ),
    )


def daily_inventory_by_date(src: Warehouse, period: Period = ALL_DATES) -> DataFrame:
    """Return the rows of ``daily_inventory``, repartitioned to write a few files per day.

    A single shuffle on date and stock id hash bucket both deduplicates and partitions the output.
    Only potential false positives of the dealer stock prefilter go through a join first, along with
    skewed stocks that have enough duplicates to need map-side deduplication.
    """
    snapshots = get_on_sale_snapshots(src).filter(period.covers("inventory_date"))
    snapshots = snapshots.select("inventory_date", "stock_id", *_CAR_COLUMNS)
    row_counts = snapshots.groupBy("stock_id").count()
    is_skewed = col("count") > SKEWED_STOCK_ROW_THRESHOLD
    stocks_to_join = _flag_false_positives(row_counts, src).filter(
        col("lookalike") | is_skewed
    )
    candidates, remaining = split_candidates(snapshots, stocks_to_join, "stock_id")
    tagged = union_by_name(
        with_business_unit(candidates.distinct(), src),
        _with_approx_business_unit(remaining, src),
    )
    n_days = (
        (period.end - period.start).days + 1 if period.start and period.end else 365
    )
    n_buckets = math.ceil(
        int(src.spark.conf.get("spark.sql.shuffle.partitions")) / n_days
    )
    bucketed = tagged.withColumn("bucket", pmod(xxhash64("stock_id"), lit(n_buckets)))
    return bucketed.repartition("inventory_date", "bucket").distinct().drop("bucket")


def get_dealer_inventory(src: Warehouse) -> DataFrame:
    """Return one row per dealer stock and day on sale, with its ``view_count``."""
    snapshots = prefilter_dealer_stock(get_on_sale_snapshots(src), src)
    return filter_dealer_stock(
        deduplicate_daily_snapshots(snapshots, "view_count"), src
    )


def daily_dealer_cars(dealer_inventory: DataFrame) -> DataFrame:
    """Count dealer cars on sale and their views per day."""
    daily_totals = dealer_inventory.groupBy("inventory_date").agg(
        count("*").alias("published_cars"), total("view_count").alias("total_views")
    )
    return daily_totals.withColumn(
        "views_per_car", ratio("total_views", "published_cars")
    )


def compute_avg_daily_inventory(src: Warehouse) -> DataFrame:
    """Compute average daily cars on sale by month and business unit, excluding days with none."""
    return _compute_daily_averages(
        with_business_unit(compress_to_spells(get_on_sale_snapshots(src)), src),
        "business_unit",
    )


def average_channel_inventory(src: Warehouse) -> DataFrame:
    """Break down the dealer part of ``compute_avg_daily_inventory`` by channel (fleet or agency)."""
    snapshots = prefilter_dealer_stock(get_on_sale_snapshots(src), src)
    return _compute_daily_averages(
        with_channel(compress_to_spells(snapshots), src), "channel"
    )


def compute_avg_dealer_inventory(src: Warehouse) -> DataFrame:
    """Compute each month's ``avg_published``, the average number of dealer cars on sale."""
    return compute_avg_daily_inventory(src).filter(
        col("business_unit") == rules.THIRD_PARTY
    )


def with_avg_published(monthly_metrics: DataFrame, averages: DataFrame) -> DataFrame:
    """Add ``avg_published`` from ``averages``, which must have one row per month."""
    return monthly_metrics.join(
        averages.select("month_start", "avg_published"), "month_start", "left"
    )


def get_first_publication_dates(src: Warehouse) -> DataFrame:
    """Return ``first_published_on`` for every stock that was ever published."""
    published = get_domestic_snapshots(src).filter(is_published())
    return published.groupBy("stock_id").agg(
        F.min("inventory_date").alias("first_published_on")
    )


def get_latest_locations(snapshots: DataFrame) -> DataFrame:
    """Return the ``hub`` and ``region_name`` from each stock's latest snapshot."""
    # Picking the latest row needs a sort, so pre-aggregate to the few locations per stock.
    locations = snapshots.groupBy("stock_id", "hub", "region_name").agg(
        F.max("inventory_date").alias("last_day")
    )
    return get_max_row_per_key(locations, ["stock_id"], by=["last_day"]).drop(
        "last_day"
    )


def listing_aging(src: Warehouse, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the days from each dealer listing becoming available until sold or unpublished.

    Snapshots are complete up to the day before ``as_of``. A stock whose last snapshot is older
    counts as unpublished; a car still on sale is aged up to that day.
    """
    last_full_day = lit(as_of - timedelta(days=1))
    available_on = when(upper("status") == "AVAILABLE", col("inventory_date"))
    last_seen = F.max("inventory_date")
    availability = (
        prefilter_dealer_stock(src["inventory_days"], src)
        .groupBy("stock_id")
        .agg(
            F.min(available_on).alias("first_available_on"),
            when(last_seen < last_full_day, last_seen).alias("unpublished_on"),
        )
    )
    listings = lookup(get_dealer_listings(src), availability, "stock_id").withColumns(
        {
            "loaded_on": to_date("created_at"),
            "sold_on": when(rules.has_sold_status(), to_date("updated_at")),
        }
    )
    aging_days = datediff(
        coalesce("sold_on", "unpublished_on", last_full_day),
        coalesce("first_available_on", "loaded_on"),
    )
    return listings.select(
        "listing_id",
        "stock_id",
        "dealer_name",
        "loaded_on",
        "first_available_on",
        "unpublished_on",
        "sold_on",
        aging_days.alias("aging_days"),
        is_true(is_active_dealer_listing() & (aging_days > AGING_ALERT_DAYS)).alias(
            "alert"
        ),
    )


def compute_inventory_flow(aging: DataFrame) -> DataFrame:
    """Count listings loaded/sold and stocks first published/unpublished by month and dealer."""
    events = unpivot_event_dates(
        aging.withColumn("dealer", fill_unknown("dealer_name")),
        {
            "loaded": "loaded_on",
            "first_published": "first_available_on",
            "unpublished": "unpublished_on",
            "sold": "sold_on",
        },
        keep=["dealer", "stock_id", "aging_days", "alert"],
    )

    def when_event(event: str, value_col: str) -> Column:
        return when(col("event") == event, col(value_col))

    return events.groupBy(truncate_to_month("day").alias("month_start"), "dealer").agg(
        count(when_event("loaded", "day")).alias("loaded"),
        count_distinct(when_event("first_published", "stock_id")).alias(
            "first_published"
        ),
        count_distinct(when_event("unpublished", "stock_id")).alias("unpublished"),
        count(when_event("sold", "day")).alias("sold"),
        avg(when_event("loaded", "aging_days")).alias("avg_aging_days"),
        count_if(when_event("loaded", "alert")).alias("alerts"),
    )


def _flag_false_positives(stocks: DataFrame, src: Warehouse) -> DataFrame:
    """Add ``lookalike``, flagging retail stock that falsely passes the dealer stock prefilter."""
    flagged = flag_candidates(
        stocks, get_dealer_listings(src), "stock_id", flag="passes"
    )
    is_retail = col("business_unit") == RETAIL
    return with_business_unit(flagged, src).withColumn(
        "lookalike", col("passes") & is_retail
    )


def _with_approx_business_unit(stocks: DataFrame, src: Warehouse) -> DataFrame:
    """Add ``business_unit`` without a shuffle. Exact except for the prefilter's false positives."""
    flagged = flag_candidates(
        stocks, get_dealer_listings(src), "stock_id", flag="of_dealer"
    )
    return flagged.select(*stocks.columns, _business_unit("of_dealer"))


def _business_unit(dealer_flag_col: str) -> Column:
    return (
        when(col(dealer_flag_col), rules.THIRD_PARTY)
        .otherwise(RETAIL)
        .alias("business_unit")
    )


def _compute_daily_averages(stock_months: DataFrame, group_col: str) -> DataFrame:
    monthly_totals = stock_months.groupBy("month_start", group_col).agg(
        F.sum("day_count").alias("stock_days"),
        bit_count(bit_or("days")).cast("bigint").alias("days_seen"),
        count("*").alias("cars"),
    )
    return monthly_totals.withColumn("avg_published", ratio("stock_days", "days_seen"))
