"""Traffic metrics for dealer cars.

The two traffic sources do not reconcile: the catalogue's daily ``view_count`` gives total views,
and page views give unique viewers. Viewers are aggregated in two stages, first by car and viewer,
to avoid skew from popular cars and crawlers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    upper,
    when,
    zeroifnull,
)

from forecourt.functions.dates import (
    explode_grains,
    truncate_to_month,
    truncate_to_week,
)
from forecourt.functions.logic import decode
from forecourt.functions.numbers import percent, ratio, total
from forecourt.operators.broadcast import BROADCAST_LIMIT_BYTES, fits_broadcast
from forecourt.operators.lookup import flag_matches, join_matches, semi_join
from forecourt.operators.reshape import union_by_name
from forecourt.operators.screen import prefilter_by_keys
from forecourt.operators.totals import aggregate_with_total
from forecourt.period import ALL_DATES, DEFAULT_AS_OF, Period
from forecourt.plans.marketplace.dealers import (
    get_dealer_labels,
    get_dealer_listings,
    prefilter_dealer_stock,
    filter_dealer_stock,
)
from forecourt.plans.marketplace.inventory import (
    get_domestic_snapshots,
    is_on_sale,
    is_published,
    deduplicate_daily_snapshots,
    compress_to_spells,
)
from forecourt.plans.marketplace.origin import get_recent_rental_stocks
from forecourt.sources.schemas import PAGE_VIEW_PARTITION
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

SITE_PATH = "/mx"
TRAFFIC_HISTORY_MONTHS = 6
DEALER_SERIES_START = date(2025, 12, 1)
DEFAULT_QUARTER = Period.quarter_before(DEFAULT_AS_OF)

# Maps upper-cased catalogue region names to their report labels.
REGION_NAMES = {
    "CUERNA-PUEBLA": "Puebla",
    "MONTERREY": "Monterrey",
    "GUADALAJARA": "Guadalajara",
    "QUERETARO": "Queretaro",
}

# An HLL sketch with 2^14 buckets has a standard error of 0.8%, and is exact for small counts.
VIEWER_SKETCH_BITS = 14


def filter_site_views(page_views: DataFrame, period: Period = ALL_DATES) -> DataFrame:
    """Return car page views on the marketplace site within ``period``, including duplicates.

    ``viewer`` is the person ID for identified visitors, otherwise the device ID; it may be null.
    """
    site_views = page_views.filter(
        (col("path_prefix") == SITE_PATH)
        & isnotnull("stock_id")
        & isnotnull("event_time")
        & period.covers("event_time")
    )
    if PAGE_VIEW_PARTITION in page_views.columns:
        site_views = site_views.filter(period.covers(PAGE_VIEW_PARTITION))
    return site_views.select(
        "view_id",
        "stock_id",
        col("event_time").cast("date").alias("view_date"),
        coalesce("merged_id", "visitor_id").alias("viewer"),
    )


def daily_stock_traffic(src: Warehouse, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Return six months of daily views per dealer stock, including unpublished days."""
    start_date = add_months(lit(as_of), -TRAFFIC_HISTORY_MONTHS)
    snapshots = prefilter_dealer_stock(
        get_domestic_snapshots(src).filter(col("inventory_date") >= start_date), src
    )
    return filter_dealer_stock(
        deduplicate_daily_snapshots(snapshots, "view_count", "flag_published"), src
    ).select(
        "stock_id",
        "inventory_date",
        zeroifnull("view_count").alias("view_count"),
        zeroifnull("flag_published").alias("flag_published"),
    )


def stock_traffic_totals(src: Warehouse, period: Period) -> DataFrame:
    """Return published days per marketplace car and location, with each car's unique viewers."""
    listed_stocks = get_dealer_listings(src).select("stock_id")
    stocks = materialize(
        union_by_name(listed_stocks, get_recent_rental_stocks(src)).distinct()
    )
    snapshots = src["inventory_days"].filter(
        is_published() & period.covers("inventory_date")
    )
    views = filter_site_views(src["page_views"], period)
    snapshots, views = (
        prefilter_by_keys(df, stocks, "stock_id") for df in (snapshots, views)
    )
    stock_locations = (
        compress_to_spells(snapshots, "region_name", "hub", "flag_visitable")
        .groupBy("stock_id", _report_region().alias("region"), "hub")
        .agg(
            F.sum("day_count").alias("published_days"),
            F.max("flag_visitable").alias("visitable"),
        )
    )
    return (
        semi_join(stock_locations, stocks, "stock_id")
        .join(_count_unique_viewers(views, "stock_id"), "stock_id", "left")
        .fillna(0, ["unique_viewers"])
    )


def dealer_daily_traffic(src: Warehouse, period: Period) -> DataFrame:
    """Return published cars, views and summed per-car unique viewers by day and dealer.

    A stock listed by multiple dealers counts toward each of them.
    """
    listings = get_dealer_listings(src).filter(isnotnull("dealer_name"))
    snapshots = src["inventory_days"].filter(
        is_published() & period.covers("inventory_date")
    )
    views = filter_site_views(src["page_views"], period)
    snapshots, views = (
        prefilter_by_keys(df, listings, "stock_id") for df in (snapshots, views)
    )
    viewers = views.select(
        "stock_id", col("view_date").alias("inventory_date"), "viewer"
    )
    daily_traffic = (
        union_by_name(snapshots, viewers.distinct())
        .groupBy("stock_id", "inventory_date")
        .agg(
            bool_or(is_published()).alias("published"),
            F.max("view_count").alias("view_count"),
            count("viewer").alias("unique_viewers"),
        )
    )
    dealers = listings.select("stock_id", "dealer_name").distinct()
    return (
        join_matches(daily_traffic.filter("published"), dealers, "stock_id")
        .groupBy("inventory_date", "dealer_name")
        .agg(
            count("*").alias("published_cars"),
            total("view_count").alias("total_views"),
            total("unique_viewers").alias("unique_views"),
        )
        .withColumn("views_per_car", F.round(ratio("total_views", "published_cars"), 2))
    )


def aggregate_view_totals(view_spells: DataFrame, group_col: str) -> DataFrame:
    """Sum views and published days from spells of ``view_count`` and ``flag_published``."""
    totals = view_spells.groupBy(group_col).agg(
        total(_spell_views()).alias("total_views"),
        _count_days_where(is_published()).alias("published_days"),
    )
    return totals.withColumn(
        "views_per_published_day", ratio("total_views", "published_days")
    )


def stock_view_totals(src: Warehouse, period: Period = ALL_DATES) -> DataFrame:
    """Return the dealer, catalogue views and published days of each dealer stock in ``period``."""
    snapshots = prefilter_dealer_stock(
        get_domestic_snapshots(src).filter(period.covers("inventory_date")), src
    )
    stock_totals = aggregate_view_totals(
        compress_to_spells(snapshots, "view_count", "flag_published"), "stock_id"
    )
    return join_matches(stock_totals, get_dealer_labels(src), "stock_id").select(
        "stock_id", "dealer", "total_views", "published_days", "views_per_published_day"
    )


def period_viewers(
    src: Warehouse, period: Period = ALL_DATES, unnamed: str = "unknown"
) -> DataFrame:
    """Count exact unique viewers over the whole ``period``, per dealer and across all dealers."""
    views = (
        filter_site_views(src["page_views"], period)
        .select("stock_id", "viewer")
        .dropna()
    )
    dealers = get_dealer_labels(src, unnamed)
    dealer_viewers = join_matches(
        prefilter_dealer_stock(views, src).distinct(), dealers, "stock_id"
    )
    return aggregate_with_total(
        dealer_viewers, "dealer", count_distinct("viewer").alias("unique_viewers")
    )


def traffic_kpis(
    src: Warehouse,
    period: Period = ALL_DATES,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return monthly dealer car views, views per published day, cars viewed and exact viewers."""
    snapshots = prefilter_dealer_stock(
        get_domestic_snapshots(src).filter(period.covers("inventory_date")), src
    )
    status_flags = is_published().alias("published"), is_on_sale().alias("on_sale")
    on_sale = col("on_sale")
    monthly_totals = (
        filter_dealer_stock(
            compress_to_spells(snapshots, "view_count", *status_flags), src
        )
        .groupBy("month_start")
        .agg(
            total(_spell_views()).alias("total_views"),
            count_distinct(when(col("view_count") > 0, col("stock_id"))).alias(
                "viewed"
            ),
            _count_days_where(col("published")).alias("published_days"),
            _count_days_where(on_sale).alias("stock_days_on_sale"),
            bit_or(when(on_sale, col("days"))).alias("days_on_sale"),
        )
    )
    viewers = _count_monthly_viewers(src, period, broadcast_bytes)
    avg_published = ratio("stock_days_on_sale", bit_count("days_on_sale"))
    return monthly_totals.join(viewers, "month_start", "left").select(
        "month_start",
        "total_views",
        col("viewed").alias("cars_viewed"),
        "published_days",
        ratio("total_views", "published_days").alias("views_per_published_day"),
        percent("viewed", avg_published).alias("viewed_pct"),
        zeroifnull("unique_viewers").alias("unique_viewers"),
    )


def traffic_share(src: Warehouse) -> DataFrame:
    """Compare monthly dealer car views with the site-wide total, which excludes special cars."""
    view_spells = compress_to_spells(
        get_domestic_snapshots(src), "view_count", "flag_published", "flag_special"
    )
    is_dealer_stock = col("of_dealer")
    is_regular_stock = col("flag_special") == 0
    monthly_totals = (
        flag_matches(
            view_spells, get_dealer_listings(src), "stock_id", flag="of_dealer"
        )
        .groupBy("month_start")
        .agg(
            total(when(is_dealer_stock, _spell_views())).alias("dealer_views"),
            total(when(is_regular_stock, _spell_views())).alias("site_views"),
            _count_days_where(is_dealer_stock & is_published()).alias("dealer_days"),
            _count_days_where(is_regular_stock & is_published()).alias("site_days"),
        )
    )
    return monthly_totals.select(
        "month_start",
        "dealer_views",
        "site_views",
        percent("dealer_views", "site_views").alias("share_pct"),
        ratio("dealer_views", "dealer_days").alias("dealer_views_per_day"),
        ratio("site_views", "site_days").alias("site_views_per_day"),
    )


def approx_unique_viewers(src: Warehouse) -> DataFrame:
    """Estimate weekly and monthly unique viewers, per dealer and across all dealers.

    HLL sketches are built map-side per car and week, with weeks split at month boundaries. They
    are then unioned by dealer, week and month and into totals, so raw views are never shuffled.
    """
    views = (
        filter_site_views(src["page_views"])
        .filter(isnotnull("viewer"))
        .withColumn(
            "stretch_start",
            greatest(truncate_to_week("view_date"), truncate_to_month("view_date")),
        )
    )
    sketch_agg = hll_sketch_agg("viewer", VIEWER_SKETCH_BITS).alias("sketch")
    union_agg = hll_union_agg("sketch").alias("sketch")
    stock_sketches = (
        prefilter_dealer_stock(views, src)
        .groupBy("stock_id", "stretch_start")
        .agg(sketch_agg)
    )
    labelled_sketches = join_matches(stock_sketches, get_dealer_labels(src), "stock_id")
    dealer_sketches = labelled_sketches.groupBy("dealer", "stretch_start").agg(
        union_agg
    )
    return aggregate_with_total(
        dealer_sketches.select("dealer", "sketch", explode_grains("stretch_start")),
        "dealer",
        hll_sketch_estimate(union_agg).alias("unique_viewers"),
        within=["grain", "period_start"],
    )


def _count_monthly_viewers(
    src: Warehouse, period: Period, broadcast_bytes: int
) -> DataFrame:
    """Count exact ``unique_viewers`` per month across all dealer cars."""
    stocks = get_dealer_listings(src).select("stock_id")
    views = filter_site_views(src["page_views"], period).select(
        "stock_id", truncate_to_month("view_date").alias("month_start"), "viewer"
    )
    if fits_broadcast(stocks, broadcast_bytes):
        views = views.join(broadcast(stocks), "stock_id", "left_semi")
    else:
        views = filter_dealer_stock(prefilter_dealer_stock(views, src).distinct(), src)
    return _count_unique_viewers(views, "month_start")


def _spell_views() -> Column:
    return col("view_count") * col("day_count")


def _count_days_where(condition: Column) -> Column:
    return total(when(condition, col("day_count")))


def _count_unique_viewers(views: DataFrame, group_col: str) -> DataFrame:
    return views.groupBy(group_col).agg(
        count_distinct("viewer").alias("unique_viewers")
    )


def _report_region() -> Column:
    upper_name = upper("region_name")
    mapped_name = decode(upper_name, REGION_NAMES, otherwise=col("region_name"))
    return when(upper_name.startswith("CDMX"), "CDMX").otherwise(mapped_name)
