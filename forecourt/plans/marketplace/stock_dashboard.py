"""Dashboard datasets for dealer cars, all derived from a single scan of their view counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from forecourt.functions.logic import fill_unknown
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.classification import zone_region
from forecourt.plans.marketplace.dealers import (
    get_dealer_lots,
    prefilter_dealer_stock,
    filter_dealer_stock,
)
from forecourt.plans.marketplace.inventory import (
    explode_spells,
    get_domestic_snapshots,
    is_on_sale,
    compress_to_spells,
)
from forecourt.plans.marketplace.scorecards import compute_monthly_metrics
from forecourt.plans.marketplace.traffic import aggregate_view_totals
from forecourt.sources.warehouse import Warehouse


def get_dealer_view_spells(src: Warehouse) -> DataFrame:
    """Return spells of constant view count and state for each dealer stock, on sale or not."""
    snapshots = prefilter_dealer_stock(get_domestic_snapshots(src), src)
    state_cols = "view_count", "flag_published", is_on_sale().alias("on_sale")
    return filter_dealer_stock(compress_to_spells(snapshots, *state_cols), src)


def aggregate_car_views(view_spells: DataFrame, src: Warehouse) -> DataFrame:
    """Return the region and total views of each dealer stock, including those never published.

    The region comes from the listing. Unlike a booking's region, it does not fall back to a hub.
    """
    is_fleet = col("dealer_name") == rules.FLEET_DEALER
    region = when(is_fleet, zone_region(col("zone_name"))).otherwise(
        nullif("dealer_region", lit(""))
    )
    stocks = get_dealer_lots(src).select(
        "stock_id", "dealer_name", fill_unknown(region).alias("region"), "on_sale"
    )
    car_views = stocks.join(
        aggregate_view_totals(view_spells, "stock_id"), "stock_id", "left"
    )
    return car_views.fillna(0, ["total_views", "published_days"])


def build_monthly_traffic_summary(view_spells: DataFrame, src: Warehouse) -> DataFrame:
    """Add each month's views per published day to the output of ``compute_monthly_metrics``."""
    monthly_metrics = compute_monthly_metrics(
        src, explode_spells(view_spells.filter("on_sale"))
    )
    monthly_views = aggregate_view_totals(view_spells, "month_start").select(
        "month_start", "views_per_published_day"
    )
    return monthly_metrics.join(monthly_views, "month_start", "left")
