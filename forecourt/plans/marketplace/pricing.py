"""Price indexes: a car's price as a percentage of its market price or guide prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    percentile_approx,
    when,
)

from forecourt.functions.numbers import (
    QUARTILES,
    bucket_number,
    percent,
    quartile_columns,
    rounded_percent,
    weighted_mean,
)
from forecourt.operators.reshape import explode_variants
from forecourt.plans.marketplace.dealers import (
    prefilter_dealer_stock,
    filter_dealer_stock,
)
from forecourt.plans.marketplace.guide import (
    MileageNorm,
    adjust_for_mileage,
    with_guide_prices,
)
from forecourt.plans.marketplace.inventory import (
    get_on_sale_snapshots,
    compress_to_spells,
    with_business_unit,
)
from forecourt.plans.marketplace.listings import get_priced_listings
from forecourt.sources.warehouse import Warehouse

# Inclusive upper bounds on the market index for the green and amber ratings.
GREEN_LIMIT = 103
AMBER_LIMIT = 108

PRICE_BUCKET_EDGES = (200_000, 350_000, 500_000, 700_000, 1_000_000)
MARKET_INDEX_BUCKET_EDGES = (90, 95, 100, 105, 110)

# Accuracy for percentile_approx; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def price_index_snapshot(src: Warehouse, norm: MileageNorm) -> DataFrame:
    """Apply ``compute_price_indexes`` to the listings currently on sale."""
    return compute_price_indexes(with_guide_prices(get_priced_listings(src), src), norm)


def compute_price_indexes(listings: DataFrame, norm: MileageNorm) -> DataFrame:
    """Compute four price indexes and a traffic light rating from listings with guide prices."""
    price_indexes = listings.withColumn("km_factor", norm.km_factor()).select(
        "listing_id",
        "stock_id",
        "dealer_name",
        "price",
        col("km_factor").cast("double").alias("km_factor"),
        rounded_percent("price", "market_price").alias("market_index"),
        rounded_percent("price", "guide_price").alias("guide_index"),
        rounded_percent("price", "guide_buy_price").alias("buy_index"),
        rounded_percent("price", adjust_for_mileage("guide_price")).alias(
            "guide_km_index"
        ),
    )
    market_index = col("market_index")
    rating = (
        when(market_index <= GREEN_LIMIT, "green")
        .when(market_index <= AMBER_LIMIT, "amber")
        .when(market_index > AMBER_LIMIT, "red")
    )
    return price_indexes.withColumn("light", rating)


def compute_price_distribution(listings: DataFrame) -> DataFrame:
    """Compute histograms of priced listings by price and market index; bucket 0 is 'unknown'."""
    with_index = listings.withColumn(
        "market_index", rounded_percent("price", "market_price")
    )
    buckets = explode_variants(
        {"dimension": dimension, "bucket_no": bucket_number(column, edges)}
        for dimension, column, edges in [
            ("ticket", "price", PRICE_BUCKET_EDGES),
            ("market_index", "market_index", MARKET_INDEX_BUCKET_EDGES),
        ]
    )
    grouped = with_index.select(buckets).groupBy("dimension", "bucket_no")
    total_cars = F.sum("cars").over(Window.partitionBy("dimension"))
    return grouped.agg(count("*").alias("cars")).withColumn(
        "share_pct", percent("cars", total_cars)
    )


def monthly_pricing(src: Warehouse, norm: MileageNorm) -> DataFrame:
    """Compute monthly mean prices and indexes of dealer cars, weighted by days on sale."""
    snapshots = prefilter_dealer_stock(get_on_sale_snapshots(src), src)
    price_spells = compress_to_spells(
        snapshots, "sku", "km", "published_price", "market_price"
    )
    metrics = {
        "avg_price": "published_price",
        "avg_market_price": "market_price",
        "market_index": percent("published_price", "market_price"),
        "guide_km_index": percent("published_price", adjust_for_mileage("guide_price")),
    }
    return (
        with_guide_prices(filter_dealer_stock(price_spells, src), src)
        .withColumn("km_factor", norm.km_factor())
        .groupBy("month_start")
        .agg(
            count_distinct("stock_id").alias("cars"),
            *(
                weighted_mean(value, "day_count").alias(name)
                for name, value in metrics.items()
            ),
        )
    )


def estimate_price_index_quartiles(src: Warehouse) -> DataFrame:
    """Estimate market index quartiles over all days on sale, per month and business unit."""
    snapshots = get_on_sale_snapshots(src).filter(
        isnotnull("published_price") & (col("market_price") > 0)
    )
    # percentile_approx does not support weights, so repeat each spell's index once per day.
    daily_indexes = array_repeat(
        percent("published_price", "market_price"), "day_count"
    )
    quartiles = percentile_approx("index", QUARTILES, QUANTILE_ACCURACY)
    return (
        with_business_unit(
            compress_to_spells(snapshots, "published_price", "market_price"), src
        )
        .withColumn("index", explode(daily_indexes))
        .groupBy("month_start", "business_unit")
        .agg(count("*").alias("n"), *quartile_columns(quartiles))
    )
