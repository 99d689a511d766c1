"""Entity resolution for stock ids that refer to the same physical car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, trim

from forecourt.functions.text import normalize_vin
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import lookup
from forecourt.operators.reshape import union_by_name
from forecourt.plans.marketplace.dealers import extract_listing_vins
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse


def resolve_car_identities(src: Warehouse) -> DataFrame:
    """Return one row per stock that has a VIN, with its ``car_id`` and component size.

    Stocks are the same car if shared VINs in the CRM or the portal connect them transitively. Each
    stock is linked to the VIN's minimum stock id (its anchor) rather than pairwise, so a VIN shared
    by n stocks yields n - 1 edges, and stocks that share no VIN skip the iteration.
    """
    stock_vins = materialize(_get_stock_vin_edges(src))
    anchors = stock_vins.groupBy("vin").agg(F.min("stock_id").alias("anchor"))
    anchor_edges = lookup(stock_vins, anchors, "vin")
    components = connected_components(anchor_edges, "stock_id", "anchor").toDF(
        "stock_id", "root"
    )

    # Each VIN has exactly one anchor, so these counts sum to a component's distinct VIN count.
    stocks = anchor_edges.groupBy("stock_id").agg(
        count_if(col("stock_id") == col("anchor")).alias("vins_anchored")
    )
    labelled_stocks = materialize(
        lookup(stocks, components, "stock_id").select(
            "stock_id", coalesce("root", "stock_id").alias("car_id"), "vins_anchored"
        )
    )
    component_sizes = labelled_stocks.groupBy("car_id").agg(
        count("*").alias("stock_count"), F.sum("vins_anchored").alias("vin_count")
    )
    identities = lookup(labelled_stocks, component_sizes, "car_id")
    return identities.select("stock_id", "car_id", "stock_count", "vin_count")


def _get_stock_vin_edges(src: Warehouse) -> DataFrame:
    raw_pairs = union_by_name(
        src["vehicles"].select("stock_id", "vin"),
        extract_listing_vins(src["listings"], "stock_id"),
    )
    edges = raw_pairs.select(
        trim("stock_id").alias("stock_id"), normalize_vin("vin").alias("vin")
    )
    return edges.filter((col("stock_id") != "") & (col("vin") != "")).distinct()
