"""Sales classification and revenue recognition of deliveries for profit and loss reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lower,
    signum,
    when,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.logic import is_true
from forecourt.functions.numbers import MONEY, total
from forecourt.operators.lookup import join_matches, lookup
from forecourt.plans.marketplace import ledger
from forecourt.plans.marketplace.bookings import (
    ATTEMPT_PRIORITY,
    deduplicate_by_client_and_car,
    get_reservation_outcomes,
)
from forecourt.sources.warehouse import Warehouse

# Maximum days in inventory for a sale to be classified as fast or aging, respectively.
FAST_SALE_DAYS = 30
AGING_SALE_DAYS = 170


def classify_sales(src: Warehouse) -> DataFrame:
    """Classify each delivered booking by supply source, falling back to days in inventory."""
    attempts = get_reservation_outcomes(src).select(
        "email", "vin", "vehicle_id", "b2b", "delivered_on", *ATTEMPT_PRIORITY
    )
    deliveries = deduplicate_by_client_and_car(attempts).filter(
        isnotnull("delivered_on")
    )
    supply_details = src["vehicles"].select(
        "vehicle_id", "supply_date", "supply_offer", "supply_deal", "supply_type"
    )
    held_days = datediff("booked_on", "supply_date")
    deal = lower("supply_deal")
    is_retail = ~col("b2b")
    sales_type = (
        when(col("supply_offer") == "seven_days", "seven_days")
        .when(deal.contains("deals rental"), "rental_deal")
        .when(deal.contains("rental"), "rental_bulk")
        .when(deal.contains("bulk"), "bulk")
        .when(
            (col("supply_type") == "B2B") & ~is_true(deal.contains("oportunidad")),
            "trade",
        )
        .when(is_retail & (held_days <= FAST_SALE_DAYS), "fast")
        .when(held_days > AGING_SALE_DAYS, "overaged")
        .when(held_days > FAST_SALE_DAYS, "aging")
        .when(is_retail, "retail")
        .otherwise("other")
    )
    return lookup(deliveries, supply_details, "vehicle_id").select(
        "reservation_id",
        "delivered_on",
        held_days.alias("held_days"),
        sales_type.alias("sales_type"),
    )


def compute_revenue_recognition(bookings: DataFrame, src: Warehouse) -> DataFrame:
    """Recognize each delivered booking on the later of its delivery and first invoice dates.

    Invoices are pre-aggregated to a set of dates per stock, which avoids a many-to-many join with
    bookings. The size of each set is bounded by the number of calendar days.
    """
    invoice_dates = (
        ledger.get_stock_postings(src, ledger.CAR_REVENUE_ACCOUNT, ledger.INVOICE)
        .groupBy("stock_id")
        .agg(collect_set("transaction_date").alias("invoice_days"))
    )
    dates_since_booking = F.filter(
        "invoice_days", lambda day: day >= col("first_booked_on")
    )
    return (
        lookup(bookings.filter(isnotnull("delivered_on")), invoice_dates, "stock_id")
        .select(
            "reservation_id",
            "stock_id",
            "category",
            "delivered_on",
            array_min(dates_since_booking).alias("invoiced_on"),
        )
        .withColumn("recognized_on", greatest("delivered_on", "invoiced_on"))
    )


def compute_net_unit_movement(bookings: DataFrame, src: Warehouse) -> DataFrame:
    """Net invoices against credit memos per delivered car and month, giving +1, 0 or -1 unit.

    Entries posted before the delivery are attributed to the delivery month.
    """
    deliveries = (
        bookings.filter(isnotnull("delivered_on"))
        .groupBy("stock_id")
        .agg(F.min("delivered_on").alias("delivered_on"))
    )
    entries = (
        ledger.get_stock_postings(
            src, ledger.CAR_REVENUE_ACCOUNT, ledger.INVOICE, ledger.CREDIT_MEMO
        )
        .filter(isnotnull("transaction_date"))
        .select(
            "entry_id", "stock_id", "transaction_type", "transaction_date", "amount"
        )
        .distinct()
    )
    invoice_count = count_if(col("transaction_type") == ledger.INVOICE)
    credit_count = count_if(col("transaction_type") == ledger.CREDIT_MEMO)
    month = truncate_to_month(greatest("transaction_date", "delivered_on"))
    return (
        join_matches(entries, deliveries, "stock_id")
        .groupBy("stock_id", month.alias("month_start"))
        .agg(
            invoice_count.alias("invoices"),
            credit_count.alias("credits"),
            signum(invoice_count - credit_count).cast("int").alias("net_units"),
            total("amount").cast(MONEY).alias("net_amount"),
        )
    )
