"""Ledger postings related to cars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from forecourt.sources.warehouse import Warehouse

SUBSIDIARY = "MX MAIN"
CAR_STOCK_ACCOUNT = "116-001"
CAR_REVENUE_ACCOUNT = "401-001"
RECEIPT = "Item Receipt"
INVOICE = "Invoice"
CREDIT_MEMO = "Credit Memo"

# Car item names have the format "AUTO <stock id> <description>".
_STOCK_ID_PATTERN = r"^AUTO ([^ ]+)"


def get_postings(src: Warehouse, account: str, *transaction_types: str) -> DataFrame:
    """Return marketplace postings of the given types for ``account``, including duplicates."""
    return src["ledger_entries"].filter(
        (col("subsidiary") == SUBSIDIARY)
        & (col("account_number") == account)
        & col("transaction_type").isin(*transaction_types)
    )


def get_stock_postings(
    src: Warehouse, account: str, *transaction_types: str
) -> DataFrame:
    """Return postings for cars, with ``stock_id`` extracted from the item name."""
    return (
        get_postings(src, account, *transaction_types)
        .withColumn("stock_id", regexp_extract("item_name", _STOCK_ID_PATTERN, 1))
        .filter(col("stock_id") != "")
    )
