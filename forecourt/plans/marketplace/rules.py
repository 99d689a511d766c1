"""Source system codes and row predicates shared by the marketplace plans."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, upper, when

from forecourt.functions.logic import ColumnOrName, as_column, is_true

# Country codes for Mexico in the CRM and in the inventory and supply systems, respectively.
CRM_COUNTRY = "484"
COUNTRY = "MX"

THIRD_PARTY = "third_party"
TEST_DEALER = "test dealer"

# The dealer that sells off a rental fleet, and the name under which leased cars are reported.
FLEET_DEALER = "Fleet Outlet"
LEASE_DEALER = "Lease Fleet"
CHANNELS = ("fleet", "agencies")

# A booked car stays on the site, so it still counts as on sale.
ON_SALE_STATUSES = ("AVAILABLE", "BOOKED")
SOLD_STATUSES = ("SOLD", "SOLD_BY_DEALER")

# Staff and test accounts.
STAFF_DOMAIN = "@staff.example"
TESTER_EMAILS = ("tester1@example.org", "tester2@example.org")

# Sales opportunity record types, and their terminal stages in both CRM languages.
SALES_RECORD_TYPES = ("Venta", "SalesAllies")
WON_STAGES = ("Closed Won", "Cerrada Ganada")
LOST_STAGES = ("Closed Lost", "Cerrada Perdida")


def is_third_party(unit_or_type: ColumnOrName) -> Column:
    """Check whether a listing's business unit or a vehicle's type indicates dealer stock."""
    return lower(unit_or_type) == THIRD_PARTY


def is_flag_unset(text_flag: ColumnOrName) -> Column:
    """Check whether a CRM flag such as ``is_deleted`` is null or exactly 'false'."""
    return coalesce(text_flag, lit("false")) == "false"


def is_flag_set(text_flag: ColumnOrName) -> Column:
    """Check whether a CRM flag such as ``b2b`` is 'true' (case-insensitive); false for null."""
    return is_true(lower(text_flag) == "true")


def is_internal_email(email: ColumnOrName) -> Column:
    """Check whether an email belongs to staff or a tester; false for null."""
    normalized_email = lower(email)
    return is_true(
        normalized_email.endswith(STAFF_DOMAIN) | normalized_email.isin(*TESTER_EMAILS)
    )


def has_on_sale_status() -> Column:
    """Check whether a listing or inventory row has an on-sale status."""
    return upper("status").isin(*ON_SALE_STATUSES)


def has_sold_status() -> Column:
    """Check whether a listed car was sold, through the marketplace or directly by the dealer."""
    return upper("status").isin(*SOLD_STATUSES)


def dealer_channel(dealer: ColumnOrName) -> Column:
    """Map a dealer to one of the ``CHANNELS``; unknown dealers default to 'agencies'."""
    return when(as_column(dealer) == FLEET_DEALER, "fleet").otherwise("agencies")


def is_sales_opportunity() -> Column:
    """Check whether an opportunity has a sales record type and is in the marketplace's country."""
    return (col("country") == CRM_COUNTRY) & col("record_type").isin(
        *SALES_RECORD_TYPES
    )


def is_live_reservation() -> Column:
    """Check whether a reservation is in the marketplace's country and is not soft-deleted."""
    return (col("country") == CRM_COUNTRY) & is_flag_unset("is_deleted")
