"""Registry of the cleaned tables available to analysts, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.plans.financing import agencies, assistant, commissions, documents, leads
from forecourt.plans.marketplace import (
    bookings,
    dealers,
    demand,
    history,
    inventory,
    listings,
    origin,
    traffic,
)
from forecourt.sources.warehouse import Warehouse

# Each extract matches the output of the job with the same name, run with its default options.
EXTRACTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "booking_master": bookings.booking_master,
    "unique_bookings": bookings.unique_bookings,
    "booking_history_funnel": history.booking_history_funnel,
    "stock_origin": origin.stock_origin,
    "stock_dealers": dealers.stock_dealers,
    "current_listings": listings.current_listings,
    "daily_inventory": inventory.daily_inventory,
    "daily_stock_traffic": traffic.daily_stock_traffic,
    "opportunity_interests": demand.opportunity_interests,
    "hub_appointments": demand.hub_appointments,
    "lead_funnel": lambda warehouse: leads.build_lead_funnel_report(
        leads.build_funnel_leads(warehouse)
    ),
    "agency_onboarding": agencies.agency_onboarding,
    "commission_status": lambda warehouse: commissions.get_commission_status(
        warehouse["commissions"]
    ),
    "vehicle_file_status": lambda warehouse: documents.get_vehicle_file_status(
        warehouse["finance_log"]
    ),
    "assistant_events": assistant.assistant_events,
    "channel_messages": assistant.channel_messages,
}
