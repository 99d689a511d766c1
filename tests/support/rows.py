"""Source row factories with valid defaults, so tests override only the relevant columns."""

import json


def listing(
    listing_id: str, *, vin: str | None = None, km: object = None, **columns
) -> dict:
    return {
        "listing_id": listing_id,
        "stock_id": "1001",
        "status": "AVAILABLE",
        "published": True,
        "business_unit": "third_party",
        "dealer_name": "North Cars",
        "details": json.dumps({"vin": vin, "km": km}),
        "created_at": "2026-01-01",
        **columns,
    }


def offer(amount: object, updated_at: str | None = "2026-01-01", **fields) -> dict:
    return {
        "details": json.dumps({"amount": amount}),
        "updated_at": updated_at,
        **fields,
    }


def stock_day(stock_id: str, inventory_date: str, **columns) -> dict:
    return {
        "stock_id": stock_id,
        "inventory_date": inventory_date,
        "country": "MX",
        "status": "AVAILABLE",
        "flag_published": 1,
        **columns,
    }


def page_view(
    view_id: int, stock_id: str, event_time: str, visitor_id: int, **columns
) -> dict:
    return {
        "view_id": view_id,
        "stock_id": stock_id,
        "event_time": event_time,
        "path_prefix": "/mx",
        "visitor_id": visitor_id,
        **columns,
    }


def vehicle(vehicle_id: str, **columns) -> dict:
    return {
        "vehicle_id": vehicle_id,
        "stock_id": "1001",
        "vin": f"VIN-{vehicle_id}",
        "vehicle_type": "third_party",
        **columns,
    }


def reservation(reservation_id: str, **columns) -> dict:
    return {
        "reservation_id": reservation_id,
        "opportunity_id": reservation_id,
        "vehicle_id": reservation_id,
        "stock_id": "1001",
        "email": "client@example.com",
        "country": "484",
        "created_at": "2026-01-10 18:00",
        **columns,
    }


def opportunity(opportunity_id: str, **columns) -> dict:
    return {
        "opportunity_id": opportunity_id,
        "country": "484",
        "record_type": "Venta",
        "created_at": "2026-01-05",
        **columns,
    }


def posting(entry_id: int, stock_id: str, transaction_type: str, **columns) -> dict:
    return {
        "entry_id": entry_id,
        "subsidiary": "MX MAIN",
        "account_number": (
            "116-001" if transaction_type == "Item Receipt" else "401-001"
        ),
        "transaction_type": transaction_type,
        "item_name": f"AUTO {stock_id} SEDAN",
        **columns,
    }


def lead(lead_id: int, **columns) -> dict:
    return {
        "lead_id": lead_id,
        "origin_date": "2026-01-10",
        "agency_id": "A",
        "project": "PARTNERS",
        "profile": "A1",
        "lead_status": "ENTERED",
        "contract_id": "C",
        **columns,
    }


def log_record(record_id: int, record_kind: str, status: str | None, **columns) -> dict:
    return {
        "record_id": record_id,
        "record_kind": record_kind,
        "status": status,
        "created_at": "2026-01-10 18:00",
        **columns,
    }


def booking_tables(**bookings: dict) -> dict[str, list[dict]]:
    """Build a reservation, vehicle and opportunity row for each core booking, keyed by ID.

    Outcome dates (``*_on``) are set on the opportunity's history entry. All other columns are set
    on the reservation.
    """
    tables = {"reservations": [], "vehicles": [], "opportunities": []}
    for booking_id, columns in bookings.items():
        outcome_dates = {
            key: day for key, day in columns.items() if key.endswith("_on")
        }
        overrides = {
            key: value for key, value in columns.items() if key not in outcome_dates
        }
        reservation_row = reservation(booking_id, **overrides)
        tables["reservations"].append(reservation_row)
        tables["vehicles"].append(
            vehicle(booking_id, stock_id=reservation_row["stock_id"])
        )
        tables["opportunities"].append(opportunity(booking_id, history=[outcome_dates]))
    return tables
