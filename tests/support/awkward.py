"""Generate random source tables with a high density of edge cases.

Values are sampled from small pools to produce key collisions, timestamp ties and exact boundary
values. Columns, arrays and array elements may be null. All values, including malformed ones, are
synthetic.
"""

import json
import math
import random
from datetime import date, timedelta

import pyarrow as pa

from tests.support.tables import arrow_schema

NULL_FRACTION = 0.08

# Dates on which a business rule changes. DAYS covers both sides of each boundary.
_BOUNDARY_DATES = [
    "2025-01-01",
    "2025-04-12",
    "2025-07-01",
    "2025-08-01",
    "2025-09-01",
    "2025-10-12",
    "2025-12-01",
    "2026-01-01",
    "2026-01-12",
    "2026-02-01",
    "2026-03-01",
    "2026-03-09",
    "2026-03-13",
    "2026-03-29",
    "2026-04-01",
    "2026-04-11",
    "2026-04-13",
    "2026-06-01",
]
DAYS = [
    str(date.fromisoformat(day) - timedelta(offset))
    for day in _BOUNDARY_DATES
    for offset in (0, 1)
]
TIMESTAMPS = [
    f"{day} {time}" for day in DAYS for time in ("00:00:00", "02:30:00", "06:00:00")
]
TIMESTAMPS += ["2026-02-01 05:59:59"] * 30

STOCKS = [f"100000000{n:02}" for n in range(25)] + [f"4000000{n:02}" for n in range(25)]
STOCK_TEXTS = [*STOCKS, "", " ", " 400000001", "undefined"]
STOCK_NUMBERS = [*map(float, STOCKS), 400000002.9, -0.5, math.nan, math.inf]
VINS = [f"VIN{n}" for n in range(90)] + ["", " ", " vin1", "vin2 ", "nan", "400000003"]
EMAILS = [f"client{n}@example.com" for n in range(8)] + [
    "buyer1@example.com",
    " Buyer2@Example.com ",
    "ÑANDÚ@example.com",
    "",
    " ",
    "a@STAFF.example",
    "a@staff.example ",
    "Tester1@example.org",
]
AGENCIES = [f"A{n}" for n in range(29)] + ["nan"]
PRICES = [
    0,
    "0.01",
    -5,
    90_000,
    100_000,
    103_000,
    "103004.99",
    103_005,
    108_000,
    200_000,
    10**6,
]
JSON_AMOUNTS = [
    *PRICES,
    103_005,
    60_000.005,
    12_345_678.9,
    1e25,
    "1e5",
    " 7",
    "n/d",
    "",
    True,
    None,
    [1],
]
BROKEN_JSON = [
    '{"vin": "VIN1", "km": ',
    "{'vin': 'VIN1'}",
    '{"amount": 5} x',
    "",
    "[]",
    "{}",
]
TEXT_FLAGS = ["false"] * 5 + ["true", "TRUE", "False"]
HUBS = ["Hub Norte", "HQ Sur", "Lote hq", "MiniHUB", "Lote", ""]
TICKET_TEXTS = [
    "1/2/2026",
    "01/02/2026 0:00:59",
    "2/1/2026 00:01:01",
    "13/2/2026 23:59:59",
    "2/13/2026",
    "8/3/2026 2:30:00",
    "3/8/2026 2:30:00",
    "31/2/2026",
    "1/2/2026 24:00:00",
    "1/2/2026 1:00:60",
    "1/2/2026 1:00",
    " 1/2/2026",
    "1/2/2026\n",
    "1/2/26",
    "1/2/0000",
    "2026-02-01",
    "nan",
    " ",
    "",
]
SHEET_DATES = [
    "2026-02-01",
    "2026-02-01 10:00",
    "2026-03-011",
    "1/2/2026",
    "13/02/2026\nlate",
    "2/13/2026",
    "2026-02-30",
    "2026-2-1",
    " 2026-02-01",
    "0000-01-01",
    "nan",
    " nan",
    "",
    " ",
    "pendiente",
]
SHEET_AMOUNTS = [
    "10",
    " 10.005 ",
    "-10.005",
    "1.",
    ".5",
    "+1",
    "1e3",
    "$1",
    "1,000",
    "1\n",
    "9" * 19,
    "9" * 18,
    "nan",
    "",
]

# Value pools keyed by column name. Qualified keys ("table.column", "array.field") take precedence.
VALUE_POOLS = {
    "stock_id": STOCK_TEXTS,
    "vin": VINS,
    "email": EMAILS,
    "sku": [f"SKU{n}" for n in range(8)],
    "vehicle_id": [f"V{n}" for n in range(95)],
    "opportunity_id": [f"O{n}" for n in range(410)],
    "make": ["Ava", "ava", "Éva"],
    "model": ["One", "Two"],
    "trim_name": ["Base", "BASE"],
    "model_year": [2015, 2022, 2023, 2026, 2027],
    "km": [0, 45_000, 60_001, 93_000, 500_000],
    "hub": HUBS,
    "is_deleted": TEXT_FLAGS,
    "b2b": TEXT_FLAGS,
    "country": ["484"] * 8 + ["76"],
    "published": [True] * 4 + [False],
    "listings.status": [
        "AVAILABLE",
        "available",
        "BOOKED",
        "Booked",
        "sold",
        "PENDING",
        "X",
    ],
    "offers.created_at": TIMESTAMPS[:2],
    "offers.updated_at": TIMESTAMPS[20::40],
    "business_unit": ["third_party", "THIRD_PARTY", "third_party", "retail"],
    "dealer_name": ["Fleet Outlet"] * 3
    + ["Fleet Outlet 2", "TEST Dealer", "all", "unknown", "Ñu"],
    "zone_name": ["Outlet - Norte", "Outlet - Sur", "outlet - Sur", "Lote"],
    "dealer_region": ["Norte", "unknown", ""],
    "guide_price": [0, 10_000, "10000.01", 100_000, 100_000, 110_000],
    "guide_prices.created_on": DAYS[:3],
    "inventory_days.country": ["MX"] * 8 + ["BR"],
    "inventory_days.status": ["AVAILABLE", "available", "BOOKED", "SOLD"],
    "flag_published": [1, 1, 1, 0],
    "region_name": [
        "CDMX Sur",
        "Gran cdmx",
        "cuerna-puebla",
        "MONTERREY",
        "Monterrey",
        "León",
    ],
    "view_count": [0, 1, 2, 7],
    "path_prefix": ["/mx"] * 6 + ["/MX", "/br"],
    "visitor_id": range(6),
    "merged_id": [None, None, 1, 9],
    "vehicle_type": ["third_party", "THIRD_PARTY", "OWNED", "OWNED"],
    "supply_country": ["MX", "MX", "BR"],
    "supply_offer": ["seven_days", "instant", "instant", "unknown"],
    "supply_deal": [None] * 4 + ["DEALS Rental", "rental", "a BULK", "Oportunidad"],
    "supply_type": ["B2B", "C2B", "C2B"],
    "record_type": ["Venta", "Venta", "SalesAllies", "Compra"],
    "stage": [
        "Closed Won",
        "re-CERRADA GANADA",
        "Closed Lost - x",
        "cerrada perdida",
        "Open",
    ],
    "opportunities.status": ["closed won", "Closed Lost", "Cerrada Ganada", "Open"],
    "payment_code": ["141", "141", "143", "150"],
    "ext_id": ["x"] * 6 + ["", " "],
    "interests.vehicle_id": [f"V{n}" for n in range(95)] + ["V0", "V1", "V2"] * 40,
    "appointments.stock_id": STOCKS[:4],
    "appointments.record_type": ["AppointmentInHUB"] * 8 + ["Call"],
    "event_type": ["Cita Auto", "CITA AUTO 2", "cita auto", "Una Cita Auto"],
    "appointments.status": ["Scheduled", "ConfirmedAppointment"] * 3 + ["NoShow"],
    "transfers.status": ["Complete", "Open"],
    "stock": STOCK_NUMBERS,
    "history.b2b": [0, 0, 1, 2],
    "car_type": ["THIRD_PARTY", "third_party", "OWNED"],
    "payment": ["Financing", "Cash payment", "Swap"],
    **dict.fromkeys(
        ["delivered_on", "completed_on", "returned_on"], DAYS + [None] * 150
    ),
    **dict.fromkeys(
        ["declared_on", "cancelled_on", "sale_cancelled_on"], DAYS + [None] * 30
    ),
    "subsidiary": ["MX MAIN"] * 6 + ["BR"],
    "account_number": ["116-001", "401-001", "401-001"],
    "transaction_type": ["Item Receipt", "Invoice", "Credit Memo"],
    "item_name": [f"AUTO {s}{suffix}" for s in STOCK_TEXTS for suffix in ("", " X")]
    + ["auto 1"],
    "stock_number": STOCK_NUMBERS,
    "entity_name": ["A RENTAL Fleet SA", "lease fleet", "rental  fleet", "Other"],
    "agency_id": [*AGENCIES, "unknown", "A99"],
    "correct_id": [*AGENCIES[:5], "nan", "A99", *[None] * 14],
    "project": ["PARTNERS"] * 4
    + ["FLEET", "MARKETPLACE", "BROKER", "DIRECT", "unknown"],
    "profile": [
        "A1",
        "AX",
        "A1X",
        "AR",
        "R",
        "A",
        "B2",
        "F",
        "G_A",
        "Z9",
        "b1",
        "Cr",
        "X",
        "",
    ],
    "lead_status": [
        "APPROVED",
        "REJECTED",
        "CANCELLED",
        "INCOMPLETE_DOCUMENT",
        "ENTERED",
    ],
    "first_decision": ["APPROVED", "REJECTED", "ENTERED"],
    "asset_id": [f"7000000{n:02}" for n in range(60)],
    "user_id": [f"U{n}" for n in range(100)],
    **{
        f"contract.{step}_on": [*DAYS, *[None] * 40]
        for step in (
            "down_payment",
            "first_signed",
            "last_signed",
            "inspected",
            "disbursed",
            "second_key",
            "gps",
            "signoff",
        )
    },
    "id_checked_on": [DAYS[0], None],
    "agency_name": ["TEST AGENCY", "test agency", "North", "South"],
    "priority": ["gold", "none"],
    "tickets.issue_key": ["K1", "K2"],
    "tickets.status": ["Done"],
    "tickets.training_status": ["TRAINING COMPLETED", "TRAINING COMPLETED", "nan"],
    "sheet": ["active", "history", "files", "other"],
    "file_status": ["EXPEDIENTE LIBERADO", "nan", "EN REVISIÓN"],
    "file_substatus": ["nan", "NaN"],
    "invoice_requested": ["Solicitada", "Si", "si", "No", "No"],
    "invoice_received": ["Recibida", "Si", "si", "No", "No"],
    "paid": ["Pagada", "Si", "SI", "No"],
    "record_kind": [
        "document",
        "review",
        "review",
        "document_event",
        "assistant",
        "channel",
    ],
    "document_id": range(1200),
    "finance_log.lead_id": range(420),
}

_LOG_STATUSES = {
    "document": ["OPEN", "IN_REVIEW", "CLOSED", "CLOSED", "CANCELLED", None],
    "review": ["APPROVED", "PENDING", "CONDITIONED", "REJECT", "REJECTED", None],
    "document_event": ["UPLOAD", "APPROVE", "RESET", None],
    "channel": ["sent", "delivered", "read", "failed", None],
    "assistant": [
        "message_sent",
        "conversation_started",
        "simulation_generated",
        "simulation_selected",
        "handoff_started",
        "handoff_completed",
        "other",
        None,
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables, honoring only the source guarantees on IDs and duplicate rows."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "listings": generator.rows("listings", 110, id_prefix="L"),
        "guide_prices": generator.rows("guide_prices", 40),
        "inventory_days": [
            {
                **generator.row("inventory_days"),
                "stock_id": stock_id,
                "inventory_date": day,
            }
            for stock_id in [*STOCK_TEXTS[3:], None]
            for day in generator.sample(DAYS, generator.choice([0, 2, 12, 30]))
        ],
        "page_views": generator.rows("page_views", 3000, id_prefix=0),
        "vehicles": generator.rows("vehicles", 90, id_prefix="V"),
        "reservations": generator.rows("reservations", 1200, id_prefix="R"),
        "opportunities": generator.rows("opportunities", 400, id_prefix="O"),
        "ledger_entries": generator.rows("ledger_entries", 400, id_prefix=0),
        "leads": generator.rows("leads", 400, id_prefix=0),
        "agencies": [
            {**generator.row("agencies"), "agency_id": agency_id}
            for agency_id in AGENCIES
        ],
        "commissions": generator.rows("commissions", 400, id_prefix=0),
        "finance_log": generator.rows("finance_log", 1200, id_prefix=0),
    }
    for vehicle, stock_id in zip(tables["vehicles"], STOCKS[:3], strict=False):
        vehicle.update(stock_id=stock_id, vehicle_type="third_party")
    for record in tables["finance_log"]:
        record["status"] = generator.choice(_LOG_STATUSES[record["record_kind"]])
    for table in (
        "guide_prices",
        "inventory_days",
        "page_views",
        "ledger_entries",
        "finance_log",
    ):
        tables[table] += generator.choices(tables[table], k=len(tables[table]) // 4)
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    _NEVER_NULL = ("created_at", "sheet", "record_kind")

    def rows(
        self, table: str, num_rows: int, id_prefix: str | int | None = None
    ) -> list[dict]:
        rows = [self.row(table) for _ in range(num_rows)]
        if id_prefix is not None:
            for index, row in enumerate(rows):
                row[arrow_schema(table).names[0]] = id_prefix + type(id_prefix)(index)
        return rows

    def row(self, table: str) -> dict:
        return {
            field.name: self._value(
                table, field, required=field.name in self._NEVER_NULL
            )
            for field in arrow_schema(table)
        }

    def _value(self, parent: str, field: pa.Field, required: bool = False) -> object:
        if not required and self.random() < NULL_FRACTION:
            return None
        if pa.types.is_list(field.type):
            element_field = pa.field(field.name, field.type.value_type)
            return [
                self._value(parent, element_field)
                for _ in range(self.choice([0, 1, 1, 2, 5]))
            ]
        if pa.types.is_struct(field.type):
            return {child.name: self._value(field.name, child) for child in field.type}
        if field.name in ("details", "detail"):
            return self._json()
        return self.choice(self._pool(parent, field))

    def _json(self) -> str:
        if self.random() < NULL_FRACTION:
            return self.choice(BROKEN_JSON)
        return json.dumps(
            {
                "vin": self.choice(VINS),
                **{
                    key: self.choice(JSON_AMOUNTS)
                    for key in ("km", "amount", "suggestedPrice")
                },
                "condition": self.choice(["used", "null", None, 3]),
                "has_answered": self.choice(
                    [True, 1, "TRUE", "1", "True", False, 0, 2, None]
                ),
            }
        )

    @staticmethod
    def _pool(parent: str, field: pa.Field):
        if pool := VALUE_POOLS.get(f"{parent}.{field.name}"):
            return pool
        if parent == "tickets":
            return TICKET_TEXTS
        if parent == "commissions" and field.name.endswith(("_date", "_amount")):
            return SHEET_DATES if field.name.endswith("_date") else SHEET_AMOUNTS
        default_pools = [
            (pa.types.is_date, DAYS),
            (pa.types.is_timestamp, TIMESTAMPS),
            (pa.types.is_decimal, PRICES),
            (pa.types.is_boolean, [True, False]),
            (pa.types.is_integer, [0, 1]),
            (pa.types.is_string, ["a", "B", "c"]),
        ]
        return VALUE_POOLS.get(field.name) or next(
            pool for is_type, pool in default_pools if is_type(field.type)
        )
