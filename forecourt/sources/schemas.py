"""Declared source schemas. Timestamps have no time zone and are in UTC unless noted."""

# One row per dealer portal listing. ``details`` holds JSON; ``offers`` is the price history.
LISTINGS = """
    listing_id string, stock_id string, status string, published boolean, business_unit string,
    details string, sku string, zone_name string, company_name string, dealer_name string,
    dealer_region string, dealer_fee decimal(20,2), market_price decimal(20,2), published_on date,
    created_at timestamp_ntz, updated_at timestamp_ntz,
    offers array<struct<details: string, created_at: timestamp_ntz, updated_at: timestamp_ntz>>
"""

# One row per SKU and price guide edition; contains duplicates.
GUIDE_PRICES = """
    sku string, created_on date, make string, model string, model_year int, trim_name string,
    guide_price decimal(20,2), guide_buy_price decimal(20,2)
"""

# Daily snapshot of first-party and dealer stock. Rows with the same stock and date are duplicates.
INVENTORY_DAYS = """
    stock_id string, inventory_date date, country string, status string, flag_published int,
    flag_visitable int, flag_special int, hub string, region_name string, sku string, km int,
    published_price decimal(20,2), market_price decimal(20,2), view_count bigint
"""

# Car page views; ``event_time`` is local time. Rows with the same ID are duplicates.
PAGE_VIEWS = """
    view_id bigint, stock_id string, event_time timestamp_ntz, path_prefix string,
    visitor_id bigint, merged_id bigint, referrer string
"""

# Optional page view partition column holding the date of ``event_time``. It enables partition
# pruning by period, since a ``timestamp_ntz`` filter cannot be pushed down to Parquet.
PAGE_VIEW_PARTITION = "event_date"

# One row per CRM vehicle record, with purchase details if the marketplace bought the car.
VEHICLES = """
    vehicle_id string, stock_id string, vin string, vehicle_type string, make string, model string,
    model_year int, supply_date date, supply_country string, supply_offer string,
    supply_deal string, supply_type string
"""

# One row per reservation of a car by a client.
RESERVATIONS = """
    reservation_id string, opportunity_id string, vehicle_id string, stock_id string, email string,
    country string, is_deleted string, origin string, price decimal(20,2), created_at timestamp_ntz
"""

# One row per sales opportunity, with nested vehicle interests, appointments, handovers and
# booking records from the booking-history system.
OPPORTUNITIES = """
    opportunity_id string, email string, country string, record_type string, stage string,
    status string, b2b string, payment_code string, created_at timestamp_ntz, close_date date,
    interests array<struct<vehicle_id: string, ext_id: string, created_at: timestamp_ntz>>,
    appointments array<struct<
        event_id: string, stock_id: string, record_type: string, event_type: string,
        status: string, is_deleted: string, hub: string, created_at: timestamp_ntz,
        activity_at: timestamp_ntz>>,
    transfers array<struct<
        status: string, country: string, is_deleted: string, hub: string,
        activity_at: timestamp_ntz>>,
    history array<struct<
        booking_id: string, stock: double, email: string, b2b: int, car_type: string,
        payment: string, booked_on: date, declared_on: date, delivered_on: date,
        completed_on: date, cancelled_on: date, sale_cancelled_on: date, returned_on: date>>
"""

# Accounting line items. Rows with the same ID are duplicates.
LEDGER_ENTRIES = """
    entry_id bigint, subsidiary string, account_number string, transaction_type string,
    transaction_date date, item_name string, stock_number double, entity_name string,
    amount decimal(20,2)
"""

# One row per financing application.
LEADS = """
    lead_id bigint, origin_date date, agency_id string, project string, profile string,
    lead_status string, first_decision string, decided_at timestamp_ntz, asset_id string,
    user_id string, first_name string, last_name string, finance_manager string,
    id_checked_on date, contract_id string,
    contract struct<
        vin: string, make: string, model: string, model_year: int, down_payment_on: date,
        generated_on: date, first_signed_on: date, last_signed_on: date, inspected_on: date,
        disbursed_on: date, second_key_on: date, gps_on: date, signoff_on: date>
"""

# One row per agency ID, including incorrect IDs, with its onboarding tickets.
AGENCIES = """
    agency_id string, correct_id string, agency_name string, project string,
    account_manager string, priority string, always_included boolean, ticket_waived boolean,
    tickets array<struct<
        issue_key: string, status: string, training_status: string, opened: string,
        data_start: string, data_end: string, compliance_end: string, vendor_start: string,
        vendor_end: string, legal_start: string, contract_generated: string,
        contract_signed: string, legal_end: string, training_start: string, training_end: string>>
"""

# Rows of the three commission spreadsheets (active, history, files), as raw strings.
COMMISSIONS = """
    row_id bigint, sheet string, vin string, asset_id string, project string,
    financed_amount string, commission_amount string, contract_date string, disbursed_date string,
    loaded_date string, file_status string, file_substatus string, released_date string,
    invoice_requested string, requested_date string, invoice_received string, received_date string,
    paid string, paid_date string
"""

# Log records from the document and messaging services. Rows with the same ID are duplicates.
FINANCE_LOG = """
    record_id bigint, record_kind string, document_id bigint, asset_id string, lead_id bigint,
    user_id string, status string, actor string, detail string, created_at timestamp_ntz,
    event_at timestamp_ntz
"""

TABLES = {
    "listings": LISTINGS,
    "guide_prices": GUIDE_PRICES,
    "inventory_days": INVENTORY_DAYS,
    "page_views": PAGE_VIEWS,
    "vehicles": VEHICLES,
    "reservations": RESERVATIONS,
    "opportunities": OPPORTUNITIES,
    "ledger_entries": LEDGER_ENTRIES,
    "leads": LEADS,
    "agencies": AGENCIES,
    "commissions": COMMISSIONS,
    "finance_log": FINANCE_LOG,
}

# Manually maintained CSV files: returns missing from the source systems, and signed-off figures.
MANUAL_RETURNS = "stock_id string, email string, returned_on date"
SIGNED_OFF_FIGURES = "month_start date, metric string, value double"
