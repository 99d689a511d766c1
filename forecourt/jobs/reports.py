"""Jobs that write several data sets from one state of the sources.

The sources' files are listed before anything is written. A data set that others build on is
computed once, stored and read back, so figures always agree with the details beside them.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forecourt.operators.reshape import union_by_name
from forecourt.period import ALL_DATES, DEFAULT_AS_OF, Period
from forecourt.plans.financing import approvals, funnel_kpis
from forecourt.plans.financing.leads import build_funnel_leads, build_lead_funnel_report
from forecourt.plans.marketplace import (
    booking_kpis,
    demand,
    fees,
    inventory,
    revenue,
    rules,
    scorecards,
    sell_through,
    stock_dashboard,
    traffic,
)
from forecourt.plans.marketplace.bookings import unique_bookings
from forecourt.plans.marketplace.guide import MileageNorm
from forecourt.plans.marketplace.listings import current_listings, listing_regions
from forecourt.plans.marketplace.origin import fleet_purchases
from forecourt.plans.marketplace.pricing import (
    price_index_snapshot,
    compute_price_indexes,
)
from forecourt.sources.outputs import output_path
from forecourt.sources.scratch import make_unique_path, materialize
from forecourt.sources.sinks import Bundle, write_json, write_table
from forecourt.sources.warehouse import Source, Warehouse

_FUNNEL_TABLES = (
    "reservations",
    "opportunities",
    "vehicles",
    "listings",
    "ledger_entries",
    "inventory_days",
)
_MARKETPLACE_TABLES = (*_FUNNEL_TABLES, "guide_prices", "page_views")


def kpi_report(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the full report: monthly and weekly figures, a pricing snapshot and six detail tables.

    Returns the figures. Without a period the report covers all dates, and its traffic totals cover
    the last full quarter before ``as_of``.
    """
    src = Warehouse.of(spark, source)
    period = Period(start, end)
    traffic_period = Period.quarter_before(as_of) if period == ALL_DATES else period
    touches_period = period.covers_any(*sell_through.BOOKINGS_AND_OUTCOMES.values())
    src.pin(*_MARKETPLACE_TABLES)

    with Bundle(spark, output_path(src, output_dir, "kpi_report")) as report:
        details = report.write(
            {
                "unique_bookings": unique_bookings(src).filter(touches_period),
                "daily_inventory": inventory.daily_inventory(src, period),
                "current_listings": current_listings(src),
                "stock_traffic_totals": traffic.stock_traffic_totals(
                    src, traffic_period
                ),
                "opportunity_interests": demand.opportunity_interests(src, period),
            },
            daily_inventory=["business_unit"],
        )
        interests = details["opportunity_interests"]
        # A visit within the period may follow from an interest that is older than the period.
        all_interests = interests if period == ALL_DATES else None
        on_sale = details["current_listings"]
        details |= report.write(
            {
                "hub_appointments": demand.hub_appointments(src, period, all_interests),
                "price_index_snapshot": compute_price_indexes(
                    on_sale, MileageNorm(as_of.year)
                ),
            }
        )
        dealer_days = details["daily_inventory"].filter(
            col("business_unit") == rules.THIRD_PARTY
        )
        daily_cars = inventory.daily_dealer_cars(dealer_days)
        visits = details["hub_appointments"]
        bookings = details["unique_bookings"]
        figures = materialize(
            scorecards.compute_period_metrics(
                daily_cars, interests, visits, bookings, period
            )
        )
        by_grain = report.write(
            {
                "monthly": figures.filter(col("grain") == "month"),
                "weekly": figures.filter(col("grain") == "week"),
            }
        )
    return union_by_name(*by_grain.values())


def dashboard_export(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the dashboard's data sets as JSON, and return its pre-aggregated booking figures.

    What several data sets rest on is computed once, as Parquet. No figure is made from JSON.
    """
    src = Warehouse.of(spark, source)
    src.pin(*_MARKETPLACE_TABLES)
    shared = {
        "bookings": unique_bookings(src),
        "daily_cars": inventory.daily_dealer_cars(inventory.get_dealer_inventory(src)),
        "interests": demand.opportunity_interests(src),
    }
    bookings, daily_cars, interests = (
        Bundle(spark, make_unique_path(spark)).write(shared).values()
    )
    visits = materialize(demand.hub_appointments(src, interests=interests))
    periods = scorecards.compute_period_metrics(daily_cars, interests, visits, bookings)
    months = materialize(scorecards.select_monthly_metrics(periods))
    figures = materialize(sell_through.compute_dashboard_metrics(bookings))
    sections = {
        section: figures.filter(col("section") == section)
        for section in sell_through.DASHBOARD_SECTIONS
    }
    others = {
        "monthly_summary": scorecards.monthly_summary(months),
        "unique_bookings": bookings,
        "booking_sla_stats": booking_kpis.booking_sla_stats(bookings),
        "price_index_snapshot": price_index_snapshot(src, MileageNorm(as_of.year)),
        "listing_regions": listing_regions(src),
        "daily_dealer_cars": daily_cars,
        "stock_view_totals": traffic.stock_view_totals(src),
        "stock_traffic_totals": traffic.stock_traffic_totals(
            src, Period.quarter_before(as_of)
        ),
        "appointment_kpis": demand.appointment_kpis(visits, months),
        "fleet_purchases": fleet_purchases(src),
    }
    with Bundle(
        spark, output_path(src, output_dir, "dashboard_export"), write_json
    ) as export:
        stored = export.write(sections | others)
    return union_by_name(*(stored[section] for section in sections))


def dashboard_stock_export(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Store the dashboard's data sets about dealer cars as JSON, and return the views per car.

    They are ``stock_views``, ``stocks_on_sale`` and ``monthly_summary``. All three rest on one
    reading of the views, and a rerun replaces them together.
    """
    src = Warehouse.of(spark, source)
    src.pin(*_FUNNEL_TABLES)
    view_spells = write_table(
        stock_dashboard.get_dealer_view_spells(src), make_unique_path(spark)
    )
    cars = materialize(stock_dashboard.aggregate_car_views(view_spells, src))
    data_sets = {
        "stock_views": cars,
        "stocks_on_sale": cars.filter("on_sale").select(
            "stock_id", "dealer_name", "region"
        ),
        "monthly_summary": stock_dashboard.build_monthly_traffic_summary(
            view_spells, src
        ),
    }
    folder = output_path(src, output_dir, "dashboard_stock_export")
    with Bundle(spark, folder, write_json) as export:
        return export.write(data_sets)["stock_views"]


def booking_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the booking, fee and revenue tables together, classifying the bookings only once.

    Each table equals the result of the job of its name. Returns the number of rows of each.
    """
    src = Warehouse.of(spark, source)
    norm = MileageNorm(as_of.year)
    src.pin("inventory_days", "guide_prices", "leads", "agencies")
    classified = unique_bookings(src)

    with Bundle(spark, output_path(src, output_dir, "booking_report")) as report:
        stored = report.write({"unique_bookings": classified})
        bookings = stored["unique_bookings"]
        stored |= report.write(
            {
                "sell_through_by_event": sell_through.compute_by_event(bookings),
                "sell_through_by_cohort": sell_through.compute_by_cohort(
                    bookings, as_of
                ),
                "sell_through_breakdown": sell_through.build_event_breakdown(bookings),
                "booking_to_delivery_matrix": sell_through.booking_to_delivery_matrix(
                    bookings
                ),
                "category_report": booking_kpis.category_report(bookings),
                "dealer_ranking": booking_kpis.dealer_ranking(bookings),
                "booking_sla_stats": booking_kpis.booking_sla_stats(bookings),
                "month_to_date_comparison": scorecards.compare_month_to_date(
                    bookings, as_of
                ),
                "board_figures": scorecards.compute_board_metrics(bookings, src, as_of),
                "performance_summary": scorecards.performance_summary(bookings, src),
                "dealer_fees": fees.dealer_fees(
                    bookings, build_funnel_leads(src), src, norm
                ),
                "cancellation_fee_chains": fees.cancellation_fee_chains(bookings),
                "revenue_recognition": revenue.compute_revenue_recognition(
                    bookings, src
                ),
                "net_unit_movement": revenue.compute_net_unit_movement(bookings, src),
            }
        )
        income = fees.monthly_income(bookings, stored["dealer_fees"])
        stored |= report.write({"monthly_income": income})
    return _count_table_rows(stored)


def financing_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the tables of the financing funnel together, selecting its leads only once.

    Beside ``funnel_leads``, on which they rest, each table equals the result of the job of its
    name. Returns the number of rows of each.
    """
    src = Warehouse.of(spark, source)
    selected = build_funnel_leads(src)

    with Bundle(spark, output_path(src, output_dir, "financing_report")) as report:
        leads = report.write({"funnel_leads": selected})["funnel_leads"]
        stored = report.write(
            {
                "lead_funnel": build_lead_funnel_report(leads),
                "lead_stages_by_event": funnel_kpis.count_stages_by_event(leads),
                "lead_stages_by_cohort": funnel_kpis.count_stages_by_cohort(leads),
                "formalization_backlog": funnel_kpis.compute_formalization_backlog(
                    leads
                ),
                "tier_conversion": funnel_kpis.compute_tier_conversion(leads),
                "manager_leaderboards": funnel_kpis.build_manager_leaderboards(leads),
                "open_approvals": approvals.open_approvals(leads, as_of),
                "contract_ratio": approvals.compute_contract_ratio(leads, as_of),
                "monthly_contract_ratio": approvals.compute_monthly_contract_ratio(
                    leads, as_of
                ),
                "restarted_leads": approvals.get_restarted_leads(leads),
            }
        )
    return _count_table_rows(stored)


def _count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = (
        rows.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, rows in tables.items()
    )
    return union_by_name(*counts)
