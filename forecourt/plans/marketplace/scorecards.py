"""Management metrics that combine inventory, demand and bookings by period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    when,
)

from forecourt.functions.dates import days_in_month, explode_grains, truncate_to_month
from forecourt.functions.numbers import percent, percent_change, ratio, total
from forecourt.operators.lookup import lookup
from forecourt.operators.reshape import unpivot_event_dates, event_counts, union_by_name
from forecourt.operators.totals import ALL
from forecourt.period import ALL_DATES, DEFAULT_AS_OF, Period
from forecourt.plans.marketplace.bookings import (
    LAUNCH_DATE,
    get_categorized_bookings,
    unique_bookings,
)
from forecourt.plans.marketplace.classification import filter_core_bookings, with_dealer
from forecourt.plans.marketplace.dealers import prefilter_dealer_stock, with_channel
from forecourt.plans.marketplace.demand import hub_appointments, materialize_interests
from forecourt.plans.marketplace.inventory import (
    daily_dealer_cars,
    get_on_sale_snapshots,
    get_dealer_inventory,
    explode_spells,
    compress_to_spells,
)
from forecourt.plans.marketplace.rules import CHANNELS
from forecourt.plans.marketplace.sell_through import (
    BOOKINGS_AND_OUTCOMES,
    OUTCOMES,
    gross_rate,
    net_delivered,
    net_rate,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse


def compute_period_metrics(
    daily_cars: DataFrame,
    interests: DataFrame,
    appointments: DataFrame,
    bookings: DataFrame,
    period: Period = ALL_DATES,
) -> DataFrame:
    """Compute monthly and weekly funnel metrics, from cars on sale to deliveries, over ``period``.

    Each input is pre-aggregated to one row per day, so both grains are computed in a single pass.
    ``daily_cars``, from ``daily_dealer_cars``, is already at daily grain.
    """
    daily_metrics = union_by_name(
        daily_cars.withColumnRenamed("inventory_date", "day"),
        interests.groupBy(col("created_on").alias("day")).agg(
            count_distinct("opportunity_id").alias("opportunity_count")
        ),
        appointments.groupBy(col("created_on").alias("day")).agg(
            count("*").alias("appointment_count")
        ),
        unpivot_event_dates(filter_core_bookings(bookings), BOOKINGS_AND_OUTCOMES)
        .groupBy("day")
        .agg(*event_counts(BOOKINGS_AND_OUTCOMES)),
    )
    count_cols = [
        "total_views",
        "opportunity_count",
        "appointment_count",
        *BOOKINGS_AND_OUTCOMES,
    ]
    return (
        daily_metrics.filter(isnotnull("day") & period.covers("day"))
        .select("*", explode_grains("day"))
        .groupBy("grain", "period_start")
        .agg(
            avg("published_cars").alias("avg_published"),
            *(total(name).alias(name) for name in count_cols),
        )
        .select("*", net_rate())
    )


def compute_monthly_metrics(
    src: Warehouse, dealer_inventory: DataFrame | None = None
) -> DataFrame:
    """Run ``compute_period_metrics`` on the source tables and return the monthly rows.

    Pass an existing ``get_dealer_inventory`` result as ``dealer_inventory`` to reuse it.
    """
    interests = materialize_interests(src)
    appointments = hub_appointments(src, interests=interests)
    daily_cars = daily_dealer_cars(
        get_dealer_inventory(src) if dealer_inventory is None else dealer_inventory
    )
    return select_monthly_metrics(
        compute_period_metrics(
            daily_cars, interests, appointments, unique_bookings(src)
        )
    )


def select_monthly_metrics(period_metrics: DataFrame) -> DataFrame:
    """Select the monthly rows of ``compute_period_metrics``, keyed by ``month_start``."""
    monthly_metrics = period_metrics.filter(col("grain") == "month").drop("grain")
    return monthly_metrics.withColumnRenamed("period_start", "month_start")


def monthly_summary(monthly_metrics: DataFrame) -> DataFrame:
    """Add net deliveries and views per car-day to the output of ``compute_monthly_metrics``."""
    car_days = col("avg_published") * days_in_month("month_start")
    views_per_car_day = ratio("total_views", car_days).alias("views_per_car_day")
    return monthly_metrics.select("*", net_delivered(), views_per_car_day)


def compute_funnel_conversion(monthly_metrics: DataFrame) -> DataFrame:
    """Derive per-car-day and step-to-step funnel rates from ``compute_monthly_metrics`` output."""
    car_days = col("avg_published") * days_in_month("month_start")
    return monthly_metrics.select(
        "month_start",
        "avg_published",
        ratio("total_views", car_days).alias("views_per_car_day"),
        ratio("opportunity_count", car_days).alias("opportunities_per_car_day"),
        ratio("appointment_count", car_days).alias("appointments_per_car_day"),
        percent("bookings", car_days).alias("booking_rate"),
        percent("opportunity_count", "total_views").alias("view_to_opportunity"),
        percent("appointment_count", "opportunity_count").alias(
            "opportunity_to_appointment"
        ),
        percent("bookings", "opportunity_count").alias("opportunity_to_booking"),
        net_delivered(),
        "net_rate",
    )


def compute_board_metrics(
    bookings: DataFrame, src: Warehouse, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute board report metrics for each channel and every month from launch to ``as_of``.

    Open bookings are a running sum of bookings made minus bookings closed, which avoids joining
    each booking to the months it stays open. The windows run over one row per channel and month.
    """
    market_prices = src["listings"].select("listing_id", "market_price")
    enriched = lookup(
        filter_core_bookings(bookings), market_prices, "listing_id"
    ).withColumn("index", percent("price", "market_price"))
    event_dates = {**BOOKINGS_AND_OUTCOMES, "closed": _closed_on()}
    events = unpivot_event_dates(
        enriched, event_dates, keep=["channel", "payment", "index"]
    )

    reporting_period = Period(LAUNCH_DATE, as_of)
    month_spine = src.spark.range(1, numPartitions=1).select(
        explode(lit(list(CHANNELS))).alias("channel"),
        explode(lit(reporting_period.month_starts())).alias("day"),
    )
    is_booking = col("event") == "bookings"
    monthly_metrics = (
        union_by_name(events, month_spine)
        .groupBy(truncate_to_month("day").alias("month_start"), "channel")
        .agg(
            *event_counts(event_dates),
            count_if(is_booking & (col("payment") == "financed")).alias("financed"),
            avg(when(is_booking, col("index"))).alias("price_index"),
        )
    )
    channel_window = Window.partitionBy("channel").orderBy("month_start")
    open_bookings = F.sum(col("bookings") - col("closed")).over(channel_window)
    previous_net = lag(net_delivered()).over(channel_window)
    return (
        monthly_metrics.withColumn("open_at_close", open_bookings)
        .filter(reporting_period.covers("month_start"))
        .select(
            "month_start",
            "channel",
            *OUTCOMES,
            net_delivered(),
            percent_change(previous_net, net_delivered()).alias("net_change"),
            net_rate(),
            "open_at_close",
            percent("financed", "bookings").alias("financed_pct"),
            "price_index",
        )
    )


def performance_summary(bookings: DataFrame, src: Warehouse) -> DataFrame:
    """Summarize supply, prices and core bookings by week and month, per channel and in total.

    Supply and bookings are pre-aggregated to one row per day and channel, so all downstream steps,
    including the running balance of open bookings, process few rows.

    ``gross_bookings`` counts every attempt, and ``gross_change`` is its percent change from the
    prior week or month. ``cancel_rate`` is cancellations and returns as a percentage of bookings.
    """
    outcome_dates = {
        **BOOKINGS_AND_OUTCOMES,
        "ended": "ended_on",
        "closed": _closed_on(),
    }
    attempt_dates = {"gross_bookings": "booked_on"}
    events = union_by_name(
        unpivot_event_dates(
            filter_core_bookings(bookings), outcome_dates, keep=["channel"]
        ),
        unpivot_event_dates(
            filter_core_bookings(with_dealer(get_categorized_bookings(src))),
            attempt_dates,
            keep=["channel"],
        ),
    )
    event_names = [*outcome_dates, *attempt_dates]
    daily_metrics = union_by_name(
        _aggregate_daily_supply(src),
        events.groupBy("day", "channel").agg(*event_counts(event_names)),
    )
    days_with_cars = count_distinct(when(isnotnull("cars"), col("day")))
    period_metrics = (
        daily_metrics.withColumn("channel", _explode_channel_with_total())
        .select("*", explode_grains("day"))
        .groupBy("grain", "period_start", "channel")
        .agg(
            ratio(F.sum("cars"), days_with_cars).alias("avg_published"),
            ratio(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
            ratio(F.sum("index_sum"), F.sum("indexed")).alias("market_index"),
            *(total(event).alias(event) for event in event_names),
        )
    )
    channel_window = Window.partitionBy("grain", "channel").orderBy("period_start")
    start = col("period_start")
    previous_start = when(col("grain") == "week", start - 7).otherwise(
        add_months(start, -1)
    )
    is_adjacent = lag(start).over(channel_window) == previous_start
    previous_gross = when(is_adjacent, lag("gross_bookings").over(channel_window))
    return period_metrics.select(
        "*",
        net_delivered(),
        F.sum(col("bookings") - col("closed"))
        .over(channel_window)
        .alias("open_at_close"),
        gross_rate(),
        net_rate(),
        percent_change(previous_gross, "gross_bookings").alias("gross_change"),
        percent("ended", "bookings").alias("cancel_rate"),
    ).drop("ended", "closed")


def compare_month_to_date(
    bookings: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare month-to-date counts at ``as_of`` with last month, in full and over the same days."""
    last_month_end = as_of.replace(day=1) - timedelta(days=1)
    last_month_start = last_month_end.replace(day=1)
    same_day_last_month = last_month_end.replace(day=min(as_of.day, last_month_end.day))
    periods = {
        "this_month": Period(as_of.replace(day=1), as_of),
        "last_month": Period(last_month_start, last_month_end),
        "last_month_to_date": Period(last_month_start, same_day_last_month),
    }
    event_dates = {"booked": "first_booked_on", **OUTCOMES}
    # Ensure a row for every channel and metric. Spine rows have a null day, so are not counted.
    metric_spine = bookings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(CHANNELS))).alias("channel"),
        explode(lit(list(event_dates))).alias("event"),
    )
    counts = (
        union_by_name(
            unpivot_event_dates(
                filter_core_bookings(bookings), event_dates, keep=["channel"]
            ),
            metric_spine,
        )
        .withColumn("channel", _explode_channel_with_total())
        .groupBy("channel", col("event").alias("metric"))
        .agg(
            *(
                count_if(period.covers("day")).alias(name)
                for name, period in periods.items()
            )
        )
    )
    return counts.select(
        "*",
        percent_change("last_month", "this_month").alias("vs_last_month"),
        percent_change("last_month_to_date", "this_month").alias(
            "vs_last_month_to_date"
        ),
    )


def _closed_on() -> Column:
    """Return a booking's close date: its first outcome, no earlier than ``first_booked_on``."""
    first_outcome_on = least("delivered_on", "ended_on")
    return when(
        first_outcome_on.isNotNull(), greatest("first_booked_on", first_outcome_on)
    )


def _explode_channel_with_total() -> Column:
    return explode(array("channel", lit(ALL)))


def _aggregate_daily_supply(src: Warehouse) -> DataFrame:
    """Count dealer cars on sale per day and channel, with partial aggregates for mean prices."""
    snapshots = prefilter_dealer_stock(get_on_sale_snapshots(src), src)
    price_spells = with_channel(
        compress_to_spells(snapshots, "published_price", "market_price"), src
    )
    return (
        explode_spells(
            price_spells.withColumn("index", percent("published_price", "market_price"))
        )
        .groupBy(col("inventory_date").alias("day"), "channel")
        .agg(
            count("*").alias("cars"),
            count("published_price").alias("priced"),
            F.sum("published_price").alias("price_sum"),
            count("index").alias("indexed"),
            F.sum("index").alias("index_sum"),
        )
    )
