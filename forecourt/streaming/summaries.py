"""Streaming aggregate tables for the marketplace and financing domains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from forecourt.functions.dates import descending_time_key, to_local_date
from forecourt.functions.logic import decode
from forecourt.functions.text import normalize_vin
from forecourt.operators.lookup import anti_join, join_matches, semi_join
from forecourt.operators.reshape import union_by_name
from forecourt.operators.screen import prefilter_by_keys
from forecourt.plans.financing import assistant
from forecourt.plans.marketplace import inventory
from forecourt.plans.marketplace.bookings import filter_client_reservations
from forecourt.plans.marketplace.traffic import filter_site_views
from forecourt.streaming.live_table import LiveTable


class DailyViewers(LiveTable):
    """View counts and exact unique viewer counts per car and day.

    Each new view increments the view count. It also increments the viewer count unless the fact log
    already has that viewer for the same car and day. This makes both counts additive.
    """

    name = "stream_daily_viewers"
    source = "page_views"
    fact_keys = ("stock_id", "view_date", "view_id")
    fact_day = "view_date"
    keys = ("stock_id", "view_date")
    home_day = "view_date"

    def facts(self, batch_df: DataFrame) -> DataFrame:
        return filter_site_views(batch_df)

    def summaries(self, facts: DataFrame) -> DataFrame:
        has_viewer = isnotnull("viewer").cast("int").alias("unique_viewers")
        return facts.select(*self.keys, lit(1).alias("view_count"), has_viewer)

    def additions(self, facts: DataFrame, history_df: DataFrame) -> DataFrame:
        viewer_keys = (*self.keys, "viewer")
        seen_df = prefilter_by_keys(history_df, facts, *viewer_keys)
        new_viewers_df = anti_join(
            facts.select(*viewer_keys).distinct(), seen_df, *viewer_keys
        )
        return union_by_name(
            self.summaries(facts).withColumn("unique_viewers", lit(0)),
            self.summaries(new_viewers_df).withColumn("view_count", lit(0)),
        )

    def merge(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in ("view_count", "unique_viewers")]


class StockState(LiveTable):
    """Days published per stock item, with its location and price as of the last published day."""

    name = "stream_stock_state"
    source = "inventory_days"
    fact_keys = ("stock_id", "inventory_date")
    fact_day = "inventory_date"
    keys = ("stock_id",)
    home_day = "first_published_on"

    _LAST_KNOWN = ("status", "hub", "region_name", "published_price")

    def facts(self, batch_df: DataFrame) -> DataFrame:
        published_df = batch_df.filter(
            inventory.is_domestic_stock() & inventory.is_published()
        )
        return published_df.select(*self.fact_keys, *self._LAST_KNOWN)

    def without_copies(self, facts: DataFrame) -> DataFrame:
        return inventory.deduplicate_daily_snapshots(facts, *self._LAST_KNOWN)

    def summaries(self, facts: DataFrame) -> DataFrame:
        return facts.select(
            "stock_id",
            col("inventory_date").alias("first_published_on"),
            col("inventory_date").alias("last_published_on"),
            lit(1).alias("published_days"),
            *self._LAST_KNOWN,
        )

    def condensed(self, history_df: DataFrame) -> DataFrame:
        # Selecting the latest row requires a sort, so pre-aggregate to each stock's few states.
        return history_df.groupBy("stock_id", *self._LAST_KNOWN).agg(
            *self._day_totals()
        )

    def merge(self) -> list[Column]:
        latest = max_by(struct(*self._LAST_KNOWN), "last_published_on")
        return [
            *self._day_totals(),
            *(latest[name].alias(name) for name in self._LAST_KNOWN),
        ]

    def _day_totals(self) -> list[Column]:
        return [
            F.min("first_published_on").alias("first_published_on"),
            F.max("last_published_on").alias("last_published_on"),
            F.sum("published_days").alias("published_days"),
        ]


class ClientBookings(LiveTable):
    """The latest reservation and the first and last booking dates per client and car."""

    name = "stream_client_bookings"
    source = "reservations"
    fact_keys = ("reservation_id",)
    fact_day = "created_at"
    keys = ("email", "vin")
    home_day = "first_booked_on"

    def facts(self, batch_df: DataFrame) -> DataFrame:
        reservations = filter_client_reservations(batch_df).filter(col("email") != "")
        return reservations.select(
            *self.fact_keys, "email", "vehicle_id", "stock_id", "created_at"
        )

    def summaries(self, facts: DataFrame) -> DataFrame:
        vehicles = self.src.latest("vehicles").select(
            "vehicle_id", normalize_vin("vin").alias("vin")
        )
        return join_matches(
            facts, vehicles.filter(col("vin") != ""), "vehicle_id"
        ).select(
            *self.keys,
            "reservation_id",
            "stock_id",
            "created_at",
            lit(1).alias("attempts"),
            to_local_date("created_at").alias("first_booked_on"),
            to_local_date("created_at").alias("last_booked_on"),
        )

    def merge(self) -> list[Column]:
        sort_columns = ("created_at", "reservation_id", "stock_id")
        latest = F.max(struct(*sort_columns))
        return [
            *(latest[name].alias(name) for name in sort_columns),
            F.sum("attempts").alias("attempts"),
            F.min("first_booked_on").alias("first_booked_on"),
            F.max("last_booked_on").alias("last_booked_on"),
        ]

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("created_at")


class ConversationProgress(LiveTable):
    """The furthest funnel step per assisted lead, and the time it was first reached."""

    name = "stream_conversation_progress"
    source = "finance_log"
    fact_keys = ("record_id",)
    fact_day = "created_at"
    keys = ("lead_id",)
    home_day = "first_event_at"

    def facts(self, batch_df: DataFrame) -> DataFrame:
        step_numbers = {
            step: number for number, step in enumerate(assistant.FUNNEL_STEPS, start=1)
        }
        step = decode("event_name", step_numbers, otherwise=0)
        records = assistant.get_chat_records(batch_df)
        return records.select("record_id", "lead_id", "created_at", step.alias("step"))

    def summaries(self, facts: DataFrame) -> DataFrame:
        leads = assistant.filter_assisted_leads(self.src.latest("leads"))
        return semi_join(facts, leads, "lead_id").select(
            "lead_id",
            lit(1).alias("event_count"),
            col("created_at").alias("first_event_at"),
            col("created_at").alias("last_event_at"),
            col("step").alias("furthest_step"),
            col("created_at").alias("reached_at"),
        )

    def merge(self) -> list[Column]:
        furthest_then_earliest = struct(
            "furthest_step", descending_time_key("reached_at")
        )
        return [
            F.sum("event_count").alias("event_count"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.max("furthest_step").alias("furthest_step"),
            max_by("reached_at", furthest_then_earliest).alias("reached_at"),
        ]
