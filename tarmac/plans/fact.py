"""Ticket-segment fact: latest bookings flattened with tickets, legs and travellers.

Join plan (every input is read once per role, every shuffle is keyed):

1. bookings: newest live version per ``booking_id`` (shuffle on booking_id);
   tickets join them on ``booking_id`` (co-partitioned) as an inner join, which
   adaptive execution can split on either side, plus the ticketless bookings.
2. ticket-segment bridge LEFT JOIN legs on ``segment_id``; this narrow pair is
   built before meeting the wide booking rows, so the widest rows are never
   shuffled on the leg key.
3. booking-ticket rows LEFT JOIN (bridge, legs) and the traveller bridge, both
   on the ticket key. Ticketless bookings have a NULL ticket key; they are
   hashed by ``booking_id`` instead so they never pile into one task.

The three window counts are computed on narrow data instead of windows over
the wide fact: segments per ticket is a property of the bridge alone, tickets
per booking a count over tickets that have bridge rows, and passengers per
booking is 1 or 0 because the passenger is the booking's customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.functions import derive
from tarmac.functions.keys import surrogate_key
from tarmac.operators.changes import drop_soft_deleted
from tarmac.operators.joins import left_join_spreading_nulls
from tarmac.plans.bookings import LATEST_BOOKING_STATE_SQL, latest_bookings
from tarmac.plans.staging import STAGED_TABLE_SQL, live, staged
from tarmac.session import fresh_location
from tarmac.sources.catalog import publish_table, publish_view
from tarmac.sources.sinks import read_table, write_table

BUSINESS_COLUMNS = [
    "dw_booking_id", "booking_id", "passenger_id", "ticket_id", "segment_id", "ticket_number", "flight_number",
    "booking_date", "issue_date", "departure_date", "departure_time", "departure_city", "arrival_date",
    "arrival_time", "arrival_city", "duration_minutes", "base_price", "taxes", "fees", "total_price", "currency",
    "airline", "aircraft", "fare_class", "ticket_type", "miles_earned", "booking_channel", "booking_status",
    "seat_number", "checkin_status", "boarding_group", "is_refundable", "is_changeable", "is_primary",
    "has_special_requests", "special_requests", "pax_per_booking", "tickets_per_booking", "segments_per_ticket",
    "booking_to_departure_days", "booking_window_category",
]
AUDIT_COLUMNS = ["_dw_created_at", "_dw_updated_at", "_dbt_operation", "_dbt_invocation_id"]
FACT_COLUMNS = BUSINESS_COLUMNS + AUDIT_COLUMNS

BOOKING_FIELDS = ["booking_id", "passenger_id", "booking_date", "booking_status", "booking_channel"]
TICKET_FIELDS = ["ticket_number", "fare_class", "ticket_type", "base_price", "taxes", "fees", "total_price",
                 "currency", "issue_date", "is_refundable", "is_changeable"]
BRIDGE_FIELDS = ["seat_number", "boarding_group", "checkin_status"]
LEG_FIELDS = ["departure_city", "arrival_city", "departure_date", "departure_time", "arrival_date", "arrival_time",
              "airline", "flight_number", "aircraft", "duration_minutes"]
TRAVELLER_FIELDS = ["is_primary", "special_requests", "miles_earned"]


class FactInputs:
    """The five inputs of the fact: latest bookings and four live tables."""

    def __init__(self, bookings: DataFrame, tickets: DataFrame, ticket_segments: DataFrame,
                 segments: DataFrame, ticket_passengers: DataFrame):
        self.bookings = bookings
        self.tickets = tickets
        self.ticket_segments = ticket_segments
        self.segments = segments
        self.ticket_passengers = ticket_passengers

    @classmethod
    def from_staged(cls, booking: DataFrame, ticket: DataFrame, ticket_segment: DataFrame,
                    segment: DataFrame, ticket_passenger: DataFrame) -> "FactInputs":
        """Soft deletes dropped everywhere; bookings reduced to their newest live row."""
        return cls(latest_bookings(booking), drop_soft_deleted(ticket), drop_soft_deleted(ticket_segment),
                   drop_soft_deleted(segment), drop_soft_deleted(ticket_passenger))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> "FactInputs":
        return cls(
            latest_bookings(staged(spark, data_dir, "booking", run)),
            live(spark, data_dir, "ticket", run),
            live(spark, data_dir, "ticket_segment", run),
            live(spark, data_dir, "segment", run),
            live(spark, data_dir, "ticket_passenger", run),
        )


def flatten_itinerary(inputs: FactInputs) -> DataFrame:
    """The five-way left join, one row per match combination, with the three
    window counts attached. Keys: ``tk_ticket_id`` (ticket), ``ticket_id`` and
    ``segment_id`` (bridge)."""
    bookings = inputs.bookings.select(*BOOKING_FIELDS)
    tickets = inputs.tickets.select(F.col("booking_id"), F.col("ticket_id").alias("tk_ticket_id"), *TICKET_FIELDS)
    bridge = inputs.ticket_segments.select("ticket_id", "segment_id", *BRIDGE_FIELDS)
    legs = inputs.segments.select(F.col("segment_id").alias("sg_segment_id"), *LEG_FIELDS)
    travellers = inputs.ticket_passengers.select(F.col("ticket_id").alias("tp_ticket_id"), *TRAVELLER_FIELDS)

    # Tickets per booking: distinct tickets of the booking that have bridge rows.
    bridged = bridge.select(F.col("ticket_id").alias("tk_ticket_id")).distinct()
    per_booking = (
        tickets.select("booking_id", "tk_ticket_id").join(bridged, "tk_ticket_id", "left_semi")
        .groupBy("booking_id").agg(F.count_distinct("tk_ticket_id").alias("tickets_per_booking"))
    )
    # Bookings LEFT JOIN tickets, written as an inner join (adaptive execution can split a
    # booking with very many tickets on either side) plus the ticketless bookings, found
    # against the deduplicated ticket booking ids.
    counted = bookings.join(per_booking, "booking_id", "left")
    ticketed = counted.join(tickets, "booking_id", "inner")
    ticketless = counted.join(tickets.select("booking_id").distinct(), "booking_id", "left_anti")
    booked = ticketed.unionByName(ticketless, allowMissingColumns=True)

    # Bridge rows with their legs; segments per ticket is a two-phase distinct count on
    # the narrow bridge (deduplicated per (ticket, leg) before any per-ticket shuffle).
    per_ticket = bridge.groupBy("ticket_id").agg(F.count_distinct("segment_id").alias("segments_per_ticket"))
    legs_of_ticket = (
        bridge.join(legs, F.col("segment_id") == F.col("sg_segment_id"), "left").drop("sg_segment_id")
        .join(per_ticket, "ticket_id", "left")
    )

    rows = left_join_spreading_nulls(booked, legs_of_ticket, "tk_ticket_id", "ticket_id", spread="booking_id")
    rows = left_join_spreading_nulls(rows, travellers, "tk_ticket_id", "tp_ticket_id", spread="booking_id")
    return rows.withColumns({
        "pax_per_booking": F.when(F.col("passenger_id").isNotNull(), 1).otherwise(0).cast("long"),
        "tickets_per_booking": F.coalesce(F.col("tickets_per_booking"), F.lit(0)).cast("long"),
        "segments_per_ticket": F.coalesce(F.col("segments_per_ticket"), F.lit(0)).cast("long"),
    })


def fact_business_rows(inputs: FactInputs) -> DataFrame:
    """The 41 business columns of the fact (no audit columns)."""
    rows = flatten_itinerary(inputs)
    days = derive.lead_days("booking_date", "departure_date")
    rows = rows.withColumns({
        "dw_booking_id": surrogate_key("ticket_id", "segment_id"),
        "has_special_requests": F.col("special_requests").isNotNull(),
        "booking_to_departure_days": days,
        "booking_window_category": derive.booking_window_category(days),
    })
    return rows.select(*BUSINESS_COLUMNS)


def stamp_full_build(business: DataFrame, run: RunContext) -> DataFrame:
    """Audit columns of a full build: every row is an insert at the run time."""
    ts = F.lit(run.run_ts).cast("timestamp_ntz")
    return business.select(
        *BUSINESS_COLUMNS,
        ts.alias("_dw_created_at"),
        ts.alias("_dw_updated_at"),
        F.lit("INSERT").alias("_dbt_operation"),
        F.lit(run.run_id).alias("_dbt_invocation_id"),
    )


def build_fact(inputs: FactInputs, run: RunContext = DEFAULT_RUN) -> DataFrame:
    return stamp_full_build(fact_business_rows(inputs), run)


def fact_mart_columns() -> list[Column | str]:
    """Columns of the mart view over the fact: hashed passenger and route keys prepended, no lookup."""
    return [surrogate_key("passenger_id").alias("dw_passenger_id"), surrogate_key("departure_city", "arrival_city").alias("dw_route_id"), *FACT_COLUMNS]


def fact_mart(fact: DataFrame) -> DataFrame:
    return fact.select(*fact_mart_columns())


# ---- jobs -----------------------------------------------------------------------------


def curated_fact(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Full build of the curated ticket-segment fact (not stored)."""
    return build_fact(FactInputs.read(spark, data_dir, run), run)


def curate_ticket_segments(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN,
                           target: str | None = None) -> DataFrame:
    """Build the curated fact and store it as the table ``curation_segment_ticket``
    (day partitions on booking date, clustered by departure city) at ``target``
    (default: a new folder under the session's storage root); returns the stored rows."""
    fact = curated_fact(spark, data_dir, run)
    path = target or fresh_location(spark, "curation_segment_ticket")
    write_table(fact, path, "booking_date", "departure_city", "dw_booking_id")
    return read_table(spark, path, fact.schema)


def fct_booking(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN, target: str | None = None) -> DataFrame:
    """Booking fact mart: the view ``mart.fct_booking`` over the stored curated fact,
    hashed passenger and route keys first."""
    path = target or fresh_location(spark, "curation_segment_ticket")
    fact = curate_ticket_segments(spark, data_dir, run, path)
    publish_table(spark, "curation.curation_segment_ticket", path, fact.schema)
    return publish_view(spark, "mart.fct_booking", fact_mart_columns(), "curation.curation_segment_ticket")


def itinerary_flatten(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The fact's five-way left join alone, without derived columns."""
    rows = flatten_itinerary(FactInputs.read(spark, data_dir, run))
    return rows.select("booking_id", "passenger_id", "ticket_id", "segment_id", "ticket_number", "fare_class",
                       "departure_city", "departure_date", "is_primary")


def booking_ticket_segment_counts(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The fact's window counts per booking and ticket."""
    inputs = FactInputs.read(spark, data_dir, run)
    per_ticket = inputs.ticket_segments.groupBy("ticket_id").agg(F.count_distinct("segment_id").alias("segments_per_ticket"))
    tickets = inputs.tickets.select("booking_id", F.col("ticket_id").alias("tk_ticket_id")).distinct().join(
        per_ticket, F.col("tk_ticket_id") == F.col("ticket_id"), "left")
    # Only tickets with legs are named; the others of a booking are one row.
    pairs = tickets.groupBy("booking_id", "ticket_id").agg(F.max("segments_per_ticket").alias("segments_per_ticket"))
    per_booking = pairs.groupBy("booking_id").agg(F.count("ticket_id").alias("tickets_per_booking"))
    rows = inputs.bookings.select("booking_id", "passenger_id").join(per_booking, "booking_id", "left").join(pairs, "booking_id", "left")
    return rows.select("booking_id", "ticket_id", F.when(F.col("passenger_id").isNotNull(), 1).otherwise(0).cast("long").alias("pax_per_booking"),
                       F.coalesce("tickets_per_booking", F.lit(0)).alias("tickets_per_booking"), F.coalesce("segments_per_ticket", F.lit(0)).alias("segments_per_ticket"))


def booking_lead_time_bands(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Lead days from booking to each live leg's departure, and its band."""
    bookings = latest_bookings(staged(spark, data_dir, "booking", run)).select("booking_id", "booking_date")
    legs = live(spark, data_dir, "segment", run).select("booking_id", "segment_id", "departure_date")
    days = derive.lead_days("booking_date", "departure_date")
    return legs.join(bookings, "booking_id", "inner").select(
        "booking_id", "segment_id", days.alias("booking_to_departure_days"),
        derive.booking_window_category(days).alias("booking_window_category"))


def route_booking_window_mix(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Fact legs per route and booking-window band."""
    fact = fact_business_rows(FactInputs.read(spark, data_dir, run))
    return (fact.where(F.col("segment_id").isNotNull())
            .groupBy("departure_city", "arrival_city", "booking_window_category")
            .agg(F.count(F.lit(1)).alias("fact_rows")))


def _ticket_travellers(spark: SparkSession, data_dir: str, run: RunContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    bookings = latest_bookings(staged(spark, data_dir, "booking", run))
    tickets = live(spark, data_dir, "ticket", run).select("booking_id", "ticket_id").distinct()
    travellers = live(spark, data_dir, "ticket_passenger", run).select("ticket_id", "passenger_id")
    return bookings, tickets, travellers


def booking_traveller_counts(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Real travellers and tickets per booking through the traveller bridge."""
    bookings, tickets, travellers = _ticket_travellers(spark, data_dir, run)
    ticket_counts = tickets.groupBy("booking_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    traveller_counts = (
        tickets.join(travellers.where(F.col("passenger_id").isNotNull()), "ticket_id", "inner")
        .select("booking_id", "passenger_id").distinct()
        .groupBy("booking_id").agg(F.count(F.lit(1)).alias("traveller_count"))
    )
    return (bookings.select("booking_id")
            .join(ticket_counts, "booking_id", "left").join(traveller_counts, "booking_id", "left")
            .select("booking_id", F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"),
                    F.coalesce("traveller_count", F.lit(0)).cast("long").alias("traveller_count")))


def confirmed_booking_passenger_counts(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Distinct travellers of each confirmed booking, 0 before tickets are issued."""
    bookings, tickets, travellers = _ticket_travellers(spark, data_dir, run)
    confirmed = bookings.where(F.col("booking_status") == "confirmed").select("booking_id", "booking_date")
    counts = (
        tickets.join(travellers.where(F.col("passenger_id").isNotNull()), "ticket_id", "inner")
        .select("booking_id", "passenger_id").distinct()
        .groupBy("booking_id").agg(F.count(F.lit(1)).alias("passenger_count"))
    )
    return confirmed.join(counts, "booking_id", "left").select(
        "booking_id", "booking_date", F.coalesce("passenger_count", F.lit(0)).cast("long").alias("passenger_count"))


# ---- independent SQL (DuckDB) that tests compare with

def _booking_side_sql() -> str:
    return (f"WITH bk AS ({LATEST_BOOKING_STATE_SQL}), "
            f"tk AS (SELECT * FROM ({STAGED_TABLE_SQL['ticket']}) WHERE NOT _fivetran_deleted), "
            f"tp AS (SELECT * FROM ({STAGED_TABLE_SQL['ticket_passenger']}) WHERE NOT _fivetran_deleted), "
            f"sg AS (SELECT * FROM ({STAGED_TABLE_SQL['segment']}) WHERE NOT _fivetran_deleted) ")


BOOKING_LEAD_TIME_BANDS_SQL = (
    _booking_side_sql() + "SELECT sg.booking_id, sg.segment_id, datediff('day', bk.booking_date, sg.departure_date) AS d, "
    "CASE WHEN d <= 1 THEN 'Last Minute' WHEN d <= 7 THEN 'Short Notice' WHEN d <= 30 THEN 'Standard' "
    "ELSE 'Advance' END AS booking_window_category FROM sg JOIN bk ON sg.booking_id = bk.booking_id"
)
BOOKING_TRAVELLER_COUNTS_SQL = (
    _booking_side_sql() + "SELECT bk.booking_id, (SELECT count(DISTINCT tk.ticket_id) FROM tk WHERE tk.booking_id = "
    "bk.booking_id) AS ticket_count, (SELECT count(DISTINCT tp.passenger_id) FROM tk JOIN tp ON tk.ticket_id = "
    "tp.ticket_id WHERE tk.booking_id = bk.booking_id) AS traveller_count FROM bk"
)
CONFIRMED_BOOKING_PASSENGER_COUNTS_SQL = (
    _booking_side_sql() + "SELECT bk.booking_id, bk.booking_date, (SELECT count(DISTINCT tp.passenger_id) FROM tk "
    "JOIN tp ON tk.ticket_id = tp.ticket_id WHERE tk.booking_id = bk.booking_id) AS passenger_count FROM bk "
    "WHERE bk.booking_status = 'confirmed'"
)
