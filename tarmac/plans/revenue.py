"""Ticket revenue that can be added up: a fact with one row per ticket and leg, and revenue per route.

A ticket's price covers all of its legs. Each leg's row carries its share, so any sum over rows counts every
ticket once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.functions import derive
from tarmac.functions.keys import surrogate_key
from tarmac.plans.current import CURRENT_SQL, current_rows, ticket_legs, tickets_of_bookings
from tarmac.session import fresh_location
from tarmac.sources.sinks import read_table, write_table

AMOUNTS = ["base_price", "taxes", "fees", "total_price"]


def share(amount: Column, place: Column, parts: Column) -> Column:
    """Share of a decimal(18,3) amount for the place-th (from 1) of `parts` rows, in whole thousandths.

    What an equal split leaves over goes to the first rows, a thousandth each, so the shares add up to the amount,
    also to a negative one.
    """
    units = (amount * 1000).cast("decimal(18,0)").cast("long")
    left_over = F.when(place <= F.abs(units % parts), F.signum(units.cast("double"))).otherwise(0).cast("long")
    return ((F.call_function("div", units, parts) + left_over).cast("decimal(18,0)") * F.lit(Decimal("0.001"))).cast("decimal(18,3)")


def allocate(rows: DataFrame, amounts: list[str], key: str, order: str) -> DataFrame:
    """Split the amounts that all rows of a key repeat over these rows, see :func:`share`."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    parts = F.count(F.lit(1)).over(Window.partitionBy(key))
    ranked = rows.withColumns({"__place": place, "__parts": parts})
    return ranked.withColumns({a: share(F.col(a), F.col("__place"), F.col("__parts")) for a in amounts}).drop("__place", "__parts")


def ticket_leg_rows(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """One row per current ticket and leg, with its share of the ticket's price; a ticket without legs has one row."""
    bookings = current_rows(spark, data_dir, "booking", run).select("booking_id", "passenger_id", "booking_date")
    tickets = tickets_of_bookings(spark, data_dir, run).select("booking_id", "ticket_id", "fare_class", *AMOUNTS, "currency")
    legs = ticket_legs(spark, data_dir, run).select("ticket_id", "segment_id", "departure_date", "departure_city", "arrival_city", "airline")
    travellers = current_rows(spark, data_dir, "ticket_passenger", run).where(F.col("passenger_id").isNotNull()).select("ticket_id", "passenger_id")
    # A traveller is counted once per booking before the counts meet the wide rows.
    per_booking = (
        tickets.select("booking_id", "ticket_id").join(travellers, "ticket_id", "left")
        .groupBy("booking_id").agg(F.count_distinct("passenger_id").alias("pax_per_booking"))
        .join(tickets.groupBy("booking_id").agg(F.count("*").alias("tickets_per_booking")), "booking_id")
    )
    days = derive.lead_days("booking_date", "departure_date")
    rows = allocate(tickets.join(legs, "ticket_id", "left"), AMOUNTS, "ticket_id", "segment_id")
    per_ticket = F.count("segment_id").over(Window.partitionBy("ticket_id"))
    return rows.withColumn("segments_per_ticket", per_ticket).join(bookings.join(per_booking, "booking_id"), "booking_id").select(
        surrogate_key("ticket_id", "segment_id").alias("dw_booking_id"), "booking_id", "passenger_id", "ticket_id", "segment_id",
        "booking_date", "departure_date", "departure_city", "arrival_city", "airline", "fare_class", *AMOUNTS, "currency",
        "pax_per_booking", "tickets_per_booking", "segments_per_ticket", days.alias("booking_to_departure_days"),
        F.when(days.isNull(), "Unknown").otherwise(derive.booking_window_category(days)).alias("booking_window_category"))


def revenue_by_route(fact: DataFrame) -> DataFrame:
    """Sums of the shares and distinct tickets per route and currency; tickets without legs are under two NULL cities."""
    total = lambda a: F.coalesce(F.sum(a), F.lit(0)).cast("decimal(38,3)").alias(a)
    return fact.groupBy("departure_city", "arrival_city", "currency").agg(
        F.count_distinct("ticket_id").alias("ticket_count"), *map(total, AMOUNTS))


# ---- jobs -----------------------------------------------------------------------------


def ticket_segment_fact(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN, target: str | None = None) -> DataFrame:
    """The fact with one row per ticket and leg, stored at ``target`` (default: a new folder under the storage root)."""
    fact, path = ticket_leg_rows(spark, data_dir, run), target or fresh_location(spark, "ticket_segment_fact")
    write_table(fact, path)
    return read_table(spark, path, fact.schema)


def route_revenue(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Ticket revenue per route and currency, every ticket counted once."""
    return revenue_by_route(ticket_leg_rows(spark, data_dir, run))


# ---- independent SQL (DuckDB) that tests compare with


def _share_sql(amount: str) -> str:
    units = f"CAST({amount} * 1000 AS BIGINT)"
    return f"CAST(({units} // parts + CASE WHEN place <= abs({units} % parts) THEN sign({units}) ELSE 0 END) / 1000.0 AS DECIMAL(18,3)) AS {amount}"


TICKET_SEGMENT_FACT_SQL = (
    CURRENT_SQL + ", rows AS (SELECT tk.*, bk.passenger_id, bk.booking_date, legs.segment_id, legs.departure_date, legs.departure_city, legs.arrival_city, legs.airline, "
    "row_number() OVER (PARTITION BY tk.ticket_id ORDER BY legs.segment_id) AS place, count(*) OVER (PARTITION BY tk.ticket_id) AS parts, "
    "datediff('day', bk.booking_date, legs.departure_date) AS days FROM tk JOIN bk ON tk.booking_id = bk.booking_id LEFT JOIN legs ON tk.ticket_id = legs.ticket_id) "
    "SELECT md5(ticket_id || '-' || coalesce(segment_id, '_dbt_utils_surrogate_key_null_')) AS dw_booking_id, booking_id, passenger_id, ticket_id, segment_id, booking_date, "
    f"departure_date, departure_city, arrival_city, airline, fare_class, {', '.join(map(_share_sql, AMOUNTS))}, currency, "
    "(SELECT count(DISTINCT tp.passenger_id) FROM tp JOIN tk ON tp.ticket_id = tk.ticket_id WHERE tk.booking_id = rows.booking_id) AS pax_per_booking, "
    "(SELECT count(*) FROM tk WHERE tk.booking_id = rows.booking_id) AS tickets_per_booking, CASE WHEN segment_id IS NULL THEN 0 ELSE parts END AS segments_per_ticket, days, "
    "CASE WHEN days IS NULL THEN 'Unknown' WHEN days <= 1 THEN 'Last Minute' WHEN days <= 7 THEN 'Short Notice' WHEN days <= 30 THEN 'Standard' ELSE 'Advance' END FROM rows")
ROUTE_REVENUE_SQL = (
    "SELECT departure_city, arrival_city, currency, count(DISTINCT ticket_id) AS ticket_count, "
    + ", ".join(f"coalesce(sum({a}), 0) AS {a}" for a in AMOUNTS) + f" FROM ({TICKET_SEGMENT_FACT_SQL}) GROUP BY ALL")
