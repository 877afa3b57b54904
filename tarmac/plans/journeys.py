"""Travel: journeys from origin to destination, connections that can't be flown, and trips per traveller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.plans.current import CURRENT_SQL, current_rows, ticket_legs, tickets_of_bookings

_JOURNEY = ("struct<origin_city: string, destination_city: string, via_cities: array<string>, leg_count: long, departure_date: date, "
            "last_departure_date: date>")


def _begun(leg: Column) -> Column:
    return F.struct(leg.departure_city, leg.arrival_city, F.array(), F.lit(1), leg.departure_date, leg.departure_date).cast(_JOURNEY)


def _continued(journey: Column, leg: Column) -> Column:
    via = F.concat(journey.via_cities, F.array(journey.destination_city))
    return F.struct(journey.origin_city, leg.arrival_city, via, journey.leg_count + 1, journey.departure_date, leg.departure_date).cast(_JOURNEY)


def _goes_on(journey: Column, leg: Column) -> Column:
    """Whether a leg continues a journey; not if a value compared is NULL."""
    wait = F.datediff(leg.departure_date, journey.last_departure_date)
    return F.coalesce((leg.departure_city == journey.destination_city) & wait.between(0, 1) & (leg.arrival_city != journey.origin_city), F.lit(False))


def journeys_of(legs: DataFrame) -> DataFrame:
    """One row per journey of each booking, numbered from 1 in travel order.

    Legs are ordered by segment_number (NULL last), then segment_id. A leg goes on from the one before if it leaves from where that
    arrived, on the day that departed or the next, and doesn't return to the journey's first city. That city is known
    only once all earlier legs are placed, so a booking's legs, which are few, are folded in order.
    """
    leg = F.struct(F.col("segment_number").isNull().alias("unnumbered"), "segment_number", "segment_id", "departure_city", "arrival_city", "departure_date")
    ordered = legs.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.array_sort(F.collect_list(leg)).alias("legs"))

    def add(journeys: Column, leg: Column) -> Column:
        last = F.element_at(journeys, -1)
        return F.when(_goes_on(last, leg), F.concat(F.slice(journeys, 1, F.size(journeys) - 1), F.array(_continued(last, leg)))).otherwise(
            F.concat(journeys, F.array(_begun(leg))))

    first, rest = F.col("legs")[0], F.slice("legs", 2, F.size("legs"))
    journeys = F.aggregate(rest, F.array(_begun(first)), add)
    return ordered.select("booking_id", F.posexplode(journeys).alias("place", "journey")).select(
        "booking_id", (F.col("place") + 1).cast("long").alias("journey_number"), "journey.origin_city", "journey.destination_city",
        "journey.via_cities", "journey.leg_count", "journey.departure_date")


def missed_connections(legs: DataFrame, tickets: DataFrame, bridge: DataFrame, travellers: DataFrame) -> DataFrame:
    """Connections whose next leg leaves before the last one arrives, with the travellers who hold both legs.

    All inputs are current rows; `tickets` has booking_id and ticket_id. Both times are local to the city of the connection.
    """
    order = Window.partitionBy("booking_id").orderBy(F.col("segment_number").asc_nulls_last(), "segment_id")
    following = F.lead(F.struct("segment_id", "departure_city", "departure_date", "departure_time")).over(order)
    at = lambda date, time: F.concat_ws(" ", date.cast("string"), time).cast("timestamp_ntz")
    known = F.concat("arrival_date", "arrival_time", "next.departure_date", "next.departure_time").isNotNull()
    late = (
        legs.where(F.col("booking_id").isNotNull()).withColumn("next", following).where((F.col("next.departure_city") == F.col("arrival_city")) & known)
        .select("booking_id", "segment_id", F.col("next.segment_id").alias("next_segment_id"), at(F.col("arrival_date"), F.col("arrival_time")).alias("arrives_at"),
                at(F.col("next.departure_date"), F.col("next.departure_time")).alias("departs_at")).where("departs_at < arrives_at")
    )
    # Few connections are broken, so the tickets and travellers are looked up from them.
    holds = lambda leg: bridge.select("ticket_id", F.col("segment_id").alias(leg))
    people = (
        late.select("booking_id", "segment_id", "next_segment_id").join(tickets.select("booking_id", "ticket_id"), "booking_id")
        .join(holds("segment_id"), ["ticket_id", "segment_id"], "left_semi").join(holds("next_segment_id"), ["ticket_id", "next_segment_id"], "left_semi")
        .join(travellers.select("ticket_id", "passenger_id"), "ticket_id").groupBy("segment_id").agg(F.array_sort(F.collect_set("passenger_id")).alias("passenger_ids"))
    )
    return late.join(people, "segment_id", "left").select(
        "booking_id", "segment_id", "next_segment_id", "arrives_at", "departs_at", F.coalesce("passenger_ids", F.array().cast("array<string>")).alias("passenger_ids"))


def trip_metrics(tickets: DataFrame, legs: DataFrame, travellers: DataFrame) -> DataFrame:
    """Bookings, tickets, legs, dates and miles per person who travels.

    A leg held on two tickets counts once, miles once per ticket. Each person's legs are made distinct before they
    are counted, so a frequent traveller's rows are spread over many tasks until then.
    """
    trips = travellers.where(F.col("passenger_id").isNotNull()).select("ticket_id", "passenger_id", "miles_earned").join(tickets.select("ticket_id", "booking_id"), "ticket_id")
    per_booking = trips.groupBy("passenger_id", "booking_id").agg(F.count("*").alias("tickets"), F.sum("miles_earned").alias("miles"))
    totals = per_booking.groupBy("passenger_id").agg(
        F.count("*").alias("total_bookings"), F.sum("tickets").alias("total_tickets"), F.coalesce(F.sum("miles"), F.lit(0)).alias("miles_earned"))
    flown = trips.select("ticket_id", "passenger_id").join(legs.select("ticket_id", "segment_id", "departure_date"), "ticket_id").select(
        "passenger_id", "segment_id", "departure_date").distinct().groupBy("passenger_id").agg(
        F.count("*").alias("total_segments"), F.min("departure_date").alias("first_departure_date"), F.max("departure_date").alias("last_departure_date"))
    return totals.join(flown, "passenger_id", "left").select(
        "passenger_id", "total_bookings", "total_tickets", F.coalesce("total_segments", F.lit(0)).alias("total_segments"),
        "first_departure_date", "last_departure_date", "miles_earned")


# ---- jobs -----------------------------------------------------------------------------


def booking_journeys(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Journeys of all bookings, from true origin to final destination."""
    return journeys_of(current_rows(spark, data_dir, "segment", run))


def broken_connections(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Connections of current bookings that can't be flown, and whom to rebook."""
    legs = current_rows(spark, data_dir, "segment", run).join(current_rows(spark, data_dir, "booking", run).select("booking_id"), "booking_id", "left_semi")
    return missed_connections(legs, current_rows(spark, data_dir, "ticket", run), current_rows(spark, data_dir, "ticket_segment", run),
                              current_rows(spark, data_dir, "ticket_passenger", run))


def traveller_trip_metrics(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Trips and miles per person who actually travels, whoever booked."""
    return trip_metrics(tickets_of_bookings(spark, data_dir, run), ticket_legs(spark, data_dir, run), current_rows(spark, data_dir, "ticket_passenger", run))


# ---- independent SQL (DuckDB) that tests compare with

TRAVELLER_TRIP_METRICS_SQL = (
    CURRENT_SQL + ", t AS (SELECT tp.passenger_id, tk.ticket_id, tk.booking_id, tp.miles_earned FROM tp JOIN tk ON tp.ticket_id = tk.ticket_id "
    "WHERE tp.passenger_id IS NOT NULL AND tk.booking_id IN (SELECT booking_id FROM bk)) "
    "SELECT passenger_id, count(DISTINCT booking_id), count(DISTINCT ticket_id), (SELECT count(DISTINCT segment_id) FROM legs JOIN t x USING (ticket_id) WHERE x.passenger_id = t.passenger_id), "
    "(SELECT min(departure_date) FROM legs JOIN t x USING (ticket_id) WHERE x.passenger_id = t.passenger_id), "
    "(SELECT max(departure_date) FROM legs JOIN t x USING (ticket_id) WHERE x.passenger_id = t.passenger_id), coalesce(sum(miles_earned), 0) FROM t GROUP BY passenger_id")
BROKEN_CONNECTIONS_SQL = (
    CURRENT_SQL + ", o AS (SELECT *, lead(struct_pack(s := segment_id, c := departure_city, d := departure_date, t := departure_time)) OVER "
    "(PARTITION BY booking_id ORDER BY segment_number NULLS LAST, segment_id) AS n FROM sg WHERE booking_id IN (SELECT booking_id FROM bk)), "
    "c AS (SELECT booking_id, segment_id, n.s AS next_id, CAST(arrival_date || ' ' || arrival_time AS TIMESTAMP) AS a, CAST(n.d || ' ' || n.t AS TIMESTAMP) AS l FROM o WHERE n.c = arrival_city) "
    "SELECT booking_id, segment_id, next_id, a, l, coalesce((SELECT list_sort(list(DISTINCT tp.passenger_id)) FROM tp JOIN tk ON tp.ticket_id = tk.ticket_id "
    "JOIN ts x ON x.ticket_id = tk.ticket_id JOIN ts y ON y.ticket_id = tk.ticket_id WHERE tk.booking_id = c.booking_id AND x.segment_id = c.segment_id "
    "AND y.segment_id = c.next_id AND tp.passenger_id IS NOT NULL), []) FROM c WHERE l < a")
