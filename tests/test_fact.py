import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.operators.quality import accepted_values_violations, orphan_values, range_violations
from tarmac.plans.fact import FactInputs, build_fact
from tarmac.plans.quality import ACCEPTED_RANGES, ACCEPTED_VALUES

LOAD = dt.datetime(2026, 7, 1)
S = dt.datetime(2024, 1, 1)


def inputs(spark):
    b = spark.createDataFrame([
        ("B1", "P1", dt.date(2024, 1, 1), "confirmed", Decimal("10.000"), "EUR", "web", S, False, S, LOAD),
        ("B2", "P2", dt.date(2024, 1, 1), "confirmed", None, "EUR", "web", S, False, S, LOAD),
        ("B3", None, None, "pending", None, "EUR", "web", S, False, S, LOAD),
        ("B4", "P4", dt.date(2024, 1, 1), "pending", None, "EUR", "web", S, False, S, LOAD),
        ("B4", "P4", dt.date(2024, 1, 1), "cancelled", None, "EUR", "web", S, True, S + dt.timedelta(1), LOAD),
    ], "booking_id string, passenger_id string, booking_date date, booking_status string, total_amount decimal(18,3), "
       "currency string, booking_channel string, created_at timestamp_ntz, _fivetran_deleted boolean, "
       "_fivetran_synced timestamp_ntz, _dbt_loaded_at timestamp_ntz")
    t = spark.createDataFrame([("T1", "B1", "001", "Economy"), ("T2", "B2", "002", "economy")],
                              "ticket_id string, booking_id string, ticket_number string, fare_class string")
    t = t.select("*", *[F.lit(None).cast(c).alias(n) for n, c in [
        ("ticket_type", "string"), ("base_price", "decimal(18,3)"), ("taxes", "decimal(18,3)"),
        ("fees", "decimal(18,3)"), ("total_price", "decimal(18,3)"), ("currency", "string"),
        ("issue_date", "date"), ("is_refundable", "boolean"), ("is_changeable", "boolean")]])
    ts = spark.createDataFrame([("T1", "S1"), ("T1", "S2")], "ticket_id string, segment_id string").select(
        "*", F.lit(None).cast("string").alias("seat_number"), F.lit(None).cast("int").alias("boarding_group"),
        F.lit(None).cast("string").alias("checkin_status"))
    sg = spark.createDataFrame([("S1", "London", "Paris", dt.date(2024, 1, 2)), ("S2", "Paris", "Rome", dt.date(2024, 3, 1))],
                               "segment_id string, departure_city string, arrival_city string, departure_date date")
    sg = sg.select("*", *[F.lit(None).cast(c).alias(n) for n, c in [
        ("departure_time", "string"), ("arrival_date", "date"), ("arrival_time", "string"), ("airline", "string"),
        ("flight_number", "string"), ("aircraft", "string"), ("duration_minutes", "int")]])
    tp = spark.createDataFrame([("T1", "P1", True, "WCHR", 10), ("T1", "P9", False, None, 5)],
                               "ticket_id string, passenger_id string, is_primary boolean, special_requests string, miles_earned int")
    return FactInputs(b.where(~F.col("_fivetran_deleted")).dropDuplicates(["booking_id"]), t, ts, sg, tp)


def test_edge_cases_of_the_flattened_fact(spark):
    fact = build_fact(inputs(spark)).collect()
    by_booking = {}
    for r in fact:
        by_booking.setdefault(r.booking_id, []).append(r)
    # One ticket, two legs, two travellers: four rows, two keys; the booker counts once.
    b1 = by_booking["B1"]
    assert len(b1) == 4 and len({r.dw_booking_id for r in b1}) == 2
    assert {(r.pax_per_booking, r.tickets_per_booking, r.segments_per_ticket) for r in b1} == {(1, 1, 2)}
    assert sorted(r.booking_window_category for r in b1) == ["Advance", "Advance", "Last Minute", "Last Minute"]
    # A ticket without bridge rows: NULL ticket and leg ids, ticket number kept.
    (b2,) = by_booking["B2"]
    assert b2.ticket_id is None and b2.segment_id is None and b2.ticket_number == "002"
    assert (b2.tickets_per_booking, b2.segments_per_ticket) == (0, 0)
    # Bookings without tickets share the key of two NULLs; NULL lead time is Advance.
    (b3,) = by_booking["B3"]
    assert b3.dw_booking_id == b2.dw_booking_id and b3.pax_per_booking == 0
    assert b3.booking_window_category == "Advance" and b3.booking_to_departure_days is None
    assert by_booking["B4"][0].booking_status == "pending"


def test_planted_quality_faults_are_counted_exactly(spark):
    fact = build_fact(inputs(spark))
    values = sorted(tuple(r) for r in accepted_values_violations(fact, ACCEPTED_VALUES).collect())
    assert values == [("fare_class", "economy", 1)]
    ranges = sorted((r.booking_id, r.column_name, r.value) for r in range_violations(fact, ACCEPTED_RANGES, ["booking_id"]).collect())
    assert ranges == [("B2", "segments_per_ticket", 0), ("B2", "tickets_per_booking", 0),
                      ("B3", "pax_per_booking", 0), ("B3", "segments_per_ticket", 0), ("B3", "tickets_per_booking", 0),
                      ("B4", "segments_per_ticket", 0), ("B4", "tickets_per_booking", 0)]
    parents = spark.createDataFrame([("S1",)], "segment_id string")
    assert [tuple(r) for r in orphan_values(fact, "segment_id", parents, "segment_id").collect()] == [("S2", 2)]


def test_distinct_count_matches_a_window_count(spark):
    from tarmac.operators.counts import with_distinct_count
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", None), (None, "z"), (None, "w"), (None, "z")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = sorted((tuple(r) for r in with_distinct_count(df, "v", ["k"], "n").collect()), key=repr)
    assert got == sorted([("a", "x", 2), ("a", "x", 2), ("a", "y", 2), ("b", None, 0), (None, "z", 2),
                          (None, "w", 2), (None, "z", 2)], key=repr)


def test_null_spreading_left_join_equals_plain_left_join(spark):
    from tarmac.operators.joins import left_join_spreading_nulls
    # "T2" as a booking id collides with a ticket id once NULL keys are spread by booking.
    left = spark.createDataFrame([("B1", "T1"), ("B2", None), ("T2", None), ("B4", "T9"), ("B5", "T1")],
                                 "booking_id string, tk string")
    right = spark.createDataFrame([("T1", "S1"), ("T1", "S2"), (None, "S3"), ("T2", "S4")], "ticket_id string, seg string")
    got = left_join_spreading_nulls(left, right, "tk", "ticket_id", spread="booking_id")
    plain = left.join(right, left.tk == right.ticket_id, "left")
    assert got.columns == plain.columns
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
    assert got.count() == 7
