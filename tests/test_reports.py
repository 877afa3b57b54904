"""Journeys, shares, volumes and published views with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.plans import quality
from tarmac.plans.current import tickets_of_bookings
from tarmac.plans.fact import curated_fact
from tarmac.plans.journeys import journeys_of
from tarmac.plans.profiling import volume_anomalies
from tarmac.plans.revenue import AMOUNTS, route_revenue, share
from tarmac.sources.sinks import write_table
from tests.test_plans import plan_text


def test_journeys_by_hand(spark):
    day = lambda d: d and dt.date(2025, 1, d)
    legs = [
        ("out and back", 1, "a", "Rome", "Oslo", 1), ("out and back", 2, "b", "Oslo", "Rome", 1),
        ("connection", 2, "d", "Oslo", "Lima", 2), ("connection", 1, "c", "Rome", "Oslo", 1), ("connection", 3, "e", "Lima", "Cusco", 3),
        ("late", 1, "f", "Rome", "Oslo", 1), ("late", 2, "g", "Oslo", "Lima", 3),
        # Only the first city ends a journey, so a loop over a later one goes on.
        ("loop", 1, "h", "Rome", "Oslo", 1), ("loop", 2, "i", "Oslo", "Lima", 1), ("loop", 3, "j", "Lima", "Oslo", 2), ("loop", 4, "k", "Oslo", "Rome", 2),
        ("nulls", None, "m", "Oslo", None, 1), ("nulls", 1, "l", "Rome", "Oslo", None), ("nulls", None, "n", None, "Lima", 1),
        (None, 1, "o", "Rome", "Oslo", 1)]
    schema = "booking_id string, segment_number int, segment_id string, departure_city string, arrival_city string, departure_date date"
    got = journeys_of(spark.createDataFrame([(*x[:5], day(x[5])) for x in legs], schema)).collect()
    assert sorted(((r.booking_id, r.journey_number), r.origin_city, r.destination_city, r.via_cities, r.leg_count, r.departure_date) for r in got) == [
        (("connection", 1), "Rome", "Cusco", ["Oslo", "Lima"], 3, day(1)),
        (("late", 1), "Rome", "Oslo", [], 1, day(1)), (("late", 2), "Oslo", "Lima", [], 1, day(3)),
        (("loop", 1), "Rome", "Oslo", ["Oslo", "Lima"], 3, day(1)), (("loop", 2), "Oslo", "Rome", [], 1, day(2)),
        (("nulls", 1), "Rome", "Oslo", [], 1, None), (("nulls", 2), "Oslo", None, [], 1, day(1)), (("nulls", 3), None, "Lima", [], 1, day(1)),
        (("out and back", 1), "Rome", "Oslo", [], 1, day(1)), (("out and back", 2), "Oslo", "Rome", [], 1, day(1))]


def test_shares_add_up(spark):
    rows = spark.createDataFrame([(a and Decimal(a), n) for a in ("100.000", "-0.005", "0.002", "999999999999999.999", None) for n in (1, 3, 7)], "amount decimal(18,3), parts int")
    parts = rows.withColumn("place", F.explode(F.sequence(F.lit(1), "parts"))).withColumn("share", share(F.col("amount"), F.col("place"), F.col("parts")))
    for r in parts.groupBy("amount", "parts").agg(F.sum("share").alias("total"), F.max("share").alias("most"), F.min("share").alias("least")).collect():
        assert r.total == r.amount and (r.amount is None or r.most - r.least <= Decimal("0.001"))
    assert [r.share for r in parts.where("amount < 0 and parts = 3").orderBy("place").collect()] == [Decimal("-0.002"), Decimal("-0.002"), Decimal("-0.001")]


def test_revenue_counts_every_ticket_once(spark, small_dir):
    by_route = route_revenue(spark, small_dir).groupBy("currency").agg(*(F.sum(a).alias(a) for a in AMOUNTS)).collect()
    by_ticket = tickets_of_bookings(spark, small_dir).groupBy("currency").agg(*(F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in AMOUNTS)).collect()
    assert sorted(map(tuple, by_route), key=str) == sorted(map(tuple, by_ticket), key=str)


def test_silent_days_and_flat_weeks(spark):
    counts = [2] * 14 + [2, 3, 0, 0, 2]
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=k),) for k, n in enumerate(counts) for _ in range(n)]
    rows = spark.createDataFrame([*days, (None,)], "capture_date date").withColumn("table_name", F.lit("t"))
    got = volume_anomalies(rows).orderBy("capture_date").collect()
    assert [r.row_count for r in got] == counts
    assert [r.is_anomaly for r in got] == [None] * 14 + [False, True, True, True, False]


def test_quality_tests_build_the_fact_once(spark, small_dir):
    """The traveller bridge is read by nothing but the build of the fact."""
    scans = lambda df: sum("ticket_passenger.parquet" in line and "Scan" in line for line in plan_text(df).splitlines())
    assert scans(quality.fact_contract_check(spark, small_dir)) == 1
    for stored in (quality.quality_report(spark, small_dir), quality.fact_orphan_keys(spark, small_dir)):
        assert scans(stored) == 0 and "Expand" not in plan_text(stored)


def test_faulty_fact_rows_are_held_back_with_reasons(spark, data_root):
    verdicts = quality.fact_quarantine_release(spark, f"{data_root}/odd").cache()
    named = dict(verdicts.select(F.explode("failed_tests").alias("t")).groupBy("t").count().collect())
    for r in quality.quality_report(spark, f"{data_root}/odd").collect():
        if not r.test_name.startswith("accepted_values"):
            assert named.get(r.test_name, 0) == r.failures
    released, held = spark.table("mart.fct_booking_released"), spark.table("quarantine.fct_booking")
    assert released.count() == verdicts.where("is_published").count() > 0 and held.where("size(failed_tests) = 0").count() == 0
    assert released.count() + held.count() == verdicts.count() == curated_fact(spark, f"{data_root}/odd").count()
