import datetime as dt

from pyspark.sql import functions as F
from tarmac.plans import routes
from tarmac.plans.fact import curated_fact
from tarmac.plans.quality import contract_check_of
from tarmac.session import fresh_location
from tarmac.sources.raw import read_raw
from tarmac.streaming.routes import read_route_traffic, run_route_traffic


import pytest


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_route_counts_within_five_percent(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    approx = routes.route_distinct_counts_approx(spark, data_dir)
    exact = routes.route_traffic_counts(spark, data_dir)
    j = approx.join(exact, [exact.departure_city.eqNullSafe(approx.departure_city),
                            exact.arrival_city.eqNullSafe(approx.arrival_city)], "full")
    assert j.count() == exact.count() == approx.count()
    bad = j.where((F.abs(F.col("approx_segment_count") - F.col("segment_count")) > F.col("segment_count") * 0.05) |
                  (F.abs(F.col("approx_booking_count") - F.col("total_booking_count")) > F.col("total_booking_count") * 0.05))
    assert bad.count() == 0


def test_contract_check_flags_a_wrong_type(spark, small_dir):
    fact = curated_fact(spark, small_dir).withColumn("duration_minutes", F.col("duration_minutes").cast("long"))
    rows = {(r.rule, r.column_name): r for r in contract_check_of(spark, fact).collect()}
    assert not rows[("type", "duration_minutes")].passed and rows[("type", "fare_class")].passed
    assert rows[("not_null", "ticket_id")].failing_rows == fact.where("ticket_id is null").count()


def test_route_stream_restarts_without_double_counting(spark, small_dir):
    raw = read_raw(spark, small_dir, "segment")
    landing, target, checkpoint = (fresh_location(spark, n) for n in ("t-land", "t-routes", "t-ckpt"))
    half = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(2))
    for part in (1, 0):
        raw.where(half == part).write.mode("append").parquet(landing)
        run_route_traffic(spark, landing, raw.schema, target, checkpoint)
    run_route_traffic(spark, landing, raw.schema, target, checkpoint)  # a restart with nothing new
    got = read_route_traffic(spark, target)
    exact = routes.route_traffic_counts(spark, small_dir).select(got.columns)
    assert got.exceptAll(exact).count() == 0 and exact.exceptAll(got).count() == 0
