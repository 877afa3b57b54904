"""Small invented bookings with results worked out by hand, and runs that stop half-way."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac.config import RunContext
from tarmac.functions.keys import null_key
from tarmac.functions.parsing import lenient_time_of_day
from tarmac.operators.history import replay_runs, snapshot_run
from tarmac.plans.fact import FactInputs, build_fact
from tarmac.plans.routes import curate_routes, route_dimension
from tarmac.plans.staging import staged
from tarmac.session import fresh_location
from tarmac.sources import sinks
from tarmac.sources.raw import RAW_TABLES

RUN = RunContext(dt.datetime(2026, 7, 1))
LANDED = dt.datetime(2025, 1, 1)


@pytest.fixture()
def tiny(spark, small_dir, tmp_path):
    """Booking b1 with one ticket over two legs, b2 without a ticket."""
    rows = {
        "booking": [dict(booking_id="b1", customer_id="p1", booking_date="2025-01-10", booking_status="confirmed"),
                    dict(booking_id="b2", customer_id="p1", booking_date="2025-01-11")],
        "ticket": [dict(ticket_id="t1", booking_id="b1", total_price=100.0)],
        "segment": [dict(segment_id="s1", booking_id="b1", departure_city="Paris", arrival_city="Tokyo",
                         departure_date="2025-01-12", duration_minutes=700),
                    dict(segment_id="s2", booking_id="b1", departure_city="Tokyo", arrival_city="Paris",
                         departure_date="2025-06-20", duration_minutes=720)],
        "ticket_segment": [dict(ticket_id="t1", segment_id="s1"), dict(ticket_id="t1", segment_id="s2")],
        "ticket_passenger": [dict(ticket_id="t1", passenger_id="p1", is_primary=True)],
        "passenger": [],
    }
    for table in RAW_TABLES:
        schema = spark.read.parquet(f"{small_dir}/{table}.parquet").schema
        full = [{"_fivetran_deleted": False, "_fivetran_synced": LANDED, **r} for r in rows[table]]
        spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in full], schema).write.parquet(
            f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_fact_rows_by_hand(spark, tiny):
    got = {r.segment_id: r for r in build_fact(FactInputs.read(spark, tiny, RUN), RUN).collect()}
    assert set(got) == {"s1", "s2", None}
    first, second, without = got["s1"], got["s2"], got[None]
    assert (first.booking_to_departure_days, first.booking_window_category) == (2, "Short Notice")
    assert (second.booking_to_departure_days, second.booking_window_category) == (161, "Advance")
    assert (first.pax_per_booking, first.tickets_per_booking, first.segments_per_ticket) == (1, 1, 2)
    assert first.total_price == Decimal("100.000") and first.is_primary and not first.has_special_requests
    assert without.booking_id == "b2" and without.dw_booking_id == null_key(2) and without.tickets_per_booking == 0


def test_route_dimension_by_hand(spark, tiny):
    legs = staged(spark, tiny, "segment", RUN)
    got = {r.departure_city: r for r in route_dimension(curate_routes(legs, RUN)).collect()}
    paris, tokyo = got["Paris"], got["Tokyo"]
    assert (paris.route_code, paris.route_type, paris.distance_category) == ("Paris-Tokyo", "International", "Long Haul")
    assert (paris.departure_region, paris.arrival_region) == ("Europe", "Asia")
    assert (paris.winter_flight_count, paris.summer_flight_count, paris.peak_season) == (1, 0, "Winter")
    assert (tokyo.winter_flight_count, tokyo.summer_flight_count, tokyo.peak_season) == (0, 1, "Summer")
    assert (paris.popularity_rank, tokyo.popularity_rank) == (1, 2) and paris.is_seasonal_route


def test_time_followed_by_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("08:05",), ("08:05\n",)], "t string").select(lenient_time_of_day(F.col("t")))
    assert [r[0] for r in rows.collect()] == ["08:05:00", None]


@pytest.mark.parametrize("stop", range(8))
def test_readers_see_all_of_a_stopped_partition_swap(spark, monkeypatch, stop):
    """Day 1 gets new rows, day 2 loses its rows, day 3 appears and day 4 stays, wherever the renames stop."""
    path, schema = fresh_location(spark, "swap"), "id int, day int"
    before = [(1, 1), (2, 2), (4, 4)]
    sinks.write_table(spark.createDataFrame(before, schema), path, "day")
    rename, done = sinks._Fs.rename, []

    def stopping(self, source, target):
        if len(done) == stop:
            raise KeyboardInterrupt
        done.append(target)
        rename(self, source, target)

    read = lambda: sorted(map(tuple, sinks.read_table(spark, path, spark.createDataFrame([], schema).schema).collect()))
    monkeypatch.setattr(sinks._Fs, "rename", stopping)
    swap = lambda rows, days: sinks.rewrite_partitions(spark.createDataFrame(rows, schema), path, "day", days)
    if stop < 6:
        with pytest.raises(KeyboardInterrupt):
            swap([(10, 1), (30, 3)], [1, 2, 3])
    else:
        swap([(10, 1), (30, 3)], [1, 2, 3])
    after = [(4, 4), (10, 1), (30, 3)]
    renamed = len(done)
    assert read() == (before if stop == 0 else after)
    assert len(done) == renamed
    monkeypatch.undo()
    swap([(40, 4)], [4])
    assert read() == ([(1, 1), (2, 2), (40, 4)] if stop == 0 else [(10, 1), (30, 3), (40, 4)])


def test_replaced_versions_stay_readable_until_they_expire(spark):
    path = fresh_location(spark, "versions")
    sinks.write_table(spark.range(3), path)
    early = sinks.read_table(spark, path)
    sinks.write_table(spark.range(5), path)
    assert (early.count(), sinks.read_table(spark, path).count()) == (3, 5)
    stranger = f"{path}/v00000001-not-ours"
    spark.range(1).write.parquet(stranger)
    assert len(sinks.expire_versions(spark, path)) == 1
    assert sinks.read_table(spark, path).count() == 5 and spark.read.parquet(stranger).count() == 1


def test_unchanged_source_adds_no_passenger_versions(spark):
    rows = [("a", "x", False, dt.datetime(2025, 1, 1)), ("a", "late", False, None), ("b", "y", False, None),
            ("c", "z", False, dt.datetime(2025, 2, 1))]
    source = spark.createDataFrame(rows, "id string, v string, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz")
    history = snapshot_run(None, source, "id", dt.datetime(2025, 3, 1)).checkpoint()
    for month in (4, 5):
        history = snapshot_run(history, source, "id", dt.datetime(2025, month, 1)).checkpoint()
        assert history.count() == 3
    changed = source.union(spark.createDataFrame([("b", "new", False, dt.datetime(2025, 5, 9))], source.schema))
    assert snapshot_run(history, changed, "id", dt.datetime(2025, 6, 1)).where("id = 'b'").count() == 2


def test_replay_ignores_rows_after_its_last_run(spark):
    rows = [("a", False, dt.datetime(2025, 1, 1), None), ("a", False, dt.datetime(2025, 9, 1), None)]
    source = spark.createDataFrame(
        rows, "id string, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz, _dbt_loaded_at timestamp_ntz")
    assert replay_runs(source, "id", [dt.datetime(2025, 2, 1)]).count() == 1
