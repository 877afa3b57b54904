"""Streaming merges give the same table for any batch order, split or replay."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.operators.history import history_from_changes
from tarmac.plans.bookings import current_bookings
from tarmac.plans.staging import stage_booking, stage_passenger
from tarmac.session import fresh_location
from tarmac.streaming.bookings import booking_log, current_state, upsert_batch
from tarmac.streaming.passengers import add_batch, passenger_log, streamed_history


def split(df, parts):
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def test_booking_upsert_any_order_and_replay(spark, small_dir):
    staged = stage_booking(spark, small_dir)
    expected = current_bookings(spark, small_dir).drop("_dbt_loaded_at")
    for order in ([0, 1, 2], [2, 0, 1]):
        table = booking_log(spark, fresh_location(spark, "test-upsert"), staged.schema)
        batches = split(staged, 3)
        for i in order:
            upsert_batch(batches[i], table)
            if i == 0:
                table.compact()
        upsert_batch(batches[order[0]], table)  # a replayed batch
        got = current_state(table)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_live_row_never_revives_a_deleted_booking(spark):
    schema = ("booking_id string, passenger_id string, booking_date date, booking_status string, "
              "total_amount decimal(18,3), currency string, booking_channel string, created_at timestamp_ntz, "
              "_fivetran_deleted boolean, _fivetran_synced timestamp_ntz, _dbt_loaded_at timestamp_ntz")
    t0, load = dt.datetime(2024, 1, 1), dt.datetime(2026, 7, 1)
    row = ("B1", "P1", dt.date(2024, 1, 1), "confirmed", Decimal("1.000"), "EUR", "web", t0)
    table = booking_log(spark, fresh_location(spark, "test-tombstone"), spark.createDataFrame([], schema).schema)
    upsert_batch(spark.createDataFrame([row + (True, t0 + dt.timedelta(days=2), load)], schema), table)
    upsert_batch(spark.createDataFrame([row + (False, t0 + dt.timedelta(days=1), load)], schema), table)
    assert current_state(table).count() == 0
    assert table.read().count() == 1


def test_passenger_history_from_batches_matches_batch_history(spark, small_dir):
    staged = stage_passenger(spark, small_dir)
    log = passenger_log(spark, fresh_location(spark, "test-phist"), staged.schema)
    batches = split(staged, 3)
    for i in [1, 2, 0, 2]:
        add_batch(batches[i], log)
    log.compact()
    cols = [c for c in streamed_history(log).columns if c != "_dbt_loaded_at"]
    got = streamed_history(log).select(cols)
    expected = history_from_changes(staged, "passenger_id").select(cols)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_batch_writes_only_its_own_rows(spark):
    log = booking_log(spark, fresh_location(spark, "test-append"), spark.createDataFrame(
        [], "booking_id string, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz, _dbt_loaded_at timestamp_ntz").schema)
    rows = lambda ids, day: spark.createDataFrame([(f"B{i}", False, dt.datetime(2024, 1, day), None) for i in ids], log.schema)
    upsert_batch(rows(range(500), 1), log)
    upsert_batch(rows([7], 2), log)
    written = [spark.read.parquet(f"{log.path}/{f}").count() for f in log._folders()]
    assert written == [500, 1] and log.read().count() == 500
    log.compact()
    log.compact()
    upsert_batch(rows([7, 900], 3), log)
    assert [spark.read.parquet(f"{log.path}/{f}").count() for f in log._folders()] == [500, 2]
    assert log.read().where("_fivetran_synced = '2024-01-03'").count() == 2
