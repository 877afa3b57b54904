import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import history as hist
from tarmac.plans import passengers
from tarmac.plans.staging import stage_passenger

SCHEMA = "passenger_id string, email string, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz, _dbt_loaded_at timestamp_ntz"
D = dt.datetime
LOAD = D(2026, 7, 1)


def test_snapshot_transitions(spark):
    first = spark.createDataFrame([("A", "a@x", False, D(2024, 1, 1), LOAD), ("B", "b@x", False, D(2024, 1, 1), LOAD)], SCHEMA)
    h1 = hist.snapshot_run(None, first, "passenger_id", D(2024, 1, 10))
    # A: newer sync, equal values -> new version; B: vanishes -> closed at run time.
    second = spark.createDataFrame([("A", "a@x", False, D(2024, 1, 5), LOAD)], SCHEMA)
    h2 = hist.snapshot_run(h1, second, "passenger_id", D(2024, 1, 20))
    rows = sorted((r.passenger_id, r._dbt_valid_from, r._dbt_valid_to) for r in h2.collect())
    assert rows == [("A", D(2024, 1, 1), D(2024, 1, 5)), ("A", D(2024, 1, 5), D(9999, 12, 31, 23, 59, 59)),
                    ("B", D(2024, 1, 1), D(2024, 1, 20))]
    # B returns with its old row: reopened no earlier than its last close, so no overlap.
    third = spark.createDataFrame([("A", "new@x", False, D(2024, 1, 5), LOAD), ("B", "b@x", False, D(2024, 1, 1), LOAD)], SCHEMA)
    h3 = hist.snapshot_run(h2, third, "passenger_id", D(2024, 1, 30))
    b = sorted((r._dbt_valid_from, r._dbt_valid_to) for r in h3.where("passenger_id = 'B'").collect())
    assert b == [(D(2024, 1, 1), D(2024, 1, 20)), (D(2024, 1, 20), D(9999, 12, 31, 23, 59, 59))]
    # Equal sync with new values: no change for A.
    assert h3.where("passenger_id = 'A'").count() == 2
    assert hist.history_violations(h3, "passenger_id").count() == 0


def test_replay_equals_run_by_run_snapshots(spark, small_dir):
    staged = stage_passenger(spark, small_dir)
    runs = passengers.monthly_runs(dt.datetime(2023, 2, 1), dt.datetime(2026, 7, 1))[::6] + [dt.datetime(2026, 7, 1)]
    runs = sorted(set(runs))
    replayed = hist.replay_runs(staged, "passenger_id", runs)
    history = None
    for r in runs:
        visible = staged.where(F.col("_fivetran_synced") <= F.lit(r))
        history = hist.snapshot_run(history, visible, "passenger_id", r, null_updated_as_run=False).checkpoint()
    cols = [c for c in replayed.columns if c != "_dbt_loaded_at"]
    assert replayed.select(cols).exceptAll(history.select(cols)).count() == 0
    assert history.select(cols).exceptAll(replayed.select(cols)).count() == 0
    assert hist.history_violations(replayed, "passenger_id").count() == 0


def test_history_from_changes_orders_by_capture_time(spark):
    rows = [("A", "1", False, D(2024, 1, 3), LOAD), ("A", "2", False, D(2024, 1, 1), LOAD),
            ("A", "3", True, D(2024, 1, 2), LOAD), ("A", "x", None, D(2024, 1, 4), LOAD), ("A", "y", False, None, LOAD)]
    h = hist.history_from_changes(spark.createDataFrame(rows, SCHEMA), "passenger_id")
    got = sorted((r.email, r._dbt_valid_from, r._dbt_valid_to) for r in h.collect())
    assert got == [("1", D(2024, 1, 3), D(9999, 12, 31, 23, 59, 59)), ("2", D(2024, 1, 1), D(2024, 1, 2))]


def test_closures_and_checks_flag_broken_history(spark):
    open_end = D(9999, 12, 31, 23, 59, 59)
    rows = [("A", D(2024, 1, 1), D(2024, 2, 1)), ("A", D(2024, 1, 15), open_end), ("A", D(2024, 3, 1), open_end),
            ("B", D(2024, 1, 1), D(2024, 1, 1)), ("C", D(2024, 1, 1), D(2024, 2, 1)), ("C", D(2024, 3, 1), open_end)]
    h = spark.createDataFrame(rows, "passenger_id string, _dbt_valid_from timestamp_ntz, _dbt_valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in hist.history_violations(h, "passenger_id").collect())
    assert got == [("A", "overlap", 3), ("A", "several_open", 2), ("B", "empty_interval", 1)]
    closed = sorted(tuple(r) for r in hist.closed_by_absence(h, "passenger_id").collect())
    assert ("C", D(2024, 1, 1), D(2024, 2, 1), True) in closed


def test_version_metrics_brute_force(spark, small_dir):
    from tarmac.plans.bookings import latest_booking_state
    versions = passengers.passenger_history(spark, small_dir).select("passenger_id", "_dbt_valid_from", "_dbt_valid_to")
    books = latest_booking_state(spark, small_dir)
    got = passengers.version_metrics(versions, books)
    b = books.select("passenger_id", "booking_id", "booking_date", "total_amount")
    cond = (versions.passenger_id == b.passenger_id) & (b.booking_date.cast("timestamp_ntz") < versions._dbt_valid_to)
    brute = versions.join(b, cond, "left").groupBy(versions.passenger_id, "_dbt_valid_from", "_dbt_valid_to").agg(
        F.count_distinct("booking_id").alias("total_bookings"), F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,3)").alias("lifetime_value"),
        (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("avg_booking_value"))
    cols = ["passenger_id", "_dbt_valid_from", "_dbt_valid_to", "total_bookings", "first_booking_date",
            "last_booking_date", "lifetime_value"]
    assert got.select(cols).exceptAll(brute.select(cols)).count() == 0
    assert brute.select(cols).exceptAll(got.select(cols)).count() == 0
