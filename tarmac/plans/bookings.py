"""Booking change log: incremental cutoffs and current booking state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.config import DEFAULT_RUN, SYNC_LOOKBACK_MINUTES, RunContext
from tarmac.operators.changes import (
    DELETED,
    SYNCED,
    changed_since,
    current_per_key,
    latest_live_per_key,
    sync_cutoff,
)
from tarmac.plans.staging import STAGED_TABLE_SQL, stage_booking

# Default cutoff of the changed-rows selection.
DEFAULT_CHANGE_CUTOFF = dt.datetime(2025, 12, 1)


def latest_bookings(staged_booking: DataFrame) -> DataFrame:
    """Newest live version per booking (deletes dropped first, as the fact does)."""
    return latest_live_per_key(staged_booking, ["booking_id"])


def latest_booking_state(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Latest live version of each booking; a booking whose newest row is a
    delete falls back to its newest live row."""
    return latest_bookings(stage_booking(spark, data_dir, run))


def current_bookings(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Current booking state where a delete wins: newest row first, then dropped if deleted."""
    return current_per_key(stage_booking(spark, data_dir, run), ["booking_id"])


def bookings_changed_since(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CHANGE_CUTOFF,
                           run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Booking change rows captured after ``cutoff`` (deleted rows and repeats kept)."""
    rows = changed_since(stage_booking(spark, data_dir, run), cutoff)
    return rows.select("booking_id", "booking_status", DELETED, SYNCED)


def booking_sync_cutoff(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Newest booking capture time (load time for NULL) minus the lookback."""
    return sync_cutoff(stage_booking(spark, data_dir, run), SYNC_LOOKBACK_MINUTES)


# ---- independent SQL (DuckDB) that tests compare with -------------------------------------------------------------

def _newest_booking_sql(where: str, keep: str) -> str:
    cols = ["booking_id", "passenger_id", "booking_date", "booking_status", "total_amount", "currency",
            "booking_channel", "created_at", "_fivetran_deleted", "_fivetran_synced", "_dbt_loaded_at"]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY "
            f"coalesce(_fivetran_synced, _dbt_loaded_at) DESC, {ties}) AS rn "
            f"FROM ({STAGED_TABLE_SQL['booking']}) {where}) WHERE rn = 1 {keep}")


LATEST_BOOKING_STATE_SQL = _newest_booking_sql("WHERE NOT _fivetran_deleted", "")
CURRENT_BOOKINGS_SQL = _newest_booking_sql("", "AND NOT _fivetran_deleted")
BOOKING_SYNC_CUTOFF_SQL = (
    "SELECT max(coalesce(_fivetran_synced, TIMESTAMP '2026-07-01 00:00:00')) - INTERVAL 30 MINUTE AS last_source_sync "
    "FROM booking")
BOOKINGS_CHANGED_SINCE_SQL = (
    "SELECT booking_id, booking_status, _fivetran_deleted, _fivetran_synced FROM booking "
    "WHERE coalesce(_fivetran_synced, TIMESTAMP '2026-07-01 00:00:00') > TIMESTAMP '2025-12-01 00:00:00'")
