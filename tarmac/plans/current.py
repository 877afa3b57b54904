"""Current rows of the five booking tables: the newest version of each key, unless that is a delete.

Jobs that add up money, people or legs start from here, so that a replaced or deleted row never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.operators.changes import current_per_key
from tarmac.plans.staging import STAGED_TABLE_SQL, staged
from tarmac.sources.raw import RAW_COLUMNS

KEYS = {
    "booking": ["booking_id"],
    "ticket": ["ticket_id"],
    "segment": ["segment_id"],
    "ticket_segment": ["ticket_id", "segment_id"],
    "ticket_passenger": ["ticket_id", "passenger_id"],
}


def current_rows(spark: SparkSession, data_dir: str, table: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    return current_per_key(staged(spark, data_dir, table, run), KEYS[table])


def tickets_of_bookings(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Current tickets of current bookings."""
    bookings = current_rows(spark, data_dir, "booking", run).select("booking_id")
    return current_rows(spark, data_dir, "ticket", run).join(bookings, "booking_id", "left_semi")


def ticket_legs(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """(ticket_id and the columns of the leg) for each current leg that a current bridge row gives a ticket."""
    bridge = current_rows(spark, data_dir, "ticket_segment", run).select("ticket_id", "segment_id")
    legs = current_rows(spark, data_dir, "segment", run).withColumnRenamed("booking_id", "leg_booking_id")
    return bridge.join(legs, "segment_id")


# ---- independent SQL (DuckDB) that tests compare with


def current_rows_sql(table: str) -> str:
    """DuckDB SELECT of the current rows of one table."""
    columns = [staged_name for _, staged_name, _ in RAW_COLUMNS[table]] + ["_fivetran_deleted", "_fivetran_synced"]
    return (f"SELECT * FROM (SELECT * FROM ({STAGED_TABLE_SQL[table]}) QUALIFY row_number() OVER (PARTITION BY {', '.join(KEYS[table])} "
            f"ORDER BY coalesce(_fivetran_synced, _dbt_loaded_at) DESC, {', '.join(c + ' DESC NULLS LAST' for c in columns)}) = 1) "
            "WHERE NOT _fivetran_deleted")


#: Common table expressions bk, tk, sg, ts and tp with the current rows, and legs with the legs of each ticket.
CURRENT_SQL = "WITH " + ", ".join(
    f"{name} AS ({current_rows_sql(table)})" for name, table in
    (("bk", "booking"), ("tk", "ticket"), ("sg", "segment"), ("ts", "ticket_segment"), ("tp", "ticket_passenger"))
) + ", legs AS (SELECT ts.ticket_id, sg.* FROM ts JOIN sg ON ts.segment_id = sg.segment_id) "
