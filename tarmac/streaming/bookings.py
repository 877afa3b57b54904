"""Current booking state maintained from the booking change stream.

Each micro-batch is reduced to the newest row per booking and appended to a change log, where the newest row per booking wins
(NULL capture time counting as the run time; ties by column order). Deleted rows stay in the
log as tombstones, so a late live row can never revive a booking whose
newer row is a delete; readers see only live rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.operators.changes import DELETED, LOADED, latest_per_key
from tarmac.plans.staging import stage
from tarmac.streaming.common import ChangeLog, landing_stream, run_available

KEY = "booking_id"


def newest_bookings(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, [KEY])


def booking_log(spark: SparkSession, path: str, staged_schema: StructType) -> ChangeLog:
    return ChangeLog(spark, path, staged_schema, newest_bookings)


def upsert_batch(batch: DataFrame, log: ChangeLog) -> None:
    """Append one micro-batch of staged booking rows; safe to replay."""
    log.append(newest_bookings(batch))


def run_booking_upsert(spark: SparkSession, landing_dir: str, raw_schema: StructType, target: str,
                       checkpoint: str, run: RunContext = DEFAULT_RUN) -> ChangeLog:
    """Process all landed booking files into the log, then stop."""
    staged = stage(landing_stream(spark, landing_dir, raw_schema), "booking", run)
    log = booking_log(spark, target, staged.schema)
    writer = (staged.writeStream.foreachBatch(lambda df, _epoch: upsert_batch(df, log))
              .option("checkpointLocation", checkpoint))
    run_available(writer)
    return log


def current_state(log: ChangeLog) -> DataFrame:
    """Live bookings of the log (tombstones hidden), without load time."""
    return log.read().where(~F.col(DELETED)).drop(LOADED)
