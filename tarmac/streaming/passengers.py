"""Type-2 passenger history maintained from the passenger change stream.

Only delete flags close a passenger, and every capture time is a change, so a
late row takes its place in capture order and splits history as if on time.
The stream appends the deciding row per (passenger, capture time) to a change log; the
versions follow from the log when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.operators.changes import DELETED, SYNCED, latest_per_key
from tarmac.operators.history import history_from_changes
from tarmac.plans.staging import stage
from tarmac.streaming.common import ChangeLog, landing_stream, run_available

KEY = "passenger_id"


def _deciding_rows(rows: DataFrame) -> DataFrame:
    """The row that counts per (passenger, capture time): the greatest in column order."""
    return latest_per_key(rows, [KEY, SYNCED], order=F.col(SYNCED))


def passenger_log(spark: SparkSession, path: str, staged_schema: StructType) -> ChangeLog:
    return ChangeLog(spark, path, staged_schema, _deciding_rows)


def add_batch(batch: DataFrame, log: ChangeLog) -> None:
    """Append one micro-batch of staged passenger rows; safe to replay."""
    log.append(_deciding_rows(batch.where(F.col(SYNCED).isNotNull() & F.col(DELETED).isNotNull())))


def streamed_history(log: ChangeLog) -> DataFrame:
    """All passenger versions that follow from the log."""
    return history_from_changes(log.read(), KEY)


def run_passenger_history(spark: SparkSession, landing_dir: str, raw_schema: StructType, target: str,
                          checkpoint: str, run: RunContext = DEFAULT_RUN) -> ChangeLog:
    """Process all landed passenger files into the log, then stop."""
    staged = stage(landing_stream(spark, landing_dir, raw_schema), "passenger", run)
    log = passenger_log(spark, target, staged.schema)
    writer = (staged.writeStream.foreachBatch(lambda df, _epoch: add_batch(df, log))
              .option("checkpointLocation", checkpoint))
    run_available(writer)
    return log
