"""Running route traffic from the flight-leg change stream.

Live legs are tagged (segment id, booking id) and deduplicated per route in
the stream's state store, then counted per route. The state is checkpointed
with the query, so a restart neither loses nor double-counts a leg. A later
deleted row does not withdraw an earlier live row's contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.operators.changes import drop_soft_deleted
from tarmac.plans.staging import stage
from tarmac.sources.sinks import read_table, write_table
from tarmac.streaming.common import landing_stream, run_available

ROUTE = ["departure_city", "arrival_city"]
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS_SCHEMA = StructType([
    StructField("departure_city", StringType()), StructField("arrival_city", StringType()),
    StructField("segment_count", LongType()), StructField("total_booking_count", LongType())])


def route_traffic(legs: DataFrame) -> DataFrame:
    """Streaming distinct segments and bookings per route over live legs."""
    tagged = F.array(F.struct(F.lit(0).alias("kind"), F.col("segment_id").alias("value")),
                     F.struct(F.lit(1).alias("kind"), F.col("booking_id").alias("value")))
    values = drop_soft_deleted(legs).select(*ROUTE, F.explode(tagged).alias("t")).select(*ROUTE, "t.kind", "t.value")
    distinct = values.where(F.col("value").isNotNull()).dropDuplicates([*ROUTE, "kind", "value"])
    return distinct.groupBy(*ROUTE).agg(F.count_if(F.col("kind") == 0).cast("long").alias("segment_count"),
                                        F.count_if(F.col("kind") == 1).cast("long").alias("total_booking_count"))


def run_route_traffic(spark: SparkSession, landing_dir: str, raw_schema: StructType, target: str,
                      checkpoint: str, run: RunContext = DEFAULT_RUN) -> None:
    """Process all landed leg files; the route table is replaced by the
    complete running counts after every micro-batch.

    The deduplication state grows with the distinct legs and bookings seen, so
    it is kept in RocksDB on local disk (checkpointed with the query) unless
    the session already chose a state store.
    """
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
    counts = route_traffic(stage(landing_stream(spark, landing_dir, raw_schema), "segment", run))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda df, _epoch: write_table(df, target))
              .option("checkpointLocation", checkpoint))
    run_available(writer)


def read_route_traffic(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, COUNTS_SCHEMA)
