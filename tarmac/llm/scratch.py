"""Tables that carry a loop's state from round to round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_location
from tarmac.sources.sinks import file_system


class ScratchTables:
    """Tables in a new folder of the shared storage, removed together when the loop is over.

    They survive lost executors like checkpoints do. Unlike a checkpoint, a written table has a known size;
    size estimates that multiply from round to round would grow to numbers that stall the planner.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, fresh_location(spark, name), 0

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        if self.count:
            file_system(self.spark, self.folder).delete(self.folder)
