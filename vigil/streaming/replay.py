"""Feed a table to a file stream in order, a chunk at a time.

Structured Streaming's file source picks up new files in a watched folder.
``Feeder`` splits a table into ``chunks`` consecutive ranges of an order
column (by quantile bounds, computed on the cluster), stages them once, and
appends one range at a time to the watched folder. Running a query with
``availableNow`` between appends gives micro-batches that arrive in order,
and starting a new query on the same checkpoint for each chunk exercises
stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from vigil.operators.scan import with_order_buckets
from vigil.session import work_path


class Feeder:
    def __init__(self, table: DataFrame, order: str, chunks: int, name: str,
                 splits: list[float] | None = None):
        spark = table.sparkSession
        self.spark = spark
        self.schema = table.schema
        self.chunks = chunks
        self.staged = work_path(spark, f"{name}_staged")
        self.watched = work_path(spark, f"{name}_incoming")
        bucketed = with_order_buckets(table, order, chunks, splits).withColumn("_chunk", F.col("_scan_bucket").cast("int"))
        bucketed.drop("_scan_bucket").write.partitionBy("_chunk").parquet(self.staged, compression="zstd")
        # An empty first file lets a stream be declared before the first chunk lands.
        spark.createDataFrame([], self.schema).write.parquet(self.watched)
        self.present = sorted(r["_chunk"] for r in self._staged_rows().select("_chunk").distinct().collect())

    def _staged_rows(self) -> DataFrame:
        # The schema is given, as a table without rows leaves no file to infer it from.
        return self.spark.read.schema(StructType([*self.schema.fields, StructField("_chunk", IntegerType())])).parquet(self.staged)

    def feed(self, chunk: int) -> None:
        """Append one staged chunk to the watched folder."""
        part = self._staged_rows().where(F.col("_chunk") == chunk).drop("_chunk")
        part.write.mode("append").parquet(self.watched, compression="zstd")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.watched)


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has taken in all its input; a failed query raises.

    There is no time limit: stopping early would leave a part of the result
    that looks like all of it.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(feeder: Feeder, start_query, restart_each_chunk: bool = True) -> None:
    """Feed every chunk in order; ``start_query()`` starts an availableNow query on the same checkpoint.

    A table without rows still starts the query once, so its outputs exist.
    """
    if not restart_each_chunk or not feeder.present:
        for c in feeder.present:
            feeder.feed(c)
        run_available(start_query())
        return
    for c in feeder.present:
        feeder.feed(c)
        run_available(start_query())
