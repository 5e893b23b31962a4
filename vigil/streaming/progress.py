"""How far a stream has come, kept beside its output.

A stream that delivers rows in the order of a column needs no memory of every
row to tell redeliveries: a row is new if it lies above the highest value of
the batches before. The mark of each batch is saved in a folder of its own, so
a batch that runs again starts from the same mark and replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class HighWaterMark:
    """The greatest value of ``column`` over all batches, in a small table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, column: str = "seq"):
        self.spark, self.path, self.column = spark, path, column
        spark.createDataFrame([], "mark long").write.mode("ignore").parquet(f"{path}/batch_id=-1")

    def before(self, batch_id: int) -> int | None:
        """The mark when the batch began."""
        marks = self.spark.read.schema("mark long, batch_id long").parquet(self.path)
        return marks.where(F.col("batch_id") < batch_id).agg(F.max("mark")).first()[0]

    def save(self, batch_id: int, rows: DataFrame) -> None:
        """Record the greatest value of the batch's rows."""
        rows.agg(F.max(self.column).cast("long").alias("mark")).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's rows without redeliveries, whether of earlier batches or within this one."""
        mark = self.before(batch_id)
        rows = batch if mark is None else batch.where(F.col(self.column) > mark)
        return rows.dropDuplicates([self.column])
