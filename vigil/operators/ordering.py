"""Total orders with row positions, computed without a single-partition window.

``Window.orderBy(...)`` with no partition moves the whole table into one task.
``with_positions`` instead range-partitions on the sort key (sampled bounds, so
partitions are balanced), writes the partitioned rows once, numbers rows inside
each partition, and adds the number of rows in all earlier partitions. The per-partition count table has
one row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import shuffle_partitions, work_path


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (add a unique tie-breaker), so positions
    are reproducible when a task is re-run.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    # monotonically_increasing_id is (partition << 33) + row index in the partition.
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()))
    # Range bounds are sampled anew whenever the plan runs, and counts only fit
    # rows that were partitioned in the same run. So both are read from one copy.
    path = work_path(df.sparkSession, "positions")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path).withColumn("_pid", F.shiftright("_id", 33))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_id") - F.shiftleft("_pid", 33) + 1)
            .drop("_pid", "_id", "_offset"))


def element_at_position(df: DataFrame, order: list[Column], position: int) -> DataFrame:
    """The row at 1-based ``position`` of the total order (empty if out of range)."""
    return with_positions(df, order, "_pos").where(F.col("_pos") == position).drop("_pos")


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with positions 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so no full sort happens.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
