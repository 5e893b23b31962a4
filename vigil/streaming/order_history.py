"""Every streamed order with its user's history so far: categories bought, orders per category, average amount.

What a batch needs to know of earlier ones is kept in a table with one row per
user and category: its first order, the number of its orders and their amounts.
So one pass over a sorted batch serves all its users, and a batch writes only
what it adds. Now and then a batch writes all of these rows anew, which bounds
how many folders the next ones read.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from vigil.session import ship_package, work_path
from vigil.sources.tables import load
from vigil.streaming.progress import HighWaterMark
from vigil.streaming.replay import Feeder, replay

HISTORY_SCHEMA = "seq long, user_id long, categories array<string>, histogram map<string,long>, avg_amount double"
#: Orders of a user and category: the first one's ``seq``, their number, the sum of their amounts and how many have one.
BOUGHT_SCHEMA = "user_id long, category string, seq long, orders long, amount decimal(38,10), amounts long"
#: Every so many batches all of these are written anew.
FOLD_BATCHES = 8


def order_histories(orders: DataFrame) -> DataFrame:
    """The stream ``orders`` (seq, user_id, category, amount) with each order as the start of a history, for ``start_with_state`` to continue.

    Amounts are summed as decimals, so batching doesn't change an average.
    """
    amount = F.col("amount").cast("decimal(38,10)")
    return orders.select("user_id", "category", "seq", F.lit(1).cast("long").alias("orders"), amount.alias("amount"),
                         F.when(amount.isNotNull(), 1).otherwise(0).cast("long").alias("amounts"))


def bought(rows: DataFrame) -> DataFrame:
    """Orders, or what is known of earlier ones, added up per user and category."""
    return rows.groupBy("user_id", "category").agg(
        F.min("seq").alias("seq"), F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(38,10)").alias("amount"), F.sum("amounts").alias("amounts"))


def _continue_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histories of rows sorted by user, each user beginning with what is known of earlier orders.

    Null categories and amounts are skipped, but their orders still get a row. An order that comes twice counts once.
    """
    current, last, counts, total, number = (), None, {}, Decimal(0), 0
    for batch in batches:
        found = []
        for user, category, seq, orders, amount, amounts, is_new in zip(*(column.to_pylist() for column in batch.columns)):
            if user != current:
                current, last, counts, total, number = user, None, {}, Decimal(0), 0
            if is_new and seq == last:
                continue
            if category is not None:
                counts[category] = counts.get(category, 0) + orders
            if amount is not None:
                total, number = total + amount, number + amounts
            if is_new:
                last = seq
                found.append((seq, user, list(counts.items()), float(total / number) if number else None))
        columns = zip(*found) if found else [()] * 4
        types = {"seq": pa.int64(), "user_id": pa.int64(), "histogram": pa.map_(pa.string(), pa.int64()), "avg_amount": pa.float64()}
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=[*types])


def continued(orders: DataFrame, known: DataFrame) -> DataFrame:
    """Each of the new ``orders`` with its user's history, which goes on from what is ``known`` of earlier batches."""
    ship_package(orders.sparkSession)
    rows = orders.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
    placed = rows.repartition("user_id").sortWithinPartitions("user_id", "is_new", "seq")
    histories = placed.mapInArrow(_continue_histories, "seq long, user_id long, histogram map<string,long>, avg_amount double")
    # Categories stand in the histogram in the order of their first appearance.
    return histories.select("seq", "user_id", F.map_keys("histogram").alias("categories"), "histogram", "avg_amount")


def start_with_state(results: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write the histories of the stream ``results`` under ``out``, and what later batches need to know beside them."""
    spark, kept = results.sparkSession, f"{out}_bought"
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(f"{out}/batch_id=-1")
    spark.createDataFrame([], BOUGHT_SCHEMA).write.mode("ignore").parquet(f"{kept}/batch_id=-1")
    delivered = HighWaterMark(spark, f"{out}_delivered")

    def write(batch: DataFrame, batch_id: int) -> None:
        mark = delivered.before(batch_id)
        orders = batch if mark is None else batch.where(F.col("seq") > mark)
        whole = (batch_id - 1) // FOLD_BATCHES * FOLD_BATCHES
        before = spark.read.schema(BOUGHT_SCHEMA + ", batch_id long").parquet(kept)
        before = before.where(F.col("batch_id").between(whole, batch_id - 1)).drop("batch_id")
        users = orders.select(F.col("user_id").alias("_user")).distinct()
        known = before.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi")
        continued(orders, known).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        # One shuffle by user serves both to drop orders that come twice and to add up the others.
        added = orders.repartition("user_id").dropDuplicates(["user_id", "seq"])
        bought(added.unionByName(before) if batch_id % FOLD_BATCHES == 0 else added).write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")
        delivered.save(batch_id, orders)

    return results.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def order_history_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """The history with every order of ``shop_orders``, streamed in ``seq`` order and restarted after each chunk."""
    feeder = Feeder(load(spark, data_dir, "shop_orders"), "seq", chunks, "order_history")
    out, checkpoint = work_path(spark, "order_history_out"), work_path(spark, "order_history_ckpt")
    replay(feeder, lambda: start_with_state(order_histories(feeder.stream()), out, checkpoint))
    return spark.read.schema(HISTORY_SCHEMA).parquet(out).drop("batch_id")
