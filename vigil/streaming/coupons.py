"""Coupon awards on a stream of orders and a stream of coupon rules.

Two queries. The first reads orders and rules together and attaches to each
order the rule in force: rules are kept in a table per batch, so new ones count
from their own batch on, and a batch that runs again sees the same rules. The
second adds each order to the accrual of its user and category. Accruals are
kept in a table, so that one pass over a sorted batch serves all its keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from vigil.operators.scan import order_splits
from vigil.plans.orders import COUPON_SCHEMA, accrue, attach_coupon_rules, award_frame
from vigil.session import ship_package, work_path
from vigil.sources.tables import load
from vigil.streaming.replay import Feeder, run_available

RULES_SCHEMA = "seq long, category string, threshold double, coupon double, batch_id long"
STAGED_SCHEMA = ("seq long, user_id long, category string, amount double, cents long, has_rule boolean, "
                 "threshold_cents long, coupon double, batch_id long")
#: Per user and category the cents accrued and the last counted order.
ACCRUAL_SCHEMA = "user_id long, category string, accrual long, seq long"
KEY = ["user_id", "category"]
#: Every so many batches all accruals are written anew.
FOLD_BATCHES = 8


def _accrue(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential accrual over rows sorted by user and category, each key beginning with what it has accrued so far, if anything.

    Orders up to a key's last counted ``seq`` are redeliveries.
    """
    current, accrual, counted = None, 0, None
    for b in batches:
        new, results, accruals = [], [], []
        for i, (user, category, seq, before, cents, has_rule, threshold, value) in enumerate(zip(*(
                b[c].tolist() for c in (*KEY, "seq", "is_accrual", "cents", "has_rule", "threshold_cents", "coupon")))):
            if (user, category) != current:
                current, accrual, counted = (user, category), 0, None
            if counted is not None and seq <= counted:
                continue
            counted = seq
            if before:
                accrual = int(cents)
                continue
            accrual, result = accrue(accrual, cents, has_rule, threshold, value)
            new.append(i)
            results.append(result)
            accruals.append(accrual)
        yield award_frame(b.iloc[new], results).assign(accrual=accruals)


def award_orders(orders: DataFrame, accruals: DataFrame) -> DataFrame:
    """The awards of a batch of orders with their rules, with the ``accrual`` after each; ``accruals`` holds those of earlier batches."""
    ship_package(orders.sparkSession)
    opening = accruals.select(*KEY, "seq", F.col("accrual").alias("cents"), F.lit(True).alias("is_accrual"))
    rows = orders.withColumn("is_accrual", F.lit(False)).unionByName(opening, allowMissingColumns=True).withColumn("has_rule", F.coalesce("has_rule", F.lit(False)))
    # As text, ids stay exact beside missing ones.
    placed = rows.withColumn("user_id", F.col("user_id").cast("string")).repartition(*KEY).sortWithinPartitions(*KEY, F.desc("is_accrual"), "seq")
    return placed.mapInPandas(_accrue, COUPON_SCHEMA.replace("user_id bigint", "user_id string") + ", accrual long").withColumn("user_id", F.col("user_id").cast("long"))


def latest_accruals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.max_by("accrual", "seq").alias("accrual"), F.max("seq").alias("seq"))


def start_rule_attachment(orders: DataFrame, rules: DataFrame, staged: str, kept: str, checkpoint: str) -> StreamingQuery:
    """Write each batch's orders with their rules under ``staged``, and its new rules under ``kept``."""
    def attach(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = batch.where("is_rule").select("seq", "category", "threshold", "coupon").dropDuplicates(["seq"])
            new.write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")
            known = batch.sparkSession.read.schema(RULES_SCHEMA).parquet(kept).where(F.col("batch_id") <= batch_id).dropDuplicates(["seq"])
            placed = batch.where("not is_rule").select("seq", "user_id", "category", "amount").dropDuplicates(["seq"])
            attach_coupon_rules(placed, known.drop("batch_id")).write.mode("overwrite").parquet(f"{staged}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    both = orders.withColumn("is_rule", F.lit(False)).unionByName(rules.withColumn("is_rule", F.lit(True)), allowMissingColumns=True)
    return both.writeStream.foreachBatch(attach).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_accrual(spark: SparkSession, staged: str, out: str, checkpoint: str) -> StreamingQuery:
    """Write the awards of each batch of ``staged`` orders under ``out``, and the accruals of its users beside them."""
    kept = f"{out}_accruals"
    spark.createDataFrame([], ACCRUAL_SCHEMA).write.mode("ignore").parquet(f"{kept}/batch_id=-1")
    spark.createDataFrame([], COUPON_SCHEMA).write.mode("ignore").parquet(f"{out}/batch_id=-1")

    def award(batch: DataFrame, batch_id: int) -> None:
        whole = (batch_id - 1) // FOLD_BATCHES * FOLD_BATCHES
        before = batch.sparkSession.read.schema(ACCRUAL_SCHEMA + ", batch_id long").parquet(kept)
        before = before.where(F.col("batch_id").between(whole, batch_id - 1)).drop("batch_id")
        keys = batch.select(*[F.col(c).alias(f"_{c}") for c in KEY]).distinct()
        known = before.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY], "left_semi")
        awards = f"{out}/batch_id={batch_id}"
        award_orders(batch, latest_accruals(known)).write.mode("overwrite").parquet(awards)
        after = batch.sparkSession.read.parquet(awards).select(*before.columns)
        if batch_id % FOLD_BATCHES == 0:
            after = after.unionByName(before)
        latest_accruals(after).write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")

    stream = spark.readStream.schema(STAGED_SCHEMA).parquet(staged)
    return stream.writeStream.foreachBatch(award).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def coupon_awards_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Replay orders and rules on their common seq axis through both queries, restarting them after every chunk."""
    orders = load(spark, data_dir, "shop_orders").select("seq", "user_id", "category", "amount")
    rules = load(spark, data_dir, "coupon_rules").select("seq", "category", "threshold", "coupon")
    splits = order_splits(orders, "seq", chunks)
    feeders = [Feeder(orders, "seq", chunks, "coupon_orders", splits), Feeder(rules, "seq", chunks, "coupon_rules", splits)]
    staged, kept, out, ckpt = (work_path(spark, f"coupon_{name}") for name in ("staged", "kept", "awards", "checkpoints"))
    spark.createDataFrame([], STAGED_SCHEMA).drop("batch_id").write.parquet(f"{staged}/batch_id=-1")
    for chunk in range(chunks):
        for feeder in feeders:
            if chunk in feeder.present:
                feeder.feed(chunk)
        run_available(start_rule_attachment(*(feeder.stream() for feeder in feeders), staged, kept, f"{ckpt}/attach"))
        run_available(start_accrual(spark, staged, out, f"{ckpt}/accrue"))
    return spark.read.schema(COUPON_SCHEMA).parquet(out).drop("batch_id")
