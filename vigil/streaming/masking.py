"""Chat masking on a stream while the banned-word rules change.

A message's masked text depends only on the rules with a smaller seq, so
each micro-batch is masked in ``foreachBatch`` with the batch functions of
``vigil.plans.chat`` against a fresh read of the rule table. Output goes
to one folder per batch id, so a retried batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.scan import order_splits
from vigil.plans.chat import mask_latest_word, mask_word_list
from vigil.session import work_path
from vigil.sources.tables import load, read_table
from vigil.streaming.replay import Feeder, replay, run_available

MASKERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "latest_word": mask_latest_word,
    "word_list": mask_word_list,
}


def masked_chat_stream(spark: SparkSession, data_dir: str, mode: str = "word_list", chunks: int = 3) -> DataFrame:
    mask = MASKERS[mode]
    feeder = Feeder(load(spark, data_dir, "chat_messages"), "seq", chunks, f"chat_{mode}")
    out, ckpt = work_path(spark, f"masked_{mode}"), work_path(spark, f"masked_{mode}_ckpt")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        mask(batch, read_table(spark, data_dir, "mask_rules")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}")

    def start():
        return (feeder.stream().writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    replay(feeder, start)
    return spark.read.parquet(out).select("seq", "masked")


def chat_mask_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Each streamed message masked by the latest banned word and by the whole list, with the rules streamed too.

    Rules are kept in a table per batch, so a batch that runs again sees the
    rules of its own and earlier batches only.
    """
    messages = load(spark, data_dir, "chat_messages").select("seq", "text")
    rules = load(spark, data_dir, "mask_rules").select("seq", "word", "sign")
    splits = order_splits(messages, "seq", chunks)
    feeders = [Feeder(messages, "seq", chunks, "mask_messages", splits), Feeder(rules, "seq", chunks, "mask_rules", splits)]
    kept, out, ckpt = (work_path(spark, f"chat_mask_{x}") for x in ("rules", "out", "ckpt"))
    schema = "seq long, word string, sign string, batch_id long"

    def mask_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # the step before keeps state and runs once
        try:
            batch.where("is_rule").select("seq", "word", "sign").write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")
            known = spark.read.schema(schema).parquet(kept).where(F.col("batch_id") <= batch_id).drop("batch_id")
            new = batch.where("not is_rule").select("seq", "text")
            latest = mask_latest_word(new, known).withColumnRenamed("masked", "masked_latest")
            listed = mask_word_list(new, known).withColumnRenamed("masked", "masked_list")
            latest.join(listed, "seq").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def start():
        said, changed = (f.stream() for f in feeders)
        both = said.withColumn("is_rule", F.lit(False)).unionByName(changed.withColumn("is_rule", F.lit(True)), allowMissingColumns=True)
        return (both.dropDuplicates(["seq", "is_rule"]).writeStream.foreachBatch(mask_batch)
                .option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    for chunk in range(chunks):
        for feeder in feeders:
            if chunk in feeder.present:
                feeder.feed(chunk)
        run_available(start())
    return spark.read.parquet(out).select("seq", "masked_latest", "masked_list")
