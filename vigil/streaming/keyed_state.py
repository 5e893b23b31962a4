"""Per-key running state on a stream: running counts, counts that expire, and count triggers.

Each word's state is its running count, the arrival time of its latest row
and the greatest seq it has counted (so redelivered rows are skipped). A
micro-batch hands a word's rows to ``applyInPandasWithState`` in no set
order, so they are sorted by seq first; batches themselves arrive in seq
order. The output equals the batch jobs of ``vigil.plans.words``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.session import ship_package, work_path
from vigil.sources.tables import load
from vigil.streaming.replay import Feeder, replay

OUTPUT_SCHEMA = "seq long, word string, n long, recent long"
STATE_SCHEMA = "n long, recent long, last_us long, max_seq long"


def _counter(pause_us: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, recent, last_us, max_seq = state.get if state.exists else (0, 0, None, None)
        rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq", kind="stable")
        if max_seq is not None:
            rows = rows[rows["seq"] > max_seq]
        out = []
        for seq, arrived in zip(rows["seq"].tolist(), rows["arrived_us"].tolist()):
            if last_us is not None and arrived - last_us >= pause_us:
                recent = 0
            n, recent = n + 1, recent + 1
            last_us, max_seq = int(arrived), int(seq)
            out.append((int(seq), key[0], n, recent))
        state.update((n, recent, last_us, max_seq))
        yield pd.DataFrame(out, columns=["seq", "word", "n", "recent"])
    return step


def running_counts(stream: DataFrame, pause_seconds: int = 10) -> DataFrame:
    """Each streamed word row with its count so far (``n``) and since its last pause of ``pause_seconds`` (``recent``)."""
    ship_package(stream.sparkSession)
    rows = stream.where(F.col("word").isNotNull()).select("seq", "word", F.unix_micros("arrived_at").alias("arrived_us"))
    return rows.groupBy("word").applyInPandasWithState(
        _counter(pause_seconds * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def word_counts_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Every streamed word with its count so far and since its last ten-second pause, restarted after each chunk."""
    feeder = Feeder(load(spark, data_dir, "word_stream"), "seq", chunks, "word_counts")
    out, ckpt = work_path(spark, "word_counts_out"), work_path(spark, "word_counts_ckpt")
    counted = running_counts(feeder.stream())

    def start():
        return (counted.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    replay(feeder, start)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out)


def word_running_count_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    return word_counts_stream(spark, data_dir, chunks).select("seq", "word", "n")


def word_ttl_count_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    return word_counts_stream(spark, data_dir, chunks).select("seq", "word", F.col("recent").alias("n"))


def word_count_trigger_stream(spark: SparkSession, data_dir: str, every: int = 3, chunks: int = 3) -> DataFrame:
    return word_running_count_stream(spark, data_dir, chunks).where(F.col("n") % every == 0)
