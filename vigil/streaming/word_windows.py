"""Tumbling, sliding and session counts of a word stream that loses no late row.

No window ever closes, as rows may lie days behind. Each batch adds what it
contributes: counts per five-second pane, and its own sessions as spans of
time. Both combine in any order. A sliding window is the sum of its panes, and
sessions of different batches join where a late row has closed the gap between
them. A batch that runs again replaces its own contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from vigil.plans.words import merge_sessions, windowed_counts
from vigil.session import work_path
from vigil.sources.tables import load
from vigil.streaming.progress import HighWaterMark
from vigil.streaming.replay import Feeder, replay

PANE_SECONDS = 5
SESSION_GAP_SECONDS = 5
PARTS_SCHEMA = "word string, first timestamp, last timestamp, n long"


def start_window_counts(words: DataFrame, out: str, mark: HighWaterMark, checkpoint: str) -> StreamingQuery:
    """Add each batch's panes and sessions to the tables ``panes`` and ``sessions`` under ``out``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        rows = mark.new_rows(batch, batch_id).where("word is not null").select(
            "seq", "word", F.col("arrived_at").alias("first"), F.col("arrived_at").alias("last"), F.lit(1).cast("long").alias("n"))
        panes = windowed_counts(rows, f"{PANE_SECONDS} seconds", ts="first").select(
            "word", F.col("window_start").alias("first"), F.col("window_end").alias("last"), "n")
        panes.write.mode("overwrite").parquet(f"{out}/panes/batch_id={batch_id}")
        merge_sessions(rows, SESSION_GAP_SECONDS, "word", "seq").write.mode("overwrite").parquet(f"{out}/sessions/batch_id={batch_id}")
        mark.save(batch_id, batch)

    return (words.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_windows(spark: SparkSession, out: str) -> DataFrame:
    """All windows with a row, with their counts as of the last finished batch."""
    panes = spark.read.schema(PARTS_SCHEMA).parquet(f"{out}/panes").groupBy("word", "first", "last").agg(F.sum("n").alias("n"))
    pane = F.expr(f"INTERVAL {PANE_SECONDS} SECONDS")
    # A window of two panes starts at a pane or one pane before it.
    sliding = panes.select("word", F.explode(F.array(F.col("first") - pane, F.col("first"))).alias("first"), "n").groupBy("word", "first").agg(
        F.sum("n").alias("n")).withColumn("last", F.col("first") + pane + pane)
    spans = spark.read.schema(PARTS_SCHEMA + ", batch_id long").parquet(f"{out}/sessions")
    sessions = merge_sessions(spans, SESSION_GAP_SECONDS, "word", "batch_id").withColumn(
        "last", F.col("last") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"))
    kinds = {"tumbling": panes, "sliding": sliding, "session": sessions}
    tables = [table.select(F.lit(kind).alias("kind"), "word", F.col("first").alias("window_start"), F.col("last").alias("window_end"), "n")
              for kind, table in kinds.items()]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def word_windows_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Every window of ``word_stream`` after the whole stream, which is restarted after each chunk."""
    feeder = Feeder(load(spark, data_dir, "word_stream"), "seq", chunks, "word_windows")
    out, checkpoint = work_path(spark, "word_windows"), work_path(spark, "word_windows_ckpt")
    mark = HighWaterMark(spark, work_path(spark, "word_windows_mark"))
    for table in ("panes", "sessions"):
        spark.createDataFrame([], PARTS_SCHEMA).write.parquet(f"{out}/{table}/batch_id=-1")
    replay(feeder, lambda: start_window_counts(feeder.stream(), out, mark, checkpoint))
    return current_windows(spark, out)
