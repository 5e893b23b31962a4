"""Event-time windows with allowed lateness on a stream, with an exact side output.

Spark's own watermark advances between micro-batches and drops late rows
silently. Here each batch classifies its rows exactly as the batch job does:
the greatest event time before the batch is carried over, and rows inside the
batch use the same prefix maximum by seq. The batch then writes the windows
that it closes, writes windows with late rows again, and sends rows that come
too late to a second output. Every output is keyed by batch id, so a batch that
runs again replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from vigil.plans.words import ALLOWED_LATENESS_MS, LATE_WINDOW_MS, WATERMARK_DELAY_MS, classify_lateness, emissions_of
from vigil.session import work_path
from vigil.sources.tables import load
from vigil.streaming.progress import HighWaterMark
from vigil.streaming.replay import Feeder, replay

ROWS_SCHEMA = "seq long, event_ms long, word string, status string, window_start timestamp, batch_id long"
EMISSIONS_SCHEMA = "window_start timestamp, emission int, value string, batch_id long"
TOO_LATE_SCHEMA = "seq long, event_ms long, word string, window_start timestamp"


class LateWindows:
    """The tables of one stream under ``path``: classified rows, window emissions and too-late rows."""

    def __init__(self, spark: SparkSession, path: str, lateness_ms: int = ALLOWED_LATENESS_MS):
        self.spark, self.path, self.lateness_ms = spark, path, lateness_ms
        self.delivered = HighWaterMark(spark, f"{path}/delivered")
        self.latest = HighWaterMark(spark, f"{path}/latest", "event_ms")
        for table, schema in (("rows", ROWS_SCHEMA), ("emissions", EMISSIONS_SCHEMA), ("too_late", TOO_LATE_SCHEMA)):
            spark.createDataFrame([], schema).drop("batch_id").write.mode("ignore").parquet(f"{path}/{table}/batch_id=-1")

    def emissions(self) -> DataFrame:
        """Every emission so far: a window's joined words when it closed, and again for each late row."""
        return self.spark.read.schema(EMISSIONS_SCHEMA).parquet(f"{self.path}/emissions").drop("batch_id")

    def too_late(self) -> DataFrame:
        """Rows that arrived after the allowed lateness of their window."""
        return self.spark.read.schema(TOO_LATE_SCHEMA).parquet(f"{self.path}/too_late").select("seq", "event_ms", "word", "window_start")

    def start(self, words: DataFrame, checkpoint: str) -> StreamingQuery:
        return (words.writeStream.foreachBatch(self._add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def emit_open(self) -> None:
        """Emit the windows that are still open, once no more rows will come."""
        rows = self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.path}/rows")
        batch_id = rows.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] + 1
        self._emit(batch_id, self.latest.before(batch_id), None)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        before = self.latest.before(batch_id)
        new = self.delivered.new_rows(batch, batch_id).where("word is not null").select("seq", "event_ms", "word")
        rows = f"{self.path}/rows/batch_id={batch_id}"
        classify_lateness(new, lateness_ms=self.lateness_ms, carried_max_ms=before).write.mode("overwrite").parquet(rows)
        classified = self.spark.read.schema(ROWS_SCHEMA).parquet(rows)
        classified.where("status = 'too_late'").select("seq", "event_ms", "word", "window_start").write.mode("overwrite").parquet(
            f"{self.path}/too_late/batch_id={batch_id}")
        self.latest.save(batch_id, classified)
        self.delivered.save(batch_id, batch)
        after = self.latest.before(batch_id + 1)
        if after is not None:
            self._emit(batch_id, before, after)

    def _emit(self, batch_id: int, before: int | None, after: int | None) -> None:
        """Write what is new since the greatest event time was ``before``; without ``after``, all windows have closed."""
        last_ms = F.unix_millis("window_start") + (LATE_WINDOW_MS - 1)
        # Windows whose lateness had run out earlier can't change, so their rows are not read again.
        open_before = F.lit(True) if before is None else last_ms + self.lateness_ms > before - WATERMARK_DELAY_MS
        closed = F.lit(True) if after is None else last_ms <= after - WATERMARK_DELAY_MS
        rows = self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.path}/rows").where((F.col("batch_id") <= batch_id) & open_before & closed)
        earlier = self.spark.read.schema(EMISSIONS_SCHEMA).parquet(f"{self.path}/emissions").where((F.col("batch_id") < batch_id) & open_before)
        new = emissions_of(rows).join(earlier, ["window_start", "emission"], "left_anti")
        new.select("window_start", "emission", "value").write.mode("overwrite").parquet(f"{self.path}/emissions/batch_id={batch_id}")


def replayed_late_windows(spark: SparkSession, data_dir: str, chunks: int = 3) -> tuple[DataFrame, DataFrame]:
    """Window emissions and too-late rows of ``word_stream``, restarted after each chunk."""
    feeder = Feeder(load(spark, data_dir, "word_stream"), "seq", chunks, "late_words")
    windows, checkpoint = LateWindows(spark, work_path(spark, "late_windows")), work_path(spark, "late_ckpt")
    replay(feeder, lambda: windows.start(feeder.stream(), checkpoint))
    windows.emit_open()
    return windows.emissions(), windows.too_late()


def word_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time window: how often it was emitted, its joined words at the end, and its too-late rows."""
    emissions, too_late = replayed_late_windows(spark, data_dir)
    emitted = emissions.groupBy("window_start").agg(F.count("*").alias("emissions"), F.max_by("value", "emission").alias("value"))
    rejected = too_late.groupBy("window_start").agg(F.count("*").alias("too_late"))
    return emitted.join(rejected, "window_start", "full").select(
        "window_start", F.coalesce("emissions", F.lit(0)).alias("emissions"), "value", F.coalesce("too_late", F.lit(0)).alias("too_late"))
