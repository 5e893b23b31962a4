"""The login risk report as a continuous, restartable Structured Streaming job.

Every micro-batch goes through the parser and the scoring plan of the batch
report, so both forms give the same values. What a batch needs to know of
earlier ones is kept as facts, one row per user and value: a city first seen, a
password's characters, logins per weekday and hour. A user with a third of the
log is therefore spread over tasks like in the batch report, and a batch
writes only its own facts. Now and then a batch writes all facts anew, which
bounds how many folders the next ones read.

Reports go to a table and, as text lines, to one folder per attempt month;
unconvertible lines go to a reject table. Every write is keyed by batch id, so
a batch that runs again replaces its own output. Facts hold typing samples and
password characters and are as sensitive as the profile table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from vigil.functions.timeutil import utc_format
from vigil.plans.login import (HISTORY_SCHEMA, KEY, REPORT_COLUMNS, events_of, history_facts, materialized, parse_to_table, rank_events,
                               rejects_of, report_text_column, score_ranked)
from vigil.session import work_path
from vigil.sources.tables import load
from vigil.streaming.progress import HighWaterMark
from vigil.streaming.replay import Feeder, replay

#: Every so many batches all facts are written anew.
FOLD_BATCHES = 8


class RiskStream:
    """The outputs of one risk stream under ``path``: ``reports``, ``lines``, ``rejects`` and the ``facts`` kept between batches."""

    def __init__(self, spark: SparkSession, path: str, all_rules: bool = False):
        self.spark, self.path, self.all_rules = spark, path, all_rules
        self.delivered = HighWaterMark(spark, f"{path}/delivered")
        spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(f"{path}/facts/batch_id=-1")

    def start(self, lines: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start on a stream of ``login_log`` rows (seq, received_at, line)."""
        return (lines.writeStream.foreachBatch(self.score).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def facts_before(self, batch_id: int) -> DataFrame:
        """The facts of all earlier batches; the last batch that wrote them anew stands for those before it."""
        whole = (batch_id - 1) // FOLD_BATCHES * FOLD_BATCHES
        kept = self.spark.read.schema(HISTORY_SCHEMA + ", batch_id int").parquet(f"{self.path}/facts")
        return kept.where(F.col("batch_id").between(whole, batch_id - 1)).drop("batch_id")

    def score(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Report the batch's attempts, keep its facts and return its new events."""
        parsed = parse_to_table(self.delivered.new_rows(batch, batch_id), "stream_parsed")
        events, facts = events_of(parsed), self.facts_before(batch_id)
        known = materialized(facts.join(events.select(*KEY).distinct(), KEY, "left_semi"), "stream_known")
        ranked = materialized(rank_events(events, known), "stream_ranked")
        reports = f"{self.path}/reports/batch_id={batch_id}"
        score_ranked(ranked, known, self.all_rules).write.mode("overwrite").parquet(reports)
        lines = self.spark.read.parquet(reports).select(
            report_text_column().alias("line"), utc_format(F.col("ts"), "yyyy-MM").alias("month"), F.lit(batch_id).alias("batch_id"))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id").text(f"{self.path}/lines")
        rejects_of(parsed).drop("line").write.mode("overwrite").parquet(f"{self.path}/rejects/batch_id={batch_id}")
        if batch_id % FOLD_BATCHES == 0:
            ranked = ranked.unionByName(facts, allowMissingColumns=True)
        history_facts(ranked).write.mode("overwrite").parquet(f"{self.path}/facts/batch_id={batch_id}")
        self.delivered.save(batch_id, batch)
        return events


def replayed_risk_stream(spark: SparkSession, data_dir: str, chunks: int = 3, all_rules: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replay the log in seq order, restarting the job from its checkpoint after every chunk: reports and rejects."""
    feeder = Feeder(load(spark, data_dir, "login_log"), "seq", chunks, "login_stream")
    stream, checkpoint = RiskStream(spark, work_path(spark, "risk_stream"), all_rules), work_path(spark, "risk_stream_ckpt")
    replay(feeder, lambda: stream.start(feeder.stream(), checkpoint))
    return (spark.read.parquet(f"{stream.path}/reports").select(*REPORT_COLUMNS),
            spark.read.parquet(f"{stream.path}/rejects").select("seq", "received_at", "reason"))


def login_risk_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """The risk report, kept up to date while log lines stream in."""
    return replayed_risk_stream(spark, data_dir, chunks)[0]


def login_risk_stream_all_rules(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """The streamed risk report with the remembered-device and attempts-per-day rules on as well."""
    return replayed_risk_stream(spark, data_dir, chunks, all_rules=True)[0]


def login_stream_rejects(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Lines that the streamed risk report had to set aside, with the reason and without their text."""
    return replayed_risk_stream(spark, data_dir, chunks)[1]
