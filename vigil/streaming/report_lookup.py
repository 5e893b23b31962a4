"""Tell the login page, while the risk stream runs, whether a login that just passed was risky.

The page asks as soon as a login has passed. Its report is kept for a few
seconds of the log's own clock, which is the latest arrival time so far, and is
then dropped. So only the reports of those last seconds are carried from one
batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.scan import Scan, default_buckets, order_splits, prefix_scan
from vigil.plans.login import KEY, materialized, report_json_column
from vigil.session import work_path
from vigil.sources.tables import load
from vigil.streaming.login_stream import RiskStream
from vigil.streaming.progress import HighWaterMark
from vigil.streaming.replay import Feeder, replay

ANSWER_SCHEMA = "seq long, asked_at timestamp, report_seq long, report string"
RETAINED_SCHEMA = "app string, username string, uuid string, seq long, clock long, report string"
RETENTION_SECONDS = 5


class AnsweringRiskStream(RiskStream):
    """A risk stream that also answers each passed login with its report, in the table ``answers``."""

    def __init__(self, spark: SparkSession, path: str, all_rules: bool = False, retention_seconds: int = RETENTION_SECONDS):
        super().__init__(spark, path, all_rules)
        self.retention = retention_seconds * 1_000_000
        self.clock = HighWaterMark(spark, f"{path}/clock", "received")
        spark.createDataFrame([], RETAINED_SCHEMA).write.mode("ignore").parquet(f"{path}/retained/batch_id=-1")

    def score(self, batch: DataFrame, batch_id: int) -> DataFrame:
        events = super().score(batch, batch_id)
        splits = order_splits(batch, "seq", default_buckets(batch))
        before = F.lit(self.clock.before(batch_id)).cast("long")
        received = F.unix_micros("received_at").alias("received")
        arrivals = batch.groupBy("seq").agg(F.max(received).alias("received"))
        clocks = prefix_scan(arrivals, [], ["seq"], [Scan("clock", "max", F.col("received"))], splits=splits).select(
            "seq", F.greatest(F.col("clock"), before).alias("clock"))

        new = self.spark.read.parquet(f"{self.path}/reports/batch_id={batch_id}").select(*KEY, "uuid", "seq", report_json_column().alias("report"))
        asks = events.where(F.col("kind") == "SUCCESS").select(*KEY, "uuid", "seq")
        # Reports and asks get their clocks together and once, as they are read several times.
        timed = materialized(new.unionByName(asks, allowMissingColumns=True).join(clocks, "seq"), "stream_timed", ("seq", "clock", "uuid", "report"))
        kept = self.spark.read.schema(RETAINED_SCHEMA + ", batch_id int").parquet(f"{self.path}/retained").where(F.col("batch_id") == batch_id - 1)
        rows = kept.drop("batch_id").unionByName(timed)
        self.answers(rows, splits).write.mode("overwrite").parquet(f"{self.path}/answers/batch_id={batch_id}")

        self.clock.save(batch_id, batch.select(received))
        alive = F.col("clock") + self.retention > F.lit(self.clock.before(batch_id + 1))
        rows.where(F.col("report").isNotNull() & alive).write.mode("overwrite").parquet(f"{self.path}/retained/batch_id={batch_id}")
        return events

    def answers(self, rows: DataFrame, splits: list[float]) -> DataFrame:
        """Each ask with the latest earlier report of its app, username and uuid, unless that has expired.

        Asks are the ``rows`` without a report. The clock never goes back, so if the latest report has expired, all have.
        """
        report = F.when(F.col("report").isNotNull(), F.struct(F.col("seq").alias("report_seq"), F.col("clock").alias("since"), "report"))
        latest = prefix_scan(rows, [*KEY, "uuid"], ["seq"], [Scan("latest", "last", report)], splits=splits)
        held = F.when(F.col("clock") < F.col("latest.since") + self.retention, F.col("latest"))
        return latest.where(F.col("report").isNull()).select("seq", F.timestamp_micros("clock").alias("asked_at"), held["report_seq"].alias("report_seq"),
                                                             held["report"].alias("report"))


def login_report_lookup_stream(spark: SparkSession, data_dir: str, chunks: int = 3) -> DataFrame:
    """Every passed login with the risk report retained when it passed; the job restarts after each chunk of the log."""
    feeder = Feeder(load(spark, data_dir, "login_log"), "seq", chunks, "lookup_stream")
    stream, checkpoint = AnsweringRiskStream(spark, work_path(spark, "answers")), work_path(spark, "answers_ckpt")
    replay(feeder, lambda: stream.start(feeder.stream(), checkpoint))
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{stream.path}/answers").drop("batch_id")
