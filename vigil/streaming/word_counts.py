"""Word-stream jobs as Structured Streaming queries.

Each job reads ``word_stream`` through a ``Feeder`` (the table replayed into a
watched folder in seq order), so the same code runs against a real landing
folder. Redeliveries are told by ``seq``, the order of delivery, and not by any
time: words may be days late or come from a backfill, and none may be lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import ship_package, shuffle_partitions, work_path
from vigil.sources.partition_writer import file_system
from vigil.sources.tables import load
from vigil.streaming.replay import Feeder, replay


#: The file with a batch's words in the folder of the batch.
BATCH_FILE = "words.txt"


def deduplicated(stream: DataFrame) -> DataFrame:
    """The stream without redeliveries, for batches that arrive in ``seq`` order.

    The watermark runs over ``seq`` as if it were a time. Rows at or below the
    highest ``seq`` of earlier batches are redeliveries. As watermarks are whole
    milliseconds, the state holds the last 1,000 numbers of ``seq`` besides the
    latest batch, however long the stream runs.
    """
    delivered = stream.withColumn("_delivered", F.timestamp_micros("seq")).withWatermark("_delivered", "0 seconds")
    return delivered.dropDuplicates(["seq", "_delivered"]).drop("_delivered")


def _feeder(spark: SparkSession, data_dir: str, chunks: int, name: str) -> Feeder:
    return Feeder(load(spark, data_dir, "word_stream"), "seq", chunks, name)


def running_totals_query(stream: DataFrame, checkpoint: str, out: str):
    """Totals of every word seen so far, re-emitted after each batch (complete mode).

    Each batch's full result goes to its own folder keyed by batch id, so a
    retried batch overwrites its folder instead of adding rows twice.
    """
    counts = deduplicated(stream).where(F.col("word").isNotNull()).groupBy("word").agg(F.count("*").alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _last_emission(spark: SparkSession, out: str) -> DataFrame:
    emitted = spark.read.parquet(out)
    last = emitted.agg(F.max("batch_id")).first()[0]
    return emitted.where(F.col("batch_id") == last).select("word", F.col("n").cast("long"))


def cumulative_word_count(spark: SparkSession, data_dir: str, chunks: int = 4) -> DataFrame:
    """Running totals re-emitted after every batch; returns the last emission."""
    feeder = _feeder(spark, data_dir, chunks, "cumulative_words")
    ckpt, out = work_path(spark, "cumulative_words_ckpt"), work_path(spark, "cumulative_words_out")
    replay(feeder, lambda: running_totals_query(feeder.stream(), ckpt, out))
    return _last_emission(spark, out)


BATCH_TOTALS_SCHEMA = "batch_day date, word string, n long, total long, batch_id long"


def add_batch_totals(out: str):
    """A ``foreachBatch`` function that writes each word's count in the batch and in total under ``out``.

    The totals continue those of the batch before. A batch that runs again
    reads the same ones and replaces its own folder, so it counts once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Redelivered rows carry the same arrival time, so they are in the same day's batch.
        rows = batch.dropDuplicates(["seq"])
        day = batch.agg(F.max(F.to_date("arrived_at"))).first()[0]
        counts = rows.groupBy("word").agg(F.count("*").alias("n"))
        earlier = batch.sparkSession.read.schema(BATCH_TOTALS_SCHEMA).parquet(out).where(F.col("batch_id") == batch_id - 1)
        totals = earlier.select("word", "total").join(counts, "word", "full").select(
            F.lit(day).cast("date").alias("batch_day"), "word", F.coalesce("n", F.lit(0)).alias("n"),
            (F.coalesce("total", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("total"))
        totals.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write_batch


def word_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each day's batch of words, every word so far with its count of that day and its total."""
    words = load(spark, data_dir, "word_stream").where(F.col("word").isNotNull()).withColumn("day", F.unix_date(F.to_date("arrived_at")))
    days = sorted(r.day for r in words.select("day").distinct().collect())
    feeder = Feeder(words, "day", len(days), "daily_words", [-float("inf"), *map(float, days[1:]), float("inf")])
    out, ckpt = work_path(spark, "batch_totals_out"), work_path(spark, "batch_totals_ckpt")
    spark.createDataFrame([], BATCH_TOTALS_SCHEMA).drop("batch_id").write.parquet(out)

    def start():
        return (feeder.stream().writeStream.foreachBatch(add_batch_totals(out)).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    replay(feeder, start)
    return spark.read.schema(BATCH_TOTALS_SCHEMA).parquet(out).drop("batch_id")


def resumable_word_count_run(spark: SparkSession, data_dir: str, chunks: int = 4) -> tuple[DataFrame, str]:
    """Word totals over a stream stopped and restarted from its checkpoint after every chunk."""
    feeder = _feeder(spark, data_dir, chunks, "resumable_words")
    ckpt, out = work_path(spark, "resumable_words_ckpt"), work_path(spark, "resumable_words_out")
    replay(feeder, lambda: running_totals_query(feeder.stream(), ckpt, out), restart_each_chunk=True)
    return _last_emission(spark, out), ckpt


def resumable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return resumable_word_count_run(spark, data_dir)[0]


def state_lookup(spark: SparkSession, checkpoint: str, words: DataFrame) -> DataFrame:
    """Counts of the requested words read from a word-count query's saved state.

    The state store reader reads the latest committed state of the
    aggregation straight from the checkpoint, without the running query.
    Words absent from the state get null.
    """
    state = spark.read.format("statestore").load(checkpoint)
    count_field = state.schema["value"].dataType.names[0]
    held = state.select(F.col("key.word").alias("word"), F.col("value")[count_field].cast("long").alias("n"))
    return words.join(held, "word", "left").select("word", "n")


def _run_without_output(batch: DataFrame, batch_id: int) -> None:
    batch.write.format("noop").mode("overwrite").save()


def word_global_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One endless window per word: the query emits nothing, and its state is read once at the end."""
    feeder = _feeder(spark, data_dir, 1, "global_words")
    ckpt = work_path(spark, "global_words_ckpt")
    counts = (deduplicated(feeder.stream()).where(F.col("word").isNotNull())
              .groupBy("word").agg(F.count("*").alias("n")))

    def start():
        return (counts.writeStream.outputMode("update").foreachBatch(_run_without_output)
                .option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    replay(feeder, start, restart_each_chunk=False)
    words = spark.read.format("statestore").load(ckpt).select(F.col("key.word").alias("word"))
    return state_lookup(spark, ckpt, words)


def word_account_stream_join(spark: SparkSession, data_dir: str, chunks: int = 2) -> DataFrame:
    """Each streamed word joined to its sender's account (a stream-static inner join)."""
    feeder = _feeder(spark, data_dir, chunks, "words_accounts")
    accounts = load(spark, data_dir, "accounts").select(F.col("id").alias("user_id"), "app", "username")
    joined = deduplicated(feeder.stream()).join(accounts, "user_id").select("seq", "word", "user_id", "app", "username")
    ckpt, out = work_path(spark, "words_accounts_ckpt"), work_path(spark, "words_accounts_out")

    def start():
        return (joined.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    replay(feeder, start)
    return spark.read.schema(joined.schema).parquet(out)


def write_batch_folders(rows: DataFrame, root: str, prefix: str = "words", interval_ms: int = 2000) -> DataFrame:
    """Write each arrival batch's words as text into its own folder, named by the batch end; returns the names (``batch``).

    Folders are ``<root>/batch=<prefix>-<end ms>``. All words of a batch are in
    one file whose name is always the same, so a rerun of a batch replaces its
    words and no other batch. With a folder for every two seconds there may be
    millions of them, so each is written by the task that has its words and
    nothing is left to move or list afterwards.
    """
    ship_package(rows.sparkSession)
    end_ms = (F.floor(F.unix_millis("arrived_at") / interval_ms) + 1).cast("long") * interval_ms
    words = rows.where(F.col("word").isNotNull()).select(F.concat(F.lit(prefix + "-"), end_ms.cast("string")).alias("batch"), "seq", "word")
    placed = words.repartition(shuffle_partitions(rows.sparkSession), "batch").sortWithinPartitions("batch", "seq").drop("seq")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        pairs = (pair for part in batches for pair in zip(*(column.to_pylist() for column in part.columns)))
        for name, group in groupby(pairs, key=itemgetter(0)):
            files.create_dir(f"{folder}/batch={name}")
            with files.open_output_stream(f"{folder}/batch={name}/{BATCH_FILE}") as out:
                for lines in batched((word for _, word in group), 10_000):
                    out.write("".join(f"{word}\n" for word in lines).encode())
            yield pa.RecordBatch.from_pydict({"batch": [name]})

    written = placed.mapInArrow(write, "batch string")
    names = work_path(rows.sparkSession, "batch_names")
    written.write.parquet(names)
    return rows.sparkSession.read.schema(written.schema).parquet(names)


def read_batch_folders(batches: DataFrame, root: str) -> DataFrame:
    """``batch`` and ``value`` of each line in the folders of the named batches."""
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        for part in parts:
            for name in part["batch"].to_pylist():
                with files.open_input_stream(f"{folder}/batch={name}/{BATCH_FILE}") as text:
                    lines = re.split("\r\n|\r|\n", text.read().decode())[:-1]
                yield pa.RecordBatch.from_pydict({"batch": [name] * len(lines), "value": lines})

    return batches.repartition(shuffle_partitions(batches.sparkSession)).mapInArrow(read, "batch string, value string")


def word_batch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "word_batches")
    back = read_batch_folders(write_batch_folders(load(spark, data_dir, "word_stream", "seq"), root), root)
    return back.select(F.substring_index("batch", "-", -1).cast("long").alias("batch_ms"), F.col("value").alias("word"))


__all__ = ["cumulative_word_count", "resumable_word_count", "state_lookup", "word_global_count",
           "word_account_stream_join", "word_batch_folders"]


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

WORD_TOTALS_SQL = """
SELECT word, count(*) AS n FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL GROUP BY word
"""

WORD_BATCH_TOTALS_SQL = """
WITH words AS (SELECT DISTINCT * FROM word_stream WHERE word IS NOT NULL),
     counts AS (SELECT CAST(arrived_at AS DATE) AS day, word, count(*) AS n FROM words GROUP BY ALL)
SELECT d.day AS batch_day, c.word, CAST(coalesce(sum(c.n) FILTER (c.day = d.day), 0) AS BIGINT) AS n, CAST(sum(c.n) AS BIGINT) AS total
FROM (SELECT DISTINCT day FROM counts) d JOIN counts c ON c.day <= d.day
GROUP BY d.day, c.word
"""

WORD_ACCOUNT_STREAM_JOIN_SQL = """
SELECT w.seq, w.word, w.user_id, a.app, a.username
FROM (SELECT DISTINCT * FROM word_stream) w JOIN accounts a ON a.id = w.user_id
"""

WORD_BATCH_FOLDERS_SQL = """
SELECT (epoch_us(arrived_at) // 2000000 + 1) * 2000 AS batch_ms, word
FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL
"""
