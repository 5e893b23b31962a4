"""Word-stream jobs in batch form: running counts, windows, watermarks and late data.

``word_stream`` rows carry an arrival ``seq``, an event time ``event_ms`` and a
processing time ``arrived_at``. Every job counts redelivered rows (same seq)
once. The word ``a`` alone can be a third of the rows, so running counts use
``prefix_scan`` and window counts rely on partial aggregation; nothing groups
rows by word alone into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.scan import Scan, count_rows, prefix_scan
from vigil.sources.tables import load

WATERMARK_DELAY_MS = 2000
LATE_WINDOW_MS = 5000
ALLOWED_LATENESS_MS = 2000
# Sentence used by the window accumulator: "<word>的个数是<n>" ("the count of <word> is <n>").
COUNT_SENTENCE = "的个数是"


def word_rows(spark: SparkSession, data_dir: str, keep_null_words: bool = False) -> DataFrame:
    rows = load(spark, data_dir, "word_stream", "seq")
    return rows if keep_null_words else rows.where(F.col("word").isNotNull())


# ---------------------------------------------------------------- running state per word

def running_count(rows: DataFrame, key: str = "word", order: str = "seq") -> DataFrame:
    """Each row with ``n``: rows of its key up to and including it."""
    out = prefix_scan(rows, [key], [order], [count_rows("n")])
    return out.withColumn("n", F.col("n").cast("long"))


def word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_count(word_rows(spark, data_dir).select("seq", "word")).select("seq", "word", "n")


WORD_RUNNING_COUNT_SQL = """
SELECT seq, word, count(*) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL
"""


def count_trigger(rows: DataFrame, every: int = 3) -> DataFrame:
    """Rows whose running count is a multiple of ``every`` (the count is never cleared)."""
    return running_count(rows).where(F.col("n") % every == 0)


def word_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_trigger(word_rows(spark, data_dir).select("seq", "word")).select("seq", "word", "n")


WORD_COUNT_TRIGGER_SQL = """
SELECT seq, word, n FROM (
  SELECT seq, word, count(*) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
  FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL) WHERE n % 3 = 0
"""


def ttl_count(rows: DataFrame, ttl_seconds: int = 10, key: str = "word", ts: str = "arrived_at") -> DataFrame:
    """Running count per key that restarts at 1 after ``ttl_seconds`` or more without a row.

    Two prefix scans: the previous row's time and the running count, then
    the running count at the latest restart; n is the difference plus one.
    """
    first = prefix_scan(rows, [key], ["seq"],
                        [Scan("_prev_ts", "last", F.col(ts), inclusive=False), count_rows("_cnt")])
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts"))
    marked = first.withColumn("_restart", F.col("_prev_ts").isNull() | (gap >= ttl_seconds * 1_000_000))
    second = prefix_scan(marked, [key], ["seq"],
                         [Scan("_start_cnt", "last", F.when(F.col("_restart"), F.col("_cnt")))])
    return second.withColumn("n", (F.col("_cnt") - F.col("_start_cnt") + 1).cast("long")).drop(
        "_prev_ts", "_cnt", "_restart", "_start_cnt")


def word_ttl_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ttl_count(word_rows(spark, data_dir).select("seq", "word", "arrived_at")).select("seq", "word", "n")


# ---------------------------------------------------------------- processing-time windows

def windowed_counts(rows: DataFrame, size: str, slide: str | None = None, ts: str = "arrived_at") -> DataFrame:
    """Rows per (word, window) of ``ts``; windows are [start, end) aligned to the epoch."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (rows.groupBy("word", win.alias("w")).agg(F.count("*").alias("n"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def word_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_counts(word_rows(spark, data_dir), "5 seconds")


WORD_TUMBLING_COUNT_SQL = """
SELECT word, make_timestamp(floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5000000) AS window_start,
       make_timestamp(floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5000000 + 5000000) AS window_end,
       count(*) AS n
FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL GROUP BY 1, 2, 3
"""


def word_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_counts(word_rows(spark, data_dir), "10 seconds", "5 seconds")


def word_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 10 s window: the count and a sentence rendering it."""
    counts = windowed_counts(word_rows(spark, data_dir), "10 seconds")
    return counts.select("word", "window_start", "n",
                         F.concat(F.col("word"), F.lit(COUNT_SENTENCE), F.col("n").cast("string")).alias("result"))


def word_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 10 s window: the count with the bounds written as UTC text."""
    from vigil.functions.timeutil import utc_format
    counts = windowed_counts(word_rows(spark, data_dir), "10 seconds")
    fmt = "yyyy-MM-dd HH:mm:ss"
    return counts.select("word", "window_start", "n", utc_format(F.col("window_start"), fmt).alias("start_text"),
                         utc_format(F.col("window_end"), fmt).alias("end_text"))


def word_window_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and 10 s window: the count and the word's total over its windows so far.

    The running total runs over the per-window counts (one row per word and
    window), not over the rows themselves.
    """
    counts = windowed_counts(word_rows(spark, data_dir), "10 seconds")
    return prefix_scan(counts, ["word"], ["window_start"], [Scan("total", "sum", F.col("n"))]).select(
        "word", "window_start", "n", F.col("total").cast("long").alias("total"))


def merge_sessions(spans: DataFrame, gap_seconds: int, key: str, tie: str) -> DataFrame:
    """Join spans of activity ``(key, first, last, n)`` that lie at most ``gap_seconds`` apart.

    ``tie`` tells spans of a key with the same start apart. Spans may come from
    single rows or from sessions merged before. Two prefix scans per key do the
    work, so a word that is a third of the stream is still split over many
    tasks: the latest end so far marks session breaks, and the running count of
    breaks numbers the sessions.
    """
    order = ["first", tie]
    marked = prefix_scan(spans.select(key, "first", "last", "n", tie), [key], order,
                         [Scan("_until", "max", F.col("last"), inclusive=False)])
    gap = F.unix_micros("first") - F.unix_micros("_until")
    breaks = marked.withColumn("_break", F.col("_until").isNull() | (gap > gap_seconds * 1_000_000))
    numbered = prefix_scan(breaks, [key], order, [count_rows("_session", when=F.col("_break"))])
    return numbered.groupBy(key, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("_session")


def session_counts(rows: DataFrame, gap_seconds: int = 5, key: str = "word", ts: str = "arrived_at") -> DataFrame:
    """Rows per (key, activity session); a session closes after more than ``gap_seconds`` without the key."""
    spans = rows.select("seq", key, F.col(ts).alias("first"), F.col(ts).alias("last"), F.lit(1).alias("n"))
    return merge_sessions(spans, gap_seconds, key, "seq").select(
        key, F.col("first").alias("session_start"),
        (F.col("last") + F.make_dt_interval(secs=F.lit(float(gap_seconds)))).alias("session_end"), "n")


def word_session_count(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Rows per (word, activity session); a session closes after five seconds without that word."""
    return session_counts(word_rows(spark, data_dir), gap_seconds)


def word_sliding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row listed under each 10 s window (sliding by 5 s) that holds it."""
    rows = word_rows(spark, data_dir, keep_null_words=True)
    return rows.select(F.window("arrived_at", "10 seconds", "5 seconds").alias("w"), "seq", "word").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "seq", "word")


def _joined_in_order(items: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["word"]), "|")


def word_window_evict_concat(spark: SparkSession, data_dir: str, needle: str = "a") -> DataFrame:
    """Unkeyed 5 s windows; words containing ``needle`` are evicted, the rest joined by '|'."""
    rows = word_rows(spark, data_dir)
    kept = F.when(~F.contains(F.col("word"), F.lit(needle)), F.struct("seq", "word"))
    return (rows.groupBy(F.window("arrived_at", "5 seconds").alias("w"))
            .agg(F.collect_list(kept).alias("items"))
            .select(F.col("w.start").alias("window_start"), _joined_in_order(F.col("items")).alias("value")))


def word_hourly_top3(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The words ranked 1..k (dense) by count in each event-time hour."""
    rows = word_rows(spark, data_dir)
    counts = (rows.groupBy(F.window(F.timestamp_millis("event_ms"), "1 hour").start.alias("hour_start"), "word")
              .agg(F.count("*").alias("n")))
    ranked = counts.withColumn("rank", F.dense_rank().over(Window.partitionBy("hour_start").orderBy(F.desc("n"))))
    return ranked.where(F.col("rank") <= k).select("hour_start", "word", "n", F.col("rank").cast("int"))


WORD_HOURLY_TOP3_SQL = """
WITH c AS (SELECT make_timestamp((event_ms // 3600000) * 3600000000) AS hour_start, word, count(*) AS n
           FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY hour_start ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT hour_start, word, n, rank FROM r WHERE rank <= 3
"""


def microbatch_counts(rows: DataFrame, interval: str = "2 seconds") -> DataFrame:
    """Counts within each batch interval of arrival time on its own (works on streams too)."""
    return (rows.groupBy(F.window("arrived_at", interval).start.alias("batch_start"), "word")
            .agg(F.count("*").alias("n")))


def microbatch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return microbatch_counts(word_rows(spark, data_dir))


# ---------------------------------------------------------------- event time and lateness

def watermark_progress(rows: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Each row with the watermark after it: greatest event time so far less the delay."""
    out = prefix_scan(rows, [], ["seq"], [Scan("_max_event", "max", F.col("event_ms"))])
    return out.withColumn("watermark_ms", F.col("_max_event") - delay_ms).drop("_max_event")


def word_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark_progress(word_rows(spark, data_dir).select("seq", "event_ms")).select(
        "seq", "event_ms", "watermark_ms")


WORD_WATERMARK_PROGRESS_SQL = """
SELECT seq, event_ms, max(event_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 2000 AS watermark_ms
FROM (SELECT DISTINCT * FROM word_stream) WHERE word IS NOT NULL
"""


def classify_lateness(rows: DataFrame, size_ms: int = LATE_WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS,
                      lateness_ms: int = ALLOWED_LATENESS_MS, carried_max_ms: int | None = None) -> DataFrame:
    """Add ``window_start`` and ``status`` (on_time, late, too_late) to event rows.

    W is the greatest event time of all earlier rows (by seq) less the delay,
    E the end of the row's window less 1 ms. A row is on time if it is the
    first or W < E, late if E <= W < E + lateness, and too late otherwise.
    ``carried_max_ms`` is the greatest event time of rows seen before these
    (used when rows arrive in batches).
    """
    scanned = prefix_scan(rows, [], ["seq"], [Scan("_w", "max", F.col("event_ms"), inclusive=False)])
    if carried_max_ms is not None:
        scanned = scanned.withColumn("_w", F.greatest(F.col("_w"), F.lit(carried_max_ms)))
    start_ms = F.floor(F.col("event_ms") / size_ms).cast("long") * size_ms
    w = F.col("_w") - delay_ms
    e = F.col("_start_ms") + (size_ms - 1)
    status = (F.when(F.col("_w").isNull() | (w < e), F.lit("on_time"))
              .when(w < e + lateness_ms, F.lit("late"))
              .otherwise(F.lit("too_late")))
    return (scanned.withColumn("_start_ms", start_ms)
            .withColumn("status", status)
            .withColumn("window_start", F.timestamp_millis("_start_ms"))
            .drop("_w", "_start_ms"))


def emissions_of(classified: DataFrame) -> DataFrame:
    """Window emissions from rows already classified by ``classify_lateness``."""
    per_window = (classified.where(F.col("status") != "too_late")
                  .groupBy("window_start")
                  .agg(F.array_sort(F.collect_list(F.struct("seq", "word", (F.col("status") == "late").alias("late"))))
                       .alias("items")))
    items = F.col("items")
    on_time = F.filter(items, lambda x: ~x["late"])
    first = F.when(F.size(on_time) > 0,
                   F.array(F.array_join(F.transform(on_time, lambda x: x["word"]), "|"))).otherwise(
        F.array().cast("array<string>"))
    again = F.transform(F.filter(items, lambda x: x["late"]),
                        lambda late: F.array_join(F.transform(F.filter(items, lambda x: x["seq"] <= late["seq"]),
                                                              lambda x: x["word"]), "|"))
    return (per_window.select("window_start", F.posexplode(F.concat(first, again)).alias("pos", "value"))
            .select("window_start", (F.col("pos") + 1).cast("int").alias("emission"), "value"))


def event_window_concat(rows: DataFrame, size_ms: int = LATE_WINDOW_MS,
                        delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Windows of on-time rows, words joined in seq order; rows past the watermark are dropped."""
    classified = classify_lateness(rows, size_ms, delay_ms, 0)
    return (classified.where(F.col("status") == "on_time")
            .groupBy("window_start").agg(_joined_in_order(F.collect_list(F.struct("seq", "word"))).alias("value")))


def word_event_window_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_window_concat(word_rows(spark, data_dir).select("seq", "event_ms", "word"))


def late_window_emissions(rows: DataFrame, size_ms: int = LATE_WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS,
                          lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Every emission of every window: once with its on-time rows, then again for each late row.

    A re-emission carries all on-time and late rows of the window up to the
    late row. (On-time rows always precede late rows of their window in seq,
    since the watermark never goes back.)
    """
    return emissions_of(classify_lateness(rows, size_ms, delay_ms, lateness_ms))


def late_side_output(rows: DataFrame, size_ms: int = LATE_WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS,
                     lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Rows that arrived after their window's allowed lateness."""
    classified = classify_lateness(rows, size_ms, delay_ms, lateness_ms)
    return classified.where(F.col("status") == "too_late").select("seq", "event_ms", "word", "window_start")


def word_late_window_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_window_emissions(word_rows(spark, data_dir).select("seq", "event_ms", "word"))


def word_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Too-late rows as a side output; the main output (window emissions) is written alongside."""
    from vigil.session import work_path
    rows = word_rows(spark, data_dir).select("seq", "event_ms", "word")
    late_window_emissions(rows).write.parquet(work_path(spark, "word_window_emissions"))
    side = work_path(spark, "word_too_late")
    late_side_output(rows).write.parquet(side)
    return spark.read.parquet(side)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_WORDS = "(SELECT DISTINCT * FROM word_stream)"


def _window_sql(size_us: int) -> str:
    return f"make_timestamp((epoch_us(arrived_at) // {size_us}) * {size_us})"


WORD_SLIDING_COUNT_SQL = f"""
WITH r AS (SELECT * FROM {_WORDS} WHERE word IS NOT NULL),
     w AS (SELECT word, {_window_sql(5000000)} AS window_start FROM r
           UNION ALL SELECT word, {_window_sql(5000000)} - INTERVAL 5 SECOND FROM r)
SELECT word, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n FROM w GROUP BY 1, 2
"""

WORD_WINDOW_AGGREGATE_SQL = f"""
SELECT word, {_window_sql(10000000)} AS window_start, count(*) AS n,
       word || '{COUNT_SENTENCE}' || CAST(count(*) AS VARCHAR) AS result
FROM {_WORDS} WHERE word IS NOT NULL GROUP BY 1, 2
"""

WORD_WINDOW_BOUNDS_SQL = f"""
SELECT word, {_window_sql(10000000)} AS window_start, count(*) AS n,
       strftime({_window_sql(10000000)}, '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime({_window_sql(10000000)} + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS end_text
FROM {_WORDS} WHERE word IS NOT NULL GROUP BY 1, 2
"""

WORD_WINDOW_CUMULATIVE_SQL = f"""
WITH c AS (SELECT word, {_window_sql(10000000)} AS window_start, count(*) AS n
           FROM {_WORDS} WHERE word IS NOT NULL GROUP BY 1, 2)
SELECT word, window_start, n, sum(n) OVER (PARTITION BY word ORDER BY window_start)::BIGINT AS total FROM c
"""

WORD_SLIDING_ROWS_SQL = f"""
WITH r AS (SELECT seq, word, {_window_sql(5000000)} AS s FROM {_WORDS})
SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, seq, word FROM r
UNION ALL SELECT s - INTERVAL 5 SECOND, s + INTERVAL 5 SECOND, seq, word FROM r
"""

MICROBATCH_WORD_COUNT_SQL = f"""
SELECT {_window_sql(2000000)} AS batch_start, word, count(*) AS n FROM {_WORDS} WHERE word IS NOT NULL GROUP BY 1, 2
"""

WORD_SESSION_COUNT_SQL = f"""
WITH r AS (SELECT word, arrived_at FROM {_WORDS} WHERE word IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(arrived_at) OVER (PARTITION BY word ORDER BY arrived_at) IS NULL
                           OR arrived_at - lag(arrived_at) OVER (PARTITION BY word ORDER BY arrived_at)
                              > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS brk FROM r),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT word, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 5 SECOND AS session_end, count(*) AS n
FROM s GROUP BY word, sid
"""

WORD_TTL_COUNT_SQL = f"""
WITH r AS (SELECT seq, word, arrived_at,
                  lag(arrived_at) OVER (PARTITION BY word ORDER BY seq) AS prev FROM {_WORDS} WHERE word IS NOT NULL),
     g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) >= 10000000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM r)
SELECT seq, word, row_number() OVER (PARTITION BY word, seg ORDER BY seq) AS n FROM g
"""

WORD_WINDOW_EVICT_CONCAT_SQL = f"""
SELECT {_window_sql(5000000)} AS window_start,
       coalesce(string_agg(CASE WHEN NOT contains(word, 'a') THEN word END, '|' ORDER BY seq), '') AS value
FROM {_WORDS} WHERE word IS NOT NULL GROUP BY 1
"""

_CLASSIFIED = f"""
WITH r AS (SELECT seq, event_ms, word FROM {_WORDS} WHERE word IS NOT NULL),
     c AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w,
                  (event_ms // 5000) * 5000 AS start_ms FROM r),
     k AS (SELECT *, CASE WHEN w IS NULL OR w < start_ms + 4999 THEN 'on_time'
                          WHEN w < start_ms + 4999 + {{lateness}} THEN 'late' ELSE 'too_late' END AS status FROM c)
"""

WORD_EVENT_WINDOW_CONCAT_SQL = _CLASSIFIED.format(lateness=0) + """
SELECT make_timestamp(start_ms * 1000) AS window_start, string_agg(word, '|' ORDER BY seq) AS value
FROM k WHERE status = 'on_time' GROUP BY start_ms
"""

WORD_LATE_SIDE_OUTPUT_SQL = _CLASSIFIED.format(lateness=2000) + """
SELECT seq, event_ms, word, make_timestamp(start_ms * 1000) AS window_start FROM k WHERE status = 'too_late'
"""
