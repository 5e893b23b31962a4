"""Chat message jobs: tokens, word counts, banned-word filters and masking, and
the visit-line report that parses raw text in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.asof import asof_join
from vigil.operators.matching import containing
from vigil.operators.relational import blocklist_filter, filter_like
from vigil.operators.scan import count_rows, prefix_scan
from vigil.session import work_path
from vigil.sources.tables import load

MASK = "**"
NO_MATCH = "&&"
NO_WORD_YET = "^^"
WHITESPACE = r"\s+"


def tokens(text: Column) -> Column:
    """Tokens split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(text, WHITESPACE), lambda t: F.length(t) > 0)


def chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = load(spark, data_dir, "chat_messages")
    return msgs.select("seq", F.posexplode(tokens(F.col("text"))).alias("pos", "word")).select(
        "seq", (F.col("pos") + 1).alias("position"), "word")


def word_count(lines: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each whitespace-separated token (partial counts per task, then merged)."""
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"))


def chat_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all chat messages, also saved as 'word n' text lines."""
    counts = word_count(load(spark, data_dir, "chat_messages"), "text")
    path = work_path(spark, "chat_word_counts")
    counts.select(F.concat_ws(" ", "word", F.col("n").cast("string"))).write.text(path)
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate(" ", F.reverse("value"))
    return lines.select(F.substring("value", F.lit(1), cut).alias("word"),
                        F.substring_index("value", " ", -1).cast("long").alias("n"))


CHAT_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM chat_messages)
WHERE length(word) > 0 GROUP BY word
"""


def banned_terms(rules: DataFrame) -> DataFrame:
    """Words whose latest rule (by seq) adds them."""
    latest = rules.groupBy("word").agg(F.max_by("sign", "seq").alias("sign"))
    return latest.where(F.col("sign") == "+").select(F.col("word").alias("term"))


def chat_blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = load(spark, data_dir, "chat_messages").select("seq", "user_id", "text")
    return blocklist_filter(msgs, "text", banned_terms(load(spark, data_dir, "mask_rules")))


CHAT_BLOCKLIST_FILTER_SQL = """
WITH last AS (SELECT word, arg_max(sign, seq) AS sign FROM mask_rules GROUP BY word),
     terms AS (SELECT word FROM last WHERE sign = '+')
SELECT seq, user_id, text FROM chat_messages m
WHERE text IS NULL OR NOT EXISTS (SELECT 1 FROM terms t WHERE contains(m.text, t.word))
"""


def chat_complaint_contacts(spark: SparkSession, data_dir: str, pattern: str = "%broken%refund%") -> DataFrame:
    """Messages that match a LIKE pattern, with the sender's name and mail address where there is an account."""
    found = filter_like(load(spark, data_dir, "chat_messages").select("seq", "user_id", "text"), "text", pattern)
    senders = load(spark, data_dir, "accounts").select(F.col("id").alias("user_id"), "name", "email")
    return found.join(senders, "user_id", "left").select("seq", "user_id", "text", "name", "email")


CHAT_COMPLAINT_CONTACTS_SQL = """
SELECT m.seq, m.user_id, m.text, a.name, a.email FROM chat_messages m LEFT JOIN accounts a ON a.id = m.user_id
WHERE m.text LIKE '%broken%refund%'
"""


def _keyless_asof(rows: DataFrame, rules: DataFrame, cols: list[str]) -> DataFrame:
    k = "_all"
    return asof_join(rows.withColumn(k, F.lit(1)), rules.withColumn(k, F.lit(1)), k, "seq", cols).drop(k)


def mask_latest_word(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Mask each message with the latest rule word before it (the sign is ignored)."""
    tagged = _keyless_asof(messages.select("seq", "text"), rules.select("seq", "word"), ["word"])
    text, word = F.col("text"), F.col("word")
    masked = (F.when(text.isNull(), F.lit(None))
              .when(F.col("rule_seq").isNull(), F.concat(text, F.lit(NO_WORD_YET)))
              .when(F.contains(text, word), F.replace(text, word, F.lit(MASK)))
              .otherwise(F.concat(text, F.lit(NO_MATCH))))
    return tagged.select("seq", masked.alias("masked"))


def mask_latest_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mask_latest_word(load(spark, data_dir, "chat_messages"), load(spark, data_dir, "mask_rules"))


def banned_periods(rules: DataFrame) -> DataFrame:
    """When each word was on the banned list: ``(word, added, removed)`` by seq, ``removed`` null while it still is.

    '+' adds a word that is absent; any other sign removes it.
    """
    by_word = Window.partitionBy("word").orderBy("seq")
    signs = rules.select("seq", "word", (F.coalesce(F.col("sign"), F.lit("")) == "+").alias("present"))
    changes = signs.withColumn("_before", F.coalesce(F.lag("present").over(by_word), F.lit(False))).where("present <> _before")
    return changes.select("word", "present", F.col("seq").alias("added"), F.lead("seq").over(by_word).alias("removed")).where("present").drop("present")


def mask_word_list(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Mask each message with every word of the list in force, one word after another.

    Only words in the message's own text can act, apart from those with an
    asterisk, which a mask may complete.
    """
    texts, banned = messages.select("seq", "text"), banned_periods(rules)
    hits = containing(texts, "text", banned, "word", always=F.contains(F.col("word"), F.lit("*"))).where(
        (F.col("added") < F.col("seq")) & (F.col("removed").isNull() | (F.col("removed") >= F.col("seq"))))
    words = hits.groupBy("seq").agg(F.array_sort(F.collect_list(F.struct("added", "word"))).alias("words"))
    masked = F.aggregate("words", F.col("text"), lambda text, w: F.replace(text, w["word"], F.lit(MASK)))
    return texts.join(words, "seq", "left").select("seq", F.when(F.col("words").isNull(), F.col("text")).otherwise(masked).alias("masked"))


def mask_word_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mask_word_list(load(spark, data_dir, "chat_messages"), load(spark, data_dir, "mask_rules"))


def word_hits(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per word that was ever banned, the messages sent meanwhile and those that contained it.

    The messages of a period are the difference of two running counts, at its
    end and at its start, so they are never paired with the words.
    """
    periods = banned_periods(rules.where(F.col("word").isNotNull()))
    ends = periods.select(F.explode(F.array("added", "removed")).alias("seq")).where(F.col("seq").isNotNull()).distinct()
    both = messages.select("seq", F.lit(False).alias("end")).unionByName(ends.withColumn("end", F.lit(True)))
    sent = prefix_scan(both, [], ["seq", "end"], [count_rows("sent", when=~F.col("end"))]).where("end").select("seq", "sent")
    at = lambda name: sent.select(F.col("seq").alias(name), F.col("sent").alias(f"sent_{name}"))
    counted = periods.join(at("added"), "added").join(at("removed"), "removed", "left").groupBy("word").agg(
        F.sum(F.coalesce("sent_removed", F.lit(messages.count())) - F.col("sent_added")).alias("messages"))
    hits = containing(messages.select("seq", "user_id", "ts", "text"), "text", periods, "word").where(
        (F.col("added") < F.col("seq")) & (F.col("removed").isNull() | (F.col("removed") >= F.col("seq"))))
    per_word = hits.groupBy("word").agg(F.count("*").alias("hits"), F.count_distinct("user_id").alias("users"), F.max("ts").alias("last_hit"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return counted.join(per_word, "word", "left").select("word", number("messages"), number("hits"), number("users"), "last_hit")


def mask_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages and users each banned word caught while it was on the list."""
    return word_hits(load(spark, data_dir, "chat_messages"), load(spark, data_dir, "mask_rules"))


MASK_WORD_HITS_SQL = """
WITH rules AS (SELECT DISTINCT seq, word, coalesce(sign = '+', false) AS adds FROM mask_rules WHERE word IS NOT NULL),
     periods AS (SELECT *, lead(seq) OVER (PARTITION BY word ORDER BY seq) AS until FROM rules)
SELECT p.word, count(m.seq) AS messages, count(m.seq) FILTER (contains(m.text, p.word)) AS hits,
       count(DISTINCT m.user_id) FILTER (contains(m.text, p.word)) AS users, max(m.ts) FILTER (contains(m.text, p.word)) AS last_hit
FROM periods p LEFT JOIN chat_messages m ON m.seq > p.seq AND (p.until IS NULL OR m.seq <= p.until)
WHERE p.adds GROUP BY p.word
"""


def _visit_field(index: int) -> Column:
    return F.get(F.split(F.regexp_replace("value", r"^\s+", ""), WHITESPACE), index)


def visit_number(index: int = 1) -> Column:
    """Field ``index`` of a visit line in ``value``, null unless it is an integer; the first one is the visitor's id."""
    text = _visit_field(index)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def parse_visit_lines(lines: DataFrame, id_field: int = 1, day_field: int = 2, count_field: int = 3) -> DataFrame:
    """Whitespace-separated visit lines to (id, day, visits); malformed lines are dropped."""
    day = F.to_date(F.try_to_timestamp(_visit_field(day_field), F.lit("yyyy/M/d")))
    parsed = lines.select(visit_number(id_field).alias("id"), day.alias("day"), visit_number(count_field).alias("visits"))
    return parsed.where(F.col("id").isNotNull() & F.col("day").isNotNull() & F.col("visits").isNotNull())


def cumulative_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user and month, and each user's running total over months, in SQL."""
    lines = load(spark, data_dir, "visit_lines", "line_id")
    parse_visit_lines(lines).createOrReplaceTempView("vigil_visits")
    monthly = spark.sql("""
        SELECT id, date_format(trunc(day, 'month'), 'yyyy-MM') AS month, sum(visits) AS visits
        FROM vigil_visits GROUP BY id, trunc(day, 'month')""")
    monthly.createOrReplaceTempView("vigil_monthly_visits")
    return spark.sql("""
        SELECT id, month, visits,
               sum(visits) OVER (PARTITION BY id ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS to_date
        FROM vigil_monthly_visits""")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHAT_TOKENS_SQL = """
WITH t AS (SELECT seq, list_filter(regexp_split_to_array(text, '\\s+'), lambda x: length(x) > 0) AS toks
           FROM chat_messages WHERE text IS NOT NULL)
SELECT seq, CAST(i AS INTEGER) AS position, toks[i] AS word FROM t, range(1, len(toks) + 1) AS r(i)
"""

CUMULATIVE_VISITS_SQL = """
WITH l AS (SELECT DISTINCT line_id, value FROM visit_lines),
     f AS (SELECT regexp_split_to_array(regexp_replace(value, '^\\s+', ''), '\\s+') AS p FROM l),
     v AS (SELECT TRY_CAST(p[2] AS BIGINT) AS id, try_strptime(p[3], '%Y/%-m/%-d') AS day,
                  TRY_CAST(p[4] AS BIGINT) AS visits
           FROM f WHERE len(p) >= 4 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[4], '[+-]?[0-9]+')),
     m AS (SELECT id, strftime(day, '%Y-%m') AS month, sum(visits)::BIGINT AS visits
           FROM v WHERE id IS NOT NULL AND day IS NOT NULL AND visits IS NOT NULL GROUP BY 1, 2)
SELECT id, month, visits, sum(visits) OVER (PARTITION BY id ORDER BY month)::BIGINT AS to_date FROM m
"""
