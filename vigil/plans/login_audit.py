"""Jobs for those who look after the login log and its reports: log health, archives, evidence and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import login as L
from vigil.functions import risk as R
from vigil.functions.timeutil import utc_date
from vigil.operators.closest import closest_so_far
from vigil.operators.relational import reuse_result
from vigil.operators.scan import count_rows, prefix_scan
from vigil.plans.login import FLAG_ORDER, KEY, REPORT_COLUMNS, SCORED_RULES, materialized, own_histories, parsed_events, rank_events, risk_flags, with_outcome
from vigil.sources.files import collection_source, console_sink, text_scan
from vigil.sources.tables import load

LATE_AFTER = "interval 60 seconds"
LINE_KINDS = ["attempts", "successes", "rejects", "blank", "other"]


def classified(log: DataFrame) -> DataFrame:
    """Log rows with their arrival day, ``kind`` of line, whether it came late, and a digest of attempts and successes."""
    parts = F.when(L.matches_login_format(F.col("line")), L.split_login_line(F.col("line")))
    rows = log.select("seq", "received_at", "line", parts.alias("_parts"))
    rows = L.with_conversions(rows.withColumns({f"g_{name}": F.col("_parts")[i] for i, name in enumerate(L.FIELDS)}))
    kind = (F.when(F.col("line").isNull() | F.col("line").rlike(r"\A[ \t\r\n]*\z"), "blank").when(F.col("_parts").isNull(), "other")
            .when(F.col("reject_reason").isNotNull(), "rejects").when(F.upper("g_kind") == "EVALUATE", "attempts").otherwise("successes"))
    used = F.col("kind").isin("attempts", "successes")
    return rows.withColumn("kind", kind).select(
        "seq", "received_at", utc_date(F.col("received_at")).alias("day"), "kind",
        (used & (F.col("received_at") > F.col("ts") + F.expr(LATE_AFTER))).alias("late"), F.when(used, F.sha2("line", 256)).alias("digest"))


def log_quality(log: DataFrame) -> DataFrame:
    """Per arrival day: deliveries, redeliveries, each kind of line, lines sent again under a new ``seq``, and late ones.

    Lines are reduced to a digest before any shuffle. The first row of each
    digest is counted on its day, and the day's other rows are the resent ones,
    so equal lines never meet in one task.
    """
    rows = materialized(classified(log).where(F.col("day").isNotNull()), "classified_log")
    firsts = rows.groupBy("seq").agg(F.min(F.struct("received_at", "day", "kind", "late", "digest")).alias("row")).select("seq", "row.*")
    per_day = firsts.groupBy("day").agg(F.count("*").alias("kept"), *[F.count_if(F.col("kind") == k).alias(k) for k in LINE_KINDS],
                                        F.count_if("late").alias("late"))
    originals = (firsts.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min(F.struct("seq", "day")).alias("first"))
                 .groupBy(F.col("first.day").alias("day")).agg(F.count("*").alias("originals")))
    days = rows.groupBy("day").agg(F.count("*").alias("deliveries")).join(per_day, "day", "left").join(originals, "day", "left").na.fill(0)
    return days.select("day", "deliveries", (F.col("deliveries") - F.col("kept")).alias("redelivered"), *LINE_KINDS,
                       (F.col("attempts") + F.col("successes") - F.col("originals")).alias("resent"), "late")


def login_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health of the login log per day, also printed as a table."""
    quality = reuse_result(log_quality(load(spark, data_dir, "login_log")))  # one row per day, so it is cheap to keep
    console_sink(quality.orderBy("day"), rows=31)
    return quality


def read_report_archive(spark: SparkSession, path: str) -> DataFrame:
    """Report lines filed as text by month, as typed rows; ``month`` is the name of the folder.

    Fields are separated by single blanks, so an empty one doesn't shift the others.
    """
    field = F.split("value", " ", -1)
    number = lambda i: F.regexp_extract(F.get(field, i), r"=([^,}]*)", 1).try_cast("double")
    typed = {"app": F.get(field, 0), "username": F.get(field, 1), "uuid": F.get(field, 2), "ts": F.timestamp_millis(F.get(field, 3).try_cast("long")),
             "city": F.get(field, 4), "lon": number(5), "lat": number(6)}
    typed |= {f"risk_{flag}": F.get(field, i).try_cast("boolean") for i, flag in enumerate(FLAG_ORDER, start=7)}
    return text_scan(spark, path, ("month",)).select("month", *[typed[c].alias(c) for c in REPORT_COLUMNS if c != "seq"])


def with_greatest_similarity(attempts: DataFrame, successes: DataFrame) -> DataFrame:
    """Attempts from ``own_histories`` with ``similarity``: the greatest cosine of their password with an earlier one of the user.

    It is null without earlier logins. Different passwords are compared once per
    user, not per attempt, and passwords with the same characters not at all.
    """
    known = successes.select(*KEY, "seq", R.char_signature(F.col("password")).alias("sig")).groupBy(*KEY, "sig").agg(F.min("seq").alias("since"))
    new = attempts.where((F.col("n") > 0) & ~F.col("same_password")).select(*KEY, "sig").distinct()
    rises = materialized(closest_so_far(new, known, KEY), "closest_passwords")
    earlier = F.filter("rises", lambda r: r["since"] < F.col("seq"))
    similarity = F.when(F.col("same_password"), 1.0).when(F.col("n") > 0, F.array_max(F.transform(earlier, lambda r: r["cosine"])))
    return attempts.join(rises, [*KEY, "sig"], "left").withColumn("similarity", similarity).drop("rises")


def risk_evidence(events: DataFrame) -> DataFrame:
    """For each attempt flagged by a scored rule, the figures that the rules compared; no password appears."""
    ranked = rank_events(events)
    successes = events.where(F.col("kind") == "SUCCESS")
    attempts = with_greatest_similarity(materialized(own_histories(ranked), "attempt_histories"), successes)
    attempts = materialized(attempts.withColumn("familiar_password", F.col("similarity") > R.SIMILARITY_THRESHOLD), "attempt_similarities")
    attempts = attempts.where(F.greatest(*[risk_flags()[f"risk_{rule}"] for rule in SCORED_RULES]))

    first = successes.groupBy(*KEY, "city").agg(F.min("seq").alias("seq"))
    cities = prefix_scan(first.unionByName(attempts.select(*KEY, "seq").withColumn("asks", F.lit(True)), allowMissingColumns=True), KEY, ["seq"],
                         [count_rows("cities", when=F.col("asks").isNull())]).where("asks").select("seq", "cities")
    typing, typing_limit = R.typing_distances(F.col("features"), F.col("typing"))
    km = R.great_circle_km(F.col("last_lon"), F.col("last_lat"), F.col("lon"), F.col("lat"))
    return (attempts.join(cities, "seq")
            .select("seq", F.col("n").alias("logins"), F.col("cities").cast("long").alias("cities"), typing.alias("typing"),
                    typing_limit.alias("typing_limit"), "similarity", "last_seq", km.alias("km"),
                    ((F.unix_millis("ts") - F.unix_millis("last_ts")) / 3_600_000).alias("hours"),
                    "hour_logins", "hour_limit"))


def login_risk_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured values behind each flagged login attempt."""
    return risk_evidence(parsed_events(spark, data_dir))


#: Limits to try: km/h, greatest cosine, logins before the hour counts, and earlier attempts of the day.
TRIALS = [("speed", 300.0), ("speed", 750.0), ("speed", 1500.0), ("similarity", 0.65), ("similarity", 0.85), ("similarity", 0.95),
          ("timeslot", 2.0), ("timeslot", 5.0), ("timeslot", 20.0), ("total", 5.0), ("total", 10.0), ("total", 20.0)]


def threshold_trial(events: DataFrame, trials: list[tuple[str, float]]) -> DataFrame:
    """Attempts, users and failed logins that each rule would flag with another limit, one row per entry of ``trials``."""
    ranked = rank_events(events)
    attempts = materialized(own_histories(ranked, all_rules=True), "attempt_histories")
    judged = with_outcome(with_greatest_similarity(attempts, events.where(F.col("kind") == "SUCCESS")), events)
    rules = {
        "speed": lambda limit: (F.col("n") > 0) & R.impossible_travel(*map(F.col, ("ts", "lon", "lat", "last_ts", "last_lon", "last_lat")), limit),
        "similarity": lambda limit: F.col("similarity") <= limit,
        "timeslot": lambda limit: R.odd_timeslot(F.col("n"), F.col("hour_logins"), F.col("hour_limit"), limit),
        "total": lambda limit: F.col("earlier_today") > limit}
    hits = F.array_compact(F.array(*[F.when(rules[rule](limit), F.struct(F.lit(rule).alias("rule"), F.lit(float(limit)).alias("threshold")))
                                     for rule, limit in trials]))
    counted = judged.select(*KEY, "succeeded", F.explode(hits).alias("hit")).groupBy("hit.rule", "hit.threshold").agg(
        F.count("*").alias("flagged"), F.count_distinct(F.struct(*KEY)).alias("users"), F.count_if(~F.col("succeeded")).alias("failed"))
    listed = collection_source(events.sparkSession, [(rule, float(limit)) for rule, limit in trials], "rule string, threshold double")
    return listed.join(counted, ["rule", "threshold"], "left").na.fill(0, ["flagged", "users", "failed"])


def login_threshold_trial(spark: SparkSession, data_dir: str, trials: list[tuple[str, float]] = TRIALS) -> DataFrame:
    """What other limits of the risk rules would flag, to choose them by."""
    return threshold_trial(parsed_events(spark, data_dir), trials)
