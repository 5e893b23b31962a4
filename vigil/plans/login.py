"""Login-risk jobs: parse the log, build profiles, score attempts, export reports.

Key is (app, username); order is ``seq``. "History" of an attempt means the
SUCCESS rows of its key with a smaller seq, and ``n`` is their number.

Scale notes. The lines of a user meet in one task, so that all histories come
from one pass over lines that are shuffled and sorted once. A user may also hold a large share of all
lines. Those with more than ``BUSY_USER_LINES`` are spread over tasks instead:

* ``n`` and every success's ordinal come from ``prefix_scan`` (two-level,
  bucketed by seq).
* The last ten history rows are fetched by an equi-join on (user, ordinal),
  which spreads a hot user over its ordinals.
* "Seen before" tests (city, password signature) join to per-(user, value)
  first-seen tables built with partial aggregation.
* Time-slot counts are a prefix scan keyed by (user, weekday).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions import login as L
from vigil.functions import risk as R
from vigil.functions.formatting import decimal_text
from vigil.functions.timeutil import utc_format
from vigil.operators.closest import by_group, first_similar
from vigil.operators.histories import histories
from vigil.operators.ordering import element_at_position
from vigil.operators.scan import Scan, count_rows, default_buckets, order_splits, prefix_scan
from vigil.session import ship_package, work_path
from vigil.sources.tables import load

KEY = ["app", "username"]
#: The same for sorting, which is faster if the first values already differ; there are few apps.
SORTED_KEY = ["username", "app"]
REPORT_COLUMNS = ["seq", "app", "username", "uuid", "ts", "city", "lon", "lat",
                  "risk_area", "risk_device", "risk_inputfeature", "risk_similarity",
                  "risk_speed", "risk_timeslot", "risk_total"]
ATTEMPT_COLUMNS = ["seq", "app", "username", "uuid", "ts", "city", "lon", "lat", "features"]
SCORED_RULES = ["area", "inputfeature", "similarity", "speed", "timeslot"]
FLAG_ORDER = ["area", "device", "inputfeature", "similarity", "speed", "timeslot", "total"]


def materialized(df: DataFrame, name: str, unique: tuple[str, ...] = ()) -> DataFrame:
    """Cut lineage by writing ``df`` once to the shared folder and reading it back.

    For columns whose values hardly repeat (``unique``) no dictionary is tried, which takes long to fill and is then given up.
    """
    path = work_path(df.sparkSession, name)
    df.write.options(compression="zstd", **{f"parquet.enable.dictionary#{column}": "false" for column in unique}).parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- parsing

def convert_log(log: DataFrame) -> DataFrame:
    """Log rows (one per seq) in the login format, with captured and converted fields."""
    return L.with_conversions(L.captured(log.dropDuplicates(["seq"])))


def parse_login_log(log: DataFrame) -> DataFrame:
    """Typed login events of the accepted, convertible lines (with UTC calendar helpers)."""
    return L.login_events(convert_log(log))


def reject_login_log(log: DataFrame) -> DataFrame:
    """Lines in the login format that cannot be converted, with the reason."""
    return L.login_rejects(convert_log(log))


def parse_to_table(log: DataFrame, name: str = "login_parsed") -> DataFrame:
    """Parse ``login_log`` once into a written table of events and rejects.

    One regex pass per line feeds both outputs: accepted rows carry typed
    event columns, rejected rows their reason and the redacted line.
    """
    converted = convert_log(log)
    table = converted.select(*L.event_columns(), "received_at", "reject_reason",
                             F.when(F.col("reject_reason").isNotNull(), L.redacted_line()).alias("reject_line"))
    # A rejected line's password is of no use to anyone and must not be stored.
    table = table.withColumn("password", F.when(F.col("reject_reason").isNull(), F.col("password")))
    return materialized(table, name, ("seq", "ts", "uuid", "password", "received_at"))


def events_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).drop("received_at", "reject_reason", "reject_line")


def rejects_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "seq", "received_at", F.col("reject_reason").alias("reason"), F.col("reject_line").alias("line"))


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of ``login_log``, parsed once; the rejects stay in the same written table."""
    return events_of(parse_to_table(load(spark, data_dir, "login_log")))


def login_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted login lines as typed events; unconvertible lines go to a reject table."""
    parsed = parse_to_table(load(spark, data_dir, "login_log"))
    rejects_of(parsed).write.parquet(work_path(spark, "login_rejects"))
    return events_of(parsed).select(*L.LOGIN_COLUMNS)


def login_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with the login format whose time or numbers cannot be converted."""
    return rejects_of(parse_to_table(load(spark, data_dir, "login_log"))).select("seq", "received_at", "reason")


# ---------------------------------------------------------------- scoring

def with_success_ordinals(events: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Add ``n``: successes of the key up to this row (a success's own ordinal)."""
    return prefix_scan(events, KEY, ["seq"], [count_rows("n", when=F.col("kind") == "SUCCESS")],
                       splits=splits).withColumn("n", F.col("n").cast("long"))


#: Successes of a user whose histories are put together by one task.
HISTORY_BLOCK = 1000
#: A user with more lines than this is spread over tasks; the lines of any other user are kept together.
BUSY_USER_LINES = 200_000
#: All pairs of a user's different passwords are compared up to this number; beyond it, only those with a common key.
MANY_PASSWORDS = 20_000

LAST_LOGIN = {"last_seq": "seq", "last_ts": "ts", "last_lon": "lon", "last_lat": "lat"}


def _history_window(attempts: DataFrame, successes: DataFrame, keep: int) -> DataFrame:
    """Attempts with the typing profile of the last ``keep`` successes and the latest success's time and place.

    Each success gets its own history from a window over blocks of a user's
    successes, which overlap by ``keep`` - 1. An attempt then needs only the row
    of its latest success.
    """
    ship_package(attempts.sparkSession)
    block = lambda n: F.floor(n / HISTORY_BLOCK)
    hist = successes.where(F.col("n").isNotNull()).select(
        *KEY, F.col("n").alias("ord"), "features", *[F.col(c).alias(name) for name, c in LAST_LOGIN.items()],
        F.explode(F.array_distinct(F.array(block(F.col("n")), block(F.col("n") + (keep - 1))))).alias("_block"))
    recent = Window.partitionBy(*KEY, "_block").orderBy("ord").rowsBetween(1 - keep, 0)
    hist = hist.withColumn("typing", F.collect_list("features").over(recent)).where(F.col("_block") == block(F.col("ord")))
    hist = hist.withColumn("typing", R.typing_profile(F.col("typing")))
    return attempts.join(hist.drop("features", "_block").withColumnRenamed("ord", "n"), KEY + ["n"], "left")


def similar_passwords(ranked: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Sorted characters of passwords that are new to their user but resemble a known one, with the ``seq`` since when.

    Passwords are compared once per user and distinct set of characters: all
    with each other, or for users with very many of them only those that share
    one of the keys of ``risk.with_similarity_keys``, which leave out no similar
    pair.
    """
    used = ranked.select(*KEY, "kind", "seq", "password")
    if history is not None:
        used = used.unionByName(history.where(F.col("kind") == "SUCCESS").select(*used.columns))
    first = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("seq")))
    used = materialized(used.where(F.col("password").isNotNull()).groupBy(*KEY, R.char_signature(F.col("password")).alias("sig")).agg(
        first("SUCCESS").alias("since"), first("EVALUATE").alias("first_asked")), "passwords")
    used = used.withColumn("asked", F.col("since").isNull() | F.coalesce(F.col("first_asked") < F.col("since"), F.lit(False))).drop("first_asked")
    many = users_with_more_rows(used, MANY_PASSWORDS)
    if many is None:
        return materialized(first_similar(used, KEY, R.SIMILARITY_THRESHOLD), "similar_passwords")
    few = first_similar(used.join(F.broadcast(many), KEY, "left_anti"), KEY, R.SIMILARITY_THRESHOLD)
    return materialized(few.unionByName(_similar_by_keys(used.join(F.broadcast(many), KEY, "left_semi"))), "similar_passwords")


def _similar_by_keys(used: DataFrame) -> DataFrame:
    """The same for users with very many passwords, which are only compared if they share a key."""
    asked = R.with_similarity_keys(used.where("asked").select(*KEY, "sig"), "sig", asking=True)
    asked = asked.select(*KEY, "key", "sig", F.col("counts").alias("a_counts"), F.col("norm").alias("a_norm"))
    known = R.with_similarity_keys(used.where(F.col("since").isNotNull()), "sig").select(*KEY, "key", "since", "counts", "norm")
    near = (asked.join(known, KEY + ["key"])
            .where(R.cosine_of_counts(F.col("a_counts"), F.col("a_norm"), F.col("counts"), F.col("norm")) > R.SIMILARITY_THRESHOLD))
    return near.groupBy(*KEY, "sig").agg(F.min("since").alias("near_seq"))


def _hour_sums() -> dict[str, Column]:
    """Logins per hour of the day in 12 numbers to add up, each with the counts of two hours."""
    place = F.when(F.col("hour") % 2 == 1, F.lit(1 << 32)).otherwise(F.lit(1).cast("long"))
    return {f"_hours_{h}": F.when(F.col("hour").isin(h, h + 1), F.col("slot_logins") * place).otherwise(F.lit(0).cast("long")) for h in range(0, 24, 2)}


def _with_slot(rows: DataFrame) -> DataFrame:
    """Turn the added-up ``_hour_sums`` into the logins of the row's hour and the q of its weekday's hours."""
    counts = F.array(*[c for name in _hour_sums() for c in (F.col(name).bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(name, 32))])
    this_hour, limit = R.slot_logins(F.col("hour"), F.col("_hours"))
    return rows.withColumn("_hours", counts).withColumns({"hour_logins": this_hour, "hour_limit": limit}).drop("_hours", *_hour_sums())


def _slot_counts(attempts: DataFrame, successes: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Attempts with the earlier logins of their hour and weekday, from one scan that counts all 24 hours."""
    logins = successes.where(F.col("slot_logins") > 0).select(*KEY, "weekday", "hour", "seq", "slot_logins")
    both = attempts.withColumn("slot_logins", F.lit(0).cast("long")).withColumn("_asks", F.lit(True)).unionByName(logins, allowMissingColumns=True)
    counted = prefix_scan(both, KEY + ["weekday"], ["seq"], [Scan(name, "sum", value) for name, value in _hour_sums().items()], splits=splits)
    return _with_slot(counted.where("_asks")).drop("_asks", "slot_logins")


def _device_last_seen(attempts: DataFrame, successes: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Per attempt: the ordinal of the latest earlier success from the same device (exact string).

    The device is among the last ``keep`` history rows exactly when that
    ordinal is above ``n - keep``, so device strings never travel with the
    history window.
    """
    marks = successes.where(F.col("device").isNotNull()).select(
        *KEY, "device", "seq", F.col("n").alias("ord"), F.lit(None).cast("long").alias("a_seq"))
    probes = attempts.where(F.col("n") > 0).select(*KEY, "device", "seq", F.lit(None).cast("long").alias("ord"),
                                                    F.col("seq").alias("a_seq"))
    scanned = prefix_scan(marks.unionByName(probes), KEY + ["device"], ["seq"],
                          [Scan("device_ord", "last", F.col("ord"))], splits=splits)
    return scanned.where(F.col("a_seq").isNotNull()).select("a_seq", "device_ord")


def _attempts_today(attempts: DataFrame, splits: list[float] | None = None) -> DataFrame:
    counted = prefix_scan(attempts.select("seq", *KEY, "day"), KEY + ["day"], ["seq"],
                          [count_rows("earlier_today", inclusive=False)], splits=splits)
    return counted.select(F.col("seq").alias("a_seq"), "earlier_today")


HISTORY_SCHEMA = ("app string, username string, kind string, seq long, n long, ts timestamp, lon double, lat double, features array<double>, "
                  "city string, password string, device string, day date, weekday int, hour int, slot_logins long, day_attempts long")


def history_facts(ranked: DataFrame, keep: int = R.KEEP_LAST) -> DataFrame:
    """What the rules need to know of past events, as one row per user and value.

    The rows are those of successes with only some columns filled: a city or a
    password's characters with their first ``seq``, the last ``keep``
    successes with their ordinal ``n``, and the logins per weekday and hour
    (``slot_logins``). Attempts leave their number per day (``day_attempts``).
    Facts of several batches hold side by side, and facts of facts are facts.
    """
    success = F.col("kind") == "SUCCESS"
    latest = Window.partitionBy(*KEY).orderBy(F.desc("n"))
    recent = (ranked.where(success & F.col("n").isNotNull()).select(*KEY, "kind", "seq", "n", "features", "ts", "lon", "lat", "device")
              .withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= keep).drop("_place"))
    # One pass counts by each set of columns on its own; in the rows of one set, the values of the others are null.
    login, attempt = F.col("slot_logins") > 0, F.col("day_attempts") > 0
    values = {"city": F.when(success, F.col("city")), "password": F.when(success, R.char_signature(F.col("password"))),
              "weekday": F.when(login, F.col("weekday")), "hour": F.when(login, F.col("hour")), "day": F.when(attempt, F.col("day"))}
    times = F.greatest("slot_logins", "day_attempts").alias("times")
    counted = ranked.select(*KEY, "seq", times, *[value.alias(name) for name, value in values.items()]).groupingSets(
        [[*KEY, "city"], [*KEY, "password"], [*KEY, "weekday", "hour"], [*KEY, "day"]], *KEY, *values).agg(
        F.min("seq").alias("seq"), F.sum("times").alias("times"))
    counted = counted.where("city is not null or password is not null or weekday is not null or day is not null").withColumns({
        "kind": F.when(F.col("day").isNull(), "SUCCESS").otherwise("EVALUATE"),
        "slot_logins": F.when(F.col("weekday").isNotNull(), F.col("times")),
        "day_attempts": F.when(F.col("day").isNotNull(), F.col("times"))}).drop("times")
    facts = counted.unionByName(recent, allowMissingColumns=True)
    return facts.select(*[column.split(" ")[0] for column in HISTORY_SCHEMA.split(", ")])


def users_with_more_rows(rows: DataFrame, limit: int) -> DataFrame | None:
    """Users with more than ``limit`` rows, or None; there are few of them, however long the log is."""
    found = rows.groupBy(*KEY).count().where(F.col("count") > limit).select(*KEY)
    users = found.collect()
    return rows.sparkSession.createDataFrame(users, found.schema) if users else None


def _busy_users(events: DataFrame, history: DataFrame | None = None) -> DataFrame | None:
    """Users whose lines are too many for one task, or None."""
    rows = events.select(*KEY)
    return users_with_more_rows(rows if history is None else rows.unionByName(history.select(*KEY)), BUSY_USER_LINES)


def rank_events(events: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Events with their user's successes so far (``n``); ``history`` holds the facts of earlier events.

    If some users have very many lines, the column ``busy`` marks their events.
    """
    busy = _busy_users(events, history)
    quiet = events if busy is None else events.join(F.broadcast(busy), KEY, "left_anti")
    so_far = Window.partitionBy(*SORTED_KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = quiet.withColumn("n", F.count_if(F.col("kind") == "SUCCESS").over(so_far))
    if busy is not None:
        many = events.join(F.broadcast(busy), KEY, "left_semi")
        many = materialized(with_success_ordinals(many, order_splits(many, "seq", default_buckets(many))), "login_ordinals")
        ranked = ranked.withColumn("busy", F.lit(False)).unionByName(many.withColumn("busy", F.lit(True)))
    if history is not None:
        before = history.groupBy(*KEY).agg(F.max("n").alias("_before"))
        ranked = ranked.join(before, KEY, "left").withColumn("n", F.col("n") + F.coalesce("_before", F.lit(0))).drop("_before")
    one_if = lambda kind: F.when(F.col("kind") == kind, 1).otherwise(0).cast("long")
    return ranked.withColumns({"slot_logins": one_if("SUCCESS"), "day_attempts": one_if("EVALUATE")})


def score_attempts(events: DataFrame, all_rules: bool = False, keep: int = R.KEEP_LAST,
                   min_timeslot_logins: int = R.MIN_TIMESLOT_LOGINS,
                   daily_limit: int = R.DAILY_ATTEMPT_LIMIT) -> DataFrame:
    """One report row per EVALUATE event, flagged against its point-in-time history.

    ``events`` are parsed login events (one per seq). With ``all_rules`` the
    remembered-device and too-many-attempts-today rules are on as well;
    otherwise those two flags are false.
    """
    return score_ranked(rank_events(events), None, all_rules, keep, min_timeslot_logins, daily_limit)


def score_ranked(ranked: DataFrame, history: DataFrame | None = None, all_rules: bool = False, keep: int = R.KEEP_LAST,
                 min_timeslot_logins: int = R.MIN_TIMESLOT_LOGINS, daily_limit: int = R.DAILY_ATTEMPT_LIMIT) -> DataFrame:
    """The report on events from ``rank_events``, with the facts of all earlier events as ``history``."""
    return apply_rules(with_histories(ranked, history, all_rules, keep), all_rules, min_timeslot_logins, daily_limit, keep)


def with_histories(ranked: DataFrame, history: DataFrame | None = None, all_rules: bool = False, keep: int = R.KEEP_LAST) -> DataFrame:
    """The attempts among events from ``rank_events``, each with the history columns that ``apply_rules`` expects."""
    # A password that resembles a known one is itself known from then on, which is a fact like any other.
    near = similar_passwords(ranked, history)
    fact = {c: F.lit(None).cast(kind) for c, kind in (column.split(" ") for column in HISTORY_SCHEMA.split(", "))}
    fact |= {c: F.col(c) for c in KEY} | {"kind": F.lit("SUCCESS"), "seq": F.col("near_seq"), "password": F.col("sig")}
    facts = near.select(*[value.alias(c) for c, value in fact.items()])
    return own_histories(ranked, facts if history is None else history.unionByName(facts), all_rules, keep).withColumnRenamed(
        "same_password", "familiar_password")


def own_histories(ranked: DataFrame, history: DataFrame | None = None, all_rules: bool = False, keep: int = R.KEEP_LAST) -> DataFrame:
    """Like ``with_histories``, but passwords are only told apart (``same_password``) and not compared."""
    if "busy" in ranked.columns:
        many, few = (ranked.where(F.col("busy") == b).drop("busy") for b in (True, False))
        old_many = old_few = None
        if history is not None:
            users = F.broadcast(many.select(*KEY).distinct())
            old_many, old_few = (history.join(users, KEY, how) for how in ("left_semi", "left_anti"))
        found = _histories_together(few, old_few, all_rules, keep)
        return found.unionByName(_histories_spread(many, old_many, all_rules, keep).select(*found.columns))
    return _histories_together(ranked, history, all_rules, keep)


def _histories_together(ranked: DataFrame, history: DataFrame | None, all_rules: bool, keep: int) -> DataFrame:
    """Histories from one pass over the lines of each user, which are shuffled once and sorted once."""
    ship_package(ranked.sparkSession)
    attempt = F.col("kind") == "EVALUATE"
    # Logins need no id, and their own ordinals are counted again.
    rows = ranked.withColumns({"asks": attempt, "fact": F.lit(False), "n": F.lit(None).cast("long"), "uuid": F.when(attempt, F.col("uuid"))})
    if history is not None:
        rows = rows.unionByName(history.withColumns({"asks": F.lit(False), "fact": F.lit(True)}), allowMissingColumns=True)
    rows = rows.withColumns({"success": F.col("kind") == "SUCCESS", "sig": R.char_signature(F.col("password"))})
    rows = rows.select(*ATTEMPT_COLUMNS, "sig", "n", "asks", "fact", "success", "weekday", "hour", "slot_logins",
                       *(["device", "day", "day_attempts"] if all_rules else []))
    own = [*ATTEMPT_COLUMNS, "sig"]
    types = dict(rows.dtypes) | {name: dict(rows.dtypes)[c] for name, c in LAST_LOGIN.items()}
    schema = ", ".join([f"{c} {types[c]}" for c in own] + ["n long, hour_logins long, hour_limit long", f"typing {R.TYPING_PROFILE}"]
                       + [f"{c} {types[c]}" for c in LAST_LOGIN] + ["device_ord long, earlier_today long, city_seen boolean, same_password boolean"])
    placed = rows.repartition(*KEY).sortWithinPartitions(*SORTED_KEY, "seq")
    return placed.mapInArrow(by_group(KEY, lambda table, starts: histories(table, starts, own, LAST_LOGIN, keep)), schema)


def _histories_spread(ranked: DataFrame, history: DataFrame | None, all_rules: bool, keep: int) -> DataFrame:
    """The same histories from scans and joins that spread the lines of each user over tasks."""
    splits = order_splits(ranked, "seq", default_buckets(ranked))
    successes = ranked.where(F.col("kind") == "SUCCESS")
    attempts = ranked.where(F.col("kind") == "EVALUATE")
    if history is not None:
        successes = successes.unionByName(history.where(F.col("kind") == "SUCCESS"), allowMissingColumns=True)

    sig = R.char_signature(F.col("password"))
    first_seen = lambda value, name: successes.withColumn(name, value).where(F.col(name).isNotNull()).groupBy(*KEY, name).agg(F.min("seq").alias(f"{name}_since"))
    # Devices are compared on their own, so they need not travel with the attempts.
    base = attempts.withColumn("sig", sig).select(*ATTEMPT_COLUMNS, "n", "sig", "weekday", "hour")
    base = _slot_counts(base, successes, splits).join(first_seen(F.col("city"), "city"), KEY + ["city"], "left")
    joined = _history_window(base.join(first_seen(sig, "sig"), KEY + ["sig"], "left"), successes, keep)
    if all_rules:
        today = _attempts_today(attempts, splits)
        if history is not None:
            before = history.where(F.col("kind") == "EVALUATE").groupBy(*KEY, "day").agg(F.sum("day_attempts").alias("_before"))
            today = attempts.select(F.col("seq").alias("a_seq"), *KEY, "day").join(today, "a_seq").join(before, KEY + ["day"], "left").select(
                "a_seq", (F.col("earlier_today") + F.coalesce("_before", F.lit(0))).alias("earlier_today"))
        devices = _device_last_seen(attempts, successes, splits)
        joined = (joined.join(today, joined["seq"] == today["a_seq"], "left").drop("a_seq")
                  .join(devices, joined["seq"] == devices["a_seq"], "left").drop("a_seq"))
    else:
        joined = joined.withColumns({"device_ord": F.lit(None).cast("long"), "earlier_today": F.lit(None).cast("long")})
    seen = lambda since: F.coalesce(F.col(since) < F.col("seq"), F.lit(False))
    return joined.withColumns({"city_seen": seen("city_since"), "same_password": seen("sig_since")})


def apply_rules(history: DataFrame, all_rules: bool = False, min_timeslot_logins: int = R.MIN_TIMESLOT_LOGINS,
                daily_limit: int = R.DAILY_ATTEMPT_LIMIT, keep: int = R.KEEP_LAST) -> DataFrame:
    """The report's columns from an attempt and its point-in-time history columns."""
    return history.withColumns(risk_flags(all_rules, min_timeslot_logins, daily_limit, keep)).select(*REPORT_COLUMNS)


def risk_flags(all_rules: bool = False, min_timeslot_logins: int = R.MIN_TIMESLOT_LOGINS, daily_limit: int = R.DAILY_ATTEMPT_LIMIT,
               keep: int = R.KEEP_LAST) -> dict[str, Column]:
    """Flags from an attempt and its point-in-time history columns.

    Expects ``n``, ``city_seen``, ``typing`` (``risk.typing_profile`` of the
    last successes), ``device_ord`` (latest earlier success ordinal from the
    same device), ``last_ts``/``last_lon``/``last_lat``, ``familiar_password``,
    ``hour_logins``, ``hour_limit`` and ``earlier_today`` beside the attempt's
    own fields.
    """
    has_history = F.col("n") > 0
    flags = {
        "risk_area": has_history & ~F.col("city_seen"),
        "risk_inputfeature": has_history & R.typing_outlier(F.col("features"), F.col("typing")),
        "risk_similarity": has_history & ~F.coalesce(F.col("familiar_password"), F.lit(False)),
        "risk_speed": has_history & R.impossible_travel(F.col("ts"), F.col("lon"), F.col("lat"),
                                                        F.col("last_ts"), F.col("last_lon"), F.col("last_lat")),
        "risk_timeslot": R.odd_timeslot(F.col("n"), F.col("hour_logins"), F.col("hour_limit"), min_timeslot_logins),
    }
    if all_rules:
        flags["risk_device"] = has_history & ~F.coalesce(F.col("device_ord") > F.col("n") - keep, F.lit(False))
        flags["risk_total"] = F.coalesce(F.col("earlier_today") > daily_limit, F.lit(False))
    else:
        flags["risk_device"] = F.lit(False)
        flags["risk_total"] = F.lit(False)
    return flags


def write_report_table(report: DataFrame, path: str) -> DataFrame:
    """Write reports partitioned by the attempt's UTC month and read the table back."""
    by_month = report.withColumn("month", utc_format(F.col("ts"), "yyyy-MM"))
    by_month.write.partitionBy("month").mode("errorifexists").parquet(path)
    # The schema is given, as a report without rows leaves no file to infer it from.
    return report.sparkSession.read.schema(by_month.schema).parquet(path).select(*REPORT_COLUMNS)


def report_and_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written risk report and the login events that it judges."""
    events = parsed_events(spark, data_dir)
    return write_report_table(score_attempts(events), work_path(spark, "login_reports")), events


def login_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every attempt scored on new city, typing, password, travel and time slot."""
    return report_and_events(spark, data_dir)[0]


def login_risk_report_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the remembered-device and attempts-per-day rules switched on."""
    report = score_attempts(parsed_events(spark, data_dir), all_rules=True)
    return write_report_table(report, work_path(spark, "login_reports_all_rules"))


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = ["app", "username", "successes", "cities", "devices", "attempts", "slots",
                   "passwords", "features", "last_ts", "last_lon", "last_lat"]


def _slot_map(slot_rows: DataFrame) -> DataFrame:
    """(key, weekday, hour, cnt) rows to one nested weekday -> hour -> count map per key."""
    per_day = (slot_rows.groupBy(*KEY, "weekday")
               .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "cnt")))).alias("hours")))
    return (per_day.groupBy(*KEY)
            .agg(F.map_from_entries(F.array_sort(
                F.collect_list(F.struct("weekday", "hours")),
                lambda a, b: (a["weekday"] - b["weekday"]).cast("int"))).alias("slots")))


def _profile_state(events: DataFrame, keep: int) -> DataFrame:
    """Profile of every key that has events, with ``pending`` attempts after its last success.

    ``pending`` lets a later batch of rows be merged exactly: once another
    success arrives, pending attempts become counted attempts.
    """
    succ = events.where(F.col("kind") == "SUCCESS")
    totals = (events.groupBy(*KEY)
              .agg(F.count_if(F.col("kind") == "SUCCESS").alias("successes"),
                   F.max(F.when(F.col("kind") == "SUCCESS", F.col("seq"))).alias("last_seq"),
                   F.max_by(F.struct("ts", "lon", "lat"),
                            F.when(F.col("kind") == "SUCCESS", F.col("seq"))).alias("last")))
    attempts = (events.where(F.col("kind") == "EVALUATE").select(*KEY, "seq")
                .join(totals.select(*KEY, "last_seq"), KEY)
                .groupBy(*KEY)
                .agg(F.count_if(F.col("seq") < F.coalesce(F.col("last_seq"), F.lit(-1))).alias("attempts"),
                     F.count_if(F.col("seq") > F.coalesce(F.col("last_seq"), F.lit(-1))).alias("pending")))
    cities = (succ.select(*KEY, "city").distinct().groupBy(*KEY)
              .agg(F.array_sort(F.collect_list("city")).alias("cities")))
    passwords = (succ.select(*KEY, "password").distinct().groupBy(*KEY)
                 .agg(F.array_sort(F.collect_list("password")).alias("passwords")))
    latest = Window.partitionBy(*KEY).orderBy(F.col("seq").desc())
    recent = (succ.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= keep)
              .groupBy(*KEY)
              .agg(F.array_sort(F.collect_list(F.struct("seq", "device", "features"))).alias("_recent"))
              .select(*KEY, F.transform("_recent", lambda r: r["device"]).alias("devices"),
                      F.transform("_recent", lambda r: r["features"]).alias("features"),
                      F.transform("_recent", lambda r: r["seq"]).alias("recent_seqs")))
    slots = _slot_map(succ.groupBy(*KEY, "weekday", "hour").agg(F.count("*").alias("cnt")))
    return (totals.join(attempts, KEY, "left").join(cities, KEY, "left").join(passwords, KEY, "left")
            .join(recent, KEY, "left").join(slots, KEY, "left")
            .select(*KEY, F.col("successes").cast("long").alias("successes"), "cities", "devices",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    "slots", "passwords", "features",
                    F.col("last.ts").alias("last_ts"), F.col("last.lon").alias("last_lon"),
                    F.col("last.lat").alias("last_lat"),
                    F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
                    "recent_seqs", "last_seq"))


def profiles(events: DataFrame, keep: int = R.KEEP_LAST) -> DataFrame:
    """One profile row per key with at least one success."""
    return _profile_state(events, keep).where(F.col("successes") > 0).select(*PROFILE_COLUMNS)


def login_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's profile from all successes; written as a (sensitive) table."""
    path = work_path(spark, "login_profiles")
    profiles(parsed_events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select(*PROFILE_COLUMNS)


def _merge_slots(old: str, new: str):
    def add_hours(_, a, b):
        return F.map_zip_with(F.coalesce(a, F.create_map().cast("map<int,bigint>")),
                              F.coalesce(b, F.create_map().cast("map<int,bigint>")),
                              lambda _h, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))
    empty = F.create_map().cast("map<int,map<int,bigint>>")
    merged = F.map_zip_with(F.coalesce(F.col(old), empty), F.coalesce(F.col(new), empty), add_hours)
    return F.when(F.col(old).isNull(), F.col(new)).when(F.col(new).isNull(), F.col(old)).otherwise(
        F.map_from_entries(F.array_sort(F.map_entries(merged), lambda a, b: (a["key"] - b["key"]).cast("int"))))


def merge_profile_state(state: DataFrame, later_events: DataFrame, keep: int = R.KEEP_LAST) -> DataFrame:
    """Upsert the profiles of keys touched by ``later_events`` (all later in seq than ``state``).

    Keys without later rows pass through unchanged; touched keys are merged
    from the stored state and a profile of the later rows alone.
    """
    delta = _profile_state(later_events, keep)
    o = state.alias("o")
    d = delta.alias("d")
    joined = o.join(d, [F.col("o.app") == F.col("d.app"), F.col("o.username") == F.col("d.username")], "full_outer")
    touched = F.col("d.app").isNotNull()
    new_success = F.coalesce(F.col("d.successes"), F.lit(0)) > 0

    def pick(name):
        return F.when(touched & new_success, F.col(f"d.{name}")).otherwise(F.col(f"o.{name}"))

    def union_sorted(name):
        return F.when(F.col(f"o.{name}").isNull(), F.col(f"d.{name}")).when(
            F.col(f"d.{name}").isNull(), F.col(f"o.{name}")).otherwise(
            F.array_sort(F.array_distinct(F.concat(F.col(f"o.{name}"), F.col(f"d.{name}")))))

    def last_kept(name):
        both = F.concat(F.coalesce(F.col(f"o.{name}"), F.array()), F.coalesce(F.col(f"d.{name}"), F.array()))
        return F.when(F.col(f"o.{name}").isNull(), F.col(f"d.{name}")).when(
            F.col(f"d.{name}").isNull(), F.col(f"o.{name}")).otherwise(
            F.slice(both, F.greatest(F.size(both) - keep + 1, F.lit(1)), keep))

    old_pending = F.coalesce(F.col("o.pending"), F.lit(0))
    merged = joined.select(
        F.coalesce(F.col("d.app"), F.col("o.app")).alias("app"),
        F.coalesce(F.col("d.username"), F.col("o.username")).alias("username"),
        (F.coalesce(F.col("o.successes"), F.lit(0)) + F.coalesce(F.col("d.successes"), F.lit(0))).alias("successes"),
        union_sorted("cities").alias("cities"),
        last_kept("devices").alias("devices"),
        F.when(touched & new_success,
               F.coalesce(F.col("o.attempts"), F.lit(0)) + old_pending + F.col("d.attempts"))
         .otherwise(F.col("o.attempts")).alias("attempts"),
        _merge_slots("o.slots", "d.slots").alias("slots"),
        union_sorted("passwords").alias("passwords"),
        last_kept("features").alias("features"),
        pick("last_ts").alias("last_ts"), pick("last_lon").alias("last_lon"), pick("last_lat").alias("last_lat"),
        F.when(touched & new_success, F.col("d.pending"))
         .when(touched, old_pending + F.col("d.pending")).otherwise(F.col("o.pending")).alias("pending"),
        last_kept("recent_seqs").alias("recent_seqs"),
        F.greatest(F.col("o.last_seq"), F.col("d.last_seq")).alias("last_seq"),
    )
    return merged


def login_profile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile table from the first half of the log, then upsert the rest."""
    events = parsed_events(spark, data_dir)
    seqs = events.select("seq")
    total = seqs.count()
    split_seq = None
    if total:
        split_seq = element_at_position(seqs, [F.col("seq")], total // 2 + 1).first()["seq"]
    first = events.where(F.col("seq") <= F.lit(split_seq)) if split_seq is not None else events
    later = events.where(F.col("seq") > F.lit(split_seq)) if split_seq is not None else events.limit(0)

    first_path = work_path(spark, "login_profile_state")
    _profile_state(first, R.KEEP_LAST).write.parquet(first_path)
    state = spark.read.parquet(first_path)
    merged_path = work_path(spark, "login_profile_state")
    merge_profile_state(state, later).write.parquet(merged_path)
    return (spark.read.parquet(merged_path).where(F.col("successes") > 0)
            .select(*PROFILE_COLUMNS))


# ---------------------------------------------------------------- exports

def report_text_column():
    """The report line: ids, epoch ms, city, point, then the seven flags in name order."""
    point = F.concat(F.lit("GeoPoint{longitude="), decimal_text(F.col("lon")),
                     F.lit(", latitude="), decimal_text(F.col("lat")), F.lit("}"))
    parts = [F.col("app"), F.col("username"), F.col("uuid"), F.unix_millis("ts").cast("string"),
             F.col("city"), point] + [F.col(f"risk_{f}").cast("string") for f in FLAG_ORDER]
    return F.concat_ws(" ", *parts)


def report_text(reports: DataFrame) -> DataFrame:
    """Reports as space-separated text lines, with their seq."""
    return reports.select("seq", report_text_column().alias("line"))


def report_json_column():
    """The JSON document of a report row, with the report bean's field names (no password)."""
    return F.to_json(F.struct(
        F.col("app").alias("appName"), F.col("username"), F.col("uuid"),
        F.unix_millis("ts").alias("time"), F.col("city"),
        F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude")).alias("geoPoint"),
        F.struct(*[F.col(f"risk_{f}").alias(f.upper()) for f in FLAG_ORDER]).alias("risk")))


def report_json(reports: DataFrame) -> DataFrame:
    """Reports as JSON documents."""
    return reports.select("seq", report_json_column().alias("json"))


def login_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines written as text files and returned with their seq."""
    lines = report_text(login_risk_report(spark, data_dir))
    path = work_path(spark, "login_report_lines")
    lines.select("line").write.text(path)
    return lines


def login_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_json(login_risk_report(spark, data_dir))


def report_lookup(reports: DataFrame, requests: DataFrame, retention_ms: int = 5000) -> DataFrame:
    """Answer (app, username, uuid, asked_at) requests with the report retained at that time.

    A report is retained from its attempt time for ``retention_ms``; among
    several, the one with the greatest seq answers.
    """
    ids = KEY + ["uuid"]
    docs = reports.select(*[F.col(c).alias(f"_d_{c}") for c in ids], F.col("seq").alias("_d_seq"),
                          F.col("ts").alias("_d_ts"), report_json_column().alias("_d_json"))
    asks = requests.select(*ids, "asked_at")
    retention = F.make_dt_interval(secs=F.lit(retention_ms / 1000.0))
    cond = ([asks[c] == docs[f"_d_{c}"] for c in ids]
            + [docs["_d_ts"] <= asks["asked_at"], asks["asked_at"] < docs["_d_ts"] + retention])
    return (asks.join(docs, cond, "left")
            .groupBy(*ids, "asked_at")
            .agg(F.max_by("_d_json", "_d_seq").alias("report")))


def flagged() -> Column:
    """Whether any of the five scored rules flags the attempt."""
    return F.greatest(*[F.col(f"risk_{r}") for r in SCORED_RULES])


def daily_summary(reports: DataFrame) -> DataFrame:
    """Per app and UTC day: attempts, distinct users and counts of each flag."""
    return (reports.withColumn("day", F.to_date(utc_format(F.col("ts"), "yyyy-MM-dd")))
            .groupBy("app", "day")
            .agg(F.count("*").alias("attempts"),
                 F.count_distinct("username").alias("users"),
                 *[F.count_if(F.col(f"risk_{f}")).alias(f) for f in SCORED_RULES],
                 F.count_if(flagged()).alias("flagged")))


def login_risk_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(login_risk_report(spark, data_dir))


def user_risk_summary(reports: DataFrame) -> DataFrame:
    """Per user: attempts, attempts flagged by any of the five scored rules, counts per rule,
    the flagged share, and the first and last attempt times."""
    summary = (reports.groupBy(*KEY)
               .agg(F.count("*").alias("attempts"), F.count_if(flagged()).alias("flagged"),
                    *[F.count_if(F.col(f"risk_{f}")).alias(f) for f in SCORED_RULES],
                    F.min("ts").alias("first_attempt"), F.max("ts").alias("last_attempt")))
    return summary.withColumn("flagged_share", F.col("flagged") / F.col("attempts"))


def login_user_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_risk_summary(login_risk_report(spark, data_dir))


def with_outcome(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Attempts with ``succeeded``: a success of the same app, username and uuid exists, at any time."""
    key = ["app", "username", "uuid"]
    successes = events.where(F.col("kind") == "SUCCESS").select(*key, F.lit(True).alias("succeeded")).distinct()
    return attempts.join(successes, key, "left").withColumn("succeeded", F.coalesce("succeeded", F.lit(False)))


def login_source_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, city and hour, the users tried and the attempts that failed: many of both mean password guessing."""
    events = parsed_events(spark, data_dir)
    tried = with_outcome(events.where(F.col("kind") == "EVALUATE"), events)
    user, failed = F.struct("app", "username"), ~F.col("succeeded")
    return tried.groupBy("device", "city", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("attempts"), F.count_distinct(user).alias("users"),
        F.count_if(failed).alias("failed"), F.count_distinct(F.when(failed, user)).alias("failed_users"))


def login_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and risk rule, how many flagged and unflagged attempts went on to succeed."""
    judged = with_outcome(*report_and_events(spark, data_dir))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(f"risk_{r}"), F.lit(False)).alias("hit"))
                                for r in SCORED_RULES])).alias("r")
    hit, succeeded = F.col("r.hit"), F.col("succeeded")
    return judged.select("app", "succeeded", rules).groupBy("app", "r.rule").agg(
        F.count_if(hit).alias("flagged"), F.count_if(hit & succeeded).alias("flagged_succeeded"),
        F.count_if(~hit).alias("clear"), F.count_if(~hit & succeeded).alias("clear_succeeded"))
