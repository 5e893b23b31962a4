"""Jobs that join login risk with what users do: attack streaks, suspicious orders, account overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.functions.timeutil import utc_date
from vigil.operators.arrays import to_cents
from vigil.operators.relational import conform_schema
from vigil.operators.scan import Scan, default_buckets, order_splits, prefix_scan
from vigil.plans.login import KEY, flagged, login_risk_report, parsed_events, report_and_events, with_outcome
from vigil.session import work_path
from vigil.sources.tables import load

SESSION_GAP = "interval 30 minutes"
TAKEOVER_SPAN = "interval 24 hours"


def flagged_streaks(reports: DataFrame) -> DataFrame:
    """Runs of flagged attempts in a row within one session of a user, a session ending after 30 quiet minutes."""
    rows = reports.select(*KEY, "ts", "seq", flagged().alias("flagged"))
    order, splits = ["ts", "seq"], order_splits(rows, "ts", default_buckets(rows))
    rows = prefix_scan(rows, KEY, order, [Scan("prev_ts", "last", F.col("ts"), inclusive=False),
                                          Scan("prev_flagged", "last", F.col("flagged"), inclusive=False)], splits=splits)
    opens = F.coalesce(F.col("ts") > F.col("prev_ts") + F.expr(SESSION_GAP), F.lit(True))
    rows = rows.withColumn("opens", opens)
    first = F.col("flagged") & (F.col("opens") | ~F.col("prev_flagged"))
    rows = prefix_scan(rows.withColumn("first", first), KEY, order, [
        Scan("session_start", "last", F.when(F.col("opens"), F.col("ts"))),
        Scan("first_seq", "last", F.when(F.col("first"), F.col("seq")))], splits=splits)
    return rows.where("flagged").groupBy(*KEY, "first_seq").agg(
        F.min("session_start").alias("session_start"), F.min("ts").alias("streak_start"),
        F.max("ts").alias("streak_end"), F.count("*").alias("attempts"))


def user_session_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users under attack: every streak of flagged login attempts."""
    return flagged_streaks(login_risk_report(spark, data_dir))


def orders_after_logins(orders: DataFrame, logins: DataFrame) -> DataFrame:
    """Orders placed at most a day after a login of the same ``user_id``, with the latest such login."""
    login = F.struct(F.col("seq").alias("login_seq"), F.col("ts").alias("login_ts"))
    both = (orders.select("user_id", "ts", "seq", "amount", F.lit(True).alias("is_order"))
            .unionByName(logins.select("user_id", "ts", "seq", F.lit(None).cast("double").alias("amount"), F.lit(False).alias("is_order"))))
    # At equal times logins come first, so that an order sees them.
    scanned = prefix_scan(both, ["user_id"], ["ts", "is_order", "seq"], [Scan("login", "last", F.when(~F.col("is_order"), login))])
    recent = F.col("is_order") & (F.col("ts") <= F.col("login.login_ts") + F.expr(TAKEOVER_SPAN))
    return scanned.where(recent).select("seq", "user_id", "ts", "amount", "login.login_seq", "login.login_ts")


def risky_login_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible account takeovers: orders within a day after a flagged login that succeeded."""
    reports, events = report_and_events(spark, data_dir)
    risky = with_outcome(reports.where(flagged()), events).where("succeeded").select(*KEY, "seq", "ts")
    accounts = load(spark, data_dir, "accounts").select(F.col("id").alias("user_id"), *KEY)
    return orders_after_logins(load(spark, data_dir, "shop_orders", "seq"), risky.join(accounts, KEY))


ACTIVITY_SCHEMA = StructType().add("user_id", "long").add("ts", "timestamp").add("kind", "string").add("seq", "long").add("amount", "double")


def activity_table(events: DataFrame, accounts: DataFrame, orders: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Write logins, orders and messages as one table, in a folder per UTC day, and read it back."""
    users = accounts.select(F.col("id").alias("user_id"), *KEY).distinct()
    sources = {"login": events.where(F.col("kind") == "SUCCESS").drop("kind").join(users, KEY), "order": orders, "message": messages}
    rows = None
    for kind, source in sources.items():
        amount = F.col("amount") if kind == "order" else F.lit(None)
        part = conform_schema(source.select("seq", "user_id", "ts", amount.cast("double").alias("amount"), F.lit(kind).alias("kind")), ACTIVITY_SCHEMA)
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("ts").isNotNull()).withColumn("day", utc_date(F.col("ts")))
    rows.write.partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sessions(activities: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per user, what happened in each visit; a visit ends with a pause longer than ``gap``."""
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(f"{kind}s")
    # One row per user and moment, so that equal times can't fall into different sessions.
    moments = activities.groupBy("user_id", "ts").agg(count("login"), count("order"), count("message"), F.sum(to_cents(F.col("amount"))).alias("cents"))
    splits = order_splits(moments, "ts", default_buckets(moments))
    rows = prefix_scan(moments, ["user_id"], ["ts"], [Scan("before", "last", F.col("ts"), inclusive=False)], splits=splits)
    opens = F.col("before").isNull() | (F.col("ts") > F.col("before") + F.expr(gap))
    rows = prefix_scan(rows, ["user_id"], ["ts"], [Scan("session_start", "last", F.when(opens, F.col("ts")))], splits=splits)
    return rows.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), *[F.sum(n).alias(n) for n in ("logins", "orders", "messages")],
        (F.coalesce(F.sum("cents"), F.lit(0)) / 100).alias("spend"))


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users do per visit: logins, orders and messages, no more than 30 minutes apart."""
    return sessions(activity_table(parsed_events(spark, data_dir), load(spark, data_dir, "accounts"), load(spark, data_dir, "shop_orders", "seq"),
                                   load(spark, data_dir, "chat_messages"), work_path(spark, "activities")))


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per account: login attempts, flagged ones, last login, orders, spend and messages."""
    reports, events = report_and_events(spark, data_dir)
    attempts = reports.groupBy(*KEY).agg(F.count("*").alias("attempts"), F.count_if(flagged()).alias("flagged"))
    logins = events.where("kind = 'SUCCESS'").groupBy(*KEY).agg(F.max("ts").alias("last_login"))
    orders = load(spark, data_dir, "shop_orders", "seq").groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("orders"), F.sum(to_cents(F.col("amount"))).alias("cents"))
    messages = load(spark, data_dir, "chat_messages").groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("messages"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return (load(spark, data_dir, "accounts").select("id", *KEY).join(attempts, KEY, "left").join(logins, KEY, "left")
            .join(orders, "id", "left").join(messages, "id", "left")
            .select("id", *KEY, count("attempts").alias("attempts"), count("flagged").alias("flagged"), "last_login",
                    count("orders").alias("orders"), (count("cents") / 100).alias("spend"), count("messages").alias("messages")))
