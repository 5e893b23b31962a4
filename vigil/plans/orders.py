"""Shop order jobs: totals, per-user statistics and lists, sorting, set operations,
running per-user state, coupon rules and coupon awards.

``shop_orders`` may deliver a row more than once with the same seq; every job
here counts such copies once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil.operators import arrays as A
from vigil.operators.asof import asof_join
from vigil.operators.ordering import top_rows, with_positions
from vigil.operators.relational import partition_contents, partition_map, repartition_rows
from vigil.operators.scan import Scan, count_rows, prefix_scan
from vigil.session import ship_package, work_path
from vigil.sources.partition_writer import JsonLinesWriter, partition_sink, publish_files
from vigil.sources.tables import load


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shop_orders", "seq")


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "chat_messages")


# ---------------------------------------------------------------- aggregates

def category_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per category, grouped exactly as stored (null is a group)."""
    return orders(spark, data_dir).groupBy("category").agg(F.sum("amount").alias("total"))


CATEGORY_ORDER_TOTALS_SQL = """
SELECT category, sum(amount) AS total
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY category
"""


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: order count, total and largest amount (partial folds, then a merge)."""
    return (orders(spark, data_dir).groupBy("user_id")
            .agg(F.count("*").alias("orders"), F.sum("amount").alias("total"),
                 F.max("amount").alias("max_amount")))


USER_ORDER_STATS_SQL = """
SELECT user_id, count(*) AS orders, sum(amount) AS total, max(amount) AS max_amount
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY user_id
"""


def user_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("n"))


USER_ORDER_COUNTS_SQL = """
SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY user_id
"""


def order_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all amounts; 0 when there are none, as a fold from zero gives."""
    return orders(spark, data_dir).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))


ORDER_GRAND_TOTAL_SQL = """
SELECT coalesce(sum(amount), 0.0) AS total FROM (SELECT DISTINCT * FROM shop_orders)
"""


def order_total_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated orders and report their count and total from that same write.

    The metrics ride along the write as an ``Observation``; Spark keeps only
    the metrics of successful task attempts, so a retried task is not counted twice.
    """
    obs = Observation("written_orders")
    observed = orders(spark, data_dir).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))
    observed.write.parquet(work_path(spark, "orders_deduplicated"))
    m = obs.get
    return spark.createDataFrame([(int(m["rows"]), float(m["total"]))], "rows bigint, total double")


ORDER_TOTAL_OBSERVED_SQL = """
SELECT count(*) AS rows, coalesce(sum(amount), 0.0) AS total FROM (SELECT DISTINCT * FROM shop_orders)
"""


def order_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shop_orders").distinct()


ORDER_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM shop_orders"


def user_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per user and its running total over the user's months."""
    from vigil.functions.timeutil import utc_format
    from vigil.operators.analytic import running_over
    monthly = (orders(spark, data_dir).withColumn("month", utc_format(F.col("ts"), "yyyy-MM"))
               .groupBy("user_id", "month")
               .agg(F.sum("amount").alias("spend"), F.count("*").alias("orders")))
    return running_over(monthly, ["user_id"], F.col("month"), F.col("spend"), "to_date")


USER_MONTHLY_SPEND_SQL = """
WITH m AS (
  SELECT user_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, sum(amount) AS spend, count(*) AS orders
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1, 2)
SELECT user_id, month, spend, orders,
       sum(spend) OVER (PARTITION BY user_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS to_date
FROM m
"""


# ---------------------------------------------------------------- sorting

def top_orders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest orders by amount, ties by seq."""
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull())
    return (top_rows(rows, [F.col("amount").desc(), F.col("seq")], k)
            .select(F.col("position").cast("int"), "seq", "user_id", "category", "amount"))


TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, seq) AS INTEGER) AS position, seq, user_id, category, amount
FROM (SELECT DISTINCT * FROM shop_orders) WHERE amount IS NOT NULL ORDER BY amount DESC, seq LIMIT 5
"""


def order_sorted_by_exprs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in (user_id mod 3, seq) order with their 1-based position."""
    rows = orders(spark, data_dir).select("seq", "user_id")
    return (with_positions(rows, [F.pmod(F.col("user_id"), F.lit(3)), F.col("seq")])
            .select("position", "seq", "user_id"))


ORDER_SORTED_BY_EXPRS_SQL = """
SELECT row_number() OVER (ORDER BY user_id % 3, seq) AS position, seq, user_id
FROM (SELECT DISTINCT seq, user_id FROM shop_orders)
"""


# ---------------------------------------------------------------- set operations

def order_chat_users_union(spark: SparkSession, data_dir: str) -> DataFrame:
    o = orders(spark, data_dir).select(F.lit("orders").alias("source"), "user_id")
    c = chats(spark, data_dir).select(F.lit("chats").alias("source"), "user_id")
    return o.unionByName(c)


ORDER_CHAT_USERS_UNION_SQL = """
SELECT 'orders' AS source, user_id FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'chats' AS source, user_id FROM chat_messages
"""


def order_chat_users_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders(spark, data_dir).select("user_id").intersect(chats(spark, data_dir).select("user_id"))


ORDER_CHAT_USERS_INTERSECT_SQL = """
SELECT user_id FROM shop_orders INTERSECT SELECT user_id FROM chat_messages
"""


def order_users_without_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids of orders whose user never chatted, one row per order."""
    o = orders(spark, data_dir).select("user_id")
    c = chats(spark, data_dir).select("user_id").distinct()
    return o.join(c, "user_id", "left_anti")


ORDER_USERS_WITHOUT_CHAT_SQL = """
SELECT user_id FROM (SELECT DISTINCT * FROM shop_orders) o
WHERE NOT EXISTS (SELECT 1 FROM chat_messages c WHERE c.user_id = o.user_id)
"""


# ---------------------------------------------------------------- partitions

def order_repartition(spark: SparkSession, data_dir: str, n: int = 3, shuffle: bool = True) -> DataFrame:
    return repartition_rows(load(spark, data_dir, "shop_orders"), n, shuffle)


ORDER_REPARTITION_SQL = "SELECT * FROM shop_orders"


def amounts_in_cents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example partition function: each order's amount in whole cents."""
    for b in batches:
        cents = (b["amount"] * 100).round()
        yield pd.DataFrame({"seq": b["seq"], "user_id": b["user_id"], "cents": cents.astype("Int64")})


def order_partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-partition function over the orders' Arrow batches."""
    return partition_map(orders(spark, data_dir), amounts_in_cents, "seq bigint, user_id bigint, cents bigint")


def order_partition_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which order seqs each partition holds."""
    return partition_contents(orders(spark, data_dir), "seq")


def order_partition_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the orders to a writer with one connection per partition, then read what it published."""
    folder = work_path(spark, "orders_partition_sink")
    partition_sink(orders(spark, data_dir), partial(JsonLinesWriter, folder), partial(publish_files, folder))
    return spark.read.schema("seq bigint, user_id bigint, category string, amount double").json(folder)


# ---------------------------------------------------------------- per-user arrays

def _amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull())
    return A.ordered_list(rows, ["user_id"], "seq", F.col("amount"), "amounts")


def user_amounts_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: amounts in cents, keeping those of at least 100 currency units."""
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull())
    cents = A.ordered_list(rows, ["user_id"], "seq", A.to_cents(F.col("amount")), "all_cents")
    return cents.select("user_id", F.filter("all_cents", lambda c: c >= 10000).alias("cents"))


def user_amounts_fold(spark: SparkSession, data_dir: str, seed: float = 10.0) -> DataFrame:
    """Per user: amounts folded left from a seed, and the cents joined by commas."""
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull())
    lists = (rows.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "amount"))).alias("p")))
    amounts = F.transform("p", lambda x: x["amount"])
    return lists.select(
        "user_id",
        A.fold(amounts, F.lit(seed), lambda acc, a: acc + a).alias("folded"),
        F.array_join(F.transform("p", lambda x: A.to_cents(x["amount"]).cast("string")), ",").alias("joined"))


def user_orders_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: (seq, category, amount) structs sorted by amount descending, seq ascending."""
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull())
    lists = rows.groupBy("user_id").agg(F.collect_list(F.struct("seq", "category", "amount")).alias("o"))
    return lists.select("user_id", A.sort_structs(F.col("o"), "amount", True, "seq").alias("orders"))


def user_amounts_chunks(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Per user: amounts in seq order cut into chunks of ``size``."""
    return _amount_lists(spark, data_dir).select("user_id", A.chunks(F.col("amounts"), size, size).alias("chunks"))


def user_daily_amounts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: one amount list per UTC day, and the same lists flattened one level."""
    from vigil.functions.timeutil import utc_date
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull()).withColumn("day", utc_date(F.col("ts")))
    per_day = A.ordered_list(rows, ["user_id", "day"], "seq", F.col("amount"), "amounts")
    days = (per_day.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("day", "amounts"))).alias("d"))
            .select("user_id", F.transform("d", lambda x: x["amounts"]).alias("days")))
    return days.select("user_id", "days", F.flatten("days").alias("flat"), F.size("days").alias("n_days"))


# ---------------------------------------------------------------- running per-user state

def order_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its user's running average amount (nulls left out)."""
    rows = orders(spark, data_dir).where(F.col("amount").isNotNull()).select("seq", "user_id", "amount")
    # Exact decimal sums make the two-level scan independent of summation order.
    scanned = prefix_scan(rows, ["user_id"], ["seq"],
                          [Scan("_sum", "sum", F.col("amount").cast("decimal(38,10)")), count_rows("_cnt")])
    return scanned.select("seq", "user_id", (F.col("_sum").cast("double") / F.col("_cnt")).alias("avg_amount"))


ORDER_RUNNING_AVERAGE_SQL = """
SELECT seq, user_id, avg(amount) OVER (PARTITION BY user_id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_amount
FROM (SELECT DISTINCT * FROM shop_orders) WHERE amount IS NOT NULL
"""


def _first_seen_categories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = orders(spark, data_dir).where(F.col("category").isNotNull()).select("seq", "user_id", "category")
    first = rows.groupBy("user_id", "category").agg(F.min("seq").alias("first_seq"))
    return rows, first


def order_running_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the user's distinct categories so far, in first-seen order.

    Built from the per-(user, category) first-seen table: an order sees every
    category first seen at or before it.
    """
    rows, first = _first_seen_categories(spark, data_dir)
    firsts = first.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "category"))).alias("_firsts"))
    return (rows.join(firsts, "user_id")
            .select("seq", "user_id",
                    F.transform(F.filter("_firsts", lambda f: f["first_seq"] <= F.col("seq")),
                                lambda f: f["category"]).alias("categories")))


def order_running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the user's category-to-count map so far.

    Every order probes each category its user ever bought (a short list),
    and a prefix scan keyed by (user, category) counts that category's orders
    up to the probe. No user's order list is ever gathered in one place.
    """
    rows = orders(spark, data_dir).where(F.col("category").isNotNull()).select("seq", "user_id", "category")
    cats = rows.select("user_id", "category").distinct()
    probes = (rows.select(F.col("seq").alias("probe"), "user_id").join(cats, "user_id")
              .withColumn("seq", F.col("probe")))
    marks = rows.withColumn("probe", F.lit(None).cast("long"))
    both = marks.unionByName(probes).withColumn("_is_probe", F.col("probe").isNotNull())
    counted = prefix_scan(both, ["user_id", "category"], ["seq", "_is_probe"],
                          [count_rows("n", when=~F.col("_is_probe"))])
    entries = F.array_sort(F.collect_list(F.struct("category", F.col("n").cast("long").alias("n"))))
    return (counted.where(F.col("_is_probe") & (F.col("n") > 0))
            .groupBy(F.col("probe").alias("seq"), "user_id")
            .agg(F.map_from_entries(entries).alias("histogram")))


def order_rule_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the coupon rule in force for its category when it arrived."""
    rows = orders(spark, data_dir).select("seq", "user_id", "category", "amount")
    rules = load(spark, data_dir, "coupon_rules").select("seq", "category", "threshold", "coupon")
    return asof_join(rows, rules, "category", "seq", ["threshold", "coupon"]).select(
        "seq", "user_id", "category", "amount", "rule_seq", "threshold", "coupon")


ORDER_RULE_ASOF_SQL = """
SELECT o.seq, o.user_id, o.category, o.amount, r.seq AS rule_seq, r.threshold, r.coupon
FROM (SELECT DISTINCT seq, user_id, category, amount FROM shop_orders) o
LEFT JOIN coupon_rules r ON r.category = o.category
 AND r.seq = (SELECT max(seq) FROM coupon_rules r2 WHERE r2.category = o.category AND r2.seq < o.seq)
"""


# ---------------------------------------------------------------- coupons

COUPON_SCHEMA = ("seq bigint, user_id bigint, category string, amount double, status string, "
                 "total double, shortfall double, coupon double")


def accrue(accrual: int, cents: int, has_rule: bool, threshold_cents, coupon):
    """One order's step of the coupon accrual, in whole cents.

    Returns the new accrual and the order's (status, total, shortfall, coupon).
    The accrual always grows by the order; with a rule, reaching the
    threshold awards the coupon and resets the accrual to zero.
    """
    accrual += int(cents)
    total = accrual / 100.0
    if not has_rule:
        return accrual, ("no_rule", total, None, None)
    if accrual >= int(threshold_cents):
        return 0, ("award", total, None, coupon)
    return accrual, ("short", total, (int(threshold_cents) - accrual) / 100.0, None)


def award_frame(b: pd.DataFrame, results: list) -> pd.DataFrame:
    status, total, shortfall, coupon = (list(x) for x in zip(*results)) if results else ([], [], [], [])
    return pd.DataFrame({"seq": b["seq"].values, "user_id": b["user_id"].values, "category": b["category"].values,
                         "amount": b["amount"].values, "status": status, "total": total,
                         "shortfall": pd.array(shortfall, dtype="Float64"),
                         "coupon": pd.array(coupon, dtype="Float64")})


def _award_coupons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential accrual over one partition sorted by (user, category, seq).

    A key's rows are contiguous, so the accrual is carried across Arrow
    batches and reset at each new key; no key's rows are ever held in memory
    together.
    """
    current, accrual = None, 0
    for b in batches:
        results = []
        for user, cat, cents, has_rule, threshold, value in zip(
                b["user_id"].tolist(), b["category"].tolist(), b["cents"].tolist(), b["has_rule"].tolist(),
                b["threshold_cents"].tolist(), b["coupon"].tolist()):
            if (user, cat) != current:
                current, accrual = (user, cat), 0
            accrual, result = accrue(accrual, cents, has_rule, threshold, value)
            results.append(result)
        yield award_frame(b, results)


def attach_coupon_rules(orders_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Orders with a category and amount, in cents, with the rule in force attached as of each order."""
    rows = (orders_df.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
            .select("seq", "user_id", "category", "amount"))
    with_rule = asof_join(rows, rules.select("seq", "category", "threshold", "coupon"),
                          "category", "seq", ["threshold", "coupon"])
    return with_rule.select(
        "seq", "user_id", "category", "amount",
        A.to_cents(F.col("amount")).alias("cents"),
        F.col("rule_seq").isNotNull().alias("has_rule"),
        A.to_cents(F.col("threshold")).alias("threshold_cents"),
        "coupon")


def coupon_awards(orders_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Award a category's coupon when a user's accrued spend reaches the rule's threshold.

    The rule in force is attached as of each order (a rule applies to strictly
    later orders). Accrual is a sequential scan per (user, category) with a
    reset after each award, which no associative aggregate expresses. Keys
    are hash-partitioned, each partition is sorted by (key, seq), and one
    ``mapInPandas`` call per partition streams through it.
    """
    prepared = attach_coupon_rules(orders_df, rules)
    ship_package(orders_df.sparkSession)
    ordered = prepared.repartition("user_id", "category").sortWithinPartitions("user_id", "category", "seq")
    return ordered.mapInPandas(_award_coupons, COUPON_SCHEMA)


def coupon_awards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon_awards(orders(spark, data_dir), load(spark, data_dir, "coupon_rules"))


def coupon_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon rule: orders while it was in force, awards, users reached, cost and revenue."""
    rules = load(spark, data_dir, "coupon_rules").select("seq", "category", "threshold", "coupon")
    judged = coupon_awards(orders(spark, data_dir), rules).select("seq", "user_id", "category", "amount", "status")
    award = F.col("status") == "award"
    totals = asof_join(judged, rules, "category", "seq", ["threshold"]).where(F.col("rule_seq").isNotNull()).groupBy("rule_seq").agg(
        F.count("*").alias("orders"), F.count_if(award).alias("awards"), F.count_distinct(F.when(award, F.col("user_id"))).alias("users"),
        F.sum(A.to_cents(F.col("amount"))).alias("cents"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return rules.withColumnRenamed("seq", "rule_seq").join(totals, "rule_seq", "left").select(
        "rule_seq", "category", "threshold", "coupon", *[count(c).alias(c) for c in ("orders", "awards", "users")],
        (count("awards") * F.col("coupon")).alias("cost"), (count("cents") / 100).alias("revenue"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_AMOUNTS = "(SELECT DISTINCT * FROM shop_orders WHERE amount IS NOT NULL)"

USER_AMOUNTS_MAP_FILTER_SQL = f"""
SELECT user_id, coalesce(list(CAST(round(amount::DECIMAL(38,10) * 100) AS BIGINT) ORDER BY seq)
       FILTER (WHERE round(amount::DECIMAL(38,10) * 100) >= 10000), []) AS cents
FROM {_AMOUNTS} GROUP BY user_id
"""

USER_AMOUNTS_FOLD_SQL = f"""
SELECT user_id, list_reduce(list_prepend(10.0, list(amount ORDER BY seq)), lambda a, b: a + b) AS folded,
       string_agg(CAST(CAST(round(amount::DECIMAL(38,10) * 100) AS BIGINT) AS VARCHAR), ',' ORDER BY seq) AS joined
FROM {_AMOUNTS} GROUP BY user_id
"""

USER_ORDERS_SORTED_SQL = f"""
SELECT user_id, list({{'seq': seq, 'category': category, 'amount': amount}} ORDER BY amount DESC, seq) AS orders
FROM {_AMOUNTS} GROUP BY user_id
"""

USER_AMOUNTS_CHUNKS_SQL = f"""
WITH l AS (SELECT user_id, list(amount ORDER BY seq) AS a FROM {_AMOUNTS} GROUP BY user_id)
SELECT user_id, list_transform(range(0, len(a), 3), lambda s: a[s + 1:s + 3]) AS chunks FROM l
"""

USER_DAILY_AMOUNTS_FLATTEN_SQL = f"""
WITH d AS (SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, list(amount ORDER BY seq) AS a
           FROM {_AMOUNTS} GROUP BY 1, 2),
     u AS (SELECT user_id, list(a ORDER BY day) AS days FROM d GROUP BY user_id)
SELECT user_id, days, flatten(days) AS flat, CAST(len(days) AS INTEGER) AS n_days FROM u
"""

ORDER_RUNNING_CATEGORIES_SQL = """
WITH o AS (SELECT DISTINCT seq, user_id, category FROM shop_orders WHERE category IS NOT NULL),
     f AS (SELECT user_id, category, min(seq) AS first_seq FROM o GROUP BY 1, 2)
SELECT o.seq, o.user_id, list(f.category ORDER BY f.first_seq) AS categories
FROM o JOIN f ON f.user_id = o.user_id AND f.first_seq <= o.seq GROUP BY o.seq, o.user_id
"""

ORDER_RUNNING_HISTOGRAM_SQL = """
WITH o AS (SELECT DISTINCT seq, user_id, category FROM shop_orders WHERE category IS NOT NULL),
     c AS (SELECT a.seq, a.user_id, b.category, count(*) AS n
           FROM o a JOIN o b ON a.user_id = b.user_id AND b.seq <= a.seq GROUP BY 1, 2, 3)
SELECT seq, user_id, map(list(category ORDER BY category), list(n ORDER BY category)) AS histogram
FROM c GROUP BY seq, user_id
"""
