"""Erasure requests: remove accounts and everything that belongs to them from all stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.login import matches_login_format, split_login_line
from vigil.plans.chat import visit_number
from vigil.plans.login import KEY
from vigil.sources.connectors import typed_member, json_document
from vigil.sources.tables import load

#: What names the account of a row, by table. Log lines name it by app and username instead.
OWNERS: dict[str, Callable[[], Column]] = {
    "accounts": lambda: F.col("id"),
    "shop_orders": lambda: F.col("user_id"),
    "chat_messages": lambda: F.col("user_id"),
    "word_stream": lambda: F.col("user_id"),
    "exam_scores": lambda: F.col("stu_id"),
    "visit_lines": visit_number,
    "broker_records": lambda: typed_member(json_document(F.col("key")), "id", "BIGINT", "long"),
}


def with_owner(rows: DataFrame, table: str, requested: DataFrame) -> DataFrame:
    """Rows of ``table`` with ``_erase``: the requested account id that they belong to, else null."""
    if table == "login_log":
        fields = F.when(matches_login_format(F.col("line")), split_login_line(F.col("line")))
        named = rows.withColumn("_fields", fields).withColumns({"_app": F.col("_fields")[1], "_username": F.col("_fields")[3]})
        owners = requested.where(F.col("username").isNotNull()).select(F.col("app").alias("_app"), F.col("username").alias("_username"), F.col("id").alias("_erase"))
        return named.join(owners, ["_app", "_username"], "left").select(*rows.columns, "_erase")
    owners = requested.select(F.col("id").alias("_erase")).distinct()
    owned = rows.withColumn("_owner", OWNERS[table]().cast("long"))
    return owned.join(owners, F.col("_owner") == F.col("_erase"), "left").drop("_owner")


def erase_accounts(spark: SparkSession, data_dir: str, ids: DataFrame, out: str) -> DataFrame:
    """Write all tables anew under ``out`` without the rows of the accounts in ``ids``; the originals stay.

    Returns a receipt: for each requested id and table, the number of rows
    removed. Rows that name no account, malformed ones too, are kept.
    """
    accounts = load(spark, data_dir, "accounts").select("id", *KEY).distinct()
    requested = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).where("id is not null").distinct().join(accounts, "id", "left")
    tables, removed = [*OWNERS, "login_log"], None
    for table in tables:
        owned = with_owner(load(spark, data_dir, table), table, requested)
        owned.where(F.col("_erase").isNull()).drop("_erase").write.parquet(f"{out}/{table}.parquet")
        counts = owned.where(F.col("_erase").isNotNull()).groupBy(F.col("_erase").alias("id")).agg(F.count("*").alias("removed")).withColumn("table_name", F.lit(table))
        removed = counts if removed is None else removed.unionByName(counts)
    receipts = requested.select("id").distinct().select("id", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    return receipts.join(removed, ["id", "table_name"], "left").select("id", "table_name", F.coalesce("removed", F.lit(0)).cast("long").alias("removed"))
