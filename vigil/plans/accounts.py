"""Account jobs: search pages, deletes as new snapshots, labels, file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.relational import case_label, delete_by_ids, filter_suffix, paged_search
from vigil.session import work_path
from vigil.sources.tables import load

ACCOUNT_COLUMNS = ["id", "app", "username", "name", "sex", "password", "birth_day", "photo", "email", "created_at"]
IMAGE_SUFFIXES = [".jpg", ".jpeg", ".gif", ".png"]
# Labels: 女 is female, 男 is male, 性别未知 is "sex unknown".
FEMALE, MALE, UNKNOWN = "女", "男", "性别未知"


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "accounts")


def account_paged_search(spark: SparkSession, data_dir: str, column: str = "name", value: str | None = "a",
                         page: int = 1, size: int = 1000) -> DataFrame:
    """One page of accounts whose ``column`` contains ``value``, by id; no passwords."""
    page_rows = paged_search(accounts(spark, data_dir), column, value, page, size)
    return page_rows.select(F.col("position").cast("long"), "id", "app", "username", "name")


ACCOUNT_PAGED_SEARCH_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY id) AS position, id, app, username, name
               FROM accounts WHERE contains(name, 'a')) WHERE position BETWEEN 1 AND 1000
"""


def delete_accounts(table: DataFrame, ids: DataFrame, snapshot_path: str) -> DataFrame:
    """Write the accounts without ``ids`` as a new snapshot and return that snapshot."""
    delete_by_ids(table, ids).write.parquet(snapshot_path)
    return table.sparkSession.read.parquet(snapshot_path).select(*ACCOUNT_COLUMNS)


def account_photo_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_suffix(accounts(spark, data_dir), "photo", IMAGE_SUFFIXES).select("id", "photo")


ACCOUNT_PHOTO_IMAGES_SQL = """
SELECT id, photo FROM accounts
WHERE suffix(photo, '.jpg') OR suffix(photo, '.jpeg') OR suffix(photo, '.gif') OR suffix(photo, '.png')
"""


def account_sex_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex code to label with a CASE expression; everything but 0 falls to the default."""
    return accounts(spark, data_dir).select("id", "name", case_label(F.col("sex"), {0: FEMALE}, MALE).alias("sex_label"))


ACCOUNT_SEX_CASE_SQL = f"SELECT id, name, CASE WHEN sex = 0 THEN '{FEMALE}' ELSE '{MALE}' END AS sex_label FROM accounts"


def register_sex_label(spark: SparkSession, name: str = "sex_label") -> str:
    """Register a SQL function mapping 1, 0 and other codes to labels (null stays null).

    It is a SQL-bodied function, so it runs in the JVM like any built-in.
    """
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(code INT) RETURNS STRING RETURN
                  CASE WHEN code IS NULL THEN NULL WHEN code = 1 THEN '{MALE}' WHEN code = 0 THEN '{FEMALE}'
                       ELSE '{UNKNOWN}' END""")
    return name


def account_sex_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    fn = register_sex_label(spark)
    accounts(spark, data_dir).createOrReplaceTempView("vigil_accounts")
    return spark.sql(f"SELECT id, name, {fn}(sex) AS sex_label FROM vigil_accounts")


ACCOUNT_SEX_UDF_SQL = f"""
SELECT id, name, CASE WHEN sex IS NULL THEN NULL WHEN sex = 1 THEN '{MALE}' WHEN sex = 0 THEN '{FEMALE}'
       ELSE '{UNKNOWN}' END AS sex_label FROM accounts
"""


def accounts_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accounts as JSON lines and read them back with an inferred schema."""
    path = work_path(spark, "accounts_json")
    accounts(spark, data_dir).write.option("ignoreNullFields", "false").json(path)
    return spark.read.json(path)


def accounts_object_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save typed account records and reload them with the declared schema."""
    table = accounts(spark, data_dir)
    path = work_path(spark, "accounts_records")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*ACCOUNT_COLUMNS)


ACCOUNTS_OBJECT_ROUNDTRIP_SQL = "SELECT " + ", ".join(ACCOUNT_COLUMNS) + " FROM accounts"
