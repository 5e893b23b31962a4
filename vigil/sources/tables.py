"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def once_per_seq(df: DataFrame, key: str = "seq") -> DataFrame:
    """Drop redeliveries: rows that share ``key`` are copies, so keep one per key.

    The shuffle is hash-partitioned on a unique-ish key, so it spreads evenly
    even when a few users or words dominate the table.
    """
    return df.dropDuplicates([key])


def load(spark: SparkSession, data_dir: str, name: str, dedup_key: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, name)
    return once_per_seq(df, dedup_key) if dedup_key else df
