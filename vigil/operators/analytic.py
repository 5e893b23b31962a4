"""Ranks and running totals over ordered values, balanced for large groups.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one
task. When the ordering is on a value with ties (salaries, scores), the
same answers come from the small table of distinct (group, value) pairs:
aggregate first (partial aggregation absorbs hot groups), rank or sum that
table, then join it back on (group, value). Row numbers inside a tie group
come from a prefix count, so even one huge tie group is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.scan import count_rows, prefix_scan


def _value_table(df: DataFrame, group: list[str], value: str) -> DataFrame:
    return (df.groupBy(*group, value)
            .agg(F.count("*").alias("_rows"), F.sum(F.col(value)).alias("_value_sum")))


def _join_back(df: DataFrame, table: DataFrame, group: list[str], value: str, cols: list[str]) -> DataFrame:
    t = table.select(*[F.col(c).alias(f"_t_{c}") for c in group + [value]], *cols)
    cond = [df[c].eqNullSafe(t[f"_t_{c}"]) for c in group + [value]]
    return df.join(t, cond, "left").drop(*[f"_t_{c}" for c in group + [value]])


def rank_by_value(df: DataFrame, group: list[str], value: str, name: str = "r",
                  dense: bool = False, ascending: bool = True) -> DataFrame:
    """``rank`` (ties share, gaps) or ``dense_rank`` of ``value`` within ``group``.

    Nulls sort first when ascending, as the lowest value.
    """
    key = F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()
    t = _value_table(df, group, value)
    w = Window.partitionBy(*group).orderBy(key)
    if dense:
        t = t.withColumn(name, F.dense_rank().over(w))
    else:
        t = t.withColumn(name, (F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)) + 1).cast("int"))
    return _join_back(df, t, group, value, [name])


def row_number_by_value(df: DataFrame, group: list[str], value: str, tie: str, name: str = "r") -> DataFrame:
    """1, 2, 3 within ``group`` by ``value`` ascending (nulls first), ties by ``tie``.

    The rank of the value gives the offset; the row number inside each
    (group, value) tie group finishes it.
    """
    ranked = rank_by_value(df, group, value, "_rank")
    within = prefix_scan(ranked, [*group, value], [tie], [count_rows("_within")])
    return within.withColumn(name, (F.col("_rank") + F.col("_within") - 1).cast("int")).drop("_rank", "_within")


def running_total_by_value(df: DataFrame, group: list[str], value: str, name: str = "running") -> DataFrame:
    """Sum of the non-null values in the group that are at most this row's value.

    Ties share one total (a RANGE frame); rows with a null value get null.
    """
    t = _value_table(df, group, value)
    w = Window.partitionBy(*group).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn(name, F.when(F.col(value).isNotNull(), F.sum("_value_sum").over(w).cast("long")))
    return _join_back(df, t, group, value, [name])


def group_total(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """The group's sum of ``value`` on every row (null groups form one group)."""
    t = df.groupBy(*group).agg(F.sum(F.col(value)).cast("long").alias(name))
    renamed = t.select(*[F.col(c).alias(f"_t_{c}") for c in group], name)
    cond = [df[c].eqNullSafe(renamed[f"_t_{c}"]) for c in group]
    return df.join(renamed, cond, "left").drop(*[f"_t_{c}" for c in group])


def position_by_value(df: DataFrame, value: str, tie: str, name: str = "position",
                      descending: bool = False) -> DataFrame:
    """Global 1-based position ordered by ``value`` (nulls first ascending, last descending), then ``tie``."""
    ranked = rank_by_value(df, [], value, "_rank", ascending=not descending)
    within = prefix_scan(ranked, [value], [tie], [count_rows("_within")])
    return within.withColumn(name, (F.col("_rank") + F.col("_within") - 1).cast("long")).drop("_rank", "_within")


def running_over(df: DataFrame, group: list[str], order: Column, value: Column, name: str) -> DataFrame:
    """Running sum per group over an already small table (one row per group and period)."""
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))
