"""Joins to one row per key where a single key may hold a large share of all rows.

An ordinary join sends all rows of a key to one task. Here a key gets ``parts``
by its share of the rows, its rows are dealt to these parts, and the other
side's one row is repeated for each. Aggregates need none of this: they are
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: No part holds much more than one in so many of all rows.
SHARES = 1000


def parts(n: Column, total: int) -> Column:
    """Into how many parts a key with ``n`` of ``total`` rows is split, at least one."""
    return F.ceil(n * SHARES / F.lit(max(total, 1))).alias("parts")


def spread(rows: DataFrame, keys: DataFrame, key: list[str], number: Column) -> DataFrame:
    """Add each row's ``parts`` and ``part``, dealt by the whole ``number``.

    ``keys`` has each key once with its ``parts``. Only keys of several parts
    are broadcast: each has over a thousandth of all rows, so they are under a thousand.
    """
    frequent = keys.where("parts > 1").select(*key, "parts")
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    return dealt.withColumn("part", F.pmod(number, F.col("parts")))


def meet(rows: DataFrame, table: DataFrame, key: list[str], how: str = "inner", few: bool = False) -> DataFrame:
    """Join rows that have ``parts`` and ``part`` to a table of one row per ``key`` and ``parts``.

    Where the caller has counted the keys and found them ``few``, the table is broadcast and the rows stay where they are.
    """
    if few:
        return rows.join(F.broadcast(table), [*key, "parts"], how)
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return rows.join(table.withColumn("part", each), [*key, "parts", "part"], how)
