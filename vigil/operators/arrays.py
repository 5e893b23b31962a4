"""Per-key ordered lists and array transformations (map, filter, fold, sort, chunk, flatten).

Lists are gathered with ``collect_list`` of (order, value) structs and sorted
afterwards, because the arrival order of rows inside a group is not defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(df: DataFrame, key: list[str], order: str, value: Column, name: str) -> DataFrame:
    """One row per key with ``value`` of its rows, ordered by ``order``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), value.alias("v"))))
    return df.groupBy(*key).agg(F.transform(pairs, lambda p: p["v"]).alias(name))


def to_cents(amount: Column) -> Column:
    """Money to whole cents, rounded half away from zero (exact on the decimal text)."""
    return F.round(amount.cast("decimal(38,10)") * 100, 0).cast("long")


def map_filter(values: Column, fn, predicate) -> Column:
    return F.filter(F.transform(values, fn), predicate)


def fold(values: Column, zero: Column, fn) -> Column:
    return F.aggregate(values, zero, fn)


def chunks(values: Column, size: int = 3, step: int = 3) -> Column:
    """Consecutive slices of ``size`` every ``step`` elements; a short last chunk is kept."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(step))
    return F.when(F.size(values) == 0, F.array()).otherwise(
        F.transform(starts, lambda s: F.slice(values, s + 1, size)))


def sort_structs(values: Column, field: str, descending: bool = True, tie: str | None = None) -> Column:
    """Sort an array of structs by one field (either way), then by ``tie`` ascending."""
    def cmp(a, b):
        x, y = a[field], b[field]
        first = F.when(x < y, F.lit(-1)).when(x > y, F.lit(1)).otherwise(F.lit(0))
        if descending:
            first = -first
        if tie is None:
            return first
        second = F.when(a[tie] < b[tie], F.lit(-1)).when(a[tie] > b[tie], F.lit(1)).otherwise(F.lit(0))
        return F.when(first != 0, first).otherwise(second)
    return F.array_sort(values, cmp)
