"""Keyed prefix scans that stay balanced when one key holds a third of the rows.

A running aggregate per key ordered by a sequence column is normally written as
``agg().over(Window.partitionBy(key).orderBy(seq))``. That puts every row of a
key into one task, so a hot key becomes one enormous task. ``prefix_scan``
computes the same values in two levels instead:

1. Split the order axis into ``buckets`` ranges by global quantiles, so every
   (key, bucket) group holds at most about ``rows / buckets`` rows.
2. Run the window inside each (key, bucket) group.
3. Aggregate each (key, bucket) group to one row, and scan those small rows
   per key to get what the earlier buckets carry in.
4. Join the carry back on (key, bucket) and combine.

The operations are associative (sum, max, last non-null), so the result is
identical to the single-window form. Everything runs as built-in JVM
expressions; the only driver-side value is the list of bucket bounds, whose
size is the bucket count, not the data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import shuffle_partitions

_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``op`` of ``expr`` over earlier rows of the key.

    ``op`` is ``sum``, ``max`` or ``last`` (the latest non-null value by order).
    ``inclusive`` counts the current row too.
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True


def count_rows(name: str, inclusive: bool = True, when: Column | None = None) -> Scan:
    value = F.lit(1) if when is None else F.when(when, F.lit(1)).otherwise(F.lit(0))
    return Scan(name, "sum", value, inclusive)


def default_buckets(df: DataFrame) -> int:
    return max(8, 2 * shuffle_partitions(df.sparkSession))


def _order_value(df: DataFrame, order: str) -> Column:
    value = F.col(order)
    if dict(df.dtypes)[order].startswith("timestamp"):
        value = F.unix_micros(value)
    return value.cast("double")


def order_splits(df: DataFrame, order: str, buckets: int) -> list[float]:
    """Bucket split points of ``order`` from global quantiles (one distributed job).

    Tables that share an order axis can reuse one list of splits.
    """
    probs = [i / buckets for i in range(1, buckets)]
    src = "_scan_order_value"
    bounds = df.select(_order_value(df, order).alias(src)).approxQuantile(src, probs, 1.0 / (4 * buckets)) \
        if probs else []
    splits = [float("-inf")]
    for b in sorted(set(bounds)):
        if b > splits[-1]:
            splits.append(b)
    splits.append(float("inf"))
    return splits


def with_order_buckets(df: DataFrame, order: str, buckets: int, splits: list[float] | None = None) -> DataFrame:
    """Add ``_scan_bucket``: a monotone bucket of ``order`` from global quantiles."""
    splits = splits or order_splits(df, order, buckets)
    if len(splits) < 3:
        return df.withColumn(_BUCKET, F.lit(0.0))
    src = "_scan_order_value"
    out = Bucketizer(splits=splits, inputCol=src, outputCol=_BUCKET).transform(
        df.withColumn(src, _order_value(df, order)))
    return out.drop(src)


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                buckets: int | None = None, splits: list[float] | None = None) -> DataFrame:
    """Add one column per ``Scan``: its running value per ``keys`` in ``order``.

    ``order`` must be unique within a key (add tie-breakers otherwise); its
    first column drives the bucketing; ``splits`` from ``order_splits`` may be
    passed to reuse the bounds of a table on the same order axis.
    """
    buckets = buckets or default_buckets(df)
    data = with_order_buckets(df, order[0], buckets, splits)
    part = [*keys, _BUCKET]
    ordered = Window.partitionBy(*part).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {}
    bucket_aggs = []
    for s in scans:
        frame = upto if s.inclusive else before
        if s.op == "sum":
            local_cols[s.name] = F.sum(s.expr).over(frame)
            bucket_aggs.append(F.sum(s.expr).alias(f"_b_{s.name}"))
        elif s.op == "max":
            local_cols[s.name] = F.max(s.expr).over(frame)
            bucket_aggs.append(F.max(s.expr).alias(f"_b_{s.name}"))
        elif s.op == "last":
            local_cols[s.name] = F.last(s.expr, ignorenulls=True).over(frame)
            rank = F.when(s.expr.isNotNull(), F.struct(*order))
            bucket_aggs.append(F.max_by(s.expr, rank).alias(f"_b_{s.name}"))
        else:
            raise ValueError(f"unknown scan op {s.op}")

    local = data.withColumns({f"_l_{n}": c for n, c in local_cols.items()})

    carry_frame = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {}
    for s in scans:
        b = F.col(f"_b_{s.name}")
        if s.op == "sum":
            carry_cols[f"_c_{s.name}"] = F.sum(b).over(carry_frame)
        elif s.op == "max":
            carry_cols[f"_c_{s.name}"] = F.max(b).over(carry_frame)
        else:
            carry_cols[f"_c_{s.name}"] = F.last(b, ignorenulls=True).over(carry_frame)
    renamed = {k: f"_k_{i}" for i, k in enumerate(keys)}
    carry = (data.groupBy(*part).agg(*bucket_aggs)
             .withColumns(carry_cols)
             .select(*[F.col(k).alias(renamed[k]) for k in keys], F.col(_BUCKET).alias("_k_bucket"),
                     *carry_cols.keys()))

    cond = [local[k].eqNullSafe(carry[renamed[k]]) for k in keys] + [local[_BUCKET] == carry["_k_bucket"]]
    joined = local.join(carry, cond, "left")

    finals = {}
    for s in scans:
        lv, cv = F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")
        if s.op == "sum":
            if s.inclusive:
                finals[s.name] = lv + F.coalesce(cv, F.lit(0))
            else:
                finals[s.name] = F.coalesce(lv, F.lit(0)) + F.coalesce(cv, F.lit(0))
        elif s.op == "max":
            finals[s.name] = F.greatest(lv, cv)
        else:
            finals[s.name] = F.coalesce(lv, cv)
    helper = [f"_l_{s.name}" for s in scans] + [f"_c_{s.name}" for s in scans]
    helper += list(renamed.values()) + ["_k_bucket", _BUCKET]
    return joined.withColumns(finals).drop(*helper)
