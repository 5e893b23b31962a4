"""Row-level table operators: filters, set operations, deletes, paging, partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.operators.matching import containing
from vigil.operators.ordering import top_rows
from vigil.session import ship_package


def filter_suffix(df: DataFrame, column: str, suffixes: list[str]) -> DataFrame:
    """Rows whose ``column`` ends with any suffix (case-sensitive); nulls never match."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.endswith(F.col(column), F.lit(s))
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """SQL ``LIKE`` filter (``%`` any run, ``_`` one character)."""
    return df.where(F.col(column).like(pattern))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, cast and check columns against a declared schema (fails on missing columns)."""
    return df.to(schema)


def reuse_result(df: DataFrame, checkpoint: bool = False) -> DataFrame:
    """Compute once for several actions: cache in memory and disk, or cut lineage with a checkpoint."""
    if checkpoint:
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def case_label(column: Column, mapping: dict, default: str) -> Column:
    """CASE on a code column; null and unlisted codes take the default."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(column == code, F.lit(label)) if expr is None else expr.when(column == code, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def blocklist_filter(df: DataFrame, column: str, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Drop rows whose ``column`` contains any term as a substring (null text is kept).

    Any number of terms will do: texts look up terms by their first characters.
    """
    found = containing(df.select(F.col(column).alias("_text")), "_text", terms.select(F.col(term_col).alias("_term")).distinct(), "_term")
    return df.join(found.select(F.col("_text").alias(column)).distinct(), column, "left_anti").select(*df.columns)


def delete_by_ids(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The table without the listed ids; missing and repeated ids are harmless."""
    drop = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(drop, key, "left_anti")


def paged_search(df: DataFrame, column: str, value: str | None, page: int = 1, size: int = 10,
                 order: str = "id") -> DataFrame:
    """One page of rows whose ``column`` contains ``value``, in ``order`` order.

    ``column`` must be a column of ``df``. A null or empty value matches every
    row. Only the first ``page * size`` rows of the order are ever sorted.
    """
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    rows = df if not value else df.where(F.col(column).contains(F.lit(value)))
    head = top_rows(rows, [F.col(order)], page * size)
    return head.where(F.col("position") > (page - 1) * size)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` matching no row of ``b`` (nulls equal); duplicates of the rest are kept."""
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b.distinct(), cond, "left_anti")


def repartition_rows(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Same rows in ``n`` partitions: a shuffle, or a merge of neighbouring partitions."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_contents(df: DataFrame, item: str) -> DataFrame:
    """One row per partition: its index, row count and the ``item`` values it holds.

    Each partition is gathered inside its own task, so the list is bounded by
    the partition size that Spark already enforces; nothing is shuffled.
    """
    ship_package(df.sparkSession)
    item_type = df.schema[item].dataType.simpleString()
    schema = f"partition int, rows long, items array<{item_type}>"

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        values = []
        for b in batches:
            values.extend(b[item].tolist())
        yield pd.DataFrame({"partition": [TaskContext.get().partitionId()], "rows": [len(values)],
                            "items": [values]})

    return df.select(item).mapInPandas(gather, schema)


def partition_map(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                  schema: StructType | str) -> DataFrame:
    """Apply a caller's iterator-to-iterator function to every partition (Arrow batches)."""
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, schema)
