"""The greatest likeness of each new password with the user's known ones, for every point in time.

All pairs of a user's passwords have to be compared to find the greatest
cosine. Passwords become vectors of character counts, so that one matrix
product compares thousands with thousands, and only the steps by which the
greatest cosine rises are kept. Users with many passwords are cut into blocks,
and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import ship_package, shuffle_partitions

#: Passwords of a user that are compared in one piece with as many others.
BLOCK = 20_000
#: Cosines held at once.
CELLS = 2_000_000


def _vectors(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Character counts of each text, one column per character, and their lengths as vectors."""
    characters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(characters, return_inverse=True)
    places = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy()) * len(alphabet) + codes
    counts = np.bincount(places, minlength=len(texts) * len(alphabet)).reshape(len(texts), len(alphabet))
    return counts.astype(np.float32), np.sqrt((counts * counts).sum(axis=1).astype(np.float64))


def _starts(rows: pa.Table, group: list[str]) -> np.ndarray:
    """Where each group of the sorted rows begins."""
    new = np.zeros(max(rows.num_rows - 1, 0), bool)
    for column in (rows[c].combine_chunks() for c in group):
        new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _rises(rows: pa.Table, starts: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """The steps by which the greatest cosine of each new password rises; in a group, new passwords come before known ones."""
    counts, norms = _vectors(rows["sig"])
    known = np.concatenate([[0], np.cumsum(rows["since"].is_valid().to_numpy())])
    asked, since, cosines = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for start, end in zip(starts, [*starts[1:], rows.num_rows]):
        middle = end - (known[end] - known[start])
        if start == middle or middle == end:
            continue
        step = max(1, CELLS // (end - middle))
        for first in range(start, middle, step):
            part = slice(first, min(first + step, middle))
            cosine = (counts[part] @ counts[middle:end].T) / (norms[part, None] * norms[None, middle:end])
            greatest = np.maximum.accumulate(cosine, axis=1)
            rises = np.ones(greatest.shape, bool)
            np.greater(greatest[:, 1:], greatest[:, :-1], out=rises[:, 1:])
            i, j = np.nonzero(rises)
            asked.append(i + first)
            since.append(j + middle)
            cosines.append(greatest[i, j])
    found = rows.select([*names, "sig"]).take(pa.array(np.concatenate(asked))).append_column("since", rows["since"].take(pa.array(np.concatenate(since))))
    return found.append_column("cosine", pa.array(np.concatenate(cosines))).combine_chunks()


def _first_above(rows: pa.Table, starts: np.ndarray, names: list[str], threshold: float) -> pa.RecordBatch:
    """Asked passwords with the first known one whose cosine is above the threshold; in a group, known ones come last and in order."""
    counts, norms = _vectors(rows["sig"])
    asks = np.flatnonzero(rows["asked"].to_numpy())
    ends = np.append(starts[1:], rows.num_rows)
    known = np.concatenate([[0], np.cumsum(rows["since"].is_valid().to_numpy())])
    middles, bounds = ends - (known[ends] - known[starts]), np.searchsorted(asks, np.append(starts, rows.num_rows))
    asked, near = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for middle, end, low, high in zip(middles.tolist(), ends.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if middle == end:
            continue
        step = max(1, CELLS // (end - middle))
        for first in range(low, high, step):
            part = asks[first:min(first + step, high)]
            above = (counts[part] @ counts[middle:end].T) / (norms[part, None] * norms[None, middle:end]) > threshold
            place = above.argmax(axis=1)
            hit = above[np.arange(len(part)), place]
            asked.append(part[hit])
            near.append(place[hit] + middle)
    found = rows.select([*names, "sig"]).take(pa.array(np.concatenate(asked)))
    return found.append_column("near_seq", rows["since"].take(pa.array(np.concatenate(near)))).combine_chunks()


def by_group(group: list[str], compare: Callable[[pa.Table, np.ndarray], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``compare`` on whole groups of rows that are sorted by ``group``, with where each begins."""
    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*held, batch])
            starts = _starts(table, group)
            if len(starts) > 1:
                yield from compare(table.slice(0, starts[-1]), starts[:-1]).to_batches()
            held = table.slice(starts[-1]).to_batches()
        if held:
            yield from compare(pa.Table.from_batches(held), np.array([0])).to_batches()
    return compare_all


def closest_so_far(new: DataFrame, known: DataFrame, users: list[str]) -> DataFrame:
    """``users``, ``sig`` and ``rises``: since which ``seq`` a known password of the user is how close to the new one, as long as that rises.

    ``new`` has the columns ``users`` and ``sig`` (a password's characters in
    any order), ``known`` also ``since``; both hold each password once.
    """
    spark = new.sparkSession
    ship_package(spark)
    rows = new.select(*users, "sig", F.lit(None).cast("long").alias("since")).unionByName(known.select(*users, "sig", "since"))
    # Few users have so many passwords, as each takes up more than a block of rows.
    large = rows.groupBy(*users).count().where(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK)).drop("count")
    rows = rows.join(F.broadcast(large), users, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("sig"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    is_new = F.col("since").isNull()
    group = [*users, "new_block", "known_block"]
    rows = rows.select(*users, F.when(is_new, F.col("own")).otherwise(F.col("other")).alias("new_block"),
                       F.when(is_new, F.col("other")).otherwise(F.col("own")).alias("known_block"), "sig", "since")

    placed = rows.repartition(shuffle_partitions(spark), *group).sortWithinPartitions(*group, F.col("since").asc_nulls_first())
    schema = ", ".join(f"{c} string" for c in [*users, "sig"]) + ", since long, cosine double"
    found = placed.mapInArrow(by_group(group, lambda table, starts: _rises(table, starts, users)), schema)
    return found.groupBy(*users, "sig").agg(F.collect_list(F.struct("since", "cosine")).alias("rises"))


def first_similar(passwords: DataFrame, users: list[str], threshold: float) -> DataFrame:
    """``users``, ``sig`` and ``near_seq``: since which ``seq`` the user has a password whose cosine with an asked one is above ``threshold``.

    ``passwords`` holds each password of a user once, with ``asked`` and, if it
    is a known one, ``since``. A user's passwords meet in one task.
    """
    spark = passwords.sparkSession
    ship_package(spark)
    rows = passwords.select(*users, "sig", "since", "asked")
    placed = rows.repartition(shuffle_partitions(spark), *users).sortWithinPartitions(*users, F.col("since").asc_nulls_first())
    schema = ", ".join(f"{c} string" for c in [*users, "sig"]) + ", near_seq long"
    return placed.mapInArrow(by_group(users, lambda table, starts: _first_above(table, starts, users, threshold)), schema)
