"""Risk rules as column expressions over an attempt and its point-in-time history.

The batch report and the streaming report both gather, for every attempt, the
same history inputs (earlier success count, last kept typing vectors and
devices, last success point, slot counts), and then call these functions, so
the two forms compute bit-identical flags.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.393
SPEED_LIMIT_KMH = 750.0
SIMILARITY_THRESHOLD = 0.95
KEEP_LAST = 10
MIN_TIMESLOT_LOGINS = 2
DAILY_ATTEMPT_LIMIT = 10


def two_thirds_element(values: Column) -> Column:
    """Element at 0-based index floor(2 * len / 3) of the ascending list."""
    ordered = F.sort_array(values)
    return F.get(ordered, F.floor(F.size(ordered) * 2 / 3).cast("int"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def typing_profiles(histories: pa.Array) -> pa.Array:
    """For each list of vectors their centre, summed oldest first, and the q of their distances to it; null for different lengths or no vector.

    Lists of the same shape are worked out together.
    """
    vectors = histories.flatten()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(histories), 0).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(sizes) - sizes
    begins = np.concatenate([[0], np.cumsum(lengths)])
    used = np.flatnonzero(sizes)
    same = np.zeros(len(sizes), bool)
    same[used] = np.maximum.reduceat(lengths, first[used]) == np.minimum.reduceat(lengths, first[used]) if len(used) else False
    widths = np.zeros(len(sizes), np.int64)
    widths[same] = lengths[first[same]]
    ends = np.concatenate([[0], np.cumsum(widths)])
    centres, limits = np.empty(ends[-1]), np.zeros(len(sizes))
    for size, width in {*zip(sizes[same].tolist(), widths[same].tolist())}:
        rows = np.flatnonzero(same & (sizes == size) & (widths == width))
        block = values[begins[first[rows]][:, None] + np.arange(size * width)].reshape(-1, size, width)
        centre, squares = np.zeros((len(rows), width)), np.zeros((len(rows), size))
        for k in range(size):
            centre += block[:, k]
        centre /= size
        for j in range(width):
            squares += (block[:, :, j] - centre[:, None, j]) ** 2
        centres[ends[rows][:, None] + np.arange(width)] = centre
        limits[rows] = np.sort(np.sqrt(squares), axis=1)[:, size * 2 // 3]
    centre = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(centres))
    return pa.StructArray.from_arrays([centre, pa.array(limits)], ["centre", "limit"], mask=pa.array(~same))


TYPING_PROFILE = "struct<centre: array<double>, limit: double>"


def typing_profile(history: Column) -> Column:
    """The centre of the history's typing vectors and the q of their distances to it; null for vectors of different lengths."""
    return F.arrow_udf(typing_profiles, TYPING_PROFILE)(history)


def typing_distances(features: Column, profile: Column) -> tuple[Column, Column]:
    """How far the typing vector lies from the history's centre, and the q of the history's own distances.

    Both are null for vectors of different lengths, which cannot be compared.
    """
    comparable = F.size(profile["centre"]) == F.size(features)
    return F.when(comparable, euclidean(features, profile["centre"])), F.when(comparable, profile["limit"])


def typing_outlier(features: Column, profile: Column) -> Column:
    """The typing vector lies further from the history's centre than q of the history does."""
    distance, limit = typing_distances(features, profile)
    return F.coalesce(distance > limit, F.lit(False))


def char_counts(text: Column) -> Column:
    """Map of character to its count: the vector the password similarity compares."""
    chars = F.split(text, "")
    return F.map_from_entries(F.transform(
        F.array_distinct(chars),
        lambda ch: F.struct(ch.alias("k"), F.size(F.filter(chars, lambda x: x == ch)).alias("v"))))


def char_signature(text: Column) -> Column:
    """Sorted characters: equal for anagrams, whose count vectors are identical."""
    return F.array_join(F.sort_array(F.split(text, "")), "")


def char_norm(counts: Column) -> Column:
    """Euclidean length of a character-count map (a sum of small integers, so exact)."""
    return F.sqrt(F.aggregate(F.map_values(counts), F.lit(0.0), lambda acc, v: acc + v * v))


def count_dot(m1: Column, m2: Column) -> Column:
    return F.aggregate(F.map_keys(m1), F.lit(0.0),
                       lambda acc, k: acc + F.element_at(m1, k) * F.coalesce(F.try_element_at(m2, k), F.lit(0)))


def cosine_of_counts(m1: Column, n1: Column, m2: Column, n2: Column) -> Column:
    """Cosine of two count maps whose norms are already known."""
    return count_dot(m1, m2) / (n1 * n2)


def cosine(m1: Column, m2: Column) -> Column:
    return cosine_of_counts(m1, char_norm(m1), m2, char_norm(m2))


def _leading(entries: Column, shared: int) -> Column:
    """The fewest leading characters of which any similar password shares at least ``shared``.

    With one shared character less, the rest of the vector is too short for a
    cosine of 0.949, which leaves room for rounding below the threshold. Null
    if even all characters are too few.
    """
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + v)
    squares = F.transform(entries, lambda e: e["square"])

    def enough(n):
        lead = F.slice(squares, F.lit(1), n)
        heaviest = F.slice(F.sort_array(lead, asc=False), 1, shared - 1)
        return (total(squares) - total(lead) + total(heaviest)) * 1_000_000 < total(squares) * 949**2

    return F.when(F.size(entries) >= shared, F.get(F.filter(F.sequence(F.lit(shared), F.size(entries)), enough), F.lit(0)))


def with_similarity_keys(passwords: DataFrame, column: str, asking: bool = False) -> DataFrame:
    """One row per join key, such that every pair of similar passwords shares a key.

    Adds ``key``, ``counts`` and ``norm``. Characters stand in one fixed order,
    and similar passwords share four of their leading ones (``_leading``), so
    each four of these make a key. A password with too few different
    characters for that gets single characters as keys; it meets every other
    password under them, asking (prefix 1) or being asked (prefix 2).
    """
    order = F.array_sort(F.transform(F.map_entries("counts"), lambda e: F.struct(
        F.xxhash64(e["key"]).alias("place"), e["key"].alias("char"), (e["value"] * e["value"]).cast("long").alias("square"))))
    rows = passwords.withColumn("counts", char_counts(F.col(column))).withColumn("norm", char_norm(F.col("counts")))
    rows = rows.withColumn("entries", order).withColumn("four", _leading(F.col("entries"), 4)).withColumn("one", _leading(F.col("entries"), 1))
    chars = lambda n: F.transform(F.slice("entries", F.lit(1), n), lambda e: e["char"])
    sets = F.aggregate(chars(F.col("four")), F.array(F.lit("")), lambda found, c: F.concat(
        found, F.transform(F.filter(found, lambda x: F.length(x) < 4), lambda x: F.concat(x, c))))
    fours = F.coalesce(F.filter(sets, lambda x: F.length(x) == 4), F.array().cast("array<string>"))
    single = lambda prefix: F.transform(chars(F.col("one")), lambda c: F.concat(F.lit(prefix), c))
    always, if_few = ("2", "1") if asking else ("1", "2")
    few = F.when(F.col("four").isNull(), single(if_few)).otherwise(F.array().cast("array<string>"))
    return rows.withColumn("key", F.explode(F.concat(fours, single(always), few))).drop("entries", "four", "one")


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    r1, r2 = F.radians(lat1), F.radians(lat2)
    cos_angle = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(F.radians(lon1) - F.radians(lon2))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_angle))
    same = (lon1 == lon2) & (lat1 == lat2)
    return F.when(same, F.lit(0.0)).otherwise(F.lit(EARTH_RADIUS_KM) * F.acos(clamped))


def impossible_travel(ts: Column, lon: Column, lat: Column,
                      last_ts: Column, last_lon: Column, last_lat: Column,
                      limit_kmh: float = SPEED_LIMIT_KMH) -> Column:
    km = great_circle_km(last_lon, last_lat, lon, lat)
    ms = F.unix_millis(ts) - F.unix_millis(last_ts)
    hours = ms.cast("double") / F.lit(3600000.0)
    flag = (F.when(ms == 0, km > 0)
            .when(ms < 0, F.lit(False))
            .otherwise(km / hours > F.lit(limit_kmh)))
    return F.coalesce(flag, F.lit(False))


def slot_logins(hour: Column, hour_counts: Column) -> tuple[Column, Column]:
    """Logins in ``hour``, and the q of the weekday's hours with logins (null without any).

    ``hour_counts``: earlier successes on the attempt's weekday in each of the 24 hours.
    """
    return F.get(hour_counts, hour), two_thirds_element(F.array_remove(hour_counts, F.lit(0).cast("long")))


def odd_timeslot(n: Column, hour_logins: Column, hour_limit: Column, min_logins: int = MIN_TIMESLOT_LOGINS) -> Column:
    """The user has logged in often enough, but seldom or never in this hour of the weekday."""
    return (n > min_logins) & ((hour_logins == 0) | F.coalesce(hour_logins < hour_limit, F.lit(False)))
