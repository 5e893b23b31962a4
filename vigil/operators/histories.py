"""What was known of a user at each login attempt, worked out for many users at once.

Rows come sorted by user and ``seq``, whole users at a time. Every question (was
the city seen before, how many logins had this hour) is then answered for all
rows together by sorting and running sums over arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigil.functions.risk import typing_profiles


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each different value; null is a value of its own."""
    return column.combine_chunks().dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(column, 0).to_numpy().astype(np.int64)


class _Groups:
    """Rows grouped by user and a value, in order within each group."""

    def __init__(self, users: np.ndarray, values: np.ndarray):
        groups = users * (values.max(initial=0) + 1) + values
        self.order = np.argsort(groups, kind="stable")
        ordered = groups[self.order]
        begins = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        #: Where the group of each ordered row begins.
        self.first = np.maximum.accumulate(np.where(begins, np.arange(len(ordered)), 0))

    def latest(self, marked: np.ndarray) -> np.ndarray:
        """For each row the latest marked row of its group up to itself, or -1."""
        places = np.maximum.accumulate(np.where(marked[self.order], np.arange(len(marked)), -1))
        found = np.empty(len(marked), np.int64)
        found[self.order] = np.where(places >= self.first, self.order[places], -1)
        return found

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The running sums of ``values`` (one row per row) within each group."""
        ordered = values[self.order]
        total = np.cumsum(ordered, axis=0)
        found = np.empty_like(total)
        found[self.order] = total - (total - ordered)[self.first]
        return found


def _slots(users: np.ndarray, rows: pa.Table, asks: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Earlier logins in the hour of each attempt, and the q of its weekday's hours with logins (null without any)."""
    logins, hours = _numbers(rows["slot_logins"]), _numbers(rows["hour"])
    used = np.flatnonzero(asks | (logins > 0))
    counts = np.zeros((len(used), 24), np.int64)
    counts[np.arange(len(used)), hours[used]] = logins[used]
    counts = _Groups(users[used], _numbers(rows["weekday"])[used]).sums(counts)[asks[used]]
    here = counts[np.arange(len(counts)), hours[asks]]
    filled = (counts > 0).sum(axis=1)
    counts.sort(axis=1)
    limits = counts[np.arange(len(counts)), np.minimum(24 - filled + 2 * filled // 3, 23)]
    return here, pa.array(limits, mask=filled == 0)


def _typing(features: pa.Array, users: np.ndarray, logins: np.ndarray, wanted: np.ndarray, keep: int) -> pa.Array:
    """The typing profile of the last ``keep`` logins at each of the ``wanted`` ones, given by their place in ``logins``."""
    begins = np.searchsorted(users[logins], users[logins[wanted]])
    starts = np.maximum(begins, wanted - (keep - 1))
    sizes = wanted - starts + 1
    ends = np.cumsum(sizes)
    members = logins[np.arange(sizes.sum()) + np.repeat(starts - (ends - sizes), sizes)]
    given = features.is_valid().to_numpy(zero_copy_only=False)[members]
    offsets = np.concatenate([[0], np.cumsum(given)])[np.concatenate([[0], ends])]
    return typing_profiles(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), features.take(pa.array(members[given]))))


def histories(rows: pa.Table, starts: np.ndarray, own: list[str], last: dict[str, str], keep: int) -> pa.Table:
    """The attempts among ``rows`` with the columns ``own`` and their history; each user's rows begin at one of ``starts``.

    ``success`` marks logins and facts of earlier ones. Of facts, only those with an ordinal ``n`` are logins of their own.
    ``last`` names the columns to take from the latest login.
    """
    size = rows.num_rows
    users = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, size)))
    asks, success = (rows[c].to_numpy() for c in ("asks", "success"))
    fact = rows["fact"].to_numpy()
    login = success & (~fact | rows["n"].is_valid().to_numpy())
    # Facts stand before all new rows and say how many logins there were.
    ordinals = np.where(fact, _numbers(rows["n"]), 0)
    whole = _Groups(users, np.zeros(size, np.int64))
    latest = whole.latest(login)
    known = whole.latest(login & fact)
    n = whole.sums((login & ~fact).astype(np.int64)) + np.where(known >= 0, ordinals[known], 0)

    attempts = np.flatnonzero(asks)
    found = {name: rows[name].combine_chunks().take(pa.array(attempts)) for name in own} | {"n": pa.array(n[attempts])}
    found["hour_logins"], found["hour_limit"] = _slots(users, rows, asks)

    before = latest[attempts]
    none = before < 0
    logins = np.flatnonzero(login)
    wanted, places = np.unique(before[~none], return_inverse=True)
    profile = np.zeros(len(attempts), np.int64)
    profile[~none] = places
    found["typing"] = _typing(rows["features"].combine_chunks(), users, logins, np.searchsorted(logins, wanted), keep).take(pa.array(profile, mask=none))
    found |= {name: rows[column].combine_chunks().take(pa.array(before, mask=none)) for name, column in last.items()}

    if "device" in rows.column_names:
        same = _Groups(users, _codes(rows["device"])).latest(login)[attempts]
        found["device_ord"] = pa.array(n[same], mask=same < 0)
        today = _numbers(rows["day_attempts"])
        found["earlier_today"] = pa.array((_Groups(users, _codes(rows["day"])).sums(today) - today)[attempts])
    else:
        found |= {name: pa.nulls(len(attempts), pa.int64()) for name in ("device_ord", "earlier_today")}
    for name, column in {"city_seen": "city", "same_password": "sig"}.items():
        found[name] = pa.array(_Groups(users, _codes(rows[column])).latest(success)[attempts] >= 0)
    return pa.table(found)
