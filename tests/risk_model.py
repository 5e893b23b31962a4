"""A plain row-by-row model of the login risk rules, used only to check the Spark jobs.

It walks each user's events in seq order, keeping a profile the way a
single-threaded scorer would, and scores every attempt before the profile
sees later rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict


def q(values):
    ordered = sorted(values)
    return ordered[(2 * len(ordered)) // 3]


def _dist(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc = acc + (x - y) * (x - y)
    return math.sqrt(acc)


def _cos(p1, p2):
    c1, c2 = Counter(p1), Counter(p2)
    dot = 0.0
    for k in c1:
        dot = dot + c1[k] * c2.get(k, 0)
    n1 = math.sqrt(sum(float(v * v) for v in c1.values()))
    n2 = math.sqrt(sum(float(v * v) for v in c2.values()))
    return dot / (n1 * n2)


def _km(lon1, lat1, lon2, lat2):
    if lon1 == lon2 and lat1 == lat2:
        return 0.0
    r1, r2 = math.radians(lat1), math.radians(lat2)
    c = math.sin(r1) * math.sin(r2) + math.cos(r1) * math.cos(r2) * math.cos(math.radians(lon1) - math.radians(lon2))
    return 6371.393 * math.acos(max(-1.0, min(1.0, c)))


def score(events, all_rules=False):
    """events: dicts with seq, app, username, kind, city, password, lon, lat, features,
    device, ts (datetime), weekday, hour, day. Returns {seq: flags dict}.

    ``inputfeature`` is None (not checked) when vector lengths differ."""
    by_key = defaultdict(list)
    for e in events:
        by_key[(e["app"], e["username"])].append(e)
    out = {}
    for rows in by_key.values():
        rows.sort(key=lambda e: e["seq"])
        succ = []
        day_attempts = Counter()
        for e in rows:
            if e["kind"] == "SUCCESS":
                succ.append(e)
                continue
            n = len(succ)
            f = dict(area=False, device=False, inputfeature=False, similarity=False,
                     speed=False, timeslot=False, total=False)
            if all_rules:
                f["total"] = day_attempts[e["day"]] > 10
            day_attempts[e["day"]] += 1
            if n > 0:
                f["area"] = e["city"] not in {s["city"] for s in succ}
                kept = succ[-10:]
                vecs = [s["features"] for s in kept]
                width = len(vecs[0])
                if any(len(v) != width for v in vecs) or len(e["features"]) != width:
                    f["inputfeature"] = None
                c = []
                for j in range(width if f["inputfeature"] is not None else 0):
                    acc = 0.0
                    for v in vecs:
                        acc = acc + v[j]
                    c.append(acc / len(vecs))
                if f["inputfeature"] is not None:
                    f["inputfeature"] = _dist(e["features"], c) > q([_dist(v, c) for v in vecs])
                f["similarity"] = not any(_cos(e["password"], s["password"]) > 0.95 for s in succ)
                last = succ[-1]
                km = _km(last["lon"], last["lat"], e["lon"], e["lat"])
                ms = (e["ts"] - last["ts"]).total_seconds() * 1000
                f["speed"] = (km > 0) if ms == 0 else (False if ms < 0 else km / (ms / 3600000.0) > 750)
                if n > 2:
                    hours = Counter(s["hour"] for s in succ if s["weekday"] == e["weekday"])
                    if not hours or hours.get(e["hour"], 0) == 0:
                        f["timeslot"] = True
                    else:
                        f["timeslot"] = hours[e["hour"]] < q(list(hours.values()))
                if all_rules:
                    f["device"] = e["device"] not in [s["device"] for s in kept]
            out[e["seq"]] = f
    return out
