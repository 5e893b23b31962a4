"""The login risk rules stay right and cheap for users with very many lines."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import risk_model
from vigil.operators import closest
from vigil.plans import login


def _events(spark):
    """Made-up login events: one user has most of them."""
    rng, rows = random.Random(4), []
    for seq in range(1, 900):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randint(0, 20_000))
        password = "".join(rng.sample("abcd1234", 7)) if rng.random() < 0.7 else "".join(rng.choices("xyz12", k=8))
        rows.append((seq, at, "App", rng.choice(["EVALUATE", "SUCCESS"]), rng.choice(["u0"] * 5 + ["u1", "u2"]), "f" * 32, password, rng.choice(["bj", "sh", "gz"]),
                     116.4, 39.9, [float(rng.randint(1, 5)) for _ in range(3)], rng.choice(["d1", "d2", "d3"]), at.date(), at.isoweekday() % 7 + 1, at.hour))
    return spark.createDataFrame(rows, "seq long, ts timestamp, app string, kind string, username string, uuid string, password string, city string, lon double, "
                                       "lat double, features array<double>, device string, day date, weekday int, hour int")


def test_busy_users_get_the_same_report(spark, monkeypatch):
    events = _events(spark)
    expected = risk_model.score([r.asDict() for r in events.collect()], True)
    monkeypatch.setattr(login, "BUSY_USER_LINES", 300)
    assert "busy" in login.rank_events(events).columns
    got = {r.seq: r for r in login.score_attempts(events, all_rules=True).collect()}
    assert set(got) == set(expected)
    for seq, flags in expected.items():
        for name, value in flags.items():
            assert value is None or got[seq][f"risk_{name}"] == value, (seq, name)


def test_histories_of_usual_users_need_one_shuffle_of_the_lines(spark):
    plan = login.with_histories(login.rank_events(_events(spark)), all_rules=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") <= 2  # one for the lines, one at most for the few similar passwords


def test_histories_with_earlier_facts_need_one_shuffle(spark):
    ranked = login.materialized(login.rank_events(_events(spark)), "ranked")
    plan = login.own_histories(ranked, login.history_facts(ranked).localCheckpoint(), all_rules=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1


def test_facts_are_counted_in_one_pass(spark):
    ranked = login.materialized(login.rank_events(_events(spark)), "ranked")
    plan = login.history_facts(ranked)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 2  # the last logins are picked on their own


def test_facts_match_a_walk_through_the_events(spark):
    # Some of the made-up logins lack a city or a password.
    missing = lambda column, every: F.when(F.col("seq") % every != 0, F.col(column))
    ranked = login.rank_events(_events(spark).withColumns({"city": missing("city", 3), "password": missing("password", 4)}))
    first, number, logins = {}, Counter(), {}
    for e in sorted(ranked.collect(), key=lambda e: e.seq):
        if e.kind == "SUCCESS":
            found = [("city", e.city), ("password", e.password and "".join(sorted(e.password))), ("slot", (e.weekday, e.hour))]
            logins.setdefault(e.username, []).append((e.seq, e.n, e.device))
        else:
            found = [("day", e.day)]
        for kind, value in found:
            if value is not None:
                first.setdefault((e.username, kind, value), e.seq)
                number[e.username, kind, value] += kind in ("slot", "day")
    want = Counter((*key, seq, number[key]) for key, seq in first.items())
    want.update((user, "login", at[1:], at[0], 0) for user, all_logins in logins.items() for at in all_logins[-10:])

    def told(facts):
        rows = Counter()
        for f in facts.collect():
            values = {"city": f.city, "password": f.password, "slot": f.weekday and (f.weekday, f.hour), "day": f.day, "login": f.n and (f.n, f.device)}
            (kind, value), = ((k, v) for k, v in values.items() if v is not None)
            assert f.kind == ("EVALUATE" if kind == "day" else "SUCCESS")
            rows[f.username, kind, value, f.seq, (f.slot_logins or 0) + (f.day_attempts or 0)] += 1
        return rows

    facts = login.history_facts(ranked)
    assert told(facts) == want
    assert told(login.history_facts(facts)) == want


def test_histories_of_usual_users_need_one_sort(spark):
    plan = login.with_histories(login.rank_events(_events(spark)), all_rules=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Window" not in plan


def test_similar_passwords_of_users_with_few_and_many(spark, monkeypatch):
    ranked = login.rank_events(_events(spark))
    few = {tuple(r) for r in login.similar_passwords(ranked).collect()}
    monkeypatch.setattr(login, "MANY_PASSWORDS", 100)
    assert few and {tuple(r) for r in login.similar_passwords(ranked).collect()} == few


@pytest.mark.parametrize("block", [7, 20_000])
def test_closest_passwords_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(closest, "BLOCK", block)
    monkeypatch.setattr(closest, "CELLS", 50)
    rng = random.Random(8)  # made-up passwords
    texts = lambda n: sorted({"".join(sorted(rng.choices("abcde1é", k=rng.randint(6, 9)))) for _ in range(n)})
    new = [(user, t) for user in ("u0", "u1", "u2") for t in texts(30)]
    known = [(user, t, rng.randint(0, 99)) for user in ("u0", "u1", "u3") for t in texts(30)]
    found = closest.closest_so_far(spark.createDataFrame(new, "username string, sig string"), spark.createDataFrame(known, "username string, sig string, since long"), ["username"])
    got = {(r.username, r.sig): r.rises for r in found.collect()}
    assert {user for user, _ in got} == {"u0", "u1"}

    def cosine(a, b):
        x, y = Counter(a), Counter(b)
        return sum(x[c] * y[c] for c in x) / (sum(v * v for v in x.values()) * sum(v * v for v in y.values())) ** 0.5

    for user, text in new:
        for moment in (20, 60, 100):
            want = max((cosine(text, t) for u, t, since in known if u == user and since < moment), default=None)
            have = max((r.cosine for r in got.get((user, text), []) if r.since < moment), default=None)
            assert have == (want if want is None else pytest.approx(want))
