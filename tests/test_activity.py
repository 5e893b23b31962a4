"""Jobs over several tables and the newer streams, against plain Python or their batch forms."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from oracle import assert_matches, bag
from vigil.functions import risk
from vigil.plans import activity, chat, login, orders, words
from vigil.sources.tables import load
from vigil.streaming import late_data, login_stream, masking

RULES = ["area", "inputfeature", "similarity", "speed", "timeslot"]


def test_similar_passwords_always_share_a_key(spark):
    rng = random.Random(5)  # made-up passwords: few characters, repeats, long ones
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, longest))) for alphabet, longest in (("ab", 9), ("abcde", 12), ("abcdefghijkl", 14)) for _ in range(90)}
    texts |= {"".join(rng.sample("abcdefghijklm", 12)) for _ in range(60)}
    rows = spark.createDataFrame([(t,) for t in texts], "password string")
    keys = [defaultdict(set), defaultdict(set)]
    for found, asking in zip(keys, (True, False)):
        for r in risk.with_similarity_keys(rows, "password", asking).collect():
            found[r.password].add(r.key)
    similar = 0
    for a, b in itertools.product(texts, texts):
        x, y = Counter(a), Counter(b)
        if sum(x[c] * y[c] for c in x) / math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values())) > 0.95:
            similar += 1
            assert keys[0][a] & keys[1][b], (a, b)
    assert similar > len(texts) + 50


def test_streaks_match_a_walk_in_order(spark):
    rng = random.Random(3)  # made-up attempts with equal times and gaps of exactly 30 minutes
    start, rows = dt.datetime(2026, 3, 1), []
    for seq in rng.sample(range(1000), 400):
        at = start + dt.timedelta(minutes=10 * rng.randint(0, 900))
        rows.append(("App", rng.choice(["u0", "u0", "u1"]), seq, at, *[rng.random() < 0.15 for _ in RULES]))
    reports = spark.createDataFrame(rows, "app string, username string, seq long, ts timestamp, " + ", ".join(f"risk_{r} boolean" for r in RULES))
    want = []
    for user in ("u0", "u1"):
        before, session, streak = None, None, None
        for _, _, seq, at, *flags in sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[2])):
            if before is None or at - before > dt.timedelta(minutes=30):
                session, streak = at, None
            before = at
            if not any(flags):
                streak = None
            elif streak is None:
                streak = ["App", user, seq, session, at, at, 1]
                want.append(streak)
            else:
                streak[5:] = [at, streak[6] + 1]
    assert bag(activity.flagged_streaks(reports).collect()) == bag(want)


def test_orders_after_risky_logins_and_account_overview(spark, small_dir):
    reports, events = login.report_and_events(spark, small_dir)
    won = {(e.app, e.username, e.uuid) for e in events.where("kind = 'SUCCESS'").collect()}
    accounts = load(spark, small_dir, "accounts").collect()
    placed = load(spark, small_dir, "shop_orders", "seq").collect()
    risky, attempts, bad = defaultdict(list), Counter(), Counter()
    for r in reports.collect():
        attempts[r.app, r.username] += 1
        if any(r[f"risk_{x}"] for x in RULES):
            bad[r.app, r.username] += 1
            if (r.app, r.username, r.uuid) in won:
                risky[r.app, r.username].append((r.ts, r.seq))
    by_id = {a.id: risky[a.app, a.username] for a in accounts}
    want = []
    for o in placed:
        near = [x for x in by_id.get(o.user_id, []) if x[0] <= o.ts <= x[0] + dt.timedelta(days=1)]
        if near:
            want.append((o.seq, o.user_id, o.ts, o.amount, max(near)[1], max(near)[0]))
    assert want and bag(activity.risky_login_orders(spark, small_dir).collect()) == bag(want)

    overview = {r.id: r for r in activity.account_overview(spark, small_dir).collect()}
    n, messages = Counter(o.user_id for o in placed), Counter(m.user_id for m in load(spark, small_dir, "chat_messages").collect())
    assert set(overview) == {a.id for a in accounts}
    for a in accounts:
        r, key = overview[a.id], (a.app, a.username)
        assert (r.attempts, r.flagged, r.orders, r.messages) == (attempts[key], bad[key], n[a.id], messages[a.id])
        assert abs(r.spend - sum(o.amount or 0 for o in placed if o.user_id == a.id)) < 0.01 * (1 + n[a.id])


def test_coupon_rules_add_up_to_the_awards(spark, small_dir):
    results = orders.coupon_rule_results(spark, small_dir).collect()
    awards = orders.coupon_awards_job(spark, small_dir).where("status <> 'no_rule'").collect()
    assert len(results) == load(spark, small_dir, "coupon_rules").count()
    assert sum(r.orders for r in results) == len(awards)
    assert sum(r.awards for r in results) == sum(a.status == "award" for a in awards)
    assert abs(sum(r.cost for r in results) - sum(a.coupon or 0 for a in awards)) < 1e-6
    assert abs(sum(r.revenue for r in results) - sum(a.amount for a in awards)) < 0.01 * len(awards)


def test_complaints_match_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches(chat.chat_complaint_contacts(spark, folder), chat.CHAT_COMPLAINT_CONTACTS_SQL, folder)


def test_streamed_reports_and_rejects_equal_batch(spark, odd_dir):
    reports, rejects = login_stream.replayed_risk_stream(spark, odd_dir, all_rules=True)
    assert bag(reports.collect()) == bag(login.login_risk_report_all_rules(spark, odd_dir).collect())
    assert bag(rejects.collect()) == bag(login.login_line_rejects(spark, odd_dir).collect())


def test_masking_with_streamed_rules_equals_batch(spark, small_dir):
    got = masking.chat_mask_stream(spark, small_dir)
    for column, batch in (("masked_latest", chat.mask_latest_word_job), ("masked_list", chat.mask_word_list_job)):
        assert bag(got.select("seq", column).collect()) == bag(batch(spark, small_dir).collect())


def test_late_windows_at_the_end_of_the_stream(spark, small_dir):
    got = {r.window_start: r for r in late_data.word_late_stream(spark, small_dir).collect()}
    emitted = defaultdict(dict)
    for r in words.word_late_window_emissions(spark, small_dir).collect():
        emitted[r.window_start][r.emission] = r.value
    assert {w: (r.emissions, r.value) for w, r in got.items() if r.emissions} == {w: (len(e), e[len(e)]) for w, e in emitted.items()}
    assert sum(r.too_late for r in got.values()) == words.word_late_side_output(spark, small_dir).agg(F.count("*")).first()[0]
