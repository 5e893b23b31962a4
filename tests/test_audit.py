"""Log health, archived reports, streamed lookups, visits, word hits and erasures against plain Python or SQL."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, bag
from vigil.plans import activity, chat, erasure, login, login_audit
from vigil.session import work_path
from vigil.sources.files import monthly_text_sink
from vigil.sources.tables import load
from vigil.streaming.report_lookup import AnsweringRiskStream, login_report_lookup_stream


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir):
    return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")


def test_log_quality_matches_a_count_row_by_row(spark, folder):
    kinds = {r.seq: "attempts" if r.kind == "EVALUATE" else "successes" for r in login.login_line_parse(spark, folder).select("seq", "kind").collect()}
    logged = {r.seq: r.ts for r in login.login_line_parse(spark, folder).select("seq", "ts").collect()}
    kinds |= {r.seq: "rejects" for r in login.login_line_rejects(spark, folder).collect()}
    want, seen, lines = defaultdict(Counter), set(), set()
    for r in sorted(load(spark, folder, "login_log").collect(), key=lambda r: (r.seq, r.received_at)):
        day = want[r.received_at.date()]
        day["deliveries"] += 1
        if r.seq in seen:
            day["redelivered"] += 1
            continue
        seen.add(r.seq)
        day[kinds.get(r.seq) or ("other" if (r.line or "").strip(" \t\r\n") else "blank")] += 1
        if r.seq in logged:
            day["late"] += r.received_at - logged[r.seq] > timedelta(seconds=60)
            day["resent"] += r.line in lines
            lines.add(r.line)
    got = {r.day: r.asDict() for r in login_audit.login_log_quality(spark, folder).collect()}
    assert set(got) == set(want)
    for day, counts in want.items():
        assert {k: v for k, v in got[day].items() if k != "day"} == {k: counts[k] for k in got[day] if k != "day"}


def test_archived_reports_come_back_unchanged(spark, folder):
    reports, path = login.login_risk_report(spark, folder), work_path(spark, "archive")
    monthly_text_sink(reports, login.report_text_column(), F.col("ts"), path)
    back = login_audit.read_report_archive(spark, path)
    assert bag(back.collect()) == bag(reports.select(F.date_format("ts", "yyyy-MM"), *[c for c in reports.columns if c != "seq"]).collect())


def test_archived_report_with_empty_fields(spark):
    # A made-up report without app, username and city.
    row = [(1, "", "", "f" * 32, 1772359205000, "", 1e-7, -120.0, *[i % 2 == 0 for i in range(7)])]
    columns = "seq long, app string, username string, uuid string, ms long, city string, lon double, lat double, " + ", ".join(
        f"risk_{f} boolean" for f in login.FLAG_ORDER)
    report, path = spark.createDataFrame(row, columns).withColumn("ts", F.timestamp_millis("ms")), work_path(spark, "archive")
    monthly_text_sink(report, login.report_text_column(), F.col("ts"), path)
    got = login_audit.read_report_archive(spark, path).first()
    assert (got.month, got.app, got.username, got.city, got.lon, got.lat, got.risk_area, got.risk_device) == ("2026-03", "", "", "", 1e-7, -120.0, True, False)


def test_streamed_lookups_match_a_walk_through_the_log(spark, folder):
    clock, clocks = None, {}
    for r in sorted(load(spark, folder, "login_log").select("seq", "received_at").collect(), key=lambda r: (r.seq, r.received_at)):
        clock = clocks[r.seq] = max(clock or r.received_at, r.received_at)
    documents = {r.seq: r.json for r in login.login_report_json(spark, folder).collect()}
    latest, want = {}, []
    for e in sorted(login.login_line_parse(spark, folder).select("seq", "kind", "app", "username", "uuid").collect(), key=lambda e: e.seq):
        key = (e.app, e.username, e.uuid)
        if e.kind == "EVALUATE":
            latest[key] = e.seq
        else:
            found = latest.get(key)
            if found is not None and clocks[e.seq] >= clocks[found] + timedelta(seconds=5):
                found = None
            want.append((e.seq, clocks[e.seq], found, documents.get(found)))
    assert any(w[2] for w in want) and any(w[2] is None for w in want)
    assert bag(login_report_lookup_stream(spark, folder, chunks=2).collect()) == bag(want)


def test_word_hits_match_sql(spark, folder):
    assert_matches(chat.mask_word_hits(spark, folder), chat.MASK_WORD_HITS_SQL, folder)


def test_sessions_match_a_walk_in_order_of_time(spark, folder):
    ids, happened = defaultdict(set), defaultdict(list)
    for a in load(spark, folder, "accounts").select("id", "app", "username").collect():
        ids[a.app, a.username].add(a.id)
    for e in login.login_line_parse(spark, folder).where("kind = 'SUCCESS'").select("app", "username", "ts").collect():
        for user in ids[e.app, e.username]:
            happened[user].append((e.ts, "login", 0))
    orders = {o.seq: o for o in load(spark, folder, "shop_orders").withColumn("cents", F.round(F.col("amount").cast("decimal(38,10)") * 100).cast("long")).collect()}
    for o in orders.values():
        happened[o.user_id].append((o.ts, "order", o.cents or 0))
    for m in load(spark, folder, "chat_messages").collect():
        happened[m.user_id].append((m.ts, "message", 0))
    want = []
    for user, rows in happened.items():
        session = None
        for ts, kind, cents in sorted(rows):
            if session is None or ts - session[2] > timedelta(minutes=30):
                session = [user, ts, ts, 0, 0, 0, 0]
                want.append(session)
            session[2] = ts
            session[3 + ["login", "order", "message"].index(kind)] += 1
            session[6] += cents
    assert bag(activity.account_sessions(spark, folder).collect()) == bag([(*s[:6], s[6] / 100) for s in want])


def test_erased_accounts_leave_no_rows_and_nothing_else_changes(spark, folder):
    ids = load(spark, folder, "accounts").select("id").where("id % 5 = 0").unionByName(spark.createDataFrame([(-7,)], "id long"))
    out = work_path(spark, "erased")
    receipt = erasure.erase_accounts(spark, folder, ids, out).collect()
    asked = {r.id for r in ids.collect()}
    assert {(r.id, r.table_name) for r in receipt} == {(i, t) for i in asked for t in [*erasure.OWNERS, "login_log"]}
    names = {(a.app, a.username) for a in load(spark, folder, "accounts").collect() if a.id in asked}
    events = {r.seq for r in login.login_line_parse(spark, folder).collect() if (r.app, r.username) in names}
    removed = Counter()
    for r in receipt:
        removed[r.table_name] += r.removed
    for table in [*erasure.OWNERS, "login_log"]:
        before, after = (bag(load(spark, root, table).collect()) for root in (folder, out))
        assert not after - before
        assert sum((before - after).values()) == removed[table], table
    kept = load(spark, out, "login_log")
    assert not events & {r.seq for r in kept.collect()}
    assert load(spark, out, "shop_orders").where("user_id % 5 = 0").join(ids, F.col("user_id") == ids["id"]).count() == 0
    assert removed["login_log"] and removed["visit_lines"] and removed["broker_records"]


def _cosine(a, b):
    x, y = Counter(a), Counter(b)
    return sum(x[c] * y[c] for c in x) / (sum(v * v for v in x.values()) * sum(v * v for v in y.values())) ** 0.5


def test_evidence_explains_every_flag(spark, small_dir):
    reports = {r.seq: r for r in login.login_risk_report(spark, small_dir).collect()}
    events = sorted(login.login_line_parse(spark, small_dir).collect(), key=lambda e: e.seq)
    evidence = {r.seq: r for r in login_audit.login_risk_evidence(spark, small_dir).collect()}
    assert set(evidence) == {s for s, r in reports.items() if any(r[f"risk_{rule}"] for rule in login.SCORED_RULES)}
    history = defaultdict(list)
    for e in events:
        past, found = history[e.app, e.username], evidence.get(e.seq)
        if e.kind == "SUCCESS":
            past.append(e)
        elif found:
            report = reports[e.seq]
            assert (found.logins, found.cities, found.last_seq) == (len(past), len({p.city for p in past}), past[-1].seq)
            assert found.similarity == pytest.approx(max(_cosine(e.password, p.password) for p in past))
            assert report.risk_similarity == (found.similarity <= 0.95)
            assert report.risk_inputfeature == (found.typing is not None and found.typing > found.typing_limit)
            assert report.risk_speed == (found.km > 0 if found.hours == 0 else found.hours > 0 and found.km / found.hours > 750)
            assert report.risk_timeslot == (found.logins > 2 and (found.hour_logins == 0 or found.hour_logins < found.hour_limit))


def test_usual_thresholds_flag_what_the_report_flags(spark, folder):
    report = login.login_risk_report_all_rules(spark, folder).collect()
    got = {(r.rule, r.threshold): r for r in login_audit.login_threshold_trial(spark, folder).collect()}
    assert set(got) == set(login_audit.TRIALS)
    for rule, limit in (("speed", 750.0), ("similarity", 0.95), ("timeslot", 2.0), ("total", 10.0)):
        hits = [r for r in report if r[f"risk_{rule}"]]
        assert (got[rule, limit].flagged, got[rule, limit].users) == (len(hits), len({(r.app, r.username) for r in hits}))
    for rule in ("speed", "similarity", "timeslot", "total"):
        counts = [got[key].flagged for key in sorted(got) if key[0] == rule]
        assert counts == sorted(counts, reverse=rule != "similarity")
    assert all(r.failed <= r.flagged for r in got.values())


def test_streamed_answers_do_not_read_the_log_again(spark, small_dir, monkeypatch):
    plans, answers = [], AnsweringRiskStream.answers

    def noted(*given):
        found = answers(*given)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(AnsweringRiskStream, "answers", noted)
    login_report_lookup_stream(spark, small_dir, chunks=1)
    assert plans and not any("received_at" in plan for plan in plans)
