"""Login risk jobs against a row-by-row model, and the stream and incremental forms against batch."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import risk_model
from oracle import bag
from vigil.plans import login
from vigil.sources.tables import load
from vigil.streaming import login_stream


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, data_root):
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


def _events(spark, folder):
    return login.parse_login_log(load(spark, folder, "login_log"))


@pytest.mark.parametrize("all_rules", [False, True])
def test_report_matches_row_by_row_model(spark, folder, all_rules):
    events = _events(spark, folder)
    expected = risk_model.score([r.asDict() for r in events.collect()], all_rules)
    got = {r.seq: r for r in login.score_attempts(events, all_rules=all_rules).collect()}
    assert set(got) == set(expected)
    for seq, flags in expected.items():
        for name, value in flags.items():
            if value is not None:
                assert got[seq][f"risk_{name}"] == value, (seq, name)


def test_report_has_one_row_per_attempt_and_contract_columns(spark, small_dir):
    report = login.login_risk_report(spark, small_dir)
    assert report.columns == login.REPORT_COLUMNS
    events = _events(spark, small_dir)
    assert report.count() == events.where("kind = 'EVALUATE'").count()
    assert report.select("seq").distinct().count() == report.count()


def test_parse_and_rejects_partition_the_matching_seqs(spark, odd_dir):
    parsed = {r.seq for r in login.login_line_parse(spark, odd_dir).select("seq").collect()}
    rejected = {r.seq for r in login.login_line_rejects(spark, odd_dir).select("seq").collect()}
    assert not parsed & rejected
    log = load(spark, odd_dir, "login_log")
    from vigil.functions.login import captured
    matching = {r.seq for r in captured(log).select("seq").distinct().collect()}
    assert parsed | rejected == matching


def test_parse_made_up_lines(spark):
    # Made-up log lines for the test: spacing, case, a bad date, a bad number, a bad pattern.
    good = ('  info 2026-03-01  10:00:05 Shop evaluate [bob] ' + "a" * 32 +
            ' "pw1234" 北京 "116.4,39.9" [1.5,2,3] "UA \\"x\\""\r')
    rows = [
        (1, good),
        (2, 'INFO 2026-02-30 10:00:05 Shop SUCCESS [bob] ' + "b" * 32 + ' "pw1234" city "1,2" [1] "d"'),
        (3, 'INFO 2026-03-01 10:00:05 Shop SUCCESS [bob] ' + "c" * 32 + ' "pw1234" city "1.2.3,2" [1] "d"'),
        (4, 'INFO 2026-03-01 10:00:05 Shop SUCCESS [bob_x] ' + "d" * 32 + ' "pw1234" city "1,2" [1] "d"'),
        (5, None),
        (1, good),
    ]
    log = spark.createDataFrame(rows, "seq bigint, line string").withColumn("received_at", F.current_timestamp())
    events = {r.seq: r for r in login.parse_login_log(log).collect()}
    rejects = {r.seq: r.reason for r in login.reject_login_log(log).collect()}
    assert set(events) == {1}
    e = events[1]
    assert (e.kind, e.app, e.username, e.city, e.lon, e.lat, e.features) == (
        "EVALUATE", "Shop", "bob", "北京", 116.4, 39.9, [1.5, 2.0, 3.0])
    assert e.device == 'UA \\"x\\"'
    assert e.ts.isoformat() == "2026-03-01T10:00:05"
    assert rejects == {2: "bad_time", 3: "bad_number"}
    redacted = login.reject_login_log(log).collect()
    assert all("pw1234" not in r.line for r in redacted)


def test_stream_equals_batch_across_restarts(spark, small_dir):
    streamed = login_stream.login_risk_stream(spark, small_dir, chunks=3)
    batch = login.login_risk_report(spark, small_dir)
    assert bag(streamed.collect()) == bag(batch.collect())


def test_incremental_profile_equals_full_profile(spark, folder):
    full = login.login_profile(spark, folder)
    merged = login.login_profile_incremental(spark, folder)
    assert merged.columns == full.columns
    assert bag(merged.collect()) == bag(full.collect())


def test_profile_matches_model(spark, small_dir):
    events = [r.asDict() for r in _events(spark, small_dir).collect()]
    by_key = defaultdict(list)
    for e in events:
        by_key[(e["app"], e["username"])].append(e)
    got = {(r.app, r.username): r for r in login.login_profile(spark, small_dir).collect()}
    for key, rows in by_key.items():
        rows.sort(key=lambda e: e["seq"])
        succ = [e for e in rows if e["kind"] == "SUCCESS"]
        if not succ:
            assert key not in got
            continue
        p = got[key]
        last = succ[-1]
        assert p.successes == len(succ)
        assert p.cities == sorted({e["city"] for e in succ})
        assert p.passwords == sorted({e["password"] for e in succ})
        assert p.devices == [e["device"] for e in succ[-10:]]
        assert p.features == [e["features"] for e in succ[-10:]]
        assert p.attempts == sum(1 for e in rows if e["kind"] == "EVALUATE" and e["seq"] < last["seq"])
        slots = defaultdict(Counter)
        for e in succ:
            slots[e["weekday"]][e["hour"]] += 1
        assert {w: dict(h) for w, h in p.slots.items()} == {w: dict(h) for w, h in slots.items()}
        assert (p.last_ts, p.last_lon, p.last_lat) == (last["ts"], last["lon"], last["lat"])


def test_report_text_and_json_formats(spark, small_dir):
    report = login.login_risk_report(spark, small_dir)
    rows = {r.seq: r for r in report.collect()}
    for r in login.report_text(report).collect():
        src = rows[r.seq]
        parts = r.line.split(" ")
        assert parts[:3] == [src.app, src.username, src.uuid]
        assert parts[-7:] == [str(src[f"risk_{f}"]).lower() for f in login.FLAG_ORDER]
        assert "GeoPoint{longitude=" in r.line and float(r.line.split("longitude=")[1].split(",")[0]) == src.lon
    for r in login.report_json(report).collect():
        doc = json.loads(r.json)
        src = rows[r.seq]
        assert set(doc) == {"appName", "username", "uuid", "time", "city", "geoPoint", "risk"}
        assert doc["geoPoint"] == {"longitude": src.lon, "latitude": src.lat}
        assert doc["risk"]["SPEED"] == src.risk_speed
        assert "password" not in r.json


def test_report_lookup_matches_brute_force(spark, small_dir):
    report = login.login_risk_report(spark, small_dir)
    asks = report.select("app", "username", "uuid", F.explode(F.array(
        F.col("ts") + F.expr("INTERVAL 2 SECONDS"), F.col("ts") + F.expr("INTERVAL 10 SECONDS"))).alias("asked_at"))
    got = {(r.app, r.username, r.uuid, r.asked_at): r.report for r in login.report_lookup(report, asks.distinct()).collect()}
    docs = {r.seq: r.json for r in login.report_json(report).collect()}
    reports = report.collect()
    for (app, user, uuid, asked), value in got.items():
        hits = [r for r in reports if (r.app, r.username, r.uuid) == (app, user, uuid)
                and r.ts <= asked and (asked - r.ts).total_seconds() < 5]
        expected = docs[max(hits, key=lambda r: r.seq).seq] if hits else None
        assert value == expected


def test_daily_summary_matches_report(spark, small_dir):
    report = login.login_risk_report(spark, small_dir).collect()
    summary = {(r.app, r.day): r for r in login.daily_summary(
        spark.createDataFrame(report)).collect()}
    groups = defaultdict(list)
    for r in report:
        groups[(r.app, r.ts.date())].append(r)
    assert set(summary) == set(groups)
    five = ["area", "inputfeature", "similarity", "speed", "timeslot"]
    for key, rows in groups.items():
        s = summary[key]
        assert s.attempts == len(rows)
        assert s.users == len({r.username for r in rows})
        for f in five:
            assert s[f] == sum(r[f"risk_{f}"] for r in rows)
        assert s.flagged == sum(any(r[f"risk_{f}"] for f in five) for r in rows)


def test_user_risk_summary_matches_report(spark, small_dir):
    report = login.login_risk_report(spark, small_dir).collect()
    got = {(r.app, r.username): r for r in login.user_risk_summary(spark.createDataFrame(report)).collect()}
    groups = defaultdict(list)
    for r in report:
        groups[(r.app, r.username)].append(r)
    assert set(got) == set(groups)
    five = ["area", "inputfeature", "similarity", "speed", "timeslot"]
    for key, rows in groups.items():
        g = got[key]
        flagged = sum(any(r[f"risk_{f}"] for f in five) for r in rows)
        assert (g.attempts, g.flagged) == (len(rows), flagged)
        assert g.first_attempt == min(r.ts for r in rows) and g.last_attempt == max(r.ts for r in rows)
        assert abs(g.flagged_share - flagged / len(rows)) < 1e-12


def test_random_events_match_model(spark):
    # Made-up login events for the test: few users, cities and devices, so history, ties,
    # zero time gaps, identical points and anagram passwords all occur often.
    import datetime as dt
    import random

    rng = random.Random(11)
    cities = [("bj", 116.4, 39.9), ("sh", 121.47, 31.23), ("gz", 113.26, 23.13), ("bj", 116.4, 39.9)]
    base = dt.datetime(2026, 3, 1)
    rows = []
    for seq in range(1, 1500):
        user = rng.choice(["u0", "u0", "u0", "u1", "u2"])
        city, lon, lat = rng.choice(cities)
        pw = "".join(rng.sample("abc123xy", 8)) if rng.random() < 0.8 else rng.choice(["zzzz1111", "abc123xx"])
        ts = base + dt.timedelta(hours=rng.randint(0, 24 * 20), seconds=rng.choice([0, 0, 5, 1800]))
        day = ts.date()
        rows.append((seq, ts, "App", rng.choice(["EVALUATE", "SUCCESS"]), user, "u" * 32, pw, city, lon, lat,
                     [float(rng.randint(1, 5)) for _ in range(3)], rng.choice(["d1", "d2", "d3"]),
                     day, (day.isoweekday() % 7) + 1, ts.hour))
    schema = ("seq long, ts timestamp, app string, kind string, username string, uuid string, password string, "
              "city string, lon double, lat double, features array<double>, device string, day date, "
              "weekday int, hour int")
    events = spark.createDataFrame(rows, schema)
    for all_rules in (False, True):
        expected = risk_model.score([r.asDict() for r in events.collect()], all_rules)
        got = {r.seq: r for r in login.score_attempts(events, all_rules=all_rules).collect()}
        for seq, flags in expected.items():
            for name, value in flags.items():
                if value is not None:
                    assert got[seq][f"risk_{name}"] == value, (seq, name, all_rules)
