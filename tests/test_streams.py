"""Streamed jobs against plain Python models, with restarts, redeliveries and input without rows."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import bag

from vigil.plans import login
from vigil.session import ship_package, work_path
from vigil.sources.tables import load
from vigil.streaming import coupons, keyed_state, late_data, login_stream, masking, order_history, word_counts
from vigil.streaming.order_history import HISTORY_SCHEMA, order_histories, order_history_stream, start_with_state
from vigil.streaming.progress import HighWaterMark
from vigil.streaming.replay import Feeder, run_available
from vigil.streaming.word_windows import PARTS_SCHEMA, current_windows, start_window_counts, word_windows_stream


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir):
    return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")


def _histories(orders):
    """Each order's history, by a walk through all orders."""
    users, want = defaultdict(lambda: ({}, [])), {}
    for o in sorted({o.seq: o for o in orders}.values(), key=lambda o: o.seq):
        counts, amounts = users[o.user_id]
        if o.category is not None:
            counts[o.category] = counts.get(o.category, 0) + 1
        if o.amount is not None:
            amounts.append(Decimal(o.amount).quantize(Decimal("1e-10")))
        want[o.seq] = (o.user_id, list(counts), dict(counts), float(sum(amounts) / len(amounts)) if amounts else None)
    return want


def _check_histories(got, orders):
    want = _histories(orders)
    assert len(got) == len(want)
    for r in got:
        user, categories, histogram, average = want[r.seq]
        assert (r.user_id, r.categories, r.histogram) == (user, categories, histogram)
        assert r.avg_amount == (None if average is None else pytest.approx(average, rel=1e-12))


def test_order_histories_match_a_walk_through_all_orders(spark, folder):
    _check_histories(order_history_stream(spark, folder).collect(), load(spark, folder, "shop_orders").collect())


def test_redelivered_orders_are_emitted_once(spark):
    schema = "seq long, user_id long, category string, amount double"
    rows = [(1, 7, None, None), (2, 7, "b", -1.5), (3, 7, "a", None), (4, 8, "a", 0.1), (5, 7, "b", 0.25), (6, 8, " A", 0.2)]
    landing, out, checkpoint = (work_path(spark, name) for name in ("landing", "histories", "checkpoint"))
    for delivered in (rows[:3] + rows[:1], rows[2:3], rows[1:5], rows[4:]):
        spark.createDataFrame(delivered, schema).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        run_available(start_with_state(order_histories(stream), out, checkpoint))
    _check_histories(spark.read.schema(HISTORY_SCHEMA).parquet(out).collect(), spark.createDataFrame(rows, schema).collect())


def test_histories_carry_over_without_state_per_user(spark, monkeypatch):
    # Made-up orders of many users, some without a user, category or amount; what is known is written anew in between, and some orders come twice.
    monkeypatch.setattr(order_history, "FOLD_BATCHES", 2, raising=False)
    schema = "seq long, user_id long, category string, amount double"
    rows = [(2**57 + i, 2**55 + i % 7 if i % 7 else None, ("b", "a", None, " A", "")[i % 5], None if i % 4 == 0 else i / 8 - 9) for i in range(200)]
    landing, out, checkpoint = (work_path(spark, name) for name in ("landing", "histories", "checkpoint"))
    for delivered in (rows[:60] + rows[:5], rows[50:90] + rows[80:90], rows[90:91], rows[20:30], rows[91:150], rows[140:]):
        spark.createDataFrame(delivered, schema).write.mode("append").parquet(landing)
        query = start_with_state(order_histories(spark.readStream.schema(schema).parquet(landing)), out, checkpoint)
        run_available(query)
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    _check_histories(spark.read.schema(HISTORY_SCHEMA).parquet(out).collect(), spark.createDataFrame(rows, schema).collect())


def _windows(rows):
    """All windows of the given words, by a walk in order of time."""
    found, times = Counter(), defaultdict(list)
    second = lambda t, n: t - timedelta(seconds=t.second % n, microseconds=t.microsecond)
    for r in {r.seq: r for r in rows}.values():
        if r.word is not None:
            start = second(r.arrived_at, 5)
            found["tumbling", r.word, start, start + timedelta(seconds=5)] += 1
            for back in (0, 5):
                first = start - timedelta(seconds=back)
                found["sliding", r.word, first, first + timedelta(seconds=10)] += 1
            times[r.word].append(r.arrived_at)
    for word, at in times.items():
        sessions = []
        for t in sorted(at):
            if sessions and t - sessions[-1][1] <= timedelta(seconds=5):
                sessions[-1][1:] = [t, sessions[-1][2] + 1]
            else:
                sessions.append([t, t, 1])
        for first, last, n in sessions:
            found["session", word, first, last + timedelta(seconds=5)] += n
    return found


def _got_windows(df):
    return Counter({(r.kind, r.word, r.window_start, r.window_end): r.n for r in df.collect()})


def test_window_counts_match_a_walk_in_order_of_time(spark, folder):
    assert _got_windows(word_windows_stream(spark, folder)) == _windows(load(spark, folder, "word_stream").collect())


def test_late_words_extend_and_join_sessions_of_earlier_batches(spark):
    schema = "seq long, word string, arrived_at timestamp"
    seconds = {1: 100, 2: 110, 3: 105, 4: 99.5, 5: 115.000001, 6: 86500, 7: 104, 8: 94.5}
    rows = spark.createDataFrame([(s, "a", float(t)) for s, t in seconds.items()] + [(9, None, 1.0), (10, "A", 2.0)], "seq long, word string, t double")
    rows = rows.select("seq", "word", F.timestamp_micros((F.col("t") * 1_000_000).cast("long")).alias("arrived_at"))
    landing, out, checkpoint = (work_path(spark, name) for name in ("landing", "windows", "checkpoint"))
    mark = HighWaterMark(spark, work_path(spark, "mark"))
    for table in ("panes", "sessions"):
        spark.createDataFrame([], PARTS_SCHEMA).write.parquet(f"{out}/{table}/batch_id=-1")
    for delivered in ("seq <= 2", "seq = 2 or seq = 3", "seq between 4 and 6", "seq >= 6"):
        rows.where(delivered).write.mode("append").parquet(landing)
        run_available(start_window_counts(spark.readStream.schema(schema).parquet(landing), out, mark, checkpoint))
    got = _got_windows(current_windows(spark, out))
    assert got == _windows(rows.collect())
    assert sorted(n for (kind, word, *_), n in got.items() if (kind, word) == ("session", "a")) == [1, 1, 6]


@pytest.fixture(scope="module")
def no_rows(spark, small_dir):
    folder = work_path(spark, "tables-without-rows")
    for name in ("login_log", "accounts", "shop_orders", "coupon_rules", "mask_rules", "chat_messages", "word_stream"):
        load(spark, small_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    login.login_risk_report, login.login_profile, login_stream.login_risk_stream, login_stream.login_stream_rejects, coupons.coupon_awards_stream,
    masking.chat_mask_stream, keyed_state.word_counts_stream, late_data.word_late_stream, word_counts.cumulative_word_count,
    word_counts.resumable_word_count, word_counts.word_global_count, word_counts.word_batch_totals, word_counts.word_account_stream_join,
    word_counts.word_batch_folders, order_history_stream, word_windows_stream], ids=lambda job: job.__name__)
def test_input_without_rows_gives_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0


def test_a_log_without_attempts_gives_no_reports(spark, small_dir):
    folder = work_path(spark, "successes")
    load(spark, small_dir, "login_log").where("line like '%SUCCESS%'").write.parquet(f"{folder}/login_log.parquet")
    assert login.login_risk_report(spark, folder).count() == 0


def test_facts_written_anew_keep_the_reports_right(spark, small_dir, monkeypatch):
    monkeypatch.setattr(login_stream, "FOLD_BATCHES", 2)
    streamed = login_stream.login_risk_stream_all_rules(spark, small_dir, chunks=5)
    assert bag(streamed.collect()) == bag(login.login_risk_report_all_rules(spark, small_dir).collect())


def test_a_streamed_rule_counts_from_its_seq_on(spark):
    # Made-up orders and rules: a rule in the middle of a batch, and one that comes after a restart.
    orders = [[(1, 7, "a", 30.0), (3, 7, "a", 30.0)], [(4, 7, "a", 50.0), (6, 7, "a", 50.0), (4, 7, "a", 50.0)], [(3, 7, "a", 30.0), (8, 7, "a", 1.0)]]
    rules = [[(2, "a", 60.0, 5.0)], [(5, "a", 200.0, 9.0)], []]
    schemas = {"orders": "seq long, user_id long, category string, amount double", "rules": "seq long, category string, threshold double, coupon double"}
    landing, staged, kept, out, ckpt = (work_path(spark, name) for name in ("landing", "staged", "kept", "awards", "checkpoint"))
    spark.createDataFrame([], coupons.STAGED_SCHEMA).drop("batch_id").write.parquet(f"{staged}/batch_id=-1")
    for new in zip(orders, rules):
        for (name, schema), rows in zip(schemas.items(), new):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{landing}/{name}")
        streams = [spark.readStream.schema(schema).parquet(f"{landing}/{name}") for name, schema in schemas.items()]
        run_available(coupons.start_rule_attachment(*streams, staged, kept, f"{ckpt}/attach"))
        run_available(coupons.start_accrual(spark, staged, out, f"{ckpt}/accrue"))
    got = sorted((r.seq, r.status, r.total, r.coupon) for r in spark.read.schema(coupons.COUPON_SCHEMA).parquet(out).collect())
    assert got == [(1, "no_rule", 30.0, None), (3, "award", 60.0, 5.0), (4, "short", 50.0, None), (6, "short", 100.0, None), (8, "short", 101.0, None)]


def test_tables_kept_between_steps_are_packed_well(spark):
    rows = spark.range(1000).select(F.col("id").alias("seq"))
    feeder = Feeder(rows, "seq", 2, "packed")
    feeder.feed(0)
    files = [f for kept in (login.materialized(rows, "packed"), spark.read.parquet(feeder.staged), spark.read.parquet(feeder.watched)) for f in kept.inputFiles()]
    found = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    assert {m.row_group(0).column(0).compression for m in found if m.num_row_groups} == {"ZSTD"}


def test_sessions_of_one_application_share_the_package(spark):
    for session in (spark, spark.newSession(), spark.newSession()):
        ship_package(session)
    assert len([f for f in spark.sparkContext.listFiles if f.endswith("/vigil.zip")]) == 1


def test_accruals_carry_over_without_state_per_key(spark, monkeypatch):
    # Made-up orders of many users, one of them unknown; accruals are written anew in between, and some orders come twice.
    monkeypatch.setattr(coupons, "FOLD_BATCHES", 2)
    staged, out, ckpt = (work_path(spark, name) for name in ("staged", "awards", "checkpoint"))
    orders = [(2**57 + i, 2**55 + i % 7 if i % 7 else None, "ab"[i % 2], 10.0, 1000, i % 2 == 0, 2500, 1.0) for i in range(200)]
    for batch, delivered in enumerate((orders[:60], orders[50:90] + orders[80:90], orders[90:91], orders[91:150], orders[140:])):
        schema = coupons.STAGED_SCHEMA.replace(", batch_id long", "")
        spark.createDataFrame(delivered, schema).write.parquet(f"{staged}/batch_id={batch}")
        query = coupons.start_accrual(spark, staged, out, ckpt)
        run_available(query)
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    accrued, expected = {}, []
    for seq, user, category, _, cents, has_rule, threshold, _ in orders:
        total = accrued.get((user, category), 0) + cents
        award = has_rule and total >= threshold
        accrued[user, category] = 0 if award else total
        expected.append((seq, user, category, total / 100, "award" if award else "short" if has_rule else "no_rule"))
    got = spark.read.schema(coupons.COUPON_SCHEMA).parquet(out).collect()
    assert sorted((r.seq, r.user_id, r.category, r.total, r.status) for r in got) == expected


def test_word_state_holds_no_earlier_rows(spark):
    # Made-up words, delivered again within a batch, in the next one and after a restart.
    schema = "seq long, word string"
    rows = [(2**57 + 1000 * i, "ab"[i % 2]) for i in range(40)] + [(2**57 + 40_000, None)]
    landing, out, checkpoint = (work_path(spark, name) for name in ("landing", "totals", "checkpoint"))
    for delivered in (rows[:15] + rows[:3], rows[14:16] + rows[2:4], rows[10:], rows[:1]):
        spark.createDataFrame(delivered, schema).write.mode("append").parquet(landing)
        run_available(word_counts.running_totals_query(spark.readStream.schema(schema).parquet(landing), checkpoint, out))
    totals = spark.read.parquet(out)
    last = totals.agg(F.max("batch_id")).first()[0]
    assert {(r.word, r.n) for r in totals.where(F.col("batch_id") == last).collect()} == {("a", 20), ("b", 20)}
    remembered = spark.read.format("statestore").option("operatorId", 1).load(checkpoint)
    assert remembered.schema["key"].dataType.names[0] == "seq" and remembered.count() <= 1
