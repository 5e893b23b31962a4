"""Rule streams, late data and array jobs against plain Python models, plus small made-up rows."""

import json
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.operators.ordering import with_positions
from vigil.operators.scan import Scan, count_rows, prefix_scan
from vigil.plans import accounts, chat, orders, staff, words
from vigil.sources.tables import load


def _cents(x):
    return int(Decimal(repr(x)).scaleb(2).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir):
    return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")


def test_coupon_awards_match_sequential_model(spark, folder):
    got = {r.seq: r for r in orders.coupon_awards_job(spark, folder).collect()}
    rows = [r for r in load(spark, folder, "shop_orders").dropDuplicates(["seq"]).collect()
            if r.category is not None and r.amount is not None]
    rules = sorted(load(spark, folder, "coupon_rules").collect(), key=lambda r: r.seq)
    accrual = defaultdict(int)
    assert set(got) == {r.seq for r in rows}
    for o in sorted(rows, key=lambda r: r.seq):
        rule = None
        for r in rules:
            if r.category == o.category and r.seq < o.seq:
                rule = r
        key = (o.user_id, o.category)
        accrual[key] += _cents(o.amount)
        g = got[o.seq]
        assert g.total == accrual[key] / 100
        if rule is None:
            assert (g.status, g.shortfall, g.coupon) == ("no_rule", None, None)
        elif accrual[key] >= _cents(rule.threshold):
            assert (g.status, g.shortfall, g.coupon) == ("award", None, rule.coupon)
            accrual[key] = 0
        else:
            assert g.status == "short" and g.coupon is None
            assert g.shortfall == (_cents(rule.threshold) - accrual[key]) / 100


def _rules_before(rules, seq):
    return [r for r in rules if r.seq < seq]


def test_mask_latest_word_matches_model(spark, folder):
    got = {r.seq: r.masked for r in chat.mask_latest_word_job(spark, folder).collect()}
    rules = sorted(load(spark, folder, "mask_rules").collect(), key=lambda r: r.seq)
    for m in load(spark, folder, "chat_messages").collect():
        earlier = _rules_before(rules, m.seq)
        if m.text is None:
            want = None
        elif not earlier:
            want = m.text + "^^"
        elif earlier[-1].word in m.text:
            want = m.text.replace(earlier[-1].word, "**")
        else:
            want = m.text + "&&"
        assert got[m.seq] == want


def test_mask_word_list_matches_model(spark, folder):
    got = {r.seq: r.masked for r in chat.mask_word_list_job(spark, folder).collect()}
    rules = sorted(load(spark, folder, "mask_rules").collect(), key=lambda r: r.seq)
    for m in load(spark, folder, "chat_messages").collect():
        banned = []
        for r in _rules_before(rules, m.seq):
            if r.sign == "+":
                if r.word not in banned:
                    banned.append(r.word)
            elif r.word in banned:
                banned.remove(r.word)
        want = m.text
        if want is not None:
            for w in banned:
                want = want.replace(w, "**")
        assert got[m.seq] == want


def _classify(rows, lateness):
    out, high = [], None
    for r in sorted(rows, key=lambda r: r.seq):
        start = (r.event_ms // 5000) * 5000
        end = start + 4999
        if high is None or high - 2000 < end:
            status = "on_time"
        elif high - 2000 < end + lateness:
            status = "late"
        else:
            status = "too_late"
        out.append((r, start, status))
        high = r.event_ms if high is None else max(high, r.event_ms)
    return out


def test_late_window_emissions_match_model(spark, folder):
    rows = load(spark, folder, "word_stream").dropDuplicates(["seq"]).where("word IS NOT NULL").collect()
    per_window = defaultdict(list)
    for r, start, status in _classify(rows, 2000):
        if status != "too_late":
            per_window[start].append((r, status))
    want = set()
    for start, items in per_window.items():
        emissions = []
        on_time = [r.word for r, s in items if s == "on_time"]
        if on_time:
            emissions.append("|".join(on_time))
        for r, s in items:
            if s == "late":
                emissions.append("|".join(x.word for x, _ in items if x.seq <= r.seq))
        for i, v in enumerate(emissions, 1):
            want.add((start, i, v))
    got = {(int(r.window_start.timestamp() * 1000), r.emission, r.value)
           for r in words.word_late_window_emissions(spark, folder).collect()}
    assert got == want


# ---------------------------------------------------------------- small made-up rows

def test_ttl_count_example(spark):
    rows = spark.createDataFrame([(i, "w", s) for i, s in enumerate([0, 9, 18, 28])], "seq long, word string, s long")
    rows = rows.withColumn("arrived_at", F.timestamp_seconds("s"))
    assert [r.n for r in words.ttl_count(rows).orderBy("seq").collect()] == [1, 2, 3, 1]


def test_session_and_window_examples(spark, tmp_path):
    rows = spark.createDataFrame([(i, "w", s) for i, s in enumerate([0, 5, 11])], "seq long, word string, s long")
    rows = rows.withColumn("arrived_at", F.timestamp_seconds("s"))
    sessions = words.session_counts(rows, 5).collect()
    assert sorted(r.n for r in sessions) == [1, 2]
    assert sorted(r.session_end.second for r in sessions) == [10, 16]


def test_prefix_scan_equals_single_window_with_a_hot_key(spark):
    rng = random.Random(7)
    data = [(i * 3 + rng.randint(0, 2), "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}",
             rng.choice([None, 1.0, 2.5, -4.0])) for i in range(3000)]
    df = spark.createDataFrame(data, "seq long, key string, v double")
    scanned = prefix_scan(df, ["key"], ["seq"], [
        count_rows("n"), Scan("m", "max", F.col("v")), Scan("last_v", "last", F.col("v"), inclusive=False)],
        buckets=16)
    w = Window.partitionBy("key").orderBy("seq")
    ref = df.select("seq", F.count("*").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                    F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("last_v"))
    assert {tuple(r) for r in scanned.select("seq", "n", "m", "last_v").collect()} == {tuple(r) for r in ref.collect()}


def test_positions_are_a_permutation_in_order(spark, small_dir):
    emp = staff.employee_salary_sorted(spark, small_dir).collect()
    assert sorted(r.position for r in emp) == list(range(1, len(emp) + 1))
    by_pos = sorted(emp, key=lambda r: r.position)
    keys = [(-1 if r.salary is None else r.salary) for r in by_pos]
    assert keys == sorted(keys)
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(2000)], "id long, v long")
    pos = with_positions(df, [F.col("v"), F.col("id")], partitions=5).collect()
    ordered = sorted(pos, key=lambda r: (r.v, r.id))
    assert [r.position for r in ordered] == list(range(1, 2001))


def test_array_examples(spark):
    from vigil.operators import arrays as A
    df = spark.createDataFrame([([float(x) for x in range(1, 9)],)], "a array<double>")
    row = df.select(A.chunks(F.col("a"), 3, 3).alias("c"),
                    A.fold(F.slice("a", 1, 5), F.lit(10.0), lambda acc, x: acc + x).alias("f")).first()
    assert row.c == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0], [7.0, 8.0]]
    assert row.f == 25.0


def test_paged_search_checks_the_column(spark, small_dir):
    with pytest.raises(ValueError):
        accounts.account_paged_search(spark, small_dir, column="name; drop table")


def test_json_roundtrip_keeps_values(spark, folder):
    back = {r.id: r for r in accounts.accounts_json_roundtrip(spark, folder).collect()}
    src = load(spark, folder, "accounts").collect()
    assert len(back) == len(src)
    for a in src:
        b = back[a.id]
        assert (b.app, b.username, b.name, b.password, b.photo, b.email) == (
            a.app, a.username, a.name, a.password, a.photo, a.email)
        assert b.sex == a.sex
        assert b.birth_day == (a.birth_day.isoformat() if a.birth_day else None)


def test_repartition_partition_count(spark, small_dir):
    assert orders.order_repartition(spark, small_dir, 3, True).rdd.getNumPartitions() == 3
    assert orders.order_repartition(spark, small_dir, 1, False).rdd.getNumPartitions() == 1


def test_partition_jobs_keep_every_order(spark, small_dir):
    seqs = sorted(r.seq for r in orders.orders(spark, small_dir).collect())
    contents = orders.order_partition_contents(spark, small_dir).collect()
    assert sorted(s for r in contents for s in r["items"]) == seqs
    assert sorted(r.seq for r in orders.order_partition_map(spark, small_dir).collect()) == seqs
    assert sorted(r.seq for r in orders.order_partition_sink(spark, small_dir).collect()) == seqs
    assert json.dumps(len(seqs))


def test_a_failed_partition_publishes_nothing(spark):
    from functools import partial

    from vigil.session import work_path
    from vigil.sources.partition_writer import JsonLinesWriter, partition_sink, publish_files
    folder = work_path(spark, "published")
    rows = spark.range(0, 8, 1, 4).withColumn("text", F.lit("ü\n"))

    def open_writer(partition, broken=None):
        if partition == broken:
            raise OSError("made-up failure")
        return JsonLinesWriter(folder, partition)

    with pytest.raises(Exception, match="made-up failure"):
        partition_sink(rows, partial(open_writer, broken=3), partial(publish_files, folder))
    read = lambda: sorted(tuple(r) for r in spark.read.schema("id long, text string").json(folder).collect())
    assert read() == []
    partition_sink(rows, open_writer, partial(publish_files, folder))
    assert read() == [(i, "ü\n") for i in range(8)]


def test_small_sources_and_filters(spark):
    from vigil.operators.relational import conform_schema, filter_like, subtract_rows
    from vigil.sources.files import collection_source, delimited_scan
    # Made-up visit-style lines for the test, one with a non-numeric count.
    lines = collection_source(spark, [("v1 7 2024/7/3 4",), ("v2  8\t2024/7/4 x",)], "value string", partitions=2)
    parsed = delimited_scan(lines, {"tag": "string", "id": "bigint", "day": "string", "n": "bigint"})
    assert sorted((r.id, r.n) for r in parsed.collect()) == [(7, 4), (8, None)]
    names = spark.createDataFrame([("alpha",), ("beta",), (None,)], "name string")
    assert [r.name for r in filter_like(names, "name", "%ph%").collect()] == ["alpha"]
    conformed = conform_schema(spark.createDataFrame([(1, "x")], "b int, a string"),
                               spark.createDataFrame([], "a string, b bigint").schema)
    assert conformed.columns == ["a", "b"] and dict(conformed.dtypes)["b"] == "bigint"
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None)], "k int, v string")
    assert [tuple(r) for r in subtract_rows(a, b).collect()] == [(2, "x")]


def test_keyed_state_streams_equal_batch(spark, folder):
    from oracle import bag
    from vigil.streaming import keyed_state
    assert bag(keyed_state.word_running_count_stream(spark, folder).collect()) == \
        bag(words.word_running_count(spark, folder).collect())
    assert bag(keyed_state.word_ttl_count_stream(spark, folder).collect()) == \
        bag(words.word_ttl_count(spark, folder).collect())


def test_coupon_stream_equals_batch(spark, folder):
    from oracle import bag
    from vigil.streaming import coupons
    assert bag(coupons.coupon_awards_stream(spark, folder).collect()) == \
        bag(orders.coupon_awards_job(spark, folder).collect())


@pytest.mark.parametrize("mode", ["latest_word", "word_list"])
def test_masking_stream_equals_batch(spark, small_dir, mode):
    from oracle import bag
    from vigil.streaming import masking
    batch = chat.mask_latest_word_job if mode == "latest_word" else chat.mask_word_list_job
    assert bag(masking.masked_chat_stream(spark, small_dir, mode).collect()) == bag(batch(spark, small_dir).collect())


def test_late_data_stream_equals_batch(spark, folder):
    from oracle import bag
    from vigil.streaming import late_data
    emissions, too_late = late_data.replayed_late_windows(spark, folder)
    assert bag(emissions.collect()) == bag(words.word_late_window_emissions(spark, folder).collect())
    assert bag(too_late.collect()) == bag(words.late_side_output(
        words.word_rows(spark, folder).select("seq", "event_ms", "word")).collect())


def test_windows_are_emitted_in_the_batch_that_closes_them_and_again_when_late_rows_come(spark):
    from vigil.session import work_path
    from vigil.streaming import late_data
    from vigil.streaming.replay import run_available
    # Made-up words: windows of five seconds, closed two seconds later and open to late rows for two more.
    batches = [[(1, 1000, "a"), (2, 4000, "b")], [(2, 4000, "b"), (3, 6999, "c")], [(4, 2000, "d"), (5, 8998, "e"), (6, 0, "f")], [(7, 9000, "g"), (8, 100, "late")]]
    landing, checkpoint = work_path(spark, "landing"), work_path(spark, "checkpoint")
    windows = late_data.LateWindows(spark, work_path(spark, "late"))
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, "seq long, event_ms long, word string").write.mode("append").parquet(landing)
        run_available(windows.start(spark.readStream.schema("seq long, event_ms long, word string").parquet(landing), checkpoint))
        seen.append(sorted(r.value for r in windows.emissions().collect()))
    assert seen == [[], ["a|b"], ["a|b", "a|b|d", "a|b|d|f"], ["a|b", "a|b|d", "a|b|d|f"]]
    assert [(r.seq, r.word) for r in windows.too_late().collect()] == [(8, "late")]
    windows.emit_open()
    assert sorted(r.value for r in windows.emissions().collect()) == ["a|b", "a|b|d", "a|b|d|f", "c|e|g"]


def test_positions_are_unique_with_a_column_outside_the_sort_key(spark):
    from vigil.operators.ordering import with_positions
    rows = spark.range(1_200_000).select((F.xxhash64("id") % 1_000_003).alias("k"), "id", F.rand(3).alias("other"))
    placed = with_positions(rows, [F.col("k"), F.col("id")], partitions=16)
    got = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (1_200_000, 1, 1_200_000)


def test_visit_lines_may_start_with_any_white_space(spark):
    from vigil.plans.chat import parse_visit_lines
    # Made-up lines: a tab first, blanks around, a missing count.
    rows = spark.createDataFrame([("\tv 7 2026/3/1 5",), ("  v 8 2026/3/2 6 \t",), ("v 9 2026/3/2",)], "value string")
    assert sorted((r.id, r.visits) for r in parse_visit_lines(rows).collect()) == [(7, 5), (8, 6)]


def test_no_password_of_a_rejected_line_is_stored(spark, odd_dir):
    from vigil.plans.login import parse_to_table
    parsed = parse_to_table(spark.read.parquet(f"{odd_dir}/login_log.parquet"))
    rejected = parsed.where("reject_reason is not null")
    assert rejected.count() > 0 and rejected.where("password is not null").count() == 0


def test_totals_are_emitted_after_every_batch_and_keep_late_rows(spark, small_dir, tmp_path):
    from vigil.session import work_path
    from vigil.streaming.replay import replay
    from vigil.streaming import word_counts as W
    feeder = W._feeder(spark, small_dir, 3, "late_words")
    # Move a third of the rows five days back: a late file must still be counted.
    late = lambda s: s.withColumn("arrived_at", F.when(F.col("seq") % 3 == 0, F.col("arrived_at") - F.expr("interval 5 days")).otherwise(F.col("arrived_at")))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay(feeder, lambda: W.running_totals_query(late(feeder.stream()), ckpt, out))
    emitted = spark.read.parquet(out)
    batches = sorted(r.batch_id for r in emitted.select("batch_id").distinct().collect())
    assert len(batches) >= 3
    first = emitted.where(F.col("batch_id") == batches[-2]).select("word")
    last = emitted.where(F.col("batch_id") == batches[-1])
    assert first.join(last, "word", "left_anti").count() == 0  # idle words are emitted again
    want = spark.read.parquet(f"{small_dir}/word_stream.parquet").dropDuplicates(["seq"]).where("word is not null").count()
    assert last.agg(F.sum("n")).first()[0] == want


def test_blocklist_and_masks_with_very_many_terms(spark):
    from vigil.operators.relational import blocklist_filter
    rng = random.Random(3)
    # Made-up terms and messages; some terms are short, hold an asterisk or characters outside the basic plane.
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(6, 9)))
    terms = list(dict.fromkeys([word() for _ in range(100_000)] + ["x*", "**y", "q", "漢字", "😀b", "zz top"]))
    texts = [" ".join([word() for _ in range(rng.randint(1, 6))] + rng.sample(["xq", "漢字", "a😀b", "zz top", "x", "Q", "y"], 2)) for _ in range(300)] + [None, "", "x"]
    messages = spark.createDataFrame([(1_000_000 + i, t) for i, t in enumerate(texts)], "seq long, text string")
    table = spark.createDataFrame([(t,) for t in terms], "term string")
    kept = blocklist_filter(messages, "text", table)
    assert "NestedLoop" not in kept._jdf.queryExecution().toString() and "Cartesian" not in kept._jdf.queryExecution().toString()
    hits = [[t for t in terms if t in (text or "")] for text in texts]
    assert sorted(r.seq for r in kept.collect()) == [1_000_000 + i for i, found in enumerate(hits) if not found]

    rules = spark.createDataFrame([(i, t, "+") for i, t in enumerate(terms)] + [(200_000 + i, t, None) for i, t in enumerate(terms[::3])], "seq long, word string, sign string")
    got = {r.seq - 1_000_000: r.masked for r in chat.mask_word_list(messages, rules).collect()}
    removed = set(terms[::3])
    for i, text in enumerate(texts):
        for t in terms if text is not None and i % 10 == 0 else [t for t in terms if t in hits[i] or "*" in t]:
            if text is not None and t not in removed:
                text = text.replace(t, "**")
        assert got[i] == text
