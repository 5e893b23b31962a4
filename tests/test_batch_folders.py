"""Folders of word batches: a rerun replaces one batch, and the result is plain text."""

import datetime as dt

from vigil.session import work_path
from vigil.streaming import word_counts


def test_a_batch_written_again_replaces_only_its_words(spark):
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second)
    words = lambda rows: spark.createDataFrame(rows, "seq long, arrived_at timestamp, word string")
    root = work_path(spark, "batches")
    both = word_counts.write_batch_folders(words([(1, at(0), "a"), (2, at(1), "b"), (3, at(2), "c"), (4, at(2), None)]), root)
    again = word_counts.write_batch_folders(words([(5, at(0), "d"), (6, at(1), "")]), root)
    assert (both.count(), again.count()) == (2, 1)
    lines = [(int(r.batch.split("-")[1]) % 60_000, r.value) for r in word_counts.read_batch_folders(both, root).collect()]
    assert sorted(lines) == [(2000, ""), (2000, "d"), (4000, "c")]
    # The folders are plain text that any reader finds by their names.
    assert spark.read.text(root).select("batch").distinct().count() == 2
