"""Every job that has reference SQL beside it gives the same rows as DuckDB."""

import pytest

from oracle import assert_matches
from vigil.plans import accounts, orders
from vigil.streaming import word_counts

STREAM_CASES = [
    (word_counts.word_global_count, word_counts.WORD_TOTALS_SQL),
    (word_counts.cumulative_word_count, word_counts.WORD_TOTALS_SQL),
    (word_counts.word_batch_totals, word_counts.WORD_BATCH_TOTALS_SQL),
    (word_counts.resumable_word_count, word_counts.WORD_TOTALS_SQL),
    (word_counts.word_account_stream_join, word_counts.WORD_ACCOUNT_STREAM_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_streams_match_batch_sql(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), sql, small_dir)
