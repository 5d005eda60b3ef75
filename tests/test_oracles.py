"""Each job against a DuckDB statement of the same result, on the smallest tables."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_over
from gridtally.plans import  averages, feed, history, streams


@pytest.fixture(scope="module")
def con(small_tables):
    return duckdb_over(small_tables)


def test_dedup_stream_matches_batch(spark, small_tables, con):
    extra, missing = compare(streams.dedup_redeliveries(spark, small_tables), con, feed.DEDUP_REDELIVERIES_SQL)
    assert not extra and not missing
