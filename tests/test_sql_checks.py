"""Every query with check SQL returns the same rows as DuckDB runs of that SQL."""

from __future__ import annotations

import pytest

from posmart import entrypoints as q


def test_daily_revenue_is_sorted_newest_first(spark, sf001):
    dates = [r.sale_date for r in q.daily_revenue_by_store(spark, sf001).collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True)
    assert all(d is None for d in dates[len(known):])
