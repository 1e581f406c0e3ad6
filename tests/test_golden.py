"""A seven-row raw fixture with hand-worked expectations for the marts, the
dashboard widgets and the recent-events filter."""

from __future__ import annotations

import datetime as dt

import pytest

from posmart import schemas
from posmart.operators import dashboard, filters

T = dt.datetime
# Made-up sales lines: midnight edges, a duplicate message, NULL measures,
# two product ids sharing a name and a line without a time.
ROWS = [
    ("t1", "101", T(2024, 3, 1, 9), "p1", "milk", "dairy", 2, 1.1, 2.2, None, None),
    ("t2", "101", T(2024, 3, 1, 23, 59, 59, 999999), "p1", "milk", "dairy", 1, 1.1, 1.1, None, None),
    ("t3", "101", T(2024, 3, 2, 0, 0), "p1", "milk", "dairy", 3, 1.1, 3.3, None, None),
    ("t4", "102", T(2024, 3, 1, 12), "p2", "bread", "bakery", 1, 2.5, 2.5, None, None),
    ("t4", "102", T(2024, 3, 1, 12), "p2", "bread", "bakery", 1, 2.5, 2.5, None, None),
    ("t5", "102", T(2024, 3, 1, 13), "p3", "bread", "bakery", None, None, None, None, None),
    ("t6", "103", None, "p1", "milk", "dairy", 4, 1.1, 4.4, None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, schemas.RAW)


def test_recent_events_boundary(raw):
    assert filters.recent_events(raw, dt.date(2024, 3, 2)).count() == 6
    # 2024-03-02 00:00 is exactly the bound, so it is excluded.
    assert filters.recent_events(raw, dt.date(2024, 3, 3)).count() == 0
