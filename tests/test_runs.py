"""Range-sliced ordered-sequence helpers equal a plain sequential pass, including
runs and neighbours that cross many slice edges, and the distributed ranking
equals counting after a sort."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from posmart.operators.runs import run_segments, with_previous
from tests.helpers import assert_same_rows, spark_rows


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    out = []
    for i in range(n):
        key = rnd.choice(["hot"] * 8 + ["a", "b", None])
        t = base + dt.timedelta(seconds=rnd.randint(0, 4000))
        out.append((key, t, i, rnd.choice([1.0, 1.0, 1.0, 2.0, 3.0])))
    # Equal times with different values, and exact repeats.
    out.append(("hot", base, 10_000, 1.0))
    out.append(("hot", base, 10_001, 2.0))
    return out


def _brute(rows):
    rows = sorted(rows, key=lambda r: (str(r[0]), r[1], r[2]))
    runs, prevs = [], []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, seq in by_key.items():
        start = 0
        for i in range(1, len(seq) + 1):
            if i == len(seq) or seq[i][3] != seq[start][3]:
                nxt = seq[i][1] if i < len(seq) else None
                runs.append((key, seq[start][3], seq[start][1], seq[i - 1][1], i - start, nxt))
                start = i
        for i, r in enumerate(seq):
            prevs.append((key, r[1], r[2], r[3], seq[i - 1][3] if i else None))
    return runs, prevs


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("slices", [1, 3, 17])
def test_runs_and_previous_match_sequential_pass(spark, seed, slices):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, t timestamp, seq long, v double")
    runs, prevs = _brute(rows)
    got = run_segments(df, keys=["k"], order=["t", "seq"], value="v", slices=slices)
    assert_same_rows(spark_rows(got.select("k", "v", "first_time", "last_time", "rows", "next_time")),
                     runs)
    got_prev = with_previous(df, keys=["k"], order=["t", "seq"], carry=["v"], slices=slices)
    assert_same_rows(spark_rows(got_prev.select("k", "t", "seq", "v", "prev_v")), prevs)


@pytest.mark.parametrize("descending", [False, True])
def test_count_strictly_before_matches_sorting(spark, descending):
    from posmart.operators.util import count_strictly_before
    rnd = random.Random(5)
    values = [rnd.choice([None, 1.0, 2.5, 2.5, 3.0, 7.0, 7.0, 7.0, 9.5]) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: r._before for r in count_strictly_before(df, "x", descending, partitions=5).collect()}

    def key(v):
        # NULLs come first in both orders.
        return (v is not None, -v if (descending and v is not None) else (v or 0))
    for v in set(values):
        assert got[v] == sum(1 for w in values if key(w) < key(v))
