"""Event-time parsing against the plain-Python rule over generated time texts."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from posmart.functions.times import iso_weekday, parse_event_time, week_start
from tests import payload_oracle as ref

DATES = ["2026-03-01", "2026-02-29", "2024-02-29", "2026-13-01", "2026-3-1", "20260301", "2026-12-31"]
SEPARATORS = [None, "T", " ", "t", "_"]
TIMES = ["10:00:00", "23:59:59", "00:00:00", "24:00:00", "10:00", "9:00:00", "10:61:00"]
FRACTIONS = ["", ".5", ".123456", ".1234567", "."]
ZONES = ["", "Z", "+05:00", "-05:30", "+0500", "z", "+14:00"]


def _texts() -> list[str]:
    out = ["", "nope", "1709251200", "03/10/2026 10:00", " 2026-03-01", "2026-03-01 "]
    for d, sep in itertools.product(DATES, SEPARATORS):
        if sep is None:
            out.append(d)
            continue
        for t, frac, zone in itertools.product(TIMES, FRACTIONS, ZONES):
            out.append(f"{d}{sep}{t}{frac}{zone}")
    return out


def test_parse_event_time_matches_rule(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    wrong = [(t, got[t], ref.parse_time(t)) for t in texts if got[t] != ref.parse_time(t)]
    assert not wrong, wrong[:10]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-02 00:00:00",)], "t string") \
        .select(F.col("t").cast("timestamp").alias("ts"))
    rows = df.select(iso_weekday("ts").alias("w"), week_start(F.to_date("ts")).alias("m")).collect()
    assert [r.w for r in rows] == [7, 1]
    assert [str(r.m) for r in rows] == ["2026-02-23", "2026-03-02"]
