"""Event-time parsing and calendar helpers (UTC business days)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: an ISO-8601 date, or a date-time with 'T' or a space,
# optional fraction up to microseconds and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; zone-less text is UTC; anything else NULL.

    The pattern gate keeps Spark's lenient cast from accepting forms such as a
    bare year or a time without a date; ``try_cast`` turns impossible dates
    (30 February) into NULL instead of failing the job.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_TIME_PATTERN), t.try_cast("timestamp"))


def sale_date(ts: Column | str) -> Column:
    """Calendar day of an event in the session zone (UTC for every job)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", F.col(d) if isinstance(d, str) else d).cast("date")


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts) + 1


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)


def iso_utc_text(ts: Column | str) -> Column:
    """Zone-less UTC ISO-8601 text with microseconds."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
