"""Money arithmetic exact to the cent.

Amounts are stored as DOUBLE in whole cents.  Summing doubles depends on the
order of addition, so sums run over DECIMAL cents and are cast back to DOUBLE:
the result is the same on every plan and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any amount that a faulty till may send; larger ones fail loudly.
CENTS = "decimal(28,2)"


def cents(col: Column | str) -> Column:
    """An amount taken to the nearest cent (halves away from zero)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def money_sum(col: Column | str) -> Column:
    """Exact sum of amounts; NULLs skipped, all-NULL gives NULL."""
    return F.sum(cents(col)).cast("double")


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, rounded to cents, halves away from zero."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.round(q.cast("decimal(12,0)") * cents(unit_price), 2)
