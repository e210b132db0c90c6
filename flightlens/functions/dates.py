"""Date predicates written so Parquet can skip row groups.

``year(d) = 2021 AND month(d) = 1`` hides the column inside functions, so only
``IS NOT NULL`` reaches the scan. A half-open range on the raw column pushes
both bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_days(c: Column | str, first: dt.date, last: dt.date) -> Column:
    """``first <= c <= last`` on a date column, both ends included."""
    col = _col(c)
    return (col >= F.lit(first)) & (col < F.lit(last + dt.timedelta(days=1)))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar month."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")
