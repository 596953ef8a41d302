"""Business-day date expressions (Monday to Friday; holidays count)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def is_weekday(d: Column) -> Column:
    """Monday to Friday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(d).between(2, 6)


def roll_to_monday(d: Column) -> Column:
    """Saturday and Sunday move to the following Monday; weekdays stay."""
    dow = F.dayofweek(d)
    return (
        F.when(dow == 7, F.date_add(d, 2))
        .when(dow == 1, F.date_add(d, 1))
        .otherwise(d)
    )


def weekdays_between(first: Column, last: Column) -> Column:
    """Array of the weekdays in ``[first, last]``; empty when ``first > last``.

    ``sequence`` would count down for a reversed range, so it is guarded.
    """
    return F.when(
        first <= last,
        F.filter(F.sequence(first, last), lambda d: is_weekday(d)),
    ).otherwise(F.array().cast("array<date>"))


def business_day_count(start, end) -> int:
    """Number of weekdays in ``[start, end)``: the size of a calendar."""
    start, end = as_date(start), as_date(end)
    if end <= start:
        return 0
    days = (end - start).days
    full, rest = divmod(days, 7)
    count = full * 5
    for i in range(rest):
        if (start + dt.timedelta(days=full * 7 + i)).weekday() < 5:
            count += 1
    return count
