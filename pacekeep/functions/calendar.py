"""Calendar helpers on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: Column | str, first_day: str = "mon") -> Column:
    """The Monday (``first_day='mon'``) or Sunday (``'sun'``) on or before the date."""
    d = _col(c)
    if first_day == "mon":
        return F.trunc(d, "week")
    if first_day == "sun":
        # dayofweek: Sunday = 1 … Saturday = 7
        return F.date_sub(d, F.dayofweek(d) - 1)
    raise ValueError(f"first_day must be 'mon' or 'sun', not {first_day!r}")


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def day_name(c: Column | str) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(_col(c), "EEEE")


def is_weekend(c: Column | str) -> Column:
    return F.dayofweek(_col(c)).isin(1, 7)


def epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01, for ``rangeBetween`` frames over dates."""
    return F.unix_date(_col(c))
