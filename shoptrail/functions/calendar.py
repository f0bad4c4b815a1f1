"""Calendar buckets on zone-free event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(ts)


def month_start(ts) -> Column:
    """First instant of the timestamp's calendar month, as a zone-free timestamp."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def month_label(ts) -> Column:
    """English month name right-padded with blanks to 9 characters (``'May      '``), the
    layout of a SQL ``to_char(t, 'Month')``."""
    return F.rpad(F.date_format(ts, "MMMM"), 9, " ")


def hour_start(ts) -> Column:
    """First instant of the timestamp's hour, as a zone-free timestamp."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(column), F.month(column), F.dayofmonth(column), F.hour(column), F.lit(0), F.lit(0)
    )
