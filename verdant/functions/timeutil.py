"""Calendar-month helpers on UTC timestamps (the session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp in the session (UTC) calendar."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_start(ym: str | Column) -> Column:
    """First instant of a 'yyyy-MM' month as a timestamp."""
    return F.to_timestamp(F.concat(_c(ym), F.lit("-01")), "yyyy-MM-dd")


def month_first_day(ym: str | Column) -> Column:
    """First day of a 'yyyy-MM' month as a date."""
    return F.to_date(F.concat(_c(ym), F.lit("-01")), "yyyy-MM-dd")


def next_month_start(ym: str | Column) -> Column:
    """First instant of the month after a 'yyyy-MM' month."""
    return F.to_timestamp(F.add_months(month_first_day(ym), 1))


def month_range(start: str, end: str) -> Column:
    """Array of 'yyyy-MM' strings from ``start`` to ``end`` inclusive."""
    months = F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")),
                        F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))
