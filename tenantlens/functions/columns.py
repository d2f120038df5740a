"""Scalar column expressions.

All of them are Spark built-ins, so they stay inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens.sources.schemas import MONEY

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_money(c) -> Column:
    """Strict cast to the staged money type, decimal(28,6)."""
    return _col(c).cast(MONEY)


def month_start(c) -> Column:
    """First day of the date's calendar month, as a date (NULL stays NULL)."""
    return F.trunc(_col(c), "month")


def shift_months(c, n: int) -> Column:
    """Calendar-month arithmetic on a date."""
    return F.add_months(_col(c), n)


def as_of_date(as_of=None) -> Column:
    """The reporting date: today when not given, else the given date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def utc_instant(text: str) -> Column:
    """A timestamp literal for an instant written in UTC, such as
    '2026-07-01 00:00:00', whatever the session time zone."""
    return F.lit(f"{text}Z").cast("timestamp")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def ratio(num, den) -> Column:
    """Division as a double; the divisor is a count of at least one."""
    return _col(num).cast("double") / _col(den).cast("double")


def safe_ratio(num, den) -> Column:
    """Division as a double that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def period_change(value, previous) -> Column:
    """Signed change against the previous period; NULL without a previous value."""
    return _col(value) - _col(previous)


def budget_status(variance) -> Column:
    """'under_budget' for a variance of zero or more, 'over_budget' below zero."""
    v = _col(variance)
    return F.when(v >= 0, F.lit("under_budget")).when(v < 0, F.lit("over_budget"))


def momentum_label(change) -> Column:
    """Direction of an account's latest month-over-month change."""
    c = _col(change)
    return (
        F.when(c > 0, F.lit("accelerating"))
        .when(c < 0, F.lit("dropping_off"))
        .when(c == 0, F.lit("flat"))
    )


def date_literal(value) -> Column:
    """A date literal from a date or an ISO string."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")
