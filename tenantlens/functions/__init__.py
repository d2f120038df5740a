"""Column expressions shared by the marts, built only from Spark built-ins."""

from tenantlens.functions.columns import (
    as_of_date,
    budget_status,
    cast_money,
    date_literal,
    momentum_label,
    month_start,
    period_change,
    ratio,
    safe_ratio,
    shift_months,
    utc_date,
    utc_instant,
)

__all__ = [
    "as_of_date",
    "budget_status",
    "cast_money",
    "date_literal",
    "momentum_label",
    "month_start",
    "period_change",
    "ratio",
    "safe_ratio",
    "shift_months",
    "utc_date",
    "utc_instant",
]
