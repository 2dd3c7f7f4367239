"""Column expressions shared by the reports (all JVM-side, codegen friendly)."""

from shoplens.functions.parsing import parse_day_first_date, parse_money, valid_rating
from shoplens.functions.columns import (
    exact_mean, int_div, line_revenue, month_start, trunc_mean, utc_date, weekday_name,
)

__all__ = [
    "parse_day_first_date", "parse_money", "valid_rating", "exact_mean", "int_div",
    "line_revenue", "month_start", "trunc_mean", "utc_date", "weekday_name",
]
