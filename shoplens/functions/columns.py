"""Arithmetic and calendar expressions used across reports."""

from pyspark.sql import Column, functions as F

from shoplens.schema import AMOUNT_SUM


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_revenue(quantity: Column | str = "quantity",
                 unit_price: Column | str = "unit_price") -> Column:
    """quantity x unit_price as an exact decimal; NULL when either is NULL."""
    return (_c(quantity).cast("decimal(10,0)") * _c(unit_price)).cast(AMOUNT_SUM)


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero (-7 div 2 = -3); exact for longs."""
    return F.call_function("div", _c(numerator), _c(denominator))


def trunc_mean(col: Column | str) -> Column:
    """Mean of an integer column truncated toward zero; NULL when no value."""
    col = _c(col)
    return int_div(F.sum(col), F.nullif(F.count(col), F.lit(0)))


def exact_mean(col: Column | str) -> Column:
    """Mean as a double, from the exact sum and count (no intermediate rounding)."""
    col = _c(col)
    return F.sum(col).cast("double") / F.nullif(F.count(col), F.lit(0)).cast("double")


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_c(date), "month")


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(_c(date), "EEEE")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))
