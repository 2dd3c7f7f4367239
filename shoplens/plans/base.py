"""Calling convention shared by all reports."""

from __future__ import annotations

import datetime as dt
import functools
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.sources.tables import ShopTables

# The as-of date reports use when none is given: the last day of the order
# history the reports were specified against.  Pass ``as_of`` explicitly for
# daily runs (see shoplens.plans.jobs.daily_report_run).
DEFAULT_AS_OF = dt.date(2025, 12, 31)


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Accept either ``(tables, **params)`` or ``(spark, base_dir, **params)``."""

    @functools.wraps(fn)
    def wrapper(source, base_dir: str | None = None, **params) -> DataFrame:
        if isinstance(source, ShopTables):
            tables = source
        elif isinstance(source, SparkSession):
            if base_dir is None:
                raise TypeError(f"{fn.__name__}(spark, base_dir): base_dir is required")
            tables = ShopTables.from_raw(source, base_dir)
        else:
            raise TypeError(f"{fn.__name__}: expected ShopTables or SparkSession")
        return fn(tables, **params)

    wrapper.is_report = True
    return wrapper


def require_column(table: DataFrame, name: str, table_name: str) -> None:
    """Raise an error that names an optional column which a report needs and the export lacks."""
    if name not in table.columns:
        raise ValueError(f"this report needs the column {name}, which {table_name} lacks")


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text; ``None`` means today."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
