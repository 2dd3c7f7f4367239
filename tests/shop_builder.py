"""Build small raw shop exports for tests: rows given per table, other tables empty."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from shoplens.schema import RAW_SCHEMAS


def write_shop(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write each raw table as ``<folder>/<name>.parquet``; missing tables are empty."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def order(order_id, customer_id, order_date, status="Delivered", shipping_id=None,
          payment_id=None, order_ts=None, loaded_at=None):
    import datetime as dt
    loaded_at = loaded_at or dt.datetime(2025, 1, 1) + dt.timedelta(seconds=order_id)
    return (order_id, customer_id, order_date, status, shipping_id, payment_id, order_ts, loaded_at)


def line(order_item_id, order_id, product_id, quantity, unit_price):
    return (order_item_id, order_id, product_id, quantity, unit_price)


def customer(customer_id, first_name="F", last_name="L", city="Town", created_at="01-01-2024"):
    return (customer_id, first_name, last_name, None, None, None, city, None, created_at)
