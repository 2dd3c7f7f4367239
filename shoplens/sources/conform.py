"""Typing and de-duplication of each raw table.

Parsing happens before de-duplication so that the de-duplicating aggregate
works on fixed-width values.  De-duplication is by the row key: rows equal in
the key are copies, so keeping one row per key equals keeping distinct rows,
and unused columns are pruned from the scan by the optimizer.  Partial
aggregation collapses copies before the shuffle, so a row copied many times
costs one row per map task.
"""

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions.parsing import parse_day_first_date, parse_money, valid_rating
from shoplens.schema import ROW_KEYS

# Columns of each table that are typed from text, with their reading rule.
_TEXT_RULES = {
    "products": {"price": parse_money},
    "inventory": {"last_restocked": parse_day_first_date},
    "customers": {"created_at": parse_day_first_date},
    "shop_orders": {"order_date": parse_day_first_date},
    "order_items": {"unit_price": parse_money},
    "payments": {"amount": parse_money, "payment_date": parse_day_first_date},
    "shippings": {"shipping_cost": parse_money, "shipping_date": parse_day_first_date,
                  "delivery_date": parse_day_first_date},
    "product_reviews": {"rating": valid_rating, "review_date": parse_day_first_date},
}

# Tables whose first column is already unique: no de-duplication needed.
_UNIQUE = {"categories", "suppliers", "products"}


def typed_value(name: str, column: str, value: Column) -> Column:
    """A value of one column of table ``name`` under its reading rule."""
    rule = _TEXT_RULES.get(name, {}).get(column)
    return rule(value) if rule else value


def type_columns(raw: DataFrame, name: str) -> DataFrame:
    """Apply the reading rules of table ``name``; row count is unchanged."""
    return raw.select(*[typed_value(name, c, F.col(c)).alias(c) for c in raw.columns])


def drop_copies(typed: DataFrame, name: str) -> DataFrame:
    """One row per row key (for the order feed: per order version, if it tells versions apart)."""
    if name in _UNIQUE:
        return typed
    return typed.dropDuplicates([c for c in ROW_KEYS[name] if c in typed.columns])


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Typed, copy-free version of a raw table."""
    return drop_copies(type_columns(raw, name), name)


def current_orders(order_versions: DataFrame) -> DataFrame:
    """The latest version (greatest loaded_at) of every order.

    One hash aggregate per order_id with ``max_by`` per column: partial
    aggregation runs before the shuffle, so an order with many versions
    sends one row per map task.  Versions that tie on loaded_at are copies,
    so the choice among them does not matter.  Without a ``loaded_at`` column
    all rows of an order are copies of its current version.
    """
    if "loaded_at" not in order_versions.columns:
        return order_versions.dropDuplicates(["order_id"])
    cols = [c for c in order_versions.columns if c not in ("order_id", "loaded_at")]
    return (order_versions.groupBy("order_id")
            .agg(*[F.max_by(c, "loaded_at").alias(c) for c in cols],
                 F.max("loaded_at").alias("loaded_at"))
            .select(*order_versions.columns))
