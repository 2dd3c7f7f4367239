"""Declared schemas of the shop's raw exports.

Raw files are always read with these schemas, never inferred.  Dates and
money arrive as text and are typed by :mod:`shoplens.sources.conform`.
"""

from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("category_id", _L), ("category_name", _S)),
    "suppliers": _struct(("supplier_id", _L), ("supplier_name", _S), ("contact_name", _S),
                         ("city", _S), ("country", _S)),
    "products": _struct(("product_id", _L), ("product_name", _S), ("category_id", _L),
                        ("supplier_id", _L), ("price", _S)),
    "inventory": _struct(("product_id", _L), ("stock_quantity", _I), ("last_restocked", _S)),
    "customers": _struct(("customer_id", _L), ("first_name", _S), ("last_name", _S),
                         ("email", _S), ("phone", _S), ("address", _S), ("city", _S),
                         ("country", _S), ("created_at", _S)),
    "shop_orders": _struct(("order_id", _L), ("customer_id", _L), ("order_date", _S),
                           ("status", _S), ("shipping_id", _L), ("payment_id", _L),
                           ("order_ts", _TS), ("loaded_at", _TS)),
    "order_items": _struct(("order_item_id", _L), ("order_id", _L), ("product_id", _L),
                           ("quantity", _I), ("unit_price", _S)),
    "payments": _struct(("payment_id", _L), ("customer_id", _L), ("amount", _S),
                        ("payment_date", _S), ("payment_method", _S), ("payment_status", _S),
                        ("order_id", _L)),
    "shippings": _struct(("shipping_id", _L), ("shipping_method", _S), ("shipping_cost", _S),
                         ("shipping_date", _S), ("delivery_date", _S)),
    "product_reviews": _struct(("review_id", _L), ("product_id", _L), ("customer_id", _L),
                               ("rating", _I), ("comment", _S), ("review_date", _S)),
}

RAW_TABLE_NAMES = tuple(RAW_SCHEMAS)

# Columns whose values identify a stored row: rows equal in these columns are
# copies of one another (for the order feed: one version of one order).
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "suppliers": ("supplier_id",),
    "products": ("product_id",),
    "inventory": ("product_id",),
    "customers": ("customer_id",),
    "shop_orders": ("order_id", "loaded_at"),
    "order_items": ("order_item_id",),
    "payments": ("payment_id",),
    "shippings": ("shipping_id",),
    "product_reviews": ("review_id",),
}

MONEY = T.DecimalType(18, 2)
AMOUNT_SUM = T.DecimalType(38, 2)
