"""Order history, reconciliation, the sales cube and repeat intervals on small and odd tables."""

from decimal import Decimal

import pytest

from shoplens.plans import behaviour, sales
from tests.compare import data_dir, diff_rows
from tests.shop_builder import customer, line, order, write_shop


@pytest.mark.parametrize("query, sql", [
    (behaviour.repeat_purchase_interval_by_category, behaviour.REPEAT_PURCHASE_INTERVAL_BY_CATEGORY_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL)])
def test_equal_to_sql(spark, query, sql):
    base = data_dir("sf0.001")
    assert diff_rows(query(spark, base), sql, base) == []


def test_repeat_interval_median(spark, tmp_path):
    days = ("01-01-2025", "04-01-2025", "04-01-2025", "10-01-2025")
    shop = write_shop(spark, str(tmp_path), products=[(5, "Tea", 3, None, "1"), (6, "Jam", 3, None, "1")],
                      shop_orders=[order(i, 7, day) for i, day in enumerate(days)],
                      order_items=[line(i, i, 5, 1, "1") for i in range(4)] + [line(9, 0, 6, 1, "1")])
    assert [tuple(r) for r in behaviour.repeat_purchase_interval_by_category(spark, shop).collect()] == [(3, 3, 3.0)]


def test_cube_counts_an_order_once_without_category(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), customers=[customer(7, city="Pune")],
                      products=[(5, "Tea", 3, None, "1"), (6, "Jam", 4, None, "1")],
                      shop_orders=[order(1, 7, "01-01-2025"), order(2, None, None)],
                      order_items=[line(1, 1, 5, 2, "1.50"), line(2, 1, 6, 1, "x"), line(3, 2, 99, None, "1")])
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in sales.sales_cube(spark, shop).collect()}
    assert rows[False, False, False, None, None, None] == (2, 3, Decimal("3.00"))
    assert rows[True, False, True, "2025-01", None, "Pune"] == (1, 3, Decimal("3.00"))
    assert rows[False, True, False, None, 4, None] == (1, 1, Decimal("0.00"))
    assert rows[True, True, True, None, None, None] == (1, 0, Decimal("0.00"))
