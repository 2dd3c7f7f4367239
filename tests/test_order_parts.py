"""Order lines are spread over more tasks as they grow; all rows are made up for the tests."""

from pyspark.sql import functions as F

from shoplens.plans import behaviour, products
from shoplens.sources import tables
from shoplens.sources.tables import ShopTables
from tests.shop_builder import line, order, write_shop


def parts_in_use(rows):
    return rows.groupBy(F.spark_partition_id()).count().count()


def small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PART_LINES", 10)
    lines = [line(10 * o + p, o, p, p, "2.00") for o in range(60) for p in range(1, 4)]
    folder = write_shop(
        spark, str(tmp_path), order_items=lines + lines[:5],
        shop_orders=[order(o, 1, "01-02-2025", shipping_id=1) for o in range(60)],
        shippings=[(1, "Standard", "3.00", None, None)])
    return ShopTables.from_raw(spark, folder)


def test_profit_with_shipment_costs(spark, tmp_path, monkeypatch):
    t = small_parts(spark, tmp_path, monkeypatch)
    assert parts_in_use(behaviour._lines_with_shipping_cost(t)) > 12
    profits = behaviour.top_products_by_allocated_profit(t).collect()
    assert [tuple(r) for r in profits] == [(3, 300.0), (2, 180.0), (1, 60.0)]


def test_top_order_products(spark, tmp_path, monkeypatch):
    t = small_parts(spark, tmp_path, monkeypatch)
    assert parts_in_use(products._pair_units(t)) > 12
    assert [tuple(r) for r in products.top_order_products(t, n=2).collect()] == [(3, 0, 3), (3, 1, 3)]


def test_top_order_products_with_ties(spark, tmp_path, monkeypatch):
    t = small_parts(spark, tmp_path, monkeypatch)
    top = products.top_order_products_with_ties(t, n=2)
    assert sorted(map(tuple, top.collect())) == [(o, 3, 3, 1) for o in range(60)]
