"""CSV exports without the optional columns; all rows are made up for the tests."""

import csv
import os

import pytest
from shoplens.plans.imports import import_csv_exports
from shoplens.schema import RAW_SCHEMAS


def _write(folder, name, header, rows=()):
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


@pytest.fixture()
def exports(tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        _write(tmp_path, name, schema.names)
    os.remove(tmp_path / "shop_orders.csv")
    _write(tmp_path, "orders", ["customer_id", "order_id", "order_date", "status", "shipping_id", "payment_id"],
           [(7, 1, "01-02-2025", "Shipped", "", 5), (7, 1, "01-02-2025", "Shipped", "", 5), ("", 2, "31-02-2025", "", "", "")])
    _write(tmp_path, "payments", ["payment_id", "customer_id", "amount", "payment_date", "payment_method"],
           [(5, 7, "0.00", "1/2/2025", "UPI"), (6, 7, "n/a", "", "COD")])
    _write(tmp_path, "product_reviews", RAW_SCHEMAS["product_reviews"].names,
           [(1, 1, 7, 9, ' says "fine",\nthen leaves ', "01-02-2025")])
    return str(tmp_path)


def test_import_reports_every_column(spark, exports, tmp_path):
    rows = {(r[0], r[1]): tuple(r[2:]) for r in import_csv_exports(spark, exports, str(tmp_path / "store")).collect()}
    assert len(rows) == sum(len(s) for s in RAW_SCHEMAS.values())
    assert rows["orders", "order_date"] == (True, 2, 1, 1)
    assert rows["orders", "order_ts"] == (False, 2, 0, 0)
    assert rows["payments", "amount"] == (True, 2, 1, 1)
    assert rows["payments", "payment_date"] == (True, 2, 1, 0)
    assert rows["product_reviews", "rating"] == (True, 1, 0, 1)
    assert rows["inventory", "stock_quantity"] == (True, 0, 0, 0)
