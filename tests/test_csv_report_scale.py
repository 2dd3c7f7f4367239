"""The report on CSV columns; all rows are made up for the test."""

import csv

from shoplens.plans import imports
from shoplens.sources.raw import read_csv_fields
from shoplens.sources.tables import ShopTables


def test_only_rows_with_unreadable_fields_are_compared(spark, tmp_path, monkeypatch):
    rows = [(i, 1, 2, 3, "x" if i < 3 else "4.50") for i in range(40)]
    with open(tmp_path / "order_items.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("order_item_id", "order_id", "product_id", "quantity", "unit_price"), *rows, rows[0]])
    compared, drop = [], imports.drop_copies

    def counted(some, name):
        compared.append(some.count())
        return drop(some, name)

    monkeypatch.setattr(imports, "drop_copies", counted)
    typed = ShopTables.from_raw(spark, str(tmp_path), fmt="csv").order_items
    report = imports._column_report("order_items", typed, read_csv_fields(spark, str(tmp_path), "order_items"))
    found = {r.column_name: (r.row_count, r.value_count, r.unreadable_count) for r in report.collect()}
    assert found["unit_price"] == (40, 37, 3) and found["quantity"] == (40, 40, 0)
    assert compared == [4]
