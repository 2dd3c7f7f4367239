"""Reports on one small shop with copies, gaps, dangling keys and unreadable values; all results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.plans import behaviour, products
from shoplens.sources.tables import ShopTables
from tests.shop_builder import line, order, write_shop

LINES = [line(1, 1, 1, 2, "10.00"), line(2, 1, 2, 1, "30.00"), line(3, 2, 1, 3, "12.00"), line(4, 2, 3, 4, "5.00"),
         line(5, 4, 3, 10, "1.234,50"), line(6, 6, 2, 1, "20.00"), line(7, 77, 1, 1, "1.00"), line(8, 3, None, 2, "5.00"),
         line(9, 5, 5, 1, "7.00"), line(10, 1, 99, 1, "3.00")]
ORDERS = [order(1, 1, "04-01-2025", "Delivered", 1, 1), order(2, 1, "10-01-2025", "Shipped", 2, 2),
          order(3, 1, "13-01-2025", "Processing", None, 3), order(4, 2, "05-02-2025", "Cancelled", 1, 1),
          order(5, 99, "n/a", None, 77, None), order(6, None, "06-02-2025", "Delivered", 3, 4)]
PEOPLE = [(1, "Ann", "Lee", None, None, None, "Ans", None, "01-01-2024"),
          (2, "Bo", "Ek", None, None, None, "Bro", None, "31-1-2024"), (3, "Cy", "Fox", None, None, None, None, None, "TBD")]
PAYMENTS = [(1, 1, "50", "05-01-2025", "UPI", "Success", 1), (2, 1, "70", "10-01-2025", "COD", "Success", 2),
            (3, 2, "--", "13-01-2025", "UPI", "Failed", None), (4, 1, "-10", "06-02-2025", "UPI", "Refunded", None)]
REVIEWS = [(1, 1, 2, 5, "good", "03-02-2025"), (2, 1, 1, 9, None, "04-02-2025"), (3, 2, 2, 4, " ", "05-02-2025"),
           (4, None, 99, 1, "bad", None)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = write_shop(
        spark, str(tmp_path_factory.mktemp("shop")), categories=[(1, "Tea"), (2, "Jam"), (3, None)],
        suppliers=[(1, "S1", None, "Pune", None), (2, "S2", None, "Lund", None), (3, "S3", None, None, None)],
        products=[(1, "Green", 1, 1, "10"), (2, "Mint", 1, 2, "30"), (3, "Plum", 2, 2, "5"), (4, "Fig", 98, 9, "n/a"),
                  (5, "Loose", None, 1, "7")],
        inventory=[(1, 0, None), (4, 5, None), (3, 3, None), (1, 0, None)], customers=PEOPLE + PEOPLE[:1],
        shop_orders=ORDERS + ORDERS[:2], order_items=LINES + LINES[1:3], payments=PAYMENTS + PAYMENTS[:1],
        shippings=[(1, "Standard", "10", "05-01-2025", "20-01-2025"), (2, "Express", "30", "11-01-2025", "12-01-2025"),
                   (3, None, "5", "07-02-2025", "07-02-2025"), (1, "Standard", "10", "05-01-2025", "20-01-2025")],
        product_reviews=REVIEWS + REVIEWS[:1])
    return ShopTables.from_raw(spark, folder)


JANUARY, DAY = dt.date(2025, 1, 1), dt.date


def test_products_ranked_within_their_category(shop):
    found = {tuple(r) for r in products.top_products_per_category(shop, n=1).where("category_id IS NOT NULL").collect()}
    assert found == {(1, "Green", 1, D(57), 1), (3, "Plum", 2, D(20), 1)}


def test_rising_months(spark, tmp_path):
    rising = ["01-10-2025", *["02-11-2025"] * 2, *["03-12-2025"] * 3]
    level = ["01-10-2025", *["02-11-2025"] * 2, *["03-12-2025"] * 2]
    folder = write_shop(spark, str(tmp_path), shop_orders=[
        order(100 * buyer + i, buyer, day) for buyer, days in ((7, rising), (8, level), (9, rising[1:])) for i, day in
        enumerate(days)])
    assert [tuple(r) for r in behaviour.accelerating_customers(spark, folder).collect()] == [(7, 1, 2, 3)]
