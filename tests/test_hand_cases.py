"""Small hand-computed cases: boundaries, ties, NULLs, copies and order versions."""

import datetime as dt
from decimal import Decimal

from shoplens.plans import behaviour, products, sales
from tests.shop_builder import customer, line, order, write_shop

D = Decimal


def _pay(pid, cust, amount, method="UPI", status="Success", order_id=None):
    return (pid, cust, amount, "01-01-2025", method, status, order_id)


def test_cancelled_percentages(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(1, 1, "01-01-2025", "Cancelled"), order(2, 1, "01-01-2025", "Cancelled"),
        order(3, 1, "01-01-2025", None)])
    assert sales.cancelled_order_percent(spark, shop).first().cancelled_percent == 66
    rate = sales.cancellation_rate(spark, shop).first()
    assert (rate.order_count, rate.cancelled_count) == (3, 2)
    assert abs(rate.cancelled_percent - 200 / 3) < 1e-9
    empty = write_shop(spark, str(tmp_path / "empty"))
    assert sales.cancelled_order_percent(spark, empty).first().cancelled_percent is None
    assert sales.cancellation_rate(spark, empty).first().cancelled_percent is None


def test_rolling_rows_versus_days(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(1, 1, "01-03-2025"), order(2, 1, "02-03-2025"), order(3, 1, "20-03-2025")])
    rows = sales.rolling_row_order_count(spark, shop).orderBy("order_id").collect()
    assert [r.rolling_count for r in rows] == [1, 2, 3]
    days = sales.rolling_daily_order_count(spark, shop).orderBy("order_date").collect()
    assert [r.rolling_count for r in days] == [1, 2, 1]


def test_rolling_rows_caps_and_puts_undated_first(spark, tmp_path):
    orders = [order(i, 1, f"{i:02d}-03-2025") for i in range(1, 10)] + [order(50, 1, "n/a")]
    shop = write_shop(spark, str(tmp_path), shop_orders=orders)
    rows = {r.order_id: r.rolling_count for r in sales.rolling_row_order_count(spark, shop).collect()}
    assert rows[50] == 1 and rows[1] == 2 and rows[5] == 6 and rows[6] == 7 and rows[9] == 7


def test_growth_uses_previous_observed_month(spark, tmp_path):
    months = [("15-01-2025", "100"), ("15-03-2025", "150"), ("15-04-2025", "0"), ("15-05-2025", "10")]
    shop = write_shop(spark, str(tmp_path),
                      shop_orders=[order(i, 1, d) for i, (d, _) in enumerate(months)],
                      order_items=[line(i, i, 1, 1, p) for i, (_, p) in enumerate(months)])
    rows = sales.monthly_revenue_growth(spark, shop).orderBy("year", "month").collect()
    assert [r.growth_percent for r in rows] == [None, D("50.00"), D("-100.00"), None]


def test_profit_full_and_allocated(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path),
                      shop_orders=[order(1, 1, "01-01-2025", shipping_id=9)],
                      order_items=[line(1, 1, 1, 1, "100"), line(2, 1, 2, 2, "50")],
                      shippings=[(9, "Standard", "10", "02-01-2025", "03-01-2025")])
    full = {r.product_id: r.profit for r in behaviour.top_products_by_profit(spark, shop).collect()}
    assert full == {1: D("90.00"), 2: D("90.00")}
    split = behaviour.top_products_by_allocated_profit(spark, shop).collect()
    assert {r.product_id: r.profit for r in split} == {1: 95.0, 2: 95.0}


def test_segment_edges(spark, tmp_path):
    values = ["50000", "49999.99", "20000", "19999.99"]
    shop = write_shop(spark, str(tmp_path), customers=[customer(i) for i in range(4)],
                      shop_orders=[order(i, i, "01-01-2025") for i in range(4)],
                      order_items=[line(i, i, 1, 1, v) for i, v in enumerate(values)])
    seg = {r.customer_id: r.segment for r in behaviour.spend_segments(spark, shop).collect()}
    assert seg == {0: "High", 1: "Medium", 2: "Medium", 3: "Low"}


def test_midnight_orders(spark, tmp_path):
    ts1, ts2 = dt.datetime(2025, 1, 1, 23, 50), dt.datetime(2025, 1, 2, 0, 10)
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(1, 5, "01-01-2025", order_ts=ts1), order(2, 5, "02-01-2025", order_ts=ts2)])
    assert sales.same_day_duplicate_orders(spark, shop).count() == 0
    rapid = behaviour.rapid_repeat_orders(spark, shop).collect()
    assert [(r.order_id, r.previous_order_id, r.gap_seconds) for r in rapid] == [(2, 1, 1200)]


def test_rapid_repeat_across_hour_buckets(spark, tmp_path):
    base = dt.datetime(2025, 1, 1, 10, 59, 59)
    times = [base, base + dt.timedelta(seconds=2), base + dt.timedelta(hours=2),
             base + dt.timedelta(hours=3), base + dt.timedelta(hours=3)]
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(i + 1, 5, "01-01-2025", order_ts=t) for i, t in enumerate(times)])
    rapid = sorted((r.order_id, r.previous_order_id, r.gap_seconds)
                   for r in behaviour.rapid_repeat_orders(spark, shop).collect())
    assert rapid == [(2, 1, 2), (4, 3, 3600), (5, 4, 0)]


def test_churn_forms(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), customers=[customer(1), customer(2)],
                      shop_orders=[order(1, 1, "01-01-2025"), order(2, 1, "02-01-2025"),
                                   order(3, 1, "20-12-2025")])
    stale = behaviour.stale_order_customers(spark, shop).collect()
    assert sorted((r.customer_id, r.order_id or 0) for r in stale) == [(1, 1), (1, 2), (2, 0)]
    assert [r.customer_id for r in behaviour.churned_customers(spark, shop).collect()] == [2]


def test_payment_method_forms(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), customers=[customer(1), customer(2), customer(3)],
                      shop_orders=[order(1, 1, "01-01-2025", payment_id=1),
                                   order(2, 1, "01-01-2025", payment_id=2),
                                   order(3, 2, "01-01-2025", payment_id=3)],
                      payments=[_pay(1, 1, "5", "COD"), _pay(2, 1, "5", "UPI"), _pay(3, 2, "5", "COD")])
    other = sorted(r.customer_id for r in behaviour.customers_with_other_method(spark, shop).collect())
    never = sorted(r.customer_id for r in behaviour.customers_never_using_method(spark, shop).collect())
    assert other == [1, 3] and never == [3]


def test_latest_order_version_wins(spark, tmp_path):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5)
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(1, 1, "01-01-2025", "Delivered", loaded_at=late),
        order(1, 1, "01-01-2025", "Processing", loaded_at=early),
        order(1, 1, "01-01-2025", "Processing", loaded_at=early)])
    pivot = sales.monthly_status_pivot(spark, shop).first()
    assert (pivot.processing, pivot.delivered) == (0, 1)


def test_cohort_retention_months(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), shop_orders=[
        order(1, 1, "05-01-2025"), order(2, 1, "20-01-2025"), order(3, 1, "02-03-2025"),
        order(4, 2, "31-01-2025"), order(5, 2, "01-02-2025"),
        order(6, 3, "15-02-2025"), order(7, 3, "not a date"), order(8, None, "01-01-2025")])
    rows = behaviour.cohort_retention(spark, shop).collect()
    got = [(r.cohort_month, r.months_since, r.cohort_size, r.active_customers) for r in rows]
    assert got == [("2025-01", 0, 2, 2), ("2025-01", 1, 2, 1), ("2025-01", 2, 2, 1),
                   ("2025-02", 0, 1, 1)]
    assert [r.retention for r in rows] == [1.0, 0.5, 0.5, 1.0]


def test_stock_cover_window_and_cancellations(spark, tmp_path):
    shop = write_shop(
        spark, str(tmp_path),
        inventory=[(5, 60, "01-12-2025"), (6, 10, "01-12-2025"), (7, 3, "01-12-2025"),
                   (8, None, "01-12-2025")],
        shop_orders=[order(1, 1, "31-12-2025"), order(2, 1, "02-12-2025"),
                     order(3, 1, "01-12-2025"), order(4, 1, "20-12-2025", status="Cancelled")],
        order_items=[line(1, 1, 5, 20, "1.00"), line(2, 2, 5, 10, "1.00"),
                     line(3, 3, 5, 99, "1.00"), line(4, 4, 6, 50, "1.00"),
                     line(5, 1, 8, 4, "1.00")])
    rows = products.stock_cover_days(spark, shop, as_of=dt.date(2025, 12, 31)).collect()
    got = [(r.product_id, r.stock_quantity, r.units_sold, r.cover_days) for r in rows]
    # 30 units in the 30 days ending 31 Dec (1 Dec is outside): 1 unit a day, 60 days of cover
    assert got == [(5, 60, 30, 60.0), (6, 10, 0, None), (7, 3, 0, None)]
