"""Customer behaviour and segmentation: segments, habits, churn, payment habits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.columns import int_div, line_revenue, weekday_name
from shoplens.operators.ranking import top_n
from shoplens.operators.sequence import previous_within_gap
from shoplens.plans.base import DEFAULT_AS_OF, as_date, report, require_column
from shoplens.plans.sales import order_revenue
from shoplens.schema import AMOUNT_SUM
from shoplens.sources.tables import ShopTables
from shoplens.sources.typed_sql import with_typed_tables

_NAMES = ("customer_id", "first_name", "last_name")


@report
def spend_segments(t: ShopTables, high=50000, medium=20000) -> DataFrame:
    """High / Medium / Low label per known buyer by total line revenue (NULL is Low)."""
    per_customer = (order_revenue(t)
                    .join(t.orders.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue")))
    segment = (F.when(F.col("revenue") >= high, "High")
               .when(F.col("revenue") >= medium, "Medium").otherwise("Low"))
    return (t.customers.select(*_NAMES).join(per_customer, "customer_id")
            .withColumn("segment", segment)
            .orderBy(F.col("revenue").desc_nulls_last(), "customer_id"))


SPEND_SEGMENTS_SQL = with_typed_tables("""
, r AS (SELECT c.customer_id, c.first_name, c.last_name,
               sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
        FROM cust c JOIN ord o ON o.customer_id = c.customer_id JOIN li l ON l.order_id = o.order_id
        GROUP BY ALL)
SELECT *, CASE WHEN revenue >= 50000 THEN 'High' WHEN revenue >= 20000 THEN 'Medium' ELSE 'Low' END
  AS segment FROM r
""")


def _monthly_counts(t: ShopTables) -> DataFrame:
    return (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", F.year("order_date").alias("year"),
                     F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count")))


@report
def busy_customer_months(t: ShopTables, more_than=2) -> DataFrame:
    """Every (customer, calendar month) with more than ``more_than`` current orders."""
    return _monthly_counts(t).where(F.col("order_count") > more_than)


BUSY_CUSTOMER_MONTHS_SQL = with_typed_tables("""
SELECT customer_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(*)::BIGINT AS order_count
FROM ord WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 2
""")


def _order_attribute(t: ShopTables, attribute: DataFrame, name: str) -> DataFrame:
    """Distinct (customer_id, ``name``) over current orders' lines.

    ``attribute`` maps product_id to ``name``.  Pairs are made distinct per
    order first and per customer after, so both shuffles move few rows.
    """
    per_order = (t.order_items.select("order_id", "product_id")
                 .join(attribute, "product_id")
                 .select("order_id", name).distinct())
    return (per_order.join(t.orders.select("order_id", "customer_id"), "order_id")
            .where(F.col("customer_id").isNotNull())
            .select("customer_id", name).distinct())


@report
def multi_category_customers(t: ShopTables, at_least=3) -> DataFrame:
    """Known customers who bought from at least ``at_least`` distinct known categories."""
    known = (t.products.select("product_id", "category_id")
             .join(t.categories.select("category_id"), "category_id", "left_semi"))
    counts = (_order_attribute(t, known, "category_id").groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("category_count"))
              .where(F.col("category_count") >= at_least))
    return t.customers.select(*_NAMES).join(counts, "customer_id")


MULTI_CATEGORY_CUSTOMERS_SQL = with_typed_tables("""
SELECT c.customer_id, c.first_name, c.last_name, count(DISTINCT p.category_id)::BIGINT AS category_count
FROM cust c JOIN ord o ON o.customer_id = c.customer_id JOIN li l ON l.order_id = o.order_id
JOIN prod p ON p.product_id = l.product_id JOIN cat k ON k.category_id = p.category_id
GROUP BY ALL HAVING count(DISTINCT p.category_id) >= 3
""")


@report
def multi_origin_customers(t: ShopTables) -> DataFrame:
    """Buyers whose products came from suppliers in more than one city."""
    cities = (t.products.select("product_id", "supplier_id")
              .join(t.suppliers.where(F.col("city").isNotNull()).select("supplier_id", "city"),
                    "supplier_id")
              .select("product_id", "city"))
    return (_order_attribute(t, cities, "city").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("city_count"))
            .where(F.col("city_count") > 1))


MULTI_ORIGIN_CUSTOMERS_SQL = with_typed_tables("""
SELECT o.customer_id, count(DISTINCT s.city)::BIGINT AS city_count
FROM ord o JOIN li l ON l.order_id = o.order_id JOIN prod p ON p.product_id = l.product_id
JOIN sup s ON s.supplier_id = p.supplier_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id HAVING count(DISTINCT s.city) > 1
""")


@report
def multi_method_customers(t: ShopTables, n=10) -> DataFrame:
    """The ``n`` known customers whose orders used the most distinct payment methods (>= 2)."""
    methods = (t.orders.where(F.col("payment_id").isNotNull()).select("customer_id", "payment_id")
               .join(t.payments.where(F.col("payment_method").isNotNull())
                     .select("payment_id", "payment_method"), "payment_id")
               .select("customer_id", "payment_method").distinct()
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("method_count"))
               .where(F.col("method_count") > 1))
    named = t.customers.select(*_NAMES).join(methods, "customer_id")
    return top_n(named, [F.col("method_count").desc(), F.col("customer_id")], n)


MULTI_METHOD_CUSTOMERS_SQL = with_typed_tables("""
SELECT c.customer_id, c.first_name, c.last_name, count(DISTINCT p.payment_method)::BIGINT AS method_count
FROM cust c JOIN ord o ON o.customer_id = c.customer_id JOIN pay p ON p.payment_id = o.payment_id
GROUP BY ALL HAVING count(DISTINCT p.payment_method) > 1
ORDER BY method_count DESC, c.customer_id LIMIT 10
""")


@report
def monthly_new_customers(t: ShopTables) -> DataFrame:
    """Customer sign-ups per yyyy-MM month of created_at (unparsable dates skipped)."""
    return (t.customers.where(F.col("created_at").isNotNull())
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy("signup_month"))


MONTHLY_NEW_CUSTOMERS_SQL = with_typed_tables("""
SELECT strftime(created_at, '%Y-%m') AS signup_month, count(*)::BIGINT AS customer_count
FROM cust WHERE created_at IS NOT NULL GROUP BY 1
""")


@report
def avg_days_between_orders(t: ShopTables) -> DataFrame:
    """Truncated mean gap in days between a buyer's consecutive dated orders.

    The gaps between consecutive orders add up to (last date - first date),
    so the mean is that span divided by (orders - 1): a plain aggregate with
    partial aggregation, with no per-customer sort.
    """
    return (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id")
            .agg(F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
            .select("customer_id", int_div(F.col("_span").cast("long"), F.col("_n") - 1)
                    .alias("avg_days"))
            .orderBy("avg_days", "customer_id"))


AVG_DAYS_BETWEEN_ORDERS_SQL = with_typed_tables("""
, g AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id
                                                              ORDER BY order_date, order_id) AS gap
        FROM ord WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, (sum(gap) // count(gap))::BIGINT AS avg_days FROM g
GROUP BY customer_id HAVING count(gap) >= 1
""")


@report
def weekend_first_orders(t: ShopTables) -> DataFrame:
    """Buyers whose first dated current order fell on a Saturday or Sunday."""
    first = (t.orders.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
             .withColumn("weekday", weekday_name("first_order_date")))
    return first.where(F.col("weekday").isin("Saturday", "Sunday"))


WEEKEND_FIRST_ORDERS_SQL = with_typed_tables("""
SELECT customer_id, min(order_date) AS first_order_date, dayname(min(order_date)) AS weekday
FROM ord WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING dayname(min(order_date)) IN ('Saturday', 'Sunday')
""")


@report
def stale_order_customers(t: ShopTables, as_of=DEFAULT_AS_OF, days=90) -> DataFrame:
    """One row per undated or old (before as_of - ``days``) current order of each known
    customer, plus one row with a NULL order for each customer without orders.

    Written as an inner join plus an anti join rather than one outer join, so
    adaptive execution can split a hot customer's orders on the big side.
    """
    cutoff = F.date_sub(as_date(as_of), days)
    customers = t.customers.select(*_NAMES)
    old = (t.orders.where(F.col("order_date").isNull() | (F.col("order_date") < cutoff))
           .select("customer_id", "order_id"))
    with_old = customers.join(old, "customer_id")
    without_orders = (customers.join(t.orders.select("customer_id"), "customer_id", "left_anti")
                      .withColumn("order_id", F.lit(None).cast("long")))
    return with_old.unionByName(without_orders)


STALE_ORDER_CUSTOMERS_SQL = with_typed_tables("""
SELECT c.customer_id, c.first_name, c.last_name, o.order_id
FROM cust c LEFT JOIN ord o ON o.customer_id = c.customer_id
WHERE o.order_id IS NULL OR o.order_date IS NULL OR o.order_date < DATE '2025-12-31' - 90
""")


def _orders_paid_by(t: ShopTables, method: str) -> DataFrame:
    """(order_id, customer_id) of current orders whose payment used ``method``."""
    paid = t.where("payments", F.col("payment_method") == method).select("payment_id")
    return (t.orders.where(F.col("payment_id").isNotNull())
            .select("order_id", "customer_id", "payment_id")
            .join(paid, "payment_id", "left_semi"))


@report
def customers_with_other_method(t: ShopTables, method="COD") -> DataFrame:
    """Known customers with no current order, or with one not paid by ``method``."""
    paid = (t.where("payments", F.col("payment_method") == method)
            .select("payment_id", F.lit(True).alias("paid")))
    buyers = (t.orders.select("customer_id", "payment_id").join(paid, "payment_id", "left")
              .groupBy("customer_id").agg(F.bool_or(F.col("paid").isNull()).alias("other")))
    return (t.customers.select("customer_id").join(buyers, "customer_id", "left")
            .where(F.coalesce("other", F.lit(True))).select("customer_id"))


CUSTOMERS_WITH_OTHER_METHOD_SQL = with_typed_tables("""
SELECT DISTINCT c.customer_id FROM cust c
LEFT JOIN ord o ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT payment_id FROM pay WHERE payment_method = 'COD') p
  ON p.payment_id = o.payment_id
WHERE o.order_id IS NULL OR p.payment_id IS NULL
""")


@report
def customers_never_using_method(t: ShopTables, method="COD") -> DataFrame:
    """Known customers none of whose current orders was paid by ``method``."""
    users = _orders_paid_by(t, method).select("customer_id")
    return t.customers.select("customer_id").join(users, "customer_id", "left_anti")


CUSTOMERS_NEVER_USING_METHOD_SQL = with_typed_tables("""
SELECT c.customer_id FROM cust c WHERE NOT EXISTS (
  SELECT 1 FROM ord o JOIN pay p ON p.payment_id = o.payment_id
  WHERE o.customer_id = c.customer_id AND p.payment_method = 'COD')
""")


@report
def churned_customers(t: ShopTables, as_of=DEFAULT_AS_OF, days=90) -> DataFrame:
    """Known customers with no current order dated on or after as_of - ``days``."""
    recent = t.orders.where(F.col("order_date") >= F.date_sub(as_date(as_of), days)) \
        .select("customer_id")
    return t.customers.select(*_NAMES).join(recent, "customer_id", "left_anti")


CHURNED_CUSTOMERS_SQL = with_typed_tables("""
SELECT customer_id, first_name, last_name FROM cust c WHERE NOT EXISTS (
  SELECT 1 FROM ord o WHERE o.customer_id = c.customer_id AND o.order_date >= DATE '2025-12-31' - 90)
""")


def _month(text_or_date) -> dt.date:
    if isinstance(text_or_date, dt.date):
        return text_or_date.replace(day=1)
    year, month = str(text_or_date).split("-")[:2]
    return dt.date(int(year), int(month), 1)


@report
def consistent_repeat_customers(t: ShopTables, first_month=None, last_month=None,
                                more_than=2, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyers with more than ``more_than`` current orders in every month of the range.

    The range ends with the month of as_of and starts one month earlier by default.
    """
    last = _month(last_month or as_of)
    first = _month(first_month or last - dt.timedelta(days=1))
    n_months = (last.year - first.year) * 12 + last.month - first.month + 1
    in_range = t.orders.where(F.col("customer_id").isNotNull()
                              & (F.trunc("order_date", "month") >= F.lit(first))
                              & (F.trunc("order_date", "month") <= F.lit(last)))
    busy = (in_range.groupBy("customer_id", F.trunc("order_date", "month").alias("m"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than))
    return (busy.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_months"))
            .where(F.col("_months") == n_months)
            .select("customer_id", F.lit(n_months).cast("long").alias("month_count")))


CONSISTENT_REPEAT_CUSTOMERS_SQL = with_typed_tables("""
, m AS (SELECT customer_id, date_trunc('month', order_date) AS m, count(*) AS n FROM ord
        WHERE customer_id IS NOT NULL AND order_date >= DATE '2025-11-01' AND order_date < DATE '2026-01-01'
        GROUP BY ALL)
SELECT customer_id, 2::BIGINT AS month_count FROM m WHERE n > 2 GROUP BY customer_id
HAVING count(*) = 2
""")


@report
def accelerating_customers(t: ShopTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyers whose counts rose strictly over their three latest active months whose
    first day is after as_of minus 3 months.

    The window runs over (customer, month) counts, at most one row per month
    of history per customer.
    """
    cutoff = F.add_months(as_date(as_of), -3)
    counts = (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", F.trunc("order_date", "month").alias("m"))
              .agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("m") > cutoff))
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("m")))).where(F.col("_r") <= 3)
    pivot = ranked.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("_r") == r, F.col("n"))).alias(f"month{4 - r}_orders")
          for r in (3, 2, 1)])
    return pivot.where((F.col("month1_orders") < F.col("month2_orders"))
                       & (F.col("month2_orders") < F.col("month3_orders")))


ACCELERATING_CUSTOMERS_SQL = with_typed_tables("""
, c AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, count(*)::BIGINT AS n FROM ord
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY m DESC) AS rn FROM c
        WHERE m > DATE '2025-09-30')
, p AS (SELECT customer_id, max(n) FILTER (WHERE rn = 3) AS month1_orders,
               max(n) FILTER (WHERE rn = 2) AS month2_orders, max(n) FILTER (WHERE rn = 1) AS month3_orders
        FROM r GROUP BY customer_id)
SELECT * FROM p WHERE month1_orders < month2_orders AND month2_orders < month3_orders
""")


@report
def rapid_repeat_orders(t: ShopTables, seconds=3600) -> DataFrame:
    """Current orders placed at most ``seconds`` after the same buyer's previous order."""
    require_column(t.orders, "order_ts", "orders")
    orders = (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
              .select("customer_id", "order_id", F.unix_micros("order_ts").alias("_at")))
    # gaps count in whole seconds, so the last one lasts until the next second begins
    return (previous_within_gap(orders, "customer_id", "_at", "order_id", (seconds + 1) * 1_000_000 - 1)
            .select("customer_id", "order_id", F.col("prev_order_id").alias("previous_order_id"),
                    F.floor(F.col("gap") / 1_000_000).cast("long").alias("gap_seconds")))


RAPID_REPEAT_ORDERS_SQL = with_typed_tables("""
, s AS (SELECT customer_id, order_id, epoch_us(order_ts) AS ts,
               lag(order_id) OVER w AS previous_order_id, lag(epoch_us(order_ts)) OVER w AS prev_ts
        FROM ord WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
        WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id))
SELECT customer_id, order_id, previous_order_id, ((ts - prev_ts) // 1000000)::BIGINT AS gap_seconds FROM s
WHERE previous_order_id IS NOT NULL AND (ts - prev_ts) // 1000000 <= 3600
""")


@report
def top_customer_cities(t: ShopTables, n=1) -> DataFrame:
    """The ``n`` buyer cities with the most line revenue."""
    per_customer = (order_revenue(t).join(t.orders.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id").agg(F.sum("revenue").alias("revenue")))
    revenue = (per_customer.join(t.customers.where(F.col("city").isNotNull())
                                 .select("customer_id", "city"), "customer_id")
               .groupBy("city").agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue")))
    return top_n(revenue, [F.col("revenue").desc_nulls_last(), F.col("city")], n)


TOP_CUSTOMER_CITIES_SQL = with_typed_tables("""
SELECT c.city, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM li l JOIN ord o ON o.order_id = l.order_id JOIN cust c ON c.customer_id = o.customer_id
WHERE c.city IS NOT NULL GROUP BY c.city ORDER BY revenue DESC NULLS LAST, c.city LIMIT 1
""")


def _lines_with_shipping_cost(t: ShopTables) -> DataFrame:
    costs = (t.orders.where(F.col("shipping_id").isNotNull()).select("order_id", "shipping_id")
             .join(t.shippings.select("shipping_id", "shipping_cost"), "shipping_id")
             .select("order_id", "shipping_cost").repartition(t.order_parts, "order_id"))
    return t.lines_by_order().select("order_id", "product_id", "quantity", "unit_price").join(costs, "order_id")


@report
def top_products_by_profit(t: ShopTables, n=10) -> DataFrame:
    """The ``n`` products with most revenue minus the full shipment cost on every line."""
    lines = _lines_with_shipping_cost(t).where(F.col("product_id").isNotNull())
    profit = (lines.groupBy("product_id")
              .agg(F.sum(line_revenue() - F.col("shipping_cost")).cast(AMOUNT_SUM).alias("profit")))
    return top_n(profit, [F.col("profit").desc_nulls_last(), F.col("product_id")], n)


TOP_PRODUCTS_BY_PROFIT_SQL = with_typed_tables("""
SELECT l.product_id, sum(l.quantity * l.unit_price - s.shipping_cost)::DECIMAL(38,2) AS profit
FROM li l JOIN ord o ON o.order_id = l.order_id JOIN ship s ON s.shipping_id = o.shipping_id
WHERE l.product_id IS NOT NULL GROUP BY l.product_id
ORDER BY profit DESC NULLS LAST, l.product_id LIMIT 10
""")


@report
def top_products_by_allocated_profit(t: ShopTables, n=10) -> DataFrame:
    """The ``n`` products with most revenue after charging each order's shipment once,
    split evenly over the order's lines.

    Lines are first reduced per (order, product) with partial aggregation:
    revenue, line count and the count of lines with a readable revenue.  The
    order's line count is then a window over at most one row per product of
    the order, so a very large order costs rows bounded by the catalogue, and
    each source table is scanned once.  A line whose revenue is unreadable
    contributes nothing but still takes its share of the order's count.
    """
    per_product = (_lines_with_shipping_cost(t)
                   .groupBy("order_id", "product_id")
                   .agg(F.sum(line_revenue()).alias("_rev"),
                        F.count(F.lit(1)).alias("_lines"),
                        F.count(line_revenue()).alias("_valid"),
                        F.first("shipping_cost").alias("shipping_cost")))
    k = F.sum("_lines").over(Window.partitionBy("order_id"))
    share = F.col("shipping_cost").cast("double") / F.col("_k").cast("double")
    contribution = F.when(F.col("shipping_cost").isNotNull() & (F.col("_valid") > 0),
                          F.col("_rev").cast("double") - F.col("_valid") * share)
    return top_n(per_product.withColumn("_k", k).where(F.col("product_id").isNotNull())
                 .groupBy("product_id").agg(F.sum(contribution).alias("profit")),
                 [F.col("profit").desc_nulls_last(), F.col("product_id")], n)


TOP_PRODUCTS_BY_ALLOCATED_PROFIT_SQL = with_typed_tables("""
, j AS (SELECT l.*, s.shipping_cost, count(*) OVER (PARTITION BY l.order_id) AS k
        FROM li l JOIN ord o ON o.order_id = l.order_id JOIN ship s ON s.shipping_id = o.shipping_id)
SELECT product_id, sum(quantity * unit_price - shipping_cost::DOUBLE / k)::DOUBLE AS profit FROM j
WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY profit DESC NULLS LAST, product_id LIMIT 10
""")


@report
def cohort_retention(t: ShopTables) -> DataFrame:
    """Share of each first-order-month cohort of buyers that orders in each later month.

    A buyer's cohort is the yyyy-MM month of their first dated current order;
    ``months_since`` is 0 for that month.  Orders are first reduced to
    distinct (buyer, month) pairs with partial aggregation, so a buyer with
    very many orders contributes at most one row per month; the cohort month
    is then a windowed minimum over those few rows per buyer.
    """
    active = (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    with_cohort = active.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = (with_cohort.groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
                    F.months_between("month", "cohort").cast("int").alias("months_since"),
                    "cohort_size", "active_customers",
                    (F.col("active_customers").cast("double") / F.col("cohort_size"))
                    .alias("retention"))
            .orderBy("cohort_month", "months_since"))


COHORT_RETENTION_SQL = with_typed_tables("""
, a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM ord
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
, c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id)
, n AS (SELECT c.cohort, a.month, count(*)::BIGINT AS active_customers
        FROM a JOIN c USING (customer_id) GROUP BY ALL)
SELECT strftime(n.cohort, '%Y-%m') AS cohort_month,
       ((year(n.month) - year(n.cohort)) * 12 + month(n.month) - month(n.cohort))::INT AS months_since,
       s.active_customers AS cohort_size, n.active_customers,
       n.active_customers::DOUBLE / s.active_customers AS retention
FROM n JOIN n s ON s.cohort = n.cohort AND s.month = s.cohort
""")


@report
def repeat_purchase_interval_by_category(t: ShopTables) -> DataFrame:
    """Median days between a buyer's consecutive orders in one category, to time reminders.

    Orders of one buyer, category and day are counted first: all but one of
    them follow another after 0 days.  The window then sees at most one row per
    calendar day, however many orders a buyer places.
    """
    bought = (t.order_items.select("order_id", "product_id")
              .join(t.products.where(F.col("category_id").isNotNull()).select("product_id", "category_id"),
                    "product_id")
              .select("order_id", "category_id").distinct())
    orders = (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("order_id", "customer_id", "order_date"))
    days = (bought.join(orders, "order_id").groupBy("category_id", "customer_id", "order_date")
            .agg(F.count("*").alias("orders")))
    before = F.lag("order_date").over(Window.partitionBy("category_id", "customer_id").orderBy("order_date"))
    gaps = (days.withColumn("gap", F.date_diff("order_date", before))
            .select("category_id", F.inline(F.array(
                F.struct(F.col("gap").alias("days"), F.when(F.col("gap").isNotNull(), 1).otherwise(0)
                         .cast("long").alias("times")),
                F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("times")))))
            .where(F.col("times") > 0))
    return (gaps.groupBy("category_id", "days").agg(F.sum("times").alias("times"))
            .groupBy("category_id").agg(F.sum("times").alias("interval_count"),
                                        F.percentile("days", 0.5, F.col("times")).alias("median_days")))


REPEAT_PURCHASE_INTERVAL_BY_CATEGORY_SQL = with_typed_tables("""
, b AS (SELECT DISTINCT o.customer_id, o.order_date, o.order_id, p.category_id
        FROM ord o JOIN li l USING (order_id) JOIN prod p ON p.product_id = l.product_id
        WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL AND p.category_id IS NOT NULL)
, g AS (SELECT category_id, order_date - lag(order_date) OVER (
                 PARTITION BY customer_id, category_id ORDER BY order_date, order_id) AS days FROM b)
SELECT category_id, count(days)::BIGINT AS interval_count, median(days)::DOUBLE AS median_days
FROM g WHERE days IS NOT NULL GROUP BY category_id
""")
