"""Sales and order reports: monthly revenue, order sizes, statuses, rhythms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.columns import exact_mean, int_div, line_revenue, weekday_name
from shoplens.operators.positions import leading_positions
from shoplens.plans.base import report
from shoplens.schema import AMOUNT_SUM
from shoplens.sources.tables import ShopTables
from shoplens.sources.typed_sql import with_typed_tables


def order_revenue(t: ShopTables) -> DataFrame:
    """(order_id, revenue, line_count) from distinct lines, whether or not the order is known.

    revenue is NULL when no line of the order has both factors.
    """
    if "order_revenue" in t.shared:
        return t.shared["order_revenue"]
    return (t.order_items.groupBy("order_id")
            .agg(F.sum(line_revenue()).cast(AMOUNT_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


@report
def monthly_sales(t: ShopTables) -> DataFrame:
    """Line revenue per calendar month of order date (all statuses).

    Lines are summed per order before the join, so the join moves one row per
    order, and orders with an undated order_date form a NULL month.
    """
    orders = t.orders.select("order_id", F.year("order_date").alias("year"),
                             F.month("order_date").alias("month"))
    return (order_revenue(t).join(orders, "order_id")
            .groupBy("year", "month")
            .agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue"))
            .orderBy("year", "month"))


MONTHLY_SALES_SQL = with_typed_tables("""
SELECT year(o.order_date)::INT AS year, month(o.order_date)::INT AS month,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM li l JOIN ord o ON l.order_id = o.order_id
GROUP BY ALL
""")


def _percent_change(current: str, previous: str):
    """(current - previous) / previous x 100, rounded half away from zero to 2 places.

    Computed in whole cents of a percent with integer division, so no
    intermediate decimal rounding can move the last digit.
    """
    num = ((F.col(current) - F.col(previous)) * 100).cast("decimal(38,0)") * 10000
    den = (F.col(previous) * 100).cast("decimal(38,0)")
    rounded = int_div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2) * F.signum(num) * F.signum(den)
    return F.when(den != 0, (rounded.cast("decimal(38,0)") / 100).cast(AMOUNT_SUM))


@report
def monthly_revenue_growth(t: ShopTables) -> DataFrame:
    """Monthly revenue with the percent change from the previous month that has sales.

    The window runs over one row per month, so its single partition is tiny.
    """
    months = monthly_sales(t).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    w = Window.orderBy("year", "month")
    return (months.withColumn("previous_revenue", F.lag("revenue").over(w))
            .withColumn("growth_percent", _percent_change("revenue", "previous_revenue"))
            .select("year", "month", "revenue", "previous_revenue", "growth_percent")
            .orderBy("year", "month"))


MONTHLY_REVENUE_GROWTH_SQL = with_typed_tables("""
, m AS (SELECT year(o.order_date)::INT AS year, month(o.order_date)::INT AS month,
               sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
        FROM li l JOIN ord o ON l.order_id = o.order_id
        WHERE o.order_date IS NOT NULL GROUP BY ALL)
, g AS (SELECT *, lag(revenue) OVER (ORDER BY year, month) AS previous_revenue FROM m)
SELECT year, month, revenue, previous_revenue,
       CASE WHEN previous_revenue <> 0 THEN
         (sign(revenue - previous_revenue)
          * ((abs(revenue - previous_revenue) * 1000000 * 2 + abs(previous_revenue) * 100)::HUGEINT
             // (abs(previous_revenue) * 100 * 2)::HUGEINT)
          * sign(previous_revenue))::DECIMAL(38,0) / 100
       END::DECIMAL(38,2) AS growth_percent
FROM g
""")


@report
def avg_lines_per_order(t: ShopTables) -> DataFrame:
    """Truncated mean count of lines with a product, over current orders that have lines."""
    per_order = (t.order_items.groupBy("order_id")
                 .agg(F.count("product_id").alias("n"))
                 .join(t.orders.select("order_id"), "order_id", "left_semi"))
    return per_order.agg(int_div(F.sum("n"), F.nullif(F.count(F.lit(1)), F.lit(0)))
                         .alias("avg_lines"))


AVG_LINES_PER_ORDER_SQL = with_typed_tables("""
, per AS (SELECT o.order_id, count(l.product_id) AS n FROM ord o JOIN li l ON l.order_id = o.order_id
          GROUP BY o.order_id)
SELECT (sum(n) // nullif(count(*), 0))::BIGINT AS avg_lines FROM per
""")


@report
def cancelled_order_percent(t: ShopTables) -> DataFrame:
    """Cancelled share of current orders as a truncated whole percentage."""
    return t.orders.agg(
        int_div(F.count_if(F.col("status") == "Cancelled") * 100,
                F.nullif(F.count(F.lit(1)), F.lit(0))).alias("cancelled_percent"))


CANCELLED_ORDER_PERCENT_SQL = with_typed_tables("""
SELECT ((count(*) FILTER (WHERE status = 'Cancelled')) * 100 // nullif(count(*), 0))::BIGINT
       AS cancelled_percent FROM ord
""")


@report
def cancellation_rate(t: ShopTables) -> DataFrame:
    """Order count, cancelled count and the cancelled share as a fractional percent."""
    counts = t.orders.agg(F.count(F.lit(1)).alias("order_count"),
                          F.count_if(F.col("status") == "Cancelled").alias("cancelled_count"))
    return counts.withColumn(
        "cancelled_percent",
        F.col("cancelled_count").cast("double") * 100.0
        / F.nullif(F.col("order_count"), F.lit(0)).cast("double"))


CANCELLATION_RATE_SQL = with_typed_tables("""
SELECT count(*)::BIGINT AS order_count,
       (count(*) FILTER (WHERE status = 'Cancelled'))::BIGINT AS cancelled_count,
       (count(*) FILTER (WHERE status = 'Cancelled'))::DOUBLE / nullif(count(*), 0) * 100
         AS cancelled_percent
FROM ord
""")


@report
def shipment_record_counts(t: ShopTables) -> DataFrame:
    """Stored rows per (shipment, method), copies included, exposing repeated exports."""
    return (t.stored("shippings").groupBy("shipping_id", "shipping_method")
            .agg(F.count(F.lit(1)).alias("record_count")))


SHIPMENT_RECORD_COUNTS_SQL = """
SELECT shipping_id, shipping_method, count(*)::BIGINT AS record_count
FROM shippings GROUP BY ALL
"""


@report
def high_value_orders(t: ShopTables, above=25000) -> DataFrame:
    """Current orders whose line revenue is strictly above ``above``."""
    values = order_revenue(t).where(F.col("revenue") > F.lit(above))
    return (values.join(t.orders, "order_id")
            .select("order_id", "customer_id", "order_date",
                    F.col("revenue").alias("order_value")))


HIGH_VALUE_ORDERS_SQL = with_typed_tables("""
SELECT o.order_id, o.customer_id, o.order_date,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS order_value
FROM ord o JOIN li l ON l.order_id = o.order_id
GROUP BY o.order_id, o.customer_id, o.order_date
HAVING sum(l.quantity * l.unit_price) > 25000
""")


@report
def same_day_duplicate_orders(t: ShopTables) -> DataFrame:
    """(customer, order day) pairs with more than one current order."""
    return (t.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .where(F.col("order_count") > 1))


SAME_DAY_DUPLICATE_ORDERS_SQL = with_typed_tables("""
SELECT customer_id, order_date, count(*)::BIGINT AS order_count FROM ord
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
""")


@report
def order_value_at_mean_price(t: ShopTables) -> DataFrame:
    """Per current order with lines: total units x mean line price (sum of prices / lines)."""
    per_order = (t.order_items.groupBy("order_id")
                 .agg(F.sum("quantity").alias("q"), F.sum("unit_price").alias("p"),
                      F.count(F.lit(1)).alias("n")))
    return (per_order.join(t.orders.select("order_id"), "order_id", "left_semi")
            .select("order_id",
                    (F.col("q").cast("double") * F.col("p").cast("double")
                     / F.col("n").cast("double")).alias("order_value")))


ORDER_VALUE_AT_MEAN_PRICE_SQL = with_typed_tables("""
SELECT o.order_id, (sum(l.quantity) * sum(l.unit_price) / count(*))::DOUBLE AS order_value
FROM ord o JOIN li l ON l.order_id = o.order_id GROUP BY o.order_id
""")


@report
def avg_basket_size(t: ShopTables) -> DataFrame:
    """Mean units per order id over distinct lines, known order or not."""
    per_order = t.order_items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return per_order.agg(exact_mean("units").alias("avg_units"))


AVG_BASKET_SIZE_SQL = with_typed_tables("""
, u AS (SELECT order_id, sum(quantity) AS units FROM li GROUP BY order_id)
SELECT avg(units)::DOUBLE AS avg_units FROM u
""")

ORDER_STATUSES = ("Processing", "Shipped", "Delivered", "Cancelled", "Returned")


@report
def monthly_status_pivot(t: ShopTables) -> DataFrame:
    """Current orders per yyyy-MM month, one count column per status (0 when none)."""
    month = F.date_format("order_date", "yyyy-MM").alias("order_month")
    return (t.orders.groupBy(month)
            .agg(*[F.count_if(F.col("status") == s).alias(s.lower()) for s in ORDER_STATUSES])
            .orderBy("order_month"))


MONTHLY_STATUS_PIVOT_SQL = with_typed_tables("""
SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(*) FILTER (WHERE status = 'Processing')::BIGINT AS processing,
       count(*) FILTER (WHERE status = 'Shipped')::BIGINT AS shipped,
       count(*) FILTER (WHERE status = 'Delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status = 'Returned')::BIGINT AS returned
FROM ord GROUP BY ALL
""")


@report
def orders_by_weekday(t: ShopTables) -> DataFrame:
    """Current orders per weekday name of order_date (NULL row for undated orders)."""
    return (t.orders.groupBy(weekday_name("order_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), "weekday"))


ORDERS_BY_WEEKDAY_SQL = with_typed_tables("""
SELECT dayname(order_date) AS weekday, count(*)::BIGINT AS order_count FROM ord GROUP BY ALL
""")


@report
def rolling_row_order_count(t: ShopTables, rows=7) -> DataFrame:
    """For each order in (date, id) order: how many of the last ``rows`` rows exist.

    The count at position p is min(p, rows), so only the first rows-1 orders
    need a position: a distributed top-k finds them and every other order
    gets ``rows``.  No global window sorts all orders in one task.
    """
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()]
    orders = t.orders.select("order_id", "order_date")
    placed = leading_positions(orders, "order_id", order, rows - 1, "_pos")
    return placed.select("order_id", "order_date",
                         F.coalesce(F.col("_pos"), F.lit(rows).cast("long")).alias("rolling_count"))


ROLLING_ROW_ORDER_COUNT_SQL = with_typed_tables("""
SELECT order_id, order_date,
       count(*) OVER (ORDER BY order_date ASC NULLS FIRST, order_id
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS rolling_count
FROM ord
""")


@report
def rolling_daily_order_count(t: ShopTables, days=7) -> DataFrame:
    """Per day with orders: that day's orders and those of the ``days``-1 days before.

    The range window runs over one row per day, which stays small at any
    data size.
    """
    daily = (t.orders.where(F.col("order_date").isNotNull())
             .groupBy("order_date").agg(F.count(F.lit(1)).alias("daily_count")))
    w = Window.orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0)
    return (daily.withColumn("rolling_count", F.sum("daily_count").over(w))
            .orderBy("order_date"))


ROLLING_DAILY_ORDER_COUNT_SQL = with_typed_tables("""
, d AS (SELECT order_date, count(*) AS daily_count FROM ord WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, daily_count::BIGINT AS daily_count,
       sum(daily_count) OVER (ORDER BY order_date
                              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT
         AS rolling_count
FROM d
""")


@report
def sales_cube(t: ShopTables) -> DataFrame:
    """Orders, units and revenue by month, product category and buyer city, with all subtotals.

    An order has one month and one city but may have several categories.  Lines
    are summed per order and category, and one of an order's rows is marked:
    rows count orders where the category is fixed, marks count them elsewhere.
    So every subtotal comes from one small table of cells, without distinct counts.
    """
    lines = (t.order_items.where(F.col("order_id").isNotNull())
             .join(t.products.select("product_id", "category_id"), "product_id", "left")
             .groupBy("order_id", "category_id")
             .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).cast(AMOUNT_SUM).alias("revenue")))
    orders = (t.orders.select("order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("month"))
              .join(t.customers.select("customer_id", "city"), "customer_id", "left").drop("customer_id"))
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("category_id"))
    cells = (lines.join(orders, "order_id").withColumn("mark", F.when(place == 1, 1).otherwise(0))
             .groupBy("month", "category_id", "city")
             .agg(F.count("*").alias("orders"), F.sum("mark").alias("marks"), F.sum("units").alias("units"),
                  F.sum("revenue").cast(AMOUNT_SUM).alias("revenue")))
    fixed = {by: F.grouping(column) == 0 for by, column in
             (("by_month", "month"), ("by_category", "category_id"), ("by_city", "city"))}
    return (cells.cube("month", "category_id", "city")
            .agg(*(flag.alias(by) for by, flag in fixed.items()),
                 F.when(fixed["by_category"], F.sum("orders")).otherwise(F.sum("marks")).alias("order_count"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT_SUM).alias("revenue"))
            .select(*fixed, "month", "category_id", "city", "order_count", "units", "revenue"))


SALES_CUBE_SQL = with_typed_tables("""
, j AS (SELECT strftime(o.order_date, '%Y-%m') AS month, p.category_id, c.city, o.order_id, l.quantity,
               l.quantity * l.unit_price AS revenue
        FROM li l JOIN ord o USING (order_id) LEFT JOIN prod p ON p.product_id = l.product_id
        LEFT JOIN cust c ON c.customer_id = o.customer_id)
SELECT grouping(month) = 0 AS by_month, grouping(category_id) = 0 AS by_category, grouping(city) = 0 AS by_city,
       month, category_id, city, count(DISTINCT order_id)::BIGINT AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
FROM j GROUP BY CUBE (month, category_id, city)
""")
