"""Product, category, supplier and stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.columns import exact_mean, line_revenue
from shoplens.operators.ranking import rank_within, top_n
from shoplens.plans.base import DEFAULT_AS_OF, as_date, report
from shoplens.schema import AMOUNT_SUM
from shoplens.sources.tables import ShopTables
from shoplens.sources.typed_sql import with_typed_tables


def product_revenue(t: ShopTables) -> DataFrame:
    """(product_id, revenue) over distinct lines, any order; NULL when no line has both factors.

    Aggregating per product before any join keeps a hot product (a tenth of
    all lines) to one row per map task.
    """
    return (t.order_items.groupBy("product_id")
            .agg(F.sum(line_revenue()).cast(AMOUNT_SUM).alias("revenue")))


def _pair_units(t: ShopTables) -> DataFrame:
    return (t.lines_by_order().where(F.col("product_id").isNotNull())
            .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units")))


@report
def top_order_products_with_ties(t: ShopTables, n=5) -> DataFrame:
    """(order, product) pairs with the most units, ranked with gaps, ties at the cut kept."""
    return rank_within(_pair_units(t), "units", n, "units_rank")


TOP_ORDER_PRODUCTS_WITH_TIES_SQL = with_typed_tables("""
, u AS (SELECT order_id, product_id, sum(quantity)::BIGINT AS units FROM li
        WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, (rank() OVER (ORDER BY units DESC NULLS LAST))::INT AS units_rank FROM u)
WHERE units_rank <= 5
""")


@report
def top_order_products(t: ShopTables, n=5) -> DataFrame:
    """The ``n`` (order, product) pairs with the most units; ties by order then product id."""
    return top_n(_pair_units(t),
                 [F.col("units").desc_nulls_last(), F.col("order_id"), F.col("product_id")],
                 n).select("product_id", "order_id", "units")


TOP_ORDER_PRODUCTS_SQL = with_typed_tables("""
SELECT product_id, order_id, sum(quantity)::BIGINT AS units FROM li WHERE product_id IS NOT NULL
GROUP BY ALL ORDER BY units DESC NULLS LAST, order_id, product_id LIMIT 5
""")


@report
def low_stock_fast_sellers(t: ShopTables, as_of=DEFAULT_AS_OF, stock_below=10,
                           units_above=50) -> DataFrame:
    """Stocked products below ``stock_below`` units that sold more than ``units_above``
    units in the calendar month before as_of's month."""
    this_month = F.trunc(as_date(as_of), "month")
    window_orders = (t.orders.where((F.col("order_date") >= F.add_months(this_month, -1))
                                    & (F.col("order_date") < this_month))
                     .select("order_id"))
    units = (t.among("order_items", window_orders, "order_id")
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    low = t.inventory.where(F.col("stock_quantity") < stock_below) \
        .select("product_id", "stock_quantity")
    return low.join(units, "product_id").where(F.col("units") > units_above)


LOW_STOCK_FAST_SELLERS_SQL = with_typed_tables("""
, u AS (SELECT l.product_id, sum(l.quantity)::BIGINT AS units FROM li l JOIN ord o USING (order_id)
        WHERE o.order_date >= DATE '2025-11-01' AND o.order_date < DATE '2025-12-01'
        GROUP BY l.product_id)
SELECT i.product_id, i.stock_quantity, u.units FROM inv i JOIN u USING (product_id)
WHERE i.stock_quantity < 10 AND u.units > 50
""")


@report
def highly_rated_products(t: ShopTables, above=4) -> DataFrame:
    """Products whose mean valid rating is strictly above ``above``."""
    return (t.reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(exact_mean("rating").alias("avg_rating"))
            .where(F.col("avg_rating") > above))


HIGHLY_RATED_PRODUCTS_SQL = with_typed_tables("""
SELECT product_id, avg(rating)::DOUBLE AS avg_rating FROM rev WHERE product_id IS NOT NULL
GROUP BY product_id HAVING avg(rating) > 4
""")


@report
def never_ordered_products(t: ShopTables) -> DataFrame:
    """Inventory products that appear on no order line.

    Copies cannot change whether a product was ordered, so the line table is
    read as stored, without its de-duplicating shuffle.
    """
    ordered = t.stored("order_items").where(F.col("product_id").isNotNull()).select("product_id")
    return t.inventory.select("product_id").join(ordered, "product_id", "left_anti")


NEVER_ORDERED_PRODUCTS_SQL = with_typed_tables("""
SELECT product_id FROM inv WHERE product_id NOT IN
  (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
""")


@report
def out_of_stock_products(t: ShopTables) -> DataFrame:
    """Inventory rows whose current stock is exactly zero."""
    return t.inventory.where(F.col("stock_quantity") == 0).select("product_id", "stock_quantity")


OUT_OF_STOCK_PRODUCTS_SQL = with_typed_tables("""
SELECT product_id, stock_quantity FROM inv WHERE stock_quantity = 0
""")


@report
def category_revenue(t: ShopTables) -> DataFrame:
    """Line revenue per products.category_id (NULL category kept as its own row)."""
    return (product_revenue(t).join(t.products.select("product_id", "category_id"), "product_id")
            .groupBy("category_id").agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), "category_id"))


CATEGORY_REVENUE_SQL = with_typed_tables("""
SELECT p.category_id, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM li l JOIN prod p USING (product_id) GROUP BY p.category_id
""")


@report
def lines_above_category_price(t: ShopTables) -> DataFrame:
    """Order lines sold above the unweighted mean line price of their category.

    ``price > sum / count`` is tested as ``price x count > sum`` so the test
    is exact.  The totals have one row per category of the shop's short
    category list and are broadcast, so lines are never shuffled by category.
    """
    lines = (t.order_items.select("order_item_id", "product_id", "unit_price")
             .join(t.products.where(F.col("category_id").isNotNull())
                   .select("product_id", "product_name", "category_id"), "product_id"))
    stats = (lines.groupBy("category_id")
             .agg(F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n")))
    return (lines.join(F.broadcast(stats), "category_id")
            .where(F.col("unit_price") * F.col("_n") > F.col("_sum"))
            .select("order_item_id", "product_id", "product_name", "category_id", "unit_price"))


LINES_ABOVE_CATEGORY_PRICE_SQL = with_typed_tables("""
, j AS (SELECT l.order_item_id, l.product_id, p.product_name, p.category_id, l.unit_price
        FROM li l JOIN prod p USING (product_id) WHERE p.category_id IS NOT NULL)
SELECT * FROM j WHERE unit_price > (SELECT avg(j2.unit_price) FROM j j2
                                    WHERE j2.category_id = j.category_id)
""")


def _product_units(t: ShopTables) -> DataFrame:
    return (t.order_items.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))


@report
def best_selling_products(t: ShopTables, n=5, ties=False) -> DataFrame:
    """The ``n`` products with the most units (``ties=True`` keeps ties at the cut)."""
    units = _product_units(t)
    if ties:
        return rank_within(units, "units", n, "_rank").drop("_rank")
    return top_n(units, [F.col("units").desc_nulls_last(), F.col("product_id")], n)


BEST_SELLING_PRODUCTS_SQL = with_typed_tables("""
SELECT product_id, sum(quantity)::BIGINT AS units FROM li WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY units DESC NULLS LAST, product_id LIMIT 5
""")


@report
def best_selling_categories(t: ShopTables, n=1) -> DataFrame:
    """The ``n`` named categories with the most line revenue."""
    revenue = category_revenue(t).join(t.categories, "category_id")
    return top_n(revenue, [F.col("revenue").desc_nulls_last(), F.col("category_id")], n) \
        .select("category_id", "category_name", "revenue")


BEST_SELLING_CATEGORIES_SQL = with_typed_tables("""
SELECT c.category_id, c.category_name, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM li l JOIN prod p USING (product_id) JOIN cat c ON c.category_id = p.category_id
GROUP BY ALL ORDER BY revenue DESC NULLS LAST, c.category_id LIMIT 1
""")


@report
def products_above_category_price(t: ShopTables) -> DataFrame:
    """Products listed above the mean list price of their category (exact comparison)."""
    priced = t.products.where(F.col("category_id").isNotNull() & F.col("price").isNotNull()) \
        .select("product_id", "product_name", "price", "category_id")
    stats = priced.groupBy("category_id").agg(F.sum("price").alias("_sum"),
                                              F.count(F.lit(1)).alias("_n"))
    return (priced.join(stats, "category_id")
            .where(F.col("price") * F.col("_n") > F.col("_sum"))
            .select("product_id", "product_name", "price", "category_id"))


PRODUCTS_ABOVE_CATEGORY_PRICE_SQL = with_typed_tables("""
SELECT product_id, product_name, price, category_id FROM prod p
WHERE category_id IS NOT NULL AND price > (SELECT avg(price) FROM prod p2
                                           WHERE p2.category_id = p.category_id)
""")


@report
def top_products_per_category(t: ShopTables, n=3) -> DataFrame:
    """The ``n`` highest-revenue products of every category (ties by product id)."""
    ranked = (product_revenue(t)
              .join(t.products.where(F.col("category_id").isNotNull())
                    .select("product_id", "product_name", "category_id"), "product_id"))
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc_nulls_last(),
                                                  F.col("product_id"))
    return (ranked.withColumn("category_rank", F.row_number().over(w))
            .where(F.col("category_rank") <= n)
            .select("product_id", "product_name", "category_id", "revenue", "category_rank"))


TOP_PRODUCTS_PER_CATEGORY_SQL = with_typed_tables("""
, r AS (SELECT p.product_id, p.product_name, p.category_id,
               sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
        FROM li l JOIN prod p USING (product_id) WHERE p.category_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, (row_number() OVER (PARTITION BY category_id
                          ORDER BY revenue DESC NULLS LAST, product_id))::INT AS category_rank FROM r)
WHERE category_rank <= 3
""")


def _supplier_revenue(t: ShopTables) -> DataFrame:
    return (product_revenue(t)
            .join(t.products.select("product_id", "supplier_id"), "product_id")
            .join(t.suppliers.select("supplier_id", "city"), "supplier_id"))


@report
def top_suppliers(t: ShopTables, n=1) -> DataFrame:
    """The ``n`` suppliers whose products bring the most line revenue."""
    revenue = (_supplier_revenue(t).groupBy("supplier_id")
               .agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue")))
    return top_n(revenue, [F.col("revenue").desc_nulls_last(), F.col("supplier_id")], n)


TOP_SUPPLIERS_SQL = with_typed_tables("""
SELECT s.supplier_id, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM li l JOIN prod p USING (product_id) JOIN sup s ON s.supplier_id = p.supplier_id
GROUP BY s.supplier_id ORDER BY revenue DESC NULLS LAST, s.supplier_id LIMIT 1
""")


@report
def top_supplier_cities(t: ShopTables, n=1) -> DataFrame:
    """The ``n`` supplier cities whose products bring the most line revenue."""
    revenue = (_supplier_revenue(t).where(F.col("city").isNotNull()).groupBy("city")
               .agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue")))
    return top_n(revenue, [F.col("revenue").desc_nulls_last(), F.col("city")], n)


TOP_SUPPLIER_CITIES_SQL = with_typed_tables("""
SELECT s.city, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM li l JOIN prod p USING (product_id) JOIN sup s ON s.supplier_id = p.supplier_id
WHERE s.city IS NOT NULL GROUP BY s.city ORDER BY revenue DESC NULLS LAST, s.city LIMIT 1
""")


@report
def supplier_ratings(t: ShopTables) -> DataFrame:
    """Mean valid rating over all reviews of each supplier's products."""
    per_product = (t.reviews.groupBy("product_id")
                   .agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n")))
    joined = (per_product.join(t.products.select("product_id", "supplier_id"), "product_id")
              .join(t.suppliers.select("supplier_id"), "supplier_id"))
    return (joined.groupBy("supplier_id")
            .agg((F.sum("_sum").cast("double")
                  / F.nullif(F.sum("_n"), F.lit(0)).cast("double")).alias("avg_rating")))


SUPPLIER_RATINGS_SQL = with_typed_tables("""
SELECT s.supplier_id, avg(r.rating)::DOUBLE AS avg_rating
FROM sup s JOIN prod p ON p.supplier_id = s.supplier_id JOIN rev r ON r.product_id = p.product_id
GROUP BY s.supplier_id
""")


@report
def stock_cover_days(t: ShopTables, as_of=DEFAULT_AS_OF, window_days=30) -> DataFrame:
    """Days of stock left per stocked product at its recent daily sales rate.

    Units sold are the quantities on lines of current, non-cancelled orders
    dated in the ``window_days`` days ending at as_of (inclusive).  The daily
    rate is units / window_days and cover is stock / rate; cover is NULL for
    a product that sold nothing in the window (it would last indefinitely).
    Inventory rows without a stock quantity are skipped.
    """
    end = as_date(as_of)
    recent = (t.orders.where((F.col("order_date") > F.date_sub(end, window_days))
                             & (F.col("order_date") <= end)
                             & (F.col("status").isNull() | (F.col("status") != "Cancelled")))
              .select("order_id"))
    units = (t.among("order_items", recent, "order_id")
             .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    rate = F.col("units_sold").cast("double") / F.lit(float(window_days))
    return (t.inventory.where(F.col("stock_quantity").isNotNull())
            .select("product_id", "stock_quantity")
            .join(units, "product_id", "left")
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long"))
            .withColumn("daily_rate", rate)
            .withColumn("cover_days", F.when(F.col("units_sold") > 0,
                                             F.col("stock_quantity") / F.col("daily_rate")))
            .orderBy(F.col("cover_days").asc_nulls_last(), "product_id"))


STOCK_COVER_DAYS_SQL = with_typed_tables("""
, u AS (SELECT l.product_id, sum(l.quantity) AS units_sold FROM li l JOIN ord o USING (order_id)
        WHERE o.order_date > DATE '2025-12-31' - 30 AND o.order_date <= DATE '2025-12-31'
          AND (o.status IS NULL OR o.status <> 'Cancelled')
        GROUP BY l.product_id)
SELECT i.product_id, i.stock_quantity, coalesce(u.units_sold, 0)::BIGINT AS units_sold,
       coalesce(u.units_sold, 0)::DOUBLE / 30 AS daily_rate,
       CASE WHEN u.units_sold > 0 THEN i.stock_quantity / (u.units_sold::DOUBLE / 30) END AS cover_days
FROM inv i LEFT JOIN u USING (product_id) WHERE i.stock_quantity IS NOT NULL
""")
