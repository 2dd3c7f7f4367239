"""The reading rules written as DuckDB SQL, for checking reports independently.

``with_typed_tables(body)`` prefixes a query with common table expressions
that type and de-duplicate the raw tables (registered as views under their
raw names).  Tests run these queries next to the Spark reports and compare.
"""


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
            f"OR regexp_matches({col}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"OR regexp_matches({col}, '^[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}$') "
            f"THEN try_strptime(replace(replace({col}, '/', '-'), '.', '-'), '%d-%m-%Y')::DATE END")


def _money(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^-?[0-9]+([.][0-9]{{1,2}})?$') "
            f"THEN TRY_CAST({col} AS DECIMAL(18,2)) END")


TYPED_TABLES_SQL = f"""
WITH
cat AS (SELECT category_id, category_name FROM categories),
sup AS (SELECT supplier_id, supplier_name, contact_name, city, country FROM suppliers),
prod AS (SELECT product_id, product_name, category_id, supplier_id, {_money('price')} AS price
         FROM products),
inv AS (SELECT DISTINCT product_id, stock_quantity, {_date('last_restocked')} AS last_restocked
        FROM inventory),
cust AS (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address, city, country,
                {_date('created_at')} AS created_at FROM customers),
versions AS (SELECT DISTINCT order_id, customer_id, {_date('order_date')} AS order_date, status,
                    shipping_id, payment_id, order_ts, loaded_at FROM shop_orders),
ord AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM versions) WHERE rn = 1),
li AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity,
              {_money('unit_price')} AS unit_price FROM order_items),
pay AS (SELECT DISTINCT payment_id, customer_id, {_money('amount')} AS amount,
               {_date('payment_date')} AS payment_date, payment_method, payment_status, order_id
        FROM payments),
ship AS (SELECT DISTINCT shipping_id, shipping_method, {_money('shipping_cost')} AS shipping_cost,
                {_date('shipping_date')} AS shipping_date, {_date('delivery_date')} AS delivery_date
         FROM shippings),
rev AS (SELECT DISTINCT review_id, product_id, customer_id,
               CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating, comment,
               {_date('review_date')} AS review_date FROM product_reviews)
"""


def with_typed_tables(body: str) -> str:
    """``body`` is either ``SELECT ...`` or ``, name AS (...) SELECT ...``."""
    return TYPED_TABLES_SQL + body
