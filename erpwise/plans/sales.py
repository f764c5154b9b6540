"""Customer and product sales reports.

Sales lines are de-duplicated by line id first (an even shuffle, since ids are
unique apart from resent copies), then totalled per product id or order id with
map-side partial aggregation - which absorbs a best seller holding a large share
of the lines - and only then joined to names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.functions.measures import full_name
from erpwise.operators.dedup import order_lines, sales_lines
from erpwise.operators.spread import spread
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.shared_sql import SALES_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def people(t: Tables) -> DataFrame:
    """Customer accounts that have a person, with the person's name parts."""
    return t["sales_customer"].filter(F.col("person_business_entity_id").isNotNull()).select(
        "customer_id", "first_name", "last_name"
    )


def _product_names(t: Tables, *extra: str) -> DataFrame:
    return t["product"].select("product_id", F.col("name").alias("product"), *extra)


def _per_customer(t: Tables, measure: F.Column, alias: str) -> DataFrame:
    per_id = t["sales_order_header"].groupBy("customer_id").agg(measure.alias(alias))
    named = per_id.join(people(t), "customer_id")
    return named.select("customer_id", full_name("first_name", "last_name").alias("customer"), alias)


def customer_spend(source: Source, data_dir: str | None = None) -> DataFrame:
    """Total order value per customer account with a person, largest first; namesakes stay apart."""
    t = as_tables(source, data_dir)
    out = _per_customer(t, F.sum("total_due"), "spend")
    return shape(out, "customer_id bigint, customer string, spend decimal(29,4)").orderBy(
        desc("spend"), asc("customer_id")
    )


def customer_order_count(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of orders per customer account with a person, most first."""
    t = as_tables(source, data_dir)
    out = _per_customer(t, F.count(F.lit(1)), "orders")
    return shape(out, "customer_id bigint, customer string, orders bigint").orderBy(desc("orders"), asc("customer_id"))


def _line_totals_by_product_name(t: Tables, measure: str, column: str) -> DataFrame:
    per_id = sales_lines(t, "product_id", column).groupBy("product_id").agg(F.sum(column).alias(measure))
    return per_id.join(_product_names(t), "product_id").groupBy("product").agg(F.sum(measure).alias(measure))


def product_units_sold(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per product name, best sellers first; lines of unknown orders still count."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_product_name(t, "sold", "order_qty")
    return shape(out, "product string, sold bigint").orderBy(desc("sold"), asc("product"))


def product_revenue(source: Source, data_dir: str | None = None) -> DataFrame:
    """Sales revenue (exact sum of line totals) per product name, best sellers first."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_product_name(t, "revenue", "line_total")
    return shape(out, "product string, revenue decimal(35,6)").orderBy(desc("revenue"), asc("product"))


def monthly_revenue(source: Source, data_dir: str | None = None) -> DataFrame:
    """Order totals per calendar month of the stored order date; months without orders are absent."""
    t = as_tables(source, data_dir)
    date = F.col("order_date")
    out = t["sales_order_header"].groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.sum("total_due").alias("revenue")
    )
    return shape(out, "year int, month int, revenue decimal(29,4)").orderBy(asc("year"), asc("month"))


def customer_order_contents(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units per customer name, order and product over all customers with a person."""
    t = as_tables(source, data_dir)
    per_line = order_lines(t, "product_id", "order_qty").groupBy("sales_order_id", "product_id").agg(
        F.sum("order_qty").alias("quantity")
    )
    # Names meet the orders, which are far fewer than the lines.
    buyers = t["sales_order_header"].select("sales_order_id", "customer_id").join(people(t), "customer_id").drop("customer_id")
    joined = per_line.join(buyers, "sales_order_id").join(_product_names(t), "product_id")
    joined = spread(joined, t.rows("sales_order_detail"), "sales_order_id")
    out = joined.groupBy("first_name", "last_name", "product", "sales_order_id").agg(F.sum("quantity").alias("quantity"))
    out = out.withColumn("customer", full_name("first_name", "last_name"))
    return shape(out, "customer string, product string, quantity bigint, sales_order_id bigint").orderBy(
        asc("customer"), asc("sales_order_id"), asc("product")
    )


def category_units_sold(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per product category, most first; uncategorised products drop out."""
    t = as_tables(source, data_dir)
    per_id = sales_lines(t, "product_id", "order_qty").groupBy("product_id").agg(F.sum("order_qty").alias("sold"))
    products = t["product"].filter(F.col("product_subcategory_id").isNotNull()).select(
        "product_id", F.col("category_name").alias("category")
    )
    out = per_id.join(products, "product_id").groupBy("category").agg(F.sum("sold").alias("sold"))
    return shape(out, "category string, sold bigint").orderBy(desc("sold"), asc("category"))


def _unsold(t: Tables) -> DataFrame:
    sold_ids = t["sales_order_detail"].select("product_id").distinct()
    return t["product"].join(sold_ids, "product_id", "left_anti")


def unsold_products(source: Source, data_dir: str | None = None) -> DataFrame:
    """Products on no sales line (copied and orphan lines count as sales); one row per product."""
    t = as_tables(source, data_dir)
    out = _unsold(t).select(F.col("name").alias("product"))
    return shape(out, "product string")


def unsold_product_stock(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock tied up in products never sold, per product name, largest first."""
    t = as_tables(source, data_dir)
    stock = t["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    out = _unsold(t).select("product_id", F.col("name").alias("product")).join(stock, "product_id")
    out = out.groupBy("product").agg(F.sum("stock").alias("stock"))
    return shape(out, "product string, stock bigint").orderBy(desc("stock"), asc("product"))


CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer,
       CAST(sum(h.total_due) AS DECIMAL(29,4)) AS spend
FROM sales_customer c JOIN sales_order_header h ON c.customer_id = h.customer_id
WHERE c.person_business_entity_id IS NOT NULL
GROUP BY c.customer_id, c.first_name, c.last_name"""

CUSTOMER_ORDER_COUNT_SQL = """
SELECT c.customer_id, concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer,
       count(*) AS orders
FROM sales_customer c JOIN sales_order_header h ON c.customer_id = h.customer_id
WHERE c.person_business_entity_id IS NOT NULL
GROUP BY c.customer_id, c.first_name, c.last_name"""

PRODUCT_UNITS_SOLD_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT p.name AS product, CAST(sum(s.order_qty) AS BIGINT) AS sold
FROM sales_lines s JOIN product p ON s.product_id = p.product_id GROUP BY p.name"""

PRODUCT_REVENUE_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT p.name AS product, CAST(sum(s.line_total) AS DECIMAL(35,6)) AS revenue
FROM sales_lines s JOIN product p ON s.product_id = p.product_id GROUP BY p.name"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS revenue
FROM sales_order_header GROUP BY 1, 2"""

CUSTOMER_ORDER_CONTENTS_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer, p.name AS product,
       CAST(sum(s.order_qty) AS BIGINT) AS quantity, h.sales_order_id
FROM sales_customer c
JOIN sales_order_header h ON c.customer_id = h.customer_id
JOIN sales_lines s ON s.sales_order_id = h.sales_order_id
JOIN product p ON s.product_id = p.product_id
WHERE c.person_business_entity_id IS NOT NULL
GROUP BY c.first_name, c.last_name, p.name, h.sales_order_id"""

CATEGORY_UNITS_SOLD_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT p.category_name AS category, CAST(sum(s.order_qty) AS BIGINT) AS sold
FROM sales_lines s JOIN product p ON s.product_id = p.product_id
WHERE p.product_subcategory_id IS NOT NULL
GROUP BY p.category_name"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.name AS product FROM product p
WHERE NOT EXISTS (SELECT 1 FROM sales_order_detail s WHERE s.product_id = p.product_id)"""

UNSOLD_PRODUCT_STOCK_SQL = """
SELECT p.name AS product, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM product p JOIN product_inventory i ON i.product_id = p.product_id
WHERE NOT EXISTS (SELECT 1 FROM sales_order_detail s WHERE s.product_id = p.product_id)
GROUP BY p.name"""
