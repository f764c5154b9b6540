"""Product and warehouse reports: stock per product and location, value, price bands.

Inventory holds one row per product and location.  Stock is summed per
product id before meeting the product names, so the join carries one row per
product rather than one per inventory row; reports keyed by name then merge
namesakes, since they are defined per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.functions.measures import money_avg, ratio2
from erpwise.operators.dedup import sales_lines
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.shared_sql import SALES_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def _stock_by_product(t: Tables) -> DataFrame:
    return t["product_inventory"].groupBy("product_id").agg(
        F.sum("quantity").alias("stock"), F.count(F.lit(1)).alias("positions")
    )


def _product_names(t: Tables, *extra: str) -> DataFrame:
    return t["product"].select("product_id", F.col("name").alias("product"), *extra)


def product_stock(source: Source, data_dir: str | None = None) -> DataFrame:
    """Current stock per product id (namesakes stay apart), largest first."""
    t = as_tables(source, data_dir)
    out = _stock_by_product(t).join(_product_names(t), "product_id")
    return shape(out, "product_id bigint, product string, stock bigint").orderBy(desc("stock"), asc("product_id"))


def product_placement(source: Source, data_dir: str | None = None) -> DataFrame:
    """Where each product is stored: one row per inventory row of a known product."""
    t = as_tables(source, data_dir)
    inv = t["product_inventory"].select(
        "product_id", F.col("location_name").alias("location"), "shelf", "quantity", "bin"
    )
    out = inv.join(_product_names(t), "product_id")
    return shape(out, "product string, location string, shelf string, quantity int, bin int").orderBy(
        asc("product"), asc("location")
    )


def _stock_by_name(t: Tables) -> DataFrame:
    per_id = _stock_by_product(t).join(_product_names(t), "product_id")
    return per_id.groupBy("product").agg(F.sum("stock").alias("stock"))


def low_stock_products(source: Source, data_dir: str | None = None, threshold: int = 100) -> DataFrame:
    """Product names whose total stock is strictly below ``threshold``: reorder candidates.

    Products without any inventory row are not listed.
    """
    t = as_tables(source, data_dir)
    out = _stock_by_name(t).filter(F.col("stock") < threshold)
    return shape(out, "product string, stock bigint")


def inventory_value(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock and its value at standard cost per product name and cost, largest value first.

    Namesakes with equal cost merge; a null cost forms its own group with a null value.
    """
    t = as_tables(source, data_dir)
    per_id = _stock_by_product(t).join(_product_names(t, "standard_cost"), "product_id")
    out = per_id.groupBy("product", "standard_cost").agg(
        F.sum("stock").alias("stock"), F.sum(F.col("stock") * F.col("standard_cost")).alias("inventory_value")
    )
    return shape(
        out, "product string, stock bigint, standard_cost decimal(19,4), inventory_value decimal(38,4)"
    ).orderBy(desc("inventory_value"), asc("product"), asc("standard_cost"))


def category_avg_cost(source: Source, data_dir: str | None = None) -> DataFrame:
    """Mean standard cost per product category, truncated to 4 places; uncategorised products drop out."""
    t = as_tables(source, data_dir)
    products = t["product"].filter(F.col("product_subcategory_id").isNotNull() & F.col("category_name").isNotNull())
    out = products.groupBy(F.col("category_name").alias("category")).agg(money_avg("standard_cost").alias("avg_cost"))
    return shape(out, "category string, avg_cost decimal(19,4)")


def product_price_bands(source: Source, data_dir: str | None = None, low: int = 500, high: int = 1500) -> DataFrame:
    """Classify every product by list price: Cheap below ``low``, Medium from ``low`` to
    ``high`` inclusive, Expensive above - and Expensive when the price is unknown."""
    t = as_tables(source, data_dir)
    price = F.col("list_price")
    band = F.when(price < low, "Cheap").when(price.between(low, high), "Medium").otherwise("Expensive")
    out = t["product"].select(F.col("name").alias("product"), price, band.alias("price_band"))
    return shape(out, "product string, list_price decimal(19,4), price_band string")


def top_products_per_category(source: Source, data_dir: str | None = None, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue product names in each category, ranked 1..n.

    Ties go to the name that sorts first; a name whose lines all lack a total
    has null revenue and ranks last.  Revenue is summed per product id before
    the join, so a best seller's many lines never reach the join or the window.
    """
    t = as_tables(source, data_dir)
    per_id = sales_lines(t, "product_id", "line_total").groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    products = t["product"].filter(F.col("product_subcategory_id").isNotNull()).select(
        "product_id", F.col("name").alias("product"), F.col("category_name").alias("category")
    )
    per_name = per_id.join(products, "product_id").groupBy("category", "product").agg(F.sum("revenue").alias("revenue"))
    rank = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product").asc())
    out = per_name.withColumn("rn", F.row_number().over(rank)).filter(F.col("rn") <= n)
    return shape(out, "category string, product string, revenue decimal(35,6), rn int")


def location_stock(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units held per location name, largest first, whether or not the product is known."""
    t = as_tables(source, data_dir)
    out = t["product_inventory"].groupBy(F.col("location_name").alias("location")).agg(F.sum("quantity").alias("stock"))
    return shape(out, "location string, stock bigint").orderBy(desc("stock"), asc("location"))


def _spread_by_name(t: Tables) -> DataFrame:
    inv = t["product_inventory"].select("product_id", "location_id", "quantity")
    joined = inv.join(_product_names(t), "product_id")
    return joined.groupBy("product").agg(
        F.count_distinct("location_id").alias("locations"), F.sum("quantity").alias("stock")
    )


def product_location_spread(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of distinct locations and total stock per product name, widest spread first."""
    t = as_tables(source, data_dir)
    return shape(_spread_by_name(t), "product string, locations bigint, stock bigint").orderBy(
        desc("locations"), asc("product")
    )


def multi_location_products(source: Source, data_dir: str | None = None, more_than: int = 1) -> DataFrame:
    """Product names held in more than ``more_than`` distinct locations (namesakes pool)."""
    t = as_tables(source, data_dir)
    out = _spread_by_name(t).filter(F.col("locations") > more_than)
    return shape(out, "product string, locations bigint")


def location_assortment(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of distinct products held per location name, fewest first."""
    t = as_tables(source, data_dir)
    out = t["product_inventory"].groupBy(F.col("location_name").alias("location")).agg(
        F.count_distinct("product_id").alias("products")
    )
    return shape(out, "location string, products bigint").orderBy(asc("products"), asc("location"))


def top_stock_positions(source: Source, data_dir: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` largest single inventory rows of known products, by quantity then names."""
    t = as_tables(source, data_dir)
    inv = t["product_inventory"].select("product_id", F.col("location_name").alias("location"), "quantity")
    joined = inv.join(_product_names(t), "product_id")
    top = joined.orderBy(
        F.col("quantity").desc_nulls_last(), F.col("product").asc_nulls_first(), F.col("location").asc_nulls_first()
    ).limit(n)
    return shape(top, "product string, location string, quantity int")


def stock_turnover(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold against stock held, per product name: slow movers have a low turnover.

    Every known product appears, with sold (units over distinct sales lines; 0
    without sales), stock (current units across locations; 0 without
    inventory) and turnover_pct = sold * 100 / stock, rounded half away from
    zero to 2 places and null without stock.  The tables hold only today's
    stock, so it stands in for the mean stock held.  Sales and stock are
    totalled per product id before the names are joined; namesakes merge.
    """
    t = as_tables(source, data_dir)
    sold = sales_lines(t, "product_id", "order_qty").groupBy("product_id").agg(F.sum("order_qty").alias("sold"))
    stock = t["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    joined = _product_names(t).join(sold, "product_id", "left").join(stock, "product_id", "left")
    per_name = joined.groupBy("product").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"), F.coalesce(F.sum("stock"), F.lit(0)).alias("stock")
    )
    out = per_name.withColumn("turnover_pct", ratio2(F.col("sold") * 100, F.col("stock")))
    return shape(out, "product string, sold bigint, stock bigint, turnover_pct decimal(38,2)").orderBy(
        F.col("turnover_pct").asc_nulls_last(), asc("product")
    )


PRODUCT_STOCK_SQL = """
SELECT p.product_id, p.name AS product, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM product p JOIN product_inventory i ON p.product_id = i.product_id
GROUP BY p.product_id, p.name"""

PRODUCT_PLACEMENT_SQL = """
SELECT p.name AS product, i.location_name AS location, i.shelf, i.quantity, i.bin
FROM product p JOIN product_inventory i ON p.product_id = i.product_id"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT p.name AS product, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM product p JOIN product_inventory i ON p.product_id = i.product_id
GROUP BY p.name HAVING sum(i.quantity) < 100"""

INVENTORY_VALUE_SQL = """
SELECT p.name AS product, CAST(sum(i.quantity) AS BIGINT) AS stock, p.standard_cost,
       CAST(sum(i.quantity * p.standard_cost) AS DECIMAL(38,4)) AS inventory_value
FROM product p JOIN product_inventory i ON p.product_id = i.product_id
GROUP BY p.name, p.standard_cost"""

CATEGORY_AVG_COST_SQL = """
SELECT category_name AS category,
       CAST(CAST(CAST(sum(standard_cost * 10000) AS HUGEINT) // nullif(count(standard_cost), 0) AS DECIMAL(30,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) AS avg_cost
FROM product
WHERE product_subcategory_id IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_name"""

PRODUCT_PRICE_BANDS_SQL = """
SELECT name AS product, list_price,
       CASE WHEN list_price < 500 THEN 'Cheap'
            WHEN list_price BETWEEN 500 AND 1500 THEN 'Medium'
            ELSE 'Expensive' END AS price_band
FROM product"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {SALES_LINES_CTE},
revenue AS (
  SELECT p.category_name AS category, p.name AS product, CAST(sum(s.line_total) AS DECIMAL(35,6)) AS revenue
  FROM sales_lines s JOIN product p ON s.product_id = p.product_id
  WHERE p.product_subcategory_id IS NOT NULL
  GROUP BY p.category_name, p.name),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
                                    ORDER BY revenue DESC NULLS LAST, product COLLATE "binary" ASC) AS INTEGER) AS rn
  FROM revenue)
SELECT category, product, revenue, rn FROM ranked WHERE rn <= 5"""

LOCATION_STOCK_SQL = """
SELECT location_name AS location, CAST(sum(quantity) AS BIGINT) AS stock
FROM product_inventory GROUP BY location_name"""

PRODUCT_LOCATION_SPREAD_SQL = """
SELECT p.name AS product, count(DISTINCT i.location_id) AS locations, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM product p JOIN product_inventory i ON p.product_id = i.product_id
GROUP BY p.name"""

MULTI_LOCATION_PRODUCTS_SQL = """
SELECT p.name AS product, count(DISTINCT i.location_id) AS locations
FROM product p JOIN product_inventory i ON p.product_id = i.product_id
GROUP BY p.name HAVING count(DISTINCT i.location_id) > 1"""

LOCATION_ASSORTMENT_SQL = """
SELECT location_name AS location, count(DISTINCT product_id) AS products
FROM product_inventory GROUP BY location_name"""

TOP_STOCK_POSITIONS_SQL = """
SELECT p.name AS product, i.location_name AS location, i.quantity
FROM product p JOIN product_inventory i ON p.product_id = i.product_id
ORDER BY i.quantity DESC NULLS LAST, p.name COLLATE "binary" ASC NULLS FIRST,
         i.location_name COLLATE "binary" ASC NULLS FIRST
LIMIT 10"""

STOCK_TURNOVER_SQL = f"""
WITH {SALES_LINES_CTE},
sold AS (SELECT product_id, sum(order_qty) AS sold FROM sales_lines GROUP BY product_id),
stock AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY product_id),
per_name AS (
  SELECT p.name AS product, CAST(coalesce(sum(s.sold), 0) AS BIGINT) AS sold,
         CAST(coalesce(sum(i.stock), 0) AS BIGINT) AS stock
  FROM product p LEFT JOIN sold s ON s.product_id = p.product_id LEFT JOIN stock i ON i.product_id = p.product_id
  GROUP BY p.name)
SELECT product, sold, stock,
       CAST(CASE WHEN stock = 0 THEN NULL
                 ELSE (CASE WHEN (sold < 0) <> (stock < 0) THEN -1 ELSE 1 END)
                      * ((CAST(abs(sold) AS HUGEINT) * 20000 + abs(stock)) // (abs(stock) * 2)) END
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS turnover_pct
FROM per_name"""
