"""Promotion reports: offer uptake, units, revenue, assignments.

The offer table is a fixed, small list (16 offers), so it is broadcast; every
other table grows with the business.  "No Discount" is an offer like any other
and carries most sales lines, so lines are totalled per offer id with map-side
partial aggregation before anything meets the offer names.  Offers sharing a
description merge in the reports keyed by description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.functions.measures import full_name, round_half_up
from erpwise.operators.dedup import order_lines, sales_lines
from erpwise.operators.nested import offer_assignments
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.procurement import named_product
from erpwise.plans.sales import people
from erpwise.plans.shared_sql import OFFER_ASSIGNMENTS_CTE, SALES_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def offers(t: Tables, *extra: str) -> DataFrame:
    """Offer ids with their description, broadcast: the offer list is fixed and small."""
    return F.broadcast(t["special_offer"].select("special_offer_id", F.col("description").alias("offer"), *extra))


def _per_offer(t: Tables, measures: dict[str, F.Column]) -> DataFrame:
    cols = {"special_offer_id", "order_qty", "line_total"}
    per_id = sales_lines(t, *sorted(cols)).groupBy("special_offer_id").agg(*[c.alias(n) for n, c in measures.items()])
    return per_id.join(offers(t), "special_offer_id").groupBy("offer").agg(*[F.sum(n).alias(n) for n in measures])


def offer_usage(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of sales lines per offer description, most first."""
    t = as_tables(source, data_dir)
    out = _per_offer(t, {"lines": F.count(F.lit(1))})
    return shape(out, "offer string, lines bigint").orderBy(desc("lines"), asc("offer"))


def offer_products(source: Source, data_dir: str | None = None) -> DataFrame:
    """Offers assigned to each product, with discount and start date, whatever the offer dates."""
    t = as_tables(source, data_dir)
    assigned = offer_assignments(t, keep=["product_id", "name"]).withColumnRenamed("name", "product")
    out = assigned.join(offers(t, "discount_pct", "start_date"), "special_offer_id")
    return shape(out, "product string, offer string, discount_pct decimal(10,4), start_date timestamp_ntz").orderBy(
        asc("product"), asc("offer")
    )


def offer_units_sold(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per offer description, most first."""
    t = as_tables(source, data_dir)
    out = _per_offer(t, {"sold": F.sum("order_qty")})
    return shape(out, "offer string, sold bigint").orderBy(desc("sold"), asc("offer"))


def _product_offer_units(t: Tables, keep: DataFrame | None) -> DataFrame:
    per_pair = sales_lines(t, "product_id", "special_offer_id", "order_qty").groupBy("product_id", "special_offer_id").agg(
        F.sum("order_qty").alias("sold")
    )
    products = t["product"].select("product_id", F.col("name").alias("product"))
    if keep is not None:
        # One product's name: at most one row, as product ids are unique.
        products = products.join(F.broadcast(keep), "product", "left_semi")
    joined = per_pair.join(offers(t), "special_offer_id").join(products, "product_id")
    out = joined.groupBy("product", "offer").agg(F.sum("sold").alias("sold"))
    return shape(out, "product string, offer string, sold bigint").orderBy(desc("sold"), asc("product"), asc("offer"))


def product_offer_units(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per product name and offer description, most first."""
    t = as_tables(source, data_dir)
    return _product_offer_units(t, None)


def offer_units_for_product(
    source: Source, data_dir: str | None = None, product: str | None = None, product_id: int | None = None
) -> DataFrame:
    """``product_offer_units`` for one product name, given as text or as the name of ``product_id``."""
    if product is None and product_id is None:
        raise ValueError("give a product name or a product id")
    t = as_tables(source, data_dir)
    return _product_offer_units(t, named_product(t, product, product_id))


def offer_revenue(source: Source, data_dir: str | None = None) -> DataFrame:
    """Sales revenue per offer description, rounded half away from zero to 2 places, largest first."""
    t = as_tables(source, data_dir)
    out = _per_offer(t, {"revenue": F.sum("line_total")}).withColumn("revenue", round_half_up(F.col("revenue"), 2, 35))
    return shape(out, "offer string, revenue decimal(35,2)").orderBy(desc("revenue"), asc("offer"))


def customer_offer_usage(source: Source, data_dir: str | None = None, baseline: str = "No Discount") -> DataFrame:
    """Promoted sales lines per customer name and offer, leaving out the ``baseline`` offer.

    The baseline filter is a broadcast join applied before copies are removed,
    so the bulk of lines (those without a promotion) is never shuffled.
    Customers sharing a name merge.
    """
    t = as_tables(source, data_dir)
    promoted = offers(t).filter(F.col("offer") != baseline)
    lines = order_lines(
        t, "special_offer_id", keep_if=lambda df: df.join(promoted, "special_offer_id", "left_semi")
    )
    per_order = lines.groupBy("sales_order_id", "special_offer_id").agg(F.count(F.lit(1)).alias("lines"))
    orders = t["sales_order_header"].select("sales_order_id", "customer_id")
    per_customer = per_order.join(orders, "sales_order_id").groupBy("customer_id", "special_offer_id").agg(
        F.sum("lines").alias("lines")
    )
    joined = per_customer.join(promoted, "special_offer_id").join(people(t), "customer_id")
    out = joined.groupBy("first_name", "last_name", "offer").agg(F.sum("lines").alias("lines"))
    out = out.withColumn("customer", full_name("first_name", "last_name"))
    return shape(out, "customer string, offer string, lines bigint").orderBy(desc("lines"), asc("customer"), asc("offer"))


def offers_by_discount(source: Source, data_dir: str | None = None) -> DataFrame:
    """Every offer with its discount, deepest first; shared descriptions stay separate rows."""
    t = as_tables(source, data_dir)
    out = t["special_offer"].select(F.col("description").alias("offer"), "discount_pct")
    return shape(out, "offer string, discount_pct decimal(10,4)").orderBy(desc("discount_pct"), asc("offer"))


def products_without_offer(source: Source, data_dir: str | None = None) -> DataFrame:
    """Products with no offer assigned (a null or empty offer list), one row per product."""
    t = as_tables(source, data_dir)
    ids = F.col("special_offer_ids")
    out = t["product"].filter(ids.isNull() | (F.size(ids) == 0)).select(F.col("name").alias("product"))
    return shape(out, "product string").orderBy(asc("product"))


OFFER_USAGE_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT o.description AS offer, count(*) AS lines
FROM sales_lines s JOIN special_offer o ON s.special_offer_id = o.special_offer_id
GROUP BY o.description"""

OFFER_PRODUCTS_SQL = f"""
WITH {OFFER_ASSIGNMENTS_CTE}
SELECT a.name AS product, o.description AS offer, o.discount_pct, o.start_date
FROM assignments a JOIN special_offer o ON a.special_offer_id = o.special_offer_id"""

OFFER_UNITS_SOLD_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT o.description AS offer, CAST(sum(s.order_qty) AS BIGINT) AS sold
FROM sales_lines s JOIN special_offer o ON s.special_offer_id = o.special_offer_id
GROUP BY o.description"""

PRODUCT_OFFER_UNITS_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT p.name AS product, o.description AS offer, CAST(sum(s.order_qty) AS BIGINT) AS sold
FROM sales_lines s
JOIN product p ON s.product_id = p.product_id
JOIN special_offer o ON s.special_offer_id = o.special_offer_id
GROUP BY p.name, o.description"""

OFFER_UNITS_FOR_PRODUCT_SQL = f"""
SELECT * FROM ({PRODUCT_OFFER_UNITS_SQL}) u
WHERE u.product = (SELECT name FROM product WHERE product_id = 1)"""

OFFER_REVENUE_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT o.description AS offer, CAST(round(sum(s.line_total), 2) AS DECIMAL(35,2)) AS revenue
FROM sales_lines s JOIN special_offer o ON s.special_offer_id = o.special_offer_id
GROUP BY o.description"""

CUSTOMER_OFFER_USAGE_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer,
       o.description AS offer, count(*) AS lines
FROM sales_customer c
JOIN sales_order_header h ON c.customer_id = h.customer_id
JOIN sales_lines s ON s.sales_order_id = h.sales_order_id
JOIN special_offer o ON s.special_offer_id = o.special_offer_id
WHERE c.person_business_entity_id IS NOT NULL AND o.description <> 'No Discount'
GROUP BY c.first_name, c.last_name, o.description"""

OFFERS_BY_DISCOUNT_SQL = "SELECT description AS offer, discount_pct FROM special_offer"

PRODUCTS_WITHOUT_OFFER_SQL = """
SELECT name AS product FROM product WHERE special_offer_ids IS NULL OR len(special_offer_ids) = 0"""
