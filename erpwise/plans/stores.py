"""Store (reseller) reports: counts, orders, revenue and purchases per store name.

A store reaches its orders through its customer accounts (``store_id``).
Orders and lines are totalled per account or per order first, then joined to
the accounts and stores, so a store with a large share of all orders is
absorbed by partial aggregation instead of landing on one task.  Store names
are compared as exact text, so stores sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.functions.measures import round_half_up, truncated_mean
from erpwise.operators.dedup import order_lines
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.shared_sql import SALES_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def store_accounts(t: Tables) -> DataFrame:
    """Customer accounts of existing stores, with the store's id and name."""
    stores = t["store"].select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store"))
    return t["sales_customer"].select("customer_id", "store_id").join(stores, "store_id")


def _per_store_name(t: Tables, per_customer: DataFrame, measures: list[str]) -> DataFrame:
    joined = per_customer.join(store_accounts(t), "customer_id")
    return joined.groupBy("store").agg(*[F.sum(m).alias(m) for m in measures])


def store_count(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of stores; one row even when there are none."""
    t = as_tables(source, data_dir)
    return shape(t["store"].agg(F.count(F.lit(1)).alias("stores")), "stores bigint")


def stores_per_salesperson(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of stores per sales person, stores without one forming their own group."""
    t = as_tables(source, data_dir)
    out = t["store"].groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("stores"))
    return shape(out, "sales_person_id bigint, stores bigint").orderBy(desc("stores"), asc("sales_person_id"))


def store_order_count(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of orders per store name over all its accounts, most first."""
    t = as_tables(source, data_dir)
    per_customer = t["sales_order_header"].groupBy("customer_id").agg(F.count("sales_order_id").alias("orders"))
    out = _per_store_name(t, per_customer, ["orders"])
    return shape(out, "store string, orders bigint").orderBy(desc("orders"), asc("store"))


def store_revenue(source: Source, data_dir: str | None = None) -> DataFrame:
    """Total order value per store name, rounded half away from zero to 2 places, largest first."""
    t = as_tables(source, data_dir)
    per_customer = t["sales_order_header"].groupBy("customer_id").agg(F.sum("total_due").alias("revenue"))
    out = _per_store_name(t, per_customer, ["revenue"]).withColumn("revenue", round_half_up(F.col("revenue"), 2, 29))
    return shape(out, "store string, revenue decimal(29,2)").orderBy(desc("revenue"), asc("store"))


def store_avg_order_value(source: Source, data_dir: str | None = None) -> DataFrame:
    """Mean order value per store name: truncated to 4 places, then rounded to 2, largest first."""
    t = as_tables(source, data_dir)
    per_customer = t["sales_order_header"].groupBy("customer_id").agg(
        F.sum("total_due").alias("total"), F.count("total_due").alias("n")
    )
    totals = _per_store_name(t, per_customer, ["total", "n"])
    mean = truncated_mean(F.col("total"), F.col("n"), 4)
    out = totals.select("store", round_half_up(mean, 2, 19).alias("avg_order_value"))
    return shape(out, "store string, avg_order_value decimal(19,2)").orderBy(desc("avg_order_value"), asc("store"))


def named_store(t: Tables, store: str | None = None, store_id: int | None = None) -> DataFrame:
    """The stores called ``store``, or called like the store ``store_id``."""
    stores = t["store"]
    if store is not None:
        return stores.filter(F.col("name") == store)
    if store_id is None:
        raise ValueError("give a store name or a store id")
    # Store ids are unique, so the chosen name is at most one row.
    chosen = stores.filter(F.col("business_entity_id") == store_id).select("name")
    return stores.join(F.broadcast(chosen), "name", "left_semi")


def store_product_history(
    source: Source, data_dir: str | None = None, store: str | None = None, store_id: int | None = None
) -> DataFrame:
    """What the stores of one name bought: units per product across all their accounts' orders.

    The store's orders narrow the sales lines before copies are removed, so only
    that store's lines are shuffled.
    """
    t = as_tables(source, data_dir)
    stores = named_store(t, store, store_id).select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store"))
    accounts = t["sales_customer"].select("customer_id", "store_id").join(stores, "store_id")
    orders = t["sales_order_header"].select("sales_order_id", "customer_id").join(accounts, "customer_id")
    of_store = orders.select("sales_order_id", "store")
    lines = order_lines(t, "product_id", "order_qty", keep_if=lambda df: df.join(of_store, "sales_order_id"), by_order=True)
    per_id = lines.groupBy("store", "product_id").agg(F.sum("order_qty").alias("quantity"))
    products = t["product"].select("product_id", F.col("name").alias("product"))
    out = per_id.join(products, "product_id").groupBy("store", "product").agg(F.sum("quantity").alias("quantity"))
    return shape(out, "store string, product string, quantity bigint").orderBy(desc("quantity"), asc("product"))


def _store_order_ids(t: Tables) -> DataFrame:
    accounts = store_accounts(t).select("customer_id")
    return t["sales_order_header"].select("sales_order_id", "customer_id").join(accounts, "customer_id", "left_semi")


def store_channel_products(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold through store accounts per product name, with no limit."""
    t = as_tables(source, data_dir)
    order_ids = _store_order_ids(t).select("sales_order_id")
    lines = order_lines(t, "product_id", "order_qty").join(order_ids, "sales_order_id", "left_semi")
    per_id = lines.groupBy("product_id").agg(F.sum("order_qty").alias("sold"))
    products = t["product"].select("product_id", F.col("name").alias("product"))
    out = per_id.join(products, "product_id").groupBy("product").agg(F.sum("sold").alias("sold"))
    return shape(out, "product string, sold bigint").orderBy(desc("sold"), asc("product"))


def store_accounts_without_orders(source: Source, data_dir: str | None = None) -> DataFrame:
    """The store name once per store account without any order (by definition).

    A store with one active and one idle account appears once; with two idle
    accounts, twice; with no account, never.  See ``stores_without_orders``.
    """
    t = as_tables(source, data_dir)
    ordering = t["sales_order_header"].select("customer_id")
    out = store_accounts(t).join(ordering, "customer_id", "left_anti")
    return shape(out, "store string")


def store_units_bought(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units bought per store name over all its accounts' orders, most first."""
    t = as_tables(source, data_dir)
    per_order = order_lines(t, "order_qty").groupBy("sales_order_id").agg(F.sum("order_qty").alias("units"))
    orders = t["sales_order_header"].select("sales_order_id", "customer_id")
    per_customer = per_order.join(orders, "sales_order_id").groupBy("customer_id").agg(F.sum("units").alias("units"))
    out = _per_store_name(t, per_customer, ["units"])
    return shape(out, "store string, units bigint").orderBy(desc("units"), asc("store"))


def stores_without_orders(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stores where no account has ever ordered, stores without accounts included."""
    t = as_tables(source, data_dir)
    ordering = t["sales_customer"].select("customer_id", "store_id").join(
        t["sales_order_header"].select("customer_id"), "customer_id", "left_semi"
    )
    stores = t["store"].select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store"))
    out = stores.join(ordering.select("store_id"), "store_id", "left_anti")
    return shape(out, "store_id bigint, store string")


STORE_COUNT_SQL = "SELECT count(*) AS stores FROM store"

STORES_PER_SALESPERSON_SQL = "SELECT sales_person_id, count(*) AS stores FROM store GROUP BY sales_person_id"

STORE_ORDER_COUNT_SQL = """
SELECT s.name AS store, count(h.sales_order_id) AS orders
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
JOIN sales_order_header h ON h.customer_id = c.customer_id
GROUP BY s.name"""

STORE_REVENUE_SQL = """
SELECT s.name AS store, CAST(round(sum(h.total_due), 2) AS DECIMAL(29,2)) AS revenue
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
JOIN sales_order_header h ON h.customer_id = c.customer_id
GROUP BY s.name"""

STORE_AVG_ORDER_VALUE_SQL = """
SELECT s.name AS store,
       CAST(round(CAST(CAST(sum(h.total_due * 10000) AS HUGEINT) // count(h.total_due) AS DECIMAL(30,0))
                  * CAST(0.0001 AS DECIMAL(5,4)), 2) AS DECIMAL(19,2)) AS avg_order_value
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
JOIN sales_order_header h ON h.customer_id = c.customer_id
GROUP BY s.name"""

STORE_PRODUCT_HISTORY_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT s.name AS store, p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS quantity
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
JOIN sales_order_header h ON h.customer_id = c.customer_id
JOIN sales_lines l ON l.sales_order_id = h.sales_order_id
JOIN product p ON p.product_id = l.product_id
WHERE s.name = (SELECT name FROM store WHERE business_entity_id = 1)
GROUP BY s.name, p.name"""

STORE_CHANNEL_PRODUCTS_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS sold
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
JOIN sales_order_header h ON h.customer_id = c.customer_id
JOIN sales_lines l ON l.sales_order_id = h.sales_order_id
JOIN product p ON p.product_id = l.product_id
GROUP BY p.name"""

STORE_ACCOUNTS_WITHOUT_ORDERS_SQL = """
SELECT s.name AS store
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
LEFT JOIN sales_order_header h ON h.customer_id = c.customer_id
WHERE h.sales_order_id IS NULL"""

STORE_UNITS_BOUGHT_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT s.name AS store, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM store s JOIN sales_customer c ON s.business_entity_id = c.store_id
JOIN sales_order_header h ON h.customer_id = c.customer_id
JOIN sales_lines l ON l.sales_order_id = h.sales_order_id
GROUP BY s.name"""

STORES_WITHOUT_ORDERS_SQL = """
SELECT s.business_entity_id AS store_id, s.name AS store
FROM store s
WHERE NOT EXISTS (
  SELECT 1 FROM sales_customer c JOIN sales_order_header h ON h.customer_id = c.customer_id
  WHERE c.store_id = s.business_entity_id)"""
