"""Vendor reports: lead times, prices, order volume, spend, assortment, rejections.

Facts are aggregated by vendor id first and only then joined to the vendor
names, so the partial (map-side) aggregate absorbs a vendor that holds a large
share of the orders, and the join meets one small row per vendor id.  Reports
that name vendors group by the name, so vendors sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.functions.measures import int_avg, money_avg, truncated_mean
from erpwise.operators.nested import purchase_lines, vendor_catalogue
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.shared_sql import CATALOGUE_ENTRIES_CTE, PURCHASE_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def _vendor_names(t: Tables) -> DataFrame:
    return t["vendor"].select(F.col("business_entity_id").alias("vendor_id"), F.col("name").alias("vendor"))


def _per_vendor_name(per_vendor_id: DataFrame, t: Tables, measures: dict[str, str]) -> DataFrame:
    """Join per-vendor-id partial totals to vendor names and total them per name."""
    joined = per_vendor_id.join(_vendor_names(t), "vendor_id")
    return joined.groupBy("vendor").agg(*[getattr(F, fn)(c).alias(c) for c, fn in measures.items()])


def vendor_lead_time(source: Source, data_dir: str | None = None) -> DataFrame:
    """Mean lead time in days per vendor name over its catalogue entries, fastest first.

    The integer mean truncates toward zero (15 and 16 give 15); null when every
    entry's lead time is null.  Entries of vendors sharing a name pool together.
    """
    t = as_tables(source, data_dir)
    entries = vendor_catalogue(t, ["average_lead_time"], keep=["name"])
    out = entries.groupBy(F.col("name").alias("vendor")).agg(int_avg("average_lead_time").alias("avg_lead_time"))
    return shape(out, "vendor string, avg_lead_time bigint").orderBy(asc("avg_lead_time"), asc("vendor"))


def vendor_avg_price(source: Source, data_dir: str | None = None) -> DataFrame:
    """Mean catalogue standard price per vendor name, truncated to 4 places, cheapest first."""
    t = as_tables(source, data_dir)
    entries = vendor_catalogue(t, ["standard_price"], keep=["name"])
    out = entries.groupBy(F.col("name").alias("vendor")).agg(money_avg("standard_price").alias("avg_price"))
    return shape(out, "vendor string, avg_price decimal(19,4)").orderBy(asc("avg_price"), asc("vendor"))


def vendor_order_count(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of purchase orders per vendor name, most first; orders of unknown vendors drop out."""
    t = as_tables(source, data_dir)
    per_id = t["purchase_order"].groupBy("vendor_id").agg(F.count(F.lit(1)).alias("orders"))
    out = _per_vendor_name(per_id, t, {"orders": "sum"})
    return shape(out, "vendor string, orders bigint").orderBy(desc("orders"), asc("vendor"))


def vendor_spend(source: Source, data_dir: str | None = None) -> DataFrame:
    """Total purchase-order value (exact sum of total_due) per vendor name, largest first."""
    t = as_tables(source, data_dir)
    per_id = t["purchase_order"].groupBy("vendor_id").agg(F.sum("total_due").alias("spend"))
    out = _per_vendor_name(per_id, t, {"spend": "sum"})
    return shape(out, "vendor string, spend decimal(29,4)").orderBy(desc("spend"), asc("vendor"))


def vendor_assortment(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of distinct products in the catalogues of each vendor name, most first."""
    t = as_tables(source, data_dir)
    entries = vendor_catalogue(t, ["product_id"], keep=["name"])
    out = entries.groupBy(F.col("name").alias("vendor")).agg(F.count_distinct("product_id").alias("products"))
    return shape(out, "vendor string, products bigint").orderBy(desc("products"), asc("vendor"))


def top_purchase_orders(source: Source, data_dir: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most expensive purchase orders of known vendors; ties go to the lower order id."""
    t = as_tables(source, data_dir)
    orders = t["purchase_order"].select("purchase_order_id", "vendor_id", "order_date", "total_due")
    joined = orders.join(_vendor_names(t), "vendor_id")
    top = joined.orderBy(F.col("total_due").desc_nulls_last(), F.col("purchase_order_id").asc()).limit(n)
    return shape(top, "purchase_order_id bigint, vendor string, order_date timestamp_ntz, total_due decimal(19,4)")


def vendor_units_ordered(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units ordered per vendor name over all purchase lines, most first."""
    t = as_tables(source, data_dir)
    lines = purchase_lines(t, ["order_qty"], keep=["vendor_id"])
    per_id = lines.groupBy("vendor_id").agg(F.sum("order_qty").alias("units"))
    out = _per_vendor_name(per_id, t, {"units": "sum"})
    return shape(out, "vendor string, units bigint").orderBy(desc("units"), asc("vendor"))


def vendor_received_by_line_id(source: Source, data_dir: str | None = None) -> DataFrame:
    """Received units per vendor where an order id is matched to a purchase *line* id.

    This report is defined by that match, and its figures have been published
    under the label "rejected units": a header matches every line, of any
    order, whose purchase_order_detail_id equals the header's purchase_order_id.  Only vendors with a positive total.
    """
    t = as_tables(source, data_dir)
    lines = purchase_lines(t, ["purchase_order_detail_id", "received_qty"], keep=[])
    per_line_id = lines.groupBy(F.col("purchase_order_detail_id").alias("purchase_order_id")).agg(
        F.sum("received_qty").alias("received")
    )
    headers = t["purchase_order"].select("purchase_order_id", "vendor_id")
    per_id = per_line_id.join(headers, "purchase_order_id").groupBy("vendor_id").agg(F.sum("received").alias("received"))
    out = _per_vendor_name(per_id, t, {"received": "sum"}).filter(F.col("received") > 0)
    return shape(out, "vendor string, received decimal(19,2)").orderBy(desc("received"), asc("vendor"))


def vendor_rejected_units(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units actually rejected per vendor name over each order's own lines; only vendors with rejections."""
    t = as_tables(source, data_dir)
    lines = purchase_lines(t, ["rejected_qty"], keep=["vendor_id"])
    per_id = lines.groupBy("vendor_id").agg(F.sum("rejected_qty").alias("rejected"))
    out = _per_vendor_name(per_id, t, {"rejected": "sum"}).filter(F.col("rejected") > 0)
    return shape(out, "vendor string, rejected decimal(19,2)").orderBy(desc("rejected"), asc("vendor"))


def vendor_price_trend(source: Source, data_dir: str | None = None) -> DataFrame:
    """Purchase prices per vendor name, product name and calendar quarter of the order date.

    Per group: purchase lines, units ordered, the mean unit price over the lines
    with a price, the lowest and highest unit price, and the unit cost (line
    value over units).  Both means are truncated toward zero to 4 places, and
    each is null when there is nothing to divide by.  Lines are totalled per
    vendor id, product id and quarter before the names are joined, so a heavily
    bought product collapses map-side.  Lines of unknown vendors or products
    drop out; orders without a date form a group with a null year and quarter.
    """
    t = as_tables(source, data_dir)
    lines = purchase_lines(t, ["product_id", "order_qty", "unit_price", "line_total"], keep=["vendor_id", "order_date"])
    date = F.col("order_date")
    per_id = lines.groupBy("vendor_id", "product_id", F.year(date).alias("year"), F.quarter(date).alias("quarter")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("units"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("priced"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("line_total").alias("value"),
    )
    products = t["product"].select("product_id", F.col("name").alias("product"))
    joined = per_id.join(_vendor_names(t), "vendor_id").join(products, "product_id")
    out = joined.groupBy("vendor", "product", "year", "quarter").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        truncated_mean(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        truncated_mean(F.sum("value"), F.sum("units")).alias("unit_cost"),
    )
    return shape(
        out,
        "vendor string, product string, year int, quarter int, lines bigint, units bigint, "
        "avg_price decimal(19,4), min_price decimal(19,4), max_price decimal(19,4), unit_cost decimal(19,4)",
    ).orderBy(asc("vendor"), asc("product"), asc("year"), asc("quarter"))


# DuckDB SQL over the raw tables, stating each report's result independently.

VENDOR_LEAD_TIME_SQL = f"""
WITH {CATALOGUE_ENTRIES_CTE}
SELECT name AS vendor,
       CAST(sum(average_lead_time) // nullif(count(average_lead_time), 0) AS BIGINT) AS avg_lead_time
FROM catalogue GROUP BY name"""

VENDOR_AVG_PRICE_SQL = f"""
WITH {CATALOGUE_ENTRIES_CTE}
SELECT name AS vendor,
       CAST(CAST(CAST(sum(standard_price * 10000) AS HUGEINT) // nullif(count(standard_price), 0) AS DECIMAL(30,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) AS avg_price
FROM catalogue GROUP BY name"""

VENDOR_ORDER_COUNT_SQL = """
SELECT v.name AS vendor, count(*) AS orders
FROM purchase_order po JOIN vendor v ON po.vendor_id = v.business_entity_id
GROUP BY v.name"""

VENDOR_SPEND_SQL = """
SELECT v.name AS vendor, CAST(sum(po.total_due) AS DECIMAL(29,4)) AS spend
FROM purchase_order po JOIN vendor v ON po.vendor_id = v.business_entity_id
GROUP BY v.name"""

VENDOR_ASSORTMENT_SQL = f"""
WITH {CATALOGUE_ENTRIES_CTE}
SELECT name AS vendor, count(DISTINCT product_id) AS products
FROM catalogue GROUP BY name"""

TOP_PURCHASE_ORDERS_SQL = """
SELECT po.purchase_order_id, v.name AS vendor, po.order_date, po.total_due
FROM purchase_order po JOIN vendor v ON po.vendor_id = v.business_entity_id
ORDER BY po.total_due DESC NULLS LAST, po.purchase_order_id
LIMIT 10"""

VENDOR_UNITS_ORDERED_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT v.name AS vendor, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM lines l JOIN vendor v ON l.vendor_id = v.business_entity_id
GROUP BY v.name"""

VENDOR_RECEIVED_BY_LINE_ID_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT v.name AS vendor, CAST(sum(l.received_qty) AS DECIMAL(19,2)) AS received
FROM purchase_order po
JOIN lines l ON po.purchase_order_id = l.purchase_order_detail_id
JOIN vendor v ON po.vendor_id = v.business_entity_id
GROUP BY v.name
HAVING sum(l.received_qty) > 0"""

VENDOR_REJECTED_UNITS_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT v.name AS vendor, CAST(sum(l.rejected_qty) AS DECIMAL(19,2)) AS rejected
FROM lines l JOIN vendor v ON l.vendor_id = v.business_entity_id
GROUP BY v.name
HAVING sum(l.rejected_qty) > 0"""

VENDOR_PRICE_TREND_SQL = """
WITH priced AS (
  SELECT vendor_id, order_date,
         UNNEST(lines_product_id) AS product_id,
         UNNEST(lines_order_qty) AS order_qty,
         UNNEST(lines_unit_price) AS unit_price,
         UNNEST(lines_line_total) AS line_total
  FROM purchase_order)
SELECT v.name AS vendor, p.name AS product,
       CAST(year(l.order_date) AS INTEGER) AS year, CAST(quarter(l.order_date) AS INTEGER) AS quarter,
       count(*) AS lines, CAST(sum(l.order_qty) AS BIGINT) AS units,
       CAST(CAST(CAST(sum(l.unit_price * 10000) AS HUGEINT) // nullif(count(l.unit_price), 0) AS DECIMAL(30,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) AS avg_price,
       CAST(min(l.unit_price) AS DECIMAL(19,4)) AS min_price, CAST(max(l.unit_price) AS DECIMAL(19,4)) AS max_price,
       CAST(CAST(CAST(sum(l.line_total * 1000000) AS HUGEINT) // nullif(CAST(sum(l.order_qty) AS HUGEINT) * 100, 0)
            AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) AS unit_cost
FROM priced l
JOIN vendor v ON l.vendor_id = v.business_entity_id
JOIN product p ON l.product_id = p.product_id
GROUP BY v.name, p.name, year(l.order_date), quarter(l.order_date)"""
