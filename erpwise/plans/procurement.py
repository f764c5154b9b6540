"""Procurement reports across vendors, purchase lines, products and stock.

Purchase lines are flattened from their orders without a shuffle, totalled per
product id (map-side partial aggregation absorbs a heavily bought product), and
only then named.  The stock-per-vendor reports are defined by a
many-to-many match - stock repeated once per purchase line - computed without
building it: lines are counted per (vendor id, product id), stock is summed per product
(and location), and the product of the two gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.functions.measures import ratio2, truncated_mean
from erpwise.operators.nested import purchase_lines, unnest, vendor_catalogue
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.shared_sql import CATALOGUE_ENTRIES_CTE, PURCHASE_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def _product_names(t: Tables, *extra: str) -> DataFrame:
    return t["product"].select("product_id", F.col("name").alias("product"), *extra)


def _vendor_names(t: Tables) -> DataFrame:
    return t["vendor"].select(F.col("business_entity_id").alias("vendor_id"), F.col("name").alias("vendor"))


def named_product(t: Tables, product: str | None = None, product_id: int | None = None) -> DataFrame | None:
    """Names to keep: the given ``product`` name, or the name of ``product_id``; None keeps all."""
    if product is not None:
        return t["product"].sparkSession.createDataFrame([(product,)], "product string")
    if product_id is not None:
        return t["product"].filter(F.col("product_id") == product_id).select(F.col("name").alias("product"))
    return None


def _keep_names(df: DataFrame, keep: DataFrame | None) -> DataFrame:
    # The kept names are one product's name: at most one row, as product ids are unique.
    return df if keep is None else df.join(F.broadcast(keep), "product", "left_semi")


def _line_totals_by_name(t: Tables, measures: dict[str, tuple[str, str]]) -> DataFrame:
    """Per product name, the given ``{out: (function, line field)}`` totals of purchase lines."""
    fields = sorted({field for _, field in measures.values() if field != "*"} | {"product_id"})
    lines = purchase_lines(t, fields, keep=[])
    partial = [
        (F.count(F.lit(1)) if field == "*" else getattr(F, fn)(field)).alias(out) for out, (fn, field) in measures.items()
    ]
    per_id = lines.groupBy("product_id").agg(*partial)
    named = per_id.join(_product_names(t), "product_id")
    return named.groupBy("product").agg(*[F.sum(out).alias(out) for out in measures])


def vendor_catalog(source: Source, data_dir: str | None = None) -> DataFrame:
    """Products each vendor supplies: one row per catalogue entry of a known product."""
    t = as_tables(source, data_dir)
    entries = vendor_catalogue(t, ["product_id"], keep=["name"]).withColumnRenamed("name", "vendor")
    out = entries.join(_product_names(t), "product_id")
    return shape(out, "vendor string, product string").orderBy(asc("vendor"), asc("product"))


def vendor_product_volume(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units ordered and distinct purchase orders per vendor name and product name."""
    t = as_tables(source, data_dir)
    lines = purchase_lines(t, ["product_id", "order_qty"], keep=["purchase_order_id", "vendor_id"])
    per_order = lines.groupBy("vendor_id", "product_id", "purchase_order_id").agg(F.sum("order_qty").alias("units"))
    named = per_order.join(_product_names(t), "product_id").join(_vendor_names(t), "vendor_id")
    out = named.groupBy("vendor", "product").agg(
        F.sum("units").alias("units"), F.count_distinct("purchase_order_id").alias("orders")
    )
    return shape(out, "vendor string, product string, units bigint, orders bigint").orderBy(
        asc("vendor"), desc("units"), asc("product")
    )


def purchase_order_lines(source: Source, data_dir: str | None = None, order_id: int | None = None) -> DataFrame:
    """Contents of one purchase order; by default the order with the smallest id.

    An unknown id, or an order without lines, gives no rows.
    """
    t = as_tables(source, data_dir)
    orders = t["purchase_order"]
    if order_id is None:
        first = orders.agg(F.min("purchase_order_id").alias("purchase_order_id"))
        # A global aggregate is exactly one row.
        orders = orders.join(F.broadcast(first), "purchase_order_id", "left_semi")
    else:
        orders = orders.filter(F.col("purchase_order_id") == order_id)
    lines = unnest(orders, "lines_", ["product_id", "order_qty", "unit_price", "line_total"], ["purchase_order_id"])
    out = lines.join(_product_names(t), "product_id")
    return shape(
        out, "purchase_order_id bigint, product string, order_qty int, unit_price decimal(19,4), line_total decimal(19,4)"
    )


def product_units_purchased(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units bought per product name over all purchase lines, most first."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_name(t, {"units": ("sum", "order_qty")})
    return shape(out, "product string, units bigint").orderBy(desc("units"), asc("product"))


def product_avg_purchase_price(source: Source, data_dir: str | None = None) -> DataFrame:
    """Mean purchase unit price per product name, one vote per line, truncated to 4 places."""
    t = as_tables(source, data_dir)
    per_name = _line_totals_by_name(t, {"total": ("sum", "unit_price"), "n": ("count", "unit_price")})
    out = per_name.select("product", truncated_mean(F.col("total"), F.col("n")).alias("avg_price"))
    return shape(out, "product string, avg_price decimal(19,4)").orderBy(desc("avg_price"), asc("product"))


def product_purchase_value(source: Source, data_dir: str | None = None) -> DataFrame:
    """Purchase spend (exact sum of line_total) per product name, smallest first."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_name(t, {"purchase_value": ("sum", "line_total")})
    return shape(out, "product string, purchase_value decimal(29,4)").orderBy(asc("purchase_value"), asc("product"))


def product_receipts(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units accepted into stock and units rejected per product name, most stocked first."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_name(t, {"stocked": ("sum", "stocked_qty"), "rejected": ("sum", "rejected_qty")})
    return shape(out, "product string, stocked decimal(19,2), rejected decimal(19,2)").orderBy(
        desc("stocked"), asc("product")
    )


def delivery_efficiency(source: Source, data_dir: str | None = None) -> DataFrame:
    """Percentage of ordered units that reached stock per product name, worst first.

    ``stocked * 100 / ordered`` exactly, rounded half away from zero to 2 places;
    null when nothing (or nothing known) was ordered.
    """
    t = as_tables(source, data_dir)
    per_name = _line_totals_by_name(t, {"ordered": ("sum", "order_qty"), "stocked": ("sum", "stocked_qty")})
    out = per_name.withColumn("efficiency_pct", ratio2(F.col("stocked") * 100, F.col("ordered")))
    return shape(out, "product string, ordered bigint, stocked decimal(19,2), efficiency_pct decimal(38,2)").orderBy(
        asc("efficiency_pct"), asc("product")
    )


def product_purchase_frequency(source: Source, data_dir: str | None = None) -> DataFrame:
    """Number of purchase lines per product name (lines, not distinct orders), most first."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_name(t, {"lines": ("count", "*")})
    return shape(out, "product string, lines bigint").orderBy(desc("lines"), asc("product"))


def procurement_summary(source: Source, data_dir: str | None = None) -> DataFrame:
    """Ordered, stocked and rejected units with purchase value per product name, by value."""
    t = as_tables(source, data_dir)
    out = _line_totals_by_name(
        t,
        {
            "ordered": ("sum", "order_qty"),
            "stocked": ("sum", "stocked_qty"),
            "rejected": ("sum", "rejected_qty"),
            "purchase_value": ("sum", "line_total"),
        },
    )
    return shape(
        out, "product string, ordered bigint, stocked decimal(19,2), rejected decimal(19,2), purchase_value decimal(29,4)"
    ).orderBy(desc("purchase_value"), asc("product"))


def _lines_per_vendor_product(t: Tables, once: bool) -> DataFrame:
    """Purchase lines per (vendor id, product id); 1 per pair when ``once``."""
    lines = purchase_lines(t, ["product_id"], keep=["vendor_id"])
    count = F.lit(1).cast("bigint") if once else F.count(F.lit(1))
    return lines.groupBy("vendor_id", "product_id").agg(count.alias("lines"))


def _vendor_location_stock(t: Tables, once: bool) -> DataFrame:
    pairs = _lines_per_vendor_product(t, once)
    stock = t["product_inventory"].groupBy("product_id", F.col("location_name").alias("location")).agg(
        F.sum("quantity").alias("stock")
    )
    joined = pairs.join(_vendor_names(t), "vendor_id").join(_product_names(t), "product_id").join(stock, "product_id")
    out = joined.groupBy("vendor", "product", "location").agg(F.sum(F.col("lines") * F.col("stock")).alias("stock"))
    return shape(out, "vendor string, product string, location string, stock bigint")


def _vendor_stock_value(t: Tables, once: bool, keep: DataFrame | None) -> DataFrame:
    pairs = _lines_per_vendor_product(t, once)
    stock = t["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    products = _keep_names(_product_names(t, "standard_cost"), keep)
    joined = pairs.join(products, "product_id").join(_vendor_names(t), "vendor_id").join(stock, "product_id")
    repeated = F.col("lines") * F.col("stock")
    out = joined.groupBy("vendor", "product", "standard_cost").agg(
        F.sum(repeated).alias("stock"), F.sum(repeated * F.col("standard_cost")).alias("inventory_value")
    )
    return shape(
        out, "vendor string, product string, standard_cost decimal(19,4), stock bigint, inventory_value decimal(38,4)"
    )


def vendor_location_stock(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock per vendor, product and location name, repeated once per purchase line.

    By definition: three lines for a product with 10 and 5 units at two
    locations give 30 and 15.  Computed from line counts times stock, so the
    line-by-inventory expansion is never materialised.
    """
    t = as_tables(source, data_dir)
    return _vendor_location_stock(t, once=False).orderBy(asc("vendor"), asc("product"), asc("location"))


def vendor_location_stock_once(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock per vendor, product and location name, counted once per vendor id that bought the product.

    Stock still repeats across vendors, so it does not add up across vendors.
    """
    t = as_tables(source, data_dir)
    return _vendor_location_stock(t, once=True)


def vendor_stock_value(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock and its standard-cost value per vendor, product name and cost, repeated once per purchase line."""
    t = as_tables(source, data_dir)
    return _vendor_stock_value(t, once=False, keep=None).orderBy(desc("inventory_value"), asc("vendor"), asc("product"))


def vendor_stock_value_for_product(
    source: Source, data_dir: str | None = None, product: str | None = None, product_id: int | None = None
) -> DataFrame:
    """``vendor_stock_value`` for one product name, given as text or as the name of ``product_id``."""
    if product is None and product_id is None:
        raise ValueError("give a product name or a product id")
    t = as_tables(source, data_dir)
    return _vendor_stock_value(t, once=False, keep=named_product(t, product, product_id))


def vendor_stock_value_once(
    source: Source, data_dir: str | None = None, product: str | None = None, product_id: int | None = None
) -> DataFrame:
    """Stock and value per vendor and product, counted once per vendor id; optionally one product."""
    t = as_tables(source, data_dir)
    return _vendor_stock_value(t, once=True, keep=named_product(t, product, product_id))


VENDOR_CATALOG_SQL = f"""
WITH {CATALOGUE_ENTRIES_CTE}
SELECT c.name AS vendor, p.name AS product
FROM catalogue c JOIN product p ON c.product_id = p.product_id"""

VENDOR_PRODUCT_VOLUME_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT v.name AS vendor, p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS units,
       count(DISTINCT l.purchase_order_id) AS orders
FROM lines l
JOIN product p ON l.product_id = p.product_id
JOIN vendor v ON l.vendor_id = v.business_entity_id
GROUP BY v.name, p.name"""

PURCHASE_ORDER_LINES_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT l.purchase_order_id, p.name AS product, l.order_qty, l.unit_price, l.line_total
FROM lines l JOIN product p ON l.product_id = p.product_id
WHERE l.purchase_order_id = (SELECT min(purchase_order_id) FROM purchase_order)"""

PRODUCT_UNITS_PURCHASED_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name"""

PRODUCT_AVG_PURCHASE_PRICE_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT p.name AS product,
       CAST(CAST(CAST(sum(l.unit_price * 10000) AS HUGEINT) // nullif(count(l.unit_price), 0) AS DECIMAL(30,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(19,4)) AS avg_price
FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name"""

PRODUCT_PURCHASE_VALUE_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT p.name AS product, CAST(sum(l.line_total) AS DECIMAL(29,4)) AS purchase_value
FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name"""

PRODUCT_RECEIPTS_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT p.name AS product, CAST(sum(l.stocked_qty) AS DECIMAL(19,2)) AS stocked,
       CAST(sum(l.rejected_qty) AS DECIMAL(19,2)) AS rejected
FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name"""

DELIVERY_EFFICIENCY_SQL = f"""
WITH {PURCHASE_LINES_CTE},
totals AS (
  SELECT p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS ordered,
         CAST(sum(l.stocked_qty) AS DECIMAL(19,2)) AS stocked
  FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name)
SELECT product, ordered, stocked,
       CAST(CASE WHEN ordered IS NULL OR ordered = 0 THEN NULL
                 ELSE sign(stocked) * sign(ordered)
                      * ((CAST(abs(stocked) * 100 AS HUGEINT) * 200 + abs(ordered))
                         // (abs(ordered) * 2)) END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
         AS efficiency_pct
FROM totals"""

PRODUCT_PURCHASE_FREQUENCY_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT p.name AS product, count(*) AS lines
FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name"""

PROCUREMENT_SUMMARY_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS ordered,
       CAST(sum(l.stocked_qty) AS DECIMAL(19,2)) AS stocked,
       CAST(sum(l.rejected_qty) AS DECIMAL(19,2)) AS rejected,
       CAST(sum(l.line_total) AS DECIMAL(29,4)) AS purchase_value
FROM lines l JOIN product p ON l.product_id = p.product_id GROUP BY p.name"""

VENDOR_LOCATION_STOCK_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT v.name AS vendor, p.name AS product, i.location_name AS location, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM lines l
JOIN vendor v ON l.vendor_id = v.business_entity_id
JOIN product p ON l.product_id = p.product_id
JOIN product_inventory i ON i.product_id = p.product_id
GROUP BY v.name, p.name, i.location_name"""

VENDOR_LOCATION_STOCK_ONCE_SQL = f"""
WITH {PURCHASE_LINES_CTE},
pairs AS (SELECT DISTINCT vendor_id, product_id FROM lines)
SELECT v.name AS vendor, p.name AS product, i.location_name AS location, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM pairs l
JOIN vendor v ON l.vendor_id = v.business_entity_id
JOIN product p ON l.product_id = p.product_id
JOIN product_inventory i ON i.product_id = p.product_id
GROUP BY v.name, p.name, i.location_name"""

VENDOR_STOCK_VALUE_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT v.name AS vendor, p.name AS product, p.standard_cost, CAST(sum(i.quantity) AS BIGINT) AS stock,
       CAST(sum(i.quantity * p.standard_cost) AS DECIMAL(38,4)) AS inventory_value
FROM lines l
JOIN vendor v ON l.vendor_id = v.business_entity_id
JOIN product p ON l.product_id = p.product_id
JOIN product_inventory i ON i.product_id = p.product_id
GROUP BY v.name, p.name, p.standard_cost"""

VENDOR_STOCK_VALUE_FOR_PRODUCT_SQL = f"""
SELECT * FROM ({VENDOR_STOCK_VALUE_SQL}) s
WHERE s.product = (SELECT name FROM product WHERE product_id = 7)"""

VENDOR_STOCK_VALUE_ONCE_SQL = f"""
WITH {PURCHASE_LINES_CTE},
pairs AS (SELECT DISTINCT vendor_id, product_id FROM lines)
SELECT v.name AS vendor, p.name AS product, p.standard_cost, CAST(sum(i.quantity) AS BIGINT) AS stock,
       CAST(sum(i.quantity * p.standard_cost) AS DECIMAL(38,4)) AS inventory_value
FROM pairs l
JOIN vendor v ON l.vendor_id = v.business_entity_id
JOIN product p ON l.product_id = p.product_id
JOIN product_inventory i ON i.product_id = p.product_id
GROUP BY v.name, p.name, p.standard_cost"""
