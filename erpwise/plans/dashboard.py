"""Aggregate tables behind the management dashboard.

Six dashboard pages - summary, deliveries, warehouse, production, sales and
promotions - each read from one of these tables.  Missing counts and sums are
0 and results are unordered.  Single-row figures are combined by a union and a
global aggregate rather than by joining one-row frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.functions.measures import int_mean, ratio2
from erpwise.operators.dedup import order_lines, sales_lines, stock_movements
from erpwise.operators.nested import unnest
from erpwise.operators.spread import spread
from erpwise.plans.common import shape
from erpwise.plans.promotions import offers
from erpwise.plans.shared_sql import SALES_LINES_CTE, STOCK_MOVEMENTS_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def _stack(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Union frames that each fill some of ``columns`` (the rest null)."""
    filled = []
    for part in parts:
        filled.append(part.select(*[F.col(c) if c in part.columns else F.lit(None).alias(c) for c in columns]))
    out = filled[0]
    for part in filled[1:]:
        out = out.unionByName(part)
    return out


def kpi_summary(source: Source, data_dir: str | None = None) -> DataFrame:
    """Headline figures in one row: revenue, orders, ordering customers, purchase spend,
    stock value and units produced.  One row even on empty tables; missing sums are 0."""
    t = as_tables(source, data_dir)
    sales = t["sales_order_header"].agg(
        F.sum("total_due").cast("decimal(29,4)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    purchases = t["purchase_order"].agg(F.sum("total_due").cast("decimal(29,4)").alias("purchase_spend"))
    stock = t["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    valued = stock.join(t["product"].select("product_id", "standard_cost"), "product_id")
    inventory = valued.agg(F.sum(F.col("stock") * F.col("standard_cost")).cast("decimal(38,4)").alias("inventory_value"))
    production = t["work_order"].agg(F.sum("stocked_qty").alias("produced"))
    columns = ["revenue", "orders", "customers", "purchase_spend", "inventory_value", "produced"]
    stacked = _stack([sales, purchases, inventory, production], columns)
    out = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in columns])
    return shape(
        out,
        "revenue decimal(29,4), orders bigint, customers bigint, purchase_spend decimal(29,4), "
        "inventory_value decimal(38,4), produced bigint",
    )


def monthly_sales_and_production(source: Source, data_dir: str | None = None) -> DataFrame:
    """Sales revenue and units produced per calendar month, side by side.

    A month appears when it has an order or a finished work order (by end date).
    """
    t = as_tables(source, data_dir)
    order_date = F.col("order_date")
    sales = t["sales_order_header"].groupBy(F.year(order_date).alias("year"), F.month(order_date).alias("month")).agg(
        F.sum("total_due").alias("revenue")
    )
    end = F.col("end_date")
    made = t["work_order"].filter(end.isNotNull()).groupBy(F.year(end).alias("year"), F.month(end).alias("month")).agg(
        F.sum("stocked_qty").alias("produced")
    )
    stacked = _stack([sales, made], ["year", "month", "revenue", "produced"])
    out = stacked.groupBy("year", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.coalesce(F.sum("produced"), F.lit(0)).alias("produced")
    )
    return shape(out, "year int, month int, revenue decimal(29,4), produced bigint")


def _catalogue_lead_time() -> Column:
    """Mean lead time over a vendor row's catalogue list, truncated; the list needs no explode and no shuffle."""
    lead = F.filter(F.col("products_average_lead_time"), lambda x: x.isNotNull())
    lead_sum = F.aggregate(lead, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return int_mean(lead_sum, F.coalesce(F.size(lead), F.lit(0)))


def vendor_scorecard(source: Source, data_dir: str | None = None) -> DataFrame:
    """Orders, spend and mean catalogue lead time for every vendor, with or without orders."""
    t = as_tables(source, data_dir)
    per_vendor = t["purchase_order"].groupBy(F.col("vendor_id").alias("business_entity_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("spend")
    )
    vendors = t["vendor"].select(
        "business_entity_id",
        F.col("name").alias("vendor"),
        _catalogue_lead_time().alias("avg_lead_time"),
    )
    out = vendors.join(per_vendor, "business_entity_id", "left").select(
        F.col("business_entity_id").alias("vendor_id"),
        "vendor",
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("spend"), F.lit(0)).alias("spend"),
        "avg_lead_time",
    )
    return shape(out, "vendor_id bigint, vendor string, orders bigint, spend decimal(29,4), avg_lead_time bigint")


def location_stock_value(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock level, value at standard cost and product spread per location name."""
    t = as_tables(source, data_dir)
    inv = t["product_inventory"].select("product_id", F.col("location_name").alias("location"), "quantity")
    joined = inv.join(t["product"].select("product_id", "standard_cost"), "product_id")
    out = joined.groupBy("location").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("stock"),
        F.sum(F.col("quantity") * F.col("standard_cost")).alias("inventory_value"),
    )
    return shape(out, "location string, products bigint, stock bigint, inventory_value decimal(38,4)")


def production_performance(source: Source, data_dir: str | None = None) -> DataFrame:
    """Work-order volume, output, scrap rate and late rate per product name.

    An order is late when it finished after its due date; open orders are not late.
    """
    t = as_tables(source, data_dir)
    late = F.col("end_date") > F.col("due_date")
    per_id = t["work_order"].groupBy("product_id").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("order_qty").alias("ordered"),
        F.sum("stocked_qty").alias("produced"),
        F.sum("scrapped_qty").alias("scrapped"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )
    names = t["product"].select("product_id", F.col("name").alias("product"))
    measures = ["work_orders", "ordered", "produced", "scrapped", "late"]
    per_name = per_id.join(names, "product_id").groupBy("product").agg(*[F.sum(m).alias(m) for m in measures])
    out = per_name.select(
        "product",
        "work_orders",
        "ordered",
        "produced",
        "scrapped",
        ratio2(F.col("scrapped") * 100, F.col("ordered")).alias("scrap_pct"),
        ratio2(F.col("late") * 100, F.col("work_orders")).alias("late_pct"),
    )
    return shape(
        out,
        "product string, work_orders bigint, ordered bigint, produced bigint, scrapped bigint, "
        "scrap_pct decimal(38,2), late_pct decimal(38,2)",
    )


def customer_category_sales(source: Source, data_dir: str | None = None) -> DataFrame:
    """Sales per customer and product category: distinct products, units and revenue."""
    t = as_tables(source, data_dir)
    lines = order_lines(t, "product_id", "order_qty", "line_total")
    per_order = lines.groupBy("sales_order_id", "product_id").agg(
        F.sum("order_qty").alias("sold"), F.sum("line_total").alias("revenue")
    )
    orders = t["sales_order_header"].select("sales_order_id", "customer_id")
    bought = spread(per_order.join(orders, "sales_order_id").drop("sales_order_id"), t.rows("sales_order_detail"), "customer_id", "product_id")
    per_customer = bought.groupBy("customer_id", "product_id").agg(F.sum("sold").alias("sold"), F.sum("revenue").alias("revenue"))
    products = t["product"].filter(F.col("product_subcategory_id").isNotNull()).select(
        "product_id", F.col("category_name").alias("category")
    )
    out = per_customer.join(products, "product_id").groupBy("customer_id", "category").agg(
        F.count_distinct("product_id").alias("products"), F.sum("sold").alias("sold"), F.sum("revenue").alias("revenue")
    )
    return shape(out, "customer_id bigint, category string, products bigint, sold bigint, revenue decimal(35,6)")


def offer_effectiveness(source: Source, data_dir: str | None = None) -> DataFrame:
    """Uptake, units, revenue, discount given and share of lines for every offer, used or not.

    The share's divisor is the total over the per-offer rows, one row per offer
    of the fixed offer list, so the window over all of them stays tiny.
    """
    t = as_tables(source, data_dir)
    lines = sales_lines(t, "special_offer_id", "order_qty", "unit_price", "line_total")
    given = F.col("order_qty") * F.col("unit_price") - F.col("line_total")
    per_id = lines.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("sold"),
        F.sum("line_total").alias("revenue"),
        F.sum(given).alias("discount_value"),
    )
    joined = offers(t).join(per_id, "special_offer_id", "left").select(
        "special_offer_id",
        "offer",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.col("sold"), F.lit(0)).alias("sold"),
        F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.col("discount_value"), F.lit(0)).alias("discount_value"),
    )
    everything = Window.partitionBy()
    out = joined.withColumn("line_share_pct", ratio2(F.col("lines") * 100, F.sum("lines").over(everything)))
    return shape(
        out,
        "special_offer_id bigint, offer string, lines bigint, sold bigint, revenue decimal(35,6), "
        "discount_value decimal(38,6), line_share_pct decimal(38,2)",
    )


def inventory_movements(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock transactions per product name, calendar month and transaction type: count and quantity.

    Each transaction id counts once; late arrivals count in the month of their date.
    """
    t = as_tables(source, data_dir)
    moves = stock_movements(t, "product_id", "transaction_date", "transaction_type", "quantity")
    date = F.col("transaction_date")
    per_id = moves.groupBy(
        "product_id", F.year(date).alias("year"), F.month(date).alias("month"), "transaction_type"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("quantity"))
    names = t["product"].select("product_id", F.col("name").alias("product"))
    out = per_id.join(names, "product_id").groupBy("product", "year", "month", "transaction_type").agg(
        F.sum("transactions").alias("transactions"), F.sum("quantity").alias("quantity")
    )
    return shape(
        out, "product string, year int, month int, transaction_type string, transactions bigint, quantity bigint"
    )


def monthly_purchase_spend(source: Source, data_dir: str | None = None) -> DataFrame:
    """Purchase orders and spend per calendar month of the order date; months without orders are absent."""
    t = as_tables(source, data_dir)
    date = F.col("order_date")
    out = t["purchase_order"].groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("spend")
    )
    return shape(out, "year int, month int, orders bigint, spend decimal(29,4)")


def vendor_delivery_time(source: Source, data_dir: str | None = None) -> DataFrame:
    """Days from order to shipment per vendor, beside the mean lead time that its catalogue states."""
    t = as_tables(source, data_dir)
    days = F.datediff(F.col("ship_date").cast("date"), F.col("order_date").cast("date"))
    per_vendor = t["purchase_order"].filter("ship_date is not null").groupBy(F.col("vendor_id").alias("business_entity_id")).agg(
        F.count(F.lit(1)).alias("shipped"), F.sum(days).alias("days"), F.count(days).alias("dated")
    )
    vendors = t["vendor"].select("business_entity_id", F.col("name").alias("vendor"), _catalogue_lead_time().alias("avg_lead_time"))
    out = vendors.join(per_vendor, "business_entity_id", "left").select(
        F.col("business_entity_id").alias("vendor_id"),
        "vendor",
        F.coalesce("shipped", F.lit(0)).alias("shipped_orders"),
        ratio2(F.col("days"), F.col("dated")).alias("avg_days"),
        "avg_lead_time",
    )
    return shape(out, "vendor_id bigint, vendor string, shipped_orders bigint, avg_days decimal(38,2), avg_lead_time bigint")


def work_location_performance(source: Source, data_dir: str | None = None) -> DataFrame:
    """Planned against actual cost and days of production operations per work location, and hours worked.

    Costs and days count only operations that have both sides, so unfinished work distorts neither.
    """
    t = as_tables(source, data_dir)
    dates = [f"{kind}_{end}_date" for kind in ("scheduled", "actual") for end in ("start", "end")]
    fields = ["location_id", "actual_resource_hrs", "planned_cost", "actual_cost", *dates]
    operations = unnest(t["work_order"], "routing_", fields, []).filter("location_id is not null")
    costed = F.col("planned_cost").isNotNull() & F.col("actual_cost").isNotNull()
    planned, actual = (F.datediff(F.col(end).cast("date"), F.col(start).cast("date")) for start, end in (dates[:2], dates[2:]))
    done = planned.isNotNull() & actual.isNotNull()

    def total(value: Column, counts: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if counts is None else F.when(counts, value)), F.lit(0))

    per_location = operations.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("operations"),
        total(F.col("actual_resource_hrs")).alias("hours"),
        total(F.col("planned_cost"), costed).alias("planned_cost"),
        total(F.col("actual_cost"), costed).alias("actual_cost"),
        total(planned, done).alias("planned_days"),
        total(actual, done).alias("actual_days"),
    )
    names = t["product_inventory"].groupBy("location_id").agg(F.min("location_name").alias("location"))
    return shape(
        per_location.join(names, "location_id", "left"),
        "location_id bigint, location string, operations bigint, hours decimal(38,4), planned_cost decimal(38,4), "
        "actual_cost decimal(38,4), planned_days bigint, actual_days bigint",
    )


KPI_SUMMARY_SQL = """
SELECT
  CAST(coalesce((SELECT sum(total_due) FROM sales_order_header), 0) AS DECIMAL(29,4)) AS revenue,
  (SELECT count(*) FROM sales_order_header) AS orders,
  (SELECT count(DISTINCT customer_id) FROM sales_order_header) AS customers,
  CAST(coalesce((SELECT sum(total_due) FROM purchase_order), 0) AS DECIMAL(29,4)) AS purchase_spend,
  CAST(coalesce((SELECT sum(i.quantity * p.standard_cost)
                 FROM product_inventory i JOIN product p ON i.product_id = p.product_id), 0) AS DECIMAL(38,4))
    AS inventory_value,
  CAST(coalesce((SELECT sum(stocked_qty) FROM work_order), 0) AS BIGINT) AS produced"""

MONTHLY_SALES_AND_PRODUCTION_SQL = """
WITH s AS (SELECT year(order_date) AS y, month(order_date) AS m, sum(total_due) AS revenue
           FROM sales_order_header GROUP BY 1, 2),
     w AS (SELECT year(end_date) AS y, month(end_date) AS m, sum(stocked_qty) AS produced
           FROM work_order WHERE end_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(coalesce(s.y, w.y) AS INTEGER) AS year, CAST(coalesce(s.m, w.m) AS INTEGER) AS month,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(29,4)) AS revenue, CAST(coalesce(w.produced, 0) AS BIGINT) AS produced
FROM s FULL OUTER JOIN w ON s.y = w.y AND s.m = w.m"""

VENDOR_SCORECARD_SQL = """
WITH o AS (SELECT vendor_id, count(*) AS orders, sum(total_due) AS spend FROM purchase_order GROUP BY vendor_id),
     entries AS (SELECT business_entity_id, UNNEST(products_product_id) AS product_id,
                        UNNEST(products_average_lead_time) AS lead FROM vendor),
     lt AS (SELECT business_entity_id, sum(lead) // nullif(count(lead), 0) AS avg_lead_time
            FROM entries GROUP BY business_entity_id)
SELECT v.business_entity_id AS vendor_id, v.name AS vendor, coalesce(o.orders, 0) AS orders,
       CAST(coalesce(o.spend, 0) AS DECIMAL(29,4)) AS spend, CAST(lt.avg_lead_time AS BIGINT) AS avg_lead_time
FROM vendor v LEFT JOIN o ON o.vendor_id = v.business_entity_id
LEFT JOIN lt ON lt.business_entity_id = v.business_entity_id"""

LOCATION_STOCK_VALUE_SQL = """
SELECT i.location_name AS location, count(DISTINCT i.product_id) AS products,
       CAST(sum(i.quantity) AS BIGINT) AS stock,
       CAST(sum(i.quantity * p.standard_cost) AS DECIMAL(38,4)) AS inventory_value
FROM product_inventory i JOIN product p ON i.product_id = p.product_id
GROUP BY i.location_name"""

PRODUCTION_PERFORMANCE_SQL = """
WITH w AS (
  SELECT p.name AS product, count(*) AS work_orders, CAST(sum(w.order_qty) AS BIGINT) AS ordered,
         CAST(sum(w.stocked_qty) AS BIGINT) AS produced, CAST(sum(w.scrapped_qty) AS BIGINT) AS scrapped,
         count(*) FILTER (WHERE w.end_date > w.due_date) AS late
  FROM work_order w JOIN product p ON w.product_id = p.product_id
  GROUP BY p.name)
SELECT product, work_orders, ordered, produced, scrapped,
       CAST(CASE WHEN ordered IS NULL OR ordered = 0 THEN NULL
                 ELSE sign(scrapped) * sign(ordered)
                      * ((CAST(abs(scrapped) AS HUGEINT) * 20000 + abs(ordered)) // (abs(ordered) * 2)) END
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS scrap_pct,
       CAST(CASE WHEN work_orders = 0 THEN NULL
                 ELSE (CAST(late AS HUGEINT) * 20000 + work_orders) // (work_orders * 2) END
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS late_pct
FROM w"""

CUSTOMER_CATEGORY_SALES_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT h.customer_id, p.category_name AS category, count(DISTINCT s.product_id) AS products,
       CAST(sum(s.order_qty) AS BIGINT) AS sold, CAST(sum(s.line_total) AS DECIMAL(35,6)) AS revenue
FROM sales_order_header h
JOIN sales_lines s ON s.sales_order_id = h.sales_order_id
JOIN product p ON s.product_id = p.product_id
WHERE p.product_subcategory_id IS NOT NULL
GROUP BY h.customer_id, p.category_name"""

OFFER_EFFECTIVENESS_SQL = f"""
WITH {SALES_LINES_CTE},
per AS (SELECT s.special_offer_id, count(*) AS lines, sum(s.order_qty) AS sold, sum(s.line_total) AS revenue,
               sum(s.order_qty * s.unit_price - s.line_total) AS discount_value
        FROM sales_lines s JOIN special_offer o ON s.special_offer_id = o.special_offer_id
        GROUP BY s.special_offer_id),
total AS (SELECT coalesce(sum(lines), 0) AS n FROM per)
SELECT o.special_offer_id, o.description AS offer, coalesce(per.lines, 0) AS lines,
       CAST(coalesce(per.sold, 0) AS BIGINT) AS sold, CAST(coalesce(per.revenue, 0) AS DECIMAL(35,6)) AS revenue,
       CAST(coalesce(per.discount_value, 0) AS DECIMAL(38,6)) AS discount_value,
       CAST(CASE WHEN total.n = 0 THEN NULL
                 ELSE (CAST(coalesce(per.lines, 0) AS HUGEINT) * 20000 + total.n) // (total.n * 2) END
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS line_share_pct
FROM special_offer o LEFT JOIN per ON per.special_offer_id = o.special_offer_id CROSS JOIN total"""

INVENTORY_MOVEMENTS_SQL = f"""
WITH {STOCK_MOVEMENTS_CTE}
SELECT p.name AS product, CAST(year(m.transaction_date) AS INTEGER) AS year,
       CAST(month(m.transaction_date) AS INTEGER) AS month, m.transaction_type,
       count(DISTINCT m.transaction_id) AS transactions, CAST(sum(m.quantity) AS BIGINT) AS quantity
FROM movements m JOIN product p ON m.product_id = p.product_id
GROUP BY p.name, year(m.transaction_date), month(m.transaction_date), m.transaction_type"""

MONTHLY_PURCHASE_SPEND_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders, CAST(sum(total_due) AS DECIMAL(29,4)) AS spend
FROM purchase_order GROUP BY 1, 2"""

VENDOR_DELIVERY_TIME_SQL = """
WITH shipped AS (
  SELECT vendor_id, count(*) AS n, avg(CAST(ship_date AS DATE) - CAST(order_date AS DATE)) AS days
  FROM purchase_order WHERE ship_date IS NOT NULL GROUP BY vendor_id)
SELECT v.business_entity_id AS vendor_id, v.name AS vendor, coalesce(s.n, 0) AS shipped_orders,
       CAST(round(s.days, 2) AS DECIMAL(38,2)) AS avg_days,
       CAST(trunc(list_avg(v.products_average_lead_time)) AS BIGINT) AS avg_lead_time
FROM vendor v LEFT JOIN shipped s ON s.vendor_id = v.business_entity_id"""

WORK_LOCATION_PERFORMANCE_SQL = """
WITH operations AS (
  SELECT unnest(routing_location_id) AS location_id, unnest(routing_actual_resource_hrs) AS hours,
         unnest(routing_planned_cost) AS planned_cost, unnest(routing_actual_cost) AS actual_cost,
         unnest(routing_scheduled_start_date) AS s0, unnest(routing_scheduled_end_date) AS s1,
         unnest(routing_actual_start_date) AS a0, unnest(routing_actual_end_date) AS a1
  FROM work_order)
SELECT location_id, (SELECT min(location_name) FROM product_inventory i WHERE i.location_id = o.location_id) AS location,
       count(*) AS operations, CAST(coalesce(sum(hours), 0) AS DECIMAL(38,4)) AS hours,
       CAST(coalesce(sum(planned_cost) FILTER (WHERE actual_cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS planned_cost,
       CAST(coalesce(sum(actual_cost) FILTER (WHERE planned_cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS actual_cost,
       CAST(coalesce(sum(planned_days) FILTER (WHERE actual_days IS NOT NULL), 0) AS BIGINT) AS planned_days,
       CAST(coalesce(sum(actual_days) FILTER (WHERE planned_days IS NOT NULL), 0) AS BIGINT) AS actual_days
FROM (SELECT *, date_diff('day', s0, s1) AS planned_days, date_diff('day', a0, a1) AS actual_days FROM operations) o
WHERE location_id IS NOT NULL GROUP BY location_id"""
