"""Distinct customers per category, territory and month, from stored summaries.

Distinct counts can't be added up: a customer of two months is still one.  The job therefore stores a sketch of the customers
per combination.  Sketches can be merged in any order and any number of times, so later months are added without reading
earlier sales again, and every subtotal comes from the summaries alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.plans.common import shape
from erpwise.sources.loader import default_output_dir
from erpwise.sources.tables import Tables, as_tables
from erpwise.sources.versions import new_version

#: Sketches of 2^14 cells are off by 0.8 % as a rule; those of some hundred customers are exact.
SKETCH_BITS = 14
GROUPS = ("category", "territory_id", "month")
SUMMARY = "category string, territory_id int, month date, customers binary"


def add_customer_months(
    source: Tables | SparkSession, data_dir: str | None = None, *, out_dir: str, since: date | None = None, until: date | None = None
) -> None:
    """Add the summaries of orders from ``since`` to before ``until`` to those in ``out_dir``.

    Adding orders again changes nothing, so a run that broke off can be repeated and late orders can be added.  Orders without a
    date are added by runs without ``since``.
    """
    t = as_tables(source, data_dir)
    orders = t["sales_order_header"].select("sales_order_id", "customer_id", "territory_id", "order_date")
    if since is not None:
        orders = orders.filter(F.col("order_date") >= F.lit(since))
    if until is not None:
        before = F.col("order_date") < F.lit(until)
        orders = orders.filter(before if since is not None else before | F.col("order_date").isNull())
    categories = t["product"].select("product_id", F.col("category_name").alias("category"))
    sold = t["sales_order_detail"].select("sales_order_id", "product_id").join(orders, "sales_order_id").join(categories, "product_id", "left")
    month = F.trunc("order_date", "month").alias("month")
    summary = sold.groupBy("category", "territory_id", month).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    summary.write.mode("append").parquet(out_dir)


def customer_reach(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct customers per combination of category, territory and month in ``out_dir``, with all subtotals."""
    groups = spark.read.schema(SUMMARY).parquet(out_dir).cube(*GROUPS)
    counted = groups.agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        *(F.grouping(c).alias(f"all_{c}") for c in GROUPS),
    )
    flags = {"all_categories": "all_category", "all_territories": "all_territory_id", "all_months": "all_month"}
    return shape(
        counted.withColumnsRenamed({old: new for new, old in flags.items()}),
        "all_categories boolean, category string, all_territories boolean, territory_id int, all_months boolean, month date, customers bigint",
    )


def customer_reach_cube(source: Tables | SparkSession, data_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Summarise all sales into ``out_dir``, by default a new folder in the warehouse, and count the customers from it.

    A row whose ``all_`` column is true covers every value of the column beside it, which is then null.  Counts are
    within 5 % of the true number.
    """
    t = as_tables(source, data_dir)
    out_dir = out_dir or new_version(default_output_dir(t.spark, "erpwise_customer_reach"))
    add_customer_months(t, out_dir=out_dir)
    return customer_reach(t.spark, out_dir)


CUSTOMER_REACH_CUBE_SQL = """
SELECT grouping(category) = 1 AS all_categories, category, grouping(territory_id) = 1 AS all_territories, territory_id,
       grouping(month) = 1 AS all_months, month, count(DISTINCT customer_id) AS customers
FROM (
  SELECT p.category_name AS category, h.territory_id, CAST(date_trunc('month', h.order_date) AS DATE) AS month, h.customer_id
  FROM sales_order_detail l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id LEFT JOIN product p ON p.product_id = l.product_id)
GROUP BY CUBE (category, territory_id, month)"""
