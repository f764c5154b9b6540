"""Customer behaviour: scores by recency, frequency and spend, and products bought together in pairs or larger sets."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.operators.pairs import pairs_within
from erpwise.operators.spread import spread
from erpwise.plans.common import shape
from erpwise.session import checkpoint_dir
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def _fifths(rows: DataFrame, column: str, ranges: int = 200) -> Column:
    """The four values from which on at least 1/5, 2/5, 3/5 and 4/5 of all rows lie below, as an array.

    Distinct values are counted and cut into ranges of similar size; rows below a value are those of
    earlier ranges plus those before it in its own.  No task ranks more than one range, and the
    estimated borders only balance the work.
    """
    borders = rows.agg(F.percentile_approx(column, [k / ranges for k in range(1, ranges)])).scalar()
    values = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    values = values.withColumn("borders", borders)
    values = values.select("value", "count", F.size(F.filter("borders", lambda b: b < F.col("value"))).alias("range"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most one row per range
    starts = values.groupBy("range").agg(F.sum("count").alias("n")).select("range", F.sum("n").over(earlier).alias("start"))
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("count").over(within), F.lit(0))
    ranked = values.withColumn("below", below).join(starts, "range").withColumn("below", F.col("below") + F.coalesce("start", F.lit(0)))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return ranked.agg(F.array(*[F.min(F.when(F.col("below") * 5 >= total * k, F.col("value"))) for k in range(1, 5)])).scalar()


def customer_value_scores(source: Source, data_dir: str | None = None) -> DataFrame:
    """Scores from 1 to 5 of every ordering customer for its last order, number of orders and spend.

    A score is 1 plus the whole part of five times the share of customers with a lower value, so equal values
    share a score and 5 is best.  A missing value scores 1.
    """
    t = as_tables(source, data_dir)
    checkpoint_dir(t.spark)
    customers = t["sales_order_header"].groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("spend")
    ).checkpoint()

    def score(column: str) -> Column:
        fifths = _fifths(customers, column)
        return sum((F.when(F.col(column) >= fifths[k], 1).otherwise(0) for k in range(4)), F.lit(1))

    out = customers.select(
        "*", score("last_order").alias("recency_score"), score("orders").alias("frequency_score"), score("spend").alias("spend_score")
    )
    return shape(
        out,
        "customer_id bigint, last_order timestamp_ntz, orders bigint, spend decimal(29,4), "
        "recency_score int, frequency_score int, spend_score int",
    )


def _baskets(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Sales lines that belong to an order, and each order's products once."""
    lines = t["sales_order_detail"].select("sales_order_id", "product_id").filter("sales_order_id is not null")
    return lines, spread(lines.filter("product_id is not null"), t.rows("sales_order_detail"), "sales_order_id").distinct()


def products_bought_together(source: Source, data_dir: str | None = None) -> DataFrame:
    """Pairs of products that share an order, with the number of orders and the lift over chance.

    Lines are reduced to one row per order and product, and pairs are counted where they arise.  The pairs of a very
    long order are spread over many tasks.
    """
    t = as_tables(source, data_dir)
    lines, baskets = _baskets(t)
    pairs = pairs_within(baskets, "sales_order_id", "product_id", total=t.rows("sales_order_detail")).groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
    pairs = pairs.agg(F.count(F.lit(1)).alias("orders_together"))
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = lines.agg(F.count_distinct("sales_order_id")).scalar()
    out = pairs.join(per_product.toDF("product_a", "orders_a"), "product_a").join(per_product.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return shape(
        out.withColumn("lift", lift),
        "product_a bigint, product_b bigint, orders_together bigint, orders_a bigint, orders_b bigint, lift double",
    )


def frequent_baskets(source: Source, data_dir: str | None = None, min_share: float | Decimal = Decimal("0.01")) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all orders hold together, with the number of orders.

    Every part of a frequent set is frequent too.  The search therefore starts from frequent pairs and makes sets one
    product longer at a time, only by pairs that are frequent themselves and only in orders that hold them.  It ends when no
    longer set is frequent.
    """
    t = as_tables(source, data_dir)
    checkpoint_dir(t.spark)
    lines, baskets = _baskets(t)
    orders = lines.agg(F.count_distinct("sales_order_id")).first()[0]
    least = max(1, math.ceil(Decimal(str(min_share)) * orders))

    def frequent(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= least).checkpoint()

    common = baskets.join(frequent(baskets, "product_id"), "product_id", "left_semi")
    pairs = pairs_within(common, "sales_order_id", "product_id", total=t.rows("sales_order_detail"))
    found = frequent(pairs, "a", "b")
    pairs = pairs.join(found, ["a", "b"], "left_semi").checkpoint()
    levels = [found.select(F.array("a", "b").alias("products"), "orders")]
    held = pairs.select("sales_order_id", F.array("a", "b").alias("products"), F.col("b").alias("a"))
    while True:
        longer = held.join(pairs, ["sales_order_id", "a"]).select("sales_order_id", F.array_append("products", F.col("b")).alias("products"), F.col("b").alias("a"))
        found = frequent(longer, "products")
        if found.isEmpty():
            break
        levels.append(found)
        held = longer.join(found, "products", "left_semi").checkpoint()
    out = reduce(DataFrame.unionAll, levels)
    return shape(out.withColumn("size", F.size("products")), "products array<bigint>, size int, orders bigint")


CUSTOMER_VALUE_SCORES_SQL = """
WITH customers AS (
  SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, sum(total_due) AS spend
  FROM sales_order_header GROUP BY customer_id)
SELECT customer_id, last_order, orders, CAST(spend AS DECIMAL(29,4)) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM customers"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail WHERE sales_order_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM sales_order_detail)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b"""


FREQUENT_BASKETS_SQL = """
WITH RECURSIVE least AS (SELECT count(DISTINCT sales_order_id) AS orders FROM sales_order_detail),
common AS (
  SELECT product_id, list(DISTINCT sales_order_id) AS held FROM sales_order_detail
  WHERE sales_order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY product_id HAVING 100 * count(DISTINCT sales_order_id) >= (SELECT orders FROM least)),
sets AS (
  SELECT [product_id] AS products, product_id AS last_one, held FROM common
  UNION ALL
  SELECT * FROM (
    SELECT list_append(products, c.product_id), c.product_id, list_intersect(s.held, c.held) AS both_hold
    FROM sets s JOIN common c ON c.product_id > last_one)
  WHERE 100 * len(both_hold) >= (SELECT orders FROM least))
SELECT products, CAST(len(products) AS INTEGER) AS size, len(held) AS orders FROM sets WHERE len(products) > 1"""
