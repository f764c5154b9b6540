"""Planning jobs: what to make, what to buy and what will sell."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.operators.dedup import order_lines
from erpwise.operators.graph import MAX_LEVELS, WHOLE, CycleError, current_edges, decimals, or_fail
from erpwise.operators.nested import purchase_lines, vendor_catalogue
from erpwise.plans.common import shape
from erpwise.session import checkpoint_dir
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession
IN_PROCESS = 1
#: Purchase orders that are pending or approved, so their goods are still to come.
EXPECTED = (1, 2)


def _stock(t: Tables) -> DataFrame:
    return t["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))


def _lowest_levels(demanded: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Everything that ``demanded`` products (product_id) need, each with its longest distance from one of them."""
    reached, depth = demanded.select("product_id", F.lit(0).alias("level")), 0
    frontier = reached
    while True:
        needed = edges.join(frontier, edges["assembly_id"] == frontier["product_id"], "left_semi")
        frontier = needed.select(F.col("component_id").alias("product_id")).distinct().checkpoint()
        if frontier.isEmpty():
            return reached.groupBy("product_id").agg(F.max("level").alias("level")), depth
        depth += 1
        if depth > MAX_LEVELS:
            raise CycleError(f"the bill of materials has a cycle or more than {MAX_LEVELS} levels")
        reached = reached.unionByName(frontier.select("product_id", F.lit(depth).alias("level")))


def material_requirements_plan(source: Source, data_dir: str | None = None) -> DataFrame:
    """What must be made or bought for sales orders in process, through all levels of the current BOM.

    A product's gross need is what orders ask for plus what the net needs of its assemblies take; its net
    need is what stock does not cover.  Products are netted level by level, each after all assemblies that
    use it, so stock serves the whole need once.  Quantities at level k are whole numbers in units of
    100^-k and therefore exact.  Fails on a cycle below a demanded product.
    """
    t = as_tables(source, data_dir)
    checkpoint_dir(t.spark)
    orders = t["sales_order_header"].filter(F.col("status") == IN_PROCESS).select("sales_order_id")
    lines = order_lines(t, "product_id", "order_qty").join(orders, "sales_order_id", "left_semi")
    demand = lines.filter("product_id is not null").groupBy("product_id").agg(F.sum("order_qty").alias("demand")).filter("demand > 0")
    demand = demand.checkpoint()
    edges = current_edges(t["bill_of_materials"]).filter("qty is not null and component_id is not null")
    edges = edges.select("assembly_id", "component_id", (F.col("qty") * 100).cast(WHOLE).alias("qty")).checkpoint()
    levels, depth = _lowest_levels(demand, edges)

    plan = levels.join(demand, "product_id", "left").join(_stock(t), "product_id", "left").fillna(0, ["demand", "stock"])
    plan = plan.withColumn("gross", F.col("demand").cast(WHOLE)).checkpoint()
    netted = []
    for level in range(depth + 1):
        in_stock = or_fail((F.col("stock") * F.lit(Decimal(100) ** level)).cast(WHOLE))
        now = plan.filter(F.col("level") == level).withColumn("net", F.greatest(F.col("gross") - in_stock, F.lit(0)).cast(WHOLE))
        netted.append(
            now.select(
                "product_id", "demand", "stock", decimals(F.col("gross"), 2 * level).alias("gross_qty"),
                decimals(F.col("net"), 2 * level).alias("net_qty"), (F.col("gross") > 0).alias("needed"),
            )
        )
        if level == depth:
            break
        taken = (
            now.filter("net > 0")
            .join(edges, now["product_id"] == edges["assembly_id"])
            .groupBy(F.col("component_id").alias("product_id"))
            .agg(or_fail(F.sum(or_fail((F.col("net") * F.col("qty")).cast(WHOLE))).cast(WHOLE)).alias("taken"))
        )
        gross = (F.col("gross") * 100 + F.coalesce("taken", F.lit(0))).cast(WHOLE)
        plan = plan.filter(F.col("level") > level).join(taken, "product_id", "left")
        plan = plan.withColumn("gross", or_fail(gross)).drop("taken").checkpoint()
    every = netted[0]
    for part in netted[1:]:
        every = every.unionByName(part)
    flags = t["product"].groupBy("product_id").agg(F.max("make_flag").alias("make_flag"))
    return shape(
        every.filter("needed").join(flags, "product_id", "left"),
        "product_id bigint, make_flag boolean, demand bigint, gross_qty decimal(38,6), stock bigint, net_qty decimal(38,6)",
    )


def replenishment_proposal(source: Source, data_dir: str | None = None) -> DataFrame:
    """Purchase orders to place for bought products below their reorder point.

    Available is stock plus what open purchase orders still owe.  The order fills up to the larger of reorder
    point and safety stock, but not below the vendor's smallest order.  The cheapest active vendor
    wins, then the faster one, then the one with the smaller id; without an offer the vendor is null.
    """
    t = as_tables(source, data_dir)
    zero = F.lit(0)
    owed = F.greatest(F.coalesce("order_qty", zero) - F.coalesce("received_qty", zero), zero)
    lines = purchase_lines(t, ["product_id", "order_qty", "received_qty"], keep=["status"]).filter(F.col("status").isin(*EXPECTED))
    coming = lines.groupBy("product_id").agg(F.sum(owed).alias("coming"))
    offer = F.struct(
        F.col("standard_price").alias("price"),
        F.col("average_lead_time").isNull().alias("no_lead_time"),
        F.col("average_lead_time").alias("lead_time"),
        F.col("business_entity_id").alias("vendor_id"),
        F.coalesce("min_order_qty", zero).alias("least"),
    )
    entries = vendor_catalogue(
        t, ["product_id", "standard_price", "average_lead_time", "min_order_qty"], keep=["business_entity_id", "active_flag"]
    )
    best = entries.filter("active_flag and standard_price is not null").groupBy("product_id").agg(F.min(offer).alias("best"))
    bought = t["product"].filter("not make_flag and discontinued_date is null")
    available = F.coalesce("stock", zero) + F.coalesce("coming", zero)
    out = (
        bought.select("product_id", "reorder_point", "safety_stock_level")
        .join(_stock(t), "product_id", "left")
        .join(coming, "product_id", "left")
        .withColumn("available", available)
        .filter(F.col("available") < F.col("reorder_point"))
        .withColumn("needed", F.ceil(F.greatest("reorder_point", "safety_stock_level") - F.col("available")).cast("bigint"))
        .join(best, "product_id", "left")
        .select(
            "product_id", "available", "needed", "best.vendor_id", F.col("best.price").alias("unit_price"),
            F.greatest("needed", "best.least").alias("order_qty"),
        )
    )
    return shape(
        out, "product_id bigint, available decimal(38,2), needed bigint, vendor_id bigint, unit_price decimal(19,4), order_qty bigint"
    )


def product_demand_forecast(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per product and month: the last three known months and the next three, each with a forecast.

    A product is expected to keep its share of the last twelve months' units, and all products together the
    monthly level of the last three; the year steadies the share, and the quarter follows growth.  Known months
    are forecast without them, so that the forecast can be judged by what really sold.  Products first sold
    in those months are left out.  Sales lines are read once and summed per product.
    """
    t = as_tables(source, data_dir)
    checkpoint_dir(t.spark)

    def number(date: str) -> Column:
        return F.year(date) * 12 + F.month(date) - 1

    orders = t["sales_order_header"].filter("order_date is not null").select("sales_order_id", number("order_date").alias("at"))
    last = orders.agg(F.max("at")).scalar()
    sold = order_lines(t, "product_id", "order_qty").join(orders, "sales_order_id").filter("product_id is not null")
    sold = sold.withColumn("ago", last - F.col("at"))

    def units(first: int, until: int) -> Column:
        """Units from ``first`` months before the last one to ``until`` months before it."""
        return F.coalesce(F.sum(F.when(F.col("ago").between(until, first), F.col("order_qty"))), F.lit(0))

    per_product = sold.groupBy("product_id").agg(
        F.max("ago").alias("first"),
        units(14, 3).alias("year_before"),
        units(5, 3).alias("quarter_before"),
        units(11, 0).alias("year_now"),
        units(2, 0).alias("quarter_now"),
        *[units(k, k).alias(f"actual{k}") for k in (2, 1, 0)],
    ).checkpoint()

    def forecast(when: str) -> Column:
        level = per_product.agg(F.try_divide(F.sum(f"quarter_{when}") / 3, F.sum(f"year_{when}"))).scalar()
        return F.greatest(F.col(f"year_{when}") * F.coalesce(level, F.lit(0.0)), F.lit(0.0))

    known = [F.struct(F.lit(-k).alias("ahead"), F.col(f"actual{k}").alias("actual"), F.col("before").alias("forecast")) for k in (2, 1, 0)]
    unknown = F.lit(None).cast("bigint")
    coming = [F.struct(F.lit(k).alias("ahead"), unknown.alias("actual"), F.col("now").alias("forecast")) for k in (1, 2, 3)]
    month = F.add_months(F.make_date(F.floor(last / 12).cast("int"), (last % 12 + 1).cast("int"), F.lit(1)), F.col("ahead"))
    older = per_product.filter(F.col("first") >= 3).withColumns({"before": forecast("before"), "now": forecast("now")})
    out = older.select("product_id", F.inline(F.array(*known, *coming)))
    return shape(
        out.select("product_id", month.alias("month"), "actual", "forecast"),
        "product_id bigint, month date, actual bigint, forecast double",
    )


REPLENISHMENT_PROPOSAL_SQL = """
WITH stock AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY product_id),
open_lines AS (
  SELECT unnest(lines_product_id) AS product_id, unnest(lines_order_qty) AS ordered, unnest(lines_received_qty) AS received
  FROM purchase_order WHERE status IN (1, 2)),
coming AS (
  SELECT product_id, sum(greatest(coalesce(ordered, 0) - coalesce(received, 0), 0)) AS coming FROM open_lines GROUP BY product_id),
offers AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price, lead_time NULLS LAST, vendor_id, least) AS place
  FROM (
    SELECT unnest(products_product_id) AS product_id, unnest(products_standard_price) AS price,
           unnest(products_average_lead_time) AS lead_time, business_entity_id AS vendor_id,
           coalesce(unnest(products_min_order_qty), 0) AS least
    FROM vendor WHERE active_flag)
  WHERE price IS NOT NULL),
short AS (
  SELECT p.product_id, coalesce(s.stock, 0) + coalesce(c.coming, 0) AS available,
         greatest(p.reorder_point, p.safety_stock_level) AS goal
  FROM product p LEFT JOIN stock s USING (product_id) LEFT JOIN coming c USING (product_id)
  WHERE NOT p.make_flag AND p.discontinued_date IS NULL
    AND coalesce(s.stock, 0) + coalesce(c.coming, 0) < p.reorder_point)
SELECT n.product_id, CAST(n.available AS DECIMAL(38,2)) AS available, CAST(ceil(n.goal - n.available) AS BIGINT) AS needed,
       o.vendor_id, o.price AS unit_price,
       CAST(greatest(ceil(n.goal - n.available), coalesce(o.least, 0)) AS BIGINT) AS order_qty
FROM short n LEFT JOIN offers o ON o.product_id = n.product_id AND o.place = 1"""
