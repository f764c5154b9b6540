"""Manufacturing reports: bills of materials, component stock, production cost.

The one-level reports read every BOM row whatever its dates; the multi-level
explosion and cost roll-up read current rows only.  Where a report's
definition repeats a fact once per BOM row (stock or output counted per row of
a many-to-many match), the same totals come from counting BOM rows per id and
multiplying, so the expansion is never built.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.functions.measures import int_mean, ratio2
from erpwise.operators.dedup import sales_lines
from erpwise.operators.graph import WHOLE, current_edges, decimals, edges_valid_on, explode_edges, explode_exactly, or_fail
from erpwise.operators.nested import list_sum
from erpwise.plans.common import asc, desc, shape
from erpwise.plans.shared_sql import SALES_LINES_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession


def _names(t: Tables, id_alias: str, name_alias: str, *extra: str) -> DataFrame:
    return t["product"].select(F.col("product_id").alias(id_alias), F.col("name").alias(name_alias), *extra)


def _bom(t: Tables) -> DataFrame:
    return t["bill_of_materials"].select(
        F.col("product_assembly_id").alias("assembly_id"), "component_id", "per_assembly_qty"
    )


def _stock_per_product(t: Tables, id_alias: str = "component_id") -> DataFrame:
    return t["product_inventory"].groupBy(F.col("product_id").alias(id_alias)).agg(F.sum("quantity").alias("stock"))


def bom_components(source: Source, data_dir: str | None = None) -> DataFrame:
    """Direct components of each assembly: one row per BOM row with both ends known."""
    t = as_tables(source, data_dir)
    out = _bom(t).join(_names(t, "assembly_id", "product"), "assembly_id").join(
        _names(t, "component_id", "component"), "component_id"
    )
    return shape(out, "product string, component string, per_assembly_qty decimal(9,2)").orderBy(
        asc("product"), asc("component")
    )


def bom_component_count(source: Source, data_dir: str | None = None) -> DataFrame:
    """BOM rows per assembly name (rows, not distinct components), most first."""
    t = as_tables(source, data_dir)
    per_id = _bom(t).groupBy("assembly_id").agg(F.count(F.lit(1)).alias("bom_rows"))
    out = per_id.join(_names(t, "assembly_id", "product"), "assembly_id").groupBy("product").agg(
        F.sum("bom_rows").alias("bom_rows")
    )
    return shape(out, "product string, bom_rows bigint").orderBy(desc("bom_rows"), asc("product"))


def bom_component_demand(source: Source, data_dir: str | None = None) -> DataFrame:
    """Total component quantity one unit of each assembly name needs, one level deep."""
    t = as_tables(source, data_dir)
    per_id = _bom(t).groupBy("assembly_id").agg(F.sum("per_assembly_qty").alias("parts"))
    out = per_id.join(_names(t, "assembly_id", "product"), "assembly_id").groupBy("product").agg(
        F.sum("parts").alias("parts")
    )
    return shape(out, "product string, parts decimal(19,2)").orderBy(desc("parts"), asc("product"))


def component_usage_count(source: Source, data_dir: str | None = None) -> DataFrame:
    """BOM rows per component name, top-level rows without an assembly included."""
    t = as_tables(source, data_dir)
    per_id = _bom(t).groupBy("component_id").agg(F.count(F.lit(1)).alias("uses"))
    out = per_id.join(_names(t, "component_id", "component"), "component_id").groupBy("component").agg(
        F.sum("uses").alias("uses")
    )
    return shape(out, "component string, uses bigint").orderBy(desc("uses"), asc("component"))


def component_where_used(source: Source, data_dir: str | None = None) -> DataFrame:
    """Assemblies using each component: one row per BOM row with both ends known."""
    t = as_tables(source, data_dir)
    out = _bom(t).join(_names(t, "component_id", "component"), "component_id").join(
        _names(t, "assembly_id", "product"), "assembly_id"
    )
    return shape(out, "component string, product string").orderBy(asc("component"), asc("product"))


def component_stock(source: Source, data_dir: str | None = None) -> DataFrame:
    """Component stock per name, repeated once per BOM row using the component (by definition).

    A component in one assembly and one top-level row, with stock 7, gives 14.
    """
    t = as_tables(source, data_dir)
    rows = _bom(t).groupBy("component_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = rows.join(_names(t, "component_id", "component"), "component_id").join(_stock_per_product(t), "component_id")
    out = joined.groupBy("component").agg(F.sum(F.col("rows") * F.col("stock")).alias("stock"))
    return shape(out, "component string, stock bigint").orderBy(desc("stock"), asc("component"))


def component_stock_once(source: Source, data_dir: str | None = None) -> DataFrame:
    """True stock per component name: products used as a component anywhere, stock counted once."""
    t = as_tables(source, data_dir)
    used = _bom(t).select("component_id")
    components = _names(t, "component_id", "component").join(used, "component_id", "left_semi")
    out = components.join(_stock_per_product(t), "component_id").groupBy("component").agg(F.sum("stock").alias("stock"))
    return shape(out, "component string, stock bigint").orderBy(desc("stock"), asc("component"))


def bom_stock_coverage(source: Source, data_dir: str | None = None) -> DataFrame:
    """Quantity each assembly needs per component beside that component's stock.

    By definition, stock repeats once per BOM row of the group.
    """
    t = as_tables(source, data_dir)
    rows = _bom(t).groupBy("assembly_id", "component_id", "per_assembly_qty").agg(F.count(F.lit(1)).alias("rows"))
    joined = (
        rows.join(_names(t, "assembly_id", "product"), "assembly_id")
        .join(_names(t, "component_id", "component"), "component_id")
        .join(_stock_per_product(t), "component_id")
    )
    out = joined.groupBy("product", "component", "per_assembly_qty").agg(
        F.sum(F.col("rows") * F.col("stock")).alias("stock")
    )
    return shape(out, "product string, component string, per_assembly_qty decimal(9,2), stock bigint").orderBy(
        asc("product"), asc("component"), asc("per_assembly_qty")
    )


def component_sufficiency(source: Source, data_dir: str | None = None, units: int = 1) -> DataFrame:
    """Whether each component's stock covers ``units`` of each assembly, each assembly taken alone.

    A component without inventory has stock 0.
    """
    t = as_tables(source, data_dir)
    need = _bom(t).groupBy("assembly_id", "component_id").agg(F.sum("per_assembly_qty").alias("per_unit"))
    named = need.join(_names(t, "assembly_id", "product"), "assembly_id").join(
        _names(t, "component_id", "component"), "component_id"
    )
    joined = named.join(_stock_per_product(t), "component_id", "left")
    required = (F.col("per_unit") * F.lit(units)).cast("decimal(38,2)")
    stock = F.coalesce(F.col("stock"), F.lit(0).cast("bigint"))
    out = joined.select(
        "assembly_id", "component_id", "product", "component", required.alias("required"), stock.alias("stock")
    ).withColumn("sufficient", F.col("stock") >= F.col("required"))
    return shape(
        out,
        "assembly_id bigint, component_id bigint, product string, component string, required decimal(38,2), "
        "stock bigint, sufficient boolean",
    )


def bom_material_cost(source: Source, data_dir: str | None = None) -> DataFrame:
    """One-level material cost of one unit of each assembly name: component cost times quantity."""
    t = as_tables(source, data_dir)
    costed = _bom(t).join(_names(t, "component_id", "component", "standard_cost"), "component_id")
    per_id = costed.groupBy("assembly_id").agg(
        F.sum(F.col("standard_cost") * F.col("per_assembly_qty")).alias("material_cost")
    )
    out = per_id.join(_names(t, "assembly_id", "product"), "assembly_id").groupBy("product").agg(
        F.sum("material_cost").alias("material_cost")
    )
    return shape(out, "product string, material_cost decimal(38,6)").orderBy(desc("material_cost"), asc("product"))


def _routed_work_orders(t: Tables) -> DataFrame:
    """Work orders with a list of planned routing costs, and its sum."""
    costs = F.col("routing_planned_cost")
    return t["work_order"].filter(F.size(costs) > 0).select("product_id", "stocked_qty", list_sum(costs).alias("routing_cost"))


def production_unit_cost(source: Source, data_dir: str | None = None) -> DataFrame:
    """Planned routing cost per unit produced, per product name; unrouted work orders drop out.

    Costs 30 + 20 with 10 stocked, plus an unrouted order, give 50, 10 and 5.00.
    The routing lists are summed inside each work-order row, so no shuffle is
    needed to bring an order's operations together.
    """
    t = as_tables(source, data_dir)
    per_id = _routed_work_orders(t).groupBy("product_id").agg(
        F.sum("routing_cost").alias("production_cost"), F.sum("stocked_qty").alias("produced")
    )
    per_name = per_id.join(_names(t, "product_id", "product"), "product_id").groupBy("product").agg(
        F.sum("production_cost").alias("production_cost"), F.sum("produced").alias("produced")
    )
    out = per_name.withColumn("cost_per_unit", ratio2(F.col("production_cost"), F.col("produced")))
    return shape(out, "product string, production_cost decimal(38,4), produced bigint, cost_per_unit decimal(38,2)")


def _complexity(t: Tables, per_product: DataFrame, measure: str, repeat_per_bom_row: bool) -> DataFrame:
    """Output per assembly name beside its distinct components.

    The output of a product goes to its components, once per BOM row or to the
    first component only, so one join and one pass over the output give both figures.
    """
    pairs = _bom(t).groupBy(F.col("assembly_id").alias("product_id"), "component_id").agg(F.count(F.lit(1)).alias("times"))
    if not repeat_per_bom_row:
        place = F.row_number().over(Window.partitionBy("product_id").orderBy("component_id"))
        pairs = pairs.withColumn("times", (place == 1).cast("int"))
    joined = per_product.join(pairs, "product_id").join(_names(t, "product_id", "product"), "product_id")
    per_component = joined.groupBy("product", "component_id").agg(F.sum(F.col(measure) * F.col("times")).alias(measure))
    return per_component.groupBy("product").agg(F.sum(measure).alias(measure), F.count("component_id").alias("components"))


def _produced(t: Tables) -> DataFrame:
    return t["work_order"].groupBy("product_id").agg(F.sum("stocked_qty").alias("produced"))


def _sold(t: Tables) -> DataFrame:
    return sales_lines(t, "product_id", "order_qty").groupBy("product_id").agg(F.sum("order_qty").alias("sold"))


def output_vs_complexity(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units produced per assembly name, repeated once per BOM row (by definition),
    beside the number of distinct components.  10 made of a two-row assembly gives 20."""
    t = as_tables(source, data_dir)
    out = _complexity(t, _produced(t), "produced", repeat_per_bom_row=True)
    return shape(out, "product string, produced bigint, components bigint").orderBy(desc("produced"), asc("product"))


def output_vs_complexity_once(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units produced per assembly name, each work order once, beside its distinct components."""
    t = as_tables(source, data_dir)
    out = _complexity(t, _produced(t), "produced", repeat_per_bom_row=False)
    return shape(out, "product string, produced bigint, components bigint").orderBy(desc("produced"), asc("product"))


def sales_vs_complexity(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per assembly name, repeated once per BOM row (by definition),
    beside the number of distinct components."""
    t = as_tables(source, data_dir)
    out = _complexity(t, _sold(t), "sold", repeat_per_bom_row=True)
    return shape(out, "product string, sold bigint, components bigint").orderBy(desc("sold"), asc("product"))


def sales_vs_complexity_once(source: Source, data_dir: str | None = None) -> DataFrame:
    """Units sold per assembly name, each sales line once, beside its distinct components."""
    t = as_tables(source, data_dir)
    out = _complexity(t, _sold(t), "sold", repeat_per_bom_row=False)
    return shape(out, "product string, sold bigint, components bigint").orderBy(desc("sold"), asc("product"))


def bom_explosion(source: Source, data_dir: str | None = None) -> DataFrame:
    """Every component each assembly needs through all levels of the current BOM.

    total_qty is the quantity per unit summed over all paths; min_depth is the
    length of the shortest path (1 = direct).  Fails on a reachable cycle.
    """
    t = as_tables(source, data_dir)
    out = explode_edges(current_edges(t["bill_of_materials"]))
    return shape(out, "assembly_id bigint, component_id bigint, min_depth int, total_qty decimal(38,6)")


def bom_explosion_as_of(source: Source, data_dir: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Every component each assembly needs through all levels of the BOM in force on ``as_of``.

    A BOM row is in force when it started on or before ``as_of`` and has no end
    date or ends after it.  The default date is the latest start date in the
    table, so the result shows the structure after the most recent change.
    Columns and exact quantities are those of :func:`bom_explosion`.
    """
    t = as_tables(source, data_dir)
    out = explode_edges(edges_valid_on(t["bill_of_materials"], as_of))
    return shape(out, "assembly_id bigint, component_id bigint, min_depth int, total_qty decimal(38,6)")


def bom_rollup_cost(source: Source, data_dir: str | None = None) -> DataFrame:
    """Material cost of one unit of every assembly, rolled up through all current BOM levels.

    A leaf is a component that is not itself an assembly of a current edge.  Leaves
    without a product row or cost add 0 and are counted in leaves_missing_cost.
    """
    t = as_tables(source, data_dir)
    reach, levels = explode_exactly(current_edges(t["bill_of_materials"]))
    assemblies = reach.select(F.col("assembly_id").alias("component_id"))
    leaves = reach.join(assemblies, "component_id", "left_anti")
    costs = t["product"].select(F.col("product_id").alias("component_id"), "standard_cost")
    costed = leaves.join(costs, "component_id", "left")
    # Costs have four places: whole numbers of 1/10000 keep the products exact.
    cost = (F.coalesce("standard_cost", F.lit(0)) * 10000).cast("decimal(23,0)")
    out = costed.groupBy(F.col("assembly_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("leaves"),
        F.count_if(F.col("standard_cost").isNull()).alias("leaves_missing_cost"),
        or_fail(F.sum(or_fail((F.col("total") * cost).cast(WHOLE))).cast(WHOLE)).alias("cost"),
    )
    out = out.withColumn("rolled_cost", decimals(F.col("cost"), 2 * levels + 4))
    return shape(out, "product_id bigint, leaves bigint, leaves_missing_cost bigint, rolled_cost decimal(38,6)")


def work_order_lateness_by_month(source: Source, data_dir: str | None = None) -> DataFrame:
    """Work orders due per product name and calendar month of the due date, and how late they finished.

    Per group: work orders, finished orders (with an end date), late orders
    (finished after the due date; open orders are not late), late_pct (late
    over work orders, rounded half away from zero to 2 places) and
    avg_days_late (calendar days from due date to end date, averaged over the
    late orders and truncated; null without late orders).  Orders are counted
    per product id and month first, then named; namesakes merge, and orders of
    unknown products drop out.
    """
    t = as_tables(source, data_dir)
    due, end = F.col("due_date"), F.col("end_date")
    late = F.coalesce(end > due, F.lit(False))
    days = F.datediff(end.cast("date"), due.cast("date"))
    per_id = t["work_order"].groupBy("product_id", F.year(due).alias("year"), F.month(due).alias("month")).agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.count(end).alias("finished"),
        F.count_if(late).alias("late"),
        F.sum(F.when(late, days)).alias("days_late"),
    )
    measures = ["work_orders", "finished", "late", "days_late"]
    per_name = (
        per_id.join(_names(t, "product_id", "product"), "product_id")
        .groupBy("product", "year", "month")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    out = per_name.select(
        "product",
        "year",
        "month",
        "work_orders",
        "finished",
        "late",
        ratio2(F.col("late") * 100, F.col("work_orders")).alias("late_pct"),
        int_mean(F.col("days_late"), F.col("late")).alias("avg_days_late"),
    )
    return shape(
        out,
        "product string, year int, month int, work_orders bigint, finished bigint, late bigint, "
        "late_pct decimal(38,2), avg_days_late bigint",
    ).orderBy(asc("product"), asc("year"), asc("month"))


BOM_COMPONENTS_SQL = """
SELECT a.name AS product, c.name AS component, b.per_assembly_qty
FROM bill_of_materials b
JOIN product a ON b.product_assembly_id = a.product_id
JOIN product c ON b.component_id = c.product_id"""

BOM_COMPONENT_COUNT_SQL = """
SELECT a.name AS product, count(*) AS bom_rows
FROM bill_of_materials b JOIN product a ON b.product_assembly_id = a.product_id
GROUP BY a.name"""

BOM_COMPONENT_DEMAND_SQL = """
SELECT a.name AS product, CAST(sum(b.per_assembly_qty) AS DECIMAL(19,2)) AS parts
FROM bill_of_materials b JOIN product a ON b.product_assembly_id = a.product_id
GROUP BY a.name"""

COMPONENT_USAGE_COUNT_SQL = """
SELECT c.name AS component, count(*) AS uses
FROM bill_of_materials b JOIN product c ON b.component_id = c.product_id
GROUP BY c.name"""

COMPONENT_WHERE_USED_SQL = """
SELECT c.name AS component, a.name AS product
FROM bill_of_materials b
JOIN product c ON b.component_id = c.product_id
JOIN product a ON b.product_assembly_id = a.product_id"""

COMPONENT_STOCK_SQL = """
SELECT c.name AS component, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM bill_of_materials b
JOIN product c ON b.component_id = c.product_id
JOIN product_inventory i ON i.product_id = c.product_id
GROUP BY c.name"""

COMPONENT_STOCK_ONCE_SQL = """
SELECT c.name AS component, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM product c JOIN product_inventory i ON i.product_id = c.product_id
WHERE c.product_id IN (SELECT component_id FROM bill_of_materials)
GROUP BY c.name"""

BOM_STOCK_COVERAGE_SQL = """
SELECT a.name AS product, c.name AS component, b.per_assembly_qty, CAST(sum(i.quantity) AS BIGINT) AS stock
FROM bill_of_materials b
JOIN product a ON b.product_assembly_id = a.product_id
JOIN product c ON b.component_id = c.product_id
JOIN product_inventory i ON i.product_id = c.product_id
GROUP BY a.name, c.name, b.per_assembly_qty"""

COMPONENT_SUFFICIENCY_SQL = """
WITH need AS (
  SELECT b.product_assembly_id AS assembly_id, b.component_id, sum(b.per_assembly_qty) AS per_unit
  FROM bill_of_materials b
  WHERE b.product_assembly_id IN (SELECT product_id FROM product)
    AND b.component_id IN (SELECT product_id FROM product)
  GROUP BY 1, 2),
stock AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY product_id)
SELECT n.assembly_id, n.component_id, a.name AS product, c.name AS component,
       CAST(n.per_unit * 1 AS DECIMAL(38,2)) AS required,
       CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       coalesce(s.stock, 0) >= n.per_unit * 1 AS sufficient
FROM need n
JOIN product a ON n.assembly_id = a.product_id
JOIN product c ON n.component_id = c.product_id
LEFT JOIN stock s ON s.product_id = n.component_id"""

BOM_MATERIAL_COST_SQL = """
SELECT a.name AS product, CAST(sum(c.standard_cost * b.per_assembly_qty) AS DECIMAL(38,6)) AS material_cost
FROM bill_of_materials b
JOIN product a ON b.product_assembly_id = a.product_id
JOIN product c ON b.component_id = c.product_id
GROUP BY a.name"""

PRODUCTION_UNIT_COST_SQL = """
WITH operations AS (SELECT work_order_id, UNNEST(routing_planned_cost) AS planned_cost FROM work_order),
routing AS (SELECT work_order_id, sum(planned_cost) AS cost FROM operations GROUP BY work_order_id),
totals AS (
  SELECT p.name AS product, CAST(sum(r.cost) AS DECIMAL(38,4)) AS production_cost,
         CAST(sum(w.stocked_qty) AS BIGINT) AS produced
  FROM work_order w JOIN routing r ON w.work_order_id = r.work_order_id
  JOIN product p ON w.product_id = p.product_id
  GROUP BY p.name)
SELECT product, production_cost, produced,
       CAST(CASE WHEN produced IS NULL OR produced = 0 THEN NULL
                 ELSE sign(production_cost) * sign(produced)
                      * ((CAST(abs(production_cost) * 10000 AS HUGEINT) * 200 + abs(produced) * 10000)
                         // (abs(produced) * 20000)) END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
         AS cost_per_unit
FROM totals"""

OUTPUT_VS_COMPLEXITY_SQL = """
SELECT a.name AS product, CAST(sum(w.stocked_qty) AS BIGINT) AS produced, count(DISTINCT b.component_id) AS components
FROM work_order w
JOIN bill_of_materials b ON w.product_id = b.product_assembly_id
JOIN product a ON b.product_assembly_id = a.product_id
GROUP BY a.name"""

OUTPUT_VS_COMPLEXITY_ONCE_SQL = """
WITH made AS (
  SELECT product_id, sum(stocked_qty) AS produced FROM work_order GROUP BY product_id),
parts AS (SELECT product_assembly_id AS product_id, component_id FROM bill_of_materials)
SELECT p.name AS product,
       CAST((SELECT sum(m2.produced) FROM made m2 JOIN product p2 ON m2.product_id = p2.product_id
             WHERE p2.name = p.name AND m2.product_id IN (SELECT product_id FROM parts)) AS BIGINT) AS produced,
       count(DISTINCT x.component_id) AS components
FROM product p JOIN made m ON m.product_id = p.product_id JOIN parts x ON x.product_id = p.product_id
GROUP BY p.name"""

SALES_VS_COMPLEXITY_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT a.name AS product, CAST(sum(s.order_qty) AS BIGINT) AS sold, count(DISTINCT b.component_id) AS components
FROM sales_lines s
JOIN product a ON s.product_id = a.product_id
JOIN bill_of_materials b ON s.product_id = b.product_assembly_id
GROUP BY a.name"""

SALES_VS_COMPLEXITY_ONCE_SQL = f"""
WITH {SALES_LINES_CTE},
sold AS (SELECT product_id, sum(order_qty) AS sold FROM sales_lines GROUP BY product_id),
parts AS (SELECT product_assembly_id AS product_id, component_id FROM bill_of_materials)
SELECT p.name AS product,
       CAST((SELECT sum(s2.sold) FROM sold s2 JOIN product p2 ON s2.product_id = p2.product_id
             WHERE p2.name = p.name AND s2.product_id IN (SELECT product_id FROM parts)) AS BIGINT) AS sold,
       count(DISTINCT x.component_id) AS components
FROM product p JOIN sold s ON s.product_id = p.product_id JOIN parts x ON x.product_id = p.product_id
GROUP BY p.name"""

CURRENT_EDGES_CTE = """
edges AS (
  SELECT product_assembly_id AS a, component_id AS c, CAST(sum(per_assembly_qty) AS DECIMAL(9,2)) AS q
  FROM bill_of_materials
  WHERE end_date IS NULL AND product_assembly_id IS NOT NULL
  GROUP BY 1, 2),
paths(root, node, qty, depth) AS (
  SELECT a, c, CAST(q AS DECIMAL(26,12)), 1 FROM edges
  UNION ALL
  SELECT p.root, e.c, CAST(p.qty * e.q AS DECIMAL(26,12)), p.depth + 1
  FROM paths p JOIN edges e ON p.node = e.a)"""

BOM_EXPLOSION_SQL = f"""
WITH RECURSIVE {CURRENT_EDGES_CTE}
SELECT root AS assembly_id, node AS component_id, CAST(min(depth) AS INTEGER) AS min_depth,
       CAST(sum(qty) AS DECIMAL(38,6)) AS total_qty
FROM paths GROUP BY root, node"""

BOM_ROLLUP_COST_SQL = f"""
WITH RECURSIVE {CURRENT_EDGES_CTE},
reach AS (SELECT root, node, sum(qty) AS qty FROM paths GROUP BY root, node),
leaves AS (SELECT r.* FROM reach r WHERE r.node NOT IN (SELECT a FROM edges))
SELECT l.root AS product_id, count(*) AS leaves, count(*) FILTER (WHERE p.standard_cost IS NULL) AS leaves_missing_cost,
       CAST(coalesce(sum(l.qty * p.standard_cost), 0) AS DECIMAL(38,6)) AS rolled_cost
FROM leaves l LEFT JOIN product p ON p.product_id = l.node
GROUP BY l.root"""

WORK_ORDER_LATENESS_BY_MONTH_SQL = """
WITH w AS (
  SELECT p.name AS product, CAST(year(w.due_date) AS INTEGER) AS year, CAST(month(w.due_date) AS INTEGER) AS month,
         count(*) AS work_orders, count(w.end_date) AS finished,
         count(*) FILTER (WHERE w.end_date > w.due_date) AS late,
         sum(date_diff('day', CAST(w.due_date AS DATE), CAST(w.end_date AS DATE)))
           FILTER (WHERE w.end_date > w.due_date) AS days_late
  FROM work_order w JOIN product p ON w.product_id = p.product_id
  GROUP BY p.name, year(w.due_date), month(w.due_date))
SELECT product, year, month, work_orders, finished, late,
       CAST((CAST(late AS HUGEINT) * 20000 + work_orders) // (work_orders * 2) AS DECIMAL(38,0))
         * CAST(0.01 AS DECIMAL(3,2)) AS late_pct,
       CAST(CASE WHEN late = 0 THEN NULL ELSE days_late // late END AS BIGINT) AS avg_days_late
FROM w"""

BOM_EXPLOSION_AS_OF_SQL = """
WITH RECURSIVE edges AS (
  SELECT product_assembly_id AS a, component_id AS c, CAST(sum(per_assembly_qty) AS DECIMAL(9,2)) AS q
  FROM bill_of_materials
  WHERE product_assembly_id IS NOT NULL
    AND start_date <= (SELECT max(start_date) FROM bill_of_materials)
    AND (end_date IS NULL OR end_date > (SELECT max(start_date) FROM bill_of_materials))
  GROUP BY 1, 2),
paths(root, node, qty, depth) AS (
  SELECT a, c, CAST(q AS DECIMAL(26,12)), 1 FROM edges
  UNION ALL
  SELECT p.root, e.c, CAST(p.qty * e.q AS DECIMAL(26,12)), p.depth + 1
  FROM paths p JOIN edges e ON p.node = e.a)
SELECT root AS assembly_id, node AS component_id, CAST(min(depth) AS INTEGER) AS min_depth,
       CAST(sum(qty) AS DECIMAL(38,6)) AS total_qty
FROM paths GROUP BY root, node"""
