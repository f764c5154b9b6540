"""Reports that follow stock, prices, operations and customers through time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.operators.dedup import order_lines, stock_movements
from erpwise.operators.nested import purchase_lines, unnest
from erpwise.operators.running import running_total
from erpwise.operators.spread import spread
from erpwise.plans.common import shape
from erpwise.plans.shared_sql import PURCHASE_LINES_CTE, SALES_LINES_CTE, STOCK_MOVEMENTS_CTE
from erpwise.sources.tables import Tables, as_tables

Source = Tables | SparkSession
INCOMING, OUTGOING = ("purchase", "production"), "sale"
#: Units of a product whose movements meet in one task.
UNITS_TOGETHER = 1000


def _signed_by_type(quantity: str = "quantity") -> tuple[Column, Column]:
    """Units that a movement brings in and takes out."""
    kind, zero = F.col("transaction_type"), F.lit(0)
    return F.when(kind.isin(*INCOMING), F.col(quantity)).otherwise(zero), F.when(kind == OUTGOING, F.col(quantity)).otherwise(zero)


def _stretches(movements: DataFrame) -> DataFrame:
    """Movements with their units' numbers (``first`` to before ``end``), once for each stretch of numbers they reach into."""
    number = running_total(movements, ["product_id", "sold"], ["transaction_date", "transaction_id"], "quantity", "end")
    number = number.withColumn("first", F.col("end") - F.col("quantity"))
    reached = F.sequence(F.floor(F.col("first") / UNITS_TOGETHER), F.floor((F.col("end") - 1) / UNITS_TOGETHER))
    number = number.withColumn("stretch", F.explode(reached))
    start = F.col("stretch") * UNITS_TOGETHER
    return number.withColumns({"first": F.greatest("first", start), "end": F.least("end", start + UNITS_TOGETHER)})


def fifo_stock_cost(source: Source, data_dir: str | None = None) -> DataFrame:
    """What the units of each sale really cost, if the oldest purchased or produced units leave first.

    The n-th unit sold of a product is the n-th that came in, even if that came later.  Purchased units cost what was paid,
    produced ones the product's standard cost.  A sale's cost is null if none of its units came in or one has no known
    cost.  Movements without a positive quantity are left out.

    Units are numbered by running totals, and a sale meets the movements whose numbers overlap its own.  The numbers are
    cut into stretches, so a product with very many movements is spread over many tasks.
    """
    t = as_tables(source, data_dir)
    sold = F.col("transaction_type") == OUTGOING
    moved = stock_movements(t, "product_id", "transaction_date", "transaction_type", "quantity", "actual_cost")
    moved = moved.filter((F.col("quantity") > 0) & F.col("transaction_type").isin(*INCOMING, OUTGOING)).withColumn("sold", sold)
    numbered = _stretches(moved)
    made = t["product"].groupBy("product_id").agg(F.max("standard_cost").alias("standard_cost"))
    cost = F.when(F.col("transaction_type") == "production", F.col("standard_cost")).otherwise(F.col("actual_cost"))
    came = numbered.filter("not sold").join(made, "product_id", "left").select("product_id", "stretch", F.struct("first", "end", cost.alias("cost")).alias("came"))
    overlap = F.least("end", "came.end") - F.greatest("first", "came.first")
    matched = (
        numbered.filter("sold").alias("s")
        .join(came.alias("c"), (F.col("s.product_id") == F.col("c.product_id")) & (F.col("s.stretch") == F.col("c.stretch")) & (overlap > 0), "left")
        .withColumn("units", F.when(F.col("came").isNotNull(), overlap).otherwise(0).cast("decimal(10,0)"))
        .groupBy("transaction_id")
        .agg(
            *(F.any_value(f"s.{c}").alias(c) for c in ("product_id", "transaction_date", "quantity")),
            F.sum("units").alias("matched_qty"),
            F.sum(F.col("units") * F.col("came.cost")).alias("cost"),
            F.count_if(F.col("came").isNotNull() & F.col("came.cost").isNull()).alias("unknown"),
        )
    )
    out = matched.withColumn("cost", F.when(F.col("unknown") == 0, F.col("cost")))
    return shape(
        out,
        "transaction_id bigint, product_id bigint, transaction_date timestamp_ntz, quantity int, matched_qty bigint, cost decimal(38,4)",
    )


def stock_level_history(source: Source, data_dir: str | None = None) -> DataFrame:
    """Stock of each product at the end of every day with a movement, worked out backwards from today's stock.

    Today's stock is what the warehouse holds after the last movement.  A negative level shows a gap in the ledger.
    Movements are summed per product and day first, so what is ordered by day is short.
    """
    t = as_tables(source, data_dir)
    received, issued = _signed_by_type()
    moved = stock_movements(t, "product_id", "transaction_date", "transaction_type", "quantity")
    days = (
        moved.filter(F.col("transaction_type").isin(*INCOMING, OUTGOING))
        .groupBy("product_id", F.to_date("transaction_date").alias("day"))
        .agg(F.coalesce(F.sum(received), F.lit(0)).alias("received"), F.coalesce(F.sum(issued), F.lit(0)).alias("issued"))
    )
    stock = t["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("today"))
    later = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    change = F.coalesce(F.sum(F.col("received") - F.col("issued")).over(later), F.lit(0))
    out = days.withColumn("change", change).join(stock, "product_id", "left")
    out = out.withColumn("stock", F.coalesce("today", F.lit(0)) - F.col("change"))
    return shape(out, "product_id bigint, day date, received bigint, issued bigint, stock bigint")


def margin_at_last_purchase_price(source: Source, data_dir: str | None = None) -> DataFrame:
    """Each sales line with the price last paid for its product before the order's date, and the margin over it.

    Of several purchases at one time, the dearest counts.  Without an earlier purchase, price and margin are null.

    A price holds from after its purchase up to the next one.  Prices are listed under each month in which they hold, and a
    line looks only among those of its own month, which are few.
    """
    t = as_tables(source, data_dir)
    orders = t["sales_order_header"].select("sales_order_id", "order_date")
    month = F.trunc("order_date", "month").alias("month")
    lines = order_lines(t, "product_id", "order_qty", "line_total").join(orders, "sales_order_id").select("*", month)
    lines = spread(lines.drop("sales_order_id"), t.rows("sales_order_detail"), "product_id", "month")
    bought = purchase_lines(t, ["product_id", "unit_price"], keep=["order_date"]).filter("product_id is not null and unit_price is not null")
    prices = bought.groupBy("product_id", F.col("order_date").alias("purchase_date")).agg(F.max("unit_price").alias("purchase_price"))
    last = orders.agg(F.max("order_date")).scalar()
    until = F.coalesce(F.lead("purchase_date").over(Window.partitionBy("product_id").orderBy("purchase_date")), last)
    prices = prices.withColumn("until", until).filter(F.col("purchase_date") < F.col("until"))
    months = F.sequence(F.trunc("purchase_date", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    prices = prices.withColumn("month", F.explode(months))
    holds = (F.col("order_date") > F.col("purchase_date")) & (F.col("order_date") <= F.col("until"))
    same = (F.col("l.product_id") == F.col("p.product_id")) & (F.col("l.month") == F.col("p.month"))
    cost = F.col("order_qty") * F.col("purchase_price")
    out = lines.alias("l").join(prices.alias("p"), same & holds, "left").select(
        "sales_order_detail_id", "l.product_id", "order_date", "order_qty", F.col("line_total").alias("revenue"),
        "purchase_date", "purchase_price", (F.col("line_total") - cost).alias("margin"),
    )
    return shape(
        out,
        "sales_order_detail_id bigint, product_id bigint, order_date timestamp_ntz, order_qty int, revenue decimal(25,6), "
        "purchase_date timestamp_ntz, purchase_price decimal(19,4), margin decimal(38,6)",
    )


def work_location_peak_load(source: Source, data_dir: str | None = None) -> DataFrame:
    """The most production operations that ran at once at each work location, and when they first did.

    An operation runs from its actual start up to its actual end; one that ends as another starts leaves the load as it is.
    Operations without a location, without both times or without duration are left out.  Starts and ends are
    summed per location and moment, and the running total of these changes is the load.
    """
    t = as_tables(source, data_dir)
    fields = {"location_id": "location_id", "actual_start_date": "start", "actual_end_date": "end"}
    ran = unnest(t["work_order"], "routing_", fields, keep=[]).withColumnsRenamed(fields).filter("location_id is not null and start < end")
    changes = F.array(*(F.struct(F.col(c).alias("at"), F.lit(n).alias("change"), F.lit(n > 0).cast("int").alias("started")) for c, n in (("start", 1), ("end", -1))))
    moments = ran.select("location_id", F.inline(changes)).groupBy("location_id", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    load = running_total(moments, ["location_id"], ["at"], "change", "running")
    peaks = load.groupBy("location_id").agg(F.sum("started").alias("operations"), F.max("running").alias("peak"), F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_start"))
    fewer = (F.col("at") > F.col("peak_start")) & (F.col("running") < F.col("peak"))
    ends = load.select("location_id", "at", "running").join(peaks, "location_id").filter(fewer).groupBy("location_id").agg(F.min("at").alias("peak_end"))
    return shape(
        peaks.join(ends, "location_id", "left"),
        "location_id bigint, operations bigint, peak bigint, peak_start timestamp_ntz, peak_end timestamp_ntz",
    )


def repeat_purchase_curve(source: Source, data_dir: str | None = None) -> DataFrame:
    """The share of customers who order again within so many days of their first order.

    Customers with a single order have waited until the table's last order date.  They count among those who
    might still return for as long as they have waited, and not beyond.  One row per number of days after which someone returned.
    """
    t = as_tables(source, data_dir)
    orders = t["sales_order_header"].filter("customer_id is not null and order_date is not null")
    days = orders.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    again = F.when(F.col("orders") > 1, F.col("day")).otherwise(F.lead("day").over(by_day))
    first = days.withColumns({"again": again, "number": F.row_number().over(by_day)}).filter("number = 1")
    last = orders.agg(F.max(F.to_date("order_date"))).scalar()
    counts = first.groupBy(F.date_diff(F.coalesce("again", last), "day").alias("days")).agg(F.count("again").alias("returned"), F.count(F.lit(1)).alias("customers"))
    # One row per number of days is left, few enough for one task.
    longest_first = Window.orderBy(F.desc("days"))
    shortest_first = Window.orderBy("days")
    waiting = counts.withColumn("waiting", F.sum("customers").over(longest_first)).filter("returned > 0")
    out = waiting.withColumn("share", 1 - F.product(1 - F.col("returned") / F.col("waiting")).over(shortest_first))
    return shape(out, "days int, returned bigint, waiting bigint, share double")


FIFO_STOCK_COST_SQL = f"""
WITH {STOCK_MOVEMENTS_CTE},
numbered AS (
  SELECT *, transaction_type = 'sale' AS sold,
         sum(quantity) OVER (PARTITION BY product_id, transaction_type = 'sale' ORDER BY transaction_date, transaction_id) AS last
  FROM movements WHERE quantity > 0 AND transaction_type IN ('sale', 'purchase', 'production')),
incoming AS (
  SELECT n.product_id, last - quantity AS first, last,
         CASE WHEN transaction_type = 'production' THEN standard_cost ELSE actual_cost END AS cost
  FROM numbered n LEFT JOIN product p ON p.product_id = n.product_id WHERE NOT sold),
matched AS (
  SELECT s.transaction_id, least(s.last, i.last) - greatest(s.last - s.quantity, i.first) AS units, i.cost
  FROM numbered s JOIN incoming i ON i.product_id = s.product_id AND i.first < s.last AND s.last - s.quantity < i.last
  WHERE s.sold),
costs AS (
  SELECT transaction_id, sum(units) AS matched_qty, CASE WHEN count(*) = count(cost) THEN sum(CAST(units AS DECIMAL(10,0)) * cost) END AS cost
  FROM matched GROUP BY transaction_id)
SELECT s.transaction_id, product_id, transaction_date, quantity, CAST(coalesce(matched_qty, 0) AS BIGINT) AS matched_qty,
       CAST(cost AS DECIMAL(38,4)) AS cost
FROM numbered s LEFT JOIN costs USING (transaction_id) WHERE sold"""

STOCK_LEVEL_HISTORY_SQL = f"""
WITH {STOCK_MOVEMENTS_CTE},
days AS (
  SELECT product_id, CAST(transaction_date AS DATE) AS day,
         coalesce(sum(quantity) FILTER (WHERE transaction_type <> 'sale'), 0) AS received,
         coalesce(sum(quantity) FILTER (WHERE transaction_type = 'sale'), 0) AS issued
  FROM movements WHERE transaction_type IN ('sale', 'purchase', 'production') GROUP BY ALL)
SELECT product_id, day, CAST(received AS BIGINT) AS received, CAST(issued AS BIGINT) AS issued,
       CAST(coalesce((SELECT sum(quantity) FROM product_inventory i WHERE i.product_id = d.product_id), 0)
            - coalesce((SELECT sum(l.received - l.issued) FROM days l WHERE l.product_id = d.product_id AND l.day > d.day), 0) AS BIGINT) AS stock
FROM days d"""

MARGIN_AT_LAST_PURCHASE_PRICE_SQL = f"""
WITH {SALES_LINES_CTE}, {PURCHASE_LINES_CTE.replace("vendor_id,", "vendor_id, order_date,", 1)},
prices AS (
  SELECT product_id, order_date AS purchase_date, max(unit_price) AS purchase_price
  FROM lines WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
sold AS (SELECT l.*, h.order_date FROM sales_lines l JOIN sales_order_header h USING (sales_order_id))
SELECT sales_order_detail_id, s.product_id, order_date, order_qty, line_total AS revenue, purchase_date, purchase_price,
       CAST(line_total - order_qty * purchase_price AS DECIMAL(38,6)) AS margin
FROM sold s ASOF LEFT JOIN prices p ON s.product_id = p.product_id AND s.order_date > p.purchase_date"""

WORK_LOCATION_PEAK_LOAD_SQL = """
WITH listed AS (
  SELECT UNNEST(routing_location_id) AS location_id, UNNEST(routing_actual_start_date) AS first, UNNEST(routing_actual_end_date) AS last
  FROM work_order),
ran AS (SELECT * FROM listed WHERE location_id IS NOT NULL AND first < last),
moments AS (SELECT location_id, first AS moment, 1 AS change FROM ran UNION ALL SELECT location_id, last, -1 FROM ran),
load AS (
  SELECT DISTINCT location_id, moment, sum(change) OVER (PARTITION BY location_id ORDER BY moment) AS running FROM moments),
peaks AS (SELECT location_id, max(running) AS peak, arg_max(moment, (running, -epoch_us(moment))) AS peak_start FROM load GROUP BY location_id)
SELECT p.location_id, (SELECT count(*) FROM ran r WHERE r.location_id = p.location_id) AS operations, CAST(p.peak AS BIGINT) AS peak, p.peak_start,
       (SELECT min(moment) FROM load l WHERE l.location_id = p.location_id AND moment > p.peak_start AND running < p.peak) AS peak_end
FROM peaks p"""

REPEAT_PURCHASE_CURVE_SQL = """
WITH numbered AS (
  SELECT customer_id, CAST(order_date AS DATE) AS day, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS number,
         lead(CAST(order_date AS DATE)) OVER (PARTITION BY customer_id ORDER BY order_date) AS again,
         max(CAST(order_date AS DATE)) OVER () AS last
  FROM sales_order_header WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
waits AS (SELECT coalesce(again, last) - day AS days, again IS NOT NULL AS returned FROM numbered WHERE number = 1),
counts AS (
  SELECT days, count(*) FILTER (WHERE returned) AS returned, sum(count(*)) OVER (ORDER BY days DESC) AS waiting FROM waits GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, returned, CAST(waiting AS BIGINT) AS waiting,
       1 - product(1 - returned / waiting) OVER (ORDER BY days) AS share
FROM counts WHERE returned > 0"""
