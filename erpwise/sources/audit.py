"""Audits of the tables against each other.

Joins silently drop rows whose reference leads nowhere, and stock is only as right as the ledger that it comes from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpwise.operators.dedup import order_lines, stock_movements
from erpwise.operators.nested import purchase_lines
from erpwise.operators.spread import spread
from erpwise.plans.common import shape
from erpwise.plans.shared_sql import PURCHASE_LINES_CTE, SALES_LINES_CTE, STOCK_MOVEMENTS_CTE
from erpwise.sources.schemas import RAW_SCHEMAS, key_column
from erpwise.sources.tables import Tables, as_tables

#: Columns that refer to another table's first column.
REFERENCES = {
    "product_inventory": {"product_id": "product"},
    "bill_of_materials": {"product_assembly_id": "product", "component_id": "product"},
    "work_order": {"product_id": "product"},
    "transaction_history": {"product_id": "product"},
    "sales_order_detail": {"product_id": "product", "special_offer_id": "special_offer", "sales_order_id": "sales_order_header"},
    "vendor": {"products_product_id": "product"},
    "purchase_order": {"lines_product_id": "product", "vendor_id": "vendor"},
    "product": {"special_offer_ids": "special_offer"},
    "sales_customer": {"store_id": "store"},
    "sales_order_header": {"customer_id": "sales_customer"},
}


def _references(table: str, column: str, target: str) -> Column:
    """The values of a column or list column in one row, each with the reference's name and target."""
    def named(value: Column) -> Column:
        return F.struct(F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target"), value.alias("value"))

    if isinstance(RAW_SCHEMAS[table][column].dataType, T.ArrayType):
        return F.transform(F.coalesce(column, F.array().cast("array<bigint>")), named)
    return F.array(named(F.col(column)))


def missing_reference_audit(source: Tables | SparkSession, data_dir: str | None = None) -> DataFrame:
    """Per reference between tables: filled, empty and missing values, the last being those that lead nowhere.

    Every stored row counts, and so does every element of a list column.  Each table is read once for its
    references; values are counted before they meet their targets, so a value that most rows share is one row.
    """
    t = as_tables(source, data_dir)
    counted = [
        t[table].select(F.inline(F.concat(*(_references(table, c, target) for c, target in columns.items()))))
        .groupBy("reference", "target", "value").count()
        for table, columns in REFERENCES.items()
    ]
    names = [F.lit(f"{table}.{column}") for table, columns in REFERENCES.items() for column in columns]
    nothing = t.spark.range(1).select(
        F.explode(F.array(*names)).alias("reference"), F.lit("").alias("target"), F.lit(None).cast("bigint").alias("value"), F.lit(0).cast("bigint").alias("count")
    )
    targets = sorted({target for columns in REFERENCES.values() for target in columns.values()})
    known = [t[x].select(F.lit(x).alias("target"), F.col(key_column(x)).alias("value"), F.lit(True).alias("known")).distinct() for x in targets]
    joined = reduce(DataFrame.unionByName, [*counted, nothing]).join(reduce(DataFrame.unionByName, known), ["target", "value"], "left")
    filled = F.col("value").isNotNull()

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return joined.groupBy("reference").agg(
        total(filled).alias("filled"), total(~filled).alias("empty"), total(filled & F.col("known").isNull()).alias("missing")
    )


def stock_ledger_reconciliation(source: Tables | SparkSession, data_dir: str | None = None) -> DataFrame:
    """Orders and products whose movements in the stock ledger differ from what the orders say was moved.

    Shipped sales lines, the stocked part of purchase lines and the output of work orders are expected under the types
    "sale", "purchase" and "production".  Movements of other types have no order behind them, so all of them are surplus.

    Both sides are stacked and summed in one shuffle, which finds missing and surplus movements alike.
    """
    t = as_tables(source, data_dir)

    def side(rows: DataFrame, kind: Column, order: str, quantity: str, expected: bool) -> DataFrame:
        amount, nothing = F.coalesce(F.col(quantity), F.lit(0)).cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")
        ledger, orders = (nothing, amount) if expected else (amount, nothing)
        return rows.select(
            kind.alias("transaction_type"), F.col(order).alias("order_id"), "product_id", ledger.alias("ledger_qty"), orders.alias("expected_qty")
        )

    moved = stock_movements(t, "transaction_type", "reference_order_id", "product_id", "quantity")
    shipped = t["sales_order_header"].filter("status = 5").select("sales_order_id")
    sold = order_lines(t, "product_id", "order_qty").join(shipped, "sales_order_id")
    bought = purchase_lines(t, ["product_id", "stocked_qty"], keep=["purchase_order_id"])
    expected = [
        side(sold, F.lit("sale"), "sales_order_id", "order_qty", True),
        side(bought, F.lit("purchase"), "purchase_order_id", "stocked_qty", True),
        side(t["work_order"], F.lit("production"), "work_order_id", "stocked_qty", True),
    ]
    both = side(moved, F.col("transaction_type"), "reference_order_id", "quantity", False).unionAll(
        reduce(DataFrame.unionAll, expected).filter("product_id is not null")
    )
    both = spread(both, 2 * t.rows("transaction_history"), "order_id", "product_id")
    sums = both.groupBy("transaction_type", "order_id", "product_id").agg(F.sum("ledger_qty").alias("ledger_qty"), F.sum("expected_qty").alias("expected_qty"))
    return shape(
        sums.filter("ledger_qty != expected_qty").withColumn("difference", F.col("ledger_qty") - F.col("expected_qty")),
        "transaction_type string, order_id bigint, product_id bigint, ledger_qty decimal(38,2), expected_qty decimal(38,2), difference decimal(38,2)",
    )


def _audit_sql(table: str, column: str, target: str) -> str:
    value = f"unnest({column})" if isinstance(RAW_SCHEMAS[table][column].dataType, T.ArrayType) else column
    return (
        f"SELECT '{table}.{column}' AS reference, count(value) AS filled, count(*) - count(value) AS empty, "
        f"count(value) FILTER (WHERE value NOT IN (SELECT {key_column(target)} FROM {target} WHERE {key_column(target)} IS NOT NULL)) "
        f"AS missing FROM (SELECT {value} AS value FROM {table})"
    )


MISSING_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_sql(table, column, target) for table, columns in REFERENCES.items() for column, target in columns.items()
)

STOCK_LEDGER_RECONCILIATION_SQL = f"""
WITH {PURCHASE_LINES_CTE}, {SALES_LINES_CTE}, {STOCK_MOVEMENTS_CTE},
ledger AS (
  SELECT transaction_type, reference_order_id AS order_id, product_id, sum(coalesce(quantity, 0)) AS quantity FROM movements GROUP BY ALL),
orders AS (
  SELECT 'sale' AS transaction_type, l.sales_order_id AS order_id, product_id, order_qty AS quantity
  FROM sales_lines l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id WHERE status = 5
  UNION ALL SELECT 'purchase', purchase_order_id, product_id, stocked_qty FROM lines
  UNION ALL SELECT 'production', work_order_id, product_id, stocked_qty FROM work_order),
expected AS (
  SELECT transaction_type, order_id, product_id, sum(coalesce(quantity, 0)) AS quantity FROM orders WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.transaction_type, e.transaction_type) AS transaction_type, coalesce(l.order_id, e.order_id) AS order_id,
       coalesce(l.product_id, e.product_id) AS product_id, CAST(coalesce(l.quantity, 0) AS DECIMAL(38,2)) AS ledger_qty,
       CAST(coalesce(e.quantity, 0) AS DECIMAL(38,2)) AS expected_qty,
       CAST(coalesce(l.quantity, 0) - coalesce(e.quantity, 0) AS DECIMAL(38,2)) AS difference
FROM ledger l FULL JOIN expected e
  ON l.transaction_type = e.transaction_type AND l.order_id = e.order_id AND l.product_id = e.product_id
WHERE coalesce(l.quantity, 0) != coalesce(e.quantity, 0)"""
