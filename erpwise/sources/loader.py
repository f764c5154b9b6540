"""Load jobs: raw extracts to typed, copy-free tables.

``load_erp_tables`` reads each of the twelve extracts with its declared schema
(a missing column fails the job and names the column), sets aside rows whose
identifying first column is null, drops resent copies of sales lines and stock
movements, and writes one typed Parquet table per extract.  Every run replaces the
output of the one before, once it is complete; see :mod:`erpwise.sources.versions`.  The
result is a small count table per extract.

Reports can then run on the loaded tables without de-duplicating again::

    t = loaded_tables(spark, out)
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.operators.dedup import order_lines
from erpwise.operators.spread import spread
from erpwise.sources.schemas import COPY_KEYS, TABLE_NAMES, key_column
from erpwise.sources.tables import Tables, as_tables, conform
from erpwise.sources.versions import current_version, new_version, publish

COPY_FREE = tuple(COPY_KEYS)


#: Tables whose lines meet their orders in many reports; files keep the lines of an order together.
CLUSTERED = {"sales_order_header": "sales_order_id", "sales_order_detail": "sales_order_id"}


def default_output_dir(spark: SparkSession, name: str) -> str:
    """The folder of a job under the session's warehouse directory."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{table}.parquet")


def _without_copies(df: DataFrame, column: str) -> DataFrame:
    """One row per id in ``column``; rows without an id are no copies of each other and all stay."""
    own = F.when(F.col(column).isNull(), F.monotonically_increasing_id())
    return df.withColumn("_own", own).dropDuplicates([column, "_own"]).drop("_own")


def _load_table(spark: SparkSession, raw_dir: str, out_dir: str, table: str) -> tuple[str, int, int, int]:
    """Write one table's loaded and quarantined rows and return its counts.

    A count reads no column, only the row numbers in the Parquet footers.
    """
    raw = _read_raw(spark, raw_dir, table)
    typed = conform(raw, table, keep_extra=False)
    key = F.col(key_column(table))
    good = typed.filter(key.isNotNull())
    # The IS NULL filter reaches the Parquet scan, which skips row groups without a null key.
    bad = typed.filter(key.isNull())
    if table in COPY_KEYS:
        good, bad = _without_copies(good, COPY_KEYS[table]), _without_copies(bad, COPY_KEYS[table])
    if table in CLUSTERED:
        good = good.repartition(CLUSTERED[table]).sortWithinPartitions(CLUSTERED[table])
    counts = [raw.count()]
    for rows, folder in ((good, "tables"), (bad, "quarantine")):
        rows.write.parquet(f"{out_dir}/{folder}/{table}")
        counts.append(spark.read.schema(rows.schema).parquet(f"{out_dir}/{folder}/{table}").count())
    return table, *counts


def load_erp_tables(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, concurrent_tables: int = 4
) -> DataFrame:
    """Load the twelve raw extracts into typed tables; report rows read, loaded and quarantined.

    Writes ``tables/{name}`` and ``quarantine/{name}`` as a new version of ``out_dir``, which by default
    is in the warehouse and replaces the version before.  A row with a null first column is
    quarantined; a row repeating the id of an earlier sales line or stock
    movement is a copy and is neither loaded nor quarantined.  Every other row
    is loaded unchanged, orphans and null measures included.

    The tables are independent, so up to ``concurrent_tables`` of them are
    written at once (separate Spark jobs submitted from driver threads); small
    tables then share the executors instead of each leaving most of them idle.
    """
    out_dir = out_dir or default_output_dir(spark, "erpwise_load")
    version = new_version(out_dir)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_tables)) as pool:
        counts = list(pool.map(lambda table: _load_table(spark, raw_dir, version, table), TABLE_NAMES))
    publish(spark, out_dir, version)
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


def loaded_tables(spark: SparkSession, out_dir: str) -> Tables:
    """The typed, copy-free tables of the last complete :func:`load_erp_tables` into ``out_dir``."""
    return Tables(spark, f"{current_version(spark, out_dir)}/tables", pattern="{root}/{name}", copy_free=COPY_FREE)


def sales_line_dedup(
    source: Tables | SparkSession, data_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write sales_order_detail as a clean table with one row per sales line; return it.

    Copies that were sent again share the line id and are identical, so any one
    is kept.  Lines without an id, orphan lines, null offers and null prices stay
    as they are.  A new version of ``out_dir`` replaces the one before.  Running the
    job on its own output returns the same rows.
    """
    t = as_tables(source, data_dir)
    spark = t.spark
    out_dir = out_dir or default_output_dir(spark, "erpwise_clean")
    version = new_version(out_dir)
    target = f"{version}/sales_order_detail"
    lines = conform(t["sales_order_detail"], "sales_order_detail", keep_extra=False)
    _without_copies(lines, "sales_order_detail_id").write.parquet(target)
    publish(spark, out_dir, version)
    return spark.read.parquet(target)


def with_order_and_product(lines: DataFrame, orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines that have an order, with its columns, the customer's store, the product's category, cost and margin."""
    cost = (F.col("order_qty") * F.col("standard_cost")).cast("decimal(38,4)")
    # Stores meet the orders, which are far fewer than the lines.
    return (
        lines.join(orders.join(stores, "customer_id", "left"), "sales_order_id")
        .join(products, "product_id", "left")
        .select(
            "sales_order_detail_id", "sales_order_id", "order_date", "customer_id", "store_id", "territory_id", "product_id",
            F.col("category_name").alias("category"), "special_offer_id", "order_qty", F.col("line_total").alias("revenue"), cost.alias("cost"),
            (F.col("line_total") - cost.cast("decimal(31,4)")).cast("decimal(38,6)").alias("margin"),
        )
    )


def sales_mart(source: Tables | SparkSession, data_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write and return the sales table behind the dashboard: every sales line once, with its order and customer.

    Adds the order's date, customer and territory, the customer's store, the product's category, and revenue, cost and
    margin.  Absent customers and products leave nulls and remove no line.  Lines without an order go to a table of
    their own, ``lines_without_order``, beside ``sales``.  A new version of ``out_dir`` replaces the one before.
    """
    t = as_tables(source, data_dir)
    out_dir = out_dir or default_output_dir(t.spark, "erpwise_mart")
    target = new_version(out_dir)
    lines = order_lines(t, "product_id", "special_offer_id", "order_qty", "line_total")
    orders = t["sales_order_header"].select("sales_order_id", "order_date", "customer_id", "territory_id")
    lines.join(orders, "sales_order_id", "left_anti").write.parquet(f"{target}/lines_without_order")
    stores = t["sales_customer"].select("customer_id", "store_id")
    products = t["product"].select("product_id", "category_name", "standard_cost")
    sales = with_order_and_product(lines, orders, stores, products)
    spread(sales, t.rows("sales_order_detail"), "sales_order_id").write.parquet(f"{target}/sales")
    publish(t.spark, out_dir, target)
    return t.spark.read.schema(sales.schema).parquet(f"{target}/sales")


def _load_counts_sql(table: str) -> str:
    key = key_column(table)
    if table in COPY_KEYS:
        copy = COPY_KEYS[table]
        loaded = f"count(DISTINCT {copy}) FILTER (WHERE {key} IS NOT NULL)"
        loaded += f" + count(*) FILTER (WHERE {key} IS NOT NULL AND {copy} IS NULL)"
        quarantined = f"count(DISTINCT {copy}) FILTER (WHERE {key} IS NULL) + count(*) FILTER (WHERE {key} IS NULL AND {copy} IS NULL)"
    else:
        loaded = f"count(*) FILTER (WHERE {key} IS NOT NULL)"
        quarantined = f"count(*) FILTER (WHERE {key} IS NULL)"
    return f"SELECT '{table}' AS table_name, count(*) AS rows_read, {loaded} AS rows_loaded, {quarantined} AS rows_quarantined FROM {table}"


LOAD_ERP_TABLES_SQL = "\nUNION ALL\n".join(_load_counts_sql(table) for table in TABLE_NAMES)

SALES_LINE_DEDUP_SQL = "SELECT DISTINCT ON (sales_order_detail_id) * FROM sales_order_detail"

SALES_MART_SQL = """
SELECT l.sales_order_detail_id, l.sales_order_id, h.order_date, h.customer_id, c.store_id, h.territory_id, l.product_id,
       p.category_name AS category, l.special_offer_id, l.order_qty, l.line_total AS revenue,
       CAST(l.order_qty * p.standard_cost AS DECIMAL(38,4)) AS cost,
       CAST(l.line_total - l.order_qty * p.standard_cost AS DECIMAL(38,6)) AS margin
FROM (SELECT DISTINCT ON (sales_order_detail_id) * FROM sales_order_detail) l
JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
LEFT JOIN sales_customer c ON c.customer_id = h.customer_id
LEFT JOIN product p ON p.product_id = l.product_id"""
