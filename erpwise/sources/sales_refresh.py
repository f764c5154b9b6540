"""The sales mart, kept up to date from the rows that changed since its last run.

The mart is stored in parts, one per month of the order date.  A run reads only source rows modified since the last one, finds the
stored sales that they touch, and writes the parts that hold these anew.  Other parts stay where earlier runs left them.
A small table of contents names the folders of all parts.  It belongs to a version of the output (see
:mod:`erpwise.sources.versions`), so readers see the earlier state until a run is complete, and a run that broke off can be repeated.

Later lines may belong to earlier orders, customers or products.  The few columns that the mart needs of these are stored
as they arrive.  Lines whose order hasn't come yet wait in a table of their own.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erpwise.session import checkpoint_dir
from erpwise.sources.loader import default_output_dir, with_order_and_product
from erpwise.sources.tables import Tables, as_tables
from erpwise.sources.versions import NoVersionError, current_version, new_version, publish

LINE = "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, special_offer_id bigint, order_qty int, line_total decimal(25,6)"
SALES = (
    "sales_order_detail_id bigint, sales_order_id bigint, order_date timestamp_ntz, customer_id bigint, store_id bigint, territory_id int, "
    "product_id bigint, category string, special_offer_id bigint, order_qty int, revenue decimal(25,6), cost decimal(38,4), margin decimal(38,6), run int"
)
CONTENTS = "kind string, part string, folder string, run int, through timestamp_ntz"
#: What is stored of the tables that lines refer to: source table, key and the columns with their types.
KNOWN = {
    "orders": ("sales_order_header", "sales_order_id", "order_date timestamp_ntz, customer_id bigint, territory_id int"),
    "customers": ("sales_customer", "customer_id", "store_id bigint"),
    "products": ("product", "product_id", "category_name string, standard_cost decimal(19,4)"),
}
#: So many runs' arrivals are read side by side before they are written together again.
ARRIVALS_KEPT_APART = 20


def _month() -> Column:
    """The part that a sale is stored in."""
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none")).alias("month")


def _time(value: datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _contents(spark: SparkSession, out_dir: str) -> list[Row]:
    """Where each part of the mart is; one row per month and stored arrival."""
    try:
        return spark.read.schema(CONTENTS).parquet(f"{current_version(spark, out_dir)}/contents").collect()
    except NoVersionError:
        return []


def _read(spark: SparkSession, out_dir: str, contents: list[Row], kind: str, schema: str, parts: set[str] | None = None) -> DataFrame:
    folders = [f"{out_dir}/{r.folder}" for r in contents if r.kind == kind and (parts is None or r.part in parts)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """The row of the last run for each key."""
    newest = F.max(F.struct("run", *[c for c in rows.columns if c not in (key, "run")])).alias("newest")
    return rows.groupBy(key).agg(newest).select(key, "newest.*")


def stored_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The mart as the last complete run left it."""
    return _read(spark, out_dir.rstrip("/"), _contents(spark, out_dir), "sales", SALES)


def refresh_sales_mart(
    source: Tables | SparkSession, data_dir: str | None = None, out_dir: str | None = None, until: datetime | None = None
) -> DataFrame:
    """Bring the mart in ``out_dir`` up to date with source rows modified before ``until``; build it if there is none.

    Each sale carries the number of the last run that changed it or its order, customer or product.  Without ``until``, all rows
    are taken.  The next run goes on from ``until`` or after the last modification seen, so rows must
    arrive in the order of their modified_date; those without one belong to the first run.  Lines without an id are left out,
    as no later row could refer to them.
    """
    t = as_tables(source, data_dir)
    spark = t.spark
    checkpoint_dir(spark)
    out_dir = (out_dir or default_output_dir(spark, "erpwise_sales")).rstrip("/")
    before = _contents(spark, out_dir)
    run, since = (before[0].run + 1, before[0].through) if before else (1, None)
    version = new_version(out_dir)
    name = version.rsplit("/", 1)[-1]
    if until is None:
        tables = ["sales_order_detail", *(table for table, _, _ in KNOWN.values())]
        last = reduce(DataFrame.unionAll, [t[x].select("modified_date") for x in tables]).agg(F.max("modified_date")).first()[0]
        until = (last or datetime.min) + timedelta(microseconds=1)
    until = max(until, since or until)

    def changed(table: str) -> DataFrame:
        modified = F.col("modified_date")
        early = modified < _time(until)
        return t[table].filter(early | modified.isNull() if since is None else early & (modified >= _time(since)))

    after = []
    for kind, (table, key, columns) in KNOWN.items():
        schema = f"{key} bigint, {columns}, run int"
        arrived = changed(table).filter(F.col(key).isNotNull()).withColumn("run", F.lit(run))
        arrived = arrived.select(key, *[c.split()[0] for c in columns.split(", ")], "run")
        kept = [r for r in before if r.kind == kind]
        if len(kept) >= ARRIVALS_KEPT_APART:
            arrived, kept = _latest(_read(spark, out_dir, kept, kind, schema).unionByName(arrived), key), []
        arrived.write.parquet(f"{version}/{kind}")
        after += [*kept, Row(kind=kind, part=None, folder=f"{name}/{kind}")]

    def known(kind: str, needed: DataFrame | None = None) -> DataFrame:
        """The stored rows of ``kind`` for the keys in ``needed``, or those of this run."""
        _, key, columns = KNOWN[kind]
        rows = _read(spark, out_dir, after, kind, f"{key} bigint, {columns}, run int")
        rows = rows.filter(F.col("run") == run) if needed is None else rows.join(needed.select(key).distinct(), key, "left_semi")
        return _latest(rows, key).drop("run")

    line_columns = [c.split()[0] for c in LINE.split(", ")]
    new = changed("sales_order_detail").select(*line_columns).filter("sales_order_detail_id is not null")
    new = new.dropDuplicates(["sales_order_detail_id"]).checkpoint()
    waiting = _read(spark, out_dir, before, "waiting", LINE).join(new, "sales_order_detail_id", "left_anti")
    # Finding the touched sales may shuffle all stored ones once per cause, so only what is needed of them goes along.
    stored = _read(spark, out_dir, before, "sales", SALES)
    stored = stored.select(*[c if c != "line_total" else F.col("revenue").alias(c) for c in line_columns], "customer_id", "order_date")
    causes = {"sales_order_detail_id": new} | {key: known(kind) for kind, (_, key, _) in KNOWN.items()}
    touched = reduce(DataFrame.unionAll, [stored.join(rows.select(key), key, "left_semi").select(*stored.columns) for key, rows in causes.items()])
    touched = touched.dropDuplicates(["sales_order_detail_id"]).checkpoint()

    again = touched.select(*line_columns).join(new, "sales_order_detail_id", "left_anti")
    lines = new.unionByName(waiting).unionByName(again).checkpoint()
    orders = known("orders", lines).checkpoint()
    lines.join(orders, "sales_order_id", "left_anti").select(*line_columns).write.parquet(f"{version}/waiting")
    rebuilt = with_order_and_product(lines, orders, known("customers", orders), known("products", lines))
    rebuilt = rebuilt.withColumn("run", F.lit(run)).checkpoint()

    # Months are few, however many sales there are.
    months = {r.month for r in touched.select(_month()).unionAll(rebuilt.select(_month())).distinct().collect()}
    rest = _read(spark, out_dir, before, "sales", SALES, months).join(touched, "sales_order_detail_id", "left_anti")
    parts = rest.unionByName(rebuilt).withColumn("month", _month()).hint("rebalance", "month")
    parts.write.partitionBy("month").parquet(f"{version}/sales")
    written = spark.read.schema(f"{SALES}, month string").parquet(f"{version}/sales").select("month").distinct().collect()
    after += [r for r in before if r.kind == "sales" and r.part not in months]
    after += [Row(kind="sales", part=r.month, folder=f"{name}/sales/month={r.month}") for r in written]
    after.append(Row(kind="waiting", part=None, folder=f"{name}/waiting"))
    listed = [(r.kind, r.part, r.folder, run, until) for r in after]
    spark.createDataFrame(listed, CONTENTS).coalesce(1).write.parquet(f"{version}/contents")
    publish(spark, out_dir, version)
    return stored_sales(spark, out_dir)


def incremental_sales_mart(
    source: Tables | SparkSession, data_dir: str | None = None, out_dir: str | None = None, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Build a mart from what was known before ``cutoff``, then bring it up to date; ``run`` tells which sales the second run changed.

    ``out_dir`` is a new folder in the warehouse by default.
    """
    t = as_tables(source, data_dir)
    out_dir = out_dir or new_version(default_output_dir(t.spark, "erpwise_sales_history"))
    refresh_sales_mart(t, out_dir=out_dir, until=cutoff)
    return refresh_sales_mart(t, out_dir=out_dir)


INCREMENTAL_SALES_MART_SQL = """
SELECT l.sales_order_detail_id, l.sales_order_id, h.order_date, h.customer_id, c.store_id, h.territory_id, l.product_id,
       p.category_name AS category, l.special_offer_id, l.order_qty, l.line_total AS revenue,
       CAST(l.order_qty * p.standard_cost AS DECIMAL(38,4)) AS cost,
       CAST(l.line_total - l.order_qty * p.standard_cost AS DECIMAL(38,6)) AS margin,
       CASE WHEN greatest(l.modified_date, h.modified_date, c.modified_date, p.modified_date) >= TIMESTAMP '2024-07-01' THEN 2 ELSE 1 END AS run
FROM (SELECT DISTINCT ON (sales_order_detail_id) * FROM sales_order_detail) l
JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
LEFT JOIN sales_customer c ON c.customer_id = h.customer_id
LEFT JOIN product p ON p.product_id = l.product_id"""
