"""Load, de-duplication, scan and streaming jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest
from builders import T0, d, table, tables
from conftest import scale_dir
from oracle import duck, rows_of, same_bag
from pyspark.sql import functions as F

from erpwise.plans.sales import product_units_sold
from erpwise.sources.loader import LOAD_ERP_TABLES_SQL, load_erp_tables, loaded_tables, sales_line_dedup, sales_mart
from erpwise.sources.schemas import RAW_SCHEMAS
from erpwise.sources.tables import MissingColumnsError, Tables, conform, scan_table
from erpwise.sources.versions import NoVersionError, current_version, new_version
from erpwise.streaming.stock_movements import STOCK_MOVEMENT_TOTALS_SQL, movement_totals, run_stock_movement_stream


def scratch() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-erpwise-"), "new")


def test_missing_column_is_named(spark):
    df = table(spark, "store", []).drop("sales_person_id")
    with pytest.raises(MissingColumnsError, match="sales_person_id"):
        conform(df, "store")


def test_scan_table_returns_every_row_in_declared_shape(spark):
    folder = scale_dir("odd")
    df = scan_table(spark, folder, "product")
    raw = spark.read.parquet(os.path.join(folder, "product.parquet"))
    assert df.count() == raw.count()
    assert "subcategory" in df.columns and "subcategory_name" not in df.columns
    assert df.schema["subcategory"].dataType.fieldNames() == ["product_subcategory_id", "name", "product_category_id", "category_name"]
    for name in RAW_SCHEMAS:
        assert scan_table(spark, folder, name).count() == spark.read.parquet(os.path.join(folder, f"{name}.parquet")).count()


def test_concurrent_load_matches_a_sequential_one(spark):
    folder = scale_dir("odd")
    one, four = scratch(), scratch()
    sequential = rows_of(load_erp_tables(spark, folder, one, concurrent_tables=1))
    concurrent = rows_of(load_erp_tables(spark, folder, four, concurrent_tables=4))
    assert same_bag(sequential, concurrent)
    for name in RAW_SCHEMAS:
        a, b = loaded_tables(spark, one)[name], loaded_tables(spark, four)[name]
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_load_counts_match_sql_and_runs_keep_apart(spark):
    folder, out = scale_dir("odd"), scratch()
    first = rows_of(load_erp_tables(spark, folder, out))
    expected = [tuple(r) for r in duck(folder).execute(LOAD_ERP_TABLES_SQL).fetchall()]
    assert same_bag(first, expected)
    again = rows_of(load_erp_tables(spark, folder))
    assert same_bag(again, first)
    for name, read, loaded, quarantined in first:
        assert loaded + quarantined <= read
    t = loaded_tables(spark, out)
    assert same_bag(rows_of(product_units_sold(t)), rows_of(product_units_sold(spark, folder)))


def test_load_quarantines_null_keys_and_drops_copies(spark):
    raw, out = scratch(), scratch()
    for name in RAW_SCHEMAS:
        table(spark, name, []).write.parquet(f"{raw}/{name}.parquet")
    store_rows = [{"business_entity_id": 1, "name": "A"}, {"business_entity_id": None, "name": "B"}]
    table(spark, "store", store_rows).write.mode("overwrite").parquet(f"{raw}/store.parquet")
    line = {"sales_order_id": 1, "sales_order_detail_id": 5, "product_id": 1, "order_qty": 1}
    table(spark, "sales_order_detail", [line, dict(line)]).write.mode("overwrite").parquet(f"{raw}/sales_order_detail.parquet")
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in load_erp_tables(spark, raw, out).collect()}
    assert counts["store"] == (2, 1, 1)
    assert counts["sales_order_detail"] == (2, 1, 0)
    assert counts["product"] == (0, 0, 0)


def test_rows_without_an_id_are_no_copies(spark):
    raw = scratch()
    for name in RAW_SCHEMAS:
        same = [{"quantity": 1}] * 3 if name == "transaction_history" else []
        table(spark, name, same).write.parquet(f"{raw}/{name}.parquet")
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in load_erp_tables(spark, raw).collect()}
    assert counts["transaction_history"] == (3, 0, 3)


def test_sales_line_dedup_is_idempotent(spark):
    folder = scale_dir("odd")
    clean = sales_line_dedup(spark, folder, scratch())
    raw = spark.read.parquet(os.path.join(folder, "sales_order_detail.parquet"))
    assert clean.count() == raw.select("sales_order_detail_id").distinct().count()
    assert clean.exceptAll(raw).count() == 0
    again = sales_line_dedup(Tables(spark, frames={"sales_order_detail": clean}), out_dir=scratch())
    assert same_bag(rows_of(again), rows_of(clean))


def test_stream_totals_survive_restart_late_rows_and_copies(spark):
    base, out = scratch(), scratch()
    arrivals = f"{base}/arrivals"
    ckpt = f"{base}/checkpoint"

    def move(tid, pid, kind, qty, day, arrive):
        return {"transaction_id": tid, "product_id": pid, "transaction_type": kind, "quantity": qty,
                "actual_cost": d(qty), "transaction_date": T0 + timedelta(days=day),
                "modified_date": T0 + timedelta(days=arrive)}

    first = [move(1, 1, "sale", 2, 0, 0), move(2, 1, "sale", 3, 1, 1), move(3, 2, "purchase", 5, 1, 1)]
    second = [move(4, 1, "sale", 1, -200, 2), dict(first[1]), move(5, 2, "purchase", 1, 2, 2)]
    table(spark, "transaction_history", first).write.mode("append").parquet(arrivals)
    run_stock_movement_stream(spark, arrivals, out, ckpt, max_files_per_trigger=1)
    table(spark, "transaction_history", second).write.mode("append").parquet(arrivals)
    result = run_stock_movement_stream(spark, arrivals, out, ckpt, max_files_per_trigger=1)
    got = {(r.product_id, r.transaction_type): (r.movements, r.quantity) for r in result.collect()}
    assert got == {(1, "sale"): (3, 6), (2, "purchase"): (2, 6)}
    static = movement_totals(spark.read.parquet(arrivals))
    assert same_bag(rows_of(result), rows_of(static.select(*result.columns)))


def test_stream_matches_sql_over_whole_table(spark):
    folder, base = scale_dir("sf0.001"), scratch()
    history = spark.read.parquet(os.path.join(folder, "transaction_history.parquet"))
    for year in (2021, 2022, 2023, 2024, 2025):
        arrived = F.year("modified_date")
        if year == 2021:
            part = history.filter(arrived <= year)
        elif year == 2025:
            part = history.filter(arrived >= year)
        else:
            part = history.filter(arrived == year)
        part.write.mode("append").parquet(f"{base}/arrivals")
    result = run_stock_movement_stream(spark, f"{base}/arrivals", f"{base}/out", f"{base}/ckpt", max_files_per_trigger=2)
    expected = [tuple(r) for r in duck(folder).execute(STOCK_MOVEMENT_TOTALS_SQL).fetchall()]
    assert same_bag(rows_of(result), expected)


def test_a_rerun_replaces_the_output_and_a_broken_one_leaves_it(spark):
    def shop(units: int) -> Tables:
        line = {"sales_order_id": 1, "sales_order_detail_id": 1, "product_id": 1, "order_qty": units}
        return tables(spark, sales_order_detail=[line, line], sales_order_header=[{"sales_order_id": 1, "customer_id": 1}])

    def raw(units: int) -> str:
        folder = scratch()
        for name, frame in shop(units).frames.items():
            frame.write.parquet(f"{folder}/{name}.parquet")
        return folder

    out = scratch()
    for job, name in ((sales_line_dedup, "sales_order_detail"), (sales_mart, "sales")):
        first = job(shop(2), out_dir=f"{out}/{name}")
        job(shop(3), out_dir=f"{out}/{name}")
        spark.range(1).write.parquet(f"{new_version(f'{out}/{name}')}/{name}")  # a run that broke off
        assert [r.order_qty for r in spark.read.parquet(f"{current_version(spark, f'{out}/{name}')}/{name}").collect()] == [3]
        assert [r.order_qty for r in first.collect()] == [2]
    with pytest.raises(NoVersionError):
        loaded_tables(spark, f"{out}/load")
    for units in (2, 3):
        load_erp_tables(spark, raw(units), f"{out}/load")
        assert [r.order_qty for r in loaded_tables(spark, f"{out}/load")["sales_order_detail"].collect()] == [units]
