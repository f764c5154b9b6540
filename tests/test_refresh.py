"""Jobs that add to what earlier runs stored."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from builders import d, product, tables
from test_jobs import scratch

from erpwise.sources import sales_refresh
from erpwise.sources.customer_reach import add_customer_months, customer_reach
from erpwise.sources.sales_refresh import _contents, refresh_sales_mart, stored_sales
from erpwise.sources.tables import Tables
from erpwise.sources.versions import new_version


def on(n: int) -> datetime:
    return datetime(2022, 1, 1) + timedelta(days=n)


def line(i: int, order: int, item: int, changed: int, units: int = 1) -> dict:
    return {
        "sales_order_detail_id": i, "sales_order_id": order, "product_id": item, "order_qty": units, "line_total": d(10 * units), "modified_date": on(changed),
    }


def order(i: int, day: int | None, changed: int, customer: int = 1) -> dict:
    return {"sales_order_id": i, "order_date": None if day is None else on(day), "customer_id": customer, "modified_date": on(changed)}


def shop(spark, lines: list, orders: list, products: list = (), customers: list = ()) -> Tables:
    items = [product(i, f"p{i}", cost=cost, modified_date=on(changed)) for i, cost, changed in products]
    people = [{"customer_id": i, "store_id": store, "modified_date": on(changed)} for i, store, changed in customers]
    return tables(spark, sales_order_detail=lines, sales_order_header=orders, product=items, sales_customer=people)


def sales(df) -> list[tuple]:
    return sorted((r.sales_order_detail_id, r.order_qty, r.store_id, r.cost and int(r.cost), r.run) for r in df.collect())


def folders(spark, out: str) -> dict:
    return {r.part: r.folder for r in _contents(spark, out) if r.kind == "sales"}


def test_sales_follow_later_changes_and_other_months_stay(spark):
    out = scratch()
    first = shop(spark, [line(1, 1, 1, 0), line(1, 1, 1, 0), line(2, 2, 2, 0), line(3, 3, 1, 0)], [order(1, 0, 0), order(2, 40, 0)], [(1, 4, 0)], [(1, 7, 0)])
    assert sales(refresh_sales_mart(first, out_dir=out)) == [(1, 1, 7, 4, 1), (2, 1, 7, None, 1)]
    january = folders(spark, out)["2022-01"]

    # Only the changed rows are given: line 3 finds its late order, line 2 its product, and line 4 an order of the first run.
    second = shop(spark, [line(4, 2, 1, 5, 3)], [order(3, None, 5, 2)], [(2, 6, 5)])
    early = stored_sales(spark, out)
    assert sales(refresh_sales_mart(second, out_dir=out)) == [(1, 1, 7, 4, 1), (2, 1, 7, 6, 2), (3, 1, None, 4, 2), (4, 3, 7, 12, 2)]
    assert sales(early) == [(1, 1, 7, 4, 1), (2, 1, 7, None, 1)]
    assert folders(spark, out)["2022-01"] == january
    assert set(folders(spark, out)) == {"2022-01", "2022-02", "none"}

    # An order that moves to another month takes its lines along; a changed customer reaches all of its sales.
    third = shop(spark, [line(4, 2, 1, 9, 5)], [order(1, 45, 9)], [], [(2, 8, 9)])
    spark.range(1).write.parquet(f"{new_version(out)}/sales")  # a run that broke off
    expected = [(1, 1, 7, 4, 3), (2, 1, 7, 6, 2), (3, 1, 8, 4, 3), (4, 5, 7, 20, 3)]
    assert sales(refresh_sales_mart(third, out_dir=out)) == expected
    assert set(folders(spark, out)) == {"2022-02", "none"}
    assert sales(refresh_sales_mart(third, out_dir=out)) == expected


def test_an_empty_start_and_many_runs(spark, monkeypatch):
    monkeypatch.setattr(sales_refresh, "ARRIVALS_KEPT_APART", 3)
    out = scratch()
    assert sales(refresh_sales_mart(shop(spark, [], []), out_dir=out)) == []
    source = shop(spark, [line(k, 1, 1, k) for k in range(2)], [order(1, 0, 0)], [(1, 2, 0)])
    for k in range(4):
        found = refresh_sales_mart(source, out_dir=out, until=on(k))
    assert sales(found) == [(0, 1, None, 2, 3), (1, 1, None, 2, 4)]
    assert sum(r.kind == "orders" for r in _contents(spark, out)) <= 3


def test_months_can_be_added_and_added_again(spark):
    orders = [order(i, day, 0, customer) for i, (day, customer) in enumerate([(0, 1), (1, 2), (40, 1), (41, 3), (None, 4)])]
    source = shop(spark, [line(i, i, 1, 0) for i in range(5)] * 2, orders)
    out = scratch()
    add_customer_months(source, out_dir=out, until=date(2022, 2, 1))
    for _ in range(2):
        add_customer_months(source, out_dir=out, since=date(2022, 2, 1))
    rows = customer_reach(spark, out).filter("all_categories and all_territories").collect()
    assert {(r.all_months, r.month): r.customers for r in rows} == {
        (True, None): 4, (False, None): 1, (False, date(2022, 1, 1)): 2, (False, date(2022, 2, 1)): 2,
    }


def test_sketches_of_many_customers_stay_close(spark):
    n = 30_000
    frames = dict(shop(spark, [], []).frames)
    ids = spark.range(n)
    for name, columns in {"sales_order_header": ("sales_order_id", "customer_id"), "sales_order_detail": ("sales_order_id", "sales_order_detail_id")}.items():
        schema = frames[name].schema
        frames[name] = ids.selectExpr(*[f"cast({'id' if f.name in columns else 'null'} as {f.dataType.simpleString()}) as {f.name}" for f in schema])
    out = scratch()
    add_customer_months(Tables(spark, frames=frames), out_dir=out)
    assert all(abs(r.customers - n) <= n * 0.05 for r in customer_reach(spark, out).collect())
