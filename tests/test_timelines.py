"""Hand-computed cases of the reports that follow things through time, and of those on dependencies."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from builders import d, product, tables
from erpwise.plans.timelines import (
    UNITS_TOGETHER,
    fifo_stock_cost,
    margin_at_last_purchase_price,
    repeat_purchase_curve,
    stock_level_history,
    work_location_peak_load,
)


def day(n: int, hour: int = 0) -> datetime:
    return datetime(2022, 1, 1, hour) + timedelta(days=n - 1)


def move(i: int, n: int, kind: str, quantity: int, cost=0, product_id: int = 1) -> dict:
    return {"transaction_id": i, "product_id": product_id, "transaction_date": day(n), "transaction_type": kind, "quantity": quantity, "actual_cost": d(cost)}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_oldest_units_leave_first(spark):
    history = [
        move(1, 1, "purchase", 3, 10), move(2, 2, "purchase", 5, 12), move(2, 2, "purchase", 5, 12), move(3, 1, "sale", 4), move(4, 3, "sale", 6),
        move(5, 4, "sale", 2), move(6, 4, "count", 9), move(7, 4, "purchase", -1, 5),
        move(8, 1, "production", 2, 99, 2), move(9, 1, "sale", 2, 0, 2), move(10, 1, "production", 2, 99, 3), move(11, 1, "sale", 2, 0, 3),
    ]
    found = fifo_stock_cost(tables(spark, transaction_history=history, product=[product(2, "made", cost=7)]))
    assert [(r[0], r[4], r[5]) for r in sorted(map(tuple, found.collect()))] == [
        (3, 4, d("42.0000")), (4, 4, d("48.0000")), (5, 0, None), (9, 2, d("14.0000")), (11, 2, None),
    ]


def test_costs_of_movements_that_reach_over_many_stretches(spark):
    n = 3 * UNITS_TOGETHER + 7
    history = [move(1, 1, "purchase", n, 2), move(2, 2, "purchase", n, 3), move(3, 1, "sale", n + 1), move(4, 2, "sale", 5 * n)]
    found = fifo_stock_cost(tables(spark, transaction_history=history))
    assert [(r[0], r[4], r[5]) for r in sorted(map(tuple, found.collect()))] == [(3, n + 1, d(2 * n + 3)), (4, n - 1, d(3 * (n - 1)))]


def test_stock_is_worked_out_backwards(spark):
    history = [move(1, 1, "purchase", 5), move(2, 1, "sale", 2), move(3, 4, "sale", 1), move(3, 4, "sale", 1), move(4, 5, "count", 50), move(5, 2, "production", 3, 0, 2)]
    stock = [{"product_id": 1, "location_id": k, "quantity": 4} for k in (1, 2)]
    found = stock_level_history(tables(spark, transaction_history=history, product_inventory=stock))
    assert rows(found) == [(1, date(2022, 1, 1), 5, 2, 9), (1, date(2022, 1, 4), 0, 1, 8), (2, date(2022, 1, 2), 3, 0, 0)]


def test_margin_uses_only_earlier_prices(spark):
    def bought(i: int, when: datetime, *lines: tuple) -> dict:
        return {"purchase_order_id": i, "order_date": when, "lines_product_id": [p for p, _ in lines], "lines_unit_price": [x and d(x) for _, x in lines]}

    purchases = [bought(1, day(5), (1, 3), (1, 4), (None, 9), (1, None)), bought(2, day(100), (1, 6)), bought(3, day(400), (1, 9))]
    orders = [{"sales_order_id": i, "order_date": when} for i, when in enumerate([day(5), day(5, 1), day(100), day(101), day(390)])]
    lines = [{"sales_order_id": i, "sales_order_detail_id": i, "product_id": 1, "order_qty": 2, "line_total": d(20)} for i in range(6)]
    found = margin_at_last_purchase_price(tables(spark, purchase_order=purchases, sales_order_header=orders, sales_order_detail=lines + lines[:2]))
    assert [(r[0], r[5], r[6], r[7]) for r in sorted(map(tuple, found.collect()))] == [
        (0, None, None, None), (1, day(5), 4, 12), (2, day(5), 4, 12), (3, day(100), 6, 8), (4, day(100), 6, 8),
    ]


def test_peak_goes_on_when_one_operation_follows_another(spark):
    def order(i: int, location: int | None, *times: tuple) -> dict:
        starts, ends = zip(*times, strict=True)
        return {"work_order_id": i, "routing_location_id": [location] * len(times), "routing_actual_start_date": [*starts], "routing_actual_end_date": [*ends]}

    orders = [
        order(1, 1, (day(1), day(3)), (day(2), day(5)), (day(3), day(4)), (day(9), day(9)), (day(9), None)),
        order(2, 2, (day(1), day(2)), (day(1), day(2)), (day(6), day(7)), (day(6), day(7))), order(3, None, (day(1), day(2))), {"work_order_id": 4},
    ]
    assert rows(work_location_peak_load(tables(spark, work_order=orders))) == [(1, 3, 2, day(2), day(4)), (2, 4, 2, day(1), day(2))]


def test_customers_who_still_wait_count_while_they_wait(spark):
    orders = [(1, day(1)), (1, day(3)), (1, day(4)), (2, day(5)), (3, day(1)), (4, day(6, 9)), (4, day(6, 8))]
    header = [{"sales_order_id": k, "customer_id": c, "order_date": when} for k, (c, when) in enumerate(orders)]
    assert rows(repeat_purchase_curve(tables(spark, sales_order_header=header[:5] + [{"sales_order_id": 9, "customer_id": 2, "order_date": None}]))) == [(2, 1, 2, 0.5)]
    assert rows(repeat_purchase_curve(tables(spark, sales_order_header=header))) == [(0, 1, 4, 0.25), (2, 1, 2, 0.625)]
