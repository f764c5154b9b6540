"""Reports that search graphs and sets: recalls, doubled accounts, baskets, and the stock ledger."""

from __future__ import annotations

from itertools import combinations

import pytest
from builders import d, tables

from erpwise.operators.components import connected_components
from erpwise.operators.pairs import pairs_within
from erpwise.plans.accounts import duplicate_accounts
from erpwise.plans.customers import frequent_baskets
from erpwise.session import checkpoint_dir
from erpwise.sources.audit import stock_ledger_reconciliation


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def basket_lines(baskets: list[list]) -> list[dict]:
    ids = enumerate((i, p) for i, basket in enumerate(baskets) for p in basket)
    return [{"sales_order_detail_id": k, "sales_order_id": i, "product_id": p, "order_qty": 2} for k, (i, p) in ids]


def test_pairs_of_a_large_group_come_once_each_and_from_many_tasks(spark):
    rows_in = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 5), (2, 3), (3, 1)], "g int, i int")
    found = pairs_within(rows_in, "g", "i", block=10)
    assert sorted(map(tuple, found.collect())) == [(1, a, b) for a, b in combinations(range(60), 2)] + [(2, 3, 5)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert sum(n > 0 for n in pairs_within(rows_in, "g", "i", block=10).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_components_of_a_long_chain_and_a_star(spark):
    checkpoint_dir(spark)
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100 + i, 99) for i in range(1, 40)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long"))
    assert dict(map(tuple, found.collect())) == {i: 10 for i in range(10, 61)} | {99: 99} | {i: 99 for i in range(101, 140)}


def test_accounts_with_nearly_the_same_name(spark):
    names = ["Northern Bicycle Supplies", "  northern  BICYCLE supplies", "Northern Bicycle Supplie", "Southern Cars", "Shop 12", "Shop 21", "ab", "AB", " ", None]
    stores = [{"business_entity_id": i, "name": name} for i, name in enumerate(names)]
    vendors = [{"business_entity_id": 50, "name": "Northern Bicycle Supplies"}]
    people = [{"customer_id": i, "first_name": a, "middle_name": b, "last_name": c} for i, (a, b, c) in enumerate([("Ann", None, "Lee"), (None, "ann", "lee"), ("Ann", "Lee", None)])]
    assert rows(duplicate_accounts(tables(spark, store=stores, vendor=vendors, sales_customer=people))) == [
        ("customer", 0, 0, 2), ("customer", 1, 0, 2), ("store", 0, 0, 3), ("store", 1, 0, 3), ("store", 2, 0, 3), ("store", 6, 6, 2), ("store", 7, 6, 2),
    ]


def test_baskets_of_every_size_at_exactly_the_share(spark):
    baskets = [[1, 2, 3, 3], [3, 2, 1], [1, 2], [4, 5, None], [*range(1, 40)]]
    found = frequent_baskets(tables(spark, sales_order_detail=basket_lines(baskets)), min_share=0.6)
    assert sorted((r.products, r.size, r.orders) for r in found.collect()) == [([1, 2], 2, 4), ([1, 2, 3], 3, 3), ([1, 3], 2, 3), ([2, 3], 2, 3)]
    assert frequent_baskets(tables(spark)).isEmpty()


def test_ledger_against_orders(spark):
    moves = [("sale", 0, 1, 2), ("sale", 1, 1, 2), ("purchase", 5, 1, 4), ("production", 6, 2, None), ("count", 1, 1, 3), ("count", 2, 1, 0)]
    ledger = [{"transaction_id": i, "transaction_type": k, "reference_order_id": o, "product_id": p, "quantity": q} for i, (k, o, p, q) in enumerate(moves)]
    source = tables(
        spark,
        transaction_history=ledger + ledger[:1],
        sales_order_detail=basket_lines([[1], [1], [3]]),
        sales_order_header=[{"sales_order_id": i, "status": s} for i, s in enumerate([5, 4, 5])],
        purchase_order=[{"purchase_order_id": 5, "lines_product_id": [1, 1, None], "lines_stocked_qty": [d(2), d("1.5"), d(9)]}],
        work_order=[{"work_order_id": 6, "product_id": 2, "stocked_qty": 0}],
    )
    assert [(k, o, p, float(a), float(b), float(c)) for k, o, p, a, b, c in rows(stock_ledger_reconciliation(source))] == [
        ("count", 1, 1, 3, 0, 3), ("purchase", 5, 1, 4, 3.5, 0.5), ("sale", 1, 1, 2, 0, 2), ("sale", 2, 3, 0, 2, -2),
    ]
