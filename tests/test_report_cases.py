"""Small businesses with expected figures worked out by hand, for the reports that total, count and rank.

Reports with a stated order are compared row by row in that order.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from builders import T0, d, product, tables
from erpwise.plans import (
    customers,
    dashboard,
    inventory,
    manufacturing,
    planning,
    procurement,
    promotions,
    sales,
    stores,
    vendors,
)
from erpwise.sources.audit import missing_reference_audit
from erpwise.sources.loader import sales_mart
from erpwise.sources.versions import current_version


def in_order(df):
    return [tuple(r) for r in df.collect()]


def rows(df):
    return sorted(in_order(df))


@pytest.fixture(scope="module")
def purchases(spark):
    """Two vendors called A, two products called nut, an order of an unknown vendor and a line of an unknown product."""

    def order(i, vendor, total, lines=()):
        names = ("product_id", "order_qty", "unit_price", "line_total", "stocked_qty", "rejected_qty")
        lists = zip(*lines, strict=True) if lines else [None] * len(names)
        row = {"purchase_order_id": i, "vendor_id": vendor, "total_due": total, "order_date": T0}
        return row | {f"lines_{n}": x and list(x) for n, x in zip(names, lists, strict=True)}

    def vendor(i, name, **lists):
        return {"business_entity_id": i, "name": name} | {f"products_{k}": v for k, v in lists.items()}

    return tables(
        spark,
        product=[product(1, "bolt"), product(2, "nut"), product(3, "nut")],
        vendor=[
            vendor(10, "A", product_id=[1, 2, 9], average_lead_time=[15, 16, None]),
            vendor(11, "A", product_id=[1]),
            vendor(20, "B"),
            vendor(30, "C"),
        ],
        purchase_order=[
            order(1, 10, d(7), [
                (1, 2, d(1), d(2), d(2), d(0)), (1, 3, d(2), d(6), d(2), d(1)), (2, 10, d("0.5"), d(5), d(10), d(0)),
            ]),
            order(2, 11, d(3), [(1, 1, d(1), d(1), d(1), d(0))]),
            order(3, 20, d(11), [(3, 4, d("0.25"), d(1), d(3), d(1)), (9, 8, d(1), d(8), d(8), d(0))]),
            order(4, 99, d(100), [(2, 5, d("0.5"), d("2.5"), d(5), d(0))]),
            order(5, 20, None),
        ],
    )


def test_purchases_by_vendor(purchases):
    assert in_order(vendors.vendor_order_count(purchases)) == [("A", 2), ("B", 2)]
    assert in_order(vendors.vendor_spend(purchases)) == [("B", d(11)), ("A", d(10))]
    assert in_order(vendors.vendor_units_ordered(purchases)) == [("A", 16), ("B", 12)]
    assert in_order(procurement.vendor_catalog(purchases)) == [("A", "bolt"), ("A", "bolt"), ("A", "nut")]
    assert in_order(procurement.vendor_product_volume(purchases)) == [("A", "nut", 10, 1), ("A", "bolt", 6, 2), ("B", "nut", 4, 1)]
    assert rows(dashboard.vendor_scorecard(purchases)) == [
        (10, "A", 1, d(7), 15), (11, "A", 1, d(3), None), (20, "B", 2, d(11), None), (30, "C", 0, d(0), None),
    ]


def test_purchases_by_product(purchases):
    assert in_order(procurement.product_units_purchased(purchases)) == [("nut", 19), ("bolt", 6)]
    # 4 / 3 and 1.25 / 3, cut after four places.
    assert in_order(procurement.product_avg_purchase_price(purchases)) == [("bolt", d("1.3333")), ("nut", d("0.4166"))]
    assert in_order(procurement.product_purchase_value(purchases)) == [("nut", d("8.5")), ("bolt", d(9))]
    assert in_order(procurement.product_receipts(purchases)) == [("nut", d(18), d(1)), ("bolt", d(5), d(1))]
    assert in_order(procurement.product_purchase_frequency(purchases)) == [("bolt", 3), ("nut", 3)]
    assert in_order(procurement.procurement_summary(purchases)) == [("bolt", 6, d(5), d(1), d(9)), ("nut", 19, d(18), d(1), d("8.5"))]


def test_lines_of_one_purchase_order(purchases):
    assert rows(procurement.purchase_order_lines(purchases)) == [
        (1, "bolt", 2, d(1), d(2)), (1, "bolt", 3, d(2), d(6)), (1, "nut", 10, d("0.5"), d(5)),
    ]
    assert rows(procurement.purchase_order_lines(purchases, order_id=5)) == []


@pytest.fixture(scope="module")
def shop(spark):
    """Stock in three places, offers that share a name, and orders of people and of stores' accounts."""

    def stock(pid, location, name, quantity):
        return {"product_id": pid, "location_id": location, "location_name": name, "quantity": quantity, "shelf": "S", "bin": 7}

    def line(order, i, pid, offer, quantity, total):
        return {"sales_order_id": order, "sales_order_detail_id": i, "product_id": pid, "special_offer_id": offer,
                "order_qty": quantity, "line_total": d(total)}

    def order(i, customer, total, date):
        return {"sales_order_id": i, "customer_id": customer, "total_due": d(total), "order_date": date}

    january, march = datetime(2022, 1, 31, 23, 59), datetime(2022, 3, 1)
    return tables(
        spark,
        product=[
            product(1, "bolt", cost=2, product_subcategory_id=1, category_name="c", special_offer_ids=[1, 2]),
            product(2, "nut", cost="0.5", product_subcategory_id=2, category_name="c", special_offer_ids=[]),
            product(3, "nut", cost="0.5"),
            product(4, "pin", product_subcategory_id=3, category_name="d", special_offer_ids=[2]) | {"standard_cost": None},
            product(5, "gear"),
        ],
        product_inventory=[
            stock(1, 1, "hall", 4), stock(1, 2, "yard", 2), stock(2, 1, "hall", 3), stock(3, 1, "hall", 3),
            stock(3, 2, "yard", 1), stock(4, 3, "loft", 5), stock(9, 2, "yard", 50),
        ],
        special_offer=[
            {"special_offer_id": i, "description": n, "discount_pct": d(x), "start_date": T0}
            for i, n, x in [(1, "No Discount", 0), (2, "X", "0.1"), (3, "X", "0.2")]
        ],
        store=[{"business_entity_id": 9, "name": "S"}, {"business_entity_id": 8, "name": "T"}],
        sales_customer=[
            {"customer_id": 5, "person_business_entity_id": 1, "first_name": "A", "last_name": "B"},
            {"customer_id": 6, "store_id": 9},
            {"customer_id": 7, "person_business_entity_id": 2, "first_name": "A", "last_name": "B", "store_id": 9},
            {"customer_id": 8, "store_id": 8},
        ],
        sales_order_header=[
            order(1, 5, 10, january), order(2, 6, "1.005", january), order(3, 7, 2, march), order(4, 8, "0.125", march),
            order(5, 7, 1, datetime(2023, 3, 1)),
        ],
        sales_order_detail=[
            line(1, 1, 1, 1, 2, 3), line(1, 1, 1, 1, 2, 3),  # sent twice
            line(2, 2, 2, 2, 1, "0.005"), line(3, 3, 3, 3, 4, 1),
            line(99, 4, 1, 1, 5, 1),  # no such order
        ],
    )


def test_stock_by_product(shop):
    assert in_order(inventory.product_stock(shop)) == [(1, "bolt", 6), (4, "pin", 5), (3, "nut", 4), (2, "nut", 3)]
    assert in_order(inventory.product_placement(shop)) == [
        ("bolt", "hall", "S", 4, 7), ("bolt", "yard", "S", 2, 7), ("nut", "hall", "S", 3, 7), ("nut", "hall", "S", 3, 7),
        ("nut", "yard", "S", 1, 7), ("pin", "loft", "S", 5, 7),
    ]
    assert in_order(inventory.inventory_value(shop)) == [("bolt", 6, d(2), d(12)), ("nut", 7, d("0.5"), d("3.5")), ("pin", 5, None, None)]
    assert rows(inventory.category_avg_cost(shop)) == [("c", d("1.25")), ("d", None)]


def test_stock_by_location(shop):
    assert in_order(inventory.location_stock(shop)) == [("yard", 53), ("hall", 10), ("loft", 5)]
    assert in_order(inventory.product_location_spread(shop)) == [("bolt", 2, 6), ("nut", 2, 7), ("pin", 1, 5)]
    assert rows(inventory.multi_location_products(shop)) == [("bolt", 2), ("nut", 2)]
    assert in_order(inventory.location_assortment(shop)) == [("loft", 1), ("hall", 3), ("yard", 3)]
    assert [r.quantity for r in inventory.top_stock_positions(shop, n=3).collect()] == [5, 4, 3]
    assert rows(dashboard.location_stock_value(shop)) == [("hall", 3, 10, d(11)), ("loft", 1, 5, None), ("yard", 2, 3, d("4.5"))]


def test_orders_by_customer_store_and_month(shop):
    assert in_order(sales.customer_order_count(shop)) == [(7, "A B", 2), (5, "A B", 1)]
    assert in_order(sales.monthly_revenue(shop)) == [(2022, 1, d("11.005")), (2022, 3, d("2.125")), (2023, 3, d(1))]
    assert in_order(stores.store_order_count(shop)) == [("S", 3), ("T", 1)]
    # Halves are rounded away from zero: 4.005, 0.125 and 4.005 / 3.
    assert in_order(stores.store_revenue(shop)) == [("S", d("4.01")), ("T", d("0.13"))]
    assert in_order(stores.store_avg_order_value(shop)) == [("S", d("1.34")), ("T", d("0.13"))]


def test_sold_and_unsold_products(shop):
    assert in_order(sales.category_units_sold(shop)) == [("c", 8)]
    assert rows(sales.unsold_products(shop)) == [("gear",), ("pin",)]
    assert in_order(sales.unsold_product_stock(shop)) == [("pin", 5)]


def test_offers(shop):
    assert in_order(promotions.offer_products(shop)) == [
        ("bolt", "No Discount", d(0), T0), ("bolt", "X", d("0.1"), T0), ("pin", "X", d("0.1"), T0),
    ]
    assert in_order(promotions.offer_units_sold(shop)) == [("No Discount", 7), ("X", 5)]
    assert in_order(promotions.product_offer_units(shop)) == [("bolt", "No Discount", 7), ("nut", "X", 5)]
    assert rows(promotions.offer_units_for_product(shop, product="nut")) == [("nut", "X", 5)]
    assert rows(promotions.offer_units_for_product(shop, product_id=1)) == [("bolt", "No Discount", 7)]
    assert in_order(promotions.offer_revenue(shop)) == [("No Discount", d(4)), ("X", d("1.01"))]
    assert in_order(promotions.offers_by_discount(shop)) == [("X", d("0.2")), ("X", d("0.1")), ("No Discount", d(0))]
    assert in_order(promotions.products_without_offer(shop)) == [("gear",), ("nut",), ("nut",)]


def test_direct_components(spark):
    edges = [(1, 3, 2), (1, 4, "0.5"), (1, 99, 3), (2, 3, 1), (5, 3, 4), (None, 1, 1)]
    t = tables(
        spark,
        product=[product(1, "asm"), product(2, "asm"), product(3, "a", cost="1.5"), product(4, "b", cost=2), product(5, "box")],
        bill_of_materials=[
            {"bill_of_materials_id": i, "product_assembly_id": a, "component_id": c, "per_assembly_qty": d(q)}
            for i, (a, c, q) in enumerate(edges)
        ],
    )
    assert rows(manufacturing.bom_components(t)) == [("asm", "a", d(1)), ("asm", "a", d(2)), ("asm", "b", d("0.5")), ("box", "a", d(4))]
    # A component that no product row describes counts and is needed, but has no cost.
    assert in_order(manufacturing.bom_component_count(t)) == [("asm", 4), ("box", 1)]
    assert in_order(manufacturing.bom_component_demand(t)) == [("asm", d("6.5")), ("box", d(4))]
    assert in_order(manufacturing.bom_material_cost(t)) == [("box", d(6)), ("asm", d("5.5"))]


def test_stock_movements_by_month_and_type(spark):
    january, february = datetime(2022, 1, 31), datetime(2022, 2, 1)
    moves = [(1, 1, january, "S", 5), (1, 1, january, "S", 5), (2, 2, january, "S", 1), (3, 1, january, "P", 2), (4, 1, february, "S", 3), (5, 9, january, "S", 8)]
    names = ("transaction_id", "product_id", "transaction_date", "transaction_type", "quantity")
    t = tables(
        spark,
        product=[product(1, "nut"), product(2, "nut")],
        transaction_history=[dict(zip(names, m, strict=True)) for m in moves],
    )
    assert rows(dashboard.inventory_movements(t)) == [("nut", 2022, 1, "P", 1, 2), ("nut", 2022, 1, "S", 2, 6), ("nut", 2022, 2, "S", 1, 3)]


def _needs(spark, edges, demand, stock):
    return tables(
        spark,
        product=[product(1, "A", make_flag=True)],
        bill_of_materials=[
            {"bill_of_materials_id": i, "product_assembly_id": a, "component_id": c, "per_assembly_qty": d(q)}
            for i, (a, c, q) in enumerate(edges)
        ],
        product_inventory=[{"product_id": p, "location_id": 1, "quantity": q} for p, q in stock.items()],
        sales_order_header=[{"sales_order_id": 1, "status": 1}, {"sales_order_id": 2, "status": 5}],
        sales_order_detail=[
            {"sales_order_id": o, "sales_order_detail_id": 10 * p + o, "product_id": p, "order_qty": q}
            for p, q in demand.items() for o in (1, 2)
        ],
    )


def test_stock_serves_the_whole_need_of_a_product_once(spark):
    # 6 of A are missing.  B is needed by A, by orders and, two levels down, by C, so it waits for C.
    t = _needs(spark, [(1, 2, 2), (1, 3, "0.5"), (3, 2, "0.25"), (2, 4, 1)], {1: 10, 2: 1}, {1: 4, 2: 5, 4: 100})
    assert rows(planning.material_requirements_plan(t)) == [
        (1, True, 10, d(10), 4, d(6)), (2, None, 1, d("13.75"), 5, d("8.75")), (3, None, 0, d(3), 0, d(3)), (4, None, 0, d("8.75"), 100, d(0)),
    ]


def test_nothing_to_plan(spark):
    t = tables(spark)
    assert rows(planning.material_requirements_plan(t)) == rows(planning.product_demand_forecast(t)) == []
    assert rows(planning.replenishment_proposal(t)) == rows(customers.customer_value_scores(t)) == []
    assert [r[1:] for r in rows(missing_reference_audit(t))] == [(0, 0, 0)] * 14


def test_replenishment_takes_the_cheapest_then_fastest_vendor(spark):
    def short(i, reorder, **kw):
        return product(i, "p", make_flag=False, reorder_point=reorder, safety_stock_level=8, **kw)

    def vendor(i, active, least):
        return {"business_entity_id": i, "active_flag": active, "products_product_id": [1], "products_standard_price": [d(2 if active else 1)],
                "products_average_lead_time": [None if i == 10 else 5], "products_min_order_qty": [least]}

    t = tables(
        spark,
        product=[short(1, 10), short(2, 3), short(3, 10, discontinued_date=T0), short(4, 0)],
        product_inventory=[{"product_id": 1, "location_id": 1, "quantity": 2}],
        vendor=[vendor(9, False, 1), vendor(10, True, 1), vendor(11, True, 20), vendor(12, True, 1)],
        purchase_order=[
            {"purchase_order_id": i, "status": s, "lines_product_id": [1, 1], "lines_order_qty": [5, 1], "lines_received_qty": [d("2.5"), d(3)]}
            for i, s in [(1, 2), (2, 4)]
        ],
    )
    assert rows(planning.replenishment_proposal(t)) == [(1, d("4.5"), 6, 11, d(2), 20), (2, d(0), 8, None, None, 8)]


def test_forecast_of_known_months_does_not_see_them(spark):
    def forecasts(recent):
        sold = [(1, datetime(2022, 9, 5), 24), (2, datetime(2022, 1, 5), 24), (1, datetime(2022, 12, 5), recent), (3, datetime(2022, 12, 5), 0)]
        t = tables(
            spark,
            sales_order_header=[{"sales_order_id": i, "order_date": at} for i, (_, at, _) in enumerate(sold)],
            sales_order_detail=[
                {"sales_order_id": i, "sales_order_detail_id": i, "product_id": p, "order_qty": q} for i, (p, _, q) in enumerate(sold)
            ],
        )
        found = in_order(planning.product_demand_forecast(t).orderBy("product_id", "month"))
        assert [r[0] for r in found] == [1] * 6 + [2] * 6
        return [(r[1], r[2], pytest.approx(r[3])) for r in found[:6]]

    # Half of the year's 48 units, at 8 units a month; then 36 of 60 units, at 4 a month.
    assert forecasts(12) == [
        (date(2022, 10, 1), 0, 4.0), (date(2022, 11, 1), 0, 4.0), (date(2022, 12, 1), 12, 4.0),
        (date(2023, 1, 1), None, 2.4), (date(2023, 2, 1), None, 2.4), (date(2023, 3, 1), None, 2.4),
    ]
    assert [r[2] for r in forecasts(1200)[:3]] == [4.0] * 3


def test_equal_customers_share_a_score(spark):
    spends = [10, 20, 20, 40, 50]
    t = tables(spark, sales_order_header=[{"sales_order_id": i, "customer_id": i, "total_due": d(x), "order_date": T0} for i, x in enumerate(spends)])
    assert [r[4:] for r in rows(customers.customer_value_scores(t))] == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (1, 1, 4), (1, 1, 5)]


def test_products_bought_together(spark):
    baskets = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (3, 3), (4, 3)]
    t = tables(spark, sales_order_detail=[{"sales_order_id": o, "sales_order_detail_id": i, "product_id": p} for i, (o, p) in enumerate(baskets)])
    assert rows(customers.products_bought_together(t)) == [(1, 2, 2, 3, 2, 4 / 3), (1, 3, 1, 3, 2, 2 / 3)]


def test_missing_references(purchases):
    found = {r[0]: r[1:] for r in rows(missing_reference_audit(purchases))}
    assert found["purchase_order.lines_product_id"] == (7, 0, 1)
    assert found["purchase_order.vendor_id"] == (5, 0, 1)
    assert found["vendor.products_product_id"] == (4, 0, 1)
    assert found["product.special_offer_ids"] == (0, 0, 0)


def test_sales_mart_keeps_every_line_with_an_order(spark, shop, tmp_path):
    mart = sales_mart(shop, out_dir=str(tmp_path / "mart"))
    got = rows(mart.select("sales_order_detail_id", "customer_id", "store_id", "category", "revenue", "cost", "margin"))
    assert got == [(1, 5, None, "c", d(3), d(4), d(-1)), (2, 6, 9, "c", d("0.005"), d("0.5"), d("-0.495")), (3, 7, 9, None, d(1), d(2), d(-1))]
    assert spark.read.parquet(current_version(spark, str(tmp_path / "mart")) + "/lines_without_order").count() == 1


def test_purchases_by_month_and_shipping_days(spark):
    def order(i, vendor, ordered, shipped):
        return {"purchase_order_id": i, "vendor_id": vendor, "order_date": ordered, "ship_date": shipped, "total_due": d(2)}

    late, early = datetime(2022, 1, 31, 23), datetime(2022, 2, 1, 1)
    t = tables(
        spark,
        vendor=[{"business_entity_id": 1, "name": "A"}, {"business_entity_id": 2, "name": "A", "products_average_lead_time": [3, None, 4]}],
        purchase_order=[order(1, 1, late, early), order(2, 1, T0, datetime(2022, 1, 3)), order(3, 1, T0, None), order(4, 9, early, early)],
    )
    assert rows(dashboard.monthly_purchase_spend(t)) == [(2022, 1, 3, d(6)), (2022, 2, 1, d(2))]
    assert rows(dashboard.vendor_delivery_time(t)) == [(1, "A", 2, d("1.5"), None), (2, "A", 0, None, 3)]


def test_work_location_counts_finished_operations_only(spark):
    day = [datetime(2022, 1, k, 12) for k in range(1, 8)]
    t = tables(
        spark,
        product_inventory=[{"product_id": 1, "location_id": 1, "location_name": n} for n in ("paint", "Paint")],
        work_order=[{
            "work_order_id": 1, "routing_location_id": [1, 1, None], "routing_actual_resource_hrs": [d("1.5"), None, d(9)],
            "routing_planned_cost": [d(10), d(20), d(30)], "routing_actual_cost": [d(11), None, d(30)],
            "routing_scheduled_start_date": [day[0]] * 3, "routing_scheduled_end_date": [day[2]] * 3,
            "routing_actual_start_date": [day[1]] * 3, "routing_actual_end_date": [day[6], None, day[6]],
        }],
    )
    assert rows(dashboard.work_location_performance(t)) == [(1, "Paint", 2, d("1.5"), d(10), d(11), 2, 5)]
