"""Hand-computed cases: boundaries, nulls, ties, copies and the repeat-per-match definitions.

Every input here is a handful of rows built by the test, with expected values
worked out by hand from each report's definition.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from builders import d, product, T0, table, tables
from erpwise.plans import dashboard, inventory, manufacturing, procurement, promotions, sales, stores, vendors
from erpwise.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def vendor(vid, name, **lists):
    row = {"business_entity_id": vid, "name": name}
    row.update({f"products_{k}": v for k, v in lists.items()})
    return row


def order(poid, vendor_id, total=0, **lines):
    row = {"purchase_order_id": poid, "vendor_id": vendor_id, "total_due": d(total), "order_date": T0}
    row.update({f"lines_{k}": v for k, v in lines.items()})
    return row


def test_integer_mean_truncates(spark):
    t = tables(spark, vendor=[vendor(1, "A", product_id=[1, 2, 3], average_lead_time=[15, 16, None])])
    assert rows(vendors.vendor_lead_time(t)) == [("A", 15)]


def test_money_mean_truncates(spark):
    prices = [d(0), d(1), d(1)]
    t = tables(spark, vendor=[vendor(1, "A", product_id=[1, 2, 3], standard_price=prices)])
    assert rows(vendors.vendor_avg_price(t)) == [("A", Decimal("0.6666"))]


def test_catalogue_entries_survive_a_missing_list(spark):
    t = tables(spark, vendor=[vendor(1, "A", product_id=[1, 2])])
    assert rows(vendors.vendor_lead_time(t)) == [("A", None)]
    assert rows(vendors.vendor_assortment(t)) == [("A", 2)]


def test_mismatched_line_key_and_its_correction(spark):
    t = tables(
        spark,
        vendor=[vendor(10, "A"), vendor(20, "B")],
        purchase_order=[
            order(1, 10),
            order(2, 20, purchase_order_detail_id=[1], received_qty=[d(10)], rejected_qty=[d(3)], order_qty=[10]),
        ],
    )
    assert rows(vendors.vendor_received_by_line_id(t)) == [("A", Decimal("10.00"))]
    assert rows(vendors.vendor_rejected_units(t)) == [("B", Decimal("3.00"))]


def test_top_purchase_orders_break_ties_by_id(spark):
    t = tables(
        spark,
        vendor=[vendor(10, "A")],
        purchase_order=[order(3, 10, 5), order(1, 10, 5), order(2, 10, 9), order(4, 99, 100)],
    )
    assert [r.purchase_order_id for r in vendors.top_purchase_orders(t, n=2).collect()] == [2, 1]


def test_vendor_price_trend_truncates_and_splits_quarters(spark):
    def dated(poid, vendor_id, when, **lines):
        row = order(poid, vendor_id, **lines)
        row["order_date"] = when
        return row

    march, april = datetime(2022, 3, 31, 23, 59), datetime(2022, 4, 1)
    t = tables(
        spark,
        product=[product(1, "bolt"), product(2, "nut")],
        vendor=[vendor(10, "A"), vendor(11, "A"), vendor(20, "B")],
        purchase_order=[
            # Prices 1, 1 and 0 over 2 + 1 + 1 units: mean price 0.6666, unit cost 3 / 4 = 0.75.
            dated(1, 10, march, product_id=[1, 1], order_qty=[2, 1], unit_price=[d(1), d(1)], line_total=[d(2), d(1)]),
            dated(2, 11, march, product_id=[1], order_qty=[1], unit_price=[d(0)], line_total=[d(0)]),
            # The next quarter, a line without a price and a line of an unknown product.
            dated(3, 10, april, product_id=[1, 1, 9], order_qty=[3, 0, 5], unit_price=[d(2), None, d(4)],
                  line_total=[d(6), d(0), d(20)]),
            # Zero units leave the unit cost undefined.
            dated(4, 20, april, product_id=[2], order_qty=[0], unit_price=[d("2.5")], line_total=[d(0)]),
        ],
    )
    assert rows(vendors.vendor_price_trend(t)) == [
        ("A", "bolt", 2022, 1, 3, 4, Decimal("0.6666"), Decimal("0.0000"), Decimal("1.0000"), Decimal("0.7500")),
        ("A", "bolt", 2022, 2, 2, 3, Decimal("2.0000"), Decimal("2.0000"), Decimal("2.0000"), Decimal("2.0000")),
        ("B", "nut", 2022, 2, 1, 0, Decimal("2.5000"), Decimal("2.5000"), Decimal("2.5000"), None),
    ]


def test_work_order_lateness_by_month(spark):
    def wo(i, pid, due, end):
        return {"work_order_id": i, "product_id": pid, "order_qty": 1, "due_date": due, "end_date": end}

    jan = datetime(2022, 1, 10, 12)
    t = tables(
        spark,
        product=[product(1, "frame"), product(2, "frame"), product(3, "wheel")],
        work_order=[
            wo(1, 1, jan, jan + timedelta(days=3)),  # 3 days late
            wo(2, 2, jan, jan + timedelta(hours=2)),  # late the same day: 0 days
            wo(3, 1, jan, jan - timedelta(days=1)),  # early
            wo(4, 1, jan, None),  # open, so not late
            wo(5, 3, datetime(2022, 2, 1), datetime(2022, 2, 1)),  # on time
            wo(6, 3, None, jan),  # no due date: its own group, never late
            wo(7, 9, jan, jan + timedelta(days=30)),  # unknown product drops out
        ],
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in manufacturing.work_order_lateness_by_month(t).collect()}
    assert got == {
        ("frame", 2022, 1): (4, 3, 2, Decimal("50.00"), 1),
        ("wheel", 2022, 2): (1, 1, 0, Decimal("0.00"), None),
        ("wheel", None, None): (1, 1, 0, Decimal("0.00"), None),
    }


def test_stock_turnover(spark):
    def line(i, pid, qty):
        return {"sales_order_id": 1, "sales_order_detail_id": i, "product_id": pid, "order_qty": qty}

    def inv(pid, loc, qty):
        return {"product_id": pid, "location_id": loc, "quantity": qty}

    t = tables(
        spark,
        product=[product(1, "bolt"), product(2, "nut"), product(3, "nut"), product(4, "gear"), product(5, "pin")],
        sales_order_detail=[line(1, 1, 2), line(1, 1, 2), line(2, 1, 1), line(3, 2, 1), line(4, 4, 5), line(5, 9, 50)],
        product_inventory=[inv(1, 1, 4), inv(1, 2, 2), inv(2, 1, 3), inv(3, 1, 3), inv(5, 1, 10)],
    )
    got = {r.product: (r.sold, r.stock, r.turnover_pct) for r in inventory.stock_turnover(t).collect()}
    assert got == {
        "bolt": (3, 6, Decimal("50.00")),  # the resent line counts once
        "nut": (1, 6, Decimal("16.67")),  # namesakes merge; 16.666... rounds up
        "gear": (5, 0, None),  # no stock: no turnover
        "pin": (0, 10, Decimal("0.00")),  # the slow mover
    }


def test_stock_threshold_is_strict(spark):
    t = tables(
        spark,
        product=[product(1, "p99"), product(2, "p100"), product(3, "none")],
        product_inventory=[
            {"product_id": 1, "location_id": 1, "quantity": 99},
            {"product_id": 2, "location_id": 1, "quantity": 60},
            {"product_id": 2, "location_id": 2, "quantity": 40},
        ],
    )
    assert rows(inventory.low_stock_products(t)) == [("p99", 99)]


def test_price_band_bounds(spark):
    prices = [d("499.99"), d(500), d(1500), d("1500.01"), None]
    t = tables(spark, product=[product(i, f"p{i}", list_price=p) for i, p in enumerate(prices)])
    got = {r.product: r.price_band for r in inventory.product_price_bands(t).collect()}
    assert got == {"p0": "Cheap", "p1": "Medium", "p2": "Medium", "p3": "Expensive", "p4": "Expensive"}


def test_top_products_ties_rank_by_name(spark):
    names = ["F", "B", "D", "A", "E", "C"]
    cat = {"product_subcategory_id": 1, "category_name": "Bikes"}
    t = tables(
        spark,
        product=[product(i, n, **cat) for i, n in enumerate(names)],
        sales_order_detail=[
            {"sales_order_id": 1, "sales_order_detail_id": i, "product_id": i, "order_qty": 1, "line_total": d(5)}
            for i in range(len(names))
        ],
    )
    got = [(r.product, r.rn) for r in inventory.top_products_per_category(t).orderBy("rn").collect()]
    assert got == [("A", 1), ("B", 2), ("C", 3), ("D", 4), ("E", 5)]


def test_delivery_efficiency_rounds_half_up(spark):
    t = tables(
        spark,
        product=[product(1, "p")],
        purchase_order=[order(1, 10, product_id=[1], order_qty=[32], stocked_qty=[d(1)])],
    )
    assert rows(procurement.delivery_efficiency(t)) == [("p", 32, Decimal("1.00"), Decimal("3.13"))]


def _fan_out(spark):
    return tables(
        spark,
        vendor=[vendor(10, "V")],
        product=[product(1, "p", cost=2)],
        purchase_order=[
            order(1, 10, product_id=[1, 1], order_qty=[1, 1]),
            order(2, 10, product_id=[1], order_qty=[1]),
        ],
        product_inventory=[
            {"product_id": 1, "location_id": 1, "location_name": "L1", "quantity": 10},
            {"product_id": 1, "location_id": 2, "location_name": "L2", "quantity": 5},
        ],
    )


def test_purchase_fan_out_as_written_and_once(spark):
    t = _fan_out(spark)
    assert rows(procurement.vendor_location_stock(t)) == [("V", "p", "L1", 30), ("V", "p", "L2", 15)]
    assert rows(procurement.vendor_stock_value(t)) == [("V", "p", Decimal("2.0000"), 45, Decimal("90.0000"))]
    assert rows(procurement.vendor_stock_value_once(t)) == [("V", "p", Decimal("2.0000"), 15, Decimal("30.0000"))]
    assert rows(procurement.vendor_location_stock_once(t)) == [("V", "p", "L1", 10), ("V", "p", "L2", 5)]
    assert rows(procurement.vendor_stock_value_for_product(t, product="p")) == rows(procurement.vendor_stock_value(t))
    assert rows(procurement.vendor_stock_value_for_product(t, product="other")) == []


def _bom_root(spark):
    return tables(
        spark,
        product=[product(1, "asm"), product(2, "comp")],
        bill_of_materials=[
            {"bill_of_materials_id": 1, "product_assembly_id": 1, "component_id": 2, "per_assembly_qty": d(1)},
            {"bill_of_materials_id": 2, "product_assembly_id": None, "component_id": 2, "per_assembly_qty": d(1)},
        ],
        product_inventory=[{"product_id": 2, "location_id": 1, "quantity": 7}],
    )


def test_bom_root_rows(spark):
    t = _bom_root(spark)
    assert rows(manufacturing.component_where_used(t)) == [("comp", "asm")]
    assert rows(manufacturing.component_usage_count(t)) == [("comp", 2)]
    assert rows(manufacturing.component_stock(t)) == [("comp", 14)]
    assert rows(manufacturing.component_stock_once(t)) == [("comp", 7)]


def test_missing_component_stock(spark):
    t = tables(
        spark,
        product=[product(1, "asm"), product(2, "comp")],
        bill_of_materials=[{"bill_of_materials_id": 1, "product_assembly_id": 1, "component_id": 2, "per_assembly_qty": d(2)}],
    )
    assert rows(manufacturing.bom_stock_coverage(t)) == []
    assert rows(manufacturing.component_sufficiency(t)) == [(1, 2, "asm", "comp", Decimal("2.00"), 0, False)]


def test_routing_grain_and_zero_output(spark):
    t = tables(
        spark,
        product=[product(1, "p"), product(2, "q")],
        work_order=[
            {"work_order_id": 1, "product_id": 1, "stocked_qty": 10, "routing_planned_cost": [d(30), d(20)]},
            {"work_order_id": 2, "product_id": 1, "stocked_qty": 5},
            {"work_order_id": 3, "product_id": 2, "stocked_qty": 0, "routing_planned_cost": [d(4)]},
            {"work_order_id": 4, "product_id": 1, "stocked_qty": 7, "routing_actual_cost": [d(9)]},
        ],
    )
    got = rows(manufacturing.production_unit_cost(t))
    assert got == [("p", Decimal("50.0000"), 10, Decimal("5.00")), ("q", Decimal("4.0000"), 0, None)]


def test_bom_fan_out_of_output(spark):
    bom = [
        {"bill_of_materials_id": i, "product_assembly_id": 1, "component_id": c, "per_assembly_qty": d(1)}
        for i, c in [(1, 2), (2, 3)]
    ]
    t = tables(
        spark,
        product=[product(1, "asm"), product(2, "a"), product(3, "b")],
        bill_of_materials=bom,
        work_order=[{"work_order_id": 1, "product_id": 1, "stocked_qty": 10}],
    )
    assert rows(manufacturing.output_vs_complexity(t)) == [("asm", 20, 2)]
    assert rows(manufacturing.output_vs_complexity_once(t)) == [("asm", 10, 2)]


def test_bom_explosion_sums_paths(spark):
    def edge(i, a, c, q, end=None):
        return {"bill_of_materials_id": i, "product_assembly_id": a, "component_id": c, "per_assembly_qty": d(q), "end_date": end}

    t = tables(
        spark,
        product=[product(1, "a", cost=0), product(2, "b", cost=0), product(3, "c", cost="1.5")],
        bill_of_materials=[
            edge(1, 1, 2, 2),
            edge(2, 2, 3, 3),
            edge(3, 1, 3, 1),
            edge(4, 1, 3, "0.5"),
            edge(5, 1, 4, 9, end=T0),
        ],
    )
    got = rows(manufacturing.bom_explosion(t))
    assert got == [
        (1, 2, 1, Decimal("2.000000")),
        (1, 3, 1, Decimal("7.500000")),
        (2, 3, 1, Decimal("3.000000")),
    ]
    cost = rows(manufacturing.bom_rollup_cost(t))
    # Without a quantity, a component can't be counted.
    t.frames["bill_of_materials"] = t["bill_of_materials"].unionByName(table(spark, "bill_of_materials", [edge(6, 2, 9, 1) | {"per_assembly_qty": None}]))
    assert rows(manufacturing.bom_explosion(Tables(spark, frames=t.frames))) == got
    assert cost == [(1, 1, 0, Decimal("11.250000")), (2, 1, 0, Decimal("4.500000"))]


def test_deep_bom_quantities_are_exact(spark):
    def chain(*quantities):
        return tables(
            spark,
            product=[product(len(quantities) + 1, "leaf", cost=1)],
            bill_of_materials=[
                {"bill_of_materials_id": i, "product_assembly_id": i, "component_id": i + 1, "per_assembly_qty": d(q)}
                for i, q in enumerate(quantities, 1)
            ],
        )

    small = {r[:2]: r[3] for r in rows(manufacturing.bom_explosion(chain(*["0.05"] * 7, *[100] * 5)))}
    assert small[1, 13] == Decimal("7.812500")
    large = {r[0]: r[3] for r in rows(manufacturing.bom_rollup_cost(chain(*[100] * 6)))}
    assert large[1] == Decimal(10) ** 12


def test_complexity_with_namesakes_and_repeated_rows(spark):
    def part(i, a, c):
        return {"bill_of_materials_id": i, "product_assembly_id": a, "component_id": c, "per_assembly_qty": d(1)}

    t = tables(
        spark,
        product=[product(1, "asm"), product(2, "asm"), product(3, "a"), product(4, "b")],
        bill_of_materials=[part(1, 1, 3), part(2, 1, 3), part(3, 1, 4), part(4, 2, 3)],
        sales_order_detail=[
            {"sales_order_id": 1, "sales_order_detail_id": i, "product_id": p, "order_qty": q} for i, p, q in [(1, 1, 5), (2, 2, 7), (2, 2, 7)]
        ],
    )
    # Product 1 has three BOM rows and product 2 one: 5 * 3 + 7.
    assert rows(manufacturing.sales_vs_complexity(t)) == [("asm", 22, 2)]
    assert rows(manufacturing.sales_vs_complexity_once(t)) == [("asm", 12, 2)]


def test_orders_of_customers_and_stores(spark):
    line = {"sales_order_id": 1, "sales_order_detail_id": 1, "product_id": 1, "order_qty": 2, "line_total": d(3)}
    t = tables(
        spark,
        product=[product(1, "p", product_subcategory_id=1, category_name="c"), product(2, "q", product_subcategory_id=2, category_name="c")],
        store=[{"business_entity_id": 9, "name": "S"}],
        sales_customer=[{"customer_id": 5, "person_business_entity_id": 1, "first_name": "A", "last_name": "B", "store_id": 9}],
        sales_order_header=[{"sales_order_id": o, "customer_id": 5, "total_due": d(1), "order_date": T0} for o in (1, 2)],
        sales_order_detail=[
            line,
            dict(line),  # sent again
            line | {"sales_order_detail_id": 2},
            line | {"sales_order_id": 2, "sales_order_detail_id": 3, "product_id": 2},
            line | {"sales_order_id": 3, "sales_order_detail_id": 4},  # no such order
        ],
    )
    assert rows(sales.customer_order_contents(t)) == [("A B", "p", 4, 1), ("A B", "q", 2, 2)]
    assert rows(dashboard.customer_category_sales(t)) == [(5, "c", 2, 6, Decimal("9.000000"))]
    assert rows(stores.store_product_history(t, store="S")) == [("S", "p", 4), ("S", "q", 2)]
    assert rows(stores.store_channel_products(t)) == [("p", 4), ("q", 2)]
    assert rows(stores.store_units_bought(t)) == [("S", 6)]


def test_bom_explosion_as_of_takes_rows_in_force(spark):
    def edge(i, a, c, q, start, end=None):
        return {
            "bill_of_materials_id": i,
            "product_assembly_id": a,
            "component_id": c,
            "per_assembly_qty": d(q),
            "start_date": start,
            "end_date": end,
        }

    day = timedelta(days=1)
    t = tables(
        spark,
        bill_of_materials=[
            edge(1, 1, 2, 2, T0),
            edge(2, 2, 3, 3, T0, end=T0 + 10 * day),  # replaced on day 10 by row 3
            edge(3, 2, 3, 5, T0 + 10 * day),
            edge(4, 1, 4, 1, T0 + 20 * day),  # added on day 20
            edge(5, 1, 5, 7, T0, end=T0 + 5 * day),  # dropped on day 5
        ],
    )

    def at(when=None):
        return rows(manufacturing.bom_explosion_as_of(t, as_of=when))

    assert at(T0 + 2 * day) == [
        (1, 2, 1, Decimal("2.000000")),
        (1, 3, 2, Decimal("6.000000")),
        (1, 5, 1, Decimal("7.000000")),
        (2, 3, 1, Decimal("3.000000")),
    ]
    # On day 10 row 2 has ended and row 3 has started.
    assert at(T0 + 10 * day) == [(1, 2, 1, Decimal("2.000000")), (1, 3, 2, Decimal("10.000000")), (2, 3, 1, Decimal("5.000000"))]
    # The default is the latest start date: day 20.
    assert at() == [
        (1, 2, 1, Decimal("2.000000")),
        (1, 3, 2, Decimal("10.000000")),
        (1, 4, 1, Decimal("1.000000")),
        (2, 3, 1, Decimal("5.000000")),
    ]
    assert at(T0 - day) == []


def _people(spark, with_copy=False):
    offers = [
        {"special_offer_id": 1, "description": "No Discount", "discount_pct": d(0)},
        {"special_offer_id": 2, "description": "X", "discount_pct": d("0.1")},
    ]
    customers = [
        {"customer_id": 1, "person_business_entity_id": 1, "first_name": "Ann", "last_name": None},
        {"customer_id": 2, "person_business_entity_id": 2, "first_name": "Ann", "last_name": None},
        {"customer_id": 3, "person_business_entity_id": None},
    ]
    headers = [
        {"sales_order_id": oid, "customer_id": cid, "total_due": d(10), "order_date": T0}
        for oid, cid in [(1, 1), (2, 2), (3, 3)]
    ]
    lines = []
    for oid in (1, 2):
        for offer in (1, 2):
            lines.append(
                {"sales_order_id": oid, "sales_order_detail_id": oid * 10 + offer, "product_id": 1,
                 "special_offer_id": offer, "order_qty": 1, "line_total": d(1)}
            )
    if with_copy:
        lines.append(dict(lines[0]))
    return tables(spark, special_offer=offers, sales_customer=customers, sales_order_header=headers,
                  sales_order_detail=lines, product=[product(1, "p")])


def test_null_name_part_and_namesakes(spark):
    t = _people(spark)
    assert rows(sales.customer_spend(t)) == [(1, "Ann ", Decimal("10.0000")), (2, "Ann ", Decimal("10.0000"))]
    assert rows(promotions.customer_offer_usage(t)) == [("Ann ", "X", 2)]


def test_resent_copies_count_once(spark):
    t = _people(spark, with_copy=True)
    assert rows(sales.product_units_sold(t)) == [("p", 4)]
    assert rows(promotions.offer_usage(t)) == [("No Discount", 2), ("X", 2)]


def test_idle_accounts_and_idle_stores(spark):
    t = tables(
        spark,
        store=[{"business_entity_id": s, "name": n} for s, n in [(1, "A"), (2, "B"), (3, "C")]],
        sales_customer=[{"customer_id": c, "store_id": s} for c, s in [(11, 1), (12, 1), (21, 2), (22, 2)]],
        sales_order_header=[{"sales_order_id": 1, "customer_id": 11, "total_due": d(1), "order_date": T0}],
    )
    assert rows(stores.store_accounts_without_orders(t)) == [("A",), ("B",), ("B",)]
    assert rows(stores.stores_without_orders(t)) == [(2, "B"), (3, "C")]


def test_no_stores(spark):
    t = tables(spark)
    assert rows(stores.store_count(t)) == [(0,)]
    assert rows(stores.stores_per_salesperson(t)) == []
    assert rows(dashboard.kpi_summary(t)) == [(Decimal("0.0000"), 0, 0, Decimal("0.0000"), Decimal("0.0000"), 0)]


def test_late_rate_ignores_open_orders(spark):
    due = T0 + timedelta(days=5)
    t = tables(
        spark,
        product=[product(1, "p")],
        work_order=[
            {"work_order_id": 1, "product_id": 1, "order_qty": 4, "stocked_qty": 3, "scrapped_qty": 1,
             "due_date": due, "end_date": due + timedelta(days=1)},
            {"work_order_id": 2, "product_id": 1, "order_qty": 4, "stocked_qty": 4, "scrapped_qty": 0,
             "due_date": due, "end_date": None},
            {"work_order_id": 3, "product_id": 1, "order_qty": 4, "stocked_qty": 4, "scrapped_qty": 0,
             "due_date": due, "end_date": due},
        ],
    )
    assert rows(dashboard.production_performance(t)) == [("p", 3, 12, 11, 1, Decimal("8.33"), Decimal("33.33"))]


def test_monthly_sales_and_production_fills_zero(spark):
    t = tables(
        spark,
        sales_order_header=[{"sales_order_id": 1, "customer_id": 1, "total_due": d(5), "order_date": datetime(2022, 1, 3)}],
        work_order=[{"work_order_id": 1, "product_id": 1, "stocked_qty": 7, "end_date": datetime(2022, 2, 1)},
                    {"work_order_id": 2, "product_id": 1, "stocked_qty": 9, "end_date": None}],
    )
    assert rows(dashboard.monthly_sales_and_production(t)) == [
        (2022, 1, Decimal("5.0000"), 0),
        (2022, 2, Decimal("0.0000"), 7),
    ]
