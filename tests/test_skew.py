"""Reports stay exact when one key holds a large share of the rows.

Each case builds a table in which one product, one offer, one resent line id or
one shared component dominates, and compares the report with a brute-force
computation in plain Python.  The inputs are spread over several partitions, so
copies and hot keys meet both in map-side partial aggregates and in reducers.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from builders import d, product, tables

from erpwise.plans import dashboard, manufacturing, promotions, sales

OFFERS = [
    {"special_offer_id": 1, "description": "No Discount", "discount_pct": d(0)},
    {"special_offer_id": 2, "description": "Volume Discount", "discount_pct": d("0.02")},
    {"special_offer_id": 3, "description": "Unused Offer", "discount_pct": d("0.5")},
]


def _skewed_lines(seed: int = 7) -> list[dict]:
    """About 6000 distinct lines, a third on product 1 and most on offer 1, plus 2000 copies of one line."""
    rng = random.Random(seed)
    lines = []
    for line_id in range(1, 6001):
        pid = 1 if line_id % 3 == 0 else rng.randint(2, 40)
        offer = 1 if rng.random() < 0.9 else 2
        qty = rng.randint(1, 9)
        price = Decimal(rng.randint(100, 99999)) / 100
        lines.append(
            {
                "sales_order_id": line_id // 4,
                "sales_order_detail_id": line_id,
                "order_qty": qty,
                "product_id": pid,
                "special_offer_id": offer,
                "unit_price": price,
                "unit_price_discount": d(0),
                "line_total": (price * qty).quantize(Decimal("0.000001")),
            }
        )
    resent = next(r for r in lines if r["product_id"] == 1)
    return lines + [dict(resent) for _ in range(2000)]


def _skewed_tables(spark):
    lines = _skewed_lines()
    rng = random.Random(11)
    rng.shuffle(lines)
    products = [product(pid, f"p{pid:02d}") for pid in range(1, 41)]
    return tables(spark, product=products, special_offer=OFFERS, sales_order_detail=lines), lines


def _distinct(lines):
    return {r["sales_order_detail_id"]: r for r in lines}.values()


def test_units_and_revenue_per_product_with_a_hot_product_and_resent_copies(spark):
    t, lines = _skewed_tables(spark)
    sold, revenue = defaultdict(int), defaultdict(Decimal)
    for r in _distinct(lines):
        sold[f"p{r['product_id']:02d}"] += r["order_qty"]
        revenue[f"p{r['product_id']:02d}"] += r["line_total"]
    assert {r["product"]: r["sold"] for r in sales.product_units_sold(t).collect()} == dict(sold)
    assert {r["product"]: r["revenue"] for r in sales.product_revenue(t).collect()} == dict(revenue)


def test_offer_reports_with_a_hot_offer(spark):
    t, lines = _skewed_tables(spark)
    names = {o["special_offer_id"]: o["description"] for o in OFFERS}
    used = defaultdict(int)
    for r in _distinct(lines):
        used[names[r["special_offer_id"]]] += 1
    assert {r["offer"]: r["lines"] for r in promotions.offer_usage(t).collect()} == dict(used)

    total = sum(used.values())
    got = {r["offer"]: (r["lines"], r["line_share_pct"]) for r in dashboard.offer_effectiveness(t).collect()}
    assert set(got) == set(names.values())
    assert got["Unused Offer"] == (0, Decimal("0.00"))
    for offer, count in used.items():
        share = (Decimal(count * 100) / Decimal(total)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert got[offer] == (count, share)


def test_bom_explosion_with_a_component_shared_by_every_assembly(spark):
    def edge(i, a, c, q):
        return {"bill_of_materials_id": i, "product_assembly_id": a, "component_id": c, "per_assembly_qty": d(q)}

    # Assemblies 100..299 all use the shared sub-assembly 10, which has a three-level tree below it.
    edges, next_id = [], 1
    for a in range(100, 300):
        edges.append(edge(next_id, a, 10, (a % 5) + 1))
        edges.append(edge(next_id + 1, a, a + 1000, 2))
        next_id += 2
    for parent, child, q in [(10, 11, 2), (10, 12, "0.5"), (11, 12, 3), (11, 13, 1), (13, 12, 4)]:
        edges.append(edge(next_id, parent, child, q))
        next_id += 1
    t = tables(spark, product=[product(1, "unused")], bill_of_materials=edges)

    children = defaultdict(list)
    for e in edges:
        children[e["product_assembly_id"]].append((e["component_id"], e["per_assembly_qty"]))
    expected = {}

    def walk(root, node, qty, depth):
        for child, q in children.get(node, []):
            key = (root, child)
            old_depth, old_qty = expected.get(key, (depth, Decimal(0)))
            expected[key] = (min(old_depth, depth), old_qty + qty * q)
            walk(root, child, qty * q, depth + 1)

    for root in list(children):
        walk(root, root, Decimal(1), 1)
    got = {(r[0], r[1]): (r[2], r[3]) for r in manufacturing.bom_explosion(t).collect()}
    assert got == expected
