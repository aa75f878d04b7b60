"""Currency-view pages against a brute-force page cut in Python."""

from __future__ import annotations

import random
from decimal import Decimal

from roomrates.operators.currency import multi_currency_pages


def _brute(products, view):
    _, sort_by, direction, page, size = view
    if page < 0 or size <= 0:
        return []
    holders = [p for p in products if sort_by in p[1]]
    rest = sorted((p for p in products if sort_by not in p[1]), key=lambda p: p[0])
    desc = direction == "desc"
    holders.sort(key=lambda p: p[0])
    holders.sort(key=lambda p: p[1][sort_by], reverse=desc)
    ordered = holders + rest
    return [(i, p[0]) for i, p in enumerate(ordered)][page * size: page * size + size]


def test_pages_match_brute_force(spark):
    rng = random.Random(3)
    codes = ["USD", "EUR", "usd", " GBP"]
    products = []
    for i in range(300):
        prices = {c: Decimal(rng.randint(1, 40)) for c in codes if rng.random() < 0.4}
        products.append((f"R{i:04d}", prices))
    df = spark.createDataFrame(
        [(pid, f"room {pid}", "B", prices) for pid, prices in products],
        "product_id string, room_name string, building_name string, prices map<string,decimal(10,2)>",
    )
    views = [(1, "USD", "asc", 0, 20), (2, "USD", "desc", 3, 25), (3, "EUR", "DESC", 1, 50),
             (4, "usd", "descending", 0, 7), (5, None, "asc", 2, 10), (6, "current_price", "desc", 0, 5),
             (7, "EUR", "desc", 99, 10), (8, "EUR", "desc", -1, 10), (9, " GBP", "desc", 0, 0),
             (10, "USD", "desc", 5, 60)]
    vdf = spark.createDataFrame(views, "view_id bigint, sort_by string, sort_direction string, page int, size int")
    got = {}
    for r in multi_currency_pages(df, vdf).collect():
        got.setdefault(r.view_id, []).append((r.position, r.product_id))
    for view in views:
        assert sorted(got.get(view[0], [])) == _brute(products, view), view
