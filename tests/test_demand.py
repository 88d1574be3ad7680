"""Orders per category and month against a plain reading of both exports."""

from __future__ import annotations

import csv
import re

import pytest

from recfeed.plans.recommend import category_month_orders
from tests.conftest import bag, duck_for


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_category_month_orders(spark, data_dir, name):
    con = duck_for(data_dir / name)

    def fields(table):
        for (line,) in con.execute(f"SELECT line FROM {table}").fetchall():
            f = next(csv.reader([line]), []) or [""]
            yield lambda n, f=f: f[n] if n < len(f) else None

    categories: dict = {}
    for f in fields("product_export"):
        if f(0) != "PRODUCT_ID":
            categories[f(0)] = max(categories.get(f(0)), f(2), key=lambda c: (c is not None, c or ""))
    groups: dict = {}
    for f in fields("order_export"):
        if f(5) != "PRODUCT_ID":
            month = int(f(8)[:6]) if re.fullmatch("[0-9]{8}|[0-9]{14}", f(8) or "") else None
            orders, users = groups.setdefault((categories.get(f(5)), month), (set(), set()))
            orders.add(f(0))
            users |= {f(3)} - {None, ""}
    want = [(*key, len(orders), len(users)) for key, (orders, users) in groups.items()]
    assert bag(category_month_orders(spark, str(data_dir / name)).collect()) == bag(want)
