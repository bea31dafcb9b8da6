"""Repeated migration, erased customers, product updates, restated revenue, switching
between manufacturers and the chance of another order, on made-up rows with results
worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from orderflow.plans import jobs, models, prices, sales
from orderflow.sources.tables import SCHEMAS


def made(spark, name, rows):
    """A table from the leading columns of its rows; the rest are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([(*r, *[None] * (len(schema) - len(r))) for r in rows], schema)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def shopper(num, state=None, status=None, name="Ana"):
    return (num, name, "Paz", "Co", "a1", "a2", "Rosario", state, "2000", "555", status)


def order(num, customer, day):
    return (num, customer, day)


def line(order_num, item, units, price, at, stock=1, maker="AAA"):
    return (item, order_num, stock, maker, units, D(price), 1, at)


NOON = dt.datetime(2024, 1, 31, 12)


def test_customers_migrate_once(spark, tmp_path):
    out = str(tmp_path / "one")
    shoppers = made(spark, "shoppers", [shopper(1, " ca"), shopper(2, "NV", "p"), shopper(3, "NV"), shopper(4, "CA", "P")])
    orders = made(spark, "purchase_orders", [order(10, 2, None), order(11, 3, None)])
    lines = made(spark, "order_lines", [line(10, 1, 10, "99.91", NOON), line(11, 1, 1, "999.00", NOON)])
    nobody = made(spark, "shoppers", [])
    first = jobs.migrate(shoppers, orders, lines, {"home": nobody}, out, only_new=True)
    assert first.written and rows(first.routed, "route", "customer_num") == [("high", 2), ("home", 1), ("low", 3)]
    assert rows(spark.read.parquet(f"{out}/targets"), "route", "customer_num") == [("high", 2), ("home", 1), ("low", 3)]
    marked = spark.read.parquet(f"{out}/shoppers")
    assert rows(marked, "customer_num", "status") == [(n, "P") for n in (1, 2, 3, 4)]
    again = jobs.migrate(marked, orders, lines, {}, str(tmp_path / "two"), only_new=True)
    assert rows(again.routed) == []
    added = marked.union(made(spark, "shoppers", [shopper(5)]))
    third = jobs.migrate(added, orders, lines, {"low": made(spark, "shoppers", [shopper(5)])}, str(tmp_path / "three"), only_new=True)
    assert not third.written and rows(third.conflicts, "customer_num") == [(5,)]
    assert not (tmp_path / "three" / "targets").exists() and not (tmp_path / "three" / "shoppers").exists()


def test_erased_customers_keep_their_keys(spark):
    shoppers = made(spark, "shoppers", [shopper(n, "CA", "P") for n in range(1, 6)])
    orders = made(spark, "purchase_orders", [
        order(1, 1, dt.date(2022, 1, 1)), order(2, 2, dt.date(2021, 12, 31)), order(3, 3, None), order(4, None, None),
    ])
    fields = SCHEMAS["customer_feed"].fieldNames()
    told = [(4, dt.datetime(2022, 1, 1)), (5, dt.datetime(2021, 12, 31)), (None, dt.datetime(2020, 1, 1)), (9, dt.datetime(2020, 1, 1))]
    feed = made(spark, "customer_feed", [
        tuple({"customer_num": c, "received_at": at, "seq": i, "fname": "Ana", "lname": "Paz", "company": "Co"}.get(f) for f in fields)
        for i, (c, at) in enumerate(told)
    ])
    customers, fed = jobs.erase_inactive(shoppers, orders, feed)
    assert rows(customers, "customer_num", "erased") == [(1, False), (2, True), (3, False), (4, False), (5, True)]
    assert rows(customers.filter("erased").drop("erased")) == [(n, *[None] * 6, "CA", None, None, "P") for n in (2, 5)]
    assert rows(customers.filter("NOT erased").drop("erased")) == rows(shoppers.filter("customer_num IN (1, 3, 4)"))
    assert rows(fed, "seq", "fname", "lname", "company") == [(i, *([None] * 3 if i == 1 else ["Ana", "Paz", "Co"])) for i in range(4)]
    assert rows(jobs.erase_inactive(customers.drop("erased"), orders, fed)[0]) == rows(customers)


def test_products_follow_their_latest_image(spark):
    products = made(spark, "products", [
        (1, "AAA", D("1.00"), 7, "A"), (2, "AAA", D("2.00"), 7, "B"), (3, "AAA", D("3.00"), 7, "C"),
    ])
    fields = SCHEMAS["product_images"].fieldNames()
    late, early = dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1)
    shown = [  # statement 5 moves product 2 to key 4; an earlier image arrives last
        (3, "after", 1, D("1.50"), early), (4, "before", 1, D("1.50"), late), (4, "after", 1, None, late),
        (5, "before", 2, D("2.00"), late), (5, "after", 4, D("2.00"), late), (2, "after", 2, D("9.00"), early),
    ]
    images = made(spark, "product_images", [
        tuple({"stmt_id": s, "image": i, "stock_num": n, "manu_code": "AAA", "unit_price": p, "unit_code": 8, "stmt_at": at, "stmt_user": "ana", "arrived_at": at}.get(f) for f in fields)
        for s, i, n, p, at in shown
    ])
    updated = prices.updated_products(products, images)
    assert rows(updated) == [
        (1, "AAA", None, 8, "A", 4), (3, "AAA", D("3.00"), 7, "C", None), (4, "AAA", D("2.00"), 8, None, 5),
    ]
    assert rows(prices.updated_products(updated.drop("stmt_id"), images)) == rows(updated)


def test_late_and_corrected_revenue(spark):
    orders = made(spark, "purchase_orders", [order(1, 1, dt.date(2024, 1, 31)), order(2, 1, None)])
    closing = dt.datetime(2024, 2, 1)
    loads = [
        line(1, 1, 1, "10.00", NOON), line(1, 1, 1, "10.00", NOON),  # an exact repeat
        line(1, 2, 1, "20.00", NOON), line(1, 2, 1, "25.00", closing),  # corrected
        line(1, 3, 2, "3.00", closing), line(1, 3, 1, "1.00", closing),  # late, two rows of one load
        line(1, 4, None, "7.00", NOON), line(2, 1, 1, "99.00", NOON), line(9, 1, 1, "99.00", NOON),
    ]
    found = sales.revenue_restatement(made(spark, "order_lines", loads), orders)
    assert rows(found) == [(dt.date(2024, 1, 1), D("30.00"), D("7.00"), D("5.00"), D("42.00"), 1, 1)]


def test_moves_between_manufacturers(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    orders = made(spark, "purchase_orders", [order(i, 1, d) for i, d in enumerate(days)] + [order(7, 2, days[0]), order(8, 2, days[2]), order(9, 2, None)])
    bought = [(0, "aaa "), (0, "AAA"), (1, "AAA"), (1, "BBB"), (2, "BBB"), (7, "AAA"), (8, "BBB"), (9, "CCC")]
    lines = made(spark, "order_lines", [line(o, i, 1, "1.00", NOON, maker=m) for i, (o, m) in enumerate(bought)])
    assert rows(sales.manufacturer_switching(lines, orders)) == [
        ("AAA", "AAA", 1, 1, 0.25), ("AAA", "BBB", 3, 2, 0.75), ("BBB", "BBB", 1, 1, 1.0),
    ]


def test_regular_customers_are_likelier_to_order_again(spark):
    """Made-up habits: even customers order every month, odd ones stopped after a few orders."""
    start = dt.date(2024, 1, 15)
    history = [
        order(c * 100 + m, c, start + dt.timedelta(days=30 * m + c % 7))
        for c in range(60) for m in range(36 if c % 2 == 0 else 3 + c % 20)
    ]
    shoppers = made(spark, "shoppers", [shopper(c) for c in range(61)])
    orders = made(spark, "purchase_orders", history)
    found = {r.customer_num: r for r in models.reorder_propensity(shoppers, orders).collect()}
    assert set(found) == set(range(60))
    regular, gone = ([found[c].probability for c in range(k, 60, 2)] for k in (0, 1))
    assert min(regular) > max(gone) and all(found[c].ordered == (c % 2 == 0) for c in found)
    known = orders.filter("order_date < '2026-07-01'")
    unseen = {r.customer_num: r.probability for r in models.reorder_propensity(shoppers, known).collect()}
    assert all(abs(unseen[c] - found[c].probability) < 1e-9 for c in found)
    assert models.reorder_propensity(shoppers, orders.limit(0)).count() == 0
