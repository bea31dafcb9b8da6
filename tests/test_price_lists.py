"""Price-list versions, their publication and repricing as lines arrive, with
results worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from orderflow.plans import pricelists, prices, reports
from orderflow.sources.tables import SCHEMAS
from orderflow.streaming import repricing

T1, T2, T3 = (dt.datetime(2024, 5, d, 12) for d in (1, 2, 3))


def tuples(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def line(stock, maker, units, at, order=1):
    return (1, order, stock, maker, units, D("1.00"), 1, at)


PRODUCTS = [
    (1, "AAA", D("100.00"), 7, None), (2, "AAA", None, 7, "B"), (1, "BBB", D("9500.00"), 8, None), (2, "BBB", D("1.05"), 8, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    """A folder of tables: two products of two manufacturers, lines around three runs."""

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    write("products", PRODUCTS)
    write("order_lines", [
        line(1, "aaa ", 499, T1), line(1, "AAA", 1, T2 + dt.timedelta(hours=1)), line(1, "AAA", None, T1),
        line(2, "BBB", 500, T3 + dt.timedelta(microseconds=1)), line(9, "AAA", 900, T1),
    ])
    write("repricing_runs", [
        (1, "AAA", "ZZZ", D("0.100"), T1), (2, "ZZZ", "AAA", D("0.100"), T2), (3, "A", "B", D("-0.200"), T3), (4, "BBB", "BBB", D("0.010"), T3),
    ])
    write("price_history", [(5, 1, "AAA", T1, "ana", D("1.00"), D("2.00"), "A")])
    return write, str(tmp_path)


LISTS = [
    (1, "low", 1, "AAA", D("110.00"), 7), (1, "low", 2, "AAA", None, 7),
    (3, "high", 1, "AAA", D("84.00"), 7), (3, "low", 2, "AAA", None, 7),
    (4, "low", 1, "BBB", D("9595.00"), 8), (4, "low", 2, "BBB", D("1.06"), 8),
]
LISTED = ["run_id", "list", "stock_num", "manu_code", "unit_price", "unit_code"]


def test_each_run_is_written_once(spark, folder, tmp_path):
    write, tables = folder
    out = str(tmp_path / "out")
    assert tuples(pricelists.price_list_versions_job(spark, tables, out), *LISTED) == LISTS
    rejected = spark.read.parquet(f"{out}/rejected")
    assert tuples(rejected, "run_id", "manu_code", "bad_products", "message") == [(1, "BBB", 1, "Error con el fabricante BBB")]
    marked = spark.read.parquet(f"{out}/products")
    assert tuples(marked, "stock_num", "manu_code", "unit_price", "status") == sorted(
        [(s, m, p, "A") for s, m, p, _, _ in PRODUCTS], key=repr
    )
    files = {f for _, _, names in os.walk(f"{out}/lists") for f in names if f.startswith("part-")}
    write("order_lines", [line(1, "AAA", 5000, T1)])  # would change the earlier runs
    write("repricing_runs", [(1, "AAA", "ZZZ", D("0.100"), T1), (5, "AAA", "AAA", D("0.500"), T3)])
    again = pricelists.price_list_versions_job(spark, tables, out)
    assert tuples(again, *LISTED) == [*LISTS, (5, "high", 1, "AAA", D("140.00"), 7), (5, "low", 2, "AAA", None, 7)]
    assert files <= {f for _, _, names in os.walk(f"{out}/lists") for f in names}


def test_publishing_twice_logs_once(spark, folder, tmp_path):
    _, tables = folder
    out = str(tmp_path / "out")
    lists = pricelists.price_list_versions_job(spark, tables, out)
    products, history = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("products", "price_history"))
    logged = pricelists.publish_price_lists_job(spark, lists, products, history, out, "first")
    assert tuples(logged, "stock_historia_id", "stock_num", "manu_code", "unit_price_old", "unit_price_new", "estado") == [
        (6, 1, "AAA", D("100.00"), D("84.00"), "A"), (7, 1, "BBB", D("9500.00"), D("9595.00"), "A"),
        (8, 2, "BBB", D("1.05"), D("1.06"), "A"),
    ]
    assert len({(r.fechahora, r.usuario) for r in logged.collect()}) == 1
    assert logged.where("fechahora IS NULL OR usuario IS NULL").isEmpty()
    published = spark.read.parquet(f"{out}/products/publication=first")
    assert tuples(published, "stock_num", "manu_code", "unit_price", "unit_code", "status") == [
        (1, "AAA", D("84.00"), 7, None), (1, "BBB", D("9595.00"), 8, None), (2, "AAA", None, 7, "B"), (2, "BBB", D("1.06"), 8, None),
    ]
    assert pricelists.publish_price_lists_job(spark, lists, published, history.unionByName(logged), out).isEmpty()


def test_products_change_lists_as_lines_arrive(spark, tmp_path):
    products = spark.createDataFrame([*PRODUCTS, (3, "BBB", D("9200.00"), 8, None)], SCHEMAS["products"])
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    columns = ["list", "stock_num", "manu_code", "unit_price", "units"]

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(landing)
        return tuples(repricing.stream_reprice_products(spark, landing, products, out, checkpoint), *columns)

    # 9200 and 9500 rise beyond the ceiling unless sold in high volumes; 9500 does even then.
    first = arrive(line(1, "AAA", 499, T1), line(9, "AAA", 900, T1), line(1, "aaa", None, T1))
    assert first == [("low", 1, "AAA", D("110.00"), 499), ("low", 2, "AAA", None, 0)]
    assert arrive(line(1, " aaa", 1, T2))[0] == ("high", 1, "AAA", D("108.00"), 500)
    assert arrive(line(1, "AAA", -2, T3))[0] == ("low", 1, "AAA", D("110.00"), 498)
    decisions = repricing.read_decisions(spark, out, products)
    assert tuples(repricing.rejected_manufacturers(decisions), "manu_code", "bad_products") == [("BBB", 2)]
    assert tuples(repricing.marked_products(decisions), "stock_num", "manu_code", "status") == [
        (1, "AAA", "A"), (1, "BBB", None), (2, "AAA", "A"), (2, "BBB", None), (3, "BBB", None),
    ]


def test_a_rejected_manufacturer_returns(spark, tmp_path):
    products = spark.createDataFrame([(1, "BBB", D("9200.00"), 8, None), (2, "BBB", D("1.00"), 8, None)], SCHEMAS["products"])
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    listed = []
    for units in (1, 499, -1, 1):
        spark.createDataFrame([line(1, "BBB", units, T1)], SCHEMAS["order_lines"]).write.mode("append").parquet(landing)
        listed.append(len(repricing.stream_reprice_products(spark, landing, products, out, checkpoint).collect()))
    assert listed == [0, 2, 0, 2]


def test_lines_count_for_several_changes(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    at = lambda n: dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(days=n)
    orders = spark.createDataFrame(
        [(n, 1, day(n), None, None) for n in (9, 10, 39, 40, 69, 70)] + [(500, 1, None, None, None)], SCHEMAS["purchase_orders"]
    )
    lines = [line(1, "AAA", 1, T1, n) for n in (9, 10, 39, 40, 69, 70)]
    lines += [line(1, "aaa ", 5, T1, 39), line(1, "AAA", None, T1, 40), line(1, "AAA", 50, T1, 500), line(1, "AAA", 50, T1, 501), line(1, "BBB", 7, T1, 39)]
    history = [(1, 1, "AAA", at(40)), (2, 1, "AAA", at(39)), (3, 1, "AAA", at(40)), (4, 2, "AAA", at(40)), (5, 1, "AAA", at(40))]
    history = [(*h, "ana", None, D("1.00"), "I" if h[0] == 5 else "A") for h in history]
    got = prices.price_change_effect(
        spark.createDataFrame(history, SCHEMAS["price_history"]), spark.createDataFrame(lines, SCHEMAS["order_lines"]), orders
    )
    assert tuples(got, "stock_historia_id", "units_before", "units_after", "orders_before", "orders_after") == [
        (1, 7, 2, 2, 2), (2, 2, 7, 2, 2), (3, 7, 2, 2, 2), (4, 0, 0, 0, 0),
    ]


def test_abc_limits_belong_to_the_better_class(spark):
    revenues = [D("80.00"), D("15.00"), D("5.00"), D("0.00"), D("-3.00"), None]
    ranking = spark.createDataFrame([(i, "AAA", r) for i, r in enumerate(revenues)], "stock_num long, manu_code string, revenue decimal(12,2)")
    got = tuples(reports.product_abc_classes(ranking), "stock_num", "running_revenue", "class")
    assert [c for _, _, c in got] == ["A", "B", "C", "C", "C", "C"]
    assert [r for _, r, _ in got] == [80, 95, 100, 100, 100, 100]
    crossing = ranking.where("stock_num > 0")  # 15 of 20 is below 80%, so 5 still counts as A
    assert [c for _, _, c in tuples(reports.product_abc_classes(crossing), "stock_num", "running_revenue", "class")] == ["A", "A", "C", "C", "C"]
    assert reports.product_abc_classes(ranking.where("false")).collect() == []
