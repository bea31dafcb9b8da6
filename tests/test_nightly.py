"""The nightly load on a made-up database: what each stage writes, and a second run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderflow.plans import nightly
from orderflow.sources.tables import SCHEMAS

AT, DAY = dt.datetime(2024, 5, 1), dt.date(2024, 5, 1)


def line(item, order, stock, maker, quantity, batch, price="2.00"):
    return (item, order, stock, maker, quantity, price and D(price), batch, AT)


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "shoppers": [(c, "Old", "Name", "Co", *[None] * 7) for c in (1, 2)],
        "customer_feed": [
            (1, 1, "First", "A", None, AT), (2, 1, "Last", "A", "New Co", AT), (2, 1, "Last", "A", "New Co", AT),
            (3, 3, "Third", "C", "C Co", AT), (4, None, "Nobody", "N", None, AT), (5, 2, "x" * 16, "B", None, AT),
        ],
        "purchase_orders": [(10, 1, DAY, None, None), (11, 1, None, None, None), (20, 2, DAY, None, None), (30, 3, DAY, None, None)],
        "purchase_permissions": [(1, "AAA", 5), (1, "aaa ", 6), (3, "BBB", 5)],
        "order_lines": [
            # Statement 1 is accepted; its bad lines are set aside alone.
            line(1, 10, 5, "aaa ", 1, 1), line(1, 10, 5, "aaa ", 1, 1), line(2, 10, 6, "AAA", 2, 1),
            line(3, 10, 7, "AAA", 0, 1), line(4, 99, 7, "AAA", 1, 1), line(5, 10, 7, "AAA", None, 1), line(6, 10, 7, "AAA", 1, 1, None),
            # Statement 2 goes whole: customer 2 may buy nothing.
            line(1, 20, 5, "AAA", 1, 2), line(7, 10, 5, "AAA", 1, 2),
            line(1, 30, 5, "bbb", 1, 3),
        ],
    }
    return {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()}


def run(tables, out):
    names = ["shoppers", "customer_feed", "order_lines", "purchase_orders", "purchase_permissions"]
    return nightly.nightly_load(*[tables[n] for n in names], out)


def content(spark, out):
    paths = ["audit", "feed_rejects", "customers", "lines", "statistics"]
    return {p: sorted((tuple(r) for r in spark.read.parquet(f"{out}/{p}").collect()), key=repr) for p in paths}


def test_every_stage_and_a_second_run(spark, tables, tmp_path):
    out = str(tmp_path)
    stats = run(tables, out)
    assert sorted(tuple(r) for r in stats.collect()) == [
        (1, "Last", "New Co", 2, DAY, 2), (2, "Name", "Co", 1, DAY, 0), (3, "Third", "C Co", 1, DAY, 1),
    ]
    first = content(spark, out)
    assert [(r[0], r[1], r[2]) for r in first["audit"]] == [(1, "M", 1), (2, "M", 1), (3, "I", 3)]
    assert [(r[0], r[2]) for r in first["feed_rejects"]] == [(4, "null key"), (5, "lname too long")]
    lines = spark.read.parquet(f"{out}/lines").withColumn("accepted", F.col("accepted").cast("boolean"))
    assert sorted(tuple(r) for r in lines.where("accepted").select("order_num", "item_num", "manu_code").collect()) == [
        (10, 1, "AAA"), (10, 2, "AAA"), (30, 1, "BBB"),
    ]
    assert sorted(tuple(r) for r in lines.where("NOT accepted").select("order_num", "item_num", "reason").collect()) == [
        (10, 3, "quantity not positive"), (10, 5, "null quantity"), (10, 6, "null price"), (10, 7, "statement rejected"),
        (20, 1, "statement rejected"), (99, 4, "unknown order"),
    ]
    run(tables, out)
    assert content(spark, out) == first


def test_without_news(spark, tables, tmp_path):
    empty = {name: df.where("false") for name, df in tables.items()} | {"shoppers": tables["shoppers"]}
    assert [tuple(r)[3:] for r in run(empty, str(tmp_path)).collect()] == [(0, None, 0)] * 2
