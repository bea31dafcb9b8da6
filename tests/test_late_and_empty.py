"""Late rows are kept, copies are dropped, and jobs with nothing to write return no rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderflow.plans import ingest, jobs
from orderflow.session import work_dir
from orderflow.sources.tables import SCHEMAS, table_path
from orderflow.streaming import lines as line_streams
from orderflow.streaming import prices as price_streams
from orderflow.streaming import tables as table_streams

NOON = dt.datetime(2024, 5, 1, 12)


def land(spark, rows, name, folder):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def folder(spark):
    return work_dir(spark, "late-rows")


def line(order, at, price="2.50", batch=1):
    return (1, order, 7, "ABC", 3, None if price is None else Decimal(price), batch, at)


def test_a_late_line_comes_out_once(spark, folder):
    run = lambda: line_streams.stream_order_line_dedupe(spark, f"{folder}/in", f"{folder}/out", f"{folder}/state")
    land(spark, [line(1, NOON), line(1, NOON), line(2, NOON, None)], "order_lines", f"{folder}/in")
    assert run().count() == 2
    late = NOON - dt.timedelta(hours=3)
    land(spark, [line(3, late), line(1, NOON), line(2, NOON, None), line(4, None)], "order_lines", f"{folder}/in")
    assert run().count() == 4
    land(spark, [line(3, late), line(4, None)], "order_lines", f"{folder}/in")
    assert sorted(r.order_num for r in run().collect()) == [1, 2, 3, 4]


def test_a_late_feed_row_counts_once_and_never_overwrites_newer_data(spark, folder):
    # Made-up customers.
    empty = spark.createDataFrame([], SCHEMAS["shoppers"])
    run = lambda: {
        r.customer_num: r.lname.strip()
        for r in table_streams.stream_customer_feed(spark, f"{folder}/in", empty, f"{folder}/out", f"{folder}/state").collect()
    }
    names = SCHEMAS["customer_feed"].fieldNames()
    row = lambda seq, key, last, at: tuple(
        {"seq": seq, "customer_num": key, "lname": last, "fname": "F", "company": "C", "received_at": at}[n] for n in names
    )
    land(spark, [row(5, 1, "New", NOON)], "customer_feed", f"{folder}/in")
    assert run() == {1: "New"}
    late = NOON - dt.timedelta(hours=3)
    again = [row(5, 1, "New", NOON), row(2, 1, "Old", late), row(3, 2, "Late", late)]
    land(spark, again, "customer_feed", f"{folder}/in")
    assert run() == {1: "New", 2: "Late"}
    assert table_streams.stream_audit(spark, f"{folder}/out").count() == 2
    outdated = spark.read.parquet(f"{folder}/out/outdated")
    assert [r.seq for r in outdated.collect()] == [2]


def test_hourly_counts_without_a_change(spark, folder):
    spark.createDataFrame([], SCHEMAS["product_images"]).write.parquet(f"{folder}/in")
    counts = price_streams.stream_hourly_price_changes(spark, f"{folder}/in", f"{folder}/out", f"{folder}/state")
    assert counts.count() == 0


def test_repricing_reports_rejects_when_no_list_is_left(spark, folder, tables_dir):
    lists, rejected = jobs.reprice_products_job(spark, tables_dir, folder, lo="AAA", hi="ZZZ", pct=Decimal("9000"))
    assert lists.count() == 0 and rejected.count() > 0


def test_repricing_runs_into_one_folder_stay_apart(spark, folder, tables_dir):
    makers = [r.manu_code for r in spark.read.parquet(table_path(tables_dir, "products")).select("manu_code").distinct().orderBy("manu_code").limit(2).collect()]
    for code in makers:
        lists, _ = jobs.reprice_products_job(spark, tables_dir, folder, lo=code, hi=code)
        assert {r.manu_code for r in lists.select("manu_code").collect()} == {code}
        marked = spark.read.parquet(f"{folder}/products").where("status = 'A'")
        original = spark.read.parquet(table_path(tables_dir, "products")).where("status = 'A'")
        assert {r.manu_code for r in marked.exceptAll(original).select("manu_code").collect()} == {code}


def test_ingest_with_no_clean_line(spark, folder):
    land(spark, [line(1, NOON)], "order_lines", f"{folder}/lines")
    spark.createDataFrame([], SCHEMAS["purchase_orders"]).write.parquet(f"{folder}/orders")
    assert ingest.ingest_order_lines(spark, f"{folder}/lines", f"{folder}/orders", f"{folder}/out").count() == 0
    assert spark.read.parquet(f"{folder}/out/quarantine").count() == 1
