"""Physical-plan properties: no Python in the hot path, filters and column
pruning reach the Parquet scan, no single-partition window over a table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from orderflow.operators import relational
from orderflow.operators.relational import distinct_per_key
from orderflow.plans import jobs, prices, quality, reports, sales
from orderflow.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "runner",
    [
        reports.run_above_average_customers, reports.run_extreme_manufacturers,
        reports.run_monthly_top_state_sales, sales.run_customer_order_summary,
        sales.run_top_products_per_manufacturer, quality.run_order_line_constraint_violations,
        jobs.run_customer_feed_audit, jobs.run_purchase_permission_violations,
    ],
)
def test_no_python_evaluation(spark, tables_dir, runner):
    text = plan(runner(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_range_filter_reaches_the_scan(spark, tables_dir):
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    stats = spark.createDataFrame([], "customer_num long, ordersqty int, maxdate date, uniqueProducts int")
    text = plan(jobs.refresh_customer_stats(stats, shoppers, orders, lines, 100, 200))
    assert "PushedFilters: [IsNotNull(customer_num), GreaterThanOrEqual(customer_num,100)" in text


def test_scan_reads_only_needed_columns(spark, tables_dir):
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    text = plan(quality.orphan_order_lines(lines, orders))
    assert "ReadSchema: struct<order_num:bigint,quantity:int,loaded_at:timestamp_ntz>" in text


def test_top_k_per_group_limits_before_the_shuffle(spark, tables_dir):
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    text = plan(sales.top_products_per_manufacturer(lines))
    assert "WindowGroupLimit" in text


def test_global_ranks_do_not_use_an_unpartitioned_window(spark, tables_dir):
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    text = plan(sales.rfm_scores(shoppers, orders, lines))
    numbering = [line for line in text.splitlines() if "Window [row_number()" in line]
    assert numbering, "scores are positions from row numbering"
    assert not any(re.search(r"AS [^\]]*\], \[\]", line) for line in numbering)


def test_a_hot_customer_is_counted_by_many_tasks(spark):
    """One customer holds half of all lines, in this made-up table."""
    lines = spark.range(40_000).selectExpr("if(id % 2 = 0, 101, id) AS customer_num", "id % 5000 AS stock_num")
    pairs = lines.repartition(8)
    counted = distinct_per_key(pairs, "customer_num", "stock_num", "types")
    assert counted.where("customer_num = 101").first()["types"] == 2501  # 101 itself has an odd line
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = distinct_per_key(pairs, "customer_num", "stock_num", "types")._jdf.queryExecution().executedPlan().toString()
        spread = pairs.distinct().groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # From the top: rows meet by customer only after the distinct pairs are counted in part.
    steps = [line for line in plan.splitlines() if "Exchange hash" in line or "partial_count" in line]
    assert "(customer_num" in steps[0] and "stock_num" not in steps[0]
    assert "partial_count" in steps[1] and "stock_num" in steps[2]
    sizes = [r["count"] for r in spread]
    assert max(sizes) < 1.3 * sum(sizes) / len(sizes)


@pytest.mark.parametrize(
    "report, tables",
    [
        (prices.price_change_effect, ["price_history", "order_lines", "purchase_orders"]),
        (sales.revenue_restatement, ["order_lines", "purchase_orders"]),
        (sales.monthly_sales_by_manufacturer, ["order_lines", "purchase_orders"]),
    ],
)
def test_more_lines_are_spread_over_more_tasks(spark, tables_dir, monkeypatch, report, tables):
    loaded = load_tables(spark, tables_dir, *tables)
    expected = sorted(report(*loaded).collect(), key=repr)
    lines = loaded[tables.index("order_lines")].count()
    monkeypatch.setattr(relational, "ROWS_PER_TASK", lines // 19)  # so 20 tasks, and Spark's shuffles have 4
    spread = report(*loaded)
    tasks = re.findall(r"hashpartitioning\(order_num#\d+L, (\d+)\)", plan(spread))
    assert set(tasks) == {"20"}
    if report is prices.price_change_effect:
        assert re.search(r"hashpartitioning\(stock_num#\d+L, manu_code#\d+, 20\)", plan(spread))
    assert sorted(spread.collect(), key=repr) == expected
