"""Approximate distinct counts, quantiles and heavy hitters.

The quantile sketch (``percentile_approx``) keeps a fixed-size summary per
group, merged map-side, and meets its rank-error budget for any group size. The
distinct-count sketch keeps the values themselves while they are few, so small
groups are counted exactly, and stays below 16 KB for any number of buyers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import line_amount, money, norm_code
from orderflow.sources.tables import load_tables

# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Size of the distinct-count sketch, as a power of two: a standard error of about 0.8%.
DISTINCT_SKETCH_SIZE = 14


def distinct_estimate(column: str) -> Column:
    """Estimated number of distinct non-null values, 0 for none."""
    sketch = F.hll_sketch_agg(column, F.lit(DISTINCT_SKETCH_SIZE))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_distinct_buyers_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per sold product (0 when none is known)."""
    return (
        lines.select("order_num", "stock_num", norm_code("manu_code").alias("manu_code"))
        .join(orders.select("order_num", "customer_num"), "order_num", "left")
        .groupBy("stock_num", "manu_code")
        .agg(distinct_estimate("customer_num").alias("buyers"))
    )


def run_approx_distinct_buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    return approx_distinct_buyers_per_product(lines, orders)


def approx_spend_quantiles_by_state(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order amount per customer state."""
    amounts = (
        lines.groupBy("order_num")
        .agg(F.sum(line_amount()).alias("amount"))
        .filter(F.col("amount").isNotNull())
        .join(orders.select("order_num", "customer_num"), "order_num")
        .join(shoppers.select("customer_num", norm_code("state").alias("state")), "customer_num")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return amounts.groupBy("state").agg(F.count(F.lit(1)).cast("long").alias("orders"), q.alias("_q")).select(
        "state", "orders",
        money(F.col("_q")[0]).alias("p50"),
        money(F.col("_q")[1]).alias("p90"),
        money(F.col("_q")[2]).alias("p99"),
    )


def run_approx_spend_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders, shoppers = load_tables(spark, tables_dir, "order_lines", "purchase_orders", "shoppers")
    return approx_spend_quantiles_by_state(lines, orders, shoppers)


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all order lines.

    Counting per product is a partially aggregated hash aggregate whose
    output is bounded by the catalog, so the exact count is as cheap as a
    heavy-hitter sketch and has no error.
    """
    counts = (
        lines.select("stock_num", norm_code("manu_code").alias("manu_code"))
        .groupBy("stock_num", "manu_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("_n") >= F.lit(min_share) * total).select(
        "stock_num", "manu_code", F.col("_n").cast("double").alias("lines")
    )


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return approx_top_products(lines)


def approx_daily_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Orders and estimated distinct ordering customers per order date."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            distinct_estimate("customer_num").alias("buyers"),
        )
    )


def run_approx_daily_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    (orders,) = load_tables(spark, tables_dir, "purchase_orders")
    return approx_daily_distinct_buyers(orders)
