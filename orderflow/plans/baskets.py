"""Market-basket counts: product-type pairs bought together and frequent sets
of up to three types (Apriori, level by level).

A basket is the set of distinct product types of one order. Each level only
extends sets whose every subset is already frequent, so rare types never
enter the joins that build larger sets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import load_tables


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_num, stock_num) pairs, orphan orders included."""
    return lines.select("order_num", "stock_num").filter(F.col("stock_num").isNotNull()).distinct()


def _frequent_items(basket_items: DataFrame, min_orders) -> DataFrame:
    return (
        basket_items.groupBy("stock_num")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def _pair_occurrences(basket_items: DataFrame) -> DataFrame:
    a = basket_items.select("order_num", F.col("stock_num").alias("stock_a"))
    b = basket_items.select("order_num", F.col("stock_num").alias("stock_b"))
    return a.join(b, "order_num").filter(F.col("stock_a") < F.col("stock_b"))


def frequent_pairs(basket_items: DataFrame, min_orders) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(frequent items, their basket rows, frequent pairs with order counts)."""
    items = _frequent_items(basket_items, min_orders)
    kept = basket_items.join(items.select("stock_num"), "stock_num", "left_semi")
    pairs = (
        _pair_occurrences(kept)
        .groupBy("stock_a", "stock_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    return items, kept, pairs


def product_pair_counts(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of product types found together in at least ``min_orders`` baskets."""
    _, _, pairs = frequent_pairs(baskets(lines), min_orders)
    return pairs.select("stock_a", "stock_b", F.col("orders").cast("long"))


def run_product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return product_pair_counts(lines)


def frequent_product_sets(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Sets of 1-3 product types in at least ceil(min_support * baskets) baskets."""
    basket_items = baskets(lines).checkpoint(eager=True)
    n_baskets = basket_items.select("order_num").distinct().count()
    threshold = max(1, math.ceil(min_support * n_baskets))
    items, kept, pairs = frequent_pairs(basket_items, threshold)
    pairs = pairs.checkpoint(eager=True)
    pair_keys = pairs.select("stock_a", "stock_b")
    occurrences = _pair_occurrences(kept).join(pair_keys, ["stock_a", "stock_b"], "left_semi")
    third = kept.select("order_num", F.col("stock_num").alias("stock_c"))
    triples = (
        occurrences.join(third, "order_num")
        .filter(F.col("stock_c") > F.col("stock_b"))
        .join(pair_keys.toDF("stock_a", "stock_c"), ["stock_a", "stock_c"], "left_semi")
        .join(pair_keys.toDF("stock_b", "stock_c"), ["stock_b", "stock_c"], "left_semi")
        .groupBy("stock_a", "stock_b", "stock_c")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= threshold)
    )
    ones = items.select(F.array("stock_num").alias("items"), "orders")
    twos = pairs.select(F.array("stock_a", "stock_b").alias("items"), "orders")
    threes = triples.select(F.array("stock_a", "stock_b", "stock_c").alias("items"), "orders")
    return ones.unionByName(twos).unionByName(threes).select(
        "items", F.size("items").cast("int").alias("size"), F.col("orders").cast("long")
    )


def run_frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return frequent_product_sets(lines)
