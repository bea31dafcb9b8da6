"""Data-quality checks over the raw order tables: declared constraints,
duplicates, conflicting versions, orphans and references to rows that do
not exist.

Each check returns the offending rows (or groups) and never modifies input.
Existence tests are left-anti joins; counts are hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code, too_long
from orderflow.operators.validation import all_violations, first_violation
from orderflow.plans.common import customer_lines
from orderflow.sources.tables import CUSTOMER_WIDTHS, SCHEMAS, load_tables

LINE_COLUMNS = SCHEMAS["order_lines"].fieldNames()


def _line_keys(lines: DataFrame) -> DataFrame:
    return lines.select("stock_num", norm_code("manu_code").alias("manu_code")).distinct()


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalog products no order line has ever sold."""
    return products.select("stock_num", "manu_code", "unit_price").join(
        _line_keys(lines), ["stock_num", "manu_code"], "left_anti"
    )


def run_unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, lines = load_tables(spark, tables_dir, "products", "order_lines")
    return unsold_products(products, lines)


def lines_outside_catalog(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold in order lines that the catalog does not list."""
    coded = lines.select("stock_num", norm_code("manu_code").alias("manu_code"), "quantity")
    return (
        coded.groupBy("stock_num", "manu_code")
        .agg(F.count(F.lit(1)).cast("long").alias("lines"), F.sum("quantity").cast("long").alias("units"))
        .join(products.select("stock_num", "manu_code"), ["stock_num", "manu_code"], "left_anti")
    )


def run_lines_outside_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, products = load_tables(spark, tables_dir, "order_lines", "products")
    return lines_outside_catalog(lines, products)


def order_line_constraint_violations(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines checked against the items table's declared rules.

    One row per (order_num, item_num, rule) with the number of breaking rows.
    """
    dup_keys = (
        lines.groupBy("order_num", "item_num")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select("order_num", "item_num", F.lit(True).alias("_dup"))
    )
    known_orders = orders.select("order_num").distinct().withColumn("_order", F.lit(True))
    known_products = (
        products.select("stock_num", "manu_code").distinct().withColumn("_product", F.lit(True))
    )
    checked = (
        lines.select("order_num", "item_num", "stock_num", norm_code("manu_code").alias("manu_code"),
                     "quantity", "unit_price")
        .join(dup_keys, ["order_num", "item_num"], "left")
        .join(known_orders, "order_num", "left")
        .join(known_products, ["stock_num", "manu_code"], "left")
    )
    rules = [
        ("duplicate key", F.col("_dup")),
        ("null quantity", F.col("quantity").isNull()),
        ("null price", F.col("unit_price").isNull()),
        ("quantity not positive", F.col("quantity") <= 0),
        ("unknown order", F.col("_order").isNull()),
        ("unknown product", F.col("_product").isNull()),
    ]
    return (
        checked.select("order_num", "item_num", F.explode(all_violations(rules)).alias("rule"))
        .groupBy("order_num", "item_num", "rule")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def run_order_line_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders, products = load_tables(spark, tables_dir, "order_lines", "purchase_orders", "products")
    return order_line_constraint_violations(lines, orders, products)


def shopper_rules() -> list[tuple[str, F.Column]]:
    """Declared widths and code formats of the customer table, in check order."""
    rules = [(f"{name} too long", too_long(name, width)) for name, width in CUSTOMER_WIDTHS.items()]
    rules.append(
        ("bad state", F.col("state").isNotNull() & ~norm_code("state").rlike("^[A-Z]{2}$"))
    )
    rules.append(
        ("bad zipcode", F.col("zipcode").isNotNull() & ~F.trim("zipcode").rlike("^[0-9]{5}$"))
    )
    return rules


def shopper_constraint_violations(shoppers: DataFrame) -> DataFrame:
    """One row per (customer_num, rule) broken."""
    return shoppers.select("customer_num", F.explode(all_violations(shopper_rules())).alias("rule"))


def run_shopper_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    (shoppers,) = load_tables(spark, tables_dir, "shoppers")
    return shopper_constraint_violations(shoppers)


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Distinct order-line rows that occur more than once (NULL equal to NULL)."""
    return (
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def run_duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return duplicate_order_lines(lines)


def conflicting_line_keys(lines: DataFrame) -> DataFrame:
    """(order_num, item_num) keys carried by more than one distinct row."""
    versions = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy("order_num", "item_num")
        .agg(F.count(F.lit(1)).cast("long").alias("versions"), F.sum("_rows").cast("long").alias("rows"))
        .filter(F.col("versions") > 1)
    )


def run_conflicting_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return conflicting_line_keys(lines)


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines pointing to a missing order, grouped by the missing number."""
    return (
        lines.select("order_num", "quantity", "loaded_at")
        .join(orders.select("order_num"), "order_num", "left_anti")
        .groupBy("order_num")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.sum("quantity").cast("long").alias("units"),
            F.min("loaded_at").alias("first_loaded"),
        )
    )


def run_orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    return orphan_order_lines(lines, orders)


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.select("order_num", "customer_num", "order_date").join(
        lines.select("order_num"), "order_num", "left_anti"
    )


def run_orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines = load_tables(spark, tables_dir, "purchase_orders", "order_lines")
    return orders_without_lines(orders, lines)


def customers_without_orders(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    return shoppers.select("customer_num", "lname", "fname", "state").join(
        orders.select("customer_num"), "customer_num", "left_anti"
    )


def run_customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, orders = load_tables(spark, tables_dir, "shoppers", "purchase_orders")
    return customers_without_orders(shoppers, orders)


def late_loaded_lines(lines: DataFrame, orders: DataFrame, max_days: int = 30) -> DataFrame:
    """Order lines loaded more than ``max_days`` calendar days after their order date."""
    return (
        lines.select("batch_id", "order_num", "item_num", "loaded_at")
        .join(orders.select("order_num", "order_date").filter(F.col("order_date").isNotNull()), "order_num")
        .withColumn("days_late", F.datediff(F.to_date("loaded_at"), F.col("order_date")).cast("int"))
        .filter(F.col("days_late") > max_days)
        .select("batch_id", "order_num", "item_num", "order_date", "loaded_at", "days_late")
    )


def run_late_loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    return late_loaded_lines(lines, orders)


def permission_grant_orphans(permissions: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct grants naming a missing customer or product, with the first reason."""
    grants = (
        permissions.select("customer_num", norm_code("manu_code").alias("manu_code"), "stock_num")
        .groupBy("customer_num", "manu_code", "stock_num")
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
    )
    known_customers = shoppers.select("customer_num").distinct().withColumn("_customer", F.lit(True))
    known_products = products.select("stock_num", "manu_code").distinct().withColumn("_product", F.lit(True))
    checked = grants.join(known_customers, "customer_num", "left").join(
        known_products, ["stock_num", "manu_code"], "left"
    )
    reason = first_violation(
        [
            ("null customer", F.col("customer_num").isNull()),
            ("unknown customer", F.col("_customer").isNull()),
            ("unknown product", F.col("_product").isNull()),
        ]
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("customer_num", "manu_code", "stock_num", "reason", "copies")
    )


def run_permission_grant_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    permissions, shoppers, products = load_tables(
        spark, tables_dir, "purchase_permissions", "shoppers", "products"
    )
    return permission_grant_orphans(permissions, shoppers, products)


def unused_permission_grants(permissions: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Grants no order line of that customer has ever used."""
    grants = (
        permissions.filter(F.col("customer_num").isNotNull())
        .select("customer_num", norm_code("manu_code").alias("manu_code"), "stock_num")
        .groupBy("customer_num", "manu_code", "stock_num")
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
    )
    sold = lines.select("order_num", "stock_num", norm_code("manu_code").alias("manu_code"))
    used = customer_lines(sold, orders, "manu_code", "stock_num").drop("order_num")
    return grants.join(used, ["customer_num", "manu_code", "stock_num"], "left_anti")


def run_unused_permission_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    permissions, orders, lines = load_tables(
        spark, tables_dir, "purchase_permissions", "purchase_orders", "order_lines"
    )
    return unused_permission_grants(permissions, orders, lines)


def history_delete_misses(deletes: DataFrame, history: DataFrame) -> DataFrame:
    """Delete requests naming no existing price-history row."""
    return (
        deletes.select("stock_historia_id", "stmt_id", "requested_at")
        .join(history.select("stock_historia_id"), "stock_historia_id", "left_anti")
        .groupBy("stock_historia_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("requests"),
            F.countDistinct("stmt_id").cast("long").alias("statements"),
            F.min("requested_at").alias("first_requested"),
        )
    )


def run_history_delete_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    deletes, history = load_tables(spark, tables_dir, "history_deletes", "price_history")
    return history_delete_misses(deletes, history)


def price_history_constraint_check(history: DataFrame) -> DataFrame:
    """Price-history rows breaking its declared rules or logging no real change."""
    rules = [
        ("bad estado", ~F.col("estado").isin("A", "I")),
        ("null old price", F.col("unit_price_old").isNull()),
        ("null new price", F.col("unit_price_new").isNull()),
        ("no change", F.col("unit_price_old") == F.col("unit_price_new")),
    ]
    return history.select("stock_historia_id", F.explode(all_violations(rules)).alias("rule"))


def run_price_history_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    (history,) = load_tables(spark, tables_dir, "price_history")
    return price_history_constraint_check(history)


def catalog_inserts_hidden_from_view(inserts: DataFrame, product_types: DataFrame) -> DataFrame:
    """View inserts whose product type is unknown, so the view will never show them."""
    return inserts.select("seq", "stock_num", "manu_code", "description").join(
        product_types.select("stock_num"), "stock_num", "left_anti"
    ).select("seq", "stock_num", "manu_code", "description")


def run_catalog_inserts_hidden_from_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    inserts, types = load_tables(spark, tables_dir, "catalog_inserts", "product_types")
    return catalog_inserts_hidden_from_view(inserts, types)
