"""Sales reports: who spends above average, revenue rankings, whole-range
buyers, best and worst manufacturers, the monthly top-state report and the
product catalog view.

Each report has a function over DataFrames and a ``run_*`` entry point that
reads the tables from a folder. Aggregations run on ``order_lines`` first and
join the (small) dimension tables afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import MONEY, decimal_lit, last_first, line_amount, money, norm_code, norm_state
from orderflow.operators.maintenance import running_total
from orderflow.operators.relational import in_subquery_list, relational_division, top_groups
from orderflow.plans.common import customer_lines, per_order_spend
from orderflow.session import work_dir
from orderflow.sources.tables import load_tables, materialize_temp

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("stock_num", T.LongType()),
        T.StructField("manu_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("manu_name", T.StringType()),
        T.StructField("revenue", T.DecimalType(12, 2)),
        T.StructField("units", T.IntegerType()),
    ]
)


# --- above-average customers -------------------------------------------------

def above_average_customers(
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    zip_prefix: str = "94",
    min_orders: int = 2,
) -> DataFrame:
    """Customers in a zip prefix, with at least ``min_orders`` orders, whose spend
    per order is strictly above the spend per order over all order lines.

    Both global figures come from one per-order aggregate, read once as a
    single scalar subquery: its sum and its row count (orders having lines,
    orphans included). The comparison is made by
    cross-multiplying, so no division rounding can admit or drop a customer.
    """
    per_order = per_order_spend(lines)
    overall = per_order.agg(
        F.struct(F.sum("order_spend").alias("spend"), F.count(F.lit(1)).alias("orders"))
    ).scalar()
    all_spend, all_orders = overall.getField("spend"), overall.getField("orders")
    total_orders = orders.agg(F.countDistinct("order_num")).scalar()
    spend = (
        per_order.join(orders.select("order_num", "customer_num"), "order_num")
        .groupBy("customer_num")
        .agg(
            F.sum("order_spend").alias("total_spend"),
            F.count(F.lit(1)).alias("customer_orders"),
        )
    )
    candidates = shoppers.filter(F.trim("zipcode").startswith(zip_prefix)).select(
        "customer_num", "lname", "fname"
    )
    return (
        candidates.join(spend, "customer_num")
        .filter(
            (F.col("customer_orders") >= min_orders)
            & F.col("total_spend").isNotNull()
            & (F.col("total_spend") * all_orders > all_spend * F.col("customer_orders"))
        )
        .select(
            "customer_num", "lname", "fname",
            money(F.col("total_spend")).alias("total_spend"),
            F.col("customer_orders").cast("long"),
            total_orders.cast("long").alias("total_orders"),
        )
    )


def run_above_average_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    return above_average_customers(shoppers, orders, lines)


def global_spend_per_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The global thresholds of the above-average report, as one row."""
    per_order = per_order_spend(lines)
    total_orders = orders.agg(F.countDistinct("order_num")).scalar()
    figures = per_order.agg(
        F.sum("order_spend").alias("total_spend"),
        F.count(F.lit(1)).alias("orders_with_lines"),
    )
    spend, n = F.col("total_spend"), F.col("orders_with_lines")
    return figures.select(
        money(spend).alias("total_spend"),
        n.cast("long").alias("orders_with_lines"),
        F.when(spend.isNull() | (spend == 0) | (n == 0), F.lit(None).cast("double"))
        .otherwise(spend.cast("double") / n)
        .alias("spend_per_order"),
        total_orders.cast("long").alias("total_orders"),
    )


def run_global_spend_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    return global_spend_per_order(lines, orders)


# --- product revenue ranking -------------------------------------------------

def qualifying_manufacturers(products: DataFrame, min_products: int) -> DataFrame:
    """Codes listing at least ``min_products`` products, sold or not."""
    return (
        products.groupBy("manu_code")
        .agg(F.count(F.lit(1)).alias("listed"))
        .filter(F.col("listed") >= min_products)
        .select("manu_code")
    )


def product_revenue_ranking(
    lines: DataFrame,
    products: DataFrame,
    product_types: DataFrame,
    manufacturers: DataFrame,
    min_products: int = 10,
) -> DataFrame:
    """Revenue and units per sold product of manufacturers listing enough products.

    No A/B/C class is computed. Sorted by revenue descending (NULL last), then
    by product key, so equal revenues have a stable order.
    """
    sold = (
        lines.select("stock_num", norm_code("manu_code").alias("manu_code"), "quantity", "unit_price")
        .join(qualifying_manufacturers(products, min_products), "manu_code", "left_semi")
        .groupBy("stock_num", "manu_code")
        .agg(
            F.sum(line_amount()).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    return (
        sold.join(product_types.select("stock_num", "description"), "stock_num")
        .join(manufacturers.select("manu_code", "manu_name"), "manu_code")
        .select(
            "stock_num", "manu_code", "description", "manu_name",
            F.col("revenue").cast(T.DecimalType(12, 2)).alias("revenue"),
            F.col("units").cast("int").alias("units"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "stock_num", "manu_code")
    )


def materialize_ranking(ranking: DataFrame, path: str) -> DataFrame:
    """Keep the ranking as a typed table (decimal(12,2) revenue, int units)."""
    return materialize_temp(ranking, "product_revenue_ranking", RANKING_SCHEMA, path)


def run_product_revenue_ranking(
    spark: SparkSession, tables_dir: str, min_products: int = 10, path: str | None = None
) -> DataFrame:
    lines, products, types, makers = load_tables(
        spark, tables_dir, "order_lines", "products", "product_types", "manufacturers"
    )
    ranking = product_revenue_ranking(lines, products, types, makers, min_products)
    return materialize_ranking(ranking, path or work_dir(spark, "product_revenue_ranking"))


def product_abc_classes(
    ranking: DataFrame, a_share: str = "0.80", b_share: str = "0.95"
) -> DataFrame:
    """ABC analysis of the revenue ranking: class A makes up the first ``a_share`` of
    revenue, B what follows up to ``b_share``, C the rest.

    The product that crosses a limit still belongs to the better class. NULL, zero
    and negative revenue adds nothing and is class C.
    """
    earned = F.when(F.col("revenue") > 0, F.col("revenue")).otherwise(0).cast(T.DecimalType(28, 2))
    total = ranking.agg(F.coalesce(F.sum(earned), F.lit(0).cast(MONEY))).scalar()
    order = [F.col("revenue").desc_nulls_last(), F.col("stock_num"), F.col("manu_code")]
    summed = running_total(ranking.select("stock_num", "manu_code", "revenue"), earned, order, name="running_revenue")
    before = F.col("running_revenue") - earned
    return summed.select(
        "stock_num", "manu_code", "revenue", money(F.col("running_revenue")).alias("running_revenue"),
        F.when(F.coalesce(F.col("revenue") <= 0, F.lit(True)), "C")
        .when(before < decimal_lit(a_share) * total, "A")
        .when(before < decimal_lit(b_share) * total, "B")
        .otherwise("C")
        .alias("class"),
    )


def run_product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_abc_classes(run_product_revenue_ranking(spark, tables_dir))


def manufacturer_product_counts(
    manufacturers: DataFrame, products: DataFrame, lines: DataFrame, min_products: int = 10
) -> DataFrame:
    """Listed and sold product counts per manufacturer and the listing threshold test."""
    sold_keys = lines.select("stock_num", norm_code("manu_code").alias("manu_code")).distinct()
    counts = products.groupBy("manu_code").agg(F.count(F.lit(1)).alias("listed"))
    sold = (
        products.select("stock_num", "manu_code")
        .join(sold_keys, ["stock_num", "manu_code"], "left_semi")
        .groupBy("manu_code")
        .agg(F.countDistinct("stock_num").alias("sold"))
    )
    listed = F.coalesce(F.col("listed"), F.lit(0)).cast("long")
    return (
        manufacturers.select("manu_code", "manu_name")
        .join(counts, "manu_code", "left")
        .join(sold, "manu_code", "left")
        .select(
            "manu_code", "manu_name",
            listed.alias("listed"),
            F.coalesce(F.col("sold"), F.lit(0)).cast("long").alias("sold"),
            (listed >= min_products).alias("qualifies"),
        )
    )


def run_manufacturer_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    makers, products, lines = load_tables(spark, tables_dir, "manufacturers", "products", "order_lines")
    return manufacturer_product_counts(makers, products, lines)


# --- whole-range buyers ----------------------------------------------------------

def full_range_buyers(
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    makers: Sequence[str],
) -> DataFrame:
    """Customers who bought every product type the given manufacturers list.

    The test is on product type only: a type bought from either manufacturer
    counts for both. An empty divisor admits every customer who bought from
    them. Returns units per (customer, manufacturer, type).
    """
    makers = list(makers)
    maker_lines = customer_lines(
        lines.select("order_num", "stock_num", norm_code("manu_code").alias("manu_code"), "quantity")
        .filter(F.col("manu_code").isin(makers)),
        orders,
        "stock_num", "manu_code", "quantity",
    ).filter(F.col("customer_num").isNotNull())
    divisor = products.filter(F.col("manu_code").isin(makers)).select("stock_num")
    bought = maker_lines.select("customer_num", "stock_num").distinct()
    qualifying = relational_division(bought, divisor, "customer_num", "stock_num")
    return (
        maker_lines.join(qualifying, "customer_num", "left_semi")
        .groupBy("customer_num", "manu_code", "stock_num")
        .agg(F.sum("quantity").alias("units"))
        .join(shoppers.select("customer_num", "lname"), "customer_num")
        .select(
            "customer_num", "lname", "manu_code", "stock_num",
            F.col("units").cast("long").alias("units"),
        )
        .orderBy("customer_num", F.col("units").desc())
    )


def run_full_range_buyers(
    spark: SparkSession, tables_dir: str, makers: Sequence[str] = ("HSK", "NRG")
) -> DataFrame:
    shoppers, orders, lines, products = load_tables(
        spark, tables_dir, "shoppers", "purchase_orders", "order_lines", "products"
    )
    return full_range_buyers(shoppers, orders, lines, products, makers)


# --- best and worst manufacturers ------------------------------------------------

def extreme_manufacturers(
    lines: DataFrame,
    manufacturers: DataFrame,
    product_types: DataFrame,
    min_units: int = 2,
) -> DataFrame:
    """Units per product type for the manufacturers that sold most and fewest units.

    Both picks come from one per-manufacturer total (one row per code, so the
    top-k sorts a table no bigger than the manufacturer list). Ties go to the
    lowest code; a code that is both top and bottom appears once.
    """
    coded = lines.select("stock_num", norm_code("manu_code").alias("manu_code"), "quantity")
    totals = coded.groupBy("manu_code").agg(F.sum("quantity").alias("total_units"))
    top = top_groups(totals, "manu_code", "total_units", 1, descending=True).select("manu_code")
    bottom = top_groups(totals, "manu_code", "total_units", 1, descending=False).select("manu_code")
    picked = in_subquery_list(coded, "manu_code", top, bottom)
    return (
        picked.groupBy("manu_code", "stock_num")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units") > min_units)
        .join(manufacturers.select("manu_code", "manu_name"), "manu_code")
        .join(product_types.select("stock_num", "description"), "stock_num")
        .select("manu_code", "manu_name", "stock_num", "description", F.col("units").cast("long"))
        .orderBy(F.col("manu_code").desc(), F.col("units").desc())
    )


def run_extreme_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, makers, types = load_tables(spark, tables_dir, "order_lines", "manufacturers", "product_types")
    return extreme_manufacturers(lines, makers, types)


# --- states -----------------------------------------------------------------------

def customers_per_state(shoppers: DataFrame) -> DataFrame:
    """Customers per normalised state; ``is_top`` marks the state the monthly report picks."""
    counts = (
        shoppers.select(norm_state("state").alias("state"))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    top = top_groups(counts.filter(F.col("state").isNotNull()), "state", "customers", 1)
    top = top.select("state", F.lit(True).alias("_top"))
    return counts.join(top, "state", "left").select(
        "state",
        F.col("customers").cast("long"),
        F.coalesce(F.col("_top"), F.lit(False)).alias("is_top"),
    )


def run_customers_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    (shoppers,) = load_tables(spark, tables_dir, "shoppers")
    return customers_per_state(shoppers)


def top_state(shoppers: DataFrame) -> DataFrame:
    """The trimmed, upper-cased state held by most shoppers (one row, or none)."""
    counts = (
        shoppers.select(norm_state("state").alias("state"))
        .filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return top_groups(counts, "state", "customers", 1).select("state")


def monthly_top_state_sales(
    ranking: DataFrame,
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    product_types: DataFrame,
) -> DataFrame:
    """Orders, units and revenue per description, month of year and customer, for
    product types in the revenue ranking and customers of the most populous state.

    The ranking is matched on product type only, whatever the manufacturer.
    """
    state_customers = (
        shoppers.select("customer_num", "lname", "fname", norm_state("state").alias("state"))
        .join(top_state(shoppers), "state", "left_semi")
        .select("customer_num", last_first("lname", "fname").alias("customer_name"))
    )
    ranked_types = ranking.select("stock_num").distinct()
    # Customers meet their orders first: the lines are then spread by order, not by customer.
    state_orders = orders.select("order_num", "customer_num", "order_date").join(state_customers, "customer_num")
    sales = (
        lines.select("order_num", "stock_num", "quantity", "unit_price")
        .join(ranked_types, "stock_num", "left_semi")
        .join(state_orders, "order_num")
        .join(product_types.select("stock_num", "description"), "stock_num")
    )
    return (
        sales.groupBy(
            "description", F.month("order_date").alias("month"), "customer_num", "customer_name"
        )
        .agg(
            F.countDistinct("order_num").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
        .select(
            "description", F.col("month").cast("int"), "customer_num", "customer_name",
            F.col("orders").cast("long"), F.col("units").cast("long"),
            money(F.col("revenue")).alias("revenue"),
        )
        .orderBy("month", "description", F.col("units").desc())
    )


def run_monthly_top_state_sales(spark: SparkSession, tables_dir: str, min_products: int = 10) -> DataFrame:
    ranking = run_product_revenue_ranking(spark, tables_dir, min_products)
    shoppers, orders, lines, types = load_tables(
        spark, tables_dir, "shoppers", "purchase_orders", "order_lines", "product_types"
    )
    return monthly_top_state_sales(ranking, shoppers, orders, lines, types)


# --- catalog view -------------------------------------------------------------------

CATALOG_VIEW_COLUMNS = ["stock_num", "description", "manu_code", "manu_name", "unit_price"]


def product_catalog(products: DataFrame, product_types: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """The catalog view: products with type description and manufacturer name.

    Products of an unknown type or manufacturer do not appear.
    """
    return (
        products.select("stock_num", "manu_code", "unit_price")
        .join(product_types.select("stock_num", "description"), "stock_num")
        .join(manufacturers.select("manu_code", "manu_name"), "manu_code")
        .select(*CATALOG_VIEW_COLUMNS)
    )


def run_product_catalog_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, types, makers = load_tables(spark, tables_dir, "products", "product_types", "manufacturers")
    return product_catalog(products, types, makers)
