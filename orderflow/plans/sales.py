"""Sales analytics over orders and order lines: per-order totals, customer
profiles, manufacturer scorecards, monthly series, top-k lists, cohorts,
RFM scores, reorder gaps, price comparisons and load volume.

Lines are always aggregated before they meet a dimension table, and every
aggregate is a hash aggregate with a map-side partial step, so a hot
customer, product or manufacturer is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import line_amount, money, month_start, norm_code
from orderflow.operators.maintenance import number_rows
from orderflow.operators.relational import top_groups
from orderflow.plans.common import customer_lines, join_orders
from orderflow.sources.tables import load_tables


def _line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Line count, units and amount per key."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and amount of every order; orders without lines get 0 lines."""
    totals = _line_totals(lines.select("order_num", "quantity", "unit_price"), "order_num")
    return orders.select("order_num", "customer_num", "order_date").join(
        totals, "order_num", "left"
    ).select(
        "order_num", "customer_num", "order_date",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.col("units").cast("long"),
        money(F.col("amount")).alias("amount"),
    )


def run_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines = load_tables(spark, tables_dir, "purchase_orders", "order_lines")
    return order_totals(orders, lines)


def customer_spend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer_num of the orders: orders, orders with lines, lines, units,
    spend and first/last order date."""
    per_order = _line_totals(lines.select("order_num", "quantity", "unit_price"), "order_num")
    return (
        orders.select("order_num", "customer_num", "order_date")
        .join(per_order, "order_num", "left")
        .groupBy("customer_num")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("lines").alias("orders_with_lines"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("spend"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def customer_order_summary(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One profile row per shopper."""
    types = (
        customer_lines(lines, orders, "stock_num")
        .groupBy("customer_num")
        .agg(F.countDistinct("stock_num").alias("types"))
    )
    zero = F.lit(0).cast("long")
    return (
        shoppers.select("customer_num")
        .join(customer_spend(orders, lines), "customer_num", "left")
        .join(types, "customer_num", "left")
        .select(
            "customer_num",
            F.coalesce(F.col("orders").cast("long"), zero).alias("orders"),
            F.coalesce(F.col("orders_with_lines").cast("long"), zero).alias("orders_with_lines"),
            F.coalesce(F.col("lines").cast("long"), zero).alias("lines"),
            F.col("units").cast("long"),
            money(F.col("spend")).alias("spend"),
            "first_order", "last_order",
            F.coalesce(F.col("types").cast("long"), zero).alias("types"),
        )
    )


def run_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    return customer_order_summary(shoppers, orders, lines)


def top_customers_by_spend(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shoppers with the highest spend, ties to the lower customer number."""
    spend = shoppers.select("customer_num", "lname").join(customer_spend(orders, lines), "customer_num")
    top = top_groups(spend, "customer_num", "spend", k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("spend").desc(), "customer_num")).alias("rank"),
        "customer_num", "lname",
        money(F.col("spend")).alias("spend"),
        F.col("orders").cast("long"),
    )


def run_top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    return top_customers_by_spend(shoppers, orders, lines)


def manufacturer_scorecard(manufacturers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manufacturer: listed and sold products, lines, units, revenue, rank and share.

    After aggregation the table has one row per manufacturer (a fixed-size
    list), so the rank and the revenue total are windows over that small table.
    """
    coded = lines.select("stock_num", norm_code("manu_code").alias("manu_code"), "quantity", "unit_price")
    sales = coded.groupBy("manu_code").agg(
        F.countDistinct("stock_num").alias("sold"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
    )
    listed = products.groupBy("manu_code").agg(F.count(F.lit(1)).alias("listed"))
    zero = F.lit(0).cast("long")
    card = (
        manufacturers.select("manu_code", "manu_name", "lead_time")
        .join(listed, "manu_code", "left")
        .join(sales, "manu_code", "left")
    )
    everything = Window.partitionBy()
    return card.select(
        "manu_code", "manu_name", "lead_time",
        F.coalesce(F.col("listed").cast("long"), zero).alias("listed"),
        F.coalesce(F.col("sold").cast("long"), zero).alias("sold"),
        F.coalesce(F.col("lines").cast("long"), zero).alias("lines"),
        F.col("units").cast("long"),
        money(F.col("revenue")).alias("revenue"),
        F.when(
            F.col("revenue").isNotNull(),
            F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())),
        ).cast("int").alias("revenue_rank"),
        F.try_divide(F.col("revenue").cast("double"), F.sum(F.col("revenue").cast("double")).over(everything)).alias("share"),
    )


def run_manufacturer_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    makers, products, lines = load_tables(spark, tables_dir, "manufacturers", "products", "order_lines")
    return manufacturer_scorecard(makers, products, lines)


def product_sales(lines: DataFrame) -> DataFrame:
    """Lines, orders, units, revenue and mean line price per sold product."""
    coded = lines.select(
        "order_num", "stock_num", norm_code("manu_code").alias("manu_code"), "quantity", "unit_price"
    )
    return coded.groupBy("stock_num", "manu_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_num").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
    )


def product_sales_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    return product_sales(lines).join(
        products.select("stock_num", "manu_code", F.col("unit_price").alias("list_price")),
        ["stock_num", "manu_code"],
        "left",
    ).select(
        "stock_num", "manu_code",
        F.col("lines").cast("long"), F.col("orders").cast("long"), F.col("units").cast("long"),
        money(F.col("revenue")).alias("revenue"), "avg_unit_price", "list_price",
    )


def run_product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, products = load_tables(spark, tables_dir, "order_lines", "products")
    return product_sales_summary(lines, products)


def top_products_per_manufacturer(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products of highest revenue per manufacturer, ties to the lower type.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so only k candidates per manufacturer move.
    """
    coded = lines.select("stock_num", norm_code("manu_code").alias("manu_code"), "quantity", "unit_price")
    revenue = (
        coded.groupBy("manu_code", "stock_num")
        .agg(F.sum(line_amount()).alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    ranked = revenue.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("manu_code").orderBy(F.col("revenue").desc(), F.col("stock_num").asc())
        ),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "manu_code", F.col("rank").cast("int"), "stock_num", money(F.col("revenue")).alias("revenue")
    )


def run_top_products_per_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return top_products_per_manufacturer(lines)


def monthly_sales_by_manufacturer(lines: DataFrame, orders: DataFrame) -> DataFrame:
    sold = lines.select("order_num", norm_code("manu_code").alias("manu_code"), "quantity", "unit_price")
    dated = join_orders(sold, orders.select("order_num", "order_date").filter(F.col("order_date").isNotNull()))
    dated = dated.withColumn("month", month_start("order_date"))
    return dated.groupBy("manu_code", "month").agg(
        F.countDistinct("order_num").cast("long").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        money(F.sum(line_amount())).alias("revenue"),
    )


def run_monthly_sales_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    return monthly_sales_by_manufacturer(lines, orders)


def monthly_revenue_by_state(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_num").agg(F.sum(line_amount()).alias("amount"))
    dated = (
        orders.select("order_num", "customer_num", "order_date")
        .filter(F.col("order_date").isNotNull())
        .join(per_order, "order_num")
        .join(shoppers.select("customer_num", norm_code("state").alias("state")), "customer_num")
        .withColumn("month", month_start("order_date"))
    )
    return dated.groupBy("state", "month").agg(
        F.countDistinct("customer_num").cast("long").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        money(F.sum("amount")).alias("revenue"),
    )


def run_monthly_revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders, shoppers = load_tables(spark, tables_dir, "order_lines", "purchase_orders", "shoppers")
    return monthly_revenue_by_state(lines, orders, shoppers)


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per (cohort month, months since cohort) and retention."""
    active = (
        orders.filter(F.col("customer_num").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_num", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_num").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_num")
        .withColumn("months_since", (_month_index("month") - _month_index("cohort")).cast("int"))
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select(
            "cohort", "months_since",
            F.col("active").cast("long"), F.col("cohort_size").cast("long"),
            (F.col("active") / F.col("cohort_size")).alias("retention"),
        )
    )


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    (orders,) = load_tables(spark, tables_dir, "purchase_orders")
    return cohort_retention(orders)


def rfm_scores(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """Recency, frequency and monetary values with 1-5 quintile scores.

    Each score needs a customer's position in a total order; positions come
    from :func:`number_rows`, which ranks without a single-partition window.
    """
    dated = orders.select("order_num", "customer_num", "order_date").filter(F.col("order_date").isNotNull())
    per_order = lines.groupBy("order_num").agg(F.sum(line_amount()).alias("amount"))
    values = (
        dated.join(per_order, "order_num", "left")
        .groupBy("customer_num")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
        .join(shoppers.select("customer_num"), "customer_num", "left_semi")
        .select(
            "customer_num",
            F.datediff(F.lit(as_of), F.col("last_order")).cast("int").alias("recency_days"),
            F.col("frequency").cast("long"),
            money(F.coalesce(F.col("monetary"), F.lit(0))).alias("monetary"),
        )
    ).checkpoint(eager=True)
    n = values.agg(F.count(F.lit(1))).scalar()

    def score(position: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")

    values = values.withColumn("_rd", -F.col("recency_days"))
    r = number_rows(values.select("customer_num", "_rd"), ["_rd", "customer_num"], name="_pr")
    f = number_rows(values.select("customer_num", "frequency"), ["frequency", "customer_num"], name="_pf")
    m = number_rows(values.select("customer_num", "monetary"), ["monetary", "customer_num"], name="_pm")
    return (
        values.drop("_rd")
        .join(r.select("customer_num", "_pr"), "customer_num")
        .join(f.select("customer_num", "_pf"), "customer_num")
        .join(m.select("customer_num", "_pm"), "customer_num")
        .select(
            "customer_num", "recency_days", "frequency", "monetary",
            score("_pr").alias("r_score"), score("_pf").alias("f_score"), score("_pm").alias("m_score"),
        )
    )


def run_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    return rfm_scores(shoppers, orders, lines)


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """Gaps in days between a customer's consecutive distinct order dates.

    The window runs over distinct (customer, date) pairs, so even the largest
    account holds at most one row per calendar day.
    """
    dates = (
        orders.filter(F.col("customer_num").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_num", "order_date")
        .distinct()
    )
    gaps = dates.withColumn(
        "gap",
        F.datediff(
            F.col("order_date"),
            F.lag("order_date").over(Window.partitionBy("customer_num").orderBy("order_date")),
        ),
    ).filter(F.col("gap").isNotNull())
    return gaps.groupBy("customer_num").agg(
        F.count(F.lit(1)).cast("long").alias("gaps"),
        F.avg("gap").alias("avg_gap_days"),
        F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def run_reorder_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    (orders,) = load_tables(spark, tables_dir, "purchase_orders")
    return reorder_intervals(orders)


def line_price_vs_list(products: DataFrame, lines: DataFrame) -> DataFrame:
    """How line prices compare with the catalog list price, per product."""
    listed = products.filter(F.col("unit_price") > 0).select(
        "stock_num", "manu_code", F.col("unit_price").alias("list_price")
    )
    priced = (
        lines.filter(F.col("unit_price").isNotNull())
        .select("stock_num", norm_code("manu_code").alias("manu_code"), "unit_price")
        .join(listed, ["stock_num", "manu_code"])
    )
    return priced.groupBy("stock_num", "manu_code", "list_price").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("unit_price") < F.col("list_price"), 1)).cast("long").alias("below"),
        F.count(F.when(F.col("unit_price") > F.col("list_price"), 1)).cast("long").alias("above"),
        F.avg(F.col("unit_price").cast("double") / F.col("list_price").cast("double")).alias("mean_ratio"),
    )


def run_line_price_vs_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, lines = load_tables(spark, tables_dir, "products", "order_lines")
    return line_price_vs_list(products, lines)


def permission_grants(permissions: DataFrame) -> DataFrame:
    """Distinct (customer_num, stock_num, manu_code) grants, codes normalised."""
    return permissions.select(
        "customer_num", "stock_num", norm_code("manu_code").alias("manu_code")
    ).distinct()


def permission_coverage(orders: DataFrame, lines: DataFrame, permissions: DataFrame) -> DataFrame:
    """Per customer, how many of its lines a purchase permission covers."""
    grants = permission_grants(permissions).withColumn("_granted", F.lit(True))
    customer = (
        customer_lines(lines, orders, "stock_num", norm_code("manu_code").alias("manu_code"))
        .filter(F.col("customer_num").isNotNull())
        .join(grants, ["customer_num", "stock_num", "manu_code"], "left")
    )
    return customer.groupBy("customer_num").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count("_granted").cast("long").alias("permitted"),
        (F.count("_granted") / F.count(F.lit(1))).alias("share"),
    )


def run_permission_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, lines, permissions = load_tables(
        spark, tables_dir, "purchase_orders", "order_lines", "purchase_permissions"
    )
    return permission_coverage(orders, lines, permissions)


def load_volume_by_day(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("batch_id").cast("long").alias("batches"),
        F.countDistinct("order_num").cast("long").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
    )


def run_load_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = load_tables(spark, tables_dir, "order_lines")
    return load_volume_by_day(lines)


def revenue_restatement(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue of each order month as booked when it closed, and what later loads changed.

    Rows of one order line are its versions, and those loaded last count. A line
    first loaded after its month closed is late; one loaded before and again
    after is corrected. booked + late + corrected is always restated.
    """
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_num", month_start("order_date").alias("month"))
    # Joined first: the order number that both sides are shuffled by serves all steps up to the lines.
    rows = join_orders(lines, dated).distinct()
    value = F.coalesce(F.sum(line_amount()), F.lit(0)).cast("decimal(38,2)")
    versions = rows.groupBy("order_num", "item_num", "month", "loaded_at").agg(value.alias("value"))
    closed = F.col("loaded_at") >= F.add_months("month", 1).cast("timestamp_ntz")
    version = F.struct("loaded_at", "value")
    each = versions.groupBy("order_num", "item_num", "month").agg(
        F.max(version)["value"].alias("restated"),
        F.max(F.when(~closed, version))["value"].alias("booked"),
        F.max(closed).alias("changed"),
    )
    late, corrected = F.col("booked").isNull(), F.col("booked").isNotNull() & F.col("changed")

    def total(amount: Column) -> Column:
        return money(F.coalesce(F.sum(amount), F.lit(0)))

    return each.groupBy("month").agg(
        total(F.col("booked")).alias("booked"),
        total(F.when(late, F.col("restated"))).alias("late"),
        total(F.when(corrected, F.col("restated") - F.col("booked"))).alias("corrected"),
        total(F.col("restated")).alias("restated"),
        F.count_if(late).alias("late_lines"),
        F.count_if(corrected).alias("corrected_lines"),
    )


def run_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_restatement(*load_tables(spark, tables_dir, "order_lines", "purchase_orders"))


def manufacturer_switching(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Moves between manufacturers from one purchase of a product type to the customer's next one.

    Every maker bought on one date is paired with every maker of the next date
    on which the customer bought the type; staying is a move too.
    """
    dated = orders.filter(F.col("order_date").isNotNull() & F.col("customer_num").isNotNull())
    bought = join_orders(
        lines.select("order_num", "stock_num", norm_code("manu_code").alias("manu_code")),
        dated.select("order_num", "customer_num", "order_date"),
    )
    # One row per date, however many lines a customer has, so the window stays small.
    dates = bought.groupBy("customer_num", "stock_num", "order_date").agg(F.collect_set("manu_code").alias("makers"))
    following = F.lead("makers").over(Window.partitionBy("customer_num", "stock_num").orderBy("order_date"))
    moves = (
        dates.withColumn("next", following)
        .select("customer_num", "next", F.explode("makers").alias("from_manu"))
        .select("customer_num", "from_manu", F.explode("next").alias("to_manu"))
    )
    counted = (
        moves.groupBy("from_manu", "to_manu", "customer_num").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_manu", "to_manu").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("customers"))
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_manu"))
    return counted.withColumn("share", share)


def run_manufacturer_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manufacturer_switching(*load_tables(spark, tables_dir, "order_lines", "purchase_orders"))
