"""Price history: logging price changes from update images, soft deletes,
current and as-of prices, and change statistics.

The price-change log is the set-based form of an update trigger: the
before and after images of each statement are paired on the product key,
and ids continue after the log's current maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code
from orderflow.operators.maintenance import assign_ids, mark_rows
from orderflow.operators.relational import spread, tasks_for
from orderflow.plans.common import join_orders
from orderflow.session import work_dir
from orderflow.sources.tables import SCHEMAS, load_tables, write_table

HISTORY_COLUMNS = SCHEMAS["price_history"].fieldNames()
LOG_COLUMNS = HISTORY_COLUMNS + ["stmt_id"]
IMAGE_KEY = ["stmt_id", "stock_num", "manu_code"]


def _active(history: DataFrame) -> DataFrame:
    return history.filter(F.col("estado") == "A")


def price_pairs(images: DataFrame) -> DataFrame:
    """Before/after image pairs of one statement and product whose price really changed.

    Unchanged prices, changes to or from NULL and rows whose key changed
    (an after image without a before image) are not pairs.
    """
    before = images.filter(F.col("image") == "before").select(
        *IMAGE_KEY, F.col("unit_price").alias("unit_price_old")
    )
    after = images.filter(F.col("image") == "after").select(
        *IMAGE_KEY, F.col("unit_price").alias("unit_price_new"), "stmt_at", "stmt_user"
    )
    return before.join(after, IMAGE_KEY).filter(F.col("unit_price_old") != F.col("unit_price_new"))


def history_rows(pairs: DataFrame, start_after) -> DataFrame:
    """Price-history rows for changed pairs, ids after ``start_after`` in key order."""
    numbered = assign_ids(pairs, IMAGE_KEY, start_after, name="stock_historia_id")
    return numbered.select(
        "stock_historia_id", "stock_num", "manu_code",
        F.col("stmt_at").alias("fechahora"),
        F.col("stmt_user").alias("usuario"),
        "unit_price_old", "unit_price_new",
        F.lit("A").alias("estado"),
        "stmt_id",
    )


def max_history_id(history: DataFrame):
    return history.agg(F.coalesce(F.max("stock_historia_id"), F.lit(0).cast("long"))).scalar()


def log_price_changes(images: DataFrame, history: DataFrame) -> DataFrame:
    """One history row per changed price, ids continuing the existing log."""
    return history_rows(price_pairs(images), max_history_id(history))


def run_log_price_changes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Log the changes; the new rows are added to ``out/price_history``, and no stored row is copied."""
    images, history = load_tables(spark, tables_dir, "product_images", "price_history")
    out = out or work_dir(spark, "log_price_changes")
    logged = log_price_changes(images, history)
    write_table(logged, f"{out}/logged")
    stored = spark.read.parquet(f"{out}/logged")
    write_table(stored.select(*HISTORY_COLUMNS), f"{out}/price_history", mode="append")
    return stored.select(*LOG_COLUMNS)


def soft_delete_price_history(history: DataFrame, deletes: DataFrame) -> DataFrame:
    """Mark requested ids inactive; no row is added or removed, repeats change nothing."""
    return mark_rows(history, deletes, ["stock_historia_id"], "estado", "I").select(*HISTORY_COLUMNS)


def run_soft_delete_price_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    history, deletes = load_tables(spark, tables_dir, "price_history", "history_deletes")
    out = out or work_dir(spark, "soft_delete_price_history")
    write_table(soft_delete_price_history(history, deletes), out)
    return spark.read.parquet(out)


def current_prices_from_history(history: DataFrame, products: DataFrame) -> DataFrame:
    """Latest active logged price per product, compared with the catalog price."""
    order = F.struct("fechahora", "stock_historia_id")
    latest = _active(history).groupBy("stock_num", "manu_code").agg(
        F.max_by(F.struct(F.col("unit_price_new").alias("price"), F.col("fechahora").alias("changed_at")), order)
        .alias("_latest"),
        F.count(F.lit(1)).cast("long").alias("changes"),
    )
    return latest.join(
        products.select("stock_num", "manu_code", F.col("unit_price").alias("catalog_price")),
        ["stock_num", "manu_code"],
        "left",
    ).select(
        "stock_num", "manu_code",
        F.col("_latest.price").alias("price"),
        F.col("_latest.changed_at").alias("changed_at"),
        "changes", "catalog_price",
        (F.col("_latest.price") == F.col("catalog_price")).alias("matches"),
    )


def run_current_prices_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, products = load_tables(spark, tables_dir, "price_history", "products")
    return current_prices_from_history(history, products)


def price_as_of(products: DataFrame, history: DataFrame, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Each catalog product's price at ``as_of`` from its active price history.

    The last change at or before ``as_of`` gives its new price; without one,
    the first later change gives its old price; without either, the catalog
    price stands.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    order = F.struct("fechahora", "stock_historia_id")
    before = F.col("fechahora") <= at
    per_product = _active(history).groupBy("stock_num", "manu_code").agg(
        F.count(F.when(before, 1)).alias("_before"),
        F.count(F.when(~before, 1)).alias("_after"),
        F.max_by("unit_price_new", F.when(before, order)).alias("_last_new"),
        F.min_by("unit_price_old", F.when(~before, order)).alias("_first_old"),
    )
    joined = products.select("stock_num", "manu_code", "unit_price").join(
        per_product, ["stock_num", "manu_code"], "left"
    )
    has_before = F.coalesce(F.col("_before"), F.lit(0)) > 0
    has_after = F.coalesce(F.col("_after"), F.lit(0)) > 0
    return joined.select(
        "stock_num", "manu_code",
        F.when(has_before, F.col("_last_new"))
        .when(has_after, F.col("_first_old"))
        .otherwise(F.col("unit_price"))
        .alias("price"),
        F.when(has_before, F.lit("history"))
        .when(has_after, F.lit("before_first_change"))
        .otherwise(F.lit("catalog"))
        .alias("source"),
    )


def run_price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, history = load_tables(spark, tables_dir, "products", "price_history")
    return price_as_of(products, history)


def price_change_stats(history: DataFrame) -> DataFrame:
    """Number and direction of active price changes per manufacturer and year."""
    old, new = F.col("unit_price_old"), F.col("unit_price_new")
    relative = F.when(
        old.isNotNull() & new.isNotNull() & (old > 0),
        (new - old).cast("double") / old.cast("double"),
    )
    return _active(history).groupBy("manu_code", F.year("fechahora").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.count(F.when(new > old, 1)).cast("long").alias("increases"),
        F.count(F.when(new < old, 1)).cast("long").alias("decreases"),
        F.avg(relative).alias("mean_pct"),
    )


def run_price_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    (history,) = load_tables(spark, tables_dir, "price_history")
    return price_change_stats(history)


# --- effect of price changes ---------------------------------------------------------

def daily_product_sales(lines: DataFrame, orders: DataFrame, tasks: int) -> DataFrame:
    """Units and orders of each product on each order date; undated lines drop out.

    An order has one date, so its orders of several days can be added up.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_num", F.col("order_date").alias("day"))
    sold = lines.select("order_num", "stock_num", norm_code("manu_code").alias("manu_code"), "quantity")
    per_order = join_orders(sold, dated, tasks).groupBy("stock_num", "manu_code", "day", "order_num").agg(
        F.sum("quantity").alias("units")
    )
    return spread(per_order, tasks, "stock_num", "manu_code", "day").groupBy("stock_num", "manu_code", "day").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.count(F.lit(1)).alias("orders")
    )


def price_change_effect(history: DataFrame, lines: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Units and orders of a product in the ``days`` days before and from each active price change.

    Lines are first summed up per product and day. The sums around a day are
    then taken once for every product and day with a change, by a window over
    the days of a product, so the work doesn't grow with the number of lines or
    changes of one product, and a day can count for several changes.
    """
    key = ["stock_num", "manu_code", "day"]
    changes = _active(history).withColumn("day", F.to_date("fechahora"))
    changed_days = changes.select(*key).distinct().withColumn("changed", F.lit(True))
    tasks = tasks_for(lines)
    sales = daily_product_sales(lines, orders, tasks)
    by_day = Window.partitionBy("stock_num", "manu_code").orderBy(F.unix_date("day"))
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(0, days - 1)
    days_of_products = sales.unionByName(changed_days, allowMissingColumns=True)
    around = spread(days_of_products, tasks, "stock_num", "manu_code").select(
        *key, "changed",
        *[
            F.coalesce(F.sum(measure).over(window), F.lit(0)).cast("long").alias(f"{measure}_{name}")
            for measure in ("units", "orders")
            for name, window in (("before", before), ("after", after))
        ],
    )
    return changes.join(around.where("changed"), key).select(
        "stock_historia_id", "stock_num", "manu_code", "fechahora", "unit_price_old", "unit_price_new",
        "units_before", "units_after", "orders_before", "orders_after",
    )


def run_price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, lines, orders = load_tables(spark, tables_dir, "price_history", "order_lines", "purchase_orders")
    return price_change_effect(history, lines, orders)


def updated_products(products: DataFrame, images: DataFrame) -> DataFrame:
    """The product table after all update statements, with the statement that each row is from.

    Of a product's images only the latest counts. If it shows the product before
    a statement, that statement moved it to another key, and it is gone from this one.
    """
    image = F.struct(
        "stmt_at", "stmt_id", (F.col("image") == "after").alias("after"),
        F.col("unit_price").alias("new_price"), F.col("unit_code").alias("new_code"),
    )
    latest = images.groupBy("stock_num", "manu_code").agg(F.max(image).alias("_last"))
    joined = products.dropDuplicates(["stock_num", "manu_code"]).join(latest, ["stock_num", "manu_code"], "full")
    stands = F.col("_last").isNull() | F.col("_last.after")

    def current(new: str, stored: str):
        return F.when(F.col("_last").isNull(), F.col(stored)).otherwise(F.col(f"_last.{new}")).alias(stored)

    return joined.filter(stands).select(
        "stock_num", "manu_code", current("new_price", "unit_price"), current("new_code", "unit_code"),
        "status", F.col("_last.stmt_id").alias("stmt_id"),
    )


def run_apply_product_updates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the next product table to ``out/products``; returns it with the statement of each row."""
    out = out or work_dir(spark, "apply_product_updates")
    write_table(updated_products(*load_tables(spark, tables_dir, "products", "product_images")), f"{out}/updated")
    updated = spark.read.parquet(f"{out}/updated")
    write_table(updated.drop("stmt_id"), f"{out}/products")
    return updated
