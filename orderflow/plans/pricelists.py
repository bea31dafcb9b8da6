"""Versioned price lists and their publication.

Every repricing run yields one version of the high- and low-volume price lists.
Runs always start from the stored catalog prices, so they never compound.
Publishing takes each product's newest version into the catalog and logs every
changed price.
"""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import (
    decimal_lit, message, narrow_decimal, norm_code, overflows, stamp_time, stamp_user,
)
from orderflow.operators.maintenance import apply_defaults, assign_ids, capture_changes, mark_rows, update_rows
from orderflow.plans.prices import HISTORY_COLUMNS, max_history_id
from orderflow.session import work_dir
from orderflow.sources.tables import SCHEMAS, load_tables, path_exists, write_table

PRODUCT_KEY = ["stock_num", "manu_code"]
VERSION_COLUMNS = ["run_id", "run_at", "pct", "list", "stock_num", "manu_code", "unit_price", "unit_code"]
VERSION_SCHEMA = "run_id long, run_at timestamp_ntz, pct decimal(5,3), list string, stock_num long, manu_code string, unit_price decimal(6,2), unit_code int"
REJECT_SCHEMA = "run_id long, manu_code string, bad_products long, message string"


def products_of_runs(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Each run's products: those whose manufacturer code lies in the run's range.

    Ranges meet codes through the first letter, so runs are only compared with
    the codes of letters that they span.
    """
    letters = F.explode(F.sequence(F.ascii("manu_from"), F.ascii("manu_to")))
    spans = runs.where("manu_from <= manu_to").withColumn("letter", letters)
    codes = products.select("manu_code").distinct().withColumn("letter", F.ascii("manu_code"))
    taken = spans.join(codes, "letter").where(F.col("manu_code").between(F.col("manu_from"), F.col("manu_to")))
    return products.select(*PRODUCT_KEY, "unit_price", "unit_code").join(
        taken.select("run_id", "run_at", "pct", "manu_code"), "manu_code"
    )


def units_at_runs(taken: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add to rows of :func:`products_of_runs` the units sold up to the run, in one pass over the lines.

    A line counts from the first run of its load day that follows it, or else from
    midnight on. Lines are summed up per product and such moment before running
    totals are taken, so a product has at most one row per day and run, however
    many lines it has.
    """
    moments = runs.groupBy(F.to_date("run_at").alias("day")).agg(F.sort_array(F.collect_set("run_at")).alias("moments"))
    loaded = lines.select(
        "stock_num", norm_code("manu_code").alias("manu_code"), "quantity", "loaded_at", F.to_date("loaded_at").alias("day")
    ).join(moments, "day", "left")
    following = F.get(F.filter("moments", lambda moment: moment >= F.col("loaded_at")), F.lit(0))
    midnight = F.date_add("day", 1).cast(T.TimestampNTZType())
    sold = loaded.groupBy(*PRODUCT_KEY, F.coalesce(following, midnight).alias("at")).agg(F.sum("quantity").alias("sold"))
    so_far = Window.partitionBy(*PRODUCT_KEY).orderBy("at")  # rows of one moment count together
    events = taken.withColumn("at", F.col("run_at")).unionByName(sold, allowMissingColumns=True)
    events = events.withColumn("units", F.coalesce(F.sum("sold").over(so_far), F.lit(0)))
    return events.where("run_id IS NOT NULL").drop("at", "sold")


def price_list_versions(
    runs: DataFrame, products: DataFrame, lines: DataFrame, min_units: int = 500, damping: str | Decimal = "0.80"
) -> DataFrame:
    """One row per run and product with its list and new price.

    ``bad_products`` counts the new prices of the run's manufacturer that don't fit
    the lists; where it isn't 0, the run lists nothing of this manufacturer.
    """
    counted = units_at_runs(products_of_runs(runs, products), runs, lines)
    high = F.col("units") >= min_units
    rise = F.when(high, F.col("pct") * decimal_lit(damping)).otherwise(F.col("pct"))
    price = F.col("unit_price") * (F.lit(1) + rise)
    manufacturer = Window.partitionBy("run_id", "manu_code")
    return counted.select(
        "run_id", "run_at", "pct", F.when(high, "high").otherwise("low").alias("list"), *PRODUCT_KEY,
        narrow_decimal(price, 6, 2).alias("unit_price"), "unit_code",
        F.count(F.when(overflows(price, 6, 2), 1)).over(manufacturer).alias("bad_products"),
    )


def price_list_versions_job(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the price lists of all runs that ``out`` lacks, and return those of every run.

    ``out/lists`` and ``out/rejected`` hold one folder per run, and ``out/runs`` names
    the runs that are complete. A run that broke off is written again into its own
    folder; complete ones are left as they are. ``out/products`` marks the listed
    products with status A; their prices don't change.
    """
    runs, products, lines = load_tables(spark, tables_dir, "repricing_runs", "products", "order_lines")
    done = os.path.join(out, "runs")
    if path_exists(spark, done):
        runs = runs.join(spark.read.parquet(done), "run_id", "left_anti")
    if not runs.isEmpty():
        staged = os.path.join(out, "staged", uuid.uuid4().hex)
        write_table(price_list_versions(runs, products, lines), staged)
        versions = spark.read.parquet(staged)
        rejected = versions.where("bad_products > 0").groupBy("run_id", "manu_code").agg(F.max("bad_products").alias("bad_products"))
        _write_runs(versions.where("bad_products = 0").select(*VERSION_COLUMNS), os.path.join(out, "lists"))
        _write_runs(
            rejected.withColumn("message", message("Error con el fabricante ", "manu_code")), os.path.join(out, "rejected")
        )
        write_table(runs.select("run_id"), done, mode="append")
    lists = read_price_lists(spark, out)
    write_table(mark_rows(products, lists, PRODUCT_KEY, "status", "A"), os.path.join(out, "products"))
    return lists


def _write_runs(rows: DataFrame, path: str) -> None:
    """Write each run's rows into its own folder, leaving the folders of other runs alone."""
    by_run = rows.repartition("run_id").write.partitionBy("run_id").mode("overwrite")
    by_run.option("partitionOverwriteMode", "dynamic").parquet(path)


def read_price_lists(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(out, "lists")).select(*VERSION_COLUMNS)


def run_price_list_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_list_versions_job(spark, tables_dir, work_dir(spark, "price_list_versions"))


# --- publication ------------------------------------------------------------------------

def published_products(products: DataFrame, lists: DataFrame) -> DataFrame:
    """The products with the price of their newest version; those without one keep theirs."""
    newest = lists.groupBy(*PRODUCT_KEY).agg(
        F.max_by("unit_price", F.struct("run_at", "run_id")).alias("unit_price")
    )
    return update_rows(products, newest, PRODUCT_KEY, ["unit_price"])


def price_log_rows(before: DataFrame, after: DataFrame, history: DataFrame, **given) -> DataFrame:
    """Price-history rows for every product whose price differs between two versions of the table.

    ``given`` may name columns for ``fechahora`` and ``usuario``; otherwise the rows
    carry the time of this run and the user running it.
    """
    changes = assign_ids(
        capture_changes(before, after, PRODUCT_KEY, "unit_price"), PRODUCT_KEY, max_history_id(history), "stock_historia_id"
    )
    defaults = {"fechahora": stamp_time(), "usuario": stamp_user(), "estado": F.lit("A")}
    return apply_defaults(changes.withColumns(given), defaults).select(*HISTORY_COLUMNS)


def publish_price_lists_job(
    spark: SparkSession, lists: DataFrame, products: DataFrame, history: DataFrame, out: str, publication: str | None = None
) -> DataFrame:
    """Put the newest price lists into force and return the logged changes.

    Writes the next products table (``out/products/publication=<id>``) and adds the
    changes to ``out/price_history``, in a folder of their own. ``history`` is the
    log so far. Publishing the same lists over the products that this returned
    changes and logs nothing. Repeating a publication that broke off under its own
    id replaces what it had written.
    """
    name = f"publication={publication or uuid.uuid4().hex}"
    target = os.path.join(out, "products", name)
    write_table(published_products(products, lists), target)
    log = os.path.join(out, "price_history", name)
    write_table(price_log_rows(products, spark.read.parquet(target), history), log)
    return spark.read.schema(SCHEMAS["price_history"]).parquet(log)


def run_publish_price_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price lists of all repricing runs, then publish them."""
    products, history = load_tables(spark, tables_dir, "products", "price_history")
    out = work_dir(spark, "publish_price_lists")
    return publish_price_lists_job(spark, price_list_versions_job(spark, tables_dir, out), products, history, os.path.join(out, "published"))
