"""The nightly load: customers, then order lines, then the statistics over both.

Each stage reads what the one before accepted and wrote. All tables are
overwritten, so a run that broke off can simply be repeated, and a second run
on the same input leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code
from orderflow.plans.ingest import LINE_COLUMNS, checked_order_lines
from orderflow.plans.jobs import apply_customer_feed, checked_lines, customer_stats
from orderflow.session import work_dir
from orderflow.sources.tables import SCHEMAS, load_tables, write_table

REJECTED = "statement rejected"


def load_customers(shoppers: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Write the next customer table, the audit rows and the feed rows set aside; return the customers."""
    result = apply_customer_feed(shoppers, feed)
    write_table(result.audit, os.path.join(out, "audit"))
    write_table(result.rejects, os.path.join(out, "feed_rejects"))
    write_table(result.customers, os.path.join(out, "customers"))
    return shoppers.sparkSession.read.parquet(os.path.join(out, "customers"))


def rejected_statements(lines: DataFrame, orders: DataFrame, permissions: DataFrame) -> DataFrame:
    """Insert statements with a clean line whose customer may not buy its product.

    Copies of a line can't change that, so they are not removed first.
    """
    clean = checked_order_lines(lines, orders, distinct=False).where("reason IS NULL")
    checked = checked_lines(clean.select("batch_id", "order_num", "stock_num", "manu_code"), orders, permissions)
    return checked.where("violates").select("batch_id").distinct()


def load_lines(lines: DataFrame, orders: DataFrame, permissions: DataFrame, out: str) -> DataFrame:
    """Write every distinct line once and return the accepted ones.

    ``out/lines/accepted=true`` is the items table. ``accepted=false`` is the
    quarantine: lines with the first rule that they break, and whole statements
    of which a line lacks its permission.
    """
    spark = lines.sparkSession
    write_table(rejected_statements(lines, orders, permissions), os.path.join(out, "rejected_statements"))
    rejected = spark.read.schema("batch_id long").parquet(os.path.join(out, "rejected_statements"))
    routed = checked_order_lines(lines, orders).join(rejected.withColumn("reject", F.lit(REJECTED)), "batch_id", "left")
    routed = routed.withColumn("reason", F.coalesce("reason", "reject")).withColumn("accepted", F.col("reason").isNull())
    code = F.when(F.col("accepted"), norm_code("manu_code")).otherwise(F.col("manu_code"))
    rows = routed.withColumn("manu_code", code).select(*LINE_COLUMNS, "reason", "accepted")
    write_table(rows, os.path.join(out, "lines"), partition_by=["accepted"])
    stored = spark.read.schema(f"{_ddl('order_lines')}, reason string, accepted boolean").parquet(os.path.join(out, "lines"))
    return stored.where("accepted").select(*LINE_COLUMNS)


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)


def nightly_load(
    shoppers: DataFrame, feed: DataFrame, lines: DataFrame, orders: DataFrame, permissions: DataFrame, out: str
) -> DataFrame:
    """Run all stages into ``out`` and return the statistics of every customer."""
    customers = load_customers(shoppers, feed, out)
    items = load_lines(lines, orders, permissions, out)
    stats = customers.select("customer_num", "lname", "company").join(customer_stats(customers, orders, items), "customer_num")
    write_table(stats, os.path.join(out, "statistics"))
    return shoppers.sparkSession.read.parquet(os.path.join(out, "statistics"))


def run_nightly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["shoppers", "customer_feed", "order_lines", "purchase_orders", "purchase_permissions"]
    return nightly_load(*load_tables(spark, tables_dir, *names), work_dir(spark, "nightly_load"))
