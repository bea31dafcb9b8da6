"""Loading raw order-line and customer files into clean tables.

Files are read with the declared schema (a mismatch fails the load), exact
repeats are dropped, codes normalised, and every row failing a rule is set
aside in a quarantine table with the first rule it breaks. Outputs are
overwritten, so rerunning on the same files gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code, norm_state, too_long
from orderflow.operators.validation import first_violation, reject_rows
from orderflow.session import work_dir
from orderflow.sources.tables import CUSTOMER_WIDTHS, SCHEMAS, read_declared, table_path, write_table

LINE_COLUMNS = SCHEMAS["order_lines"].fieldNames()
CUSTOMER_COLUMNS = SCHEMAS["shoppers"].fieldNames()


def order_line_rules() -> list:
    """Rules of a clean items row, in the order quarantine reports them.

    ``_order`` marks lines whose order exists.
    """
    return [
        ("null quantity", F.col("quantity").isNull()),
        ("quantity not positive", F.col("quantity") <= 0),
        ("null price", F.col("unit_price").isNull()),
        ("unknown order", F.col("_order").isNull()),
    ]


def checked_order_lines(lines: DataFrame, orders: DataFrame, distinct: bool = True) -> DataFrame:
    """The lines, exact copies once unless ``distinct`` is off, with the first rule each breaks as ``reason``."""
    known = orders.select("order_num").distinct().withColumn("_order", F.lit(True))
    rows = (lines.distinct() if distinct else lines).join(known, "order_num", "left")
    return rows.withColumn("reason", first_violation(order_line_rules())).select(*LINE_COLUMNS, "reason")


def clean_order_lines(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean items, quarantined rows with reason).

    Distinct stored rows, each checked once; rows sharing a line key with
    different contents are all kept (a separate check reports them).
    """
    checked = checked_order_lines(lines, orders)
    clean = checked.where("reason IS NULL").withColumn("manu_code", norm_code("manu_code"))
    return clean.select(*LINE_COLUMNS), checked.where("reason IS NOT NULL")


def ingest_order_lines(
    spark: SparkSession, lines_path: str, orders_path: str, out: str
) -> DataFrame:
    """Load, clean and write ``out/items`` partitioned by month of ``loaded_at``."""
    lines = read_declared(spark, lines_path, SCHEMAS["order_lines"])
    orders = read_declared(spark, orders_path, SCHEMAS["purchase_orders"])
    clean, bad = clean_order_lines(lines, orders)
    write_table(
        clean.withColumn("load_month", F.date_format("loaded_at", "yyyy-MM")),
        os.path.join(out, "items"),
        partition_by=["load_month"],
    )
    write_table(bad, os.path.join(out, "quarantine"))
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(os.path.join(out, "items")).select(*LINE_COLUMNS)


def run_ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_order_lines(
        spark,
        table_path(tables_dir, "order_lines"),
        table_path(tables_dir, "purchase_orders"),
        work_dir(spark, "ingest_order_lines"),
    )


def customer_rules() -> list:
    return [(f"{name} too long", too_long(name, width)) for name, width in CUSTOMER_WIDTHS.items()]


def clean_shoppers(shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean customers with normalised state and zipcode, quarantined rows with reason)."""
    good, bad = reject_rows(shoppers, customer_rules())
    clean = good.withColumn("state", norm_state("state")).withColumn("zipcode", norm_state("zipcode"))
    return clean.select(*CUSTOMER_COLUMNS), bad.select(*CUSTOMER_COLUMNS, "reason")


def ingest_shoppers(spark: SparkSession, shoppers_path: str, out: str) -> DataFrame:
    shoppers = read_declared(spark, shoppers_path, SCHEMAS["shoppers"])
    clean, bad = clean_shoppers(shoppers)
    write_table(clean, os.path.join(out, "customers"))
    write_table(bad, os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "customers"))


def run_ingest_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_shoppers(spark, table_path(tables_dir, "shoppers"), work_dir(spark, "ingest_shoppers"))
