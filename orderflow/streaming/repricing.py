"""Price lists kept current as order lines are loaded.

Spark's state store holds the units that each product has sold so far. Every
micro-batch hands on the products whose units changed; only they are decided
again, in either direction, since returned goods can take a product back to the
low-volume list. A manufacturer leaves the lists while one of its new prices
doesn't fit them, and returns once all do.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import message, norm_code
from orderflow.plans.jobs import PRICE_CEILING, PRODUCT_COLUMNS, volume_price
from orderflow.sources.tables import SCHEMAS
from orderflow.streaming.runner import BucketedTable, batch_path, file_stream, run_available, write_batch

PRODUCT_KEY = ["stock_num", "manu_code"]
DECISION = ["list", "new_price"]
PRICE = T.DecimalType(18, 2)


def _decided(rows: DataFrame, changed: DataFrame | None, pct: str | Decimal, min_units: int, damping: str | Decimal) -> DataFrame:
    """Product rows with units, list and new price, renewed where ``changed`` has new units.

    ``bad_products`` counts the manufacturer's new prices that exceed the lists' ceiling.
    """
    if changed is None:
        rows = rows.withColumn("units", F.lit(0).cast("long"))
        values = dict(zip(DECISION, volume_price(F.col("units"), pct, min_units, damping), strict=True))
    else:
        news = changed.select(*PRODUCT_KEY, F.coalesce("units", F.lit(0)).alias("new_units"), F.lit(True).alias("touched"))
        rows = rows.join(news, PRODUCT_KEY, "left")
        renewed = dict(zip(DECISION, volume_price(F.col("new_units"), pct, min_units, damping), strict=True))
        values = {name: F.when(F.col("touched"), value).otherwise(F.col(name)) for name, value in renewed.items()}
        values["units"] = F.coalesce("new_units", "units")
    values["new_price"] = values["new_price"].cast(PRICE)
    too_high = F.count(F.when(F.col("new_price") > F.lit(PRICE_CEILING), 1)).over(Window.partitionBy("manu_code"))
    return rows.withColumns(values).select(*PRODUCT_COLUMNS, "units", *DECISION, too_high.alias("bad_products"))


def stream_reprice_products(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    pct: str | Decimal = "0.100",
    min_units: int = 500,
    damping: str | Decimal = "0.80",
) -> DataFrame:
    """Keep the price lists under ``out`` current and return them, with the units sold.

    How the lines are split into micro-batches makes no difference. The decisions
    are kept in buckets by manufacturer, so a batch rewrites only those of the
    manufacturers whose lines it brings.
    """
    rule = (pct, min_units, damping)
    decisions = BucketedTable(spark, os.path.join(out, "decisions"), ["manu_code"], _decided(products, None, *rule))
    changes = os.path.join(out, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        changed = spark.read.schema(batch.schema).parquet(batch_path(changes, batch_id))
        decisions.write(_decided(decisions.before(batch_id, changed), changed, *rule), batch_id)

    lines = file_stream(spark, source_dir, SCHEMAS["order_lines"], files_per_batch)
    units = lines.groupBy("stock_num", norm_code("manu_code").alias("manu_code")).agg(F.sum("quantity").alias("units"))
    run_available(units, handle, checkpoint, "stream_reprice_products", output_mode="update")
    return price_lists(decisions.latest())


def price_lists(decisions: DataFrame) -> DataFrame:
    """The rows of the high- and low-volume price lists."""
    return decisions.where("bad_products = 0").select(
        "list", *PRODUCT_KEY, F.col("new_price").cast(T.DecimalType(6, 2)).alias("unit_price"), "unit_code", "units"
    )


def rejected_manufacturers(decisions: DataFrame) -> DataFrame:
    """Manufacturers that are off the lists, with how many of their new prices are too high."""
    rejected = decisions.where("bad_products > 0").groupBy("manu_code").agg(F.max("bad_products").alias("bad_products"))
    return rejected.withColumn("message", message("Error con el fabricante ", "manu_code"))


def marked_products(decisions: DataFrame) -> DataFrame:
    """The products table, with status A on listed products only."""
    status = F.when(F.col("bad_products") == 0, "A").otherwise(F.col("status"))
    return decisions.withColumn("status", status).select(*PRODUCT_COLUMNS)


def read_decisions(spark: SparkSession, out: str, products: DataFrame) -> DataFrame:
    """The decisions that :func:`stream_reprice_products` last wrote under ``out``."""
    start = _decided(products, None, "0", 0, "0")
    return BucketedTable(spark, os.path.join(out, "decisions"), ["manu_code"], start).latest()
