"""Streaming table maintenance: the customer feed, soft deletes of price
history and inserts through the catalog view, applied as they arrive.

Each micro-batch reads the buckets of the table that its keys fall into, as
earlier batches left them, applies the batch job to them, and writes new
versions of those buckets only. A replayed batch starts from the same
versions, so nothing is applied twice. Rows that are only ever added lie in a
folder per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.plans.jobs import PRODUCT_COLUMNS, apply_customer_feed, catalog_insert_rows, new_manufacturers
from orderflow.plans.prices import soft_delete_price_history
from orderflow.sources.tables import AUDIT_SCHEMA, CUSTOMER_COLUMNS, SCHEMAS, path_exists
from orderflow.streaming.runner import (
    BucketedTable, VersionedTable, batch_path, file_stream, read_batches, run_available, write_batch, write_new_rows,
)


def stream_customer_feed(
    spark: SparkSession,
    source_dir: str,
    shoppers: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the customer table current from the arriving feed; return the final table.

    Each batch is stored once, without rows that an earlier batch delivered, so
    a copy is neither applied nor audited again however late it comes. A row
    with a lower ``seq`` than one already applied to its customer is set aside
    in ``out/outdated`` instead of overwriting newer data. Audit ids continue
    from the previous batch's largest id, carried in a one-row ledger per batch.
    """
    customers = BucketedTable(spark, os.path.join(out, "customers"), ["customer_num"], shoppers.select(*CUSTOMER_COLUMNS))
    ledger = VersionedTable(
        spark, os.path.join(out, "ledger"), lambda: spark.createDataFrame([(0,)], "max_id long")
    )
    audit_root = os.path.join(out, "audit")
    rejects_root = os.path.join(out, "rejects")
    feed_schema = SCHEMAS["customer_feed"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        received = write_new_rows(
            batch, os.path.join(out, "received"), batch_id, feed_schema.fieldNames(), "received_at"
        )
        feed = received
        if path_exists(spark, audit_root):
            applied = (
                read_batches(spark, audit_root, AUDIT_SCHEMA)
                .where(F.col("batch") < batch_id)
                .groupBy("customer_num")
                .agg(F.max("seq").alias("applied_seq"))
            )
            placed = received.join(applied, "customer_num", "left")
            outdated = F.coalesce(F.col("seq") < F.col("applied_seq"), F.lit(False))
            feed = placed.where(~outdated).select(*received.columns)
            write_batch(placed.where(outdated).select(*received.columns), os.path.join(out, "outdated"), batch_id)
        start = ledger.before(batch_id).first()["max_id"]
        result = apply_customer_feed(customers.before(batch_id, feed), feed, start)
        write_batch(result.audit, audit_root, batch_id)
        write_batch(result.rejects, rejects_root, batch_id)
        customers.write(result.customers, batch_id)
        written = spark.read.schema(AUDIT_SCHEMA).parquet(batch_path(audit_root, batch_id))
        top = written.agg(F.max("idauditoria")).first()[0]
        ledger.write(spark.createDataFrame([(top if top is not None else start,)], "max_id long"), batch_id)

    feed = file_stream(spark, source_dir, feed_schema, files_per_batch)
    run_available(feed, handle, checkpoint, "stream_customer_feed")
    return customers.latest()


def stream_audit(spark: SparkSession, out: str) -> DataFrame:
    """Audit rows written by :func:`stream_customer_feed`."""
    return read_batches(spark, os.path.join(out, "audit"), AUDIT_SCHEMA).drop("batch")


def stream_history_deletes(
    spark: SparkSession,
    source_dir: str,
    history: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply arriving delete requests as soft deletes; return the final history table."""
    table = BucketedTable(spark, os.path.join(out, "price_history"), ["stock_historia_id"], history)

    def handle(deletes: DataFrame, batch_id: int) -> None:
        table.write(soft_delete_price_history(table.before(batch_id, deletes), deletes), batch_id)

    deletes = file_stream(spark, source_dir, SCHEMAS["history_deletes"], files_per_batch)
    run_available(deletes, handle, checkpoint, "stream_history_deletes")
    return table.latest()


def stream_catalog_inserts(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    manufacturers: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply catalog-view inserts as they arrive; return the final manufacturers table.

    Each batch first creates its unknown manufacturers (against the
    manufacturers as the previous batch left them, so a code is created once,
    by its lowest-seq row), then adds its products.
    """
    created, added = os.path.join(out, "manufacturers"), os.path.join(out, "products")

    def known(before: int | None = None) -> DataFrame:
        return manufacturers.unionByName(_added(spark, created, manufacturers.schema, before))

    def handle(inserts: DataFrame, batch_id: int) -> None:
        write_batch(new_manufacturers(known(batch_id), inserts), created, batch_id)
        write_batch(catalog_insert_rows(inserts), added, batch_id)

    inserts = file_stream(spark, source_dir, SCHEMAS["catalog_inserts"], files_per_batch)
    run_available(inserts, handle, checkpoint, "stream_catalog_inserts")
    return known()


def _added(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows that batches wrote under ``root``, only those before batch ``before`` if given."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = read_batches(spark, root, schema)
    return (rows if before is None else rows.where(F.col("batch") < before)).select(*schema.fieldNames())


def stream_products(spark: SparkSession, out: str, products: DataFrame) -> DataFrame:
    """``products`` with the rows that :func:`stream_catalog_inserts` added."""
    start = products.select(*PRODUCT_COLUMNS, F.lit(None).cast("long").alias("seq"))
    return start.unionByName(_added(spark, os.path.join(out, "products"), start.schema))
